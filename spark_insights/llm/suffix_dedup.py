"""Remove byte strings that occur anywhere else in the corpus, found with suffix arrays.

Stretches that may hold a repeat are brought together by what they share, so each task sorts the
suffixes of a small batch that has all texts of its picks. A stack scan over the sorted suffixes walks
the tree of common-prefix intervals; an interval whose suffixes follow different bytes is a maximal
repeat, and all of its occurrences are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import read_documents
from spark_insights.llm.repeats import Unit, byte_hashes, covered, key_of, repeated_spans

#: Bytes whose suffixes are sorted at once; a batch ends with the pick that reaches this size.
BATCH_BYTES = 1 << 20


def suffix_array(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of several strings laid end to end, and the common prefix of each with the one before.

    ``ends[i]`` is where the string of byte i ends; no prefix reaches beyond it.
    """
    n, width = len(data), 1
    at = np.arange(n)
    ranks = [data.astype(np.int64) + 1]
    while True:
        later = at + width
        next_rank = np.where(later < ends, ranks[-1][np.minimum(later, n - 1)], 0)
        both = ranks[-1] * (n + 257) + next_rank
        order = np.argsort(both)
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[1, both[order][1:] != both[order][:-1]])
        ranks.append(new)
        width *= 2
        if new[order[-1]] == n or width >= (ends - at).max():
            break
    left, right, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    room = np.minimum(ends[left] - left, ends[right] - right)
    for level in range(len(ranks) - 1, -1, -1):
        for _ in range(2 if level == len(ranks) - 1 else 1):
            a, b = np.minimum(left + common, n - 1), np.minimum(right + common, n - 1)
            common += np.where((common + (1 << level) <= room) & (ranks[level][a] == ranks[level][b]), 1 << level, 0)
    return order, np.r_[0, common]


def maximal_repeats(strings: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences (string, offset) of each maximal repeat of ``least`` bytes or more."""
    sizes = np.array([len(s) for s in strings])
    if sizes.sum() < 2:
        return
    data, starts = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(strings)), sizes)
    order, common = suffix_array(data, (starts + sizes)[of])
    before = np.where(order == starts[of[order]], -1 - order, data[order - 1].astype(np.int64))  # a string's first byte follows nothing else
    changes = np.cumsum(np.r_[0, before[1:] != before[:-1]])
    deep = np.flatnonzero(common >= least)
    stack: list[tuple[int, int]] = []  # (common prefix, first suffix) of the intervals that are open
    found: list[tuple[int, int, int]] = []

    def close(below: int, end: int) -> int:
        first = end
        while stack and stack[-1][0] > below:
            length, first = stack.pop()
            if changes[end] != changes[first]:
                found.append((length, first, end))
        return first

    last = -2
    for i, length in zip(deep.tolist(), common[deep].tolist()):
        if i != last + 1:
            close(0, last)
        first = close(length, i - 1) if stack and stack[-1][0] > length else i - 1
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
        last = i
    close(0, last)
    for length, first, end in found:
        where = order[first:end + 1]
        yield length, list(zip(of[where].tolist(), (where - starts[of[where]]).tolist()))


def _repeats_in_runs(edges: DataFrame, least: int) -> DataFrame:
    """Repeats among runs that share a pick: rows (key, start, end)."""
    key_type = edges.schema["key"].dataType.simpleString()
    place = F.col("place")
    runs = (edges.select("key", F.col("text").cast("binary").alias("text"), F.explode(F.filter("places", lambda p: ~p["many"])).alias("place"))
            .select(place["pick"].alias("pick"), "key", place["first"].alias("first"),
                    F.substring(F.col("text"), place["first"] + 1, place["last"] - place["first"] + least).alias("part")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            parts = table["part"].to_pylist()
            reach = [np.zeros(len(part) + 1, np.int64) for part in parts]
            for length, occurrences in maximal_repeats(parts, least):
                for string, offset in occurrences:
                    reach[string][offset] = max(reach[string][offset], length)
            of, start, end = [], [], []
            for string, (first, lengths) in enumerate(zip(table["first"].to_pylist(), reach)):
                at = np.flatnonzero(lengths)
                for s, e in covered([{"start": int(a), "end": int(a + lengths[a])} for a in at], len(lengths)):
                    of.append(string)
                    start.append(first + s)
                    end.append(first + e)
            return pa.RecordBatch.from_arrays(
                [table["key"].combine_chunks().take(pa.array(of, pa.int64())), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                names=["key", "start", "end"])

        held, size = [], 0
        for batch in batches:
            picks, ends = batch.column(0).to_numpy(), np.cumsum([len(x.as_py()) for x in batch.column(3)])
            begin = 0
            for i in np.flatnonzero(np.r_[True, picks[1:] != picks[:-1]]) if batch.num_rows else []:
                before = size + (ends[i - 1] if i else 0) - (ends[begin - 1] if begin else 0)
                if before >= BATCH_BYTES and not (i == 0 and held and held[-1].column(0)[-1].as_py() == picks[0]):
                    if i > begin:
                        held.append(batch.slice(begin, i - begin))
                    yield spans(held)
                    held, size, begin = [], 0, i
            if batch.num_rows:
                held.append(batch.slice(begin))
                size += ends[-1] - (ends[begin - 1] if begin else 0)
        if held:
            yield spans(held)

    return (runs.repartition("pick").sortWithinPartitions("pick")
            .mapInArrow(scan, f"key {key_type}, start int, end int"))


def drop_repeated_bytes(docs: DataFrame, least: int = 200, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Remove each byte covered by a string of ``least`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; strings never cross documents and are judged on the input, so
    all copies go.

    Returns ``row`` (the input row as a struct), ``kept`` (the remaining bytes, which may end within a
    character), ``removed`` (the maximal removed runs as start and end) and ``n_bytes``. A null text counts
    as empty. Repeated rows repeat each other's text. Ids may be null or repeated.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    key = key_of(F.col(row_id), whole).alias("key")
    unit = Unit(byte_hashes, 8, max(8, least // 4), least)
    spans = repeated_spans(docs.select(key, whole.alias("text")), unit, lambda edges: _repeats_in_runs(edges, least))

    @F.pandas_udf("kept binary, removed array<struct<start:int,end:int>>")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for content, spans in zip(texts, found):
            data, at, kept = content.encode(), 0, []
            gone = covered(spans, len(data))
            for start, end in gone:
                kept.append(data[at:start])
                at = end
            rows.append((b"".join([*kept, data[at:]]), [{"start": s, "end": e} for s, e in gone]))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    return (docs.select(F.struct("*").alias("row"), key, whole.alias("whole")).join(spans, "key", "left")
            .select("row", F.octet_length("whole").cast("long").alias("n_bytes"), remove("whole", "spans").alias("found"))
            .select("row", "n_bytes", "found.*"))


def repeated_byte_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes per document, how many lie in strings of 200 bytes that occur elsewhere, and a digest of the rest."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return drop_repeated_bytes(docs).select(
        "row.doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
