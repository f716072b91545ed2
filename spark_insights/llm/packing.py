"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for the plan, and there are at most as many lengths as a sequence has
tokens. So the plan is made from a small table of counts per length, whatever the number of documents.
It fills gaps exactly with one, two or three lengths first; what is left is packed by best fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.llm.common import read_documents, stage
from spark_insights.llm.tokens import read_tokenizer, token_encoder

#: Bytes of token ids that a worker gathers before it passes them on.
BATCH_BYTES = 16 << 20


class LengthSums:
    """Numbers of unpacked pieces by length, and an index of which sums of two lengths exist."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        there = (self.left > 0).astype(np.int64)
        self.pairs = np.rint(np.convolve(there, there)).astype(np.int64)

    def take(self, parts: Counter, times: int) -> None:
        for length, n in parts.items():
            self.left[length] -= n * times
            if self.left[length] == 0:
                others = np.flatnonzero(self.left > 0)
                self.pairs[others + length] -= 2
                self.pairs[2 * length] -= 1

    def fill(self, length: int) -> Counter | None:
        """The given length and one to three others that together fill a sequence exactly."""
        gap = len(self.left) - 1 - length
        for others in self._sums(gap):
            parts = Counter((length, *others))
            if all(self.left[x] >= n for x, n in parts.items()):
                return parts
        return None

    def _sums(self, gap: int) -> Iterator[tuple[int, ...]]:
        if gap == 0:
            yield ()
            return
        if self.left[gap] > 0:
            yield (gap,)
        yield from self._two(gap)
        firsts = np.arange(gap - 2, 0, -1)
        for first in firsts[(self.left[firsts] > 0) & (self.pairs[gap - firsts] > 0)]:
            for pair in self._two(gap - first):
                if pair[0] <= first:
                    yield (int(first), *pair)

    def _two(self, gap: int) -> Iterator[tuple[int, int]]:
        if self.pairs[gap] > 0:
            larger = np.arange(gap - 1, (gap - 1) // 2, -1)
            for x in larger[(self.left[larger] > 0) & (self.left[gap - larger] > 0)]:
                yield int(x), int(gap - x)


class Slots(NamedTuple):
    """Places for pieces of one length: ``each`` side by side in every one of ``sequences``."""

    length: int
    each: int
    sequences: int
    first_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], size: int) -> list[Slots]:
    """Places for ``counts[length]`` pieces of each length (1 to ``size``) in sequences of ``size`` tokens."""
    sums = LengthSums(counts, size)
    done: list[tuple[int, Counter]] = []
    for length in range(size, 0, -1):
        while sums.left[length] > 0 and (parts := sums.fill(length)):
            times = int(min(sums.left[x] // n for x, n in parts.items()))
            sums.take(parts, times)
            done.append((times, parts))

    open_by_gap: dict[int, list[tuple[int, Counter]]] = {}
    for length in range(size, 0, -1):
        n = int(sums.left[length])
        while n > 0:
            gap = min((g for g, found in open_by_gap.items() if g >= length and found), default=None)
            times, parts = open_by_gap[gap].pop() if gap else (n, Counter())
            each = min((gap or size) // length, n)
            used = min(times, n // each)
            if gap and used < times:
                open_by_gap[gap].append((times - used, parts))
            open_by_gap.setdefault((gap or size) - each * length, []).append((used, parts + Counter({length: each})))
            n -= used * each
    done += [group for groups in open_by_gap.values() for group in groups]

    slots, sequence = [], 0
    for times, parts in done:
        offset = 0
        for length, each in parts.items():
            slots.append(Slots(length, each, times, sequence, offset))
            offset += length * each
        sequence += times
    return slots


def cut_pieces(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0,
               text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of at most ``size`` tokens.

    Returns the id column, ``piece``, ``start``, ``length``, ``ids`` (4 little-endian bytes per
    token), and ``task`` and ``turn``, which number the pieces of equal length within each task.
    A null or empty text is the end token alone. Ids may be null or repeated.
    """
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema[row_id].dataType.simpleString()
    names = ["piece", "start", "length", "ids", "task", "turn"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, turns = token_encoder(tokenizer_json), TaskContext.get().partitionId(), Counter()

        def batch_of(source: pa.Array, rows: list[int], pieces: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*pieces), types)]
            return pa.RecordBatch.from_arrays([source.take(pa.array(rows)), *columns], names=["id", *names])

        for batch in batches:
            rows, pieces, held = [], [], 0
            for row, content in enumerate(batch.column(1)):
                ids = encode(content.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    length = len(part) // 4
                    rows.append(row)
                    pieces.append((piece, at // 4, length, part, task, turns[length]))
                    turns[length] += 1
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield batch_of(batch.column(0), rows, pieces)
                    rows, pieces, held = [], [], 0
            if rows:
                yield batch_of(batch.column(0), rows, pieces)

    return docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids binary, task int, turn long"
    ).withColumnRenamed("id", row_id)


def place_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every piece of :func:`cut_pieces` a sequence and an offset in it.

    All columns but ``task`` and ``turn`` stay, and ``sequence_id`` and ``offset`` are new. Pieces
    never overlap, and each sequence is filled from 0 without gaps. An empty table stays empty.
    """
    pieces = stage(pieces, "pieces")
    by_task = stage(pieces.groupBy("length", "task").count(), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    totals = by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()  # at most one row per length

    slots = sorted(plan_packing({r["length"]: r["n"] for r in totals}, size))
    length, each, sequences, first, offset = (np.array(x, dtype=np.int64) for x in zip(*slots)) if slots else [np.zeros(0, np.int64)] * 5
    upto = np.cumsum(each * sequences)  # places up to and with each entry
    starts = upto - each * sequences
    base = {int(x): int(starts[i]) for i, x in reversed(list(enumerate(length)))}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, turn: pd.Series) -> pd.DataFrame:
        at = lengths.map(base).to_numpy(np.int64) + turn.to_numpy(np.int64)
        slot = np.searchsorted(upto, at, side="right")
        turn_in_slot = at - starts[slot]
        return pd.DataFrame({"sequence_id": first[slot] + turn_in_slot // each[slot],
                             "offset": offset[slot] + turn_in_slot % each[slot] * length[slot]})

    kept = [c for c in pieces.columns if c not in ("task", "turn")]
    return (pieces.join(before, ["length", "task"])
            .withColumn("place", place("length", F.col("before") + F.col("turn")))
            .select(*kept, "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    pieces = cut_pieces(docs, read_tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
