"""Find passages of a fixed length that occur more than once in a corpus, without comparing all windows.

Of the short windows inside a long one, the one with the smallest hash is its pick. Equal long
windows have equal picks, and neighbouring windows mostly share theirs, so a document shrinks to a few
runs: stretches of long windows with one pick. Runs with a pick of their own are unique. Runs equal in
their whole text are repeated throughout. Only the others, at the edges of shared passages, are
compared window by window, one run of each text standing for its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.common import stage

SPAN = "array<struct<start:int,end:int>>"


def mix(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of pairs, elementwise."""
    x = left * np.uint64(0x9E3779B97F4A7C15 + 2 * seed) + right
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def doubled(hashes: np.ndarray, width: int, wanted: int, seed: int = 0) -> np.ndarray:
    """Hashes of all windows of ``wanted`` units from those of ``width``, doubling the width level by level."""
    while width < wanted:
        step = min(width, wanted - width)
        hashes, width = mix(hashes[:-step], hashes[step:], seed), width + step
    return hashes


class Unit(NamedTuple):
    """What windows are made of: the units of a text as hashes of ``width`` units each, and window lengths."""

    hashes: Callable[[str], np.ndarray]
    width: int
    short: int
    long: int


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()  # bytes.split cuts at the ASCII white space only
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def byte_hashes(text: str) -> np.ndarray:
    """One hash for each 8 consecutive bytes."""
    data = text.encode()
    if len(data) < 8:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return mix(eight, eight >> np.uint64(31))


def runs_of(hashes: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """Pick, text hash, first and last window of each run, and whether its pick occurs in it twice."""
    if len(hashes) + unit.width - 1 < unit.long:
        return tuple(np.zeros(0, t) for t in ("u8", "u8", "i4", "i4", "?"))
    short = doubled(hashes, unit.width, unit.short)
    long = doubled(short, unit.short, unit.long)
    span = unit.long - unit.short + 1
    least, width = short, 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = np.arange(len(least))
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    since = at - np.repeat(starts, np.diff(np.r_[starts, len(least)]))
    first = np.flatnonzero(since % unit.long == 0)  # two windows that far apart still cover all between them
    last = np.r_[first[1:], len(least)] - 1
    pick, inside = least[first], np.arange(span)
    leftmost = first + np.argmax(short[first[:, None] + inside] == pick[:, None], axis=1)
    rightmost = last + span - 1 - np.argmax(short[last[:, None] + inside[::-1]] == pick[:, None], axis=1)
    whole = mix(mix(long[first], long[last]), (last - first).astype(np.uint64))
    return pick, whole, first.astype("i4"), last.astype("i4"), leftmost != rightmost


def key_of(row_id: Column, text: Column) -> Column:
    """Equal only for rows with the same id, null or not, and the same text, told apart by a 128-bit hash."""
    return F.struct(row_id.alias("id"), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("text"))


def _map_texts(texts: DataFrame, rows_of: Callable, schema: str, arrow: list[pa.Field]) -> DataFrame:
    """Call ``rows_of(text, other columns...)`` for each row; it gives arrays of equal length, and the row's key goes with each."""
    key_type = texts.schema["key"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            found = [rows_of(*(x.as_py() for x in row)) for row in zip(*batch.columns[1:])]
            of = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), *(pa.array(np.concatenate(x), f.type) for x, f in zip(zip(*found), arrow))],
                names=["key", *(f.name for f in arrow)])

    return texts.mapInArrow(each, f"key {key_type}, {schema}")


def repeated_spans(texts: DataFrame, unit: Unit, compare: Callable[[DataFrame], DataFrame] | None = None,
                   most_kinds: int = 1000) -> DataFrame:
    """Spans of each text that lie in a long window which also starts anywhere else.

    ``texts`` has ``key`` (:func:`key_of`) and ``text``; the result has ``key`` and ``spans``, in units, which may
    overlap. ``compare`` finds the repeats among runs that share a pick but not their whole text, given
    rows (key, text, places); without it, and for picks with more than ``most_kinds`` different runs,
    every window's 128-bit hash is counted, which spreads over all tasks however common a pick is.
    """
    def signed(x: np.ndarray) -> np.ndarray:
        return x.view("i8")

    def find(text: str) -> tuple:
        pick, whole, first, last, twice = runs_of(unit.hashes(text), unit)
        return signed(pick), signed(whole), first, last, twice

    runs = stage(_map_texts(texts, find, "pick long, whole long, first int, last int, twice boolean", [
        pa.field("pick", pa.int64()), pa.field("whole", pa.int64()), pa.field("first", pa.int32()),
        pa.field("last", pa.int32()), pa.field("twice", pa.bool_())]), "runs")
    picks = runs.groupBy("pick").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n")).filter("n > 1")
    # written first, so that the join can split a pick that very many runs have
    shared = stage(runs.join(stage(picks.select("pick"), "repeated-picks"), "pick"), "shared-runs")

    kinds = stage(shared.groupBy("pick", "whole").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"),
        F.min(F.struct("key", "first", "last")).alias("one")), "run-kinds")
    unsettled = kinds.groupBy("pick").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).filter("fewest = 1")
    settled = (shared.join(kinds.filter("copies > 1").select("pick", "whole"), ["pick", "whole"])
               .select("key", F.col("first").alias("start"), (F.col("last") + unit.long).alias("end")))

    places = (kinds.join(unsettled, "pick").select(
        "one.key", F.struct("pick", "one.first", "one.last", (F.col("kinds") > most_kinds).alias("many")).alias("place"))
        .groupBy("key").agg(F.collect_list("place").alias("places")))
    edges = texts.join(places, "key").select("key", "text", "places")
    if compare is None:
        found = _by_hash(edges, unit, lambda place: True)
    else:
        edges = stage(edges, "run-texts")
        found = compare(edges).unionByName(_by_hash(edges, unit, lambda place: place["many"]))
    return settled.unionByName(found).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _by_hash(edges: DataFrame, unit: Unit, wanted: Callable[[dict], bool]) -> DataFrame:
    """Windows of the listed runs whose hash occurs twice or more, as spans."""
    def windows(text: str, places: list[dict]) -> tuple:
        at = [np.arange(p["first"], p["last"] + 1) for p in places if wanted(p)]
        if not at:
            return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "i4")
        at, hashes = np.unique(np.concatenate(at)), unit.hashes(text)
        one, two = (doubled(hashes, unit.width, unit.long, seed)[at].view("i8") for seed in (1, 2))
        return one, two, at.astype("i4")

    rows = stage(_map_texts(edges, windows, "one long, two long, start int", [
        pa.field("one", pa.int64()), pa.field("two", pa.int64()), pa.field("start", pa.int32())]), "windows")
    again = rows.groupBy("one", "two").count().filter("count > 1").select("one", "two")
    return rows.join(again, ["one", "two"]).select("key", "start", (F.col("start") + unit.long).alias("end"))


def covered(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """The spans in order, overlapping and touching ones merged."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in (() if spans is None else spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
