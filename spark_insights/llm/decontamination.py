"""Find benchmark items in documents, allowing for a few changed, added or missing words.

A random walk over the words of a window, which sometimes repeats a word before it goes on, turns edits into
differences at fixed places (the CGK embedding). Windows that agree at a random sample of places are candidates.
Windows start at every word of items and documents, and there are as many walks as it takes to find nearly all
items with as many edits as are allowed. An exact edit distance decides. Short items are found by their whole word sequence.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import once_per_process, read_documents
from spark_insights.llm.repeats import doubled, mix, word_hashes

#: Share of the items with all allowed edits that must become candidates.
RECALL = 0.999
#: Steps of a walk, places sampled from it, and different words that these must hold to tell an item from chance.
STEPS, SAMPLED, DIFFERENT = 10, 4, 3
#: Items whose index is sent to all workers at once; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Texts whose windows are embedded together.
TEXTS_AT_ONCE = 200
#: Shorter items are found without edits only.
LEAST_WORDS = 12
LEAK = "array<struct<item:int,start:int,edits:int>>"


def embedded(words: np.ndarray, walk: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A hash of the sampled places of the window at each word, and these places."""
    padded = np.r_[words, np.zeros(STEPS, np.uint64)]
    moves = mix(padded, padded, walk + 1).astype(np.uint16)
    sampled = set(np.random.default_rng(walk).choice(STEPS, SAMPLED, replace=False).tolist())
    at, places = np.arange(len(words)), []
    for step in range(max(sampled) + 1):
        if step in sampled:
            places.append(at)
        at = at + ((moves[at] >> np.uint16(step)) & np.uint16(1))
    return reduce(mix, (padded[p] for p in places), np.full(len(words), walk, np.uint64)), places


def item_windows(words: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the windows that lie inside the item and sample enough different words."""
    hashes, places = embedded(words, walk)
    different = 1 + sum((a != b).astype(int) for a, b in zip(places, places[1:]))
    starts = np.flatnonzero((different >= DIFFERENT) & (places[-1] < len(words)))
    return hashes[starts], starts


def edited(words: list[int], edits: int, rng: np.random.Generator) -> list[int]:
    """The words with some of them replaced, removed or preceded by a new one."""
    out = [[w] for w in words]
    for place, kind in zip(rng.permutation(len(words))[:edits].tolist(), rng.integers(3, size=edits).tolist()):
        new = int(rng.integers(1 << 62))
        out[place] = [[new], [], [new, words[place]]][kind]
    return [w for part in out for w in part]


@cache
def walks_needed(allowed: float) -> int:
    """Walks that find the wanted share of random items when these have all allowed edits at random places.

    The items have the length at which this is hardest: the shortest of those with the largest share of edits.
    """
    size = max(range(LEAST_WORDS, 3 * LEAST_WORDS), key=lambda n: int(allowed * n) / n)
    rng = np.random.default_rng(0)
    items = rng.integers(1 << 62, size=(5000, size)).astype(np.uint64)
    copies = [np.array(edited(i.tolist(), int(allowed * size), rng), np.uint64) for i in items]
    missed = np.arange(len(items))
    for walk in count():
        missed = np.array([n for n in missed if not np.isin(item_windows(items[n], walk)[0], embedded(copies[n], walk)[0]).any()], int)
        if len(missed) <= (1 - RECALL) * len(items):
            return walk + 1
        if walk == 99:
            raise ValueError(f"items with {allowed:.0%} of their words edited cannot be told from chance")


def edits_within(item: list[int], words: list[int]) -> tuple[int, int]:
    """Fewest word edits between the item and any stretch of ``words``, and where that stretch starts."""
    row = [(0, j) for j in range(len(words) + 1)]
    for i, a in enumerate(item, 1):
        new = [(i, 0)]
        for j, b in enumerate(words, 1):
            (d, s), (u, t), (v, r) = row[j - 1], row[j], new[-1]
            new.append(min((d + (a != b), s), (u + 1, t), (v + 1, r)))
        row = new
    return min(row)


class ItemIndex:
    """All windows of all items by their embedding, and items too short or too uniform for that by their whole text."""

    def __init__(self, texts: list[str], allowed: float, walks: int):
        hashes, self.walks = [word_hashes(t.lower()) for t in texts], walks
        self.most = [int(allowed * len(h)) if len(h) >= LEAST_WORDS else 0 for h in hashes]
        self.items, self.different = [h.tolist() for h in hashes], [set(h.tolist()) for h in hashes]
        found = [np.zeros((0, 3), "u8")]
        self.whole: dict[int, dict[int, list[int]]] = {}  # length, hash of all words, items
        for n, words in enumerate(hashes):
            windows = [item_windows(words, walk) for walk in range(walks)] if len(words) >= LEAST_WORDS else []
            found += [np.c_[h, np.full(len(starts), n, "u8"), starts.astype("u8")] for h, starts in windows]
            if len(words) and not any(len(starts) for _, starts in windows):
                self.whole.setdefault(len(words), {}).setdefault(int(doubled(words, 1, len(words))[0]), []).append(n)
        table = np.concatenate(found)
        table = table[np.argsort(table[:, 0], kind="stable")]
        self.hashes, self.item, self.offset = table[:, 0].copy(), table[:, 1].astype("i8"), table[:, 2].astype("i8")
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[self.hashes & np.uint64((1 << 24) - 1)] = True

    def search(self, texts: list[str | None]) -> Iterator[list[dict]]:
        """For each text, the best place of each item that it holds with at most the allowed share of edits."""
        all_words = [word_hashes((t or "").lower()) for t in texts]
        sizes = np.array([len(w) + STEPS for w in all_words])  # no window reaches into the next text
        begins = np.cumsum(sizes) - sizes
        apart = np.concatenate([x for w in all_words for x in (w, np.zeros(STEPS, np.uint64))])
        places: dict[int, set[tuple[int, int]]] = {}
        for walk in range(self.walks):
            hashes, _ = embedded(apart, walk)
            hit = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 24) - 1)])
            first, last = (np.searchsorted(self.hashes, hashes[hit], side) for side in ("left", "right"))
            hit, first, last = (x[first < last] for x in (hit, first, last))
            text = np.searchsorted(begins, hit, side="right") - 1
            for t, start, a, b in zip(text.tolist(), (hit - begins[text]).tolist(), first.tolist(), last.tolist()):
                places.setdefault(t, set()).update(zip(self.item[a:b].tolist(), (start - self.offset[a:b]).tolist()))
        for size, items in self.whole.items():
            if size > len(apart):
                continue
            hashes = doubled(apart, 1, size)
            hit = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            text = np.searchsorted(begins, hit, side="right") - 1
            for t, start, h in zip(text.tolist(), (hit - begins[text]).tolist(), hashes[hit].tolist()):
                places.setdefault(t, set()).update((n, start) for n in items[h])
        for t, words in enumerate(all_words):
            yield self._verified(words, places[t]) if t in places else []

    def _verified(self, words: np.ndarray, places: set[tuple[int, int]]) -> list[dict]:
        near: list[list[int]] = []  # item, first and last start of places so close that one comparison covers them
        for n, start in sorted(places):
            if near and near[-1][0] == n and start - near[-1][2] <= self.most[n]:
                near[-1][2] = start
            else:
                near.append([n, start, start])
        best: dict[int, tuple[int, int]] = {}
        for n, first, last in near:
            item, most = self.items[n], self.most[n]
            if best.get(n, (most + 1, 0))[0] == 0:
                continue
            begin = max(0, first - most)
            stretch = words[begin:max(0, last + len(item) + most)].tolist()
            if len(self.different[n].intersection(stretch)) < len(self.different[n]) - most:
                continue  # each edit takes away one of the item's different words at most
            exact = next((i for i in range(len(stretch) - len(item) + 1) if stretch[i:i + len(item)] == item), None)
            edits, at = edits_within(item, stretch) if exact is None else (0, exact)
            if edits <= most:
                best[n] = min(best.get(n, (edits, begin + at)), (edits, begin + at))
        return [{"item": n, "start": at, "edits": edits} for n, (edits, at) in best.items()]


def _searches(items: DataFrame, allowed: float, item_id: str, item_text: str) -> Iterator[tuple[Callable[[Column], Column], Column]]:
    """For each pass: a function from a text to its leaks, and the array of item ids that the leaks refer to."""
    usable = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropna(subset=["text"])
    passes = max(1, -(-usable.count() // ITEMS_PER_PASS))
    id_type = usable.schema["item_id"].dataType.simpleString()
    for number in range(passes):
        part = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        part = [r for r in part if r["text"].encode().split()]
        yield _search([r["text"] for r in part], allowed), F.array(*(F.lit(r["item_id"]) for r in part)).cast(f"array<{id_type}>")


def _search(texts: list[str], allowed: float) -> Callable[[Column], Column]:
    key, walks = uuid.uuid4().hex, walks_needed(allowed)

    @F.pandas_udf(LEAK)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = once_per_process(key, lambda: ItemIndex(texts, allowed, walks))
        for batch in batches:
            yield pd.Series([leaks for i in range(0, len(batch), TEXTS_AT_ONCE)
                             for leaks in index.search(batch.iloc[i:i + TEXTS_AT_ONCE].tolist())], dtype=object)

    return search


def find_leaks(docs: DataFrame, items: DataFrame, allowed: float = 0.2, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item with edits in at most ``allowed`` of its words.

    Words are separated by ASCII white space and compared in lower case. About 1 in 1,000 items with all allowed
    edits may be missed, and fewer of those with fewer edits.

    Returns one row per document and item: ``row`` (the document as a struct), ``item_id``, ``start`` (the first
    matching word's number) and ``edits``. Items of under 12 words are too short to tell an edited copy from chance,
    so only exact copies of them are found. Items without words are never found; nor is anything in null or empty texts. Repeated
    items are all reported. The items are indexed in passes of about 20,000, so that their index always fits a worker.
    """
    return reduce(DataFrame.unionByName, [
        docs.select(F.struct("*").alias("row"), search(F.col(text)).alias("leaks")).select("row", F.explode("leaks").alias("leak"))
        .select("row", ids[F.col("leak.item")].alias("item_id"), "leak.start", "leak.edits")
        for search, ids in _searches(items, allowed, item_id, item_text)])


def drop_leaks(docs: DataFrame, items: DataFrame, allowed: float = 0.2, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents in which :func:`find_leaks` finds nothing, unchanged."""
    for search, _ in _searches(items, allowed, item_id, item_text):
        docs = docs.filter(F.size(search(F.col(text))) == 0)
    return docs


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the item, its place and the number of edited words."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select("row.doc_id", "item_id", "start", "edits")
