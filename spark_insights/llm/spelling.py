"""Group spelling variants: words that differ from a much commoner word by one letter.

Words with one edit between them agree in three of four quarters, so words meet in groups that share these. A
task compares its groups with a bit-sliced index: for each position and letter, one bit for each word that has it
there. Reading all words letter by letter, whole sets of words without an edit and with one are carried along at
once; an added or missing letter shifts the position that is looked up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.common import stage

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}
#: Words that one index holds; larger groups are compared block by block.
BLOCK = 512


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the runs of letters in all texts, A to Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = regex.compile(f"[{LETTERS}]{{{min_letters},}}")
        for batch in batches:
            found: Counter[str] = Counter()
            for content in batch.column(0):
                if content.is_valid:
                    found.update(runs.findall(content.as_py().translate(LOWER)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def one_edit_apart(words: list[str], group: np.ndarray, compared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (word, near word) of all pairs in one group that differ by one edit.

    Pairs with equal ``compared`` are left out where it isn't negative.
    """
    size, longest = len(words), max(map(len, words))
    letters = np.array(words, f"<U{longest}").view("<u4").reshape(size, longest)
    alphabet, coded = np.unique(letters, return_inverse=True)
    coded = np.concatenate([coded.reshape(letters.shape) + (alphabet[0] != 0), np.zeros((size, 2), np.int64)], axis=1)  # 0: after the end
    kinds, lengths = np.arange(coded.max() + 1)[:, None], np.array([len(w) for w in words])

    def bits(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), -(-size // 64) * 64), bool)
        padded[:, :size] = rows
        return np.packbits(padded, axis=1).view(np.uint64)

    def index(position: int) -> np.ndarray:
        return bits((coded[:, position] == kinds) & (kinds > 0))

    _, group = np.unique(group, return_inverse=True)
    equal = bits(group == np.arange(group.max() + 1)[:, None])[group]
    if (compared >= 0).any():
        equal &= bits((compared[:, None] != compared) | (compared[:, None] < 0))
    of_length = bits(lengths == np.arange(longest + 2)[:, None])
    replaced, added, missing, found = (np.zeros_like(equal) for _ in range(4))
    before, here, after = np.zeros_like(index(0)), index(0), index(1)
    for i in range(longest + 1):
        goes_on = equal & bits((lengths > i)[None])  # the near word has a letter here
        longer = added | goes_on
        ends = np.flatnonzero(lengths == i)
        found[ends] = (replaced[ends] & of_length[i]) | (longer[ends] & of_length[i + 1]) | (missing[ends] & of_length[i - 1])
        letter = coded[:, i]
        same = here[letter]
        replaced = (replaced & same) | (goes_on & ~same)
        added, missing, equal = longer & after[letter], (missing & before[letter]) | equal, equal & same
        before, here, after = here, after, index(min(i + 2, longest))
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, count=size))


def near_words(vocabulary: DataFrame, min_letters: int = 7) -> DataFrame:
    """For each word with near ones: their number and the commonest of them, as rows (word, n_near, near_n, near)."""
    size, quarter = F.col("size"), [F.floor(F.col("size") * i / 4).cast("int") for i in range(5)]
    keys = F.array(*(F.xxhash64(size, F.lit(i), F.substring("word", F.lit(1), quarter[i]), F.right("word", size - quarter[i + 1])) for i in range(4)))
    # a pair is found among the keys for the length of its shorter word
    places = (vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
              .filter(size >= min_letters).select("word", "n", "size", keys.alias("keys"))
              .select("*", F.posexplode("keys").alias("side", "group")))
    large = places.groupBy("group").count().filter(F.col("count") > BLOCK).select(
        "group", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.coalesce(F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.lit(0))
    cells = (places.join(large, "group", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n", "size", "side", "keys"))

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        cell, own, words, n, size, side, keys = (list(x) for x in zip(*rows))
        n, side, keys = np.array(n), np.array(side), np.array(keys)
        blocks, ids = np.array([-1 if low == high else o for (_, low, high), o in zip(cell, own)]), {}
        a, b = one_edit_apart(words, np.array([ids.setdefault(c, len(ids)) for c in cell]), blocks)
        shorter = np.array([len(w) for w in words]) == size
        new = (shorter[a] | shorter[b]) & ~((keys[a] == keys[b]) & (np.arange(4) < side[a][:, None])).any(axis=1)
        a, b = a[new], b[new]
        order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
        rank, best = np.argsort(order), np.full(len(words), len(words))
        np.minimum.at(best, a, rank[b])
        near, some = np.bincount(a, minlength=len(words)), np.unique(a)
        best = order[best[some]]
        return pa.RecordBatch.from_arrays([pa.array([words[i] for i in some], pa.string()), pa.array(near[some], pa.int64()), pa.array(n[best], pa.int64()),
                                           pa.array([words[i] for i in best], pa.string())], names=["word", "n_near", "near_n", "near"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole cells, as many at once as fit into one index."""
        held, cell, longest = [], [], 0
        for batch in batches:
            for group, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if cell and cell[0][0] != (group, low, high):
                    if len(cell) > 1:
                        held += cell
                        longest = max(longest, *(len(r[2]) for r in cell))
                        if len(held) > BLOCK or len(held) * longest > 64 * BLOCK:
                            yield compare(held)
                            held, longest = [], 0
                    cell = []
                cell.append(((group, low, high), *row))
        if len(cell) > 1:
            held += cell
        if held:
            yield compare(held)

    by_cell = ["group", "low", "high"]
    return (cells.repartition(*by_cell).sortWithinPartitions(*by_cell)
            .mapInArrow(scan, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.minus")).alias("near_n"), "best.near"))


def group_spellings(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Every word of the texts with the commoner spelling that it is a variant of.

    Words are the runs of Latin letters with at least ``min_letters`` letters that occur ``min_count`` times or more, A to Z in lower
    case. Two words are near if they differ by one added, missing or replaced letter. The ``form`` of a word is
    its commonest near word, the first in code-point order among equals, if that is at least ``factor`` times as common.

    Returns ``word``, ``n`` (occurrences), ``n_near``, ``form``, ``form_n`` and ``root``, where the forms of forms end; a word without a form is its own root.
    Null and empty texts have no words, repeated rows count again, and a table without words gives no rows.
    """
    vocabulary = stage(word_counts(docs, text, min_letters, min_count), "words")
    has_form = F.col("near_n") >= factor * F.col("n")
    words = stage(vocabulary.join(near_words(vocabulary, min_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near")).alias("form"),
        F.when(has_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow tenfold with each form, so few are needed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return words.join(roots.select("word", "root"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
