"""Language identification by the probability of a text's words, summed over all ways to cut them into pieces.

The pieces are those of a fixed public vocabulary. Each language has its own piece probabilities; a
forward pass over a word adds up the probabilities of all its segmentations.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import once_per_process, read_documents

#: Letters in a row; longer words are scored in parts.
LONGEST_WORD = 32
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
#: Share of a piece's probability that a language gets without having seen the piece, and the probability of letters in no piece.
UNSEEN, UNKNOWN = 0.1, 1e-9
UNDETERMINED = "und"
#: Chance, before reading it, that a text is noise: letters drawn at random from the language's alphabet.
NOISE = 1e-3
#: Word scores remembered within a task.
MOST_WORDS = 200_000
#: Texts whose new words are scored together.
TEXTS_AT_ONCE = 1000


def codes_of(words: list[str]) -> np.ndarray:
    """Code points of each word, filled up with zeros."""
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


def read_pieces(folder: str | None, name: str = "piece_bpe_32k.model") -> bytes:
    """The vocabulary file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fit_languages(docs: DataFrame, vocabulary: bytes, text: str = "text", lang: str = "lang",
                  docs_per_language: int = 5000) -> dict[str, dict[str, float]]:
    """Piece probabilities of each language, from about ``docs_per_language`` labelled texts of each at most.

    The result has at most one number per language and piece of the vocabulary. Rows without
    text or language are left out.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, docs_per_language / n) for k, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        words: Counter = Counter()
        for batch in batches:
            for language, content in zip(batch["lang"], batch["text"]):
                words.update((language, word) for word in WORD.findall(content.lower()))
        pieces: Counter = Counter()
        for (language, word), n in words.items():
            for piece in cutter.encode(word, out_type=str):
                pieces[language, piece.lstrip("▁")] += n
        yield pd.DataFrame([(*key, n) for key, n in pieces.items() if key[1]], columns=["lang", "piece", "n"])

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, piece string, n long")
    found = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    pieces = found["piece"].unique()
    model = {}
    for language, rows in found.groupby("lang"):
        seen = dict(zip(rows["piece"], rows["n"]))
        total = rows["n"].sum() + UNSEEN * len(pieces)
        model[language] = {p: (seen.get(p, 0) + UNSEEN) / total for p in pieces}
    return model


def alphabet_size(chances: dict[str, float]) -> int:
    """Number of different letters in the pieces that a language has been seen to use."""
    unseen = min(chances.values())
    return len(set("".join([p for p, chance in chances.items() if chance > unseen] or chances)))


class WordScores(dict):
    """Row of each word in ``table``, which holds its log probability in every language."""

    def __init__(self, model: dict[str, dict[str, float]]):
        self.languages = sorted(model)
        pieces = [p for p in next(iter(model.values()), {}) if len(p) <= LONGEST_WORD]
        keys = np.array([self._keys(codes_of([p]), len(p))[0, 0] for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.longest = keys[order], max(map(len, pieces), default=0)
        self.chances = np.array([[model[k][p] for k in self.languages] for p in pieces]).reshape(len(pieces), len(self.languages))[order]
        self.table = np.zeros((0, len(self.languages)))
        self.letter = [-np.log(alphabet_size(model[k])) for k in self.languages]

    @staticmethod
    def _keys(codes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` letters."""
        count = codes.shape[1] - length + 1
        keys = np.full((len(codes), count), length, np.uint64)
        for i in range(length):
            keys = (keys ^ codes[:, i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations, by word and language."""
        codes, sizes = codes_of(words), np.array(list(map(len, words)))
        keys = {n: self._keys(codes, n) for n in range(1, min(self.longest, int(sizes.max())) + 1)}
        upto = np.ones((int(sizes.max()) + 1, len(words), len(self.languages)))
        for end in range(1, len(upto)):
            upto[end] = upto[end - 1] * UNKNOWN
            for length in range(1, min(end, self.longest) + 1):
                key = keys[length][:, end - length]
                at = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
                known = np.flatnonzero(self.keys[at] == key)
                upto[end, known] += upto[end - length, known] * self.chances[at[known]]
        return np.log(upto[sizes, np.arange(len(words))])

    def forget(self) -> None:
        self.clear()
        self.table = np.zeros((0, len(self.languages)))

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, bool]]:
        words = [WORD.findall(t.lower()) if t and any(map(str.isalpha, t)) else [] for t in texts]
        if len(self) > MOST_WORDS:
            self.forget()
        if self.languages and (new := sorted((w for w in set().union(*words) if w not in self), key=len)):
            self.update(zip(new, range(len(self), len(self) + len(new))))
            by_length = (self.forward(list(group)) for _, group in groupby(new, key=len))  # short words take few steps
            self.table = np.concatenate([self.table, *by_length])
        for found in words:
            if not found or not self.languages:
                yield UNDETERMINED, 0.0, False
                continue
            by_word = self.table[np.fromiter(map(self.__getitem__, found), np.int64, len(found))]
            logs = by_word.sum(axis=0)
            best = int(np.argmax(logs))
            noise = self.letter[best] * np.fromiter(map(len, found), np.int64, len(found))
            fits = logs[best] > np.log(NOISE) + noise.sum() or np.mean(by_word[:, best] > noise) >= 0.5
            yield self.languages[best], float(1 / np.exp(logs - logs[best]).sum()), bool(fits)


def language_of(model: dict[str, dict[str, float]], text: Column) -> Column:
    """The most probable language of a text (``lang``), its probability among the languages of the model (``score``) and
    whether the text is in that language at all (``fits``).

    A text fits if its words, all together or at least half of them one by one, are more probable in the language than as random letters, so a long code
    in a short text does no harm. Texts in a language that the model doesn't know mostly don't fit. A text that is null or has no letter is ``und`` with probability 0 and doesn't fit, as is every text under an empty model.
    """
    key = uuid.uuid4().hex

    @F.pandas_udf("lang string, score double, fits boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = once_per_process(key, lambda: WordScores(model))
        for texts in batches:
            yield pd.DataFrame([found for i in range(0, len(texts), TEXTS_AT_ONCE)
                                for found in scores.predict(texts.iloc[i:i + TEXTS_AT_ONCE].tolist())], columns=["lang", "score", "fits"])
        scores.forget()  # the worker may wait long for its next task

    return predict(text)


def predicted_languages(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document; a quarter of them, chosen by their id's checksum, is held out from fitting."""
    docs = read_documents(spark, base_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out), read_pieces(tokenizer_dir))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
