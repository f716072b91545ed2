"""Remove word passages that occur anywhere else in the corpus.

Hashes of twice as many words come from two neighbours of the level before. Of the short windows inside a long one, that with the
smallest hash stands for it; only where such a short window occurs again are long ones compared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import read_documents
from spark_insights.llm.repeats import Unit, covered, key_of, repeated_spans, word_hashes


def drop_repeated_passages(docs: DataFrame, words: int = 35, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Remove each word covered by a window of ``words`` words that also starts anywhere else.

    Words are separated by ASCII white space. Windows are judged on the input, so all copies
    of a passage go, and windows may overlap each other.

    Returns ``row`` (the input row as a struct), ``kept_text`` (remaining words joined by one space),
    ``n_words`` and ``n_removed``. A null text has no words. Texts shorter than a window stay whole.
    Repeated rows repeat each other's text. Ids may be null or repeated.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    key = key_of(F.col(row_id), whole).alias("key")
    unit = Unit(word_hashes, 1, max(1, words // 6), words)
    spans = repeated_spans(docs.select(key, whole.alias("text")), unit)

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for content, spans in zip(texts, found):
            all_words = content.encode().split()
            kept, at = [], 0
            for start, end in covered(spans, len(all_words)):
                kept += all_words[at:start]
                at = end
            kept += all_words[at:]
            rows.append((b" ".join(kept).decode(), len(all_words), len(all_words) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    return (docs.select(F.struct("*").alias("row"), key, whole.alias("whole")).join(spans, "key", "left")
            .select("row", remove("whole", "spans").alias("found")).select("row", "found.*"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per document, how many lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
