"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Settlement-type phrases removed from place names, longest first so that a
# long phrase is not split by a shorter one.
SETTLEMENT_PHRASES = [
    "городской посёлок",
    "посёлок городского типа",
    "поселок городского типа",
    "посёлок станции",
    "поселок станции",
    "садовое товарищество",
    "коттеджный посёлок",
    "посёлок",
    "поселок",
    "деревня",
    "село",
]


def strip_ws(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def remove_phrases(c: Column, phrases) -> Column:
    """Drop whole-word phrases ignoring case (Unicode-aware word boundaries)."""
    ordered = sorted(phrases, key=len, reverse=True)
    pattern = r"(?iU)\b(?:" + "|".join(p.replace(" ", r"\s+") for p in ordered) + r")\b"
    return F.regexp_replace(c, pattern, "")


def normalize_name(c, phrases=SETTLEMENT_PHRASES) -> Column:
    """Canonical name: phrases removed, outer space stripped, lower case; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_ws(remove_phrases(c, phrases)))


def parse_decimal_comma(df: DataFrame, cols) -> DataFrame:
    """``"3,58"`` to 3.58 for each listed text column."""
    return df.withColumns({c: F.translate(F.col(c), ",", ".").try_cast("double") for c in cols})


def extract_street(c) -> Column:
    """Second comma-separated field of an address without outer space; null if absent or blank."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(strip_ws(F.try_element_at(F.split(c, ","), F.lit(2))), F.lit(""))


def price_range_midpoint(c, prefix: str) -> Column:
    """For text that starts with ``prefix`` in any letter case: the midpoint of its range ``a–b`` or its single number."""
    c = F.col(c) if isinstance(c, str) else c
    prices = F.regexp_extract_all(c, F.lit(r"(\d+)")).cast("array<double>")
    return F.when(F.lower(c).startswith(prefix.lower()), (F.array_min(prices) + F.array_max(prices)) / 2)
