"""Typed extraction from the game event log's JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import EVENT_PROPERTIES, USER_PROPERTIES


def parses(c: str) -> Column:
    """True when the text is well-formed JSON (null text is not)."""
    return F.coalesce(F.try_parse_json(F.col(c)).isNotNull(), F.lit(False))


def int_or_null(c: Column) -> Column:
    """Integer cast of JSON text; blank, missing or non-integral text gives null."""
    return c.try_cast("int")


def number_or_zero(c: Column, dtype: str) -> Column:
    """Numeric cast where blank or missing text means 0."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(0).cast(dtype)).otherwise(c.try_cast(dtype))


def parse_event_log(events: DataFrame) -> DataFrame:
    """Parse both payloads once into structs and classify each row.

    Adds ``up`` / ``ep`` structs, ``install_date``, ``last_channel_touch``,
    ``parsed`` (both payloads are JSON) and ``valid`` (parsed, install date
    known and the event not dated before it). Parsing happens once per row;
    every later field is a struct access, not another JSON pass.
    """
    up = F.from_json("user_properties", USER_PROPERTIES)
    ep = F.from_json("event_properties", EVENT_PROPERTIES)
    out = events.withColumns({
        "parsed": parses("user_properties") & parses("event_properties"),
        "up": up, "ep": ep,
    })
    out = out.withColumns({
        "install_date": F.try_to_date(F.col("up.first_install_date")),
        "last_channel_touch": F.try_element_at(F.col("up.channels_touch"), F.lit(-1)),
    })
    # A missing install date makes the comparison null, which coalesces to False.
    valid = F.col("parsed") & (F.to_date("event_time") >= F.col("install_date"))
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))
