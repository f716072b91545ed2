"""Row-level cleaning: repeats, bounds, group fills and repairs, with step reports.

Group statistics (modes, medians, quantile bounds) are small aggregates
joined back to the rows; the global ones are a single row, so joining them
is a broadcast of one row, never a shuffle of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranks import exact_percentiles, null_safe_join, percentile_columns


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls compare equal."""
    return df.distinct()


def quantile_bounds(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """One row with ``_lo`` and ``_hi``: interpolated quantiles of non-null ``col``."""
    return percentile_columns(df, col, {"_lo": lo, "_hi": hi})


def trim_quantiles(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose ``col`` lies within its [lo, hi] quantiles, inclusive; nulls dropped."""
    bounds = F.broadcast(quantile_bounds(df, col, lo, hi))
    return (df.crossJoin(bounds).where(F.col(col).between(F.col("_lo"), F.col("_hi")))
              .drop("_lo", "_hi"))


def filter_year_range(df: DataFrame, year_col: str, crawl_col: str, first_year: int = 1960,
                      bound_from: DataFrame | None = None) -> DataFrame:
    """Rows with first_year <= year <= (latest crawl year of ``bound_from``) + 1."""
    src = bound_from if bound_from is not None else df
    bound = F.broadcast(src.agg((F.year(F.max(crawl_col)) + 1).alias("_max_year")))
    return (df.crossJoin(bound).where(F.col(year_col).between(F.lit(first_year), F.col("_max_year")))
              .drop("_max_year"))


def group_mode(df: DataFrame, col: str, by: str) -> DataFrame:
    """Commonest non-null ``col`` per ``by`` value (ties to the smallest); columns ``by``, ``_mode``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(by).agg(F.min(F.struct((-F.col("_c")).alias("c"), F.col(col).alias("v")))["v"]
                                  .alias("_mode"))


def fill_group_mode(df: DataFrame, cols, by: str, default: str = "unknown") -> DataFrame:
    """Fill nulls of each column with its commonest value in the row's ``by`` group, else ``default``."""
    out = df
    for c in cols:
        modes = group_mode(df, c, by)
        out = (null_safe_join(out, modes, [by], "left")
               .withColumn(c, F.coalesce(F.col(c), F.col("_mode"), F.lit(default))).drop("_mode"))
    return out.select(*df.columns)


def fill_group_median(df: DataFrame, cols, by: str) -> DataFrame:
    """Fill nulls of each column with the median of non-null values in the row's ``by`` group."""
    out = df
    for c in cols:
        med = exact_percentiles(df, c, [0.5], [by]).select(by, F.col("value").alias("_med"))
        out = (null_safe_join(out, med, [by], "left")
               .withColumn(c, F.coalesce(F.col(c), F.col("_med"))).drop("_med"))
    return out.select(*df.columns)


def set_when_missing(df: DataFrame, conditions: dict[str, str], value) -> DataFrame:
    """Set each column to ``value`` wherever the column it maps to is null, over any value it has."""
    return df.withColumns({c: F.when(F.col(other).isNull(), value).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, other in conditions.items()})


def repair_decimal_shift(c: Column, shift_at: float = 15.0, factor: float = 10.0) -> Column:
    """Values at or above ``shift_at`` lost a decimal point: divide them by ``factor``."""
    return F.when(c >= shift_at, c / factor).otherwise(c)


def repair_ceiling(df: DataFrame, col: str = "ceiling_height", shift_at: float = 15.0,
                   drop_at: float = 7.0) -> DataFrame:
    """Rescale lost-decimal heights, then drop rows still at or above ``drop_at``; nulls stay."""
    fixed = df.withColumn(col, repair_decimal_shift(F.col(col), shift_at))
    return fixed.where(F.col(col).isNull() | (F.col(col) < drop_at))


def floor_type(floor: Column, floors_total: Column) -> Column:
    """'last' if on the top floor (tested first), 'first' on floor 1, else 'other'."""
    return (F.when(floor == floors_total, "last")
             .when(floor == 1, "first")
             .otherwise("other"))


def step_counts(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Rows passing each cumulative step in one pass; ``flags`` map step name to a row predicate.

    Steps apply in order: a row counts for a step when it passes that and all
    earlier predicates. Returns (step, rows, share) with share of the first count.
    """
    names = list(flags)
    conds, acc = [], F.lit(True)
    for name in names:
        acc = acc & F.coalesce(flags[name], F.lit(False))
        conds.append(F.count(F.when(acc, 1)).alias(name))
    row = df.agg(F.count(F.lit(1)).alias("_all"), *conds)
    pairs = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(n).alias("step"), F.col(n).alias("rows"))
                      for i, n in enumerate(names)])
    return (row.select("_all", F.inline(pairs))
               .select("step_no", "step", "rows", (F.col("rows") / F.col("_all")).alias("share")))


def null_counts(df: DataFrame, label: str) -> DataFrame:
    """Null count per column in one pass, long form (stage, column, nulls)."""
    row = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in df.columns])
    return row.select(F.lit(label).alias("stage"), F.inline(pairs))
