"""Date and time expressions on zone-less timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1e6)


def elapsed_days(start, end) -> Column:
    """Whole elapsed days, floored: 23 hours is day 0 and minus one hour is day -1."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def week_start(c) -> Column:
    """Monday that starts the ISO week of a date or timestamp."""
    return F.trunc(F.to_date(col(c)), "week")


def month_start(c) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def weekday(c) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(col(c))


def hour_floor(c) -> Column:
    """Start of the left-closed hour containing a timestamp_ntz."""
    ts = col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
