"""Column expressions for normalising raw source values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation next to the scans and filters that use it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter times come as 'yyyy-MM-dd HH:mm:ss', the same with a fraction of a
# second, or 'yyyy-MM-dd' for midnight. Anything else is rejected.
METER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"

# Leading or trailing Unicode white space: spaces, tabs, no-break spaces.
EDGE_WHITESPACE_PATTERN = r"(?U)^\s+|\s+$"


def utc_literal(time: dt.datetime) -> Column:
    """A naive UTC time as a timestamp, whatever time zone the calling process is in."""
    return F.lit(time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number and treats
    NaN = NaN as true, which would otherwise leak into comparisons."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clamp_output(c: Column | str) -> Column:
    """Negative output (idle consumption, -0.0) becomes 0.0; NULL and NaN
    become NULL; there is no upper bound."""
    c = nan_to_null(c)
    return F.when(c <= 0, F.lit(0.0)).otherwise(c)


def knots_to_ms(c: Column | str, factor: float) -> Column:
    """Observed wind speed in knots to metres per second; NaN becomes NULL."""
    return nan_to_null(c) * F.lit(float(factor))


def parse_meter_time(c: Column | str) -> Column:
    """Meter time text as a UTC timestamp (session zone UTC), else NULL.

    The layout is checked first so that forms the cast would also accept
    (ISO 'T' separators, single-digit fields) are rejected like other junk;
    impossible dates fail the cast and give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(METER_TIME_PATTERN), F.try_to_timestamp(c))


def decode_packed_time(gdate: Column | str, gtime: Column | str) -> Column:
    """UTC timestamp from a yyyymmdd date and an hhmm time.

    2400 is midnight at the start of the next day. NULL when the date is not
    a real date or the time is negative, above 2400 or has minutes above 59.
    """
    gdate, gtime = _col(gdate), _col(gtime)
    day = F.try_to_timestamp(gdate.cast("string"), F.lit("yyyyMMdd"))
    valid_time = gtime.between(0, 2400) & ((gtime % 100) <= 59)
    offset = F.make_dt_interval(
        F.lit(0), (gtime / 100).cast("int"), (gtime % 100).cast("int"), F.lit(0)
    )
    return F.when(valid_time & gdate.between(10000101, 99991231), day + offset)


def shift_minutes(c: Column | str, minutes: int) -> Column:
    """Move a timestamp by whole minutes (exact UTC arithmetic)."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))


def shift_hours(c: Column | str, hours: int) -> Column:
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(int(hours)), F.lit(0), F.lit(0))


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE_PATTERN, "")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(60_000_000.0)).cast("long")


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(3_600_000_000.0)).cast("long")


def month_label(c: Column | str) -> Column:
    """'yyyy-MM' of a UTC timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of a group; NULL if either side never varies, where ``corr``
    divides by zero."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
