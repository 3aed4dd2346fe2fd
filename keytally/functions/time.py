"""Zone-free UTC time bucketing.

The buckets are computed from epoch microseconds, so results never depend on
the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(c: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(c))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC clock hour containing the timestamp."""
    return utc_floor(c, 3600)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_utc(c: Column | str, *patterns: str) -> Column:
    """Parse a string with the first matching datetime pattern, read as UTC.

    A ``+0000`` offset is appended and parsed with ``Z`` so the session time
    zone cannot shift the result.  Unparseable strings give NULL.
    """
    value = _col(c)
    parsed = [F.try_to_timestamp(F.concat(value, F.lit("+0000")), F.lit(p + "Z")) for p in patterns]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
