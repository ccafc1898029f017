"""Time helpers that do not depend on the session time zone.

Truncation goes through epoch arithmetic, so an hour or a day is always a UTC
hour or day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as audit producers write them: seconds, optional fraction, zone.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, truncated toward the past."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since 1970-01-01T00:00:00Z."""
    micros = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


def utc_minute(ts: Column | str) -> Column:
    return floor_to_seconds(ts, 60)


def utc_hour(ts: Column | str) -> Column:
    return floor_to_seconds(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_epoch_seconds(seconds: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86_400)).cast("int"))


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text such as ``2024-03-04T00:06:31Z`` to a timestamp; null when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_PATTERN))
