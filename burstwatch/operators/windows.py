"""Time windows, per-window counts and threshold scoring.

Every window is epoch aligned: a window of length ``L`` and slide ``S`` starts at
a multiple of ``S`` seconds since 1970-01-01T00:00:00Z and covers
``[window_start, window_start + L)``. Counting is a plain ``groupBy`` on the
window and the key, which Spark plans as a partial aggregate before the shuffle
and a final one after it, so a hot address costs one row per task and window
in the exchange rather than one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_SECONDS = 30
DEFAULT_THRESHOLD = 50
SQL_THRESHOLD = 10


def _duration(seconds: int) -> str:
    if int(seconds) <= 0:
        raise ValueError(f"window durations must be positive, got {seconds}")
    return f"{int(seconds)} seconds"


def window_column(time_col: str | Column, length_seconds: int, slide_seconds: int | None = None) -> Column:
    """Spark's ``window`` struct for epoch-aligned windows; works in batch and streaming."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    if slide_seconds is None or slide_seconds == length_seconds:
        return F.window(t, _duration(length_seconds))
    if slide_seconds > length_seconds:
        raise ValueError("the slide may not exceed the window length")
    return F.window(t, _duration(length_seconds), _duration(slide_seconds))


def assign_tumbling_window(
    events: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS, time_col: str = "arrival_ts"
) -> DataFrame:
    """Tag each row with ``window_start`` and ``window_end`` of its tumbling window; no aggregation."""
    w = window_column(time_col, seconds)
    return events.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def count_per_window(
    events: DataFrame,
    length_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int | None = None,
    key: str = "source_ip",
    time_col: str = "arrival_ts",
    count_name: str = "hits",
) -> DataFrame:
    """Rows per (window, key): one output row per window and key that has rows."""
    return (
        events.groupBy(window_column(time_col, length_seconds, slide_seconds).alias("w"), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col(key),
            F.col(count_name),
        )
    )


def count_by_ip_window(
    valid: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS, time_col: str = "arrival_ts"
) -> DataFrame:
    """Valid events per source address and tumbling arrival window, as ``hits``."""
    return count_per_window(valid, seconds, None, "source_ip", time_col, "hits")


def sliding_window_count(
    valid: DataFrame,
    length_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = 10,
    time_col: str = "arrival_ts",
) -> DataFrame:
    """Events per address in overlapping windows; each row counts in every window containing it."""
    return count_per_window(valid, length_seconds, slide_seconds, "source_ip", time_col, "hits")


def score_threshold(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD, count_col: str = "hits") -> DataFrame:
    """Add ``score`` = 1 when the count is strictly above ``threshold``, else 0; keeps every row."""
    return counts.withColumn("score", (F.col(count_col) > F.lit(int(threshold))).cast("int"))


def having_min_hits(counts: DataFrame, threshold: int = SQL_THRESHOLD, count_col: str = "total") -> DataFrame:
    """Keep only groups whose count is strictly above ``threshold``."""
    return counts.where(F.col(count_col) > F.lit(int(threshold)))


def count_by_key(events: DataFrame, key: str = "source_ip", count_name: str = "total") -> DataFrame:
    """Rows per key over the whole input."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def window_starts_containing(
    time_col: str | Column, length_seconds: int | Column, slide_seconds: int | Column
) -> Column:
    """Array of the starts (epoch seconds) of every window that contains the row's time.

    Used where window sizes come from data rather than code, e.g. detection rules.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    length = F.lit(length_seconds) if isinstance(length_seconds, int) else length_seconds
    slide = F.lit(slide_seconds) if isinstance(slide_seconds, int) else slide_seconds
    micros = F.unix_micros(t)
    slide_us = slide.cast("bigint") * F.lit(1_000_000)
    length_us = length.cast("bigint") * F.lit(1_000_000)
    last_k = F.floor(micros / slide_us)
    first_k = F.floor((micros - length_us) / slide_us) + F.lit(1)
    return F.transform(F.sequence(first_k, last_k), lambda k: k * slide.cast("bigint"))
