"""Sliding-window statistics on record time.

Windows are ``length`` long and start every ``slide`` at multiples of ``slide``
since the epoch; they include their start and exclude their end, so with the
default 30 s every 10 s each entry lies in three windows. The same functions
run on batch and streaming DataFrames; streams add a watermark first (see
:mod:`tracefold.streaming.windows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "10 seconds"
# HLL sketch size: 2^12 registers, about 1.6% relative standard error; small
# sets stay in the sketch's exact list mode.
HLL_LG_CONFIG_K = 12


def _window(ts: str, length: str, slide: str):
    return F.window(F.col(ts), length, slide)


def window_counts(
    entries: DataFrame, ts: str = "ts", length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, counted: Column | None = None
) -> DataFrame:
    """``(window_start, window_end, fingerprint, count)`` for windows with at least one entry.

    ``counted`` is the aggregate to report where a row stands for several entries.
    """
    count = F.count(F.lit(1)) if counted is None else counted
    grouped = entries.groupBy(_window(ts, length, slide).alias("w"), "fingerprint").agg(count.alias("count"))
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "fingerprint", "count"
    )


def window_distinct_fingerprints(counts: DataFrame) -> DataFrame:
    """``(window_start, window_end, entries, fingerprints)`` from per-fingerprint window counts.

    Distinct traces per window are counted exactly as the number of
    (window, fingerprint) groups, which also works downstream of a stream where
    distinct aggregates are not allowed.
    """
    return counts.groupBy("window_start", "window_end").agg(
        F.sum("count").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("fingerprints")
    )


def window_fingerprint_sketches(
    entries: DataFrame, ts: str = "ts", length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, lg_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """One HLL sketch of the fingerprints per window: bounded memory whatever the window holds."""
    sketched = entries.groupBy(_window(ts, length, slide).alias("w")).agg(
        F.hll_sketch_agg(F.col("fingerprint"), lg_k).alias("sketch")
    )
    return sketched.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sketch")


def estimate_window_sketches(sketches: DataFrame) -> DataFrame:
    """``(window_start, window_end, approx_fingerprints)`` from window sketches."""
    return sketches.select(
        "window_start", "window_end", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_fingerprints")
    )


def approx_distinct_per_window(entries: DataFrame, ts: str = "ts", **kw) -> DataFrame:
    """Estimated distinct traces per window."""
    return estimate_window_sketches(window_fingerprint_sketches(entries, ts, **kw))
