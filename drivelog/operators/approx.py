"""Approximate and sampled results for fleet-scale reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.operators.current import LOAD_KEYS, current_frames, keep_latest
from drivelog.operators.detections import load_detections
from drivelog.operators.tracks import track_durations
from drivelog.schema import REPORTED_CLASSES

# Relative standard deviation of the distinct-count sketch (HyperLogLog++ with 2^14 registers).
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_objects(frames: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (id, type) pairs among each recording's complete detections."""
    per_load = load_detections(frames).groupBy(*LOAD_KEYS).agg(
        F.approx_count_distinct(F.struct("id", "type"), rsd).alias("approx_objects")
    )
    return keep_latest(per_load, frames).select(
        "record_name", F.col("approx_objects").cast("bigint").alias("approx_objects")
    )


def approx_track_duration_quantiles(frames: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile track duration of each reported class."""
    d = track_durations(frames).where(F.col("type").isin(*REPORTED_CLASSES))
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("type").agg(F.count(F.lit(1)).alias("tracks"), q.alias("q")).select(
        "type",
        F.col("tracks").cast("bigint").alias("tracks"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def sample_frames(frames: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of current frames, each kept with probability ``fraction``.

    The decision hashes the frame's document id with the seed, so it does not depend on
    partitioning or on which task re-runs after a failure.
    """
    mask = (1 << 53) - 1
    u = F.xxhash64(F.col("doc_id"), F.lit(seed)).bitwiseAND(F.lit(mask)) / F.lit(float(1 << 53))
    return current_frames(frames).where(u < F.lit(fraction))
