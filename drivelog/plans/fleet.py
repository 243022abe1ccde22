"""Fleet-scale estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelog.operators import approx, coverage, driving, proximity
from drivelog.sources.tables import read_drives, read_frames


def approx_distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct objects per recording."""
    return approx.approx_distinct_objects(read_frames(spark, tables_dir))


def approx_track_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail track durations per reported class."""
    return approx.approx_track_duration_quantiles(read_frames(spark, tables_dir))


def sample_frames(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of current frames."""
    return approx.sample_frames(read_frames(spark, tables_dir), fraction, seed)


def fleet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours driven and encounters of the fleet and of each car, area and route."""
    return driving.fleet_report(read_frames(spark, tables_dir), read_drives(spark, tables_dir))


def hard_braking(spark: SparkSession, tables_dir: str, min_drop: float = 5, min_rate: float = 3) -> DataFrame:
    """Where cars braked hard, with the signal and the road users then in view."""
    return driving.hard_braking(read_frames(spark, tables_dir), min_drop, min_rate)


def select_test_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small set of recordings that together show every traffic situation the fleet has met."""
    return coverage.select_recordings(read_frames(spark, tables_dir))


def nearest_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The other recording that passed closest to each recording, and where."""
    return proximity.nearest_drives(read_frames(spark, tables_dir))
