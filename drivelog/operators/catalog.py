"""The catalogue of stored recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.functions import is_number
from drivelog.operators.current import LOAD_KEYS


def list_recordings(frames: DataFrame) -> DataFrame:
    """Distinct recording names of the frame store."""
    return frames.select("record_name").distinct()


def recording_catalog(frames: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per stored recording: current size, loads, files, time span and summary presence."""
    ts = F.col("autoDrivingCar.timestampSec")
    timed = F.when(is_number(ts), ts)
    per_load = frames.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("frame_count"),
        F.count_distinct("source_file").alias("files"),
        F.min(timed).alias("first_sec"),
        F.max(timed).alias("last_sec"),
    )
    per_rec = per_load.groupBy("record_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max_by(F.struct("frame_count", "files", "first_sec", "last_sec"), "loaded_at").alias("c"),
    )
    summarized = stored.select("record_name").distinct().withColumn("_s", F.lit(True))
    return per_rec.join(summarized, "record_name", "left").select(
        "record_name",
        F.col("c.frame_count").cast("bigint").alias("frame_count"),
        F.col("loads").cast("bigint").alias("loads"),
        F.col("c.files").cast("bigint").alias("files"),
        F.col("c.first_sec").alias("first_sec"),
        F.col("c.last_sec").alias("last_sec"),
        F.coalesce("_s", F.lit(False)).alias("has_summary"),
    )
