"""Per-frame and per-recording operators over current frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.functions import epoch_text, is_number
from drivelog.operators.current import LOAD_KEYS, current_frames
from drivelog.operators.ordering import group_position
from drivelog.operators.sequence import BLOCK_SIZE, with_previous


def _latest(per_load: DataFrame, cols: list[str]) -> DataFrame:
    """From one row per (record_name, loaded_at), keep the latest load's values per recording."""
    picked = F.max_by(F.struct(*cols), "loaded_at").alias("_v")
    return per_load.groupBy("record_name").agg(picked).select("record_name", "_v.*")


def frame_counts(frames: DataFrame) -> DataFrame:
    """Each recording's number of current frames, empty and repeated frames included.

    Rows are counted per load (combined map-side) and the latest load's count is kept, so only
    one small row per load is shuffled.
    """
    per_load = frames.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("frame_count"))
    return _latest(per_load, ["frame_count"]).select(
        "record_name", F.col("frame_count").cast("bigint").alias("frame_count")
    )


def frame_bounds(frames: DataFrame) -> DataFrame:
    """Each recording's least and greatest current frame position and sequence number."""
    per_load = frames.groupBy(*LOAD_KEYS).agg(
        F.min("frame_pos").alias("min_pos"),
        F.max("frame_pos").alias("max_pos"),
        F.min("sequenceNum").alias("min_seq"),
        F.max("sequenceNum").alias("max_seq"),
    )
    return _latest(per_load, ["min_pos", "max_pos", "min_seq", "max_seq"])


def recording_time_span(frames: DataFrame) -> DataFrame:
    """Each recording's first and last car time, duration and effective frame rate."""
    ts = F.col("autoDrivingCar.timestampSec")
    timed = F.when(is_number(ts), ts)
    per_load = frames.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(timed).alias("timed_frames"),
        F.min(timed).alias("first_sec"),
        F.max(timed).alias("last_sec"),
    )
    out = _latest(per_load, ["frames", "timed_frames", "first_sec", "last_sec"])
    duration = F.col("last_sec") - F.col("first_sec")
    return out.select(
        "record_name",
        F.col("frames").cast("bigint").alias("frames"),
        F.col("timed_frames").cast("bigint").alias("timed_frames"),
        "first_sec",
        "last_sec",
        duration.alias("duration_sec"),
        F.when(duration != 0, (F.col("timed_frames") - 1) / duration).alias("fps"),
    )


def number_frames(frames: DataFrame) -> DataFrame:
    """Each current frame's 0-based rank in its recording by sequenceNum (nulls last), then frame_pos.

    For sources whose file order cannot be trusted. A recorder may repeat one sequence number
    over many frames, so the rank comes from a range-partitioned sort rather than from buckets
    of sequence numbers.
    """
    cur = current_frames(frames).select("record_name", "frame_pos", "sequenceNum")
    order = [F.col("sequenceNum").asc_nulls_last(), F.col("frame_pos").asc()]
    return group_position(cur, ["record_name"], order, "ordinal").select(
        "record_name", "frame_pos", "sequenceNum", "ordinal"
    )


def frame_sequence_anomalies(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Dropped, repeated and backward sequence numbers between neighbouring current frames.

    A pair of adjacent frames (frame_pos order) where either sequence number is null is skipped.
    """
    cur = current_frames(frames).select("record_name", "frame_pos", "sequenceNum")
    paired = with_previous(cur, ["record_name"], "frame_pos", ["sequenceNum"], "prev", block_size)
    prev_seq = F.col("prev.sequenceNum")
    diff = F.col("sequenceNum") - prev_seq
    kind = (
        F.when(diff > 1, F.lit("gap"))
        .when(diff == 0, F.lit("repeat"))
        .when(diff < 0, F.lit("backward"))
    )
    return paired.where(prev_seq.isNotNull() & F.col("sequenceNum").isNotNull() & (diff != 1)).select(
        "record_name",
        "frame_pos",
        prev_seq.alias("prev_seq"),
        F.col("sequenceNum").alias("seq"),
        kind.alias("kind"),
        F.when(diff > 1, diff - 1).otherwise(F.lit(0)).cast("bigint").alias("missing"),
    )


def project_frames(frames: DataFrame) -> DataFrame:
    """Each current frame reduced to the four fields the analytics use, values unchanged."""
    return current_frames(frames).select(
        "record_name",
        "frame_pos",
        F.col("autoDrivingCar.timestampSec").alias("timestamp"),
        F.col("trafficSignal.currentSignal").alias("signal"),
        F.col("sequenceNum").alias("frameID"),
        "object",
    )


def format_epoch(frames: DataFrame) -> DataFrame:
    """Each current frame's car time as UTC ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    return current_frames(frames).select(
        "record_name", "frame_pos", epoch_text(F.col("autoDrivingCar.timestampSec")).alias("time_text")
    )


def fleet_totals(frames: DataFrame, tracks: DataFrame, intervals: DataFrame, counts: DataFrame) -> DataFrame:
    """One row of fleet-wide totals; each input is aggregated to one row and the rows are joined."""
    obj = F.coalesce(F.col("object"), F.array())
    ok = F.filter(
        obj,
        lambda d: d["id"].isNotNull() & d["type"].isNotNull() & d["timestampSec"].isNotNull()
        & ~F.isnan(d["timestampSec"]),
    )
    per_load = frames.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size(obj)).alias("det"),
        F.sum(F.when(F.col("sequenceNum").isNotNull(), F.size(ok)).otherwise(0)).alias("cdet"),
    )
    per_rec = per_load.groupBy("record_name").agg(
        F.sum("rows").alias("rows"),
        F.max_by(F.struct("rows", "det", "cdet"), "loaded_at").alias("cur"),
    )
    totals = per_rec.agg(
        F.count(F.lit(1)).alias("recordings"),
        F.sum("cur.rows").alias("frames"),
        (F.sum("rows") - F.sum("cur.rows")).alias("superseded_rows"),
        F.sum("cur.det").alias("detections"),
        F.sum("cur.cdet").alias("complete_detections"),
    )
    k = F.lit(1).alias("_k")
    out = (
        totals.select("*", k)
        .join(tracks.agg(F.count(F.lit(1)).alias("tracks")).select("*", k), "_k")
        .join(intervals.agg(F.count(F.lit(1)).alias("signal_intervals")).select("*", k), "_k")
        .join(counts.agg(F.sum("object_encounter_count").alias("encounters")).select("*", k), "_k")
    )
    cols = [
        "recordings", "frames", "superseded_rows", "detections",
        "complete_detections", "tracks", "signal_intervals", "encounters",
    ]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
