"""Detection operators: the objects perceived in each frame, one row per array element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelog.functions import class_label, is_number
from drivelog.operators.current import LOAD_KEYS, current_frames, keep_latest
from drivelog.schema import REPORTED_CLASSES

DETECTION_COLUMNS = ["record_name", "frame_pos", "elem_pos", "frameID", "id", "type", "timestampSec"]


def _explode(frames: DataFrame, keep_load: bool) -> DataFrame:
    """One row per element of each frame's object array; a null or empty array gives none."""
    extra = list(LOAD_KEYS[1:]) if keep_load else []
    return frames.select(
        "record_name",
        *extra,
        "frame_pos",
        F.col("sequenceNum").alias("frameID"),
        F.posexplode("object").alias("elem_pos", "d"),
    ).select(
        "record_name",
        *extra,
        "frame_pos",
        "elem_pos",
        "frameID",
        F.col("d.id").alias("id"),
        F.col("d.type").alias("type"),
        F.col("d.timestampSec").alias("timestampSec"),
    )


def complete(df: DataFrame) -> DataFrame:
    """Keep detections whose frame number, id, type and time are present (time not NaN)."""
    return df.where(
        F.col("frameID").isNotNull()
        & F.col("id").isNotNull()
        & F.col("type").isNotNull()
        & is_number("timestampSec")
    )


def objects_seen() -> Column:
    """The distinct (id, type) pairs of a frame's complete detections, without exploding the frame."""
    seen = F.filter("object", lambda d: d["id"].isNotNull() & d["type"].isNotNull() & is_number(d["timestampSec"]))
    pairs = F.array_distinct(F.transform(seen, lambda d: F.struct(d["id"].alias("id"), d["type"].alias("type"))))
    return F.when(F.col("sequenceNum").isNotNull() & F.col("object").isNotNull(), pairs).otherwise(F.array())


def explode_detections(frames: DataFrame) -> DataFrame:
    """One row per perceived object in every current frame, values unchanged."""
    return _explode(current_frames(frames), keep_load=False)


def drop_incomplete(frames: DataFrame) -> DataFrame:
    """The complete detections of current frames."""
    return complete(explode_detections(frames))


def load_detections(frames: DataFrame) -> DataFrame:
    """Complete detections of every load, keyed by (record_name, loaded_at).

    Aggregations over detections run on this and keep the latest load afterwards, so the frames
    are never shuffled just to find the current ones. Frames without a sequence number or without
    objects are filtered at the scan.
    """
    usable = frames.where(F.col("sequenceNum").isNotNull() & (F.size("object") > 0))
    return complete(_explode(usable, keep_load=True))


def detection_class_mix(frames: DataFrame) -> DataFrame:
    """Each recording's detections by exact raw type (null type is one group), with their share."""
    per_load = (
        _explode(frames.where(F.size("object") > 0), keep_load=True)
        .groupBy(*LOAD_KEYS, "type")
        .agg(F.count(F.lit(1)).alias("detections"))
    )
    current = keep_latest(per_load, frames)
    total = F.sum("detections").over(Window.partitionBy("record_name"))
    return current.select(
        "record_name",
        "type",
        F.col("detections").cast("bigint").alias("detections"),
        (F.col("detections") / total).alias("share"),
    )


def class_labels(frames: DataFrame) -> DataFrame:
    """Each non-null object type of current frames, its summary label and how often it occurs."""
    per_load = (
        _explode(frames.where(F.size("object") > 0), keep_load=True)
        .where(F.col("type").isNotNull())
        .groupBy(*LOAD_KEYS, "type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counted = keep_latest(per_load, frames).groupBy("type").agg(F.sum("n").alias("detections"))
    label = class_label("type")
    return counted.select(
        "type",
        label.alias("label"),
        F.concat(label, F.lit("_count")).alias("count_column"),
        F.col("type").isin(*REPORTED_CLASSES).alias("reported"),
        F.col("detections").cast("bigint").alias("detections"),
    )


def _timed_detections(frames: DataFrame) -> DataFrame:
    """Complete detections of current frames that have a time, with how far they lag behind it."""
    timed = current_frames(frames).where(is_number(F.col("autoDrivingCar.timestampSec")))
    det = timed.select(
        "record_name",
        "frame_pos",
        F.col("sequenceNum").alias("frameID"),
        F.col("autoDrivingCar.timestampSec").alias("frame_ts"),
        F.posexplode("object").alias("elem_pos", "d"),
    ).select(
        "record_name",
        "frame_pos",
        "elem_pos",
        "frameID",
        "frame_ts",
        F.col("d.id").alias("id"),
        F.col("d.type").alias("type"),
        F.col("d.timestampSec").alias("timestampSec"),
    )
    return complete(det).withColumn("lag_sec", F.col("frame_ts") - F.col("timestampSec"))


def late_detections(frames: DataFrame, max_lag: float = 0.5) -> DataFrame:
    """Complete detections whose own time lags more than ``max_lag`` seconds behind their frame."""
    return _timed_detections(frames).where(F.col("lag_sec") > F.lit(max_lag)).select(
        "record_name", "frame_pos", "elem_pos", "id", "type", "lag_sec"
    )


def late_detection_rate(frames: DataFrame, max_lag: float = 0.5) -> DataFrame:
    """Per recording and exact type: detections whose lag is known, and how many of them are late."""
    late = F.count_if(F.col("lag_sec") > F.lit(max_lag))
    return (
        _timed_detections(frames)
        .groupBy("record_name", "type")
        .agg(F.count(F.lit(1)).alias("detections"), late.alias("late"))
        .withColumn("share", F.col("late") / F.col("detections"))
    )


def objects_per_frame(frames: DataFrame) -> DataFrame:
    """Per current frame: array elements, complete elements and distinct complete (id, type) pairs.

    Counted with higher-order functions on the frame's own array, so no shuffle is needed.
    """
    obj = F.coalesce(F.col("object"), F.array())
    ok = F.filter(
        obj,
        lambda d: d["id"].isNotNull() & d["type"].isNotNull() & d["timestampSec"].isNotNull()
        & ~F.isnan(d["timestampSec"]),
    )
    pairs = F.array_distinct(F.transform(ok, lambda d: F.struct(d["id"].alias("id"), d["type"].alias("type"))))
    return current_frames(frames).select(
        "record_name",
        "frame_pos",
        F.size(obj).cast("bigint").alias("detections"),
        F.size(ok).cast("bigint").alias("complete"),
        F.size(pairs).cast("bigint").alias("distinct_objects"),
    )


def reclassified_objects(frames: DataFrame) -> DataFrame:
    """Object ids that carried more than one exact type within a recording's complete detections."""
    per_type = load_detections(frames).groupBy(*LOAD_KEYS, "id", "type").agg(F.count(F.lit(1)).alias("n"))
    current = keep_latest(per_type, frames)
    by_id = current.groupBy("record_name", "id").agg(
        F.sort_array(F.collect_list("type")).alias("types"),
        F.sum("n").alias("detections"),
    )
    return by_id.where(F.size("types") > 1).select(
        "record_name", "id", "types", F.col("detections").cast("bigint").alias("detections")
    )
