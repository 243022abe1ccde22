"""Object tracks: the first and last sighting of each object, keyed by (id, type) per recording.

Tracks come from a ``groupBy`` over complete detections with min and max, which Spark combines
map-side, so a recording with many detections never lands whole in one task. The aggregation runs
per load and keeps the latest load of each recording afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.functions import epoch_text
from drivelog.operators.current import LOAD_KEYS, keep_latest
from drivelog.operators.detections import DETECTION_COLUMNS, drop_incomplete, load_detections
from drivelog.operators.ordering import group_position
from drivelog.operators.sequence import tasks_for

TRACK_KEYS = ["record_name", "id", "type"]
TRACK_COLUMNS = ["record_name", "id", "type", "start_time", "end_time", "start_frame", "end_frame"]


def track_extents(frames: DataFrame) -> DataFrame:
    """Extent of every (id, type) group of current complete detections, one-frame groups included.

    Columns: record_name, id, type, start_frame, end_frame, start_ts, end_ts, detections.
    """
    per_load = load_detections(frames).groupBy(*LOAD_KEYS, "id", "type").agg(
        F.min("frameID").alias("start_frame"),
        F.max("frameID").alias("end_frame"),
        F.min("timestampSec").alias("start_ts"),
        F.max("timestampSec").alias("end_ts"),
        F.count(F.lit(1)).alias("detections"),
    )
    return keep_latest(per_load, frames).drop("loaded_at")


def object_tracks(frames: DataFrame) -> DataFrame:
    """One row per track seen in more than one frame number, times formatted."""
    return (
        track_extents(frames)
        .where(F.col("start_frame") != F.col("end_frame"))
        .select(
            *TRACK_KEYS,
            epoch_text("start_ts").alias("start_time"),
            epoch_text("end_ts").alias("end_time"),
            "start_frame",
            "end_frame",
        )
    )


def annotate_track_extents(frames: DataFrame) -> DataFrame:
    """Each current complete detection with the frame and time extent of its whole group."""
    extents = track_extents(frames).select(
        *TRACK_KEYS, "start_frame", "end_frame", "start_ts", "end_ts"
    )
    return drop_incomplete(frames).join(extents, TRACK_KEYS).select(
        *DETECTION_COLUMNS, "start_frame", "end_frame", "start_ts", "end_ts"
    )


def multi_frame_tracks(annotated: DataFrame) -> DataFrame:
    """Tracks from annotated detections: each track's first sighting, if it spans frame numbers.

    The detection-level route to the same result as :func:`object_tracks`; a track listed more
    than once in its first frame still gives one row.
    """
    first = annotated.where(
        (F.col("frameID") == F.col("start_frame")) & (F.col("start_frame") != F.col("end_frame"))
    )
    return first.select(
        *TRACK_KEYS,
        epoch_text("start_ts").alias("start_time"),
        epoch_text("end_ts").alias("end_time"),
        "start_frame",
        "end_frame",
    ).distinct()


def track_durations(frames: DataFrame) -> DataFrame:
    """Per track: seconds between its first and last sighting, frames spanned and detections."""
    return (
        track_extents(frames)
        .where(F.col("start_frame") != F.col("end_frame"))
        .select(
            *TRACK_KEYS,
            (F.col("end_ts") - F.col("start_ts")).alias("duration_sec"),
            (F.col("end_frame") - F.col("start_frame") + 1).alias("frames_spanned"),
            F.col("detections").cast("bigint").alias("detections"),
        )
    )


def duplicate_first_frame_tracks(frames: DataFrame) -> DataFrame:
    """Tracks whose object is listed more than once in its first frame number.

    Detections are first counted per (track, frame number), then each track keeps the count at its
    least frame number. Nearly every detection is a group of its own at first, so they are dealt out by track before
    that, into as many tasks as the frames need.
    """
    detections = load_detections(frames).repartition(tasks_for(frames), *LOAD_KEYS, "id", "type")
    per_frame = detections.groupBy(*LOAD_KEYS, "id", "type", "frameID").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_track = per_frame.groupBy(*LOAD_KEYS, "id", "type").agg(
        F.min("frameID").alias("start_frame"),
        F.max("frameID").alias("end_frame"),
        F.min_by("n", "frameID").alias("copies"),
    )
    return (
        keep_latest(per_track, frames)
        .where((F.col("start_frame") != F.col("end_frame")) & (F.col("copies") > 1))
        .select(*TRACK_KEYS, "start_frame", F.col("copies").cast("bigint").alias("copies"))
    )


def number_tracks(tracks: DataFrame, name: str = "position", base: int = 1) -> DataFrame:
    """Number tracks within their recording by start_frame, end_frame, then id (nulls first)."""
    order = [F.col("start_frame").asc_nulls_first(), F.col("end_frame").asc_nulls_first(), F.col("id").asc_nulls_first()]
    return group_position(tracks, ["record_name"], order, name, base)


def filter_class(frames: DataFrame, cls: str = "PEDESTRIAN") -> DataFrame:
    """Tracks of one class (exact, case-sensitive), type dropped, numbered as a summary lists them."""
    tracks = object_tracks(frames).where(F.col("type") == F.lit(cls)).drop("type")
    return number_tracks(tracks).select(
        "record_name", "id", "start_time", "end_time", "start_frame", "end_frame", "position"
    )
