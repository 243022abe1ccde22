"""Jobs over the frame store: frames, detections, tracks and signals of current frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.functions import epoch_text

from drivelog.operators import current, detections, frames as frame_ops, sightings, signals, tracks
from drivelog.sources.tables import read_frames


def current_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recording's current frames: rows of its latest load, all columns."""
    return current.current_frames(read_frames(spark, tables_dir))


def interrupted_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings loaded more than once and the rows their later loads superseded."""
    return current.interrupted_loads(read_frames(spark, tables_dir))


def frame_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's current frame count."""
    return frame_ops.frame_counts(read_frames(spark, tables_dir))


def frame_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's first and last frame position and sequence number."""
    return frame_ops.frame_bounds(read_frames(spark, tables_dir))


def number_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current frames numbered by sequence number within their recording."""
    return frame_ops.number_frames(read_frames(spark, tables_dir))


def frame_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, repeats and backward steps of sequence numbers between neighbouring frames."""
    return frame_ops.frame_sequence_anomalies(read_frames(spark, tables_dir))


def recording_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's time span and effective frame rate."""
    return frame_ops.recording_time_span(read_frames(spark, tables_dir))


def project_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current frames reduced to the four analysed fields."""
    return frame_ops.project_frames(read_frames(spark, tables_dir))


def format_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current frames' car times as UTC text."""
    return frame_ops.format_epoch(read_frames(spark, tables_dir))


def explode_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per perceived object of every current frame."""
    return detections.explode_detections(read_frames(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete detections of current frames."""
    return detections.drop_incomplete(read_frames(spark, tables_dir))


def detection_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per recording and raw type."""
    return detections.detection_class_mix(read_frames(spark, tables_dir))


def class_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object types, their summary labels and detection counts."""
    return detections.class_labels(read_frames(spark, tables_dir))


def late_detections(spark: SparkSession, tables_dir: str, max_lag: float = 0.5) -> DataFrame:
    """Detections lagging more than ``max_lag`` seconds behind their frame."""
    return detections.late_detections(read_frames(spark, tables_dir), max_lag)


def late_detection_rate(spark: SparkSession, tables_dir: str, max_lag: float = 0.5) -> DataFrame:
    """Share of late detections per recording and object type."""
    return detections.late_detection_rate(read_frames(spark, tables_dir), max_lag)


def objects_per_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects counted in every current frame."""
    return detections.objects_per_frame(read_frames(spark, tables_dir))


def reclassified_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object ids seen with more than one type in a recording."""
    return detections.reclassified_objects(read_frames(spark, tables_dir))


def object_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of every (id, type) per recording."""
    return tracks.object_tracks(read_frames(spark, tables_dir))


def multi_frame_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks by way of their first detections, for checks of ``object_tracks``, which is cheaper."""
    return tracks.multi_frame_tracks(tracks.annotate_track_extents(read_frames(spark, tables_dir)))


def annotate_track_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete detections with the extent of their whole track."""
    return tracks.annotate_track_extents(read_frames(spark, tables_dir))


def track_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, frames spanned and detections of every track."""
    return tracks.track_durations(read_frames(spark, tables_dir))


def duplicate_first_frame_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks listed more than once in their first frame."""
    return tracks.duplicate_first_frame_tracks(read_frames(spark, tables_dir))


def filter_class(spark: SparkSession, tables_dir: str, cls: str = "PEDESTRIAN") -> DataFrame:
    """Tracks of one class, numbered in summary order."""
    return tracks.filter_class(read_frames(spark, tables_dir), cls)


def signal_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least two consecutive frames with a signal in view."""
    return signals.signal_intervals(read_frames(spark, tables_dir))


def signal_intervals_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal runs including one-frame runs."""
    return signals.signal_intervals(read_frames(spark, tables_dir), min_frames=1)


def signal_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frames the earlier summary job marked as signal boundaries, numbered per recording."""
    return signals.signal_boundaries(read_frames(spark, tables_dir)).select(
        "record_name", F.col("k").alias("ordinal"), F.col("pos").alias("frame_pos"),
        F.col("seq").alias("sequenceNum"), epoch_text("ts").alias("time_text"),
    )


def legacy_signal_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal intervals paired the way the earlier summary job paired boundaries."""
    return signals.legacy_signal_intervals(read_frames(spark, tables_dir))


def signal_interval_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each signal interval in frames and seconds."""
    return signals.signal_interval_durations(read_frames(spark, tables_dir))


def flag_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each current frame has a signal in view."""
    return signals.flag_signal(read_frames(spark, tables_dir))


def signal_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where signal presence changes between neighbouring frames."""
    return signals.signal_transitions(read_frames(spark, tables_dir))


def signal_value_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per recording and exact signal value."""
    return signals.signal_value_frames(read_frames(spark, tables_dir))


def signal_colour_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal intervals split into runs of one colour, to review light phases."""
    return signals.signal_colour_runs(read_frames(spark, tables_dir))


def find_scenes(
    spark: SparkSession, tables_dir: str, signal: str = "RED", cls: str = "PEDESTRIAN", min_objects: int = 3
) -> DataFrame:
    """Stretches of frames with a given signal and at least so many objects of a type."""
    return signals.find_scenes(read_frames(spark, tables_dir), signal, cls, min_objects)


def signal_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pedestrians, vehicles and bicycles met during each signal interval."""
    return sightings.signal_encounters(read_frames(spark, tables_dir))


def track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of frames where a tracked object vanished before it returned."""
    return sightings.track_gaps(read_frames(spark, tables_dir))


def track_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of the frames in each track's range that show its object."""
    return sightings.track_coverage(read_frames(spark, tables_dir))


def object_appearances(spark: SparkSession, tables_dir: str, max_gap: int = 10) -> DataFrame:
    """Separate appearances of each object, which reused ids merge into one track."""
    return sightings.object_appearances(read_frames(spark, tables_dir), max_gap)


def encounter_map(spark: SparkSession, tables_dir: str, cell: float = 1000) -> DataFrame:
    """Frames driven and objects met per square of the map."""
    return sightings.encounter_map(read_frames(spark, tables_dir), cell)
