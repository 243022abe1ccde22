"""Traffic-signal operators: which frames show a signal, and the runs of frames that do.

A frame has a signal when ``trafficSignal.currentSignal`` is non-null and not exactly ``"None"``
(``""``, ``"UNKNOWN"`` and lower-case values count). A run is a maximal stretch of adjacent
current frames, in ``frame_pos`` order, that all have a signal; colour changes and gaps in
sequence number or time do not split it. Runs are found per block of positions and stitched,
so a long recording is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelog.functions import epoch_text, has_signal, is_number
from drivelog.operators.current import LOAD_KEYS, current_frames, keep_latest, loads_to_keep
from drivelog.operators.detections import objects_seen
from drivelog.operators.sequence import BLOCK_SIZE, block_of, carried_forward, ordinal, runs, with_neighbours
from drivelog.schema import MIN_SIGNAL_FRAMES

INTERVAL_COLUMNS = ["record_name", "start_pos", "end_pos", "start_frame", "end_frame", "start_time", "end_time"]


def signal_frames(frames: DataFrame) -> DataFrame:
    """Every frame (all loads) projected to the few scalars that signal work needs."""
    return frames.select(
        *LOAD_KEYS,
        "frame_pos",
        F.col("sequenceNum").alias("seq"),
        F.col("autoDrivingCar.timestampSec").alias("ts"),
        has_signal(F.col("trafficSignal.currentSignal")).alias("indicator"),
    )


def signal_runs(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Runs of equal signal presence (both with and without a signal) over current frames.

    Columns: record_name, loaded_at, indicator, start_pos, end_pos, frames, start_seq, end_seq,
    start_ts, end_ts, at_start, at_end.
    """
    return runs(
        signal_frames(frames), LOAD_KEYS, "frame_pos", "indicator", ["seq", "ts"], block_size,
        keep=loads_to_keep(frames),
    )


def intervals_of_runs(r: DataFrame) -> DataFrame:
    """Signal runs (from :func:`signal_runs`) as interval rows with formatted times."""
    return r.select(
        "record_name",
        "start_pos",
        "end_pos",
        F.col("start_seq").alias("start_frame"),
        F.col("end_seq").alias("end_frame"),
        epoch_text("start_ts").alias("start_time"),
        epoch_text("end_ts").alias("end_time"),
    )


def signal_intervals(
    frames: DataFrame, min_frames: int = MIN_SIGNAL_FRAMES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """One row per signal run of at least ``min_frames`` current frames.

    The start and end columns come from the run's first and last frame (their sequence number and
    car time), not from the least and greatest values inside the run.
    """
    r = signal_runs(frames, block_size).where((F.col("indicator") == 1) & (F.col("frames") >= min_frames))
    return intervals_of_runs(r)


def signal_interval_durations(
    frames: DataFrame, min_frames: int = MIN_SIGNAL_FRAMES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """How long each signal interval lasted: frames in it and seconds between its end frames."""
    r = signal_runs(frames, block_size).where((F.col("indicator") == 1) & (F.col("frames") >= min_frames))
    seconds = F.when(is_number("start_ts") & is_number("end_ts"), F.col("end_ts") - F.col("start_ts"))
    return r.select(
        "record_name",
        "start_pos",
        F.col("frames").cast("bigint").alias("frames"),
        seconds.alias("seconds"),
    )


def signal_boundaries(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The frames the earlier summary job marked as signal boundaries, numbered ``k`` from 0 per recording.

    A run of two or more frames gives two boundaries (its first and last frame); a one-frame run
    gives one boundary when it lies strictly inside the recording, or when it is the recording's
    only frame, and none at either edge. Columns: record_name, pos, seq, ts, k.
    """
    r = signal_runs(frames, block_size).where(F.col("indicator") == 1)
    single = F.col("frames") == 1
    counted = ~single | (~F.col("at_start") & ~F.col("at_end")) | (F.col("at_start") & F.col("at_end"))
    first = F.when(
        counted,
        F.struct(F.col("start_pos").alias("pos"), F.col("start_seq").alias("seq"), F.col("start_ts").alias("ts")),
    )
    last = F.when(
        ~single, F.struct(F.col("end_pos").alias("pos"), F.col("end_seq").alias("seq"), F.col("end_ts").alias("ts"))
    )
    # Each run gives its one or two boundary frames in one pass over the runs.
    points = F.filter(F.array(first, last), lambda p: p.isNotNull())
    bounds = r.select("record_name", F.explode(points).alias("b")).select("record_name", "b.*")
    return ordinal(bounds, ["record_name"], [block_of("pos", block_size)], [F.col("pos")], "k")


def legacy_signal_intervals(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Signal intervals as the earlier summary job paired them, mis-pairings included.

    That job paired boundary frames (see :func:`signal_boundaries`) in frame order, first
    with second, third with fourth. So a one-frame run in mid-recording shifts the pairing of
    every later boundary; an unpaired last boundary is dropped.
    """
    bounds = signal_boundaries(frames, block_size)
    point = F.struct("pos", "seq", "ts")
    pairs = (
        bounds.groupBy("record_name", F.floor(F.col("k") / 2).alias("pair"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by(point, "k").alias("a"),
            F.max_by(point, "k").alias("b"),
        )
        .where(F.col("n") == 2)
    )
    return pairs.select(
        "record_name",
        F.col("a.pos").alias("start_pos"),
        F.col("b.pos").alias("end_pos"),
        F.col("a.seq").alias("start_frame"),
        F.col("b.seq").alias("end_frame"),
        epoch_text("a.ts").alias("start_time"),
        epoch_text("b.ts").alias("end_time"),
    )


def flag_signal(frames: DataFrame) -> DataFrame:
    """Every current frame with its signal value and whether a signal is in view."""
    signal = F.col("trafficSignal.currentSignal")
    return current_frames(frames).select(
        "record_name", "frame_pos", signal.alias("signal"), has_signal(signal).alias("indicator")
    )


def signal_transitions(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every current frame with flags for a change of signal presence before and after it.

    ``section_start`` is 1 when the previous current frame exists and differs in having a signal;
    ``section_end`` likewise for the next.
    """
    shown = signal_frames(current_frames(frames)).select("record_name", "frame_pos", "indicator")
    differs = lambda side: F.coalesce((F.col(side) != F.col("indicator")).cast("int"), F.lit(0))
    return with_neighbours(shown, ["record_name"], "frame_pos", "indicator", block_size).select(
        "record_name",
        "frame_pos",
        "indicator",
        differs("prev_indicator").alias("section_start"),
        differs("next_indicator").alias("section_end"),
    )


def signal_value_frames(frames: DataFrame) -> DataFrame:
    """Each recording's current frames counted by exact signal value, with their share."""
    per_load = frames.groupBy(*LOAD_KEYS, F.col("trafficSignal.currentSignal").alias("signal")).agg(
        F.count(F.lit(1)).alias("frames")
    )
    current = keep_latest(per_load, frames)
    total = F.sum("frames").over(Window.partitionBy("record_name"))
    return current.select(
        "record_name",
        "signal",
        F.col("frames").cast("bigint").alias("frames"),
        (F.col("frames") / total).alias("share"),
    )


def signal_colour_runs(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each signal interval split into runs of one exact signal value, one-frame runs included.

    A colour run takes the interval that started last at or before it, and is dropped when that
    interval ended earlier: it then belongs to a stretch too short to be an interval.
    """
    signal = F.col("trafficSignal.currentSignal")
    shown = frames.select(
        *LOAD_KEYS,
        "frame_pos",
        F.col("sequenceNum").alias("seq"),
        F.col("autoDrivingCar.timestampSec").alias("ts"),
        F.when(has_signal(signal) == 1, signal).otherwise("None").alias("signal"),
    )
    colours = runs(shown, LOAD_KEYS, "frame_pos", "signal", ["seq", "ts"], block_size, keep=loads_to_keep(frames))
    intervals = signal_intervals(frames, block_size=block_size).select(
        "record_name", "start_pos", F.struct(F.col("start_pos").alias("first"), F.col("end_pos").alias("last")).alias("interval")
    )
    within = carried_forward(
        colours.where(F.col("signal") != "None").join(intervals, ["record_name", "start_pos"], "left"),
        ["record_name"], "start_pos", "interval", block_size,
    )
    seconds = F.when(is_number("start_ts") & is_number("end_ts"), F.col("end_ts") - F.col("start_ts"))
    return within.where(F.col("start_pos") <= F.col("interval.last")).select(
        "record_name",
        F.col("interval.first").alias("interval_pos"),
        "signal",
        "start_pos",
        "end_pos",
        F.col("start_seq").alias("start_frame"),
        F.col("end_seq").alias("end_frame"),
        F.col("frames").cast("bigint").alias("frames"),
        seconds.alias("seconds"),
    )


def find_scenes(
    frames: DataFrame, signal: str, cls: str, min_objects: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Stretches of two or more adjacent frames with this signal and at least ``min_objects`` objects of a type.

    Objects are counted by distinct id among a frame's complete detections; signal and type are
    compared exactly.
    """
    if min_objects < 1:
        raise ValueError(f"min_objects must be at least 1, not {min_objects}")
    objects = F.size(F.filter(objects_seen(), lambda o: o["type"] == cls)).cast("bigint")
    shown = frames.select(*LOAD_KEYS, "frame_pos", F.col("sequenceNum").alias("seq"), "trafficSignal", objects.alias("objects"))
    match = (F.col("trafficSignal.currentSignal") == signal) & (F.col("objects") >= min_objects)
    shown = shown.withColumn("match", F.coalesce(match, F.lit(False)))
    scenes = runs(shown, LOAD_KEYS, "frame_pos", "match", ["seq"], block_size, keep=loads_to_keep(frames), peaks=["objects"])
    return scenes.where(F.col("match") & (F.col("frames") > 1)).select(
        "record_name",
        "start_pos",
        "end_pos",
        F.col("start_seq").alias("start_frame"),
        F.col("end_seq").alias("end_frame"),
        F.col("frames").cast("bigint").alias("frames"),
        F.col("peak_objects"),
    )
