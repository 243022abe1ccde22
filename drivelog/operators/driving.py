"""How the car was driven: hard braking, and reports for the fleet, its cars, areas and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog import schema as S
from drivelog.operators.current import current_frames
from drivelog.operators.detections import objects_seen
from drivelog.operators.frames import recording_time_span
from drivelog.operators.ranges import point_in_range
from drivelog.operators.sequence import BLOCK_SIZE, ordinal, runs, with_previous
from drivelog.operators.summaries import encounter_counts
from drivelog.session import stored

#: Seconds of driving that are put in order together.
BLOCK_SECONDS = 3600


def _in_time_order(frames: DataFrame) -> DataFrame:
    """Current frames with a finite time and speed, numbered by time (``n``); of equal times the first frame counts."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    ts, speed = F.col("autoDrivingCar.timestampSec"), F.col("autoDrivingCar.speed")
    signal = F.col("trafficSignal.currentSignal").alias("signal")
    moving = current_frames(frames).where(finite(ts) & finite(speed))
    moving = moving.groupBy("record_name", ts.alias("ts")).agg(
        F.min_by(F.struct("frame_pos", speed.alias("speed"), signal), "frame_pos").alias("f")
    )
    moving = moving.select("record_name", "ts", "f.*")
    return ordinal(moving, ["record_name"], [F.floor(F.col("ts") / BLOCK_SECONDS)], [F.col("ts")], "n")


def hard_braking(frames: DataFrame, min_drop: float, min_rate: float, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Stretches in which the speed fell from frame to frame, by ``min_drop`` in all and ``min_rate`` a second.

    Each gives its first and last frame and speed, the signal at its start, and how many
    pedestrians, vehicles and bicycles its frames show. Objects are looked up for these frames only.
    """
    ordered = stored(_in_time_order(frames), "driving")
    steps = with_previous(ordered, ["record_name"], "n", ["speed", "ts", "frame_pos", "signal"], block_size=block_size)
    steps = steps.withColumn("falls", F.coalesce(F.col("speed") < F.col("prev.speed"), F.lit(False)))
    falls = runs(steps, ["record_name"], "n", "falls", ["prev", "speed", "ts", "frame_pos"], block_size).where("falls")
    drop, seconds = F.col("start_prev.speed") - F.col("end_speed"), F.col("end_ts") - F.col("start_prev.ts")
    found = falls.where((drop >= min_drop) & (drop / seconds >= min_rate)).select(
        "record_name", F.col("start_prev.frame_pos").alias("start_pos"), F.col("end_frame_pos").alias("last_pos"),
        F.col("start_prev.speed").alias("start_speed"), "end_speed", seconds.alias("seconds"),
        F.col("start_prev.signal").alias("signal"), (F.col("start_pos") - 1).alias("first_n"), F.col("end_pos").alias("last_n"),
    )
    found = stored(found, "braking")
    inside = point_in_range(
        ordered.select("record_name", "n", "frame_pos"), found.select("record_name", "start_pos", "first_n", "last_n"),
        ["record_name"], "n", "first_n", "last_n",
    )
    shown = current_frames(frames).select("record_name", "frame_pos", objects_seen().alias("objects"))
    objects = inside.join(shown, ["record_name", "frame_pos"]).select("record_name", "start_pos", F.explode("objects").alias("o"))
    own = lambda kind: F.count_distinct(F.when(F.col("o.type") == kind, F.col("o.id")))
    names = {"PEDESTRIAN": "pedestrians", "VEHICLE": "vehicles", "BICYCLE": "bicycles"}
    seen = objects.groupBy("record_name", "start_pos").agg(*[own(kind).alias(name) for kind, name in names.items()])
    return found.join(seen, ["record_name", "start_pos"], "left").select(
        "record_name", "start_pos", F.col("last_pos").alias("end_pos"), "start_speed", "end_speed", "seconds", "signal",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names.values()],
    )


def fleet_report(frames: DataFrame, drives: DataFrame) -> DataFrame:
    """Hours driven and encounters of the whole fleet and of each car, area and route.

    A recording belongs to the car, area and route of its latest entry in the drive log; those without share a row
    with a null name. Each recording is summed up once and then counts on four levels.
    """
    entry = F.max_by(F.struct("vehicle_id", "area", "route"), F.struct("logged_at", "drive_id")).alias("e")
    entries = drives.groupBy("record_name").agg(entry).select("record_name", "e.*")
    spans = recording_time_span(frames).select("record_name", "frames", F.coalesce("duration_sec", F.lit(0.0)).alias("seconds"))
    counts = encounter_counts(frames).select("record_name", *[F.col(f"{kind}_count").alias(kind) for kind in S.KINDS])
    level = lambda name, c: F.struct(F.lit(name).alias("level"), c.cast("string").alias("name"))
    levels = F.array(
        level("fleet", F.lit(None)), level("car", F.col("vehicle_id")), level("area", F.col("area")), level("route", F.col("route"))
    )
    each = spans.join(counts, "record_name").join(entries, "record_name", "left").withColumn("l", F.explode(levels))
    totals = each.groupBy("l.level", "l.name").agg(
        F.count(F.lit(1)).alias("recordings"), F.sum("frames").alias("frames"), (F.sum("seconds") / 3600).alias("hours"),
        *[F.sum(kind).alias(kind) for kind in S.KINDS],
    )
    met = F.col("pedestrian") + F.col("vehicle") + F.col("bicycle")
    return totals.withColumn("encounters_per_hour", F.when(F.col("hours") != 0, met / F.col("hours")))
