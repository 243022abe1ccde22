"""Recording summaries: signal intervals and reported tracks, listed and counted per recording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog import schema as S
from drivelog.functions import class_label, epoch_day, is_number
from drivelog.operators.current import LOAD_KEYS
from drivelog.operators.frames import frame_counts
from drivelog.operators.ordering import group_position
from drivelog.operators.sequence import BLOCK_SIZE, ordinal
from drivelog.operators.signals import signal_intervals
from drivelog.operators.tracks import object_tracks

ENCOUNTER_COLUMNS = ["record_name", "kind", "id", "start_pos", "start_frame", "end_frame", "start_time", "end_time"]


def encounters_from(intervals: DataFrame, tracks: DataFrame) -> DataFrame:
    """Signal intervals and tracks of the reported classes as one flat encounters table.

    Signal intervals have kind ``traffic_light`` and a null id; tracks have the lower-cased type as
    kind and a null start_pos. Other and lower-case types are not encounters.
    """
    signals = intervals.select(
        "record_name",
        F.lit("traffic_light").alias("kind"),
        F.lit(None).cast("string").alias("id"),
        "start_pos",
        "start_frame",
        "end_frame",
        "start_time",
        "end_time",
    )
    reported = tracks.where(F.col("type").isin(*S.REPORTED_CLASSES)).select(
        "record_name",
        class_label("type").alias("kind"),
        "id",
        F.lit(None).cast("bigint").alias("start_pos"),
        "start_frame",
        "end_frame",
        "start_time",
        "end_time",
    )
    return signals.unionByName(reported)


def encounters(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every encounter of current frames in one flat table (see :func:`encounters_from`)."""
    return encounters_from(signal_intervals(frames, block_size=block_size), object_tracks(frames))


def encounter_timeline(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """All encounters, numbered within (record_name, kind) by start_frame, end_frame, id, start_pos."""
    order = [F.col(c).asc_nulls_first() for c in ("start_frame", "end_frame", "id", "start_pos")]
    numbered = group_position(encounters(frames, block_size), ["record_name", "kind"], order, "ordinal", 1)
    return numbered.select(
        "record_name", "kind", "ordinal", "id", "start_pos", "start_frame", "end_frame", "start_time", "end_time"
    )


def encounter_counts_with_frames(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The six summary counts per recording with current frames, without the encounter lists."""
    counts = encounters(frames, block_size).groupBy("record_name").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in S.KINDS]
    )
    out = frame_counts(frames).join(counts, "record_name", "left")
    filled = [F.coalesce(f"{k}_count", F.lit(0)).cast("bigint").alias(f"{k}_count") for k in S.KINDS]
    out = out.select("record_name", "frame_count", *filled)
    out = out.withColumn(
        "object_encounter_count", F.col("pedestrian_count") + F.col("vehicle_count") + F.col("bicycle_count")
    )
    return out.select("record_name", *S.COUNT_COLUMNS)


def encounter_counts(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per recording with current frames: counts of each encounter kind, zeros where none.

    Other and lower-case types are not counted; traffic lights are not part of the total.
    """
    return encounter_counts_with_frames(frames, block_size).drop("frame_count")


def summarize(frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One summary per recording with current frames.

    Lists are sorted by start_frame, end_frame, then id (signals: start_time, end_time), nulls
    first; they are empty, never null, when there is nothing to list. Counts are list lengths;
    ``object_encounter_count`` adds pedestrians, vehicles and bicycles only.
    """
    return assemble_summaries(frame_counts(frames), encounters(frames, block_size))


def assemble_summaries(recordings: DataFrame, enc: DataFrame) -> DataFrame:
    """Summaries from per-recording frame counts (record_name, frame_count) and encounters."""
    enc = enc.select(
        "record_name",
        "kind",
        F.struct("start_frame", "end_frame", "id", "start_time", "end_time").alias("e"),
    )
    lists = enc.groupBy("record_name").agg(
        *[F.collect_list(F.when(F.col("kind") == k, F.col("e"))).alias(k) for k in S.KINDS]
    )
    joined = recordings.join(lists, "record_name", "left")

    def ordered(kind: str):
        return F.sort_array(F.coalesce(F.col(kind), F.array()))

    signal_list = F.transform(
        ordered("traffic_light"),
        lambda e: F.struct(
            e["start_time"].alias("start_time"),
            e["start_frame"].alias("start_frame"),
            e["end_time"].alias("end_time"),
            e["end_frame"].alias("end_frame"),
        ),
    )

    def track_list(kind: str):
        return F.transform(
            ordered(kind),
            lambda e: F.struct(
                e["id"].alias("id"),
                e["start_time"].alias("start_time"),
                e["end_time"].alias("end_time"),
                e["start_frame"].alias("start_frame"),
                e["end_frame"].alias("end_frame"),
            ),
        )

    out = joined.select(
        "record_name",
        signal_list.alias("traffic_light_time"),
        *[track_list(k).alias(f"{k}_time") for k in S.KINDS[1:]],
        "frame_count",
    )
    counts = [F.size(f"{k}_time").cast("bigint").alias(f"{k}_count") for k in S.KINDS]
    out = out.select("*", *counts)
    out = out.withColumn(
        "object_encounter_count", F.col("pedestrian_count") + F.col("vehicle_count") + F.col("bicycle_count")
    )
    return out.select(*S.SUMMARY_COLUMNS)


def top_recordings(summaries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` recordings with the most encounters, ties by record_name; a top-k, not a sort.

    ``orderBy(...).limit(n)`` plans as a take-ordered: each partition keeps its own best ``n``
    and only those reach the final merge.
    """
    top = summaries.select("record_name", "object_encounter_count", "frame_count").orderBy(
        F.col("object_encounter_count").desc(), F.col("record_name").asc()
    ).limit(n)
    numbered = ordinal(
        top, [], [F.lit(0)], [F.col("object_encounter_count").desc(), F.col("record_name").asc()], "position", 1
    )
    return numbered.select("position", "record_name", "object_encounter_count", "frame_count")


def daily_encounters(frames: DataFrame, summaries: DataFrame) -> DataFrame:
    """Fleet totals per UTC day of each recording's earliest car time (null day when untimed)."""
    per_load = frames.groupBy(*LOAD_KEYS).agg(
        F.min(F.when(is_number("autoDrivingCar.timestampSec"), F.col("autoDrivingCar.timestampSec"))).alias("t")
    )
    first_time = per_load.groupBy("record_name").agg(F.max_by("t", "loaded_at").alias("t"))
    day = epoch_day("t")
    dated = summaries.join(first_time.select("record_name", day.alias("day")), "record_name", "left")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.sum("frame_count").cast("bigint").alias("frames"),
        *[F.sum(f"{k}_count").cast("bigint").alias(k) for k in S.KINDS],
    )
