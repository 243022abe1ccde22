"""Current frames: a recording's rows from its latest load.

Every load of a recording appends all its frames again, and an interrupted load leaves a prefix
behind, so only the rows of the latest ``loaded_at`` of each ``record_name`` count. Aggregates do
their work per ``(record_name, loaded_at)`` first (combined map-side) and keep the latest load
afterwards; row-level results leave out the few superseded loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_KEYS = ["record_name", "loaded_at"]
#: Mark on the column ``loaded_at`` of frames without superseded loads.
CURRENT = "one_load_each"


def marked_current(frames: DataFrame) -> DataFrame:
    """``frames`` marked as holding one load of each recording, which then is not looked for again."""
    return frames.withMetadata("loaded_at", {CURRENT: True})


def _is_current(frames: DataFrame) -> bool:
    return frames.schema["loaded_at"].metadata.get(CURRENT, False)


def loads_to_keep(frames: DataFrame) -> DataFrame | None:
    """The latest loads, or none where every load is one."""
    return None if _is_current(frames) else latest_loads(frames)


def latest_loads(frames: DataFrame) -> DataFrame:
    """One row per recording: ``record_name`` and the ``loaded_at`` of its latest load."""
    return frames.groupBy("record_name").agg(F.max("loaded_at").alias("loaded_at"))


def superseded_loads(frames: DataFrame) -> DataFrame:
    """Loads of a recording that a later one replaced; most recordings have none."""
    loads = frames.groupBy(*LOAD_KEYS).agg(F.lit(1).alias("_one")).groupBy("record_name")
    loads = loads.agg(F.max("loaded_at").alias("_latest"), F.collect_set("loaded_at").alias("_loads"))
    return loads.select("record_name", "_latest", F.explode("_loads").alias("loaded_at")).where(
        F.col("loaded_at") < F.col("_latest")
    ).drop("_latest")


def keep_latest(df: DataFrame, frames: DataFrame) -> DataFrame:
    """Rows of ``df`` (keyed by record_name and loaded_at) that belong to a latest load.

    Superseded loads are few, so adaptive execution can broadcast them where a table of all
    recordings would force a shuffle of whole frames.
    """
    return df if _is_current(frames) else df.join(superseded_loads(frames), LOAD_KEYS, "left_anti")


def current_frames(frames: DataFrame) -> DataFrame:
    """Every recording's current frames, all columns unchanged and in their original order."""
    return keep_latest(frames, frames).select(*frames.columns)


def load_history(frames: DataFrame) -> DataFrame:
    """Per recording: loads, latest load, rows of the latest load and rows of earlier loads."""
    per_load = frames.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    latest = F.max_by("rows", "loaded_at")
    return per_load.groupBy("record_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max("loaded_at").alias("latest_load"),
        latest.alias("current_frames"),
        (F.sum("rows") - latest).alias("superseded_frames"),
    )


def interrupted_loads(frames: DataFrame) -> DataFrame:
    """Recordings loaded more than once, with the rows that later loads superseded."""
    return (
        load_history(frames)
        .where(F.col("loads") > 1)
        .select(
            "record_name",
            F.col("loads").cast("bigint").alias("loads"),
            "latest_load",
            F.col("current_frames").cast("bigint").alias("current_frames"),
            F.col("superseded_frames").cast("bigint").alias("superseded_frames"),
        )
    )
