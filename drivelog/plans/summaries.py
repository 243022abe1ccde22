"""Jobs that summarise recordings, and jobs over the stored summary documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelog.operators import frames as frame_ops
from drivelog.operators import signals, stored, summaries, tracks
from drivelog.operators.stored import check_sort_key
from drivelog.session import fresh_dir
from drivelog.session import stored as stored_table
from drivelog.sources.arrays import write_json_arrays
from drivelog.sources.store import read_summaries, upsert_summaries, write_summaries
from drivelog.sources.tables import read_frames, read_stored_summaries


def encounter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal intervals and reported tracks counted per recording."""
    return summaries.encounter_counts(read_frames(spark, tables_dir))


def encounter_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encounter of every recording, numbered within its kind."""
    return summaries.encounter_timeline(read_frames(spark, tables_dir))


def summarize_recordings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise every recording's current frames and store the summaries table.

    The table is written to ``out_dir`` (a fresh folder under the checkpoint root by default),
    replacing what was there, and the written table is returned.
    """
    target = out_dir or fresh_dir(spark, "summaries")
    write_summaries(summaries.summarize(read_frames(spark, tables_dir)), target)
    return read_summaries(spark, target)


def top_recordings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The recordings with the most pedestrian, vehicle and bicycle encounters."""
    return summaries.top_recordings(summaries.encounter_counts_with_frames(read_frames(spark, tables_dir)), n)


def daily_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings, frames and encounters per day of recording."""
    frames = read_frames(spark, tables_dir)
    return summaries.daily_encounters(frames, summaries.encounter_counts_with_frames(frames))


def fleet_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of fleet-wide totals."""
    frames = read_frames(spark, tables_dir)
    return frame_ops.fleet_totals(
        frames,
        tracks.object_tracks(frames),
        signals.signal_intervals(frames),
        summaries.encounter_counts(frames),
    )


def rank_recordings_fresh(spark: SparkSession, tables_dir: str, sort_key: str = "vehicle_count") -> DataFrame:
    """Recordings ranked by a count computed from current frames."""
    check_sort_key(sort_key)
    counts = summaries.encounter_counts_with_frames(read_frames(spark, tables_dir))
    return stored.rank_summaries(counts, sort_key)


def rank_recordings(spark: SparkSession, tables_dir: str, sort_key: str = "vehicle_count") -> DataFrame:
    """Stored summaries ranked ascending by one count column, one document per recording."""
    return stored.rank_recordings(read_stored_summaries(spark, tables_dir), sort_key)


def get_summary(spark: SparkSession, tables_dir: str, record_name: str = "record_0") -> DataFrame:
    """One recording's stored summary document."""
    return stored.get_summary(read_stored_summaries(spark, tables_dir), record_name)


def get_class_result(
    spark: SparkSession, tables_dir: str, record_name: str = "record_0", kind: str = "vehicle"
) -> DataFrame:
    """One class's encounters and count from one stored summary."""
    return stored.get_class_result(read_stored_summaries(spark, tables_dir), record_name, kind)


def summaries_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries as the JSON documents the ranking endpoint returns."""
    return stored.summaries_to_json(read_stored_summaries(spark, tables_dir))


def list_summarized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the recordings that have a stored summary."""
    return stored.list_summarized(read_stored_summaries(spark, tables_dir))


def merge_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert fresh summaries into the stored ones and write the merged table."""
    target = out_dir or fresh_dir(spark, "merged-summaries")
    fresh = summaries.summarize(read_frames(spark, tables_dir))
    merged = stored.merge_summaries(read_stored_summaries(spark, tables_dir), fresh)
    write_summaries(merged, target)
    return read_summaries(spark, target)


def stale_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries compared with fresh ones: missing, orphan, match or stale."""
    frames = read_frames(spark, tables_dir)
    return stored.stale_summaries(read_stored_summaries(spark, tables_dir), summaries.encounter_counts_with_frames(frames))


def refresh_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute summaries of recordings loaded after their latest stored summary (or never
    summarised) and upsert them into the stored summaries.

    The updated stored-summaries table (each refreshed recording's documents replaced) is written
    to ``out_dir`` (a fresh folder under the checkpoint root by default). Returns the refreshed
    summaries.
    """
    target = out_dir or fresh_dir(spark, "refreshed-summaries")
    return refresh_stored_summaries(read_frames(spark, tables_dir), read_stored_summaries(spark, tables_dir), target)


def refresh_stored_summaries(frames: DataFrame, docs: DataFrame, out_path: str) -> DataFrame:
    """Upsert fresh summaries of the recordings that need one into ``docs``, written to ``out_path``."""
    todo = stored.needs_refresh(frames, docs)
    fresh = summaries.summarize(frames.join(todo, "record_name", "left_semi"))
    written = upsert_summaries(fresh, docs, out_path)
    return written.join(todo, "record_name", "left_semi").select(*fresh.columns)


def publish_rankings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every answer of the ranking endpoint: ``<sort_key>.json`` holds all stored summaries in that order.

    Returns the place and document of each recording under each sort key.
    """
    ranked = stored_table(stored.ranked_documents(read_stored_summaries(spark, tables_dir)), "rankings")
    write_json_arrays(ranked, "sort_key", ["position"], "document", out_dir or fresh_dir(spark, "published"))
    return ranked
