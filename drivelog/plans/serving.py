"""Jobs behind the serving layer: playback retrieval and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelog.operators import requests, retrieval
from drivelog.sources.tables import read_api_requests, read_frames


def fetch_frame_range(
    spark: SparkSession,
    tables_dir: str,
    record_name: str = "record_0",
    frame_start: int = 4200100,
    frame_end: int = 4200120,
) -> DataFrame:
    """Whole current frames of one recording by inclusive sequence-number range."""
    return retrieval.fetch_frame_range(read_frames(spark, tables_dir), record_name, frame_start, frame_end)


def frame_slice(spark: SparkSession, tables_dir: str, record_name: str = "record_0", a: int = -99, b: int = -2) -> DataFrame:
    """Current frames of one recording by position, end excluded, negative bounds from the end."""
    return retrieval.frame_slice(read_frames(spark, tables_dir), record_name, a, b)


def serve_playback_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged frame requests answered in one batch (invalid ones are set aside)."""
    log = read_api_requests(spark, tables_dir)
    return retrieval.serve_frame_requests(requests.frame_requests(log), read_frames(spark, tables_dir))


def rejected_playback_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged frame requests that cannot be answered, with the reason."""
    return requests.rejected_frame_requests(read_api_requests(spark, tables_dir))


def validate_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged request classified valid or invalid."""
    return requests.validate_api_requests(read_api_requests(spark, tables_dir))


def playback_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playback requests, callers and frames asked per recording and day."""
    return requests.playback_demand(read_api_requests(spark, tables_dir))


def request_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per route and hour, computed in one batch over the whole log."""
    return requests.request_metrics(read_api_requests(spark, tables_dir))


def encounter_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reported track, the current frames inside its frame range."""
    return retrieval.encounter_frames(read_frames(spark, tables_dir))


def pedestrians_at_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal intervals paired with the pedestrian tracks overlapping them."""
    return retrieval.pedestrians_at_signals(read_frames(spark, tables_dir))
