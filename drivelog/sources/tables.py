"""Readers for the tables the jobs take as input.

Every reader declares the schema, so a table is never inferred and a missing nested field reads as
null. Paths are given by the caller; ``tables_dir`` is a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelog import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frame store: one row per stored frame document, every load kept."""
    return spark.read.schema(S.FRAMES).parquet(table_path(tables_dir, "frames"))


def read_recording_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder: one row per raw recording file waiting to be ingested."""
    return spark.read.schema(S.RECORDING_FILES).parquet(table_path(tables_dir, "recording_files"))


def read_stored_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary documents written by earlier runs of the summary job."""
    return spark.read.schema(S.STORED_SUMMARY).parquet(table_path(tables_dir, "stored_summaries"))


def read_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving layer's request log, form fields as logged."""
    return spark.read.schema(S.API_REQUESTS).parquet(table_path(tables_dir, "api_requests"))


def read_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drive log: entries that name the car, area and route of a recording."""
    return spark.read.schema(S.DRIVES).parquet(table_path(tables_dir, "drives"))
