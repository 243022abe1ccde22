"""Request-log metrics maintained from the log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog import schema as S
from drivelog.operators.requests import rejection_reason
from drivelog.streaming.versions import read_batches, run_to_end, write_batch

METRIC_KEYS = ["route", "window_start", "client_addr"]


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The request log as a stream from a folder of Parquet files, oldest files first."""
    return spark.readStream.schema(S.API_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def maintain_request_metrics(stream: DataFrame, out_root: str, checkpoint: str, lateness: str = "6 hours") -> None:
    """Count requests per route, UTC hour and caller as log lines arrive.

    Lines shipped twice are dropped by (request_id, received_at) within the watermark, which
    also bounds the state of both the de-duplication and the hourly counts. Updated counts of
    each micro-batch are written as a new version; readers roll callers up per route and hour.
    """
    lines = stream.withWatermark("received_at", lateness).dropDuplicates(["request_id", "received_at"])
    flagged = lines.select(
        "received_at", "route", "client_addr", rejection_reason().isNotNull().alias("invalid")
    )
    counts = flagged.groupBy(F.window("received_at", "1 hour").alias("w"), "route", "client_addr").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("invalid").alias("invalid")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("route", F.col("w.start").alias("window_start"), "client_addr", "requests", "invalid")
        write_batch(out, out_root, batch_id)

    run_to_end(counts.writeStream.outputMode("update"), process, checkpoint)


def streamed_request_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """Requests, invalid requests and distinct callers per route and hour."""
    v = read_batches(spark, out_root)
    row = F.max_by(F.struct("requests", "invalid"), "batch").alias("v")
    per_caller = v.groupBy(*METRIC_KEYS).agg(row)
    return per_caller.groupBy("route", "window_start").agg(
        F.sum("v.requests").cast("bigint").alias("requests"),
        F.sum("v.invalid").cast("bigint").alias("invalid"),
        F.count(F.lit(1)).alias("clients"),
    )
