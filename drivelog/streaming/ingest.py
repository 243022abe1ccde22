"""Ingest landing files continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog import schema as S
from drivelog.session import stored
from drivelog.sources.buckets import bucket_of
from drivelog.sources.landing import inspect_files, load_files, parse_files, quarantined
from drivelog.sources.store import read_store, stamp_load, write_frames
from drivelog.streaming.versions import read_batches, run_to_end, write_batch

#: Folders into which a micro-batch's landing files are sorted, however many recordings they feed.
LANDED_BUCKETS = 64


def read_file_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Landing files (file_name, content, modified_at) as a stream, oldest first."""
    return spark.readStream.schema(S.RECORDING_FILES).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def maintain_store(stream: DataFrame, landed_root: str, store_path: str, quarantine_root: str, checkpoint: str) -> None:
    """Ingest each micro-batch of landing files into the frame store.

    A recording may be split over files that arrive in different batches, and its frame
    positions run over all its files in file-name order. So each batch keeps its files, parsed
    once, under ``landed_root`` (in buckets of recordings) and reloads every touched recording from
    all its landed files, replacing that recording in the store. Replaying a batch rewrites the same
    recordings with the same frames, so a restart neither drops nor repeats frames.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_files(batch).withColumn("part", bucket_of(F.col("record_name"), LANDED_BUCKETS))
        write_batch(parsed, landed_root, batch_id, partition_by=["part"])
        landed_schema = T.StructType([*parsed.schema.fields, T.StructField("batch", T.IntegerType())])
        arrived = read_batches(spark, landed_root, landed_schema, batch_id, batch_id + 1)
        quarantined(arrived).write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch={batch_id}")
        touched = arrived.select("part", "record_name").distinct()
        landed = read_batches(spark, landed_root, landed_schema).join(touched, ["part", "record_name"], "left_semi")
        write_frames(stamp_load(load_files(landed)), store_path, replace="recordings")

    run_to_end(stream.writeStream, process, checkpoint)


def streamed_ingest(spark: SparkSession, landed_root: str, store_path: str) -> DataFrame:
    """The stored frames of every recording the stream loaded."""
    files = inspect_files(read_batches(spark, landed_root))
    # Stored first, so that their size is known and a short list of names does not make frames be shuffled.
    loaded = stored(files.where(F.col("status") == "ok").select("record_name").distinct(), "names")
    return read_store(spark, store_path).join(loaded, "record_name", "left_semi").select(*S.LOADED_COLUMNS)
