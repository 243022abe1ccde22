"""Streaming jobs over frames arriving in the store.

Two kinds of state:

- Per-load aggregates (frame counts and track extents) live in Spark's state store: one
  streaming aggregation keyed by (record_name, loaded_at, id, type). Each frame also adds a
  marker row with null id and type, so the same aggregation yields every load's frame count and
  tells readers which load of a recording is the latest. The watermark on ``loaded_at`` lets
  state of long-finished loads go, so these jobs expect frames in ``loaded_at`` order.
- Order-dependent results (signal intervals, whole summaries) cannot be updated from a batch
  alone, because a run may span batches and frames of a load may arrive out of position order.
  These jobs give exact results whatever the arrival order.
  Each micro-batch stores its frames' signal scalars by recording and block, recomputes the
  signal pieces of only the blocks it touched, and appends its own partial track and count
  aggregates. Results of the touched recordings are then stitched and assembled from those small
  tables; the newest result of each recording replaces older ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog import schema as S
from drivelog.functions import epoch_text
from drivelog.operators.current import LOAD_KEYS
from drivelog.operators.sequence import BLOCK_SIZE, block_of, block_pieces, stitch_pieces
from drivelog.operators.signals import INTERVAL_COLUMNS, intervals_of_runs, signal_frames
from drivelog.operators.summaries import assemble_summaries, encounters_from
from drivelog.session import stored
from drivelog.streaming.versions import newest, read_batches, run_to_end, write_batch

AGGREGATE_KEYS = ["record_name", "loaded_at", "id", "type"]


def read_frame_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Frames as a stream from a folder of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(S.FRAMES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _aggregate_rows(frames: DataFrame) -> DataFrame:
    """One marker row per frame and one row per complete detection of a numbered frame."""
    marker = F.struct(
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("double").alias("timestampSec"),
    )
    complete = F.filter(
        F.coalesce(F.col("object"), F.array().cast(S.OBJECTS)),
        lambda d: d.isNotNull() & d["id"].isNotNull() & d["type"].isNotNull() & d["timestampSec"].isNotNull()
        & ~F.isnan(d["timestampSec"]),
    )
    detections = F.when(F.col("sequenceNum").isNotNull(), complete).otherwise(F.array().cast(S.OBJECTS))
    items = F.concat(F.array(marker), detections)
    return frames.select(
        "record_name", "loaded_at", F.col("sequenceNum").alias("seq"), F.explode(items).alias("d")
    ).select("record_name", "loaded_at", "seq", "d.id", "d.type", "d.timestampSec")


def load_aggregates(frames: DataFrame) -> DataFrame:
    """Per (record_name, loaded_at, id, type): frame-number and time extent and row count."""
    return _aggregate_rows(frames).groupBy(*AGGREGATE_KEYS).agg(
        F.min("seq").alias("start_frame"),
        F.max("seq").alias("end_frame"),
        F.min("timestampSec").alias("start_ts"),
        F.max("timestampSec").alias("end_ts"),
        F.count(F.lit(1)).alias("n"),
    )


def maintain_load_aggregates(stream: DataFrame, out_root: str, checkpoint: str, lateness: str = "1 hour") -> None:
    """Keep per-load aggregates current: every micro-batch writes the groups it changed.

    Frames arrive in ``loaded_at`` order, a load possibly spread over several micro-batches. The
    state of a load is dropped once the watermark (the greatest ``loaded_at`` seen minus
    ``lateness``) reaches it, so ``lateness`` must be positive and a load's frames must all have
    arrived before frames of a load later by more than ``lateness`` do.
    """
    agg = load_aggregates(stream.withWatermark("loaded_at", lateness))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    run_to_end(agg.writeStream.outputMode("update"), process, checkpoint)


def _current_aggregates(spark: SparkSession, out_root: str) -> DataFrame:
    v = read_batches(spark, out_root)
    row = F.max_by(F.struct(*[c for c in v.columns if c not in AGGREGATE_KEYS]), "batch").alias("v")
    return v.groupBy(*AGGREGATE_KEYS).agg(row).select(*AGGREGATE_KEYS, "v.*")


def _latest_load(agg: DataFrame) -> DataFrame:
    markers = agg.where(F.col("id").isNull() & F.col("type").isNull())
    return markers.groupBy("record_name").agg(F.max_by("n", "loaded_at").alias("frame_count"), F.max("loaded_at").alias("loaded_at"))


def streamed_frame_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Each recording's current frame count from the streamed aggregates."""
    latest = _latest_load(_current_aggregates(spark, out_root))
    return latest.select("record_name", F.col("frame_count").cast("bigint").alias("frame_count"))


def streamed_object_tracks(spark: SparkSession, out_root: str) -> DataFrame:
    """Object tracks of each recording's latest load from the streamed aggregates."""
    agg = _current_aggregates(spark, out_root)
    latest = _latest_load(agg).select("record_name", "loaded_at")
    tracks = agg.where(F.col("id").isNotNull()).join(latest, ["record_name", "loaded_at"], "left_semi")
    return tracks.where(F.col("start_frame") != F.col("end_frame")).select(
        "record_name",
        "id",
        "type",
        epoch_text("start_ts").alias("start_time"),
        epoch_text("end_ts").alias("end_time"),
        "start_frame",
        "end_frame",
    )


# Hash buckets of the recording that partition the incremental state tables: enough to prune
# reads to the touched recordings' buckets, few enough that a micro-batch writes few files.
STATE_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("record_name"), F.lit(STATE_BUCKETS)).cast("int").alias("part")


SEEN_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("frame_pos", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.DoubleType()),
        T.StructField("indicator", T.IntegerType()),
        T.StructField("record_name", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
    ]
)


def _update_state(batch: DataFrame, batch_id: int, state_root: str, block_size: int) -> DataFrame:
    """Fold one micro-batch of frames into the incremental state; returns the touched recordings.

    - ``seen``: the batch's frames reduced to signal scalars, partitioned by recording bucket.
    - ``pieces``: signal pieces of every block the batch touched, recomputed from that block's
      seen frames only (a block is bounded, however long its recording).
    - ``partials``: the batch's own per-load aggregates (frame count and track extents), merged
      by readers with min, max and sum, so arrival order does not matter.
    """
    spark = batch.sparkSession
    root = state_root.rstrip("/")
    scalars = signal_frames(batch).withColumn("block", block_of("frame_pos", block_size)).withColumn("part", _bucket())
    write_batch(scalars, f"{root}/seen", batch_id, partition_by=["part"])
    # From here on the few columns just written stand for the batch, whose frames would be read whole.
    arrived = read_batches(spark, f"{root}/seen", SEEN_SCHEMA, batch_id, batch_id + 1)
    touched_blocks = arrived.select("part", "record_name", "loaded_at", "block").distinct()
    seen = read_batches(spark, f"{root}/seen", SEEN_SCHEMA).join(
        touched_blocks, ["part", "record_name", "loaded_at", "block"], "left_semi"
    )
    pieces = block_pieces(seen, LOAD_KEYS, "frame_pos", "indicator", ["seq", "ts"], block_size)
    write_batch(pieces.withColumn("part", _bucket()), f"{root}/pieces", batch_id, partition_by=["part"])
    write_batch(load_aggregates(batch).withColumn("part", _bucket()), f"{root}/partials", batch_id, partition_by=["part"])
    return stored(arrived.select("record_name", "part").distinct(), "touched")


def _state_of(spark: SparkSession, state_root: str, touched: DataFrame):
    """Current frame counts, intervals and tracks of the touched recordings, from the state.

    The latest loads are found first, from the marker rows alone, and stored: one row per touched
    recording. Tracks and signal pieces are then read for these loads only.
    """
    root = state_root.rstrip("/")
    partials = read_batches(spark, f"{root}/partials")
    markers = partials.where(F.col("id").isNull()).join(touched, ["part", "record_name"], "left_semi")
    latest = _latest_load(markers.groupBy(*AGGREGATE_KEYS).agg(F.sum("n").alias("n")))
    latest = stored(latest.withColumn("part", _bucket()), "latest")
    counts = latest.select("record_name", F.col("frame_count").cast("bigint").alias("frame_count"))
    load = ["part", *LOAD_KEYS]
    tracks = (
        partials.where(F.col("id").isNotNull())
        .join(latest, load, "left_semi")
        .groupBy(*AGGREGATE_KEYS)
        .agg(
            F.min("start_frame").alias("start_frame"),
            F.max("end_frame").alias("end_frame"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
        )
        .where(F.col("start_frame") != F.col("end_frame"))
        .select(
            "record_name",
            "id",
            "type",
            epoch_text("start_ts").alias("start_time"),
            epoch_text("end_ts").alias("end_time"),
            "start_frame",
            "end_frame",
        )
    )
    pieces = newest(read_batches(spark, f"{root}/pieces").join(latest, load, "left_semi"), [*LOAD_KEYS, "_block"])
    found = stitch_pieces(pieces, LOAD_KEYS, "indicator", ["seq", "ts"])
    intervals = intervals_of_runs(
        found.where((F.col("indicator") == 1) & (F.col("frames") >= S.MIN_SIGNAL_FRAMES))
    )
    return counts, intervals, tracks


def maintain_incrementally(
    stream: DataFrame,
    produce: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    state_root: str,
    out_root: str,
    checkpoint: str,
    block_size: int = BLOCK_SIZE,
) -> None:
    """Keep a per-recording result current from incremental state.

    Each micro-batch updates the state (see :func:`_update_state`) and writes, for every
    recording it touched, ``produce(frame_counts, intervals, tracks)`` restricted to those
    recordings, plus one marker row per touched recording, so a recording whose newest result is
    empty replaces its older rows. Work per batch grows with the batch and with the touched
    recordings' pieces and partial aggregates, not with their frames.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each state table reads only the batch columns it needs, so the batch is not cached:
        # a cache would hold whole frames, object arrays included.
        touched = _update_state(batch, batch_id, state_root, block_size)
        rows = produce(*_state_of(spark, state_root, touched)).withColumn("_present", F.lit(True))
        markers = touched.select("record_name").withColumn("_present", F.lit(False))
        write_batch(rows.unionByName(markers, allowMissingColumns=True), out_root, batch_id)

    run_to_end(stream.writeStream, process, checkpoint)


def streamed_by_recording(spark: SparkSession, out_root: str, columns: list[str]) -> DataFrame:
    """The newest rows of every recording, marker rows dropped."""
    v = newest(read_batches(spark, out_root), ["record_name"])
    return v.where(F.col("_present")).select(*columns)


def maintain_signal_intervals(
    stream: DataFrame, state_root: str, out_root: str, checkpoint: str, block_size: int = BLOCK_SIZE
) -> None:
    """Keep signal intervals current as frames stream in."""
    maintain_incrementally(
        stream, lambda counts, intervals, tracks: intervals, state_root, out_root, checkpoint, block_size
    )


def maintain_summaries(
    stream: DataFrame, state_root: str, out_root: str, checkpoint: str, block_size: int = BLOCK_SIZE
) -> None:
    """Keep recording summaries current as frames stream in (upserted per recording)."""

    def produce(counts: DataFrame, intervals: DataFrame, tracks: DataFrame) -> DataFrame:
        return assemble_summaries(counts, encounters_from(intervals, tracks))

    maintain_incrementally(stream, produce, state_root, out_root, checkpoint, block_size)


def streamed_signal_intervals(spark: SparkSession, out_root: str) -> DataFrame:
    return streamed_by_recording(spark, out_root, INTERVAL_COLUMNS)


def streamed_summaries(spark: SparkSession, out_root: str) -> DataFrame:
    return streamed_by_recording(spark, out_root, list(S.SUMMARY_COLUMNS))
