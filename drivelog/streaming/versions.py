"""Versioned outputs of streaming jobs: one folder per micro-batch, newest version wins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog.session import names_in


#: So many folders of one size are merged into one.
MERGED = 16


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing it if the batch is replayed.

    Every :data:`MERGED` batches the folders before this one are merged first.
    """
    _merge_earlier(df, root, batch_id, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def _merge_earlier(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str]) -> None:
    """Merge the last 16 batches, the last 16 merged folders and so on, where ``batch_id`` completes them.

    A batch only starts when all before it are finished for good, so no merged batch is replayed. If this one is
    replayed, its merged folders are there already.
    """
    spark, size = df.sparkSession, MERGED
    while batch_id and batch_id % size == 0:
        start, name = batch_id - size, f"span={batch_id - size}-{batch_id}"
        if "_SUCCESS" not in names_in(spark, f"{root}/merged/{name}"):
            schema = T.StructType([*df.schema.fields, T.StructField("batch", T.IntegerType())])
            rows = read_batches(spark, root, schema, start, batch_id).hint("rebalance", *partition_by)
            writer = rows.write.mode("overwrite")
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{root}/merged/{name}")
        size *= MERGED


def folders_to_read(spark: SparkSession, root: str, start: int = 0, stop: int | None = None) -> tuple[list[str], list[str]]:
    """The fewest folders that hold all batches from ``start`` to before ``stop``: merged ones and single ones."""
    single = sorted(int(n.removeprefix("batch=")) for n in names_in(spark, root) if n.startswith("batch="))
    spans = [n for n in names_in(spark, f"{root}/merged") if n.startswith("span=")]
    ends: dict[int, list[int]] = {}
    for a, b in (map(int, n.removeprefix("span=").split("-")) for n in spans):
        ends.setdefault(a, []).append(b)
    stop = single[-1] + 1 if stop is None and single else stop or 0
    merged, alone, done = [], [], start
    for batch in single:
        if not done <= batch < stop:
            continue
        fits = [b for b in sorted(ends.get(batch, []), reverse=True) if b <= stop and b - batch < (stop - start or 1)]
        whole = next((b for b in fits if "_SUCCESS" in names_in(spark, f"{root}/merged/span={batch}-{b}")), None)
        if whole is None:
            alone.append(batch_path(root, batch))
        else:
            merged.append(f"{root}/merged/span={batch}-{whole}")
        done = whole or batch + 1
    return merged, alone


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType | None = None, start: int = 0, stop: int | None = None
) -> DataFrame:
    """All batches of a versioned output, or some, with the column ``batch``.

    The number of folders read grows with the logarithm of the number of batches.
    """
    root = root.rstrip("/")
    merged, alone = folders_to_read(spark, root, start, stop)
    reader = lambda base: (spark.read if schema is None else spark.read.schema(schema)).option("basePath", base)
    parts = [reader(root).parquet(*alone)] if alone or not merged else []
    if merged:
        parts.append(reader(f"{root}/merged").parquet(*merged).drop("span"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def newest(df: DataFrame, keys: Sequence[str], version: str = "batch") -> DataFrame:
    """Per key, the rows of its greatest version (a version may hold several rows per key)."""
    top = df.groupBy(*keys).agg(F.max(version).alias("_top"))
    return df.join(top, list(keys)).where(F.col(version) == F.col("_top")).drop("_top")


def run_to_end(stream_writer, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a micro-batch query over everything available now and wait for it to finish."""
    query = (
        stream_writer.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
