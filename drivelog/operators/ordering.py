"""A global 1..n position by a total order, without pulling all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelog.session import checkpoint_root


def global_position(
    df: DataFrame, order: Sequence[Column], name: str, base: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``name``, each row's rank by ``order`` (which must be a total order), from ``base``.

    Rows are range-partitioned and sorted, and each row's index inside its partition is taken
    with ``monotonically_increasing_id``. The result is checkpointed to reliable storage so the
    partition contents (and so the indexes) stay fixed even if tasks are re-run. The positions are
    the partition's offset, from a table of at most ``partitions`` rows, plus the local index.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # At most one row per partition, so broadcasting it is bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(base)).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def group_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str,
    base: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``, each row's rank within ``group`` by ``order`` (a total order within a group).

    Unlike a window per group, this holds when one group, or one value of the order, covers a
    large share of all rows: rows are range-partitioned by (group, order), so a large group
    spans several partitions. After a checkpoint fixes the partitions, each row's rank is the
    rows of its group in earlier partitions plus its index among its group's rows in its own.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    ranged = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        ranged.join(offsets, ["_pid", *group])
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(base)).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_off")
    )
