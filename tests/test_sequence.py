"""Block-wise ordinals and neighbours against a plain window over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from drivelog.operators.ordering import global_position
from drivelog.operators.sequence import ordinal, runs, with_previous


@pytest.fixture(scope="module")
def seq(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        positions = rnd.sample(range(0, 500), 120 if g != "c" else 1)
        for p in positions:
            v = rnd.choice([None, 1, 2, 2, 3, 3, 3])
            rows.append((g, p, v, rnd.randint(0, 1)))
    return spark.createDataFrame(rows, "g string, pos bigint, v bigint, flag int")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_ordinal_matches_row_number(seq, width):
    order = [F.col("v").asc_nulls_last(), F.col("pos")]
    blocks = [F.col("v").isNull().cast("int"), F.coalesce(F.floor(F.col("v") / width), F.floor(F.col("pos") / width)).cast("bigint")]
    got = ordinal(seq, ["g"], blocks, order, "k").select("g", "pos", "k")
    want = seq.select("g", "pos", (F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1).alias("k"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("block_size", [1, 10, 1 << 20])
def test_with_previous_matches_lag(seq, block_size):
    got = with_previous(seq, ["g"], "pos", ["v"], "prev", block_size).select("g", "pos", F.col("prev.pos").alias("pp"), F.col("prev.v").alias("pv"))
    w = Window.partitionBy("g").orderBy("pos")
    want = seq.select("g", "pos", F.lag("pos").over(w).alias("pp"), F.lag("v").over(w).alias("pv"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("block_size", [1, 3, 50, 1 << 20])
def test_runs_match_islands(seq, block_size):
    got = runs(seq, ["g"], "pos", "flag", ["v"], block_size).select(
        "g", "flag", "start_pos", "end_pos", "frames", "start_v", "end_v", "at_start", "at_end"
    )
    w = Window.partitionBy("g").orderBy("pos")
    brute = seq.withColumn("isl", F.sum((F.lag("flag").over(w) != F.col("flag")).cast("int")).over(w))
    brute = brute.withColumn("isl", F.coalesce("isl", F.lit(0)))
    edges = seq.groupBy("g").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"))
    want = brute.groupBy("g", "isl").agg(
        F.min("flag").alias("flag"), F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"),
        F.count(F.lit(1)).alias("frames"), F.min_by("v", "pos").alias("start_v"), F.max_by("v", "pos").alias("end_v"),
    ).join(edges, "g").select(
        "g", "flag", "start_pos", "end_pos", "frames", "start_v", "end_v",
        (F.col("start_pos") == F.col("lo")).alias("at_start"), (F.col("end_pos") == F.col("hi")).alias("at_end"),
    )
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_position_matches_row_number(seq, parts):
    order = [F.col("v").asc_nulls_first(), F.col("g"), F.col("pos")]
    got = global_position(seq, order, "n", partitions=parts).select("g", "pos", "n")
    want = seq.select("g", "pos", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_group_position_matches_row_number(spark, seq, parts):
    from drivelog.operators.ordering import group_position

    # One value repeated over most rows, as a recorder stuck on one sequence number would write.
    skewed = seq.withColumn("v", F.when(F.col("pos") % 5 != 0, F.lit(2)).otherwise(F.col("v")))
    order = [F.col("v").asc_nulls_last(), F.col("pos")]
    got = group_position(skewed, ["g"], order, "k", partitions=parts).select("g", "pos", "k")
    want = skewed.select("g", "pos", (F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1).alias("k"))
    assert sorted(got.collect()) == sorted(want.collect())
