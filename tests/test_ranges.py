"""Bucketed range joins against a brute-force comparison of every pair."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivelog.operators.ranges import overlapping_ranges, point_in_range

ranges = st.lists(
    st.tuples(st.sampled_from("ab"), st.one_of(st.integers(-20, 60), st.none()), st.one_of(st.integers(-20, 60), st.none())),
    max_size=12,
)
points = st.lists(st.tuples(st.sampled_from("ab"), st.one_of(st.integers(-25, 65), st.none())), max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ps=points, rs=ranges, width=st.integers(1, 16))
def test_point_in_range(spark, ps, rs, width):
    p = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(ps)], "k string, pid int, v bigint")
    r = spark.createDataFrame([(k, i, s, e) for i, (k, s, e) in enumerate(rs)], "k string, rid int, s bigint, e bigint")
    got = sorted((row.pid, row.rid) for row in point_in_range(p, r, ["k"], "v", "s", "e", width).collect())
    want = sorted(
        (i, j)
        for i, (pk, v) in enumerate(ps)
        for j, (rk, s, e) in enumerate(rs)
        if pk == rk and None not in (v, s, e) and s <= v <= e
    )
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=ranges, right=ranges, width=st.integers(1, 16))
def test_overlapping_ranges(spark, left, right, width):
    a = spark.createDataFrame([(k, i, s, e) for i, (k, s, e) in enumerate(left)], "k string, lid int, ls bigint, le bigint")
    b = spark.createDataFrame([(k, i, s, e) for i, (k, s, e) in enumerate(right)], "k string, rid int, rs bigint, re bigint")
    got = sorted((row.lid, row.rid) for row in overlapping_ranges(a, b, ["k"], ("ls", "le"), ("rs", "re"), width).collect())
    want = sorted(
        (i, j)
        for i, (ak, s1, e1) in enumerate(left)
        for j, (bk, s2, e2) in enumerate(right)
        if ak == bk and None not in (s1, e1, s2, e2) and s1 <= e1 and s2 <= e2 and max(s1, s2) <= min(e1, e2)
    )
    assert got == want


def test_ranges_of_any_length(spark):
    """One corrupt frame number makes a range of any length; it still meets every point inside it."""
    far = 2**62
    r = spark.createDataFrame([("a", 1, 0, far), ("a", 2, -far, 5), ("a", 3, 4, 6), ("a", 4, 0, 70_000)], "k string, rid int, s bigint, e bigint")
    p = spark.createDataFrame([("a", 1, 5), ("a", 2, 69_999), ("a", 3, far - 1), ("a", 4, -7)], "k string, pid int, v bigint")
    got = {(row.pid, row.rid) for row in point_in_range(p, r, ["k"], "v", "s", "e").collect()}
    assert got == {(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 4), (3, 1), (4, 2)}
    other = r.toDF("k", "other", "s2", "e2")
    pairs = sorted((row.rid, row.other) for row in overlapping_ranges(r, other, ["k"], ("s", "e"), ("s2", "e2")).collect())
    assert pairs == [(a, b) for a in range(1, 5) for b in range(1, 5)]


def test_long_ranges_are_matched_by_many_tasks(spark):
    p = spark.range(0, 200_000, 100, 1).select(F.lit("a").alias("k"), F.col("id").alias("v"))
    r = spark.createDataFrame([("a", i, i, 199_999) for i in range(5)], "k string, rid int, s bigint, e bigint")
    tasks = point_in_range(p, r, ["k"], "v", "s", "e").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 5 * 2000 - 4
    assert max(t["count"] for t in tasks) < 5000
