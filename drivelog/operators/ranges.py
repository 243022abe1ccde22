"""Range joins expressed as equi-joins on buckets.

Spark has no native range join, and a join on the recording alone would pair every frame of a
recording with every range of it. Instead each range is exploded into the buckets it covers, each
point falls into one bucket, and the join is an equi-join on (keys, bucket) followed by the exact
range test. Long ranges use wider buckets, so none covers more than about ``SPAN`` of them, however
far apart its ends are; a point is repeated once for each width that ranges of its keys use.
Widths grow in small steps, so a long range still covers many buckets. As a few points can match
a great many ranges, points are spread over all tasks by bucket, however small they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that a range may cover before it uses wider ones.
SPAN = 1024
#: How much wider the buckets of each level are than those of the level below.
WIDER = 16


def _level(start: Column, end: Column, width: int) -> Column:
    """0 for ranges of up to ``SPAN`` buckets of ``width``, 1 for up to ``WIDER`` times that, and so on."""
    spans = (end.cast("double") - start.cast("double")) / F.lit(float(width * SPAN))
    return F.ceil(F.log(float(WIDER), F.greatest(spans, F.lit(1.0)))).cast("int")


def _bucket(value: Column, level: Column, width: int) -> Column:
    return F.floor(value / (F.lit(float(width)) * F.pow(F.lit(float(WIDER)), level))).cast("bigint")


def point_in_range(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point: str,
    start: str,
    end: str,
    width: int = 64,
    bucket_start: Column | None = None,
    bucket_end: Column | None = None,
) -> DataFrame:
    """Pairs of a point row and a range row with equal ``keys`` and ``start <= point <= end``.

    Ranges with a null end or ``start > end`` match nothing; points with a null value neither.
    ``bucket_start``/``bucket_end`` may narrow the buckets a range is exploded into (for example
    to the least and greatest point of its key) when they are known to contain every match.
    The two inputs must not share column names other than ``keys``.
    """
    lo = bucket_start if bucket_start is not None else F.col(start)
    hi = bucket_end if bucket_end is not None else F.col(end)
    r = ranges.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)) & (lo <= hi)
    ).withColumn("_level", _level(lo, hi, width))
    levels = r.groupBy(*keys).agg(F.collect_set("_level").alias("_levels"))
    level = F.col("_level")
    r = r.withColumn("_bucket", F.explode(F.sequence(_bucket(lo, level, width), _bucket(hi, level, width))))
    p = points.where(F.col(point).isNotNull()).join(levels, list(keys)).withColumn("_level", F.explode("_levels"))
    p = p.drop("_levels").withColumn("_bucket", _bucket(F.col(point), level, width))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = p.repartition(tasks, *keys, "_level", "_bucket")
    return (
        p.join(r, [*keys, "_level", "_bucket"])
        .where((F.col(point) >= F.col(start)) & (F.col(point) <= F.col(end)))
        .drop("_level", "_bucket")
    )


def overlapping_ranges(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
    width: int = 256,
) -> DataFrame:
    """Pairs of ranges with equal ``keys`` that share at least one value, ends included.

    Two ranges overlap when one of them starts inside the other, so each pair is found where the
    later start lies, and appears once without a distinct. The inputs must not share column names
    other than ``keys``.
    """
    ls, le = left_range
    rs, re = right_range
    right_starts = right.where(F.col(rs) <= F.col(re))
    left_starts = left.where(F.col(ls) <= F.col(le))
    starts_right = point_in_range(right_starts, left, keys, rs, ls, le, width)
    starts_left = point_in_range(left_starts, right, keys, ls, rs, re, width).where(F.col(ls) > F.col(rs))
    return starts_left.unionByName(starts_right)
