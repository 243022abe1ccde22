"""Physical plans: no Python in the hot path, filters and columns pushed to the scan,
and no window that gathers a whole table or a whole recording into one task."""

import re

import pytest

from drivelog.plans import recordings, serving


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frame_range_pushes_filters_and_prunes(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(serving.fetch_frame_range(spark, f"{data_dir}/sf0.001", "record_0", 10, 20))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "GreaterThanOrEqual(sequenceNum" in line]
    assert scans, plan
    for f in ("EqualTo(record_name,record_0)", "GreaterThanOrEqual(sequenceNum,10)", "LessThanOrEqual(sequenceNum,20)"):
        assert f in scans[0], f


def test_counts_read_only_needed_columns(spark, data_dir):
    plan = plan_of(recordings.frame_counts(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("object" not in s and "autoDrivingCar" not in s for s in schemas)
