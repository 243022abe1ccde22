"""Request-log validation, including bounds that are not plain integers."""

import datetime as dt

import pytest

from drivelog import schema as S
from drivelog.operators.requests import frame_requests, playback_demand, validate_api_requests
from drivelog.functions import strict_integer

T = dt.datetime(2026, 3, 2, 23, 30, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), (" 12 ", 12), ("+7", 7), ("-3", -3), ("1.5", None), ("1e3", None), ("", None), ("a1", None),
     ("\t5\n", 5), ("99999999999999999999", 2**63 - 1), ("-99999999999999999999", -(2**63))],
)
def test_strict_integer(spark, text, value):
    (r,) = spark.createDataFrame([(text,)], "t string").select(strict_integer("t").alias("v")).collect()
    assert r.v == value


def test_validation_reasons_and_repeats(spark):
    rows = [
        (1, T, S.FRAME_ROUTE, "c1", "r", "1", "2", None),
        (1, T, S.FRAME_ROUTE, "c1", "r", "1", "2", None),
        (2, T, S.FRAME_ROUTE, "c1", None, "1", "2", None),
        (3, T, S.FRAME_ROUTE, "c2", "r", "1 ", "x", None),
        (4, T, S.FRAME_ROUTE, "c2", "r", "9", "2", None),
        (5, T, S.RANK_ROUTE, "c1", None, None, None, "Vehicle_Count"),
        (6, T, S.RANK_ROUTE, "c1", None, None, None, None),
        (7, T, S.RANK_ROUTE, "c1", None, None, None, "record_name"),
        (8, T, S.LIST_ROUTE, "c1", None, None, None, None),
        (9, T, "/other", "c1", None, None, None, None),
    ]
    log = spark.createDataFrame(rows, S.API_REQUESTS)
    got = {r.request_id: (r.valid, r.reason) for r in validate_api_requests(log).collect()}
    assert got == {
        1: (True, None), 2: (False, "no_record"), 3: (False, "bad_bounds"), 4: (True, None),
        5: (False, "bad_sort_key"), 6: (False, "bad_sort_key"), 7: (True, None), 8: (True, None),
        9: (False, "unknown_route"),
    }
    assert sorted(r.request_id for r in frame_requests(log).collect()) == [1, 4]
    (d,) = playback_demand(log).collect()
    assert (d.requests, d.clients, d.frames_asked, str(d.day)) == (2, 2, 2, "2026-03-02")


def test_demand_of_a_request_without_limits(spark):
    rows = [(i, T, S.FRAME_ROUTE, "c", "r", "-5", "99999999999999999999", None) for i in (1, 2)]
    (r,) = playback_demand(spark.createDataFrame(rows, S.API_REQUESTS)).collect()
    assert (r.requests, r.frames_asked) == (2, 2**63 - 1)
