"""The serving layer's request log: de-duplication, validation and playback demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog import schema as S
from drivelog.functions import epoch_day, is_strict_integer, strict_integer


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; a log line shipped twice repeats the whole row."""
    return requests.dropDuplicates(["request_id"])


def rejection_reason(route=None) -> F.Column:
    """Why a logged request is invalid, or null when it is valid."""
    route = F.col("route") if route is None else route
    bounds_ok = is_strict_integer("frame_start") & is_strict_integer("frame_end")
    frame = F.when(F.col("record_name").isNull(), F.lit("no_record")).when(~bounds_ok, F.lit("bad_bounds"))
    rank = F.when(~F.coalesce(F.col("sort_key").isin(*S.SORT_KEYS), F.lit(False)), F.lit("bad_sort_key"))
    return (
        F.when(route == F.lit(S.FRAME_ROUTE), frame)
        .when(route == F.lit(S.RANK_ROUTE), rank)
        .when(route == F.lit(S.LIST_ROUTE), F.lit(None).cast("string"))
        .otherwise(F.lit("unknown_route"))
    )


def validate_api_requests(requests: DataFrame) -> DataFrame:
    """Every distinct request with whether it is valid and, if not, why."""
    reason = rejection_reason()
    return distinct_requests(requests).select(
        "request_id", "received_at", "route", reason.isNull().alias("valid"), reason.alias("reason")
    )


def frame_requests(requests: DataFrame) -> DataFrame:
    """Valid frame requests, one per request_id, with their bounds read as integers (lo, hi)."""
    frames_route = distinct_requests(requests.where(F.col("route") == F.lit(S.FRAME_ROUTE)))
    return frames_route.where(rejection_reason().isNull()).select(
        "request_id",
        "received_at",
        "client_addr",
        "record_name",
        strict_integer("frame_start").alias("lo"),
        strict_integer("frame_end").alias("hi"),
    )


def rejected_frame_requests(requests: DataFrame) -> DataFrame:
    """Frame requests set aside as invalid, with their reason."""
    frames_route = distinct_requests(requests.where(F.col("route") == F.lit(S.FRAME_ROUTE)))
    reason = rejection_reason()
    return frames_route.where(reason.isNotNull()).select("request_id", "record_name", reason.alias("reason"))


def utc_day(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return epoch_day(F.unix_seconds(F.col(ts)).cast("double"))


def utc_hour(ts: str) -> F.Column:
    """The start of the UTC hour holding a timestamp."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def playback_demand(requests: DataFrame) -> DataFrame:
    """Valid frame requests per recording (as logged) and UTC day: requests, callers, frames asked.

    A sum of frames beyond 64 bits is given as the largest 64-bit value.
    """
    valid = frame_requests(requests)
    lo, hi = (F.col(c).cast("decimal(20,0)") for c in ("lo", "hi"))
    asked = F.when(lo <= hi, hi - lo + 1)
    return valid.groupBy("record_name", utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_addr").alias("clients"),
        F.least(F.coalesce(F.sum(asked), F.lit(0)), F.lit(2**63 - 1)).cast("bigint").alias("frames_asked"),
    )


def request_metrics(requests: DataFrame) -> DataFrame:
    """Requests per route and UTC hour: distinct requests, invalid ones and distinct callers."""
    checked = distinct_requests(requests).select(
        "route", "client_addr", utc_hour("received_at").alias("window_start"),
        rejection_reason().isNotNull().alias("invalid"),
    )
    return checked.groupBy("route", "window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("invalid").alias("invalid"),
        F.count_distinct("client_addr").alias("clients"),
    )
