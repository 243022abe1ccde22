"""Stored summary documents: lookup, ranking, serialisation, upsert and comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog import schema as S
from drivelog.operators.ordering import global_position, group_position


def latest_documents(stored: DataFrame) -> DataFrame:
    """Each recording's stored document with the greatest stored_at (ties: greatest summary_id).

    A ``max_by`` aggregation, combined map-side, instead of a window over all documents.
    """
    cols = stored.columns
    doc = F.max_by(F.struct(*cols), F.struct("stored_at", "summary_id")).alias("_d")
    return stored.groupBy("record_name").agg(doc).select("_d.*").select(*cols)


def _counts(stored: DataFrame) -> DataFrame:
    """Stored documents without their encounter lists, which then are not read."""
    return stored.select("record_name", "summary_id", "stored_at", *S.COUNT_COLUMNS)


def get_summary(stored: DataFrame, record_name: str) -> DataFrame:
    """One recording's stored document (no rows for an unknown name)."""
    return latest_documents(stored.where(F.col("record_name") == F.lit(record_name)))


def get_class_result(stored: DataFrame, record_name: str, kind: str) -> DataFrame:
    """One kind's encounter list and count from one recording's stored document."""
    if kind not in S.KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {', '.join(S.KINDS)}")
    doc = get_summary(stored, record_name)

    def as_track(e: Column) -> Column:
        ident = F.lit(None).cast("string") if kind == "traffic_light" else e["id"]
        return F.struct(
            ident.alias("id"),
            e["start_time"].alias("start_time"),
            e["end_time"].alias("end_time"),
            e["start_frame"].alias("start_frame"),
            e["end_frame"].alias("end_frame"),
        )

    return doc.select(
        "record_name",
        F.lit(kind).alias("kind"),
        F.transform(f"{kind}_time", as_track).alias("encounters"),
        F.col(f"{kind}_count").alias("encounter_count"),
    )


def check_sort_key(sort_key: str) -> None:
    if sort_key not in S.SORT_KEYS:
        raise ValueError(f"unknown sort key {sort_key!r}; expected one of {', '.join(S.SORT_KEYS)}")


def rank_summaries(summaries: DataFrame, sort_key: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Summaries numbered 1.. ascending by ``sort_key`` (nulls first), ties by record_name."""
    check_sort_key(sort_key)
    cols = ["record_name", *extra, *S.COUNT_COLUMNS]
    order = [F.col(sort_key).asc_nulls_first(), F.col("record_name").asc()]
    ranked = global_position(summaries.select(*cols), order, "position")
    return ranked.select("position", *cols)


def rank_recordings(stored: DataFrame, sort_key: str) -> DataFrame:
    """Stored summaries (one document per recording) ranked ascending by one count column."""
    return rank_summaries(latest_documents(_counts(stored)), sort_key, extra=("summary_id",))


def summaries_to_json(stored: DataFrame) -> DataFrame:
    """Each recording's stored document as the JSON the ranking endpoint returns.

    Lists keep their order and field names; null counts are written as JSON null.
    """
    doc = latest_documents(stored)
    body = F.struct(*[F.col(c) for c in S.SUMMARY_COLUMNS])
    return doc.select("record_name", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def ranked_documents(stored: DataFrame) -> DataFrame:
    """Every recording's stored document in the order of each sort key that the ranking endpoint documents.

    Only names and counts are ranked; the documents, lists included, join their places afterwards.
    """
    keys = [f"{kind}_count" for kind in S.KINDS]
    counts = latest_documents(_counts(stored))
    places = counts.select("record_name", F.explode(F.array(*[F.struct(F.lit(k).alias("sort_key"), F.col(k).alias("n")) for k in keys])).alias("k"))
    order = [F.col("n").asc_nulls_first(), F.col("record_name").asc()]
    ranked = group_position(places.select("k.*", "record_name"), ["sort_key"], order, "position", base=1)
    return ranked.join(summaries_to_json(stored), "record_name").select("sort_key", "position", "record_name", "document")


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: a recording with a new summary takes it; others keep their latest stored document."""
    fresh = new.select(*S.SUMMARY_COLUMNS, F.lit("new").alias("origin"))
    kept = (
        latest_documents(stored)
        .join(new.select("record_name"), "record_name", "left_anti")
        .select(*S.SUMMARY_COLUMNS, F.lit("stored").alias("origin"))
    )
    return fresh.unionByName(kept)


def stale_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Compare stored documents with fresh summaries: missing, orphan, match or stale."""
    old = latest_documents(_counts(stored)).select("record_name", *[F.col(c).alias(f"old_{c}") for c in S.COUNT_COLUMNS])
    cur = new.select("record_name", *[F.col(c).alias(f"new_{c}") for c in S.COUNT_COLUMNS], F.lit(True).alias("_new"))
    both = old.withColumn("_old", F.lit(True)).join(cur, "record_name", "full")
    differs = [
        F.when(~F.coalesce(F.col(f"old_{c}") == F.col(f"new_{c}"), F.lit(False)), F.lit(c))
        for c in S.COUNT_COLUMNS
    ]
    diff = F.array_sort(F.array_compact(F.array(*differs)))
    status = (
        F.when(F.col("_old").isNull(), F.lit("missing"))
        .when(F.col("_new").isNull(), F.lit("orphan"))
        .when(F.size(diff) == 0, F.lit("match"))
        .otherwise(F.lit("stale"))
    )
    return both.select(
        "record_name",
        status.alias("status"),
        F.when(status == "stale", diff).otherwise(F.array().cast("array<string>")).alias("differing"),
    )


def needs_refresh(frames: DataFrame, stored: DataFrame) -> DataFrame:
    """Recordings loaded after their latest stored summary, or never summarised (record_name)."""
    loads = frames.groupBy("record_name").agg(F.max("loaded_at").alias("loaded"))
    docs = stored.groupBy("record_name").agg(F.max("stored_at").alias("stored"))
    return (
        loads.join(docs, "record_name", "left")
        .where(F.col("stored").isNull() | (F.col("loaded") > F.col("stored")))
        .select("record_name")
    )


def list_summarized(stored: DataFrame) -> DataFrame:
    """Distinct names of recordings with a stored summary."""
    return stored.select("record_name").distinct()
