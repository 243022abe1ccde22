"""Stored-summary lookups, ranking, merge and comparison on small documents."""

import datetime as dt
import json

import pytest

from drivelog import schema as S
from drivelog.operators import stored

D1 = dt.datetime(2026, 3, 1)
D2 = dt.datetime(2026, 3, 2)


def doc(sid, name, when, vehicle=1, lights=()):
    tl = [(f"t{i}", i, f"u{i}", i + 1) for i in lights]
    return (sid, name, tl, [], [("9", "s", "e", 1, 2)] * vehicle, [], len(tl), 0, vehicle, 0, 10, vehicle, when)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        doc("a1", "rec_a", D1, vehicle=5),
        doc("a2", "rec_a", D2, vehicle=2, lights=(1, 2)),
        doc("b1", "rec_b", D2, vehicle=2),
        doc("b0", "rec_b", D2, vehicle=7),
        doc("c1", "rec_c", D1, vehicle=0),
    ]
    return spark.createDataFrame(rows, S.STORED_SUMMARY)


def test_latest_document(docs):
    got = {r.record_name: r.summary_id for r in stored.latest_documents(docs).collect()}
    assert got == {"rec_a": "a2", "rec_b": "b1", "rec_c": "c1"}


def test_get_summary_and_class(docs):
    assert stored.get_summary(docs, "nope").count() == 0
    (r,) = stored.get_class_result(docs, "rec_a", "traffic_light").collect()
    assert [e.id for e in r.encounters] == [None, None] and r.encounter_count == 2
    with pytest.raises(ValueError):
        stored.get_class_result(docs, "rec_a", "truck")


def test_rank(docs):
    got = [(r.position, r.record_name) for r in stored.rank_recordings(docs, "vehicle_count").orderBy("position").collect()]
    assert got == [(1, "rec_c"), (2, "rec_a"), (3, "rec_b")]
    with pytest.raises(ValueError):
        stored.rank_recordings(docs, "Vehicle_Count")


def test_json_keeps_nulls(spark, docs):
    nulls = docs.where("summary_id = 'c1'").selectExpr(
        *[f"CAST(NULL AS BIGINT) AS {c}" if c == "bicycle_count" else c for c in docs.columns]
    )
    (r,) = stored.summaries_to_json(nulls).collect()
    parsed = json.loads(r.document)
    assert parsed["bicycle_count"] is None and parsed["record_name"] == "rec_c"
    assert list(parsed) == list(S.SUMMARY_COLUMNS)


def test_merge_and_stale(spark, docs):
    new = docs.where("summary_id IN ('a2', 'c1')").drop("summary_id", "stored_at")
    fresh = new.union(spark.createDataFrame([doc("z", "rec_d", D1)], S.STORED_SUMMARY).drop("summary_id", "stored_at"))
    merged = {r.record_name: r.origin for r in stored.merge_summaries(docs, fresh).collect()}
    assert merged == {"rec_a": "new", "rec_c": "new", "rec_d": "new", "rec_b": "stored"}
    changed = fresh.selectExpr(*[("0 AS frame_count" if c == "frame_count" else c) for c in fresh.columns])
    got = {r.record_name: (r.status, r.differing) for r in stored.stale_summaries(docs, changed).collect()}
    assert got["rec_b"] == ("orphan", [])
    assert got["rec_d"] == ("missing", [])
    assert got["rec_a"] == ("stale", ["frame_count"])
    same = {r.record_name: r.status for r in stored.stale_summaries(docs, fresh).collect()}
    assert same["rec_a"] == "match"


def test_json_documents_match_stored_fields(spark, data_dir):
    from drivelog.sources.tables import read_stored_summaries

    docs = read_stored_summaries(spark, f"{data_dir}/odd")
    latest = {r.record_name: r.asDict(recursive=True) for r in stored.latest_documents(docs).collect()}
    out = {r.record_name: json.loads(r.document) for r in stored.summaries_to_json(docs).collect()}
    assert set(out) == set(latest)
    for name, parsed in out.items():
        want = {k: latest[name][k] for k in S.SUMMARY_COLUMNS}
        assert parsed == want, name
