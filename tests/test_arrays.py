"""JSON array files: one for each name, in order, whole and readable in ranges."""

import json
import tracemalloc
from pathlib import Path

import pyarrow as pa

from drivelog import schema as S
from drivelog.plans.summaries import publish_rankings
from tests.helpers import LOAD

NAMES = ["plain", "a b", "x/y", "50%?#1", "", "_hidden", "é"]


def test_rankings(spark, tmp_path):
    encounter = [("2026-03-02 10:00:00", 1, "2026-03-02 10:00:01", 5)]
    counts = {"b": (2, None, 1, 0), "a": (2, 5, 1, 3), "c": (None, 4, 0, 3)}
    rows = [(f"id{n}", n, encounter, [], [], None, *c, 9, 9, LOAD) for n, c in counts.items()]
    rows.append(("id0", "c", [], [], [], [], 7, 7, 7, 7, 7, 7, LOAD))  # of two documents of one time the greater id counts
    spark.createDataFrame(rows, S.STORED_SUMMARY).write.parquet(str(tmp_path / "stored_summaries.parquet"))
    ranked = publish_rankings(spark, str(tmp_path), str(tmp_path / "out")).collect()
    expected = {"traffic_light_count": "cab", "pedestrian_count": "bca", "vehicle_count": "cab", "bicycle_count": "bac"}
    for key, order in expected.items():
        own = sorted((r for r in ranked if r.sort_key == key), key=lambda r: r.position)
        assert [(r.position, r.record_name) for r in own] == list(enumerate(order, 1))
        file = json.loads((tmp_path / "out" / f"{key}.json").read_text())
        assert file == [json.loads(r.document) for r in own]
        document = next(d for d in file if d["record_name"] == "b")
        assert document["traffic_light_time"] == [dict(zip(("start_time", "start_frame", "end_time", "end_frame"), encounter[0]))]
        assert document["pedestrian_count"] is None and document["bicycle_time"] is None and "summary_id" not in document
