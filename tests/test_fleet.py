"""Estimates within their stated error, and a reproducible sample."""

import math

from pyspark.sql import functions as F

from drivelog.operators.approx import approx_distinct_objects, approx_track_duration_quantiles, sample_frames
from drivelog.operators.current import current_frames
from drivelog.operators.detections import drop_incomplete
from drivelog.operators.tracks import track_durations
from drivelog.sources.tables import read_frames


def test_distinct_objects_within_bounds(spark, data_dir):
    frames = read_frames(spark, f"{data_dir}/sf0.01")
    exact = {
        r.record_name: r.n
        for r in drop_incomplete(frames).groupBy("record_name").agg(F.count_distinct("id", "type").alias("n")).collect()
    }
    approx = {r.record_name: r.approx_objects for r in approx_distinct_objects(frames).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(approx[name] - n) <= bound, name


def test_quantiles_within_rank_error(spark, data_dir):
    frames = read_frames(spark, f"{data_dir}/sf0.01")
    durations = {}
    for r in track_durations(frames).where(F.col("type").isin("PEDESTRIAN", "VEHICLE", "BICYCLE")).collect():
        durations.setdefault(r.type, []).append(r.duration_sec)
    for r in approx_track_duration_quantiles(frames).collect():
        values = sorted(durations[r.type])
        assert r.tracks == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (r.type, q)
            target = q * len(values)
            assert min(abs(i + 1 - target) for i in ranks) <= 0.01 * len(values) + 1


def test_sample_is_reproducible_and_sized(spark, data_dir):
    frames = read_frames(spark, f"{data_dir}/sf0.1")
    a = sample_frames(frames, 0.01, 7)
    b = sample_frames(frames.repartition(13), 0.01, 7)
    assert sorted(r.doc_id for r in a.collect()) == sorted(r.doc_id for r in b.collect())
    n = current_frames(frames).count()
    got = a.count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sample_frames(frames, 0.01, 8).select("doc_id").subtract(a.select("doc_id")).count() > 0
