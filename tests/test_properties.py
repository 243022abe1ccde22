"""Property tests: random recordings against plain-Python brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from drivelog.operators.signals import legacy_signal_intervals, signal_intervals
from drivelog.operators.tracks import object_tracks
from tests.helpers import frame, frames_df

SIGNALS = ["RED", "GREEN", "None", None, "", "none"]


def has(v):
    return v is not None and v != "None"


def brute_runs(values):
    out, start = [], None
    for i, v in enumerate(values + [None]):
        if i < len(values) and has(v):
            start = i if start is None else start
        elif start is not None:
            out.append((start, i - 1))
            start = None
    return out


def brute_legacy(values):
    n = len(values)
    ind = [1 if has(v) else 0 for v in values]
    bounds = []
    for i in range(n):
        if not ind[i]:
            continue
        opens = i > 0 and ind[i - 1] != ind[i]
        closes = i < n - 1 and ind[i + 1] != ind[i]
        if (opens and i < n - 1) or (closes and i > 0) or (not opens and i == n - 1) or (not closes and i == 0):
            bounds.append(i)
    return [(bounds[k], bounds[k + 1]) for k in range(0, len(bounds) - 1, 2)]


recordings = st.lists(st.lists(st.sampled_from(SIGNALS), min_size=1, max_size=25), min_size=1, max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=recordings, block=st.integers(min_value=1, max_value=9), gap=st.integers(min_value=1, max_value=3))
def test_signal_runs_match_brute_force(spark, recs, block, gap):
    rows = []
    for r, values in enumerate(recs):
        for i, v in enumerate(values):
            # positions with gaps, which do not split runs
            rows.append(frame(f"r{r}", i * gap, 1000 + i, 1_700_000_000.0 + i, v))
    df = frames_df(spark, rows)
    got_all, got_legacy = {}, {}
    for row in signal_intervals(df, min_frames=1, block_size=block).collect():
        got_all.setdefault(row.record_name, []).append((row.start_pos // gap, row.end_pos // gap))
    for row in legacy_signal_intervals(df, block_size=block).collect():
        got_legacy.setdefault(row.record_name, []).append((row.start_pos // gap, row.end_pos // gap))
    for r, values in enumerate(recs):
        assert sorted(got_all.get(f"r{r}", [])) == brute_runs(values)
        assert sorted(got_legacy.get(f"r{r}", [])) == brute_legacy(values)


detection = st.tuples(
    st.sampled_from(["1", "2", "3", None]),
    st.sampled_from(["VEHICLE", "vehicle", "PEDESTRIAN", None]),
    st.one_of(st.floats(min_value=1e9, max_value=2e9), st.just(float("nan")), st.none()),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.integers(0, 30), st.none()), st.lists(detection, max_size=4)), min_size=1, max_size=20))
def test_tracks_match_brute_force(spark, frames):
    rows = [frame("r", i, seq, 1e9, "None", dets) for i, (seq, dets) in enumerate(frames)]
    got = {(r.id, r.type): (r.start_frame, r.end_frame) for r in object_tracks(frames_df(spark, rows)).collect()}
    want = {}
    for seq, dets in frames:
        for i, t, ts in dets:
            if seq is None or i is None or t is None or ts is None or ts != ts:
                continue
            lo, hi = want.get((i, t), (seq, seq))
            want[(i, t)] = (min(lo, seq), max(hi, seq))
    assert got == {k: v for k, v in want.items() if v[0] != v[1]}


def test_results_survive_repartitioning_and_other_recordings(spark, data_dir):
    from pyspark.sql import functions as F

    from drivelog.operators.summaries import encounter_timeline, summarize
    from drivelog.sources.tables import read_frames
    from tests.helpers import rows_of

    frames = read_frames(spark, f"{data_dir}/sf0.001")
    base = rows_of(summarize(frames))
    assert rows_of(summarize(frames.repartition(11, "frame_pos"))) == base
    assert rows_of(encounter_timeline(frames.repartition(5))) == rows_of(encounter_timeline(frames))
    names = sorted(r.record_name for r in frames.select("record_name").distinct().collect())
    dropped = names[0]
    without = summarize(frames.where(F.col("record_name") != dropped))
    assert rows_of(without) == rows_of(summarize(frames).where(F.col("record_name") != dropped))
