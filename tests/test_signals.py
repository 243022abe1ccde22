"""Signal runs on letter patterns, one recording per pattern (frames numbered from 0)."""

import pytest

from drivelog.operators.signals import legacy_signal_intervals, signal_intervals, signal_transitions
from tests.helpers import frame, frames_df, pattern_frames

# pattern: (default, min_frames=1, legacy pairing); each a list of (start_pos, end_pos)
CASES = {
    "NRRRN": ([(1, 3)], [(1, 3)], [(1, 3)]),
    "RRNGG": ([(0, 1), (3, 4)], [(0, 1), (3, 4)], [(0, 1), (3, 4)]),
    "RGR": ([(0, 2)], [(0, 2)], [(0, 2)]),
    "NNN": ([], [], []),
    "RR-RR": ([(0, 1), (3, 4)], [(0, 1), (3, 4)], [(0, 1), (3, 4)]),
    "NUUN": ([(1, 2)], [(1, 2)], [(1, 2)]),
    "RNRRN": ([(2, 3)], [(0, 0), (2, 3)], [(2, 3)]),
    "NRRNR": ([(1, 2)], [(1, 2), (4, 4)], [(1, 2)]),
    "R": ([], [(0, 0)], []),
    "NRN": ([], [(1, 1)], []),
    "NRNRRN": ([(3, 4)], [(1, 1), (3, 4)], [(1, 3)]),
    "NRNRN": ([], [(1, 1), (3, 3)], [(1, 3)]),
}


def by_pattern(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["record_name"], []).append((r["start_pos"], r["end_pos"]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def patterns(spark):
    return pattern_frames(spark, {p: p for p in CASES})


@pytest.mark.parametrize("block_size", [1 << 18, 2, 3])
def test_default_intervals(patterns, block_size):
    got = by_pattern(signal_intervals(patterns, block_size=block_size))
    for p, (want, _, _) in CASES.items():
        assert got.get(p, []) == want, p


@pytest.mark.parametrize("block_size", [1 << 18, 2])
def test_all_runs(patterns, block_size):
    got = by_pattern(signal_intervals(patterns, min_frames=1, block_size=block_size))
    for p, (_, want, _) in CASES.items():
        assert got.get(p, []) == want, p


@pytest.mark.parametrize("block_size", [1 << 18, 2])
def test_legacy_pairing(patterns, block_size):
    got = by_pattern(legacy_signal_intervals(patterns, block_size=block_size))
    for p, (_, _, want) in CASES.items():
        assert got.get(p, []) == want, p


def test_gaps_in_sequence_do_not_split(spark):
    rows = [frame("r", i, s, 1_600_000_000.0 + i, "RED") for i, s in enumerate([1, 2, 50])]
    got = signal_intervals(frames_df(spark, rows)).collect()
    assert [(r.start_frame, r.end_frame) for r in got] == [(1, 50)]


def test_null_start_time_kept_and_boundary_times_used(spark):
    rows = [
        frame("r", 0, 10, float("nan"), "RED"),
        frame("r", 1, 11, 1_600_000_009.7, "GREEN"),
        frame("r", 2, 12, 1_600_000_001.2, "RED"),
    ]
    (r,) = signal_intervals(frames_df(spark, rows)).collect()
    assert r.start_time is None
    assert r.end_time == "2020-09-13 12:26:41"


def test_null_struct_and_lower_case(spark):
    rows = [
        frame("r", 0, 1, 1.0, signal_null=True),
        frame("r", 1, 2, 2.0, "red"),
        frame("r", 2, 3, 3.0, ""),
        frame("r", 3, 4, 4.0, "none"),
        frame("r", 4, 5, 5.0, "None"),
    ]
    (r,) = signal_intervals(frames_df(spark, rows)).collect()
    assert (r.start_pos, r.end_pos) == (1, 3)


def test_only_latest_load_counts(spark):
    import datetime as dt

    old = dt.datetime(2026, 3, 1)
    rows = [frame("r", i, i, float(i), "RED", loaded_at=old) for i in range(4)]
    rows += [frame("r", i, i, float(i), ch) for i, ch in enumerate(["RED", "None", "RED", "RED"])]
    got = [(r.start_pos, r.end_pos) for r in signal_intervals(frames_df(spark, rows)).collect()]
    assert got == [(2, 3)]


@pytest.mark.parametrize("block_size", [1 << 18, 2, 3])
def test_transitions(spark, block_size):
    df = pattern_frames(spark, {"a": "NRRNR-"})
    got = signal_transitions(df, block_size=block_size).orderBy("frame_pos").collect()
    assert [r.indicator for r in got] == [0, 1, 1, 0, 1, 0]
    assert [r.section_start for r in got] == [0, 1, 0, 1, 1, 1]
    assert [r.section_end for r in got] == [1, 0, 1, 1, 1, 0]


def test_tiny_blocks_match_one_block_on_real_data(spark, data_dir):
    from drivelog.sources.tables import read_frames

    frames = read_frames(spark, f"{data_dir}/sf0.001")
    one = signal_intervals(frames, min_frames=1).orderBy("record_name", "start_pos").collect()
    many = signal_intervals(frames, min_frames=1, block_size=5).orderBy("record_name", "start_pos").collect()
    assert one == many
    assert len(one) > 0
    legacy_one = legacy_signal_intervals(frames).orderBy("record_name", "start_pos").collect()
    legacy_many = legacy_signal_intervals(frames, block_size=7).orderBy("record_name", "start_pos").collect()
    assert legacy_one == legacy_many
