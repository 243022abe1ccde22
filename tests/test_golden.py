"""A hand-traced recording through tracks, intervals, summary and retrieval."""

import pytest
from drivelog.operators.signals import signal_intervals
from drivelog.operators.summaries import summarize
from drivelog.operators.tracks import object_tracks
from tests.helpers import frame, frames_df

T0 = 1_600_000_000.9


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        frame("record_a", 0, 100, T0, "None", [("1", "VEHICLE", T0), ("2", "PEDESTRIAN", T0)]),
        frame("record_a", 1, 101, T0 + 1, "RED",
              [("1", "VEHICLE", T0 + 1), ("2", "PEDESTRIAN", T0 + 1), ("3", "BICYCLE", T0 + 1)]),
        frame("record_a", 2, 102, T0 + 2, "GREEN", [("4", "UNKNOWN", T0 + 2), ("5", None, T0 + 2)]),
        frame("record_a", 3, 103, T0 + 3, signal_null=True, objects=[]),
        frame("record_a", 4, 104, T0 + 4, "RED",
              [("1", "VEHICLE", T0 + 4), ("2", "BICYCLE", T0 + 4), ("4", "UNKNOWN", T0 + 4), ("5", None, T0 + 4)]),
        frame("record_a", 5, 105, T0 + 5, "RED", [("2", "BICYCLE", T0 + 5.3)]),
    ]
    return frames_df(spark, rows)


def test_intervals(golden):
    got = sorted((r.start_time, r.start_frame, r.end_time, r.end_frame) for r in signal_intervals(golden).collect())
    assert got == [
        ("2020-09-13 12:26:41", 101, "2020-09-13 12:26:42", 102),
        ("2020-09-13 12:26:44", 104, "2020-09-13 12:26:45", 105),
    ]


def test_tracks(golden):
    got = sorted(
        (r.id, r.type, r.start_time, r.end_time, r.start_frame, r.end_frame) for r in object_tracks(golden).collect()
    )
    assert got == [
        ("1", "VEHICLE", "2020-09-13 12:26:40", "2020-09-13 12:26:44", 100, 104),
        ("2", "BICYCLE", "2020-09-13 12:26:44", "2020-09-13 12:26:46", 104, 105),
        ("2", "PEDESTRIAN", "2020-09-13 12:26:40", "2020-09-13 12:26:41", 100, 101),
        ("4", "UNKNOWN", "2020-09-13 12:26:42", "2020-09-13 12:26:44", 102, 104),
    ]


def test_summary(golden):
    (s,) = summarize(golden).collect()
    assert (s.frame_count, s.traffic_light_count, s.pedestrian_count, s.vehicle_count, s.bicycle_count) == (6, 2, 1, 1, 1)
    assert s.object_encounter_count == 3
    assert [e.start_frame for e in s.traffic_light_time] == [101, 104]
    assert s.vehicle_time[0].asDict() == {
        "id": "1", "start_time": "2020-09-13 12:26:40", "end_time": "2020-09-13 12:26:44",
        "start_frame": 100, "end_frame": 104,
    }


def test_summary_of_recording_without_encounters(spark):
    (s,) = summarize(frames_df(spark, [frame("quiet", 0, 1, 1.0), frame("quiet", 1, 2, 2.0)])).collect()
    assert s.traffic_light_time == [] and s.vehicle_time == []
    assert (s.frame_count, s.object_encounter_count) == (2, 0)


def test_detection_route_gives_same_tracks(spark, data_dir):
    from drivelog.operators.tracks import annotate_track_extents, multi_frame_tracks
    from drivelog.sources.tables import read_frames
    from tests.helpers import rows_of

    frames = read_frames(spark, f"{data_dir}/sf0.01")
    assert rows_of(multi_frame_tracks(annotate_track_extents(frames))) == rows_of(object_tracks(frames))
