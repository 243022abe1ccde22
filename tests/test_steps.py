"""Small steps of the analysis with hand-written answers."""

import datetime as dt

import pytest

from drivelog.functions import class_label
from drivelog.operators import catalog, detections, frames, signals, stored, tracks
from drivelog.schema import STORED_SUMMARY
from tests.helpers import frame, frames_df

NAN = float("nan")


@pytest.fixture(scope="module")
def fleet(spark):
    later = dt.datetime(2026, 3, 4)
    return frames_df(spark, [
        frame("a", 4, 12, 5.0, "RED", [("1", "VEHICLE", 5.0), ("2", None, 5.0)]),
        frame("a", 6, None, 6.0, "None", [("1", "VEHICLE", 6.0)]),
        frame("a", 9, 11, NAN, "", [("1", "VEHICLE", 4.0), ("3", "vehicle", 4.0), ("4", "BICYCLE", NAN)]),
        frame("b", 0, 1, 1.0, "GREEN"),
        frame("b", 1, 7, 1.0, signal_null=True, loaded_at=later),
    ])


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def test_lists(spark, fleet):
    assert rows(catalog.list_recordings(fleet)) == [("a",), ("b",)]
    empty = [None] * (len(STORED_SUMMARY) - 2)
    documents = spark.createDataFrame([(i, n, *empty) for i, n in (("1", "x"), ("2", "x"), ("3", "y"))], STORED_SUMMARY)
    assert rows(stored.list_summarized(documents)) == [("x",), ("y",)]


def test_frames(fleet):
    bounds = rows(frames.frame_bounds(fleet), "record_name", "min_pos", "max_pos", "min_seq", "max_seq")
    assert bounds == [("a", 4, 9, 11, 12), ("b", 1, 1, 7, 7)]
    assert [tuple(r)[:2] for r in rows(signals.flag_signal(fleet), "frame_pos", "indicator")] == [(1, 0), (4, 1), (6, 0), (9, 1)]
    numbered = frames.number_frames(fleet)
    place = next(c for c in numbered.columns if c not in ("record_name", "frame_pos", "sequenceNum"))
    assert rows(numbered.where("record_name = 'a'"), "frame_pos", place) == [(4, 1), (6, 2), (9, 0)]
    projected = frames.project_frames(fleet).where("record_name = 'a' and frameID = 12").first()
    assert (projected.timestamp, projected.signal, len(projected.object)) == (5.0, "RED", 2)


def test_detections(fleet):
    assert rows(detections.explode_detections(fleet), "id", "type", "frameID") == [
        ("1", "VEHICLE", 11), ("1", "VEHICLE", 12), ("1", "VEHICLE", None), ("2", None, 12), ("3", "vehicle", 11), ("4", "BICYCLE", 11)
    ]
    labelled = fleet.sparkSession.createDataFrame([("VEHICLE",), ("bicycle",), (None,)], "type string")
    assert rows(labelled.select(class_label("type"))) == [("bicycle",), ("vehicle",), (None,)]


def test_classes(fleet):
    one = tracks.filter_class(fleet, "VEHICLE")
    assert "type" not in one.columns
    assert rows(one, "record_name", "id", "start_frame", "end_frame") == [("a", "1", 11, 12)]
    assert tracks.filter_class(fleet, "vehicle").count() == 0
