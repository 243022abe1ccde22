"""Late detections and their share, with answers worked out by hand."""

import datetime as dt

from drivelog.operators.detections import late_detection_rate, late_detections
from drivelog.sources.tables import read_frames

T = dt.datetime(2026, 3, 2, 8, 0, 0)


def test_share_of_late_detections(spark, data_dir):
    schema = read_frames(spark, f"{data_dir}/sf0.001").schema
    car = lambda t: (t, 1.0, 0.0, 0.0, 0.0)

    def frame(i, t, objects):
        values = {"doc_id": str(i), "record_name": "r", "source_file": "r.json", "frame_pos": i, "sequenceNum": i, "autoDrivingCar": car(t), "object": objects, "loaded_at": T}
        return tuple(values.get(f.name) for f in schema.fields)

    rows = [
        frame(1, 10.0, [("a", "VEHICLE", 9.0), ("b", "VEHICLE", 9.9), ("c", "vehicle", 9.5)]),
        frame(2, 11.0, [("a", "VEHICLE", 10.0), ("b", "VEHICLE", None), ("p", "PEDESTRIAN", 11.5)]),
        frame(3, None, [("a", "VEHICLE", 1.0)]),
        frame(4, float("nan"), [("a", "VEHICLE", 1.0)]),
    ]
    frames = spark.createDataFrame(rows, schema)
    got = {r.type: (r.detections, r.late, round(r.share, 4)) for r in late_detection_rate(frames).collect()}
    assert got == {"VEHICLE": (3, 2, 0.6667), "vehicle": (1, 0, 0.0), "PEDESTRIAN": (1, 0, 0.0)}
    assert late_detections(frames).count() == 2
