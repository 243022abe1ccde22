"""Hard braking and the fleet report, with hand-written answers."""

import datetime as dt

from pyspark.sql import functions as F

from drivelog import schema as S
from drivelog.operators.driving import fleet_report, hard_braking
from tests.helpers import frame, frames_df

NAN, INF = float("nan"), float("inf")


def test_braking(spark):
    ped, car = ("1", "PEDESTRIAN", 1.0), ("7", "VEHICLE", 1.0)
    rows = [  # position, time, speed; times are not in the order of positions
        (0, 10.0, 9.0, "RED", []), (1, 11.0, 20.0, "GREEN", [ped]), (3, 12.0, 15.0, "RED", [ped, car]), (2, 13.0, 10.0, "RED", [("2", "PEDESTRIAN", 1.0)]),
        (4, 13.0, 99.0, "RED", [("3", "PEDESTRIAN", 1.0)]), (5, 14.0, NAN, "RED", []), (6, INF, 1.0, "RED", []), (7, 15.0, 10.0, "RED", []),
        (8, 16.0, 4.5, "None", [car, ("9", "BICYCLE", NAN)]), (9, 17.0, 30.0, "RED", []), (10, 27.0, 20.0, "RED", []), (11, 28.0, 19.0, "RED", []),
    ]
    frames = frames_df(spark, [frame("r", pos, pos, ts, signal, objects) for pos, ts, _, signal, objects in rows])
    speed = F.element_at(F.create_map(*[F.lit(x) for pos, _, s, _, _ in rows for x in (pos, s)]), F.col("frame_pos").cast("int"))
    frames = frames.withColumn("autoDrivingCar", F.col("autoDrivingCar").withField("speed", speed))
    for size in (1, 3, 1000):
        found = sorted(map(tuple, hard_braking(frames, 5, 3, size).collect()))
        assert found == [("r", 1, 2, 20.0, 10.0, 2.0, "GREEN", 2, 1, 0), ("r", 7, 8, 10.0, 4.5, 1.0, "RED", 0, 1, 0)]


def test_report(spark):
    objects = [("1", "VEHICLE", 1.0)]
    frames = frames_df(spark, [frame(r, i, i, 3600.0 * i, "None", objects) for r in ("a", "b", "c") for i in range(2)] + [frame("d", 0, 0, 5.0)])
    at = lambda day: dt.datetime(2026, 3, day)
    log = [(1, "a", "car_1", "Harbour", None, at(2)), (2, "a", "car_2", "Harbour", None, at(3)), (3, "a", "car_1", None, None, at(3)), (4, "b", "car_1", "Old", "x", at(1)), (5, "gone", "car_9", "", "", at(1))]
    rows = {(r.level, r.name): tuple(r)[2:] for r in fleet_report(frames, spark.createDataFrame(log, S.DRIVES)).collect()}
    assert rows[("fleet", None)] == (4, 7, 3.0, 0, 0, 3, 0, 1.0)
    assert rows[("car", "car_1")] == (2, 4, 2.0, 0, 0, 2, 0, 1.0)
    assert rows[("car", None)] == (2, 3, 1.0, 0, 0, 1, 0, 1.0)
    assert rows[("area", None)] == (3, 5, 2.0, 0, 0, 2, 0, 1.0)
    assert {k for k in rows if k[0] == "route"} == {("route", None), ("route", "x")} and len(rows) == 7
