"""Nearest recordings against all pairs of frames compared."""

import math
import random

import pytest

from drivelog.operators.proximity import _positions, nearest_drives, squares_to_compare
from tests.helpers import LOAD, frames_df


def placed(record, pos, x, y):
    return (f"{record}-{pos}", record, f"{record}.json", pos, pos, (1.0, None, None, x, y), None, None, LOAD)


def check(spark, rows):
    where = {(r[1], r[3]): r[5][3:] for r in rows if r[5] and all(v is not None and math.isfinite(v) for v in r[5][3:])}
    apart = lambda a, b: math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2)
    want = {}
    for (name, _), a in where.items():
        want[name] = min([want.get(name, (math.inf, None)), *((apart(a, b), other) for (other, _), b in where.items() if other != name)], key=lambda w: (w[0], w[1] or ""))
    found = nearest_drives(frames_df(spark, rows)).collect()
    assert sorted(r.record_name for r in found) == sorted(want)
    for r in found:
        distance, nearest = want[r.record_name]
        assert r.nearest == nearest
        if nearest is None:
            assert (r.distance, r.frame_pos, r.nearest_frame_pos) == (None, None, None)
        else:
            assert r.distance == distance == apart(where[r.record_name, r.frame_pos], where[nearest, r.nearest_frame_pos])


def test_nearest_drives(spark):
    draw = random.Random(8)
    rows = []
    for r in range(16):
        # Half of the drives cross a busy place, one is far away, and two share all their places.
        spread = draw.choice([2.0, 300.0, 4000.0])
        x, y = (0.0, 0.0) if r % 2 else (draw.uniform(-spread, spread), draw.uniform(-spread, spread))
        for i in range(40):
            rows.append(placed(f"r{r}", i, round(x, 2) + (90_000.0 if r == 5 else 0.0), round(y, 2)))
            x, y = x + draw.choice([0, 0.01, -0.5, 7]), y + draw.choice([0, 0.02, -3])
    rows += [placed("copy", r[3], *r[5][3:]) for r in rows if r[1] == "r3"]
    rows += [placed("odd", 0, math.nan, 1.0), placed("odd2", 0, None, 1.0), placed("odd3", 0, math.inf, 0.0), placed("odd3", 1, -0.125, 0.0)]
    check(spark, rows)


@pytest.mark.parametrize("rows", [[], [placed("alone", 0, 1.0, 2.0), placed("alone", 1, 5.0, 2.0)], [placed(n, 0, 3.0, -4.0) for n in "cab"]])
def test_few_drives(spark, rows):
    check(spark, rows)


def test_standing_drives_compare_few_places(spark):
    # Both stood still, each at 144 places, and 20 units apart.
    rows = [placed(n, 12 * i + j, x + i / 100, 0.01 * j) for n, x in (("a", 1.0), ("b", 21.0)) for i in range(12) for j in range(12)]
    pairs, own, near = squares_to_compare(_positions(frames_df(spark, rows)))
    mine = own.withColumnsRenamed({"cx": "qx", "cy": "qy"}).select("record_name", "qx", "qy")
    others = near.withColumnsRenamed({"cx": "lx", "cy": "ly", "record_name": "other"}).select("lx", "ly", "other")
    compared = pairs.join(mine, ["record_name", "qx", "qy"]).join(others, ["lx", "ly"]).where("other != record_name")
    assert 0 < compared.count() < 2 * 12 * 40
    check(spark, rows)
