"""Choosing test recordings and comparing deliveries, against plain versions and hand-written answers."""

import datetime as dt
import random

import pytest

from drivelog.operators.coverage import select_recordings
from drivelog.operators.deliveries import delivery_changes
from tests.helpers import LOAD, frame, frames_df


def greedy(rows):
    """The same choice, made over all recordings in memory."""
    shows, sizes = {}, {}
    for _, name, _, _, seq, _, signal, objects, _ in rows:
        sizes[name] = sizes.get(name, 0) + 1
        shows.setdefault(name, set())
        if seq is None or signal is None or signal[0] is None:
            continue
        ids = {}
        for id_, kind, at in objects or ():
            if None not in (id_, kind, at):
                ids.setdefault(kind, set()).add(id_)
        shows[name] |= {(signal[0], kind, len(own)) for kind, own in ids.items()}
    chosen, covered = [], set()
    while True:
        name = min(shows, key=lambda n: (-len(shows[n] - covered), sizes[n], n), default=None)
        if name is None or not shows[name] - covered:
            return chosen
        added = len(shows[name] - covered)
        covered |= shows[name]
        chosen.append((len(chosen) + 1, name, sizes[name], added, len(covered)))


@pytest.mark.parametrize("most_compared", [1, 40, 500_000])
def test_selection_is_greedy(spark, most_compared):
    draw = random.Random(5)
    rows = []
    for r in range(14):
        for i in range(draw.randrange(1, 12)):
            objects = [(str(draw.randrange(6)), draw.choice(["VEHICLE", "vehicle", "BICYCLE", None]), draw.choice([1.0, 1.0, None])) for _ in range(draw.randrange(7))]
            signal = draw.choice(["RED", "red", "None", None])
            rows.append(frame(f"r{r}", i, draw.choice([i, i, None]), 1.0, signal, objects, signal_null=draw.random() < 0.1))
    found = [tuple(r) for r in select_recordings(frames_df(spark, rows), most_compared).orderBy("position").collect()]
    assert found == greedy(rows) and len(found) > 3


def test_selection_of_nothing(spark):
    assert select_recordings(frames_df(spark, [frame("r", 0, 1, 1.0)])).count() == 0


def test_delivery_changes(spark):
    later = LOAD + dt.timedelta(hours=1)
    seen = [("a", "VEHICLE", 1.0), ("b", "VEHICLE", float("nan"))]
    stored = [
        frame("r", 0, 1, 1.0, "RED", seen), frame("r", 1, 1, 2.0), frame("r", 2, 2, 3.0), frame("r", 3, None, 4.0), frame("r", 4, 9, 5.0, objects=None),
        # The repeats of number 1 in another order, number 2 only once more, and 9 unchanged.
        frame("r", 0, 1, 2.0, loaded_at=later), frame("r", 1, 1, 1.0, "RED", [seen[0], ("b", "VEHICLE", None)], loaded_at=later),
        frame("r", 2, 2, 3.0, loaded_at=later), frame("r", 3, 2, 3.0, loaded_at=later), frame("r", 4, 9, 5.0, loaded_at=later),
        frame("once", 0, 1, 1.0), frame("again", 0, 1, float("nan"), signal_null=True),
    ]
    waiting = [frame("again", 0, 1, 1.0, None, car_null=True), frame("again", 1, 2, 1.0), frame("new", 0, 1, 1.0), frame("r", 0, 9, 5.0, "RED")]
    found = delivery_changes(frames_df(spark, stored), frames_df(spark, waiting)).collect()
    assert sorted(map(tuple, found)) == [
        ("again", 2, True, 2, 1, 0, 0, 1),
        ("r", 2, False, 5, 0, 1, 1, 2),
        ("r", 3, True, 1, 0, 2, 1, 0),
    ]
