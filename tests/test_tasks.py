"""Work on single objects is dealt into more tasks the more frames there are, with the same result."""

import pytest

from drivelog.operators import sequence, tracks
from tests.helpers import frame, frames_df, rows_of


@pytest.mark.parametrize("operator", [tracks.duplicate_first_frame_tracks])
def test_tasks_grow_with_the_frames(spark, monkeypatch, operator):
    twice = [("1", "VEHICLE", 1e9), ("1", "VEHICLE", 1e9)]
    frames = frames_df(spark, [frame(r, i, i, 1e9 + i, objects=twice if i % 20 < 5 else []) for r in "abc" for i in range(44)])
    whole = rows_of(operator(frames))
    monkeypatch.setattr(sequence, "TASK_FRAMES", 10)
    dealt = operator(frames)
    assert ", 14), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert rows_of(dealt) == whole != []
