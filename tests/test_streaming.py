"""Streaming jobs over a small landing folder whose files arrive as successive micro-batches."""

import datetime as dt
import os

from drivelog.operators.frames import frame_counts
from drivelog.operators.signals import signal_intervals
from drivelog.operators.summaries import summarize
from drivelog.operators.tracks import object_tracks
from drivelog.session import fresh_dir
from drivelog.streaming import frames as sf
from tests.helpers import frame, frames_df, rows_of

A = dt.datetime(2026, 3, 2, 8, 0)
B = dt.datetime(2026, 3, 5, 8, 0)


def _land(spark, folder, batches):
    """Write each batch as its own Parquet file, oldest first."""
    for i, rows in enumerate(batches):
        tmp = f"{folder}-tmp/{i}"
        frames_df(spark, rows).coalesce(1).write.parquet(tmp)
        part = [n for n in os.listdir(tmp.replace("file:", "")) if n.endswith(".parquet")][0]
        os.makedirs(folder.replace("file:", ""), exist_ok=True)
        os.rename(os.path.join(tmp.replace("file:", ""), part), os.path.join(folder.replace("file:", ""), f"{i:03d}.parquet"))


def test_load_split_over_batches(spark):
    signals = ["RED", "RED", "None", "GREEN", "GREEN", "GREEN", "None", "RED", "RED"]
    load_a = [
        frame("r", i, 10 + i, 100.0 + i, s, [("7", "VEHICLE", 100.0 + i)], loaded_at=A) for i, s in enumerate(signals)
    ]
    old = [frame("r", i, 10 + i, 100.0 + i, "RED", [("9", "BICYCLE", 1.0 + i)], loaded_at=A - dt.timedelta(days=1)) for i in range(3)]
    load_b = [frame("q", i, i, 50.0 + i, "RED", [("1", "PEDESTRIAN", 50.0 + i)], loaded_at=B) for i in range(4)]
    # In loaded_at order; load A is spread over three batches and out of position order.
    batches = [old + [load_a[i] for i in (4, 0, 2)], [load_a[i] for i in (1, 3, 8)], [load_a[i] for i in (5, 6, 7)] + load_b[:2], load_b[2:]]
    root = fresh_dir(spark, "test-stream")
    _land(spark, f"{root}/landing", batches)
    everything = frames_df(spark, [r for b in batches for r in b])

    sf.maintain_load_aggregates(sf.read_frame_stream(spark, f"{root}/landing"), f"{root}/agg", f"{root}/ck1")
    assert rows_of(sf.streamed_frame_counts(spark, f"{root}/agg")) == rows_of(frame_counts(everything))
    assert rows_of(sf.streamed_object_tracks(spark, f"{root}/agg")) == rows_of(object_tracks(everything))

    want = rows_of(signal_intervals(everything))
    for block_size in (2, 1 << 18):
        out = f"{root}/ivl{block_size}"
        stream = sf.read_frame_stream(spark, f"{root}/landing")
        sf.maintain_signal_intervals(stream, f"{root}/state{block_size}", out, f"{root}/ck{block_size}", block_size)
        assert rows_of(sf.streamed_signal_intervals(spark, out)) == want, block_size

    sf.maintain_summaries(sf.read_frame_stream(spark, f"{root}/landing"), f"{root}/state-sum", f"{root}/sum", f"{root}/ck3", 3)
    assert rows_of(sf.streamed_summaries(spark, f"{root}/sum")) == rows_of(summarize(everything))


def test_stream_loads_a_recording_without_a_name(spark):
    from drivelog import schema as S
    from drivelog.streaming import ingest

    root = fresh_dir(spark, "test-unnamed")
    rows = [(".json", '[{"sequenceNum": 4}]', A), ("b.json", '[{"sequenceNum": 5}]', A)]
    spark.createDataFrame(rows, S.RECORDING_FILES).coalesce(1).write.parquet(f"{root}/landing")
    files = ingest.read_file_stream(spark, f"{root}/landing")
    ingest.maintain_store(files, f"{root}/landed", f"{root}/store", f"{root}/quarantine", f"{root}/ck")
    got = {(r.record_name, r.sequenceNum) for r in ingest.streamed_ingest(spark, f"{root}/landed", f"{root}/store").collect()}
    assert got == {("", 4), ("b", 5)}


def test_a_batch_is_read_for_its_scalars_and_aggregates_only(spark, monkeypatch):
    read, written = [], sf.write_batch

    def write(df, root, batch_id, partition_by=()):
        read.append((root.rsplit("/", 1)[1], "LogicalRDD" in df._jdf.queryExecution().analyzed().toString() or "landing" in "".join(df.inputFiles())))
        written(df, root, batch_id, partition_by)

    monkeypatch.setattr(sf, "write_batch", write)
    root = fresh_dir(spark, "test-read-once")
    old = [frame("r", i, i, 1.0 + i, "RED", [("7", "VEHICLE", 1.0 + i)], loaded_at=A) for i in range(4)]
    new = [frame("r", i, i, 1.0 + i, "None", [("8", "VEHICLE", 1.0 + i)], loaded_at=B) for i in range(3)]
    _land(spark, f"{root}/landing", [old, new[:2], new[2:]])
    sf.maintain_summaries(sf.read_frame_stream(spark, f"{root}/landing"), f"{root}/state", f"{root}/out", f"{root}/ck")
    assert read == [("seen", True), ("pieces", False), ("partials", True), ("out", False)] * 3
    assert rows_of(sf.streamed_summaries(spark, f"{root}/out")) == rows_of(summarize(frames_df(spark, old + new)))
