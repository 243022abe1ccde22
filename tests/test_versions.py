"""Outputs of streams stay readable from few folders, however many batches wrote them."""

from pyspark.sql import functions as F

from drivelog.streaming import versions


def test_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MERGED", 3)
    root, kept = str(tmp_path / "out"), []
    for batch in range(21):
        if batch % 7 == 3:
            versions.write_batch(spark.range(99).select(F.lit("007").alias("part"), "id"), root, batch, ["part"])  # stopped, then replayed
        rows = [(None if i % 2 else "007", 10 * batch + i) for i in range(3 if batch % 5 else 0)]
        kept += [(part, i, batch) for part, i in rows]
        df = spark.createDataFrame(rows, "part string, id long").coalesce(1)
        versions.write_batch(df, root, batch, ["part"])
        if batch in (0, 2, 3, 9, 10, 18, 20):
            schema = "id long, part string, batch int"
            found = versions.read_batches(spark, root, schema).select("part", "id", "batch").collect()
            assert sorted(map(str, map(tuple, found))) == sorted(map(str, kept))
            merged, alone = versions.folders_to_read(spark, root)
            assert len(merged) <= 4 and len(alone) <= 3
    assert len(merged) + len(alone) == 2 + 3  # 0-9, 9-18 and the last three


def test_batches_stay_few(spark, monkeypatch):
    """The folders that a thousand batches would leave, without writing them."""
    names = {"": [f"batch={i}" for i in range(1001)], "/merged": [f"span={a}-{a + n}" for n in (16, 256) for a in range(0, 1001 - n, n)]}
    monkeypatch.setattr(versions, "names_in", lambda _, path: names.get(path.removeprefix("r"), ["_SUCCESS"]))
    merged, alone = versions.folders_to_read(spark, "r")
    assert len(merged) + len(alone) < 32
