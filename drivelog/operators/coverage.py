"""A small set of recordings that together show every traffic situation the fleet has met."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.operators.current import keep_latest
from drivelog.operators.detections import objects_seen
from drivelog.operators.frames import frame_counts
from drivelog.session import stored

SITUATION = ["signal", "type", "objects"]
#: Situations of recordings that are compared at once while choosing.
MOST_COMPARED = 500_000


def traffic_situations(frames: DataFrame) -> DataFrame:
    """The distinct situations that each recording's current frames show: signal, object type and number of objects.

    They are counted inside each frame, so only distinct situations are shuffled.
    """
    seen = frames.select("record_name", "loaded_at", F.col("trafficSignal.currentSignal").alias("signal"), objects_seen().alias("seen"))
    number = lambda t: F.size(F.filter("seen", lambda o: o["type"] == t))
    counts = F.transform(F.array_distinct(F.transform("seen", lambda o: o["type"])), lambda t: F.struct(t.alias("type"), number(t).alias("objects")))
    each = seen.where("signal is not null").select("record_name", "loaded_at", "signal", F.explode(counts).alias("c"))
    return keep_latest(each.select("record_name", "loaded_at", "signal", "c.*").distinct(), frames).drop("loaded_at")


def select_recordings(frames: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Recordings in the order of choice: always the one that shows the most situations not shown so far.

    Of equals the one with the fewest frames is chosen, then the first by name. What a recording
    adds can only shrink as others are chosen. So the leading ones are compared on their own, for as
    long as the best of them is ahead of what the first one left out could add at most. Then the situations
    shown are taken off everywhere, and the next leading ones are compared.
    """
    spark = frames.sparkSession
    shown = stored(traffic_situations(frames).join(frame_counts(frames).select("record_name", F.col("frame_count").alias("frames")), "record_name"), "situations")
    left, chosen, covered = shown, [], 0
    while True:
        ranked = left.groupBy("record_name", "frames").agg(F.count(F.lit(1)).alias("adds")).orderBy(F.desc("adds"), "frames", "record_name")
        best = ranked.first()
        if best is None:
            break
        leading = ranked.limit(max(1, most_compared // best.adds) + 1).collect()
        outside = leading.pop() if len(leading) > max(1, most_compared // best.adds) else None
        limit = (-outside.adds, outside.frames, outside.record_name) if outside else (0,)
        names = spark.createDataFrame([(r.record_name,) for r in leading], "record_name string")
        situations = {r.record_name: set() for r in leading}
        for r in left.join(names, "record_name").select("record_name", *SITUATION).toLocalIterator():
            situations[r.record_name].add(tuple(r)[1:])
        sizes, newly = {r.record_name: r.frames for r in leading}, []
        while situations:
            rank, name = min(((-len(s), sizes[n], n), n) for n, s in situations.items())
            if rank >= limit:
                break
            added = situations.pop(name)
            covered += len(added)
            newly.append(name)
            chosen.append((len(chosen) + 1, name, sizes[name], len(added), covered))
            situations = {n: rest for n, s in situations.items() if (rest := s - added)}
        done = shown.join(spark.createDataFrame([(n,) for n in newly], "record_name string"), "record_name").select(*SITUATION).distinct()
        left = stored(left.join(done, SITUATION, "left_anti"), "situations")
    return spark.createDataFrame(chosen, "position long, record_name string, frames long, added long, covered long")
