"""What each new delivery of a recording changed against the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["record_name", "loaded_at"]


def frame_digest() -> Column:
    """A number that is the same for frames with equal signal, objects and car (its position left out).

    NaN counts as null, a null struct as one of nulls, and a null list as an empty one.
    """
    number = lambda c: F.when(~F.isnan(c), c + F.lit(0.0))  # also turns -0.0 into 0.0
    car = [number(F.col(f"autoDrivingCar.{name}")).alias(name) for name in ("timestampSec", "speed", "heading")]
    thing = lambda o: F.struct(o["id"].alias("id"), o["type"].alias("type"), number(o["timestampSec"]).alias("at"))
    things = F.coalesce(F.transform("object", thing), F.array())
    # Hashes skip nulls, so values that moved to another field would look equal; their JSON text does not.
    return F.xxhash64(F.to_json(F.struct(F.col("trafficSignal.currentSignal").alias("signal"), things.alias("objects"), *car)))


def delivery_changes(frames: DataFrame, waiting: DataFrame) -> DataFrame:
    """One row for each delivery of a recording that follows another one.

    The deliveries are the loads in ``frames``, in order of ``loaded_at``, and then the frames in
    ``waiting``, which would replace them. Frames are compared by ``sequenceNum``, null being one
    number. A number's frames are compared with their repeats, in any order: by their count and
    the sum of their digests, so a number with very many frames is no burden for one task.
    """
    fields = ["record_name", "sequenceNum", "autoDrivingCar", "trafficSignal", "object"]
    both = frames.select("loaded_at", *fields).unionByName(
        waiting.select(F.lit(None).cast(frames.schema["loaded_at"].dataType).alias("loaded_at"), *fields)
    )
    loads = both.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("frames"))
    in_order = Window.partitionBy("record_name").orderBy(F.col("loaded_at").asc_nulls_last())
    loads = loads.select(
        "*", F.row_number().over(in_order).cast("bigint").alias("delivery"),
        F.count(F.lit(1)).over(Window.partitionBy("record_name")).alias("deliveries"),
    ).where("deliveries > 1")
    several = loads.select(F.col("record_name").alias("name"), F.col("loaded_at").alias("at"), "delivery", "deliveries")
    same_load = (F.col("record_name") == F.col("name")) & F.col("loaded_at").eqNullSafe(F.col("at"))
    repeated = both.join(several, same_load).select("record_name", "delivery", "deliveries", "sequenceNum", frame_digest().alias("digest"))
    numbers = repeated.groupBy("record_name", "delivery", "deliveries", "sequenceNum").agg(
        F.struct(F.count(F.lit(1)), F.sum(F.col("digest").cast("decimal(20,0)"))).alias("content")
    )
    # Each number counts in its own delivery and, as the earlier side, in the next one.
    here, next_one = F.col("delivery"), F.col("delivery") + 1
    sides = numbers.select(
        "record_name", "deliveries", "sequenceNum",
        F.explode(
            F.array(
                F.struct(here.alias("delivery"), F.col("content").alias("now"), F.lit(None).alias("before")),
                F.struct(next_one.alias("delivery"), F.lit(None).alias("now"), F.col("content").alias("before")),
            )
        ).alias("s"),
    ).where("s.delivery between 2 and deliveries")
    compared = sides.groupBy("record_name", "s.delivery", "sequenceNum").agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    now, before = F.col("now"), F.col("before")
    changes = compared.groupBy("record_name", "delivery").agg(
        F.count_if(before.isNull()).alias("added"),
        F.count_if(now.isNull()).alias("removed"),
        F.count_if(now != before).alias("changed"),
        F.count_if(now == before).alias("unchanged"),
    )
    return changes.join(loads, ["record_name", "delivery"]).select(
        "record_name", "delivery", F.col("loaded_at").isNull().alias("waiting"), "frames", "added", "removed", "changed", "unchanged"
    )
