"""Which other recording passed closest to each recording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.operators.current import current_frames
from drivelog.session import stored

#: Side of the squares that all positions are sorted into, in position units. A power of two, so that positions divide without rounding.
SQUARE = 0.125
#: Each step cuts the squares into 4 x 4 smaller ones.
STEP_BITS = 2
#: The squares still left after that are halved so many times more, and then are smaller than the hundredths that positions are given in.
HALVINGS = 4


def _positions(frames: DataFrame) -> DataFrame:
    """The distinct places of each recording (``x``, ``y``), a frame at each, and their smallest squares (``cx``, ``cy``)."""
    x, y = F.col("autoDrivingCar.positionX"), F.col("autoDrivingCar.positionY")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    placed = current_frames(frames).where(finite(x) & finite(y)).select("record_name", "frame_pos", x.alias("x"), y.alias("y"))
    places = placed.groupBy("record_name", "x", "y").agg(F.min("frame_pos").alias("frame_pos"))
    return places.select("*", F.floor(F.col("x") / SQUARE).alias("cx"), F.floor(F.col("y") / SQUARE).alias("cy"))


def _squared(side: Column, other: Column) -> Column:
    return side.cast("double") * side + other.cast("double") * other


def _closer(pairs: DataFrame, own: DataFrame, others: DataFrame, shift: int, step: int = STEP_BITS) -> DataFrame:
    """Each pair's squares cut into smaller ones: the pairs of those that can still hold their recording's least distance.

    ``own`` and ``others`` hold squares (``record_name``, ``cx``, ``cy``), of which the last ``shift`` bits don't count here.
    ``step`` says how many bits the smaller squares have more.
    """
    at = lambda c: F.shiftright(c, shift)
    own = own.select("record_name", at("cx").alias("ox"), at("cy").alias("oy")).distinct()
    own = own.withColumns({"qx": F.shiftright("ox", step), "qy": F.shiftright("oy", step)})
    others = others.groupBy(at("cx").alias("tx"), at("cy").alias("ty")).agg(
        F.min("record_name").alias("first"), F.max("record_name").alias("last")
    )
    others = others.withColumns({"lx": F.shiftright("tx", step), "ly": F.shiftright("ty", step)})
    another = (F.col("first") != F.col("record_name")) | (F.col("last") != F.col("record_name"))
    smaller = pairs.join(own, ["record_name", "qx", "qy"]).join(others, ["lx", "ly"]).where(another)
    across, along = F.abs(F.col("ox") - F.col("tx")), F.abs(F.col("oy") - F.col("ty"))
    least = _squared(F.greatest(across - 1, F.lit(0)), F.greatest(along - 1, F.lit(0)))
    smaller = stored(
        smaller.select(
            "record_name", F.col("ox").alias("qx"), F.col("oy").alias("qy"), F.col("tx").alias("lx"), F.col("ty").alias("ly"),
            least.alias("least"), _squared(across + 1, along + 1).alias("most"),
        ),
        "squares",
    )
    bound = smaller.groupBy("record_name").agg(F.min("most").alias("bound"))
    return smaller.join(bound, "record_name").where("least <= bound").select("record_name", "qx", "qy", "lx", "ly")


def squares_to_compare(places: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pairs of smallest squares that can hold a recording's least distance, its places, and those of others.

    The places (see :func:`_positions`) have the smallest squares as ``cx`` and ``cy``.
    """
    squares = stored(places.select("record_name", "cx", "cy").distinct(), "squares")
    reach = squares.agg(F.max(F.greatest(F.abs("cx"), F.abs("cy")))).first()[0] or 0
    shift = -(-(int(reach).bit_length() + 1) // STEP_BITS) * STEP_BITS
    at = lambda c, bits: F.shiftright(c, bits)
    # The largest squares meet at the origin, and every one of them is paired with every other.
    corners = F.array(*[F.struct(F.lit(i).cast("long").alias("lx"), F.lit(j).cast("long").alias("ly")) for i in (-1, 0) for j in (-1, 0)])
    pairs = squares.select("record_name", at("cx", shift).alias("qx"), at("cy", shift).alias("qy")).distinct()
    pairs = pairs.select("*", F.explode(corners).alias("l")).select("record_name", "qx", "qy", "l.*")
    while shift:
        shift -= STEP_BITS
        pairs = _closer(pairs, squares, squares, shift)
    # A recording that stood still has hundreds of places in a square, so the squares left are cut further before places are compared.
    # Coordinates too large for that are left as they are.
    bits = HALVINGS if int(reach).bit_length() + HALVINGS < 63 else 0
    own = places.join(pairs.select("record_name", F.col("qx").alias("cx"), F.col("qy").alias("cy")).distinct(), ["record_name", "cx", "cy"], "left_semi")
    near = places.join(pairs.select(F.col("lx").alias("cx"), F.col("ly").alias("cy")).distinct(), ["cx", "cy"], "left_semi")
    finer = {c: F.floor(F.col(p) / (SQUARE / (1 << bits))) for c, p in (("cx", "x"), ("cy", "y"))}
    own, near = stored(own.withColumns(finer), "own"), stored(near.withColumns(finer), "near")
    for left in reversed(range(bits)):
        pairs = _closer(pairs, own, near, left, 1)
    return pairs, own, near


def nearest_drives(frames: DataFrame) -> DataFrame:
    """For each recording with a position: the nearest other recording, their distance, and a frame of each that far apart.

    Only current frames with finite positions count; of equally near recordings the first by name is
    given. The map is cut into ever smaller squares. Of each recording's pairs of squares, one with a
    frame of its own and one with a frame of another, those stay that can still hold the least
    distance. A square counts once however many recordings passed it, so busy places cost
    no more than others. Frames are compared only between the smallest squares left.
    """
    places = stored(_positions(frames), "places")
    pairs, own, near = squares_to_compare(places)
    # Of the recordings at one place only the first two by name can be the nearest of another one.
    named = F.struct("record_name", "frame_pos")
    first = near.groupBy("x", "y", "cx", "cy").agg(F.min(named).alias("a"), F.max("record_name").alias("last"))
    second = near.join(first.select("x", "y", "a").where("last != a.record_name"), ["x", "y"]).where("record_name != a.record_name")
    second = second.groupBy("x", "y", "cx", "cy").agg(F.min(named).alias("a"))
    spots = first.drop("last").unionByName(second).select(
        F.col("cx").alias("lx"), F.col("cy").alias("ly"), F.col("x").alias("to_x"), F.col("y").alias("to_y"),
        F.col("a.record_name").alias("nearest"), F.col("a.frame_pos").alias("nearest_frame_pos"),
    )
    mine = own.select("record_name", "frame_pos", "x", "y", F.col("cx").alias("qx"), F.col("cy").alias("qy"))
    distance = F.sqrt(_squared(F.col("x") - F.col("to_x"), F.col("y") - F.col("to_y")))
    met = pairs.join(mine, ["record_name", "qx", "qy"]).join(spots, ["lx", "ly"]).where("nearest != record_name")
    best = met.groupBy("record_name").agg(F.min(F.struct(distance.alias("distance"), "nearest", "frame_pos", "nearest_frame_pos")).alias("b"))
    return places.select("record_name").distinct().join(best, "record_name", "left").select(
        "record_name", "b.nearest", "b.distance", "b.frame_pos", "b.nearest_frame_pos"
    )
