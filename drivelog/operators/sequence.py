"""Order-dependent work on long sequences without sorting a whole group in one task.

A recording is an ordered sequence of frames, and one recording may hold a large share of all rows.
A window partitioned by recording alone would sort that recording in a single task. Instead the
helpers here cut each group into blocks of consecutive positions, do the ordered work inside each
block (a bounded sort), and then combine per-block results, which are small: a few rows per block.

- :func:`runs` finds maximal runs of equal value along a position (gaps and islands), stitching
  runs that cross block edges; its two phases, :func:`block_pieces` and :func:`stitch_pieces`,
  also serve streams that recompute only the blocks a micro-batch touched.
- :func:`ordinal` numbers rows within a group by an order, from per-block row numbers plus the
  running count of earlier blocks.
- :func:`with_previous` attaches the previous row of a group, crossing block edges.
- :func:`with_neighbours` attaches one column of the rows before and after, likewise.
- :func:`carried_forward` fills nulls with the last value before them, and :func:`running_totals`
  adds up columns along a position, both likewise.

Where rows are many or large, ``tasks`` says into how many tasks to deal the blocks (see :func:`tasks_for`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per block. A block is sorted in one task, so this bounds the rows of any one sort.
BLOCK_SIZE = 1 << 18
# Frames whose objects one task sorts or counts, about. It bounds a task's memory however many frames there are.
TASK_FRAMES = 25_000


def tasks_for(frames: DataFrame) -> int:
    """Into how many tasks to deal rows made from the objects of ``frames``."""
    return max(1, -(-frames.count() // TASK_FRAMES))


def _dealt(df: DataFrame, tasks: int | None, keys: Sequence[str]) -> DataFrame:
    return df if tasks is None else df.repartition(tasks, *keys)


def block_of(pos: Column | str, block_size: int = BLOCK_SIZE) -> Column:
    """The block of a non-negative position: ``pos div block_size``."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(pos / F.lit(block_size)).cast("bigint")


def block_pieces(
    df: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    carry: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Runs of equal ``value`` inside each block of positions: the first phase of :func:`runs`.

    One row per piece: the group columns, ``_block``, ``_piece`` (1.. within the block),
    ``value``, ``start_pos``, ``end_pos``, ``frames``, ``start_<c>`` / ``end_<c>``, ``peak_<c>``, and ``_first`` /
    ``_last`` (the piece holds the block's first / last row). A block's pieces depend only on that
    block's rows, so they can be recomputed for some blocks alone.
    """
    group = list(group)
    b = df.select(*group, pos, value, *carry, *peaks, block_of(pos, block_size).alias("_block"))
    in_block = Window.partitionBy(*group, "_block").orderBy(pos)
    prev = F.lag(value).over(in_block)
    b = b.withColumn("_new", F.when(prev.isNull() | (prev != F.col(value)), 1).otherwise(0))
    b = b.withColumn(
        "_piece", F.sum("_new").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    pieces = b.groupBy(*group, "_block", "_piece").agg(
        F.min(value).alias(value),
        F.min(pos).alias("start_pos"),
        F.max(pos).alias("end_pos"),
        F.count(F.lit(1)).alias("frames"),
        *[F.min_by(c, pos).alias(f"start_{c}") for c in carry],
        *[F.max_by(c, pos).alias(f"end_{c}") for c in carry],
        *[F.max(c).alias(f"peak_{c}") for c in peaks],
    )
    return _mark_edges(pieces, group)


def _mark_edges(pieces: DataFrame, group: list[str]) -> DataFrame:
    count = F.max("_piece").over(Window.partitionBy(*group, "_block"))
    return pieces.withColumn("_first", F.col("_piece") == 1).withColumn("_last", F.col("_piece") == count)


def stitch_pieces(
    pieces: DataFrame, group: Sequence[str], value: str, carry: Sequence[str] = (), peaks: Sequence[str] = ()
) -> DataFrame:
    """Join block pieces into maximal runs: the second phase of :func:`runs`.

    Pieces that touch neither edge of their block are whole runs already. Only a block's first
    and last piece can continue across its edges: at most two per block, so ordering them per
    group touches a few rows per block, and even the largest group stays small here. Both kinds go
    through the same window, where each whole run is a partition of its own, so that the pieces are computed once.
    """
    edge = F.col("_first") | F.col("_last")
    keys = [*group, "_own"]
    pieces = pieces.withColumn("_own", F.when(edge, F.lit(-1)).otherwise(F.col("start_pos")))
    by_pos = Window.partitionBy(*keys).orderBy("start_pos")
    joins_prev = F.lag("_last").over(by_pos) & F.col("_first") & (F.lag(value).over(by_pos) == F.col(value))
    chained = (
        pieces.withColumn("_cont", F.coalesce(joins_prev, F.lit(False)))
        .withColumn("at_start", edge & F.lag("start_pos").over(by_pos).isNull())
        .withColumn("at_end", edge & F.lead("start_pos").over(by_pos).isNull())
        .withColumn(
            "_chain",
            F.sum(F.when(F.col("_cont"), 0).otherwise(1)).over(
                by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    return chained.groupBy(*keys, "_chain").agg(
        F.min(value).alias(value),
        F.min("start_pos").alias("start_pos"),
        F.max("end_pos").alias("end_pos"),
        F.sum("frames").alias("frames"),
        *[F.min_by(f"start_{c}", "start_pos").alias(f"start_{c}") for c in carry],
        *[F.max_by(f"end_{c}", "end_pos").alias(f"end_{c}") for c in carry],
        *[F.max(f"peak_{c}").alias(f"peak_{c}") for c in peaks],
        F.max("at_start").alias("at_start"),
        F.max("at_end").alias("at_end"),
    ).drop("_own", "_chain")


def runs(
    df: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    carry: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
    keep: DataFrame | None = None,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Maximal runs of adjacent rows (in ``pos`` order within ``group``) with equal ``value``.

    ``pos`` must be unique and non-null within a group, and ``value`` non-null. Adjacent means
    consecutive in ``pos`` order; gaps between positions do not split a run. Each run gives one
    row: the group columns, ``value``, ``start_pos``, ``end_pos``, ``frames`` (rows in the run),
    ``start_<c>`` and ``end_<c>`` for every carried column (taken from the run's first and last
    row, nulls kept), ``peak_<c>``, the greatest value of each column in ``peaks``, and ``at_start`` /
    ``at_end``, whether the run holds the group's first or last row. ``keep``, a table of group keys, restricts the result to those groups; it is applied
    to the block pieces, so both halves of the stitching share one scan and shuffle.
    """
    pieces = block_pieces(df, group, pos, value, carry, block_size, peaks)
    if keep is not None:
        pieces = pieces.join(keep.select(*group), list(group), "left_semi")
    return stitch_pieces(pieces, group, value, carry, peaks)


def ordinal(
    df: DataFrame,
    group: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[Column],
    name: str,
    base: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``name``: the rank of each row within ``group`` by ``order``, starting at ``base``.

    ``blocks`` are coarse, non-null bucket expressions whose ascending order agrees with
    ``order`` (a row in a lower bucket always sorts first). Rows are numbered inside each bucket,
    and each bucket is offset by the row count of the group's earlier buckets.
    """
    group = list(group)
    names = [f"_ob{i}" for i in range(len(blocks))]
    d = df.select("*", *[b.alias(n) for b, n in zip(blocks, names)])
    d = _dealt(d, tasks, [*group, *names])
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*group, *names).orderBy(*order)))
    counts = d.groupBy(*group, *names).agg(F.count(F.lit(1)).alias("_n"))
    by_block = Window.partitionBy(*group).orderBy(*names) if group else Window.orderBy(*names)
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, *names, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        d.join(offsets, [*group, *names])
        .withColumn(name, (F.col("_off") + F.col("_rn") - F.lit(1 - base)).cast("bigint"))
        .drop("_off", "_rn", *names)
    )


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    pos: str,
    cols: Sequence[str],
    name: str = "prev",
    block_size: int = BLOCK_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``name``: a struct of ``pos`` and ``cols`` from the previous row in ``pos`` order.

    The struct is null for a group's first row. Inside a block this is a plain ``lag``; the first
    row of a block takes the last row of the previous non-empty block from a per-block table.
    """
    group = list(group)
    point = F.struct(F.col(pos).alias(pos), *[F.col(c).alias(c) for c in cols])
    b = _dealt(df.withColumn("_block", block_of(pos, block_size)), tasks, [*group, "_block"]).withColumn("_pt", point)
    b = b.withColumn("_lag", F.lag("_pt").over(Window.partitionBy(*group, "_block").orderBy(pos)))
    last = b.groupBy(*group, "_block").agg(F.max_by("_pt", pos).alias("_last"))
    by_block = Window.partitionBy(*group).orderBy("_block") if group else Window.orderBy("_block")
    carry = last.select(*group, "_block", F.lag("_last").over(by_block).alias("_carry"))
    return (
        b.join(carry, [*group, "_block"])
        .withColumn(name, F.coalesce("_lag", "_carry"))
        .drop("_block", "_pt", "_lag", "_carry")
    )


def with_neighbours(df: DataFrame, group: Sequence[str], pos: str, col: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``prev_<col>`` and ``next_<col>``: ``col``, never null, of the rows before and after in ``pos`` order.

    They are null at a group's ends. Rows at the edges of a block look them up in a per-block table.
    """
    group = list(group)
    b = df.withColumn("_block", block_of(pos, block_size))
    ends = b.groupBy(*group, "_block").agg(F.min_by(col, pos).alias("_first"), F.max_by(col, pos).alias("_last"))
    by_block = Window.partitionBy(*group).orderBy("_block")
    around = ends.select(
        *group, "_block", F.lag("_last").over(by_block).alias("_before"), F.lead("_first").over(by_block).alias("_after")
    )
    in_block = Window.partitionBy(*group, "_block").orderBy(pos)
    return (
        b.select("*", F.lag(col).over(in_block).alias(f"prev_{col}"), F.lead(col).over(in_block).alias(f"next_{col}"))
        .join(around, [*group, "_block"])
        .withColumns({f"prev_{col}": F.coalesce(f"prev_{col}", "_before"), f"next_{col}": F.coalesce(f"next_{col}", "_after")})
        .drop("_block", "_before", "_after")
    )


def carried_forward(
    df: DataFrame, group: Sequence[str], pos: str, col: str, block_size: int = BLOCK_SIZE, tasks: int | None = None
) -> DataFrame:
    """``df`` with each null in ``col`` replaced by the last value before it in ``pos`` order, if any."""
    group = list(group)
    b = _dealt(df.withColumn("_block", block_of(pos, block_size)), tasks, [*group, "_block"])
    so_far = Window.partitionBy(*group, "_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last = b.groupBy(*group, "_block").agg(F.max_by(col, F.when(F.col(col).isNotNull(), F.col(pos))).alias("_last"))
    before = last.select(*group, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return (
        b.withColumn(col, F.last(col, ignorenulls=True).over(so_far))
        .join(before, [*group, "_block"])
        .withColumn(col, F.coalesce(col, "_before"))
        .drop("_block", "_before")
    )


def running_totals(
    df: DataFrame, group: Sequence[str], pos: str, cols: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``<c>_to`` for every column: its sum over the group's rows up to and including this ``pos``.

    ``pos`` must be unique within a group.
    """
    group = list(group)
    b = df.withColumn("_block", block_of(pos, block_size))
    so_far = Window.partitionBy(*group, "_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = b.groupBy(*group, "_block").agg(*[F.sum(c).alias(c) for c in cols])
    before = sums.select(*group, "_block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in cols])
    return (
        b.select("*", *[F.sum(c).over(so_far).alias(f"{c}_to") for c in cols])
        .join(before, [*group, "_block"])
        .withColumns({f"{c}_to": F.col(f"{c}_to") + F.col(f"_{c}") for c in cols})
        .drop("_block", *[f"_{c}" for c in cols])
    )
