"""DataFrame helpers that the operators on documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out part: its key's CRC-32 modulo ``folds`` is ``fold``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, spread evenly by the hash of ``key``; all rows where there are fewer."""
    step = max(1, -(-df.count() // rows))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(step)) == 0)
