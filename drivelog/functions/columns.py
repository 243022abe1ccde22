"""Column expressions: all JVM built-ins, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivelog.schema import NO_SIGNAL


# Digits with an optional sign, white space around them allowed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _epoch_day() -> Column:
    return F.lit("1970-01-01").cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True for a value that is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def epoch_day(c: Column | str) -> Column:
    """The UTC date of epoch seconds (null for null, NaN or out of range)."""
    seconds = F.when(is_number(_col(c)), _col(c)).try_cast("bigint")
    return F.date_add(_epoch_day(), F.floor(seconds / 86400).try_cast("int"))


def epoch_text(c: Column | str) -> Column:
    """Epoch seconds cut to the whole second, as UTC ``yyyy-MM-dd HH:mm:ss``.

    Computed from the day number and the second of the day, so neither the session time zone
    nor its daylight-saving rules can shift it. Null and NaN give null.
    """
    seconds = F.when(is_number(_col(c)), _col(c)).try_cast("bigint")
    of_day = F.pmod(seconds, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(of_day / 3600)), two(F.floor(of_day / 60) % 60), two(of_day % 60)
    )
    day = F.date_add(_epoch_day(), F.floor(seconds / 86400).try_cast("int"))
    return F.when(day.isNotNull(), F.concat(day.cast("string"), F.lit(" "), clock))


def has_signal(signal: Column | str) -> Column:
    """1 when a traffic signal is in view: any non-null value except exactly ``"None"``."""
    signal = _col(signal)
    return F.when(signal.isNotNull() & (signal != F.lit(NO_SIGNAL)), 1).otherwise(0).cast("int")


def class_label(type_col: Column | str) -> Column:
    """The lower-case label that names a class's summary columns (``VEHICLE`` -> ``vehicle``)."""
    return F.lower(_col(type_col))


def is_strict_integer(text: Column | str) -> Column:
    """True when a logged form field reads as an integer: ASCII digits, optional sign, padding."""
    text = _col(text)
    return text.isNotNull() & text.rlike(_INTEGER_TEXT)


def strict_integer(text: Column | str) -> Column:
    """The integer a logged form field holds, or null when it is not one.

    Numbers beyond 64 bits become the largest or smallest 64-bit value, which as a bound selects
    the same frames.
    """
    text = _col(text)
    digits = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    limit = F.when(digits.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(is_strict_integer(text), F.coalesce(digits.try_cast("bigint"), limit))
