"""Column expressions shared by the operators."""

from drivelog.functions.columns import (
    class_label,
    epoch_day,
    epoch_text,
    has_signal,
    is_number,
    strict_integer,
    is_strict_integer,
)

__all__ = [
    "class_label",
    "epoch_day",
    "epoch_text",
    "has_signal",
    "is_number",
    "strict_integer",
    "is_strict_integer",
]
