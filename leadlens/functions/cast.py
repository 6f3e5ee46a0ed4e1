"""Tolerant casts: unreadable values become NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_cast(value: Column | str, data_type: str) -> Column:
    """``value`` cast to ``data_type``, NULL where it cannot be read."""
    col = F.col(value) if isinstance(value, str) else value
    return col.try_cast(data_type)


def as_number(text: Column) -> Column:
    """Text that is a number, white space aside, as double; NULL for any other.

    A plain cast also takes type suffixes, such as ``5d``, and names of special values.
    """
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"),
                  text.try_cast("double"))
