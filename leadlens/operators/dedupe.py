"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (remaining columns break ties).

    Written as a grouped ``min`` over a struct that leads with the ordering
    columns, so Spark combines map-side and shuffles only on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in orders]
    packed = F.struct(*[F.col(c).alias(c) for c in orders + rest])
    return (df.groupBy(*keys)
              .agg(F.min(packed).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in orders + rest])
              .select(*df.columns))


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """Adds a 1-based ``row_number`` within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def distinct_rows_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key whose repeats are whole copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
