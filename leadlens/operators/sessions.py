"""Gap-based sessions and trailing time-window counts that stay exact under hot keys.

A plain ``Window.partitionBy(key)`` puts every event of one key in one task;
when a single user or address holds a large share of the log that task
dominates. Both operators here partition by (key, time bucket) instead and
carry the few values that cross a bucket boundary through a small per-bucket
aggregate, so no task holds more than a bucket's worth of one key's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MICROS = 1_000_000


def _epoch(ts: str):
    """Microseconds since the epoch of a zone-less timestamp (sub-second gaps kept)."""
    return F.unix_micros(F.col(ts).cast("timestamp"))


def assign_sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``session_no`` (1, 2, ... per key in time order).

    An event opens a session when it comes strictly more than ``gap_seconds``
    after the key's previous event (ordered by ``ts`` then ``tiebreak``).
    """
    gap = gap_seconds * MICROS
    ev = df.withColumn("_t", _epoch(ts)).withColumn(
        "_b", F.floor(F.col("_t") / (bucket_seconds * MICROS)))
    per_bucket = ev.groupBy(key, "_b").agg(F.max("_t").alias("_last_t"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    carried = per_bucket.select(key, "_b", F.lag("_last_t").over(by_bucket).alias("_prev_bucket_t"))
    inside = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    ev = (ev.join(carried, [key, "_b"])
            .withColumn("_prev_t", F.coalesce(F.lag("_t").over(inside), F.col("_prev_bucket_t")))
            .withColumn("_new", F.when(F.col("_prev_t").isNull()
                                       | (F.col("_t") - F.col("_prev_t") > gap), 1)
                         .otherwise(0)))
    opened = ev.groupBy(key, "_b").agg(F.sum("_new").alias("_opened"))
    offsets = opened.select(key, "_b", (F.sum("_opened").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    running = F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (ev.join(offsets, [key, "_b"])
              .withColumn("session_no", (F.coalesce(F.col("_before"), F.lit(0)) + running).cast("int"))
              .drop("_t", "_b", "_prev_bucket_t", "_prev_t", "_new", "_before"))


def trailing_counts(df: DataFrame, key: str, ts: str, window_seconds: int) -> DataFrame:
    """Adds ``trailing``: events of the same key with time in [t - window, t].

    Each event is copied into its own bucket and the next one (buckets as wide
    as the window), so a (key, bucket) partition sees everything its events'
    trailing windows can reach.
    """
    width = window_seconds * MICROS
    ev = df.withColumn("_t", _epoch(ts)).withColumn("_b", F.floor(F.col("_t") / width))
    cols = df.columns
    copies = ev.select(*cols, "_t", F.explode(F.array(
        F.struct(F.col("_b").alias("_home"), F.lit(True).alias("_own")),
        F.struct((F.col("_b") + 1).alias("_home"), F.lit(False).alias("_own")))).alias("_c"))
    copies = copies.select(*cols, "_t", "_c._home", "_c._own")
    w = (Window.partitionBy(key, "_home").orderBy("_t")
               .rangeBetween(-width, 0))
    return (copies.withColumn("trailing", F.count("*").over(w))
                  .where("_own").drop("_t", "_home", "_own"))


def ordered_positions(df: DataFrame, key: str, ts: str, tiebreak: str,
                      bucket_seconds: int = 3600, name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row within its key, in (ts, tiebreak) order.

    Rows are numbered inside (key, time bucket) partitions; each bucket's offset
    is the running count of the key's earlier buckets, taken from a small
    per-bucket aggregate. Rows need a non-NULL ``ts``.
    """
    ev = df.withColumn("_b", F.floor(_epoch(ts) / (bucket_seconds * MICROS)))
    per_bucket = ev.groupBy(key, "_b").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(F.col(key).alias("_k"), F.col("_b").alias("_ob"),
                                F.coalesce(before, F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    joined = ev.join(offsets, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_b") == F.col("_ob")))
    return (joined.withColumn(name, (F.col("_before") + F.row_number().over(inside)).cast("int"))
                  .drop("_b", "_k", "_ob", "_before"))
