"""Mixing sources to target weights.

Words are summed per source, each source gets a target share of all words, and
its repetition rate is target / size. A document is emitted floor(rate) times,
plus once more when a number hashed from its content falls below the fraction.
The same input therefore always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import (SPACED_WORD, broadcast_if_small, checkpointed, count_words,
                                 documents)

MAX_REPEATS = 3
SEED = 20


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source from (source, source_size, weight).

    All targets together equal all sizes. A source's target stops at
    ``max_repeats`` times its size, and what it can't take goes to the others by
    weight, until no source is above its limit. The common level (words per unit
    of weight) is found in one pass over the sources sorted by limit / weight:
    it is the highest level reached while the sources before are full.
    The input has one row per source, so one task sorts it.
    """
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds weight 1, 2, .. ``cycle``, repeating, to the sources by name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def plan_copies(docs: DataFrame, weights: DataFrame | None = None,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per document: record, size, source_size, target and copies.

    ``record`` holds the document's own columns (doc_id, text and source are
    needed), so extra columns may have any name. ``weights`` has (source,
    weight), weights above 0; a source it doesn't name gets weight 1. Without it
    the weights cycle 1, 2, 3 over the sources by name.

    A null or blank text has size 0. Sources without words have target 0 and are
    left out of the mix; null is a source of its own. Rows that repeat get the
    same number of copies. An empty table gives no rows.
    """
    sized = docs.select(F.struct("*").alias("record"), F.col("source").alias("source"),
                        count_words(F.col("text"), SPACED_WORD).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sizes = cycling_weights(sizes)
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double"))
        sizes = (sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
                 .select("source", "source_size",
                         F.coalesce("weight", F.lit(1.0)).alias("weight")))
    targets = broadcast_if_small(checkpointed(
        source_targets(sizes, max_repeats).withColumnRenamed("source", "of")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .select("record", "size", "source_size", "target",
                (F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("long"))
                .alias("copies")))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None,
                  max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: each document's columns, as many times as ``plan_copies`` says."""
    planned = plan_copies(docs, weights, max_repeats, seed).where("copies > 0")
    return planned.select("record", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))
                                              )).select("record.*")


def mixed_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that the mix of all sources takes from it."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    return plan_copies(docs).select(
        "record.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
