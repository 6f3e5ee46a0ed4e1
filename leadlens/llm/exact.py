"""Exact dedup of arriving batches against immutable snapshots.

A snapshot keeps one row per distinct text with its digests. Its keys are dealt
into buckets, each with a static binary fuse filter. Digests of a new batch are
grouped first, then screened: what a filter rules out is new, and only the rest
meets the snapshot's rows, where the full digests decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import fuse
from leadlens.llm.common import documents, stored

# Keys in a bucket, about; its filter then takes a quarter of a megabyte.
BUCKET_KEYS = 200_000
GROUP = "digest long, bytes binary, keep_id long, group_size long"


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, a 64-bit screening digest and the SHA-256 of each whole text.

    Runs of ASCII whitespace count as one space. A null text is an empty one.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("digest"),
        F.unhex(F.sha2("text", 256)).alias("bytes"))


def group_texts(rows: DataFrame) -> DataFrame:
    """One row per distinct text, with the smallest doc_id and the number of rows."""
    return rows.groupBy("digest", "bytes").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A static filter for each bucket of the snapshot's digests."""

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, segments, table = fuse.build(np.unique(rows["digest"].to_numpy()))
        return pd.DataFrame({"bucket": [key[0]], "seed": [seed], "segment": [segment],
                             "segments": [segments], "slots": [table]})

    keys = snapshot.select("digest", F.expr(f"pmod(digest, {buckets}L)").alias("bucket"))
    return keys.groupBy("bucket").applyInPandas(
        one, "bucket long, seed long, segment long, segments long, slots binary")


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The batch's groups, with ``possible`` false where a filter rules the snapshot out."""

    def one(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        possible = np.zeros(len(rows), bool)
        for f in own.itertuples():
            possible |= fuse.contains(rows["digest"].to_numpy(), f.seed, f.segment, f.segments,
                                      f.slots)
        return rows.drop(columns="bucket").assign(possible=possible)

    keyed = batch.withColumn("bucket", F.expr(f"pmod(digest, {buckets}L)"))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        one, f"{GROUP}, possible boolean")


def merge_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The groups of the snapshot and the batch together, in the snapshot's form.

    Both come from ``group_texts``. Store the result to have the next snapshot.
    """
    most = max(snapshot.count(), batch.count())
    buckets = max(1, -(-most // BUCKET_KEYS))
    screened = stored(screen(batch, build_filters(snapshot, buckets), buckets), "screened")
    columns = ["digest", "bytes", "keep_id", "group_size"]
    met = snapshot.select(columns).unionByName(screened.where("possible").select(columns))
    merged = met.groupBy("digest", "bytes").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return merged.unionByName(screened.where("not possible").select(columns))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, bytes, keep_id, group_size and kept for every row of ``docs``.

    The first half of the range of doc_ids is taken as the stored snapshot, the
    rest as the batch that arrives. The row with the smallest doc_id of equal
    texts is kept. Rows without doc_id come last; a group that has only such rows
    keeps all of them, as nothing tells them apart, and so do rows that repeat
    doc_id and text. An empty table gives no rows.
    """
    rows = stored(digests(docs), "digests")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    early = F.coalesce(F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))
    groups = stored(merge_batch(stored(group_texts(rows.where(early)), "snapshot"),
                                stored(group_texts(rows.where(~early)), "batch")), "groups")
    return rows.join(groups, ["digest", "bytes"]).select(
        "doc_id", "bytes", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the row that stays of those with equal text."""
    return exact_duplicates(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("bytes")).alias("text_sha256"))
