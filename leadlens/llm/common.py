"""Expressions and storage helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import checkpoint_root, run_folder
from leadlens.sources.tables import read_table

# A word between ASCII whitespace, and a word of ASCII letters, digits and any
# character beyond ASCII.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Tables of at most this many narrow rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def documents(spark, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def count_words(text: Column, pattern: str) -> Column:
    """Number of matches of ``pattern``; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only. Pure ASCII text takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def row_names() -> list[Column]:
    """A pair of hashes of doc_id and text that names a row.

    Rows that repeat both get the same name, and so share every decision; nulls
    are named like any other value.
    """
    return [F.xxhash64("doc_id", "text").alias("row_a"),
            F.xxhash64(F.lit(1), "text", "doc_id").alias("row_b")]


def identify(docs: DataFrame) -> DataFrame:
    """doc_id, text and the row's name."""
    return docs.select("doc_id", "text", *row_names())


def with_row_names(docs: DataFrame) -> DataFrame:
    """All columns packed in ``record``, beside the row's name.

    Packing keeps the caller's columns apart from the operator's, whatever they
    are called.
    """
    return docs.select(F.struct("*").alias("record"), *row_names())


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table for broadcast after counting it; a larger one joins by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def draw_texts(labelled: DataFrame, texts: DataFrame, label: str,
               size: Callable[[dict], dict]) -> DataFrame | None:
    """label and text of the first texts of each label by hash, or None if nothing is labelled.

    ``labelled`` has label and key, ``texts`` has key and text, where ``key`` is
    ``xxhash64`` of the text. Exact copies count once for each label they have.
    ``size`` is given the number of distinct texts of each label and says how many
    to draw at most.
    """
    kinds = stored(labelled.select(label, "key").distinct(), "labelled_texts")
    counts = {r[0]: r[1] for r in kinds.groupBy(label).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return None

    def of_label(values: dict) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]),
                            F.col(label))

    sizes = size(counts)
    place = F.shiftrightunsigned("key", 11) / F.lit(float(2**53))
    # Only a front part, sure to hold enough texts, is put in order.
    front = kinds.where(place < of_label(
        {k: min(1.0, (2.0 * sizes[k] + 20) / n) for k, n in counts.items()}))
    chosen = (
        front.withColumn("nth", F.row_number().over(Window.partitionBy(label).orderBy(place, "key")))
        .where(F.col("nth") <= of_label(sizes)).select(label, "key"))
    return texts.join(F.broadcast(chosen), "key").dropDuplicates([label, "key"]).select(
        label, "text")


def checkpointed(df: DataFrame) -> DataFrame:
    """Computes ``df`` now and keeps it in the shared checkpoint folder."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to the shared checkpoint folder and reads it back.

    Several later steps can then read single columns of it, and a lost executor
    costs no recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
