"""Benchmark decontamination by winnowed fingerprints.

Texts are cut into short word sequences (grams). Every window of words is
represented by the smallest gram hash inside it, so equal windows always have
equal fingerprints, wherever they stand. Training and benchmark texts are joined
on these, and each hit is then extended to the whole window and compared word by
word. No shared window can be missed, and no hash collision can add one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import (PLAIN_WORD, ascii_lower, bind, broadcast_if_small, checkpointed,
                                 count_words, documents, identify, row_names)
from leadlens.sources.tables import read_table

WINDOW = 13
GRAM = 5
LOWERED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))),
                                F.lit(LOWERED_WORD), F.lit(0))


def fingerprints(words: Column, span: int) -> Column:
    """For each start of ``span`` words, the smallest hash of a gram within them."""
    gram = min(GRAM, span)
    width = span - gram + 1

    def minima(grams: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(grams) - width + 1),
                           lambda i: F.array_min(F.slice(grams, i, width)))

    def from_hashes(hashes: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(hashes) - gram),
                            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)]))
        return F.when(F.size(hashes) >= span, bind(grams, minima))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), from_hashes)


def window_text(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Every window of every item with its fingerprint, and the span the fingerprints cover.

    An item with fewer words than a window is one window. The span is the
    shortest window, so that the fingerprints find all of them.
    """
    items = checkpointed(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                         lowered_words(F.col("text")).alias("words")).where(F.size("words") > 0))
    span = items.agg(F.min(F.least(F.size("words"), F.lit(window)))).first()[0] or window
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(0), F.size("words") - length)
    marks = bind(fingerprints(F.col("words"), span), lambda marks: F.transform(
        starts, lambda s: F.struct(window_text(F.col("words"), s, length).alias("window"),
                                   length.alias("length"), F.get(marks, s).alias("mark"))))
    windows = items.select("item_id", F.explode(marks).alias("w")).select("item_id", "w.*")
    return checkpointed(windows.distinct()), span


def shared_windows(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row_a, row_b, spans, item_ids) for the rows of ``identify`` that share a window.

    ``spans`` are (start, length) in words, and ``item_ids`` the items that hold
    any of them.
    """
    windows, span = benchmark_windows(benchmark, window)
    marks = broadcast_if_small(checkpointed(windows.select("mark", "length").distinct()))
    hits = (
        rows.select("row_a", "row_b",
                    F.posexplode(fingerprints(lowered_words(F.col("text")), span))
                    .alias("start", "mark"))
        .join(marks, "mark")
        .groupBy("row_a", "row_b").agg(F.collect_set(F.struct("start", "length")).alias("hits")))
    extended = bind(lowered_words(F.col("text")), lambda words: F.transform(
        F.col("hits"), lambda h: F.struct(
            h["start"].alias("start"), h["length"].alias("length"),
            window_text(words, h["start"], h["length"]).alias("window"))))
    return (
        rows.join(hits, ["row_a", "row_b"])
        .select("row_a", "row_b", F.explode(extended).alias("h"))
        .select("row_a", "row_b", "h.start", "h.length", "h.window")
        .join(broadcast_if_small(windows.select("item_id", "length", "window")),
              ["length", "window"])
        .groupBy("row_a", "row_b")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
             F.sort_array(F.collect_set("item_id")).alias("item_ids")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       share: int = 20, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """record, n_words, n_hit, spans, item_ids and contaminated for every document.

    ``record`` holds the document's columns named in ``carry``. Leaving out the
    text saves shuffling it.

    A document word is hit if it lies in a shared window, and a document is
    contaminated if at least one word in ``share`` is hit. Texts without words,
    nulls included, have none. Items without item_id count in the hits but not
    in ``item_ids``; a repeated item counts once. Without benchmark items nothing
    is hit. An empty table gives no rows, and extra columns may have any name.
    """
    found = shared_windows(identify(docs), benchmark, window)
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))))
    return (
        docs.select(F.struct(*carry).alias("record"), *row_names(),
                    count_words(F.col("text"), PLAIN_WORD).alias("n_words"))
        .join(found.withColumn("covered", covered), ["row_a", "row_b"], "left")
        .withColumn("n_hit", F.coalesce("covered", F.lit(0)).cast("long"))
        .select("record", "n_words", "n_hit", "spans",
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                ((F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))
                .alias("contaminated")))


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words and items it shares with the benchmark."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"), carry=("doc_id",))
    return found.select(
        "record.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
