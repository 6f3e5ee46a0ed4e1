"""How far sources of one language differ in their words, and which words set a source apart.

Texts are first counted as chunks, which is what stands between white space. Each
distinct chunk of the whole corpus is split into terms once, and its terms are
joined back to its counts. So the costly pattern runs over the vocabulary, not over
the texts.

A term counts if enough documents of its language hold it. Several chunks of one
document may hold the same term ("Word", "word,"), so chunk counts only give bounds:
the sum of its chunks' document counts is too high, the largest of them too low. Terms
that these bounds don't decide are counted exactly, from the rows that hold their chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import ascii_lower, broadcast_if_small, documents, stored

# Letters A-Z and any character beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole numbers of this part.
WHOLE = 1_000_000_000
# Cells of the matrix of terms and sources that a task compares at a time.
CELLS = 1_000_000


def count_chunks(docs: DataFrame, least: int = 0) -> DataFrame:
    """lang, source, chunk, times, documents and holders, counted within batches of rows.

    ``holders`` numbers the rows that hold the chunk, where they are fewer than ``least``.
    """

    def document_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Sorted numbers for each text and chunk it has, how often, and the distinct chunks."""
        words = pc.ascii_split_whitespace(texts)
        pair = np.array(pc.list_parent_indices(words), np.int64)
        words = words.flatten().dictionary_encode()
        pair *= len(words.dictionary)
        pair += words.indices.to_numpy()
        pair.sort()
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        return pair[starts], np.diff(np.r_[starts, len(pair)]), words.dictionary

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        pair, times, chunks = document_chunks(batch["text"])
        size = max(len(chunks), 1)
        full = pair % size != pc.index(chunks, "").as_py()
        pair, times = pair[full], times[full]
        group, names = pd.factorize(pd.MultiIndex.from_arrays(
            [batch["lang"].to_pylist(), batch["source"].to_pylist()]))
        row = pair // size
        key = group[row] * size + pair % size
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        held = np.diff(np.r_[starts, len(order)])
        few = held < least
        ends = np.r_[0, np.cumsum(np.where(few, held, 0))]
        group, chunk = key[starts] // size, key[starts] % size
        return pa.record_batch({
            "lang": pa.array([n[0] for n in names], pa.string()).take(pa.array(group)),
            "source": pa.array([n[1] for n in names], pa.string()).take(pa.array(group)),
            "chunk": chunks.take(pa.array(chunk)),
            "times": np.add.reduceat(times[order], starts) if len(starts) else starts,
            "documents": held,
            "holders": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()),
                batch["row"].take(pa.array(row[order][np.repeat(few, held)])))})

    def each(batches):
        for batch in batches:
            yield count(batch)

    return docs.select("lang", "source", "text",
                       F.monotonically_increasing_id().alias("row")).mapInArrow(
        each, "lang string, source string, chunk string, times long, documents long, "
              "holders array<long>")


def split_chunks(chunks: DataFrame) -> DataFrame:
    """chunk, terms and counts for each distinct chunk of the corpus.

    ``terms`` has repeats; ``counts`` has one entry for each source and language. All steps
    share one shuffle by chunk.
    """
    counted = (
        chunks.select("chunk", "lang", "source", "times", "documents").repartition("chunk")
        .groupBy("chunk", "lang", "source")
        .agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
        .groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "times", "documents"))
                              .alias("counts")))
    return counted.select("chunk", "counts", F.regexp_extract_all(
        ascii_lower(F.col("chunk")), F.lit(TERM), F.lit(0)).alias("terms")).where(
        F.size("terms") > 0)


def count_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, source, term and times of every term that ``least`` documents of its language hold."""
    chunks = stored(split_chunks(count_chunks(docs)), "chunks")
    counts = stored(
        chunks.select("counts", F.explode("terms").alias("term")).select("term", F.inline("counts"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("times").alias("times"), F.max("documents").alias("low"),
             F.sum("documents").alias("high")), "term_counts")
    bounds = stored(counts.groupBy("lang", "term").agg(
        F.sum("low").alias("low"), F.sum("high").alias("high")).where(F.col("high") >= least),
        "term_bounds")
    unclear = bounds.where(F.col("low") < least).select("lang", "term")
    kept = bounds.where(F.col("low") >= least).select("lang", "term")
    if not unclear.isEmpty():
        asked = stored(chunks.select("chunk", F.explode("terms").alias("term")).join(
            broadcast_if_small(unclear), "term").distinct(), "unclear_chunks")
        exact = (
            count_chunks(docs, least).select("lang", "chunk", "holders")
            .join(broadcast_if_small(asked), ["lang", "chunk"])
            .select("lang", "term", F.explode("holders").alias("row")).distinct()
            .groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
        kept = kept.unionByName(exact.select("lang", "term"))
    return counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "times")


def share(times: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole parts of ``WHOLE``; null where there are no terms.

    Decimals hold products that are too large for long integers.
    """
    part = F.lit(WHOLE).cast("decimal(10,0)") * (times + 2).cast("decimal(19,0)")
    of = F.when(terms > 0, total + 2 * terms).cast("decimal(19,0)")
    return F.call_function("div", part, of) + 1


def gap(p, q):
    """Whole part of (p - q)^2 / (p + q), for columns or arrays of whole numbers."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def sum_gaps(rows: DataFrame) -> DataFrame:
    """(lang, one, other, value): gaps between two sources, summed over the terms of ``rows``.

    A row has a term's lang, the shares of a missing term (``zeros``, one for each source
    of the language), and the places and shares of the sources that have the term. Each
    task sums up its terms, so it returns one row for each pair of sources, not one for
    each term.
    """

    def each(batches):
        sums = {}
        for batch in batches:
            for lang, part in batch.groupby("lang", sort=False):
                zeros = part["zeros"].iloc[0]
                if lang not in sums:
                    sums[lang] = np.zeros((len(zeros), len(zeros)), np.int64)
                step = max(1, CELLS // len(zeros))
                for at in range(0, len(part), step):
                    some = part.iloc[at:at + step]
                    shares = np.tile(zeros, (len(some), 1))
                    row = np.repeat(np.arange(len(some)), some["places"].str.len())
                    shares[row, np.concatenate(some["places"].to_list())] = np.concatenate(
                        some["shares"].to_list())
                    for i in range(len(zeros) - 1):
                        sums[lang][i, i + 1:] += gap(shares[:, i:i + 1], shares[:, i + 1:]).sum(0)
        for lang, found in sums.items():
            one, other = np.triu_indices(len(found), 1)
            yield pd.DataFrame({"lang": lang, "one": one, "other": other,
                                "value": found[one, other]})

    return rows.select("lang", "zeros", "places", "shares").mapInPandas(
        each, "lang string, one int, other int, value long").groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS,
                      top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank for each source of each language.

    Part ``pair`` has the other sources of the language, the most different first; part
    ``term`` has up to ``top`` terms that the source uses more than its language does.
    Null text, lang and source are read as empty, every row counts as a document, and an
    empty table gives no rows. Equal values are ranked by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in ("text", "lang", "source")])
    counts = stored(count_terms(docs, least), "kept_terms")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("times").alias("times"))
    langs = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                        F.sum("times").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
        .withColumn("zero", share(F.lit(0), F.col("total"), F.col("terms"))))
    listed = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "zero", "total", "terms", "lang_total")))
        .alias("sources"))
    listed = stored(listed, "sources")
    placed = listed.select("lang", F.posexplode("sources").alias("place", "s")).select(
        "lang", "place", "s.*")
    shares = stored(
        counts.join(broadcast_if_small(placed), ["lang", "source"])
        .withColumn("share", share(F.col("times"), F.col("total"), F.col("terms"))), "shares")
    vectors = shares.groupBy("lang", "term").agg(
        F.collect_list("place").alias("places"), F.collect_list("share").alias("shares"))
    gaps = sum_gaps(vectors.join(listed.select("lang", F.col("sources.zero").alias("zeros")),
                                 "lang"))
    both = gaps.select("lang", F.col("one").alias("place"), "other", "value").unionByName(
        gaps.select("lang", F.col("other").alias("place"), F.col("one").alias("other"), "value"))
    others = placed.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = (
        placed.select("lang", "source", "place").join(others, "lang")
        .where("place <> other").join(both, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                F.coalesce("value", F.lit(0)).alias("value")))
    usual = shares.groupBy("lang", "term").agg(share(
        F.sum("times"), F.first("lang_total"), F.first("terms")).alias("usual"))
    terms = shares.join(usual, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        gap(F.col("share"), F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).unionByName(
        terms.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ, over the whole documents table."""
    return source_divergence(documents(spark, root))
