"""Ranked lexical search: the best documents for each text of a query set.

Documents whose length gives the same normaliser form a stratum. Within a stratum a
term's weight in a score depends only on how often a document has it, so it is worked
out once for each such number, not for each document. The highest number of each term
bounds every score of the stratum: strata are visited in the order of their bounds, and
those that can't reach a query's best documents so far are passed over for it.

The query set is taken in blocks of bounded size, each of which is known to every task.
Documents are read once for each block and spread over the tasks by stratum; each task
returns its best documents only.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.common import documents, stored
from leadlens.sources.tables import read_table

BEST = 10
# The normaliser of a text of average length, and the part of it that grows with the length.
AVERAGE, BY_LENGTH = 100, 75
SATURATION = 8
# Characters of query texts that a block holds, about.
BLOCK_CHARS = 5_000_000
# Scores and their parts that a task holds at a time, about.
CELLS = 2_000_000
# Documents of one task, if there are more than the cluster has cores.
TASK_ROWS = 50_000
NO_ID = np.iinfo(np.int64).max

# Bytes of a word stay (A-Z lower-cased), all others become spaces. Characters beyond
# ASCII are made of bytes from 128.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_BYTES).split()


def lists(values: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.fromiter((v for part in values for v in part), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def find_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the places in ``terms`` and times of those that the text has."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def each(batches):
        places = known.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"].to_pylist():
                words = split_terms(text)
                counts = Counter(words)
                common = counts.keys() & places.keys()
                lengths.append(len(words))
                found.append([places[t] for t in common])
                times.append([counts[t] for t in common])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_terms": pa.array(lengths, pa.int64()),
                                   "found": lists(found), "times": lists(times)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        each, "doc_id long, n_terms long, found array<int>, times array<int>")


def normaliser(length: Column, documents: int, total: int) -> Column:
    """Of a text of ``length`` terms among ``documents`` with ``total`` terms; 100 if average."""
    by_length = F.call_function("div", length.cast("decimal(19,0)") * F.lit(BY_LENGTH)
                                * F.lit(documents).cast("decimal(15,0)"),
                                F.lit(total).cast("decimal(19,0)"))
    return AVERAGE - BY_LENGTH + by_length


class Queries:
    """Query texts as a sparse matrix: for each term, the queries that have it and how often."""

    def __init__(self, texts: list[bytes | None]):
        counts = [Counter(split_terms(t)) for t in texts]
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        cells = sorted((self.terms[t], q, n) for q, c in enumerate(counts) for t, n in c.items())
        term, self.query, self.times = np.array(cells, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.size = len(texts)

    def scores(self, term: np.ndarray, column: np.ndarray, value: np.ndarray,
               columns: int) -> np.ndarray:
        """Sum of the values of each query's terms, for each query and column."""
        each = self.starts[term + 1] - self.starts[term]
        cell = np.repeat(self.starts[term] - np.cumsum(each) + each, each) + np.arange(each.sum())
        out = np.zeros(self.size * columns, np.int64)
        np.add.at(out, self.query[cell] * columns + np.repeat(column, each),
                  self.times[cell] * np.repeat(value, each))
        return out.reshape(self.size, columns)


class Best:
    """The highest-scoring documents of each query so far; of equal scores, the smaller ids."""

    def __init__(self, queries: int, size: int):
        self.size, self.least = size, np.ones(queries, np.int64)
        self.query = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in a score for each query and document."""
        least = self.least
        if len(ids) > self.size:
            least = np.maximum(least, np.partition(scores, -self.size, axis=1)[:, -self.size])
        query, place = np.nonzero(scores >= least[:, None])
        if not len(query):
            return
        query = np.r_[self.query, query]
        scores = np.r_[self.scores, scores[query[len(self.query):], place]]
        ids = np.r_[self.ids, ids[place]]
        order = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - first[query[order]]
        kept = order[rank < self.size]
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]
        last = order[rank == self.size - 1]
        self.least[query[last]] = scores[last]


def visit_strata(batch: pa.RecordBatch, queries: Queries, weights: np.ndarray,
                 best: Best) -> None:
    """Scores the documents of a batch, which is sorted by stratum, stratum by stratum."""
    size = batch["found"].value_lengths().to_numpy()
    term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("found", "times"))
    doc = np.repeat(np.arange(len(size)), size)
    stratum, own = np.unique(batch["stratum"].to_numpy(), return_inverse=True)
    # One entry for each stratum, term and number of times.
    top = int(times.max(initial=0)) + 1
    entries, entry = np.unique((own[doc] * len(weights) + term) * top + times,
                               return_inverse=True)
    at, often = entries // top // len(weights), entries % top
    entry_term = entries // top % len(weights)
    impact = weights[entry_term] * (1_000_000_000 * often // (
        1000 * often + SATURATION * stratum[at]))
    last = np.flatnonzero(np.diff(entries // top, append=-1))  # has the most times
    bounds = queries.scores(entry_term[last], at[last], impact[last], len(stratum))
    ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
    ends = np.r_[0, np.cumsum(size)]
    edges = np.searchsorted(own, np.arange(len(stratum) + 1))
    parts = np.r_[0, np.cumsum(queries.starts[term + 1] - queries.starts[term])]
    cells = parts[ends] + queries.size * np.arange(len(ends))
    for s in np.argsort(-bounds.max(0), kind="stable"):
        a = edges[s]
        while a < edges[s + 1] and (bounds[:, s] >= best.least).any():
            b = min(edges[s + 1], max(a + 1, np.searchsorted(cells, cells[a] + CELLS)))
            part = slice(ends[a], ends[b])
            best.add(queries.scores(term[part], doc[part] - a, impact[entry[part]], b - a),
                     ids[a:b])
            a = b


def search_strata(counted: DataFrame, queries: Queries, weights: np.ndarray,
                  size: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query.

    ``counted`` has doc_id, stratum, found and times, sorted by stratum within tasks.
    """
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def each(batches):
        queries, weights = shared.value
        best = Best(queries.size, size)
        for batch in batches:
            visit_strata(batch, queries, weights, best)
        yield pa.record_batch({"query": best.query,
                               "doc_id": pa.array(best.ids, mask=best.ids == NO_ID),
                               "score": best.scores})

    return counted.select("doc_id", "stratum", "found", "times").mapInArrow(
        each, "query long, doc_id long, score long")


def search_block(docs: DataFrame, items: list, size: int) -> DataFrame | None:
    """(query, doc_id, score) for queries that fit in memory, numbered by their place."""
    queries = Queries([r["text"] for r in items])
    counted = stored(find_terms(docs, queries.terms), "counted")
    held = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    if not held[0] or not queries.terms:
        return None
    having = dict(counted.select(F.explode("found").alias("term")).groupBy("term").agg(
        F.count(F.lit(1))).collect())  # one row for each term of the block at most
    weights = np.array([math.floor(1000 * math.log((2 * held[0] + 2) / (2 * having.get(t, 0) + 1)))
                        for t in range(len(queries.terms))], np.int64)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, held[0] // TASK_ROWS)
    strata = (
        counted.where(F.size("found") > 0)
        .withColumn("stratum", normaliser(F.col("n_terms"), *held))
        .repartitionByRange(tasks, "stratum", "doc_id").sortWithinPartitions("stratum", "doc_id"))
    return search_strata(strata, queries, weights, size)


def best_documents(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``size`` best documents for each item.

    Equal scores are ranked by doc_id, rows without one last. Documents that share no
    weighty term with an item aren't returned for it, so an item without terms has no
    rows, nor has any item if no document has terms. An item that is there twice counts
    once; items that share an id but not their text are ranked apart.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    schema = T.StructType([T.StructField("query", T.LongType()), items.schema["item_id"]])
    found = docs.sparkSession.createDataFrame([], T.StructType([
        items.schema["item_id"], *(T.StructField(n, t) for n, t in (
            ("rank", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType())))]))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        scored = search_block(docs, own, size)
        if scored is None:
            continue
        names = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(own)], schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.unionByName(
            scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that come closest to each benchmark item, over the whole table."""
    return best_documents(documents(spark, root), read_table(spark, root, "benchmark"))
