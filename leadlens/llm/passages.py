"""Substring dedup: passages that stand in several documents stay in the first.

Winnowing picks anchors: of all short word sequences within a window, the one with
the smallest hash. Equal windows have equal anchors, so joining documents on
anchors finds every shared window. An anchor is extended both ways to the stretch
of windows that chose it. Where all copies of an anchor have the same stretch, the
smallest document keeps it. Where they differ, the copies are compared window by
window, which finds exactly where each repeat begins and ends.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import SPACED_WORD, count_words, documents, stored
from leadlens.llm.words import Sums, word_hashes

WINDOW = 50
GRAM = 20
# Documents without doc_id come after all others.
LAST = 2**63 - 1


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` neighbouring values, the first if equal."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def find_anchors(text: str | None, window: int, gram: int) -> np.ndarray:
    """Rows of anchor hash, hash of its stretch, and first and last window of the stretch."""
    words = word_hashes(encoded(text))
    if len(words) < window:
        return np.zeros((4, 0), np.int64)
    sums, starts = Sums(words), np.arange(len(words) - gram + 1)
    grams = sums.hashes(starts, starts + gram)
    chosen = smallest_within(grams, window - gram + 1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.r_[first[1:], len(chosen)] - 1
    return np.stack([grams[chosen[first]].view(np.int64),
                     Sums(words, 1).hashes(first, last + window).view(np.int64), first, last])


def anchors(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """All anchors of (row, doc, text) rows."""

    def each(batches):
        for batch in batches:
            found = [find_anchors(t, window, gram) for t in batch["text"]]
            sizes = [f.shape[1] for f in found]
            all_ = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
            yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy(), sizes),
                                "doc": np.repeat(batch["doc"].to_numpy(), sizes),
                                "anchor": all_[0], "stretch": all_[1], "first": all_[2],
                                "last": all_[3]})

    return rows.mapInPandas(
        each, "row long, doc long, anchor long, stretch long, first int, last int")


def window_hashes(rows: DataFrame, window: int) -> DataFrame:
    """Two hashes for each window in ``stretches`` of (row, doc, text, stretches) rows."""

    def each(batches):
        for batch in batches:
            for row, doc, text, stretches in zip(batch["row"], batch["doc"], batch["text"],
                                                 batch["stretches"]):
                words = word_hashes(encoded(text))
                at = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1)
                                               for s in stretches]))
                yield pd.DataFrame({
                    "row": row, "doc": doc, "first": at,
                    "window_a": Sums(words).hashes(at, at + window).view(np.int64),
                    "window_b": Sums(words, 1).hashes(at, at + window).view(np.int64)})

    return rows.mapInPandas(each, "row long, doc long, first int, window_a long, window_b long")


def repeated_stretches(rows: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(row, doc, first, last): windows that also stand in a smaller document.

    ``rows`` has row, doc and text. Anchors in one document only are dropped
    early. Copies are never paired with each other: each meets the smallest
    document of its group.
    """
    found = stored(anchors(rows, window, gram), "anchors")
    shared = found.groupBy("anchor").agg(
        F.min("doc").alias("least"), F.max("doc").alias("most"),
        (F.min("stretch") == F.max("stretch")).alias("alike")
    ).where("least < most").select("anchor", "least", "alike")
    repeated = stored(found.join(shared, "anchor"), "shared_anchors")
    whole = repeated.where("alike and doc > least")
    # Of copies with the same stretch, only the smallest document still has to be compared.
    mixed = repeated.where("not alike")
    owners = mixed.groupBy("anchor", "stretch").agg(F.min("doc").alias("owner"))
    owned = stored(mixed.drop("least", "alike").join(owners, ["anchor", "stretch"]),
                   "mixed_anchors")
    stretches = owned.where("doc = owner").groupBy("row", "doc").agg(
        F.collect_set(F.struct("first", "last")).alias("stretches"))
    windows = stored(window_hashes(
        rows.join(stretches, ["row", "doc"]).select("row", "doc", "text", "stretches"), window),
        "windows")
    holders = windows.groupBy("window_a", "window_b").agg(
        F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    edges = windows.join(holders.drop("most"), ["window_a", "window_b"]).where("doc > least")
    columns = ["row", "doc", "first", "last"]
    return (whole.select(columns)
            .unionByName(owned.where("doc > owner").select(columns))
            .unionByName(edges.withColumn("last", F.col("first")).select(columns)))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """doc_id, n_removed and kept text for every row of ``docs``.

    Each word in a window of ``window`` words that also starts in a document with
    a smaller doc_id goes; what stays is joined by single spaces. Windows are
    judged on the input, not on what is left. A null text has no words and
    leaves an empty one. Rows without doc_id come after all others, and rows with
    the same doc_id take nothing from each other. Texts shorter than a window
    lose nothing. An empty table gives no rows.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
                       .alias("doc"), F.xxhash64("text").alias("row"))
    gone = repeated_stretches(rows.select("row", "doc", "text"), window, gram)
    gone = gone.groupBy("row", "doc").agg(
        F.collect_set(F.struct("first", "last")).alias("stretches"))

    @F.pandas_udf("n_removed long, kept string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, stretches in zip(texts, gone):
            words = encoded(text).split()
            change = np.zeros(len(words) + 1, np.int64)
            for s in stretches if stretches is not None else ():
                change[s["first"]] += 1
                change[s["last"] + window] -= 1
            keep = np.cumsum(change[:-1]) == 0
            out.append((len(words) - int(keep.sum()),
                        b" ".join(compress(words, keep)).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_removed", "kept"])

    return rows.join(gone, ["row", "doc"], "left").select(
        "doc_id", "text", cut("text", "stretches").alias("cut")).select(
        "doc_id", "text", "cut.*")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a hash of the rest."""
    found = drop_repeated_passages(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", count_words(F.col("text"), SPACED_WORD).alias("n_words"),
                        "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
