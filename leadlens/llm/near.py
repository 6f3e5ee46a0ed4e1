"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is its set of word shingles. MinHash samples of the set are banded to
find candidates. The samples are also folded into an odd sketch, a bitmap of
parities: the fewer bits differ between two sketches, the more alike the sets are,
which tells high similarities apart well. A second odd sketch of the whole set is
sharper still where sets aren't large. Candidates that pass both are confirmed on
the full sets.

Texts with equal sets are one node from the start. Members of a band's bucket are
compared in blocks, and only the strongest links that hold a block together go on.
A few bands are enough to tie most copies into groups this way; all bands and pairs of
blocks then add the strongest links between groups. At last, all candidates that could still join
two groups are confirmed. Where a pair of blocks has many of them, its texts are brought
together and compared in one task, which returns only links that join groups. So a bucket of many
alike texts costs a few rows per text, and no link between groups is passed over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents, stored
from leadlens.llm.graph import connected_components, join_components
from leadlens.llm.words import Sums, mixed, word_hashes

SHINGLE = 5
SIMILARITY = 0.75
# 64 bands of 4 samples miss a pair at the threshold 3 times in 100 billion.
SAMPLES, BANDS, ROWS = 256, 64, 4
# Bands that are compared first, before there are groups.
FIRST_BANDS = 6
SKETCH_BITS, WHOLE_BITS = 512, 1024
# Sets of up to this many shingles are compared by the sketch of the whole set too.
WHOLE_SIZE = 2000
# Candidates whose estimates are this many deviations below the threshold are let go.
DEVIATIONS = 8
SAMPLED_DEVIATION = 0.0325
# Texts in a block. Long ones count once more for each ``LONG`` shingles.
BLOCK, LONG = 1000, 1000
# Pairs of blocks with more candidates than this for each text are compared as a whole.
CROWDED = 2

_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; A-Z is lower-cased.

    Fewer words than a shingle are one shingle together. Without words the set is
    empty.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return np.unique(Sums(words).hashes(starts, np.minimum(starts + size, len(words))))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` orders."""
    least = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 512):  # small enough for the processor's cache
        part = shingles[i:i + 512]
        np.minimum(least, (part[None] * _SEEDS[:, None]).min(1), out=least)
    return least


def odd_sketch(values: np.ndarray, bits: int) -> bytes:
    """Bitmap in which a bit is 1 if an odd number of values falls on it."""
    odd = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketches(shingles: np.ndarray, samples: np.ndarray) -> bytes:
    """Odd sketch of the samples, each taken with its place, and then of the whole set."""
    placed = mixed(samples + np.arange(SAMPLES, dtype=np.uint64))
    return odd_sketch(placed, SKETCH_BITS) + odd_sketch(shingles, WHOLE_BITS)


def differing_values(sketch: np.ndarray, others: np.ndarray, bits: int) -> np.ndarray:
    """How many values two sets don't share, from the bits in which their sketches differ."""
    odd = np.bitwise_count(others ^ sketch).sum(1, dtype=np.int64)
    return -bits / 2 * np.log1p(-np.minimum(2 * odd / bits, 0.999))


def whole_deviation(both: np.ndarray, similarity: float) -> np.ndarray:
    """Deviation of the similarity that whole-set sketches give, for two sizes' sum."""
    apart = both * (1 - similarity) / (1 + similarity)
    fade = np.exp(-4 * apart / WHOLE_BITS)
    odd = np.maximum(WHOLE_BITS / 4 * (1 - fade) - apart * fade, 1)
    return 2 * both / (both + apart) ** 2 * np.sqrt(odd / fade)


def likeness(sketch: np.ndarray, size: np.ndarray, others: np.ndarray, sizes: np.ndarray,
             similarity: float) -> np.ndarray:
    """Estimated similarity of one set (or a row of sets) to others; -1 if it is too low."""
    cut, small, large = SKETCH_BITS // 64, np.minimum(size, sizes), np.maximum(size, sizes)
    sampled = 1 - differing_values(sketch[..., :cut], others[:, :cut], SKETCH_BITS) / 2 / SAMPLES
    both = (small + large).astype(float)
    apart = differing_values(sketch[..., cut:], others[:, cut:], WHOLE_BITS)
    whole = (both - apart) / (both + apart)
    by_whole = large <= WHOLE_SIZE
    good = (small >= similarity * large) & (
        sampled >= similarity - DEVIATIONS * SAMPLED_DEVIATION) & (
        ~by_whole | (whole >= similarity - DEVIATIONS * whole_deviation(both, similarity)))
    return np.where(good, np.where(by_whole, whole, sampled), -1.0)


def profile(rows: DataFrame, size: int) -> DataFrame:
    """doc_id, row, n_shingles, node, bands and sketch of every text.

    ``node`` names the shingle set and is null for an empty one.
    """

    def each(batches):
        for batch in batches:
            out = []
            for text in batch["text"]:
                s = shingle_set(text, size)
                if len(s):
                    least = minhashes(s)
                    bands = Sums(least[:BANDS * ROWS]).hashes(
                        np.arange(BANDS) * ROWS, np.arange(1, BANDS + 1) * ROWS)
                    out.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                                (bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64),
                                sketches(s, least)))
                else:
                    out.append((0, None, None, None))
            found = pd.DataFrame(out, columns=["n_shingles", "node", "bands", "sketch"])
            yield pd.concat([batch[["doc_id", "row"]].reset_index(drop=True), found], axis=1)

    return rows.select("doc_id", "row", "text").mapInPandas(
        each, "doc_id long, row long, n_shingles long, node binary, bands array<long>, "
              "sketch binary")


def strongest_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links of a maximum spanning forest over the similarities that aren't -1."""
    best, source = np.full(len(alike), -1.0), np.zeros(len(alike), np.int64)
    open_, links = np.ones(len(alike), bool), []
    for _ in range(len(alike)):
        i = int(np.where(open_, best, -2.0).argmax())
        if best[i] > -1:
            links.append((int(source[i]), i))
        open_[i] = False
        closer = open_ & (alike[i] > best)
        best[closer], source[closer] = alike[i][closer], i
    return links


def compare_blocks(members: DataFrame, sketched: DataFrame, similarity: float,
                   across: bool) -> DataFrame:
    """Candidate pairs (a, b) within each block of each band's bucket, and crowded blocks.

    ``members`` has band, left and right (the two blocks compared), own (the member's
    block), node and group; ``sketched`` has each node's size and sketch. With ``across``, all
    candidates between different groups are returned, otherwise only the strongest links that
    tie the groups of a block together. Blocks with too many candidates come as one row each,
    with band, left and right instead of a pair.
    """

    def links(m: pd.DataFrame):
        group = pd.factorize(m["group"])[0]
        alike = estimates(m, group, similarity)
        same = group[:, None] == group
        if across:
            first, second = np.nonzero(np.triu((alike > -1) & ~same, 1))
            return None if len(first) > CROWDED * len(m) else zip(first, second)
        alike[same] = 2  # more than any similarity: a group holds together by itself
        return [(i, j) for i, j in strongest_links(alike) if group[i] != group[j]]

    def found(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        bounds = np.r_[0, edges, len(rows)]
        size, node = np.diff(bounds), rows["node"].to_numpy()
        pairs, crowded = [], []
        two = bounds[:-1][size == 2]  # most buckets have two members
        if len(two):
            bits, sizes, group = unpacked(rows), rows["size"].to_numpy(), rows["group"].to_numpy()
            good = likeness(bits[two], sizes[two], bits[two + 1], sizes[two + 1], similarity) > -1
            good &= group[two] != group[two + 1]
            pairs += [(node[i], node[i + 1]) for i in two[good]]
        for i in np.flatnonzero(size > 2):
            part = rows.iloc[bounds[i]:bounds[i + 1]]
            own, tied = part["node"].to_numpy(), links(part)
            if tied is None:
                crowded.append((None, None, *part[["band", "left", "right"]].iloc[0]))
            else:
                pairs += [(own[x], own[y]) for x, y in tied]
        return pd.DataFrame([(min(p), max(p), None, None, None) for p in pairs] + crowded,
                            columns=["a", "b", "band", "left", "right"]).astype(
            {c: "Int64" for c in ("band", "left", "right")})

    return by_block(members.join(sketched.select("node", "size", "sketch"), "node")).select(
        "band", "left", "right", "own", "node", "size", "sketch", "group").mapInPandas(
        whole_blocks(found), "a binary, b binary, band long, left int, right int").distinct()


def by_block(members: DataFrame) -> DataFrame:
    keys = ["band", "left", "right"]
    return members.repartition(*keys).sortWithinPartitions(*keys)


def whole_blocks(found: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]) -> Callable:
    """Calls ``found`` with rows of whole blocks and the places where a new one begins."""

    def each(batches):
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            key = batch[["band", "left", "right"]].to_numpy()
            edges = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            last = int(edges[-1]) if len(edges) else 0
            rest = batch.iloc[last:]  # the last block may go on in the next batch
            yield found(batch.iloc[:last], edges[:-1])
        if rest is not None:
            yield found(rest, np.zeros(0, np.int64))

    return each


def unpacked(m: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(m["sketch"]), np.uint64).reshape(len(m), -1)


def estimates(m: pd.DataFrame, group: np.ndarray, similarity: float) -> np.ndarray:
    """Estimated similarity of all pairs of a block or of two; -1 for those not in question."""
    bits, sizes = unpacked(m), m["size"].to_numpy()
    alike = np.full((len(m), len(m)), -1.0)
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        alike[i] = alike[:, i] = likeness(bits[i], sizes[i], bits, sizes, similarity)
    own = m["own"].to_numpy()
    if (own != own[0]).any():  # members of one block meet in a task of their own
        alike[own[:, None] == own] = -1
    return alike


def joining_links(group: np.ndarray, candidates: np.ndarray, sets: list[np.ndarray],
                  similarity: float) -> list[tuple[int, int]]:
    """Links confirmed on full sets that tie groups together, one fewer than the groups tied."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts, group, links = np.cumsum(sizes) - sizes, group.copy(), []
    for i in range(len(sets)):
        open_ = candidates[i] & (group != group[i])
        if not open_.any():
            continue
        held = np.zeros(len(values), np.int64)
        held[place[starts[i]:starts[i] + sizes[i]]] = 1
        both = np.add.reduceat(held[place], starts)
        open_ &= 100 * both >= round(100 * similarity) * (sizes[i] + sizes - both)
        while open_.any():
            j = int(open_.argmax())
            links.append((i, j))
            group[group == group[j]] = group[i]
            open_ &= group != group[i]
    return links


def compare_crowded(members: DataFrame, sketched: DataFrame, texts: DataFrame,
                    similarity: float, size: int) -> DataFrame:
    """Confirmed links (a, b) that tie the groups of each block together.

    ``members`` is as for ``compare_blocks``; their whole texts are compared.
    """

    def found(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        links, bounds = [], np.r_[0, edges, len(rows)]
        for start, end in zip(bounds[:-1], bounds[1:]):
            if start == end:
                continue
            m = rows.iloc[start:end]
            group, node = pd.factorize(m["group"])[0], m["node"].to_numpy()
            candidates = estimates(m, group, similarity) > -1
            links += [(node[i], node[j]) for i, j in joining_links(
                group, candidates, [shingle_set(t, size) for t in m["text"]], similarity)]
        return pd.DataFrame([(min(p), max(p)) for p in links], columns=["a", "b"])

    return by_block(
        members.join(sketched.select("node", "size", "sketch"), "node").join(texts, "node")).select(
        "band", "left", "right", "own", "node", "size", "sketch", "group", "text").mapInPandas(
        whole_blocks(found), "a binary, b binary").distinct()


def single_blocks(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Deals the members of each bucket into blocks of about ``BLOCK``.

    Each band deals anew, so that blocks of one band tie those of another together.
    """
    own = F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("members") / BLOCK)).cast("int")
    return members.join(counts, "band").withColumns({"own": own, "left": own, "right": own}).drop(
        "members")


def paired_blocks(members: DataFrame) -> DataFrame:
    """Blocks in pairs, so that any two members of different groups meet in some task.

    Buckets that hold one group have nothing left to find. In the others, the
    largest group has blocks of its own, which are paired with those of the other
    members only. So a large group costs a few rows a member, not a row for each
    of its blocks. A bucket of up to ``BLOCK`` members is one block.
    """
    held = (
        members.groupBy("band", "group").agg(F.sum("load").alias("n"))
        .groupBy("band").agg(F.sum("n").alias("members"), F.max(F.struct("n", "group")).alias("top"))
        .where("top.n < members"))
    in_top = F.col("group") == F.col("top.group")
    whole = F.col("members") <= BLOCK
    first = F.when(whole, 0).otherwise(F.ceil(F.col("top.n") / BLOCK)).cast("int")
    rest = F.when(whole, 1).otherwise(
        F.ceil((F.col("members") - F.col("top.n")) / BLOCK)).cast("int")
    deal = F.xxhash64("node", "band")
    own = F.when(in_top & ~whole, F.pmod(deal, F.greatest("first", F.lit(1)))).otherwise(
        F.col("first") + F.pmod(deal, F.col("rest"))).cast("int")
    others = F.sequence(F.when(in_top, F.col("first")).otherwise(0),
                        F.col("first") + F.col("rest") - 1)
    return (
        members.join(held, "band").withColumns({"first": first, "rest": rest})
        .withColumns({"own": own, "other": F.explode(others)})
        .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")})
        .drop("members", "top", "first", "rest", "other"))


def confirm(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            s, t = shingle_set(x, size), shingle_set(y, size)
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= round(100 * similarity) * (len(s) + len(t) - both))
        return pd.Series(out, dtype=bool)

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select(
        "a", "b")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                    size: int = SHINGLE) -> DataFrame:
    """doc_id, row, n_shingles, component_id and stays for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links, a
    document's own included; ``row`` is a hash of the text. ``stays`` marks one
    text of each component, that with the smallest doc_id and hash; rows that
    repeat both share it. Texts without words, null ones included, are linked
    with nothing. Rows without doc_id come last, and a component that has only
    such rows has no component_id. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("text").alias("row"))
    profiles = stored(profile(rows, size), "profiles")
    nodes = profiles.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("least"),
        F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"))
    nodes = stored(nodes, "nodes")
    load = (1 + F.floor(F.col("size") / LONG)).alias("load")
    banded = nodes.select("node", load, F.posexplode("bands").alias("place", "band"))
    counts = stored(banded.groupBy("band").agg(F.count(F.lit(1)).alias("members"))
                    .where("members > 1"), "buckets")
    members = stored(banded.join(counts.select("band"), "band"), "members")
    sketched = stored(nodes.join(members, "node", "left_semi").select(
        "node", "least.row", "size", "sketch"), "sketched")
    texts = stored(sketched.select("node", "row").join(
        rows.select("row", "text"), "row").groupBy("node").agg(
        F.first("text").alias("text")), "texts")
    early = members.where(F.col("place") < FIRST_BANDS).withColumn("group", F.col("node"))
    tried = stored(compare_blocks(single_blocks(early, counts), sketched, similarity,
                                  across=False).select("a", "b"), "strongest")
    links = stored(confirm(tried, texts, similarity, size), "links")
    groups = stored(connected_components(links), "groups")
    for across in (False, True):
        grouped = members.join(groups, "node", "left").withColumn(
            "group", F.coalesce("component", "node")).drop("component")
        blocks = paired_blocks(grouped)
        compared = stored(compare_blocks(blocks, sketched, similarity, across), "compared")
        pairs = compared.where("a is not null").select("a", "b").join(
            tried, ["a", "b"], "left_anti")
        more = confirm(pairs, texts, similarity, size)
        crowded = compared.where("a is null").select("band", "left", "right")
        if not crowded.isEmpty():
            more = more.unionByName(compare_crowded(
                blocks.join(crowded, ["band", "left", "right"], "left_semi"), sketched, texts,
                similarity, size))
        more = stored(more, "more_links")
        tried = tried.unionByName(pairs)
        if not more.isEmpty():
            groups = stored(join_components(groups, more), "groups")
    named = nodes.join(groups, "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("first"))
    firsts = stored(named.join(smallest, "component").select("node", "first"), "components")
    alone = F.col("node").isNull()
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row") == F.col("first.row"))
    return profiles.join(firsts, "node", "left").select(
        "doc_id", "row", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | own).alias("stays"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                         size: int = SHINGLE) -> DataFrame:
    """The documents, with all their columns, but one row of each group of near copies.

    Of rows that repeat both doc_id and text, one stays at most. Texts without words
    are in no group and all stay.
    """
    marked = stored(
        near_duplicates(docs, similarity, size).where("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("marked_id"), F.col("row").alias("marked_row"))
        .agg(F.first("stays").alias("stays"), F.count(F.lit(1)).alias("times"))
        .where("not stays or times > 1"), "marked")
    named = docs.select(F.struct("*").alias("record"), F.xxhash64("text").alias("row"))
    same = (F.col("row") == F.col("marked_row")) & F.col("record.doc_id").cast("long").eqNullSafe(
        F.col("marked_id"))
    kept = named.join(marked, same, "left_anti").select("record")
    repeated = marked.where("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(named.join(repeated, same).dropDuplicates(
            ["marked_id", "marked_row"]).select("record"))
    return kept.select("record.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, and whether it stays."""
    found = near_duplicates(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
