"""Exact, near, line and substring dedup against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import exact, fuse, graph, lines, near, passages
from tests.llm import plain


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_duplicates(docs, rows, no_docs, unnamed):
    once = docs.distinct()
    got = by_id(exact.exact_duplicates(once).withColumn("sha", F.lower(F.hex("bytes"))),
                "keep_id", "group_size", "kept", "sha")
    assert got == plain.exact_groups(rows)
    assert exact.exact_duplicates(docs).count() == len(rows) + 1
    assert exact.exact_duplicates(no_docs).count() == 0
    found = exact.exact_duplicates(unnamed).where("group_size = 3").collect()
    assert [r["keep_id"] for r in found] == [5, 5, 5] and sum(r["kept"] for r in found) == 1


def test_filter_finds_every_key():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000)
    for n in (0, 1, 2, 3, 10, 20_000):
        built = fuse.build(keys[:n])
        assert fuse.contains(keys[:n], *built).all()
    others = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 20_000)
    assert fuse.contains(others, *built).mean() < 0.01


def test_near_duplicates(docs, rows, no_docs, unnamed):
    found = near.near_duplicates(docs).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
    assert by_id(found, "n_shingles", "component_id", "kept") == plain.near_groups(rows)
    assert near.near_duplicates(no_docs).count() == 0
    assert near.drop_near_duplicates(unnamed).where("text is not null").count() == 1
    left = near.drop_near_duplicates(docs.distinct())
    assert left.columns == docs.columns
    assert left.count() == sum(kept for *_, kept in plain.near_groups(rows).values())


def test_one_row_stays_of_rows_that_repeat(spark, docs, rows):
    """A table loaded twice, and copies that all lack a doc_id."""
    once = near.drop_near_duplicates(docs.distinct())
    twice = near.drop_near_duplicates(docs.distinct().unionByName(docs.distinct()))
    wordless = sum(not (r["text"] or "").strip() for r in rows)
    assert wordless and twice.count() == once.count() + wordless
    assert set(twice.collect()) == set(once.collect())
    text = " ".join(f"word{i}" for i in range(60))
    copies = spark.createDataFrame([(None, text)] * 20, "doc_id long, text string")
    assert near.drop_near_duplicates(copies).count() == 1


def test_sketches_let_pairs_at_the_threshold_pass():
    """Sets that share three quarters of their shingles, in many random draws of samples."""
    rng, rejected = np.random.default_rng(4), 0
    for _ in range(400):
        apart = rng.random((500, near.SAMPLES)) > near.SIMILARITY
        a = rng.integers(0, 2**63, apart.shape).astype(np.uint64)
        b = np.where(apart, rng.integers(0, 2**63, apart.shape).astype(np.uint64), a)
        bits = (np.arange(500, dtype=np.uint64) * np.uint64(near.SKETCH_BITS))[:, None]
        odd = [np.bincount((x % np.uint64(near.SKETCH_BITS) + bits).ravel().astype(np.int64),
                           minlength=500 * near.SKETCH_BITS).reshape(500, -1) & 1 for x in (a, b)]
        left, right = (np.hstack([np.packbits(x.astype(np.uint8), axis=1),
                                  np.zeros((500, near.WHOLE_BITS // 8), np.uint8)]).view(np.uint64)
                       for x in odd)
        sizes = np.full(500, near.WHOLE_SIZE + 1)  # so large that only the samples are compared
        rejected += (near.likeness(left, sizes, right, sizes, near.SIMILARITY) < 0).sum()
    assert rejected <= 3


def test_many_near_copies_in_small_blocks(spark, monkeypatch):
    """Copies that differ from one text in a word each, compared in blocks of ten."""
    monkeypatch.setattr(near, "BLOCK", 10)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(words[:i] + [f"new{i}"] + words[i + 1:]) for i in range(0, 150, 2)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    assert {r["component_id"] for r in near.near_duplicates(docs).collect()} == {100}


def test_crowded_blocks_return_links_between_groups_only(spark, monkeypatch):
    """One bucket of alike texts: most pairs are just too different, a few are close enough."""
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(1200)]
    texts = []
    for i in range(120):
        words = list(base)
        for j in rng.choice(240, 20, replace=False) * 5:
            words[j] = f"new{i}x{j}"
        texts.append(" ".join(words))
    for i in range(0, 40, 4):
        texts.append(texts[i].replace("w1199", "end"))
    rows = [{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    docs, sizes = spark.createDataFrame(rows), []
    whole = near.compare_crowded
    monkeypatch.setattr(near, "compare_crowded", lambda *args: [
        found := whole(*args), sizes.append((args[0].count(), found.count()))][0])
    got = by_id(near.near_duplicates(docs), "component_id")
    assert got == {k: (v[1],) for k, v in plain.near_groups(rows).items()}
    assert sizes and all(links < members for members, links in sizes)


def test_paired_blocks_let_all_groups_meet(spark, monkeypatch):
    """A large group's own blocks aren't paired, yet its members meet all others."""
    monkeypatch.setattr(near, "BLOCK", 10)
    group = {i: "large" if i < 60 else f"small {i % 4}" for i in range(95)}
    members = spark.createDataFrame(
        [(1, i, g) for i, g in group.items()] + [(2, i, "large") for i in range(30)],
        "band long, node long, group string").withColumn("load", F.lit(1))
    tasks, copies = {}, 0
    for r in near.paired_blocks(members).collect():
        assert r["band"] == 1  # the other bucket holds one group only
        tasks.setdefault((r["left"], r["right"]), []).append((r["node"], r["own"]))
        copies += group[r["node"]] == "large"
    met = {frozenset((a, b)) for (left, right), found in tasks.items() for a, x in found
           for b, y in found if a != b and (x != y or left == right)}
    assert all(frozenset((a, b)) in met for a in group for b in group if group[a] != group[b])
    assert copies == 60 * 4 and not any(b < 60 and a < 60 for a, b in map(sorted, met))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90)],
                                  "a long, b long")
    got = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def test_repeated_lines(docs, rows, no_docs, unnamed):
    found = lines.drop_repeated_lines(docs)
    got = {r["doc_id"]: (r["n_dropped"], plain.sha(r["kept"] or "")) for r in
           found.select("record.doc_id", "n_dropped", "kept").collect()}
    want = {k: v[1:] for k, v in plain.repeated_lines(rows).items()}
    assert got == want and sum(n for n, _ in got.values()) == 12
    assert lines.drop_repeated_lines(no_docs).count() == 0
    assert lines.drop_repeated_lines(unnamed).where("n_dropped > 0").count() == 0


def test_first_occurrences_come_from_sorted_ranges(spark, capsys):
    rows = [(i % 3, 0, i % 4 or None, 50 - i) for i in range(48)]
    found = lines.first_occurrences(spark.createDataFrame(
        rows, "line_a long, line_b long, doc_id long, position int"))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == plan.count("Sort ") == 1
    want = {}
    for *key, position in rows:
        want[tuple(key)] = min(position, want.get(tuple(key), 99))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        str((*key, position)) for key, position in want.items())


def test_lines_beyond_one_bitmap_word(spark):
    common = "a line that stands in every one of these documents"
    texts = ["\n".join(common if j % (i + 2) == 0 else f"{i} {j}" for j in range(200))
             for i in range(6)]
    rows = [{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(r["doc_id"], r["text"]) for r in rows],
                                 "doc_id long, text string")
    got = {r["doc_id"]: plain.sha(r["kept"]) for r in lines.drop_repeated_lines(docs).select(
        "record.doc_id", "kept").collect()}
    assert got == {k: v[2] for k, v in plain.repeated_lines(rows).items()}


@pytest.mark.parametrize("window, gram", [(50, 20), (8, 3)])
def test_repeated_passages(docs, rows, no_docs, unnamed, window, gram):
    found = passages.drop_repeated_passages(docs, window, gram)
    got = {r["doc_id"]: (r["n_removed"], plain.sha(r["kept"])) for r in found.collect()}
    assert got == {k: v[1:] for k, v in plain.repeated_passages(rows, window).items()}
    assert passages.drop_repeated_passages(no_docs).count() == 0
    gone = passages.drop_repeated_passages(unnamed).where("doc_id is null and text is not null")
    assert [r["n_removed"] for r in gone.collect()] == [60, 60]
