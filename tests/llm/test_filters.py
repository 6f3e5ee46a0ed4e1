"""Mixing, decontamination, classifiers and scanners."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadlens.llm import contamination, language, licenses, mixing, personal, toxicity
from tests.llm import plain


def test_mix_meets_targets(docs, rows, no_docs, unnamed):
    got = mixing.plan_copies(docs.distinct()).select("record.*", "copies", "target",
                                                     "source_size").drop("size").collect()
    sizes = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(plain.spaced_words(r["text"]))
    want = plain.targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        rate = r["target"] / r["source_size"]
        assert int(rate) <= r["copies"] <= min(3, int(rate) + 1)
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_documents(docs).collect()))
    assert mixing.mix_documents(no_docs).count() == 0
    assert mixing.mix_documents(unnamed).count() == 4  # one source, so each row once


def test_full_sources_pass_their_words_on(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 40, 5.0)],
                                  "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "c": 120, "b": 900})


@pytest.mark.parametrize("short", [False, True])
def test_contamination(spark, docs, rows, no_docs, short):
    items = [("i1", " ".join(rows[3]["text"].split()[20:45])), ("i10", rows[13]["text"]),
             ("i2", None), ("i3", "% %"), ("i1", rows[13]["text"].upper())]
    items += [("i4", "Kana"), ("i5", "a B, c")] if short else []
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_contamination(docs, benchmark)
    got = {r["doc_id"]: tuple(r)[1:] for r in found.select(
        "record.doc_id", "n_words", "n_hit", F.size("item_ids"),
        F.sha2(F.array_join("item_ids", ","), 256), "contaminated").collect()}
    want = plain.contamination(rows, [{"item_id": i, "text": t} for i, t in items])
    assert got == want and any(v[-1] for v in want.values())
    assert contamination.find_contamination(no_docs, benchmark).count() == 0
    none = contamination.find_contamination(docs, benchmark.limit(0))
    assert none.where("n_hit > 0 or contaminated").count() == 0


def test_language_of_unseen_texts(spark, docs):
    """Four made-up languages, each with its own syllables."""
    rng = random.Random(3)
    parts = {"aa": "ka lo mi", "bb": "stu pra gle", "cc": "ion ment eau", "dd": "sch ung keit"}

    def text(lang, n=40):
        return " ".join("".join(rng.choices(parts[lang].split(), k=3)) for _ in range(n))

    known = spark.createDataFrame([(text(k), k) for k in parts for _ in range(30)]
                                  + [(None, "aa"), ("kalo", None), ("123", "bb")],
                                  "text string, lang string")
    model = language.train(known)
    new = spark.createDataFrame([(text(k, 8), k) for k in parts for _ in range(10)]
                                + [(None, "und"), ("", "und"), ("12 %", "und")],
                                "text string, want string")
    got = language.detect_languages(new, model).select("record.want", "lang", "score").collect()
    assert all(r["want"] == r["lang"] and 0 <= r["score"] <= 1 for r in got)
    assert language.train(known.limit(0)) is None
    assert {r["lang"] for r in language.detect_languages(docs, None).collect()} == {"und"}
    assert language.codewords(12).shape[0] == 12


def test_licenses():
    texts = ["Released under the MIT License.", "under the mit license under the MIT license",
             "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0", "", None,
             "cc by cc by nc nc", "the apache license", "Apache License Version 2" + " a" * 50_000]
    scanner = licenses.LicenseScanner()
    want = plain.license_places([{"doc_id": i, "text": t} for i, t in enumerate(texts)])
    for i, text in enumerate(texts):
        n, labels, starts, *_ = scanner.scan(text)
        assert (n, len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(set(labels)))) == want[i]
    words = "Permission is hereby granted free of charge to any person obtaining a copy of this " \
            "excellent software and associated documentation files"
    assert scanner.scan(f"x {words} y")[3:6] == (["mit"], [1], [22])


def test_personal_data():
    """The addresses and numbers are made up for the test."""
    texts = ["mail a.b+c@x-y.example.org, or a@b or @c.de; d@e.f@g.hi", "1.2.3.4.5.6.7.8 256.1.1.1",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (555) 010-0199 and +12",
             "é 10.0.0.1", "", None, "9" * 50_000 + ".1.1.1", "a" * 50_000 + "@", "1." * 20_000,
             "0" * 5000 + "1.1.1.1"]
    want = plain.personal_spans([{"doc_id": i, "text": t} for i, t in enumerate(texts[:7])])
    for i, text in enumerate(texts[:7]):
        spans = [s for s in personal.find_spans(text or "") if s[1] < 4]
        listed = ",".join(f"{personal.KINDS[k]}:{a}:{b}" for a, k, b, _ in spans)
        assert plain.sha(listed) == want[i][-1]
    assert not any(personal.find_spans(t) for t in texts[7:9])
    assert [s[:3] for s in personal.find_spans(texts[-1])] == [(0, 1, 5007)]
    kinds = {personal.KINDS[s[1]] for s in personal.find_spans("IBAN GB82 WEST 1234 5698 7654 32")}
    assert "iban" in kinds
    assert not personal.find_spans("part no 123-45-6789")


def test_toxicity_of_unseen_texts(spark):
    """Texts are made up; two invented insults mark the toxic ones."""
    rng = random.Random(5)

    def text(toxic):
        out = [" ".join(f"w{rng.randrange(3000)}" for _ in range(8)) for _ in range(6)]
        if toxic:
            out[rng.randrange(6)] += rng.choice([" grobnak", " snirkelish", " snirkelous"])
        return ". ".join(out)

    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [(None, 0), ("x", None)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(text(i % 2), i % 2) for i in range(100)]
    right = [(model.score(t)[0] >= toxicity.TOXIC) == bool(y) for t, y in new]
    assert sum(right) >= 97
    score, places, _ = model.score("w1 w2. You grobnak! w3")
    assert score >= toxicity.TOXIC and places == [1]
    assert model.score(None)[0] == model.score(" .. ")[0] == 0
    assert toxicity.train(spark.createDataFrame([], "text string, toxic int")).score("x")[0] < 0.01


def test_unlabelled_documents_stay(spark, docs, data_dir):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, data_dir)
    assert kept.columns == docs.columns
    with_letters = [r for r in docs.collect() if any(c.isalpha() for c in r["text"] or "")]
    assert kept.count() == len(with_letters) < docs.count()


def test_copies_count_once_in_training(spark, monkeypatch):
    """Most rows are copies of a few texts; the samples are full, distinct and no larger."""
    texts = [f"copied text {'abcdefgh'[i % 8] * (i % 40 + 1)}" for i in range(2000)]
    texts += [f"text {'xyz'[i % 3] * (i + 1)}" for i in range(60)]
    rows = [(t, int(i % 4 == 0), "ab"[i % 2]) for i, t in enumerate(texts)]
    labelled = spark.createDataFrame(rows, "text string, toxic int, lang string")
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (texts, toxic))
    chosen, toxic = toxicity.train(labelled, 40)
    assert len(set(chosen)) == len(chosen) == 40 and toxic.sum() == 10
    monkeypatch.setattr(language, "fit", lambda shares, langs: langs.tolist())
    assert language.train(labelled, 30) == ["a"] * 15 + ["b"] * 15


def test_pipeline_stages(spark, docs, no_docs, data_dir):
    for table in (docs, no_docs):
        kept = table
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, f"{data_dir}/sf0.001")
            assert kept.columns == table.columns
        assert (kept.count() > 0) == (table is docs)
