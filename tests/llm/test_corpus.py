"""Source divergence, ranked search and byte-pair encoding of whole tables."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm import bpe, divergence, search
from tests.llm import plain


@pytest.mark.parametrize("least, top", [(10, 10), (2, 3), (1000, 10)])
def test_source_divergence(spark, docs, rows, no_docs, unnamed, least, top):
    got = divergence.source_divergence(docs, least, top)
    assert set(map(tuple, got.collect())) == plain.source_divergence([*rows, rows[3]], least, top)
    assert got.count() > 0
    if least == 2:
        assert divergence.source_divergence(no_docs).count() == 0
        assert divergence.source_divergence(unnamed).count() == 0  # one source without a name


def test_terms_at_the_limit_are_counted_by_documents(spark):
    """Chunks of one term overlap in some documents, so chunk counts alone can't decide."""
    forms = ["Word", "word,", "(WORD)", "word-word"]
    texts = [f"{forms[i % 4]} {forms[(i + 1) % 4]} rest{'abcdefghi'[i]}" for i in range(9)]
    for more in ([], ["word"], ["\xa0word\x1f\u2003 other"]):
        rows = [{"text": t, "lang": "xx", "source": "ab"[i % 2]} for i, t in enumerate(texts + more)]
        got = divergence.source_divergence(spark.createDataFrame(rows))
        assert set(map(tuple, got.collect())) == plain.source_divergence(rows)


def test_best_documents(spark, docs, rows, no_docs, monkeypatch):
    items = [("i1", " ".join(rows[3]["text"].split()[20:45])), ("i2", None), ("i3", "% %"),
             ("i4", "the one and ONE b"), ("i5", "no such terms here"), (None, rows[0]["text"]),
             ("i6", "kana " * 50 + rows[12]["text"])]
    table = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    want = plain.best_documents(rows, [{"item_id": i, "text": t} for i, t in items])
    once = docs.distinct()
    assert set(map(tuple, search.best_documents(once, table).collect())) == want
    monkeypatch.setattr(search, "BLOCK_CHARS", 900)  # several blocks of queries
    monkeypatch.setattr(search, "CELLS", 50)
    got = search.best_documents(once, table).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert search.best_documents(no_docs, table).count() == 0
    assert search.best_documents(docs, table.limit(0)).count() == 0


def test_equal_scores_go_by_id(spark):
    rows = [{"doc_id": i * 7 % 100, "text": "same words " * (i % 3 + 1)} for i in range(100)]
    docs = spark.createDataFrame(rows + [{"doc_id": None, "text": "same words"}],
                                 "doc_id long, text string").repartition(7)
    item = {"item_id": 1, "text": "words rare"}
    got = search.best_documents(docs.where("doc_id is not null"), spark.createDataFrame([item]))
    assert set(map(tuple, got.collect())) == plain.best_documents(rows, [item])
    few = docs.where("doc_id is null or doc_id in (3, 90)")
    ranked = search.best_documents(few, spark.createDataFrame([item])).orderBy("rank").collect()
    assert {r["doc_id"] for r in ranked} == {3, 90, None}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_encoding_and_round_trip(vocabulary):
    encoder, library = bpe.Encoder(vocabulary), Tokenizer.from_file(vocabulary)
    rng = random.Random(2)
    tokens = [t.decode("utf-8", "ignore") for t in encoder.texts.values()]
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    texts = ["", " ", "a" * 5000, "é" * 3000, " " * 300 + "x", "don't WE'LL it's", every,
             "<|endoftext|>", "a <|endoftext|><|endoftext|> b <|endoftext", "\U0001f600 \x1c\x85\xa0 ."]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(1, 8))) for _ in range(5000)]
    texts += ["".join(rng.choices("aabcdeiinorst  '\n1é", k=rng.randrange(1, 60)))
              for _ in range(5000)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want.ids
        assert encoder.decode(ids) == text
    assert encoder.decode(encoder.encode("é")[:4]) in ("é", "\ufffd")


def test_memory_of_words_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    encoder = bpe.Encoder(vocabulary)
    text = "many different words, one after another, and many of them again"
    assert encoder.decode(encoder.encode(text)) == text
    assert len(encoder.words) <= 3 and len(encoder.fitting) <= 3


def test_tables_are_encoded_whole(docs, rows, no_docs, vocabulary):
    got = bpe.round_trip(docs, vocabulary)
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert {r["doc_id"]: r["decoded"] for r in got.collect()} == {
        r["doc_id"]: r["text"] or "" for r in rows}
    assert got.where(F.octet_length("ids") == 0).count() == 2  # one null, one empty
    assert bpe.round_trip(no_docs, vocabulary).count() == 0


def test_texts_are_encoded_once(docs, vocabulary):
    plan = bpe.round_trip(docs, vocabulary).selectExpr("length(ids)", "ids", "decoded")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in text and "pythonUDF1" not in text
