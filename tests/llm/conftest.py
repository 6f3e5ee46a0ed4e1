"""Small documents made up for these tests, odd rows included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
SENTENCE = "This line is shared by many documents and is long enough to count."


def made_up_documents():
    rng = random.Random(7)
    vocabulary = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "Ru", "té") for b in ("n", "st", "r")
                  for c in ("a", "o", "um", "is")]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + ("." if rng.random() < 0.1 else "")
                        for _ in range(n))

    base, shared = prose(220), prose(70)
    words = base.split()
    texts = [base, base, "\t" + base.replace(" ", "  "), prose(300), "", None, " \n ", "one",
             "ONE", "a b c", prose(30) + " " + shared + " " + prose(25), prose(80) + "\n" + shared,
             shared + " " + prose(9), prose(49), prose(50), shared, "12 345 %%%", "é" * 3000]
    for i in range(12):  # near copies with one to twelve changed words
        copy = list(words)
        for j in rng.sample(range(len(copy)), i + 1):
            copy[j] = "changed"
        texts.append(" ".join(copy))
    texts += [f"{prose(12)}\n {SENTENCE.upper() if i % 2 else SENTENCE} \n{SENTENCE}\n{prose(5)}"
              for i in range(7)]
    texts.append("same " * 400)
    return [{"doc_id": 3 * i % 101, "text": t, "lang": "xx", "source": [None, "a", "b", "ä"][i % 4],
             "n_chars": len(t or ""), "size": "a clashing column"} for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents, with a row that is there twice."""
    return spark.createDataFrame([tuple(r.values()) for r in [*rows, rows[3]]], SCHEMA
                                 ).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def unnamed(spark):
    """Rows without doc_id, source or lang."""
    text = " ".join(f"word{i}" for i in range(60))
    return spark.createDataFrame([(None, text, None, None, None, None)] * 2
                                 + [(5, text, None, None, None, None),
                                    (None, None, None, None, None, None)], SCHEMA)
