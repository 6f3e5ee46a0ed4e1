"""Toxicity by multiple-instance learning.

Only whole documents are labelled, so a document is a bag of sentences: it is
toxic if any sentence is. Sentence scores are combined by noisy-or, and training
on document labels teaches the word weights behind them. The sentence scores then
show where the offence is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents, draw_texts
from leadlens.llm.language import held_out
from leadlens.sources.tables import read_table

# A model is fitted on this many labelled texts at most, a quarter of them toxic.
SAMPLE_DOCUMENTS = 8000
# A word or word start carries weight if it is in this many documents of the sample and
# stands out in the toxic ones by this many standard deviations.
LEAST_DOCUMENTS = 4
STANDS_OUT = 5.0
STARTS = (4, 5, 6, 7)
STEPS = 400
OFFENSIVE = 0.5
TOXIC = 0.7
SCORES = "score double, sentences array<int>, sentence_scores array<double>"

# Sentence ends become newlines, A-Z is lower-cased, and other ASCII marks become spaces.
_BYTES = bytes(10 if b in b".!?\n" else b if b >= 128 or chr(b).isalnum() else 32
               for b in range(256)).lower()


def split_sentences(text: str | None) -> list[bytes]:
    """The sentences that have words, each as words between spaces."""
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split(b"\n")
    return [part for part in parts if part and not part.isspace()]


def distinct_words(sentences: list[bytes]) -> set[bytes]:
    return set(b" ".join(sentences).split())


def features(words: set[bytes]) -> set[bytes]:
    """The words, and the starts of longer ones (marked with a dash), in UTF-8 bytes.

    Starts find the inflected and compound forms of an insult.
    """
    return words | {w[:n] + b"-" for w in words for n in STARTS if len(w) > n}


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]

    def __post_init__(self):
        self.openings = {f[:STARTS[0]] for f in self.weights}

    def heavy_words(self, words: set[bytes]) -> dict[bytes, float]:
        """Weight of each word that has any; most are ruled out by their first letters."""
        likely = [w for w in words if w[:STARTS[0]] in self.openings]
        return {w: sum(self.weights.get(f, 0.0) for f in features({w})) for w in likely}

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        """Score of a whole text, with the places and scores of its offensive sentences."""
        sentences = split_sentences(text)
        logits = np.full(len(sentences), self.bias)
        heavy = self.heavy_words(distinct_words(sentences))
        if heavy:
            logits += [sum(heavy.get(w, 0.0) for w in set(s.split())) for s in sentences]
        each = 1 / (1 + np.exp(-logits))
        worst = np.flatnonzero(each >= OFFENSIVE)
        return (float(-np.expm1(-np.logaddexp(0, logits).sum())), worst.tolist(),
                each[worst].tolist())


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Word weights and a bias that make the noisy-or of the sentences agree with the labels.

    A document with sentence logits s is clean with probability exp(-A), where A
    is the sum of log(1 + exp(s)). Features that stand out in toxic documents are
    chosen first, so that rare words can't be learned by heart. Adam takes ``STEPS`` full steps down the log
    loss, with a small pull of all weights towards 0.
    """
    share = toxic.mean()
    seen, offensive = Counter(), Counter()
    for text, label in zip(texts, toxic):
        found = features(distinct_words(split_sentences(text)))
        seen.update(found)
        if label == 1:
            offensive.update(found)
    chosen = [f for f, n in offensive.items() if seen[f] >= LEAST_DOCUMENTS
              and n - seen[f] * share >= STANDS_OUT * np.sqrt(seen[f] * share * (1 - share))]
    vocabulary = {f: i for i, f in enumerate(sorted(chosen))}
    owners, sentence, word = [], [], []
    for i, text in enumerate(texts):
        sentences = split_sentences(text)
        heavy = {w: ids for w in distinct_words(sentences)
                 if (ids := [vocabulary[f] for f in features({w}) if f in vocabulary])}
        for words in sentences if heavy else ():
            ids = [f for w in set(words.split()) for f in heavy.get(w, ())]
            sentence += [len(owners)] * len(ids)
            word += ids
            owners.append(i)
        if not heavy:
            owners += [i] * len(sentences)
    owner, sentence, word = (np.array(x, np.int64) for x in (owners, sentence, word))
    values = np.zeros(len(vocabulary) + 1)
    values[-1] = -4.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        logits = values[-1] + np.bincount(sentence, values[word], len(owner))
        clean = np.bincount(owner, np.logaddexp(0, logits), len(texts)) + 1e-9
        pull = np.where(toxic == 1, -1 / np.expm1(np.minimum(clean, 50)), 1.0)
        slope = pull[owner] / (1 + np.exp(-logits))
        gradient = np.r_[np.bincount(word, slope[sentence], len(vocabulary)), slope.sum()]
        gradient = gradient / len(texts) + np.r_[2e-5 * values[:-1], 0]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(float(values[-1]), {w: float(values[i]) for w, i in vocabulary.items()})


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fits a model on rows with text and toxic (0 or 1); rows without a label are passed over.

    See ``train_on_keys``.
    """
    rows = with_keys(labelled)
    return train_on_keys(rows.select("key", "toxic"), rows.select("key", "text"), sample)


def with_keys(docs: DataFrame) -> DataFrame:
    """Adds ``key``, a hash of the text; a null text is an empty one."""
    return docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "key", F.xxhash64("text"))


def train_on_keys(labels: DataFrame, texts: DataFrame,
                  sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fits a model on labels (key and toxic) of texts (key and text), kept apart.

    So labels can be joined to documents without moving their texts. Up to
    ``sample`` distinct texts are used, chosen by a hash, a quarter of them toxic
    if there are so many. Without any, or with one kind only, the model has no
    words and scores all sentences near 0.
    """
    toxic = sample // 4
    chosen = draw_texts(labels.where("toxic in (0, 1)"), texts, "toxic",
                        lambda counts: {k: toxic if k == 1 else sample - toxic for k in counts})
    found = chosen.toPandas().sort_values(["toxic", "text"]) if chosen is not None else None
    if found is None or found["toxic"].nunique() < 2:
        return ToxicityModel(-9.0, {})
    return fit(found["text"].tolist(), found["toxic"].to_numpy())


def score_texts(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``SCORES`` for each whole text.

    ``sentences`` are the places, among sentences with words, of those that
    offend. A null text or one without words scores 0 and has none.
    """

    @F.pandas_udf(SCORES)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts],
                            columns=["score", "sentences", "sentence_scores"])

    return score(text)


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, by a model that learns from two thirds of the labels."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out(3, 1))
    keyed = with_keys(docs)
    model = train_on_keys(keyed.select("doc_id", "key").join(labels, "doc_id"),
                          keyed.select("key", "text"))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"),
                         score_texts(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.score",
                         (F.col("s.score") >= TOXIC).cast("int").alias("predicted"))
