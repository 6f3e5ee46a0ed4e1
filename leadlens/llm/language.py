"""Language ID with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier over
letter trigrams says which side a text is on; the language whose codeword costs
least, each bit weighted by how reliable it is for that language, wins. One wrong
bit is thus outvoted, and two codewords of nearly equal cost show an ambiguous
text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents, draw_texts

BUCKETS = 4096
# A model is fitted on this many labelled texts at most.
SAMPLE_DOCUMENTS = 2400
RIDGE = 0.02
# Texts are read in stretches of this many characters, so that long ones need no more memory.
STRETCH = 1 << 20
PREDICTION = "lang string, score double, ambiguous boolean"


def trigram_shares(text: str) -> np.ndarray:
    """Square roots of the shares of hashed letter trigrams, a vector of length 1.

    Case doesn't count, and anything between letters is one space.
    """
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), STRETCH):
        part = f" {text[start:start + STRETCH + 2]} ".lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        c = np.where((c >= 97) & (c <= 122) | (c >= 170) & (c != 215) & (c != 247), c, 32)
        c = c[np.r_[True, (c[1:] != 32) | (c[:-1] != 32)]].astype(np.uint64)
        if len(c) > 2:
            h = (c[:-2] * np.uint64(0x9E3779B1) + c[1:-1]) * np.uint64(0x85EBCA77) + c[2:]
            h = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
            counts += np.bincount(h.astype(np.int64), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages, far apart from each other.

    Up to six languages get every way to part them in two; more get the best of
    some random codes of 10 log2(n) bits.
    """
    if n <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1)][1:]
        return np.array(splits or [(1,) * n], float).T
    rng = np.random.default_rng(n)
    tries = [rng.choice([-1.0, 1.0], (n, int(10 * np.log2(n)))) for _ in range(50)]
    return max(tries, key=lambda c: -(c @ c.T - np.diag(np.full(n, 1e9))).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, shares: np.ndarray) -> pd.DataFrame:
        """Language, confidence and ambiguity for rows of ``trigram_shares``."""
        margins = shares @ self.weights
        loss = np.maximum(0, 1 - margins[:, None, :] * self.codes[None]) ** 2
        cost = (loss * self.reliability[None]).sum(2)
        best = cost.argmin(1)
        odds = np.exp(4 * (cost.min(1, keepdims=True) - cost))
        score = odds.max(1) / odds.sum(1)
        return pd.DataFrame({"lang": np.array(self.languages, object)[best], "score": score,
                             "ambiguous": score < 0.6})


def ridge(alike: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Ridge regression of all bits at once, solved by conjugate gradients.

    ``alike`` has the products of all texts; the result weighs the texts of each bit.
    """
    dual, rest = np.zeros_like(bits), bits.copy()
    way, size = rest.copy(), (rest**2).sum(0)
    for _ in range(500):
        if size.max() < 1e-10 * len(bits):
            break
        turned = alike @ way + RIDGE * way
        step = size / np.maximum((way * turned).sum(0), 1e-300)
        dual += step * way
        rest -= step * turned
        size, before = (rest**2).sum(0), size
        way = rest + size / np.maximum(before, 1e-300) * way
    return dual


def fit(shares: np.ndarray, langs: np.ndarray) -> LanguageModel | None:
    """Binary classifiers for all bits, and how far each can be trusted.

    A bit's weight for a language is the share of its documents that the bit
    gets right in a fifth of the sample, when it is fitted on the rest. One
    right and one wrong document are added to each count.
    """
    languages = sorted(set(langs))
    if not languages:
        return None
    codes = codewords(len(languages))
    which = np.searchsorted(languages, langs)
    bits, tested = codes[which], np.arange(len(langs)) % 5 == 0
    alike = (shares @ shares.T).astype(float)
    learned = ridge(alike[np.ix_(~tested, ~tested)], bits[~tested])
    right = alike[np.ix_(tested, ~tested)] @ learned * bits[tested] > 0
    reliability = np.stack([(right[which[tested] == i].sum(0) + 1) / (
        (which[tested] == i).sum() + 2) for i in range(len(languages))])
    reliability /= reliability.sum(1, keepdims=True)
    return LanguageModel(languages, codes, reliability, shares.T @ ridge(alike, bits))


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fits a model on rows with text and lang; others are passed over.

    Up to ``sample`` distinct texts with letters are used, the same number of each
    language as far as there are so many (one at least), chosen by a hash of the
    text. Each is sent to the driver as one vector, however long it is. None if
    nothing is labelled.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select(
        "text", "lang", F.xxhash64("text").alias("key"))
    chosen = draw_texts(rows, rows.select("key", "text"), "lang",
                        lambda counts: dict.fromkeys(counts, max(1, sample // len(counts))))
    if chosen is None:
        return None

    @F.pandas_udf("binary")
    def shares(text: pd.Series) -> pd.Series:
        return text.map(lambda t: trigram_shares(t).tobytes())

    found = chosen.select("lang", shares("text").alias("shares")).toPandas().sort_values(
        ["lang", "shares"])
    return fit(np.frombuffer(b"".join(found["shares"]), np.float32).reshape(-1, BUCKETS),
               found["lang"].to_numpy())


def has_letters(text: Column) -> Column:
    """False for a null text too."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang, score and ambiguous for each whole text.

    ``und`` with score 0 for a null text or one without letters, and for all
    texts if there is no model.
    """

    @F.pandas_udf(PREDICTION)
    def decode(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"lang": [], "score": [], "ambiguous": []})]
        for i in range(0, len(texts), 256):
            parts.append(model.decode(np.stack([trigram_shares(t or "")
                                                for t in texts.iloc[i:i + 256]])))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    return F.when(has_letters(text), decode(text)).otherwise(unknown)


def detect_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """record (the document's columns, of any name), lang, score and ambiguous."""
    found = docs.select(F.struct("*").alias("record")).withColumn(
        "found", predict(F.col("record.text"), model))
    return found.select("record", "found.*")


def held_out(share: int, remainder: int = 0) -> Column:
    """True for the part of the documents that a classifier never learns from.

    Documents without doc_id are in it.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == remainder, F.lit(True))


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by a model that learns from four fifths of the labels."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(5)))
    found = detect_languages(docs.select("doc_id", "text", held_out(5).alias("held_out")), model)
    return found.select("record.doc_id", "record.held_out", F.col("lang").alias("lang_pred"),
                        "score")
