"""From raw documents to a training mix, in five stages.

Each stage takes all that the one before has kept and returns documents again.
``run`` stores every stage's result in the shared checkpoint folder, so a lost
executor or a later failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents, stored
from leadlens.llm.contamination import find_contamination
from leadlens.llm.language import detect_languages, has_letters, train
from leadlens.llm.lines import drop_repeated_lines
from leadlens.llm.mixing import mix_documents
from leadlens.llm.near import drop_near_duplicates
from leadlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any language: null texts and texts without letters.

    If nothing is labelled there is no model to tell languages apart, and every
    text with letters stays.
    """
    model = train(docs)
    if model is None:
        return docs.where(has_letters(F.col("text")))
    found = detect_languages(docs, model)
    return found.where("lang <> 'und'").select("record.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one, and counts characters anew."""
    found = drop_repeated_lines(docs)
    cut = F.col("record").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType))
    return found.select(F.when(F.col("n_dropped") > 0, cut).otherwise(F.col("record"))
                        .alias("record")).select("record.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select("record.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents until each source has its share of the words."""
    return mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", remove_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_texts", drop_benchmark_texts),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the whole documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
