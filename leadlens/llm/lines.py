"""Line dedup: which lines of each document repeat across documents.

Hashes of the lines are partitioned by range and sorted by document and
position, so that each document's first occurrence of a line streams by once.
What is returned are keep bitmaps, not text: 64 lines to a word, and only words
in which some line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import (SPACES, ascii_lower, bind, documents, identify, stored,
                                 with_row_names)

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def split_lines(text: Column) -> Column:
    """Lines between newlines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def first_occurrences(lines: DataFrame) -> DataFrame:
    """The rows (line_a, line_b, doc_id, position) where a document has a line for the first time.

    The window reads the sorted ranges as they are, without another shuffle or sort.
    """
    ranged = lines.select("line_a", "line_b", "doc_id", "position").repartitionByRange(
        "line_a", "line_b", "doc_id").sortWithinPartitions(
        "line_a", "line_b", "doc_id", "position")
    same = Window.partitionBy("line_a", "line_b", "doc_id").orderBy("position")
    return ranged.withColumn("nth", F.row_number().over(same)).where("nth = 1").drop("nth")


def keep_bitmaps(rows: DataFrame, min_length: int = MIN_LENGTH,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(row_a, row_b, keep_words, n_dropped) for the rows of ``identify`` that lose lines.

    Lines are compared without the whitespace at both ends and with A-Z
    lower-cased. A line of ``min_length`` characters or more that is in
    ``min_documents`` documents or more stays only in the one with the largest
    doc_id, where every repeat of it stays. Rows with the same doc_id are one
    document; all rows without one are one document too, the smallest.

    ``keep_words`` is an array of (word, bits) by word: bit b of word w is 1 if
    line 64 w + b stays. Words that aren't listed keep all their lines.

    Counts per line are summed before they are shuffled, so a line in a third of
    all documents costs each task one row. They are stored before the lines are
    joined to them, which lets Spark split the join of such a line.
    """
    key = ascii_lower(F.trim("line", F.lit(SPACES)))
    lines = (
        rows.select("doc_id", "row_a", "row_b", F.posexplode(split_lines(F.col("text")))
                    .alias("position", "line"))
        .where(F.length("line") >= min_length)
        .select("doc_id", "row_a", "row_b", "position", key.alias("key"))
        .where(F.length("key") >= min_length)
        .select(F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit(1), "key").alias("line_b"),
                "doc_id", "row_a", "row_b", "position"))
    common = stored(
        first_occurrences(lines).groupBy("line_a", "line_b")
        .agg(F.count(F.lit(1)).alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_documents)
        .select("line_a", "line_b", "keeper"), "common_lines")
    dropped = (lines.join(common, ["line_a", "line_b"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper"))))
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        dropped.repartition("row_a", "row_b")
        .groupBy("row_a", "row_b", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("gone"))
        .groupBy("row_a", "row_b")
        .agg(F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits"))))
             .alias("keep_words"),
             F.sum(F.bit_count("gone")).cast("long").alias("n_dropped")))


def kept_text(text: Column, keep_words: Column) -> Column:
    """The lines that the bitmap keeps, joined by newlines.

    The text is cut at the dropped lines and the stretches between them are
    joined, which takes time in proportion to its length.
    """
    gone = F.flatten(F.transform(keep_words, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)),
                 lambda b: F.getbit(w["bits"], b) == 0),
        lambda b: w["word"] * 64 + b)))

    def stretches(parts: Column) -> Column:
        lines, gone_at = parts["lines"], parts["gone"]

        def stretch(i: Column) -> Column:
            start = F.coalesce(F.get(gone_at, i - 1), F.lit(-1)) + 1
            end = F.coalesce(F.get(gone_at, i), F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(gone_at)), stretch)), "\n")

    return bind(F.struct(split_lines(text).alias("lines"), gone.alias("gone")), stretches)


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``record`` (the document's columns), kept text and n_dropped for every document.

    Documents that lose nothing keep their text as it is, null included. An
    empty table gives no rows, and extra columns may have any name.
    """
    bitmaps = keep_bitmaps(identify(docs), min_length, min_documents)
    return with_row_names(docs).join(bitmaps, ["row_a", "row_b"], "left").select(
        "record",
        F.when(F.col("n_dropped") > 0, kept_text(F.col("record.text"), F.col("keep_words")))
        .otherwise(F.col("record.text")).alias("kept"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and go, and a hash of the rest."""
    docs = documents(spark, root).select("doc_id", "text")
    text = F.coalesce("record.text", F.lit(""))
    return drop_repeated_lines(docs).select(
        "record.doc_id",
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
        .alias("n_lines"),
        "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
