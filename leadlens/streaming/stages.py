"""Stage events as a stream: the de-duplicated stage fact and daily stage counts, kept current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.time import local_time
from leadlens.plans.warehouse import dedupe_stages, label_stages, stage_seed
from leadlens.sources.store import exists, read_keys, replace_keys
from leadlens.sources.tables import read_table
from leadlens.streaming.common import append_new, read_stream, run_stream, stored_rows, table_glob

COUNTS_SCHEMA = "day date, affiliate_id int, stage_id int, applications bigint, events bigint"


def first_seen_batch(batch: DataFrame, epoch_id: int, store: str) -> DataFrame:
    """Store the batch's stage events whose id was never stored; the earliest load per id wins."""
    return append_new(dedupe_stages(batch), f"{store}/first_seen", "id", epoch_id)


def stage_fact_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The labelled stage fact over every first-seen event stored so far."""
    rows = stored_rows(spark, f"{store}/first_seen")
    if rows is None:
        rows = spark.createDataFrame([], "id bigint, lead_application_id string, affiliate_id int, "
                                         "stage_id int, date_created timestamp_ntz, "
                                         "loaded_utc timestamp_ntz, epoch bigint")
    return label_stages(rows.drop("epoch"), stage_seed(spark))


def stream_stage_dedupe(spark: SparkSession, source: str, schema, store: str,
                        available_now: bool = True, max_files: int | None = None):
    """Keep the first-seen stage events of a landing path; returns the streaming query."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        first_seen_batch(batch, epoch_id, store)

    stream = read_stream(spark, source, schema, max_files)
    return run_stream(stream, handle, f"{store}/_checkpoint", available_now)


def day_counts(facts: DataFrame) -> DataFrame:
    """Per (local day, affiliate, stage): distinct applications and events of stored facts."""
    return (facts.where(F.col("date_created").isNotNull())
                 .groupBy(F.to_date(local_time("date_created")).alias("day"), "affiliate_id",
                          "stage_id")
                 .agg(F.countDistinct(F.lower("lead_application_id")).alias("applications"),
                      F.count("*").alias("events")))


def _touched_days(new_rows: DataFrame) -> list[dt.date]:
    """Local days of the events just stored (a short list per micro-batch)."""
    days = (new_rows.where(F.col("date_created").isNotNull())
                    .select(F.to_date(local_time("date_created")).alias("day")).distinct())
    return sorted(r.day for r in days.collect())


def stream_stage_counts(spark: SparkSession, source: str, schema, store: str,
                        available_now: bool = True, max_files: int | None = None):
    """Keep daily stage counts current: each batch recomputes exactly the days it touched."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        new_rows = first_seen_batch(batch, epoch_id, store)
        days = _touched_days(new_rows)
        if not days:
            return
        lo = dt.datetime.combine(min(days), dt.time()) - dt.timedelta(days=1)
        hi = dt.datetime.combine(max(days), dt.time()) + dt.timedelta(days=2)
        facts = stored_rows(spark, f"{store}/first_seen").where(
            (F.col("date_created") >= F.lit(lo).cast("timestamp_ntz"))
            & (F.col("date_created") < F.lit(hi).cast("timestamp_ntz")))
        counts = day_counts(facts).where(F.col("day").isin(days))
        replace_keys(counts, f"{store}/counts", ["day"],
                     spark.createDataFrame([(d,) for d in days], "day date"))

    stream = read_stream(spark, source, schema, max_files)
    return run_stream(stream, handle, f"{store}/_checkpoint", available_now)


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    if not exists(spark, f"{store}/counts"):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return read_keys(spark, f"{store}/counts", ["day"]).select(
        "day", "affiliate_id", "stage_id", "applications", "events")


def stream_stage_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the dedupe stream over the landed stage events; the resulting stage fact."""
    from leadlens.session import run_folder
    store = run_folder(spark, "stream_stage_dedupe")
    schema = read_table(spark, root, "application_stages").schema
    stream_stage_dedupe(spark, table_glob(root, "application_stages"), schema, store)
    return stage_fact_from_store(spark, store)


def stream_stage_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the counts stream over the landed stage events; the stored daily counts."""
    from leadlens.session import run_folder
    store = run_folder(spark, "stream_stage_counts")
    schema = read_table(spark, root, "application_stages").schema
    stream_stage_counts(spark, table_glob(root, "application_stages"), schema, store)
    return stored_counts(spark, store)
