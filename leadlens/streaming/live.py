"""The live day: per-hour lead, sale and filter counts kept current from the ping stream.

Each micro-batch stores its new pings (repeats of stored ids dropped) and then
recomputes every business day those pings touch, whole, because a late ping
can move a lead's first ping to an earlier hour. Days before ``today`` are
final; today is provisional, and a final day is never replaced by a live one.
A day that was provisional when last stored is made final by the first batch
of a later day.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.constants import ZONE
from leadlens.functions.time import as_date
from leadlens.plans.pings import live_hours
from leadlens.sources.store import exists, read_keys, replace_keys
from leadlens.sources.tables import read_table
from leadlens.streaming.common import append_new, read_stream, run_stream, stored_rows, table_glob

TODAY = "2026-11-30"
HOURS_SCHEMA = ("business_date date, hour int, affiliate_id int, leads bigint, sold_leads bigint, "
                "reached bigint, sold bigint, value decimal(18,4), filtered bigint")


def refresh_batch(batch: DataFrame, epoch_id: int, store: str, today=None) -> None:
    """Stores a batch's new pings and recomputes the days they touch.

    Without ``today``, it is the business zone's date at the time of the batch.
    """
    spark = batch.sparkSession
    new = append_new(batch.dropDuplicates(["id"]), f"{store}/pings", "id", epoch_id)
    # Day lists (the days a batch touches, the days already final) are calendar-bounded.
    days = sorted(r.d for r in new.where(F.col("date_created").isNotNull())
                  .select(F.to_date("date_created").alias("d")).distinct().collect())
    if not days:
        return
    t = as_date(today or dt.datetime.now(ZoneInfo(ZONE)))
    if exists(spark, f"{store}/hour_meta"):
        final = {r.business_date: r.complete for r in read_keys(
            spark, f"{store}/hour_meta", ["business_date"]).collect()}
        # Live never replaces final: a day already final is only rewritten as final.
        days = sorted({d for d in days if not (final.get(d) and d >= t)}
                      | {d for d, complete in final.items() if not complete and d < t})
        if not days:
            return
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    pings = stored_rows(spark, f"{store}/pings").where(
        (F.col("date_created") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("date_created") < F.lit(hi).cast("timestamp_ntz")))
    hours = live_hours(pings.drop("epoch")).where(F.col("business_date").isin(days))
    touched = spark.createDataFrame([(d,) for d in days], "business_date date")
    replace_keys(hours, f"{store}/hours", ["business_date"], touched)
    meta = (pings.groupBy(F.to_date("date_created").alias("business_date"))
                 .agg(F.date_trunc("minute", F.max("date_created")).cast("timestamp_ntz").alias("as_of"))
                 .where(F.col("business_date").isin(days))
                 .withColumn("complete", F.col("business_date") < F.lit(t)))
    replace_keys(meta, f"{store}/hour_meta", ["business_date"], touched)


def stream_live_hours(spark: SparkSession, source: str, schema, store: str, today=None,
                      available_now: bool = True, max_files: int | None = None):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        refresh_batch(batch, epoch_id, store, today)

    stream = read_stream(spark, source, schema, max_files)
    return run_stream(stream, handle, f"{store}/_checkpoint", available_now)


def stored_hours(spark: SparkSession, store: str) -> DataFrame:
    if not exists(spark, f"{store}/hours"):
        return spark.createDataFrame([], HOURS_SCHEMA)
    return read_keys(spark, f"{store}/hours", ["business_date"]).select(
        "business_date", "hour", "affiliate_id", "leads", "sold_leads", "reached", "sold", "value",
        "filtered")


def live_day_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the live refresh over the landed ping log; the stored per-hour table."""
    from leadlens.session import run_folder
    store = run_folder(spark, "live_day_refresh")
    schema = read_table(spark, root, "pings").schema
    stream_live_hours(spark, table_glob(root, "pings"), schema, store, TODAY)
    return stored_hours(spark, store)
