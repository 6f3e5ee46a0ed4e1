"""The running market of every day, from two streams that never wait for each other.

Pings give hourly sales and filtered offers; report fetches give each population's money
and tell when a day is finished. Each stream has its own checkpoint and its own tables, and
each batch recomputes the days it touches, so order, batches and repeats change nothing.
All of it lives in the streams' own store, apart from the tables of finished days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.constants import AFFILIATE_REPORT_SOURCES, TEST_AFFILIATES
from leadlens.plans.pings import hourly_filtered, hourly_sales
from leadlens.sources.reports import affiliate_rows, record_bodies, report_of_record
from leadlens.sources.store import exists, read_keys, replace_keys
from leadlens.sources.tables import read_table
from leadlens.streaming.common import append_new, read_stream, run_stream, stored_rows, table_glob

MONEY = ("received", "sold", "revenue", "bs_cost", "adword_spent", "profit")
DAY_DONE_KIND = "lender_results"  # the report that closes a day's sales
MARKET_SCHEMA = ("business_date date, section string, source string, hour int, affiliate_id int, "
                 "lender_id int, lender_tier_id int, reached bigint, sold bigint, value decimal(18,2), "
                 "filtered bigint, received bigint, revenue double, bs_cost double, "
                 "adword_spent double, profit double, final boolean")


def pings_batch(batch: DataFrame, epoch_id: int, store: str) -> None:
    """Stores new pings and recomputes the hours of the days they fall on."""
    spark = batch.sparkSession
    new = append_new(batch.dropDuplicates(["id"]), f"{store}/pings", "id", epoch_id)
    days = [r.d for r in new.where("date_created is not null")  # bounded by the calendar
            .select(F.to_date("date_created").alias("d")).distinct().collect()]
    if not days:
        return
    first, after = min(days), max(days) + dt.timedelta(days=1)
    pings = stored_rows(spark, f"{store}/pings").where(
        (F.col("date_created") >= F.lit(first).cast("timestamp_ntz"))
        & (F.col("date_created") < F.lit(after).cast("timestamp_ntz"))
        & F.to_date("date_created").isin(days))
    touched = spark.createDataFrame([(d,) for d in days], "business_date date")
    replace_keys(hourly_sales(pings).drop("as_of"), f"{store}/sale", ["business_date"], touched)
    replace_keys(hourly_filtered(pings), f"{store}/filtered", ["business_date"], touched)


def population_money(fetches: DataFrame) -> DataFrame:
    """Per (day, population) with a report of record: its money, and whether it is complete.

    Test affiliates are left out; a report without rows gives zeros.
    """
    source = F.create_map(*[F.lit(x) for pair in AFFILIATE_REPORT_SOURCES.items() for x in pair])
    records = record_bodies(fetches, list(AFFILIATE_REPORT_SOURCES)).select(
        "business_date", source[F.col("kind")].alias("source"), F.col("complete").alias("final"))
    test = F.coalesce(F.col("affiliate_id").isin(*TEST_AFFILIATES), F.lit(False))
    sums = affiliate_rows(fetches).where(~test).groupBy("business_date", "source").agg(
        *[F.sum(c).alias(c) for c in MONEY])
    return records.join(sums, ["business_date", "source"], "left").select(
        "business_date", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in MONEY], "final")


def reports_batch(batch: DataFrame, epoch_id: int, store: str) -> None:
    """Stores new fetches and decides their days' reports of record anew."""
    spark = batch.sparkSession
    kinds = [*AFFILIATE_REPORT_SOURCES, DAY_DONE_KIND]
    wanted = batch.where(F.col("kind").isin(*kinds) & (F.col("status") == "ok"))
    new = append_new(wanted.dropDuplicates(["fetch_id"]), f"{store}/fetches", "fetch_id", epoch_id)
    touched = new.select("business_date").distinct()
    fetches = stored_rows(spark, f"{store}/fetches").join(touched, "business_date", "left_semi")
    replace_keys(population_money(fetches), f"{store}/money", ["business_date"], touched)
    done = report_of_record(fetches.where(F.col("kind") == DAY_DONE_KIND))
    replace_keys(done.select("business_date", F.col("complete").alias("final")), f"{store}/done",
                 ["business_date"], touched)


def stream_market_pings(spark: SparkSession, source: str, schema, store: str,
                        available_now: bool = True, max_files: int | None = None):
    return run_stream(read_stream(spark, source, schema, max_files),
                      lambda batch, epoch_id: pings_batch(batch, epoch_id, store),
                      f"{store}/_checkpoint_pings", available_now)


def stream_market_reports(spark: SparkSession, source: str, schema, store: str,
                          available_now: bool = True, max_files: int | None = None):
    # Both streams number their own epochs; they share no table.
    return run_stream(read_stream(spark, source, schema, max_files),
                      lambda batch, epoch_id: reports_batch(batch, epoch_id, store),
                      f"{store}/_checkpoint_reports", available_now)


def market_days(spark: SparkSession, store: str) -> DataFrame:
    """The market as both streams have it now: sections ``sale``, ``filtered`` and ``money``.

    A section whose stream has brought nothing yet is absent.
    """
    market = spark.createDataFrame([], MARKET_SCHEMA)
    done = spark.createDataFrame([], "business_date date, final boolean")
    if exists(spark, f"{store}/done"):
        done = read_keys(spark, f"{store}/done", ["business_date"])
    for section in ("sale", "filtered", "money"):
        if not exists(spark, f"{store}/{section}"):
            continue
        rows = read_keys(spark, f"{store}/{section}", ["business_date"])
        if section != "money":
            rows = rows.join(done, "business_date", "left").withColumn(
                "final", F.coalesce("final", F.lit(False)))
        market = market.unionByName(rows.withColumn("section", F.lit(section)), allowMissingColumns=True)
    return market


def market_days_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Runs both streams over what has landed; with a standing ``store``, over what is new."""
    from leadlens.session import run_folder
    store = store or run_folder(spark, "market_days")
    for name, stream in (("pings", stream_market_pings), ("report_fetches", stream_market_reports)):
        stream(spark, table_glob(root, name), read_table(spark, root, name).schema, store)
    return market_days(spark, store)
