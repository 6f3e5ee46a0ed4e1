"""Analyses of the reports of record: leagues, lender roll-ups, funnels and day grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import TEST_AFFILIATES, TEST_LENDERS
from leadlens.functions.time import as_date
from leadlens.operators.topk import top_k
from leadlens.plans.pings import in_window
from leadlens.plans.warehouse import clean_text
from leadlens.sources.reports import affiliate_report, affiliate_rows, tier_report, tier_rows
from leadlens.sources.tables import Tables

AS_OF = "2026-12-01"
DAYS = 30
TODAY = "2026-11-30"

# Affiliate report funnel columns, in funnel order.
FUNNEL_STEPS = ("received", "accepted_tc", "bs_extracted", "submitted", "sold", "decline",
                "redirect", "duplicate", "funded")

# Wide affiliate report columns -> stage ids of the event funnel.
REPORT_STAGES = (("received", 1), ("accepted_tc", 3), ("bs_extracted", 7), ("submitted", 8),
                 ("sold", 10), ("decline", 13))


def not_test_affiliate(col: str = "affiliate_id") -> Column:
    """NULL ids are kept; known test ids are dropped."""
    return F.col(col).isNull() | ~F.col(col).isin(*TEST_AFFILIATES)


def resolved_lender(tier_rows_df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tier rows with their lender; a tier absent from the lookup is its own lender ``-tier``."""
    lookup = tiers.select(F.col("id").alias("lender_tier_id"),
                          F.col("lender_id").alias("_lender"),
                          clean_text("lender_name").alias("_lender_name"),
                          F.col("name").alias("_lookup_name"))
    joined = tier_rows_df.join(lookup, "lender_tier_id", "left")
    return joined.withColumn("lender_id", F.coalesce(F.col("_lender"), -F.col("lender_tier_id")))


def tier_league(rows: DataFrame, as_of=AS_OF, days: int = DAYS, k: int = 40) -> DataFrame:
    """Top tiers by reported profit over the window, with sends, acceptances and conversion."""
    per = (in_window(rows, as_of, days).groupBy("lender_tier_id", "name").agg(
        F.sum("sent").alias("sent"), F.sum("accepted").alias("accepted"),
        F.sum("revenue").alias("revenue"), F.sum("commission").alias("commission"),
        F.sum("profit").alias("profit")).where(F.col("sent") > 0))
    top = top_k(per, k, [F.desc("profit"), F.asc("lender_tier_id"), F.asc_nulls_first("name")])
    return top.select("rank", "lender_tier_id", "name", "sent", "accepted", "revenue",
                      "commission", "profit", (F.col("accepted") / F.col("sent")).alias("conversion"))


def affiliate_league(rows: DataFrame, as_of=AS_OF, days: int = DAYS, source: str = "external",
                     k: int = 60) -> DataFrame:
    """Top affiliate names by reported profit over the window; test affiliates out."""
    sums = ("received", "accepted_tc", "bs_extracted", "submitted", "sold", "decline", "revenue",
            "commission", "bs_cost", "profit")
    per = (in_window(rows, as_of, days)
           .where((F.col("source") == source) & not_test_affiliate())
           .groupBy("name").agg(*[F.sum(c).alias(c) for c in sums])
           .where(F.col("received") > 0))
    top = top_k(per, k, [F.desc("profit"), F.asc_nulls_first("name")])
    return top.select("rank", "name", *sums)


def totals_series(rows: DataFrame, n: int = 90) -> DataFrame:
    """The latest ``n`` business days of the tier report's own totals block."""
    totals = rows.where(F.col("row_kind") == "totals")
    latest = totals.orderBy(F.desc("business_date")).limit(n)
    return latest.select("business_date", "sent", "accepted", "conversion_rate", "revenue",
                         "commission", "profit", "processed", "ignored", "redirect")


def lender_rollup(rows: DataFrame, tiers: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Tier figures summed per (lender, day); unmapped tiers stand as lender ``-tier``."""
    r = resolved_lender(in_window(rows, as_of, days), tiers).where(
        ~F.col("lender_id").isin(*TEST_LENDERS))
    name = F.coalesce(F.col("_lender_name"), F.col("name"))
    return r.groupBy("lender_id", "business_date").agg(
        F.max(name).alias("lender_name"),
        *[F.sum(c).alias(c) for c in ("processed", "sent", "accepted", "redirect", "revenue",
                                      "commission", "profit")])


def lender_tier_totals(rows: DataFrame, tiers: DataFrame, as_of=AS_OF,
                       days: int = DAYS) -> DataFrame:
    """Each lender's tiers over the window with list price; tiers without offers left out."""
    r = resolved_lender(in_window(rows, as_of, days), tiers).where(
        ~F.col("lender_id").isin(*TEST_LENDERS))
    sums = ("processed", "sent", "accepted", "redirect", "revenue", "commission", "profit")
    per = (r.groupBy("lender_id", "lender_tier_id")
            .agg(F.max("name").alias("tier_name"), *[F.sum(c).alias(c) for c in sums])
            .where(F.col("processed") > 0))
    prices = tiers.groupBy(F.col("id").alias("lender_tier_id")).agg(F.max("price").alias("price"))
    return per.join(prices, "lender_tier_id", "left").select(
        "lender_id", "lender_tier_id", "tier_name", "price", *sums)


def report_to_stages(rows: DataFrame, as_of=AS_OF, days: int = DAYS,
                     source: str = "external") -> DataFrame:
    """Affiliate report funnel columns as stage rows (stages 1, 3, 7, 8, 10, 13)."""
    kept = (in_window(rows, as_of, days)
            .where((F.col("source") == source) & F.col("affiliate_id").isNotNull()
                   & ~F.col("affiliate_id").isin(*TEST_AFFILIATES) & (F.col("received") > 0)))
    pairs = F.explode(F.array(*[F.struct(F.lit(sid).alias("stage_id"), F.col(c).alias("n"))
                                for c, sid in REPORT_STAGES]))
    long = kept.select("business_date", "affiliate_id", pairs.alias("p"))
    return (long.where(F.col("p.n") != 0)
                .select("business_date", "affiliate_id", F.col("p.stage_id").alias("stage_id"),
                        F.col("p.n").alias("applications"), F.col("p.n").alias("events")))


def report_funnel(report: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per population, the totals block's nine funnel sums and % of received; never summed."""
    totals = in_window(report.where(F.col("row_kind") == "totals"), as_of, days)
    per = totals.groupBy("source").agg(*[F.sum(c).alias(c) for c in FUNNEL_STEPS])
    steps = F.explode(F.array(*[F.struct(F.lit(c).alias("step"), F.col(c).alias("total"))
                                for c in FUNNEL_STEPS]))
    long = per.select("source", "received", steps.alias("s"))
    return long.select("source", F.col("s.step").alias("step"),
                       F.col("s.total").cast("bigint").alias("total"),
                       F.when(F.col("received") != 0, 100 * F.col("s.total") / F.col("received"))
                        .alias("pct_of_received"))


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(as_date(start)), F.lit(as_date(end)), F.expr("interval 1 day"))).alias("business_date"))


def source_days(report: DataFrame, today=TODAY, days: int = 28) -> DataFrame:
    """Received, sold and revenue per calendar day and population; gaps stay NULL."""
    spark = report.sparkSession
    end = as_date(today) - dt.timedelta(days=1)
    start = as_date(today) - dt.timedelta(days=days)
    grid = calendar(spark, start, end).select(
        "business_date", F.explode(F.array(F.lit("external"), F.lit("internal"))).alias("source"))
    totals = report.where(F.col("row_kind") == "totals").select(
        "business_date", "source", "received", "sold", "revenue")
    return (F.broadcast(grid).join(totals, ["business_date", "source"], "left")
             .select("business_date", "source", "received", "sold", "revenue"))


# ---------------------------------------------------------------- jobs over a table folder

def tier_league_job(spark: SparkSession, root: str) -> DataFrame:
    return tier_league(tier_rows(Tables(spark, root).report_fetches))


def affiliate_league_job(spark: SparkSession, root: str) -> DataFrame:
    return affiliate_league(affiliate_rows(Tables(spark, root).report_fetches))


def totals_series_job(spark: SparkSession, root: str) -> DataFrame:
    return totals_series(tier_report(Tables(spark, root).report_fetches))


def lender_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lender_rollup(tier_rows(t.report_fetches), t.lender_tiers)


def lender_tier_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lender_tier_totals(tier_rows(t.report_fetches), t.lender_tiers)


def report_to_stages_job(spark: SparkSession, root: str) -> DataFrame:
    return report_to_stages(affiliate_rows(Tables(spark, root).report_fetches))


def report_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return report_funnel(affiliate_report(Tables(spark, root).report_fetches))


def source_days_job(spark: SparkSession, root: str) -> DataFrame:
    return source_days(affiliate_report(Tables(spark, root).report_fetches))
