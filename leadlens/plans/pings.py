"""Ping-log roll-ups per business day, and the window league tables built on them.

Ping times are already local wall time, so the business day is the date of
``date_created`` as stored. Whole repeated rows (same id) count once. No lead
or application identifier survives a roll-up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import REACHED_STATUSES, TEST_LENDERS
from leadlens.functions.time import as_date
from leadlens.operators.topk import top_k
from leadlens.sources.tables import Tables

AS_OF = "2026-12-01"
DAYS = 30


def clean_pings(pings: DataFrame) -> DataFrame:
    """Pings with repeats collapsed and a business day and hour; rows without a time dropped.

    Pings that have a business day were cleaned before and are returned as they are.
    """
    if "business_date" in pings.columns:
        return pings
    cols = ["id", "lead_id", "lead_application_id", "affiliate_id", "lender_id", "lender_tier_id",
            "status_id", "cost", "date_created"]
    rows = pings.select(*cols).where(F.col("date_created").isNotNull()).dropDuplicates(["id"])
    return rows.select(*cols, F.to_date("date_created").alias("business_date"),
                       F.hour("date_created").alias("hour"))


def recent_pings(pings: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Pings of the business days on or after ``as_of - days``.

    Repeats are whole copies, so the cut may come before they are collapsed; there it
    reaches the scan.
    """
    first = as_date(as_of) - dt.timedelta(days=days)
    return pings.where(F.col("date_created") >= F.lit(first).cast("timestamp_ntz"))


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def _distinct_lower(name: str) -> Column:
    return F.countDistinct(F.lower(F.col(name)))


def _cost(expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(18,2)")


def pings_by_tier(pings: DataFrame) -> DataFrame:
    """Per (day, lender, tier, status): pings, distinct applications, list cost."""
    rows = clean_pings(pings)
    return (rows.groupBy("business_date", _zero("lender_id"), _zero("lender_tier_id"),
                         _zero("status_id"))
                .agg(F.count("*").alias("pings"),
                     _distinct_lower("lead_application_id").alias("applications"),
                     _cost(F.col("cost")).alias("cost")))


def ping_day_totals(pings: DataFrame) -> DataFrame:
    """Per day: pings, distinct leads and distinct applications over the whole day."""
    rows = clean_pings(pings)
    return rows.groupBy("business_date").agg(
        F.count("*").alias("pings"), _distinct_lower("lead_id").alias("leads"),
        _distinct_lower("lead_application_id").alias("applications"))


def pings_by_affiliate(pings: DataFrame) -> DataFrame:
    """Per (day, affiliate, status): pings, distinct applications, list cost."""
    rows = clean_pings(pings)
    return (rows.groupBy("business_date", _zero("affiliate_id"), _zero("status_id"))
                .agg(F.count("*").alias("pings"),
                     _distinct_lower("lead_application_id").alias("applications"),
                     _cost(F.col("cost")).alias("cost")))


def pings_by_pair(pings: DataFrame) -> DataFrame:
    """Per (day, affiliate, lender, status): pings and list cost."""
    rows = clean_pings(pings)
    return (rows.groupBy("business_date", _zero("affiliate_id"), _zero("lender_id"),
                         _zero("status_id"))
                .agg(F.count("*").alias("pings"), _cost(F.col("cost")).alias("cost")))


def hourly_leads(pings: DataFrame) -> DataFrame:
    """Leads per (day, hour, affiliate) at their first ping of the day; how many sold that day."""
    rows = clean_pings(pings).where(F.col("lead_id").isNotNull())
    first = rows.groupBy("business_date", F.lower("lead_id").alias("lead")).agg(
        F.min(F.struct("date_created", "id", F.col("hour"),
                       F.coalesce("affiliate_id", F.lit(0)).alias("affiliate_id"))).alias("f"),
        F.max(F.col("status_id") == 1).alias("sold"))
    return (first.groupBy("business_date", F.col("f.hour").alias("hour"),
                          F.col("f.affiliate_id").alias("affiliate_id"))
                 .agg(F.count("*").alias("leads"),
                      F.count_if(F.coalesce(F.col("sold"), F.lit(False))).alias("sold_leads")))


def day_as_of(rows: DataFrame) -> DataFrame:
    """Per business day, the newest ping time truncated to the minute."""
    return rows.groupBy("business_date").agg(
        F.date_trunc("minute", F.max("date_created")).cast("timestamp_ntz").alias("as_of"))


def hourly_sales(pings: DataFrame) -> DataFrame:
    """Reached pings, sales and sold value per (day, hour, affiliate, lender, tier)."""
    rows = clean_pings(pings)
    sold = F.col("status_id") == 1
    agg = (rows.where(F.col("status_id").isin(*REACHED_STATUSES))
               .groupBy("business_date", "hour", _zero("affiliate_id"), _zero("lender_id"),
                        _zero("lender_tier_id"))
               .agg(F.count("*").alias("reached"), F.count_if(sold).alias("sold"),
                    _cost(F.when(sold, F.col("cost"))).alias("value")))
    return agg.join(day_as_of(rows), "business_date")


def hourly_filtered(pings: DataFrame) -> DataFrame:
    """Status-0 pings per (day, hour, affiliate, lender)."""
    rows = clean_pings(pings).where(F.col("status_id") == 0)
    return (rows.groupBy("business_date", "hour", _zero("affiliate_id"), _zero("lender_id"))
                .agg(F.count("*").alias("filtered")))


def in_window(df: DataFrame, as_of=AS_OF, days: int = DAYS, col: str = "business_date") -> DataFrame:
    """Rolling window: business days on or after ``as_of - days``."""
    return df.where(F.col(col) >= F.lit(as_date(as_of) - dt.timedelta(days=days)))


def not_test_lender(col: str = "lender_id") -> Column:
    return ~F.col(col).isin(*TEST_LENDERS)


def ping_reach(by_tier: DataFrame, day_totals: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Window headline: pings, reached, sold, value and reached pings per application."""
    s = F.col("status_id")
    num = in_window(by_tier, as_of, days).where(not_test_lender()).select(
        F.col("pings"), F.when(s.isin(*REACHED_STATUSES), F.col("pings")).alias("reached"),
        F.when(s == 1, F.col("pings")).alias("sold"),
        F.when(s == 1, F.col("cost")).alias("sold_value"),
        F.lit(None).cast("bigint").alias("leads"), F.lit(None).cast("bigint").alias("applications"))
    den = in_window(day_totals, as_of, days).select(
        *[F.lit(None).cast("bigint").alias(c) for c in ("pings", "reached", "sold")],
        F.lit(None).cast("decimal(18,2)").alias("sold_value"), "leads", "applications")
    both = num.unionByName(den).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("pings", "reached", "sold", "leads", "applications")],
        _cost(F.col("sold_value")).alias("sold_value"))
    return both.select("pings", "reached", "sold", "sold_value", "leads", "applications",
                       F.when(F.col("applications") > 0,
                              F.col("reached") / F.col("applications"))
                        .alias("reached_per_application"))


def status_mix(by_tier: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Pings, list cost and share per status over the window, largest first."""
    per = (in_window(by_tier, as_of, days).where(not_test_lender())
           .groupBy("status_id").agg(F.sum("pings").cast("bigint").alias("pings"),
                                     F.sum("cost").cast("decimal(18,2)").alias("cost")))
    every = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.desc("pings"), F.asc("status_id")))
    return per.select("status_id", rank.alias("rank"), "pings", "cost",
                      (F.col("pings") / F.sum("pings").over(every)).alias("share"))


def acceptance_league(by_tier: DataFrame, tiers: DataFrame, as_of=AS_OF, days: int = DAYS,
                      k: int = 40) -> DataFrame:
    """Top tiers by reached pings: sales, declines, value, acceptance, unnamed flag."""
    s = F.col("status_id")
    per = (in_window(by_tier, as_of, days).where(not_test_lender())
           .groupBy("lender_id", "lender_tier_id").agg(
               F.sum("pings").cast("bigint").alias("pings"),
               F.coalesce(F.sum(F.when(s.isin(*REACHED_STATUSES), F.col("pings"))), F.lit(0))
                .cast("bigint").alias("reached"),
               F.coalesce(F.sum(F.when(s == 1, F.col("pings"))), F.lit(0)).cast("bigint")
                .alias("sold"),
               F.coalesce(F.sum(F.when(s == 2, F.col("pings"))), F.lit(0)).cast("bigint")
                .alias("declined"),
               _cost(F.when(s == 1, F.col("cost"))).alias("sold_value"))
           .where(F.col("reached") > 0))
    top = top_k(per, k, [F.desc("reached"), F.asc("lender_id"), F.asc("lender_tier_id")])
    names = tiers.select(F.col("id").alias("lender_tier_id"), F.col("name").alias("tier_name"),
                         F.trim("lender_name").alias("lender_name"),
                         ((F.coalesce(F.col("name"), F.lit("")) == "")
                          & (F.coalesce(F.col("display_name"), F.lit("")) == ""))
                         .alias("_blank"), F.lit(True).alias("_found"))
    return (top.join(names, "lender_tier_id", "left")
               .select("rank", "lender_id", "lender_tier_id", "tier_name", "lender_name", "pings",
                       "reached", "sold", "declined", "sold_value",
                       (F.col("sold") / F.col("reached")).alias("acceptance"),
                       (F.col("_found").isNull() | F.coalesce(F.col("_blank"), F.lit(False)))
                        .alias("unnamed")))


# ---------------------------------------------------------------- jobs over a table folder

def pings_by_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return pings_by_tier(Tables(spark, root).pings)


def ping_day_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return ping_day_totals(Tables(spark, root).pings)


def pings_by_affiliate_job(spark: SparkSession, root: str) -> DataFrame:
    return pings_by_affiliate(Tables(spark, root).pings)


def pings_by_pair_job(spark: SparkSession, root: str) -> DataFrame:
    return pings_by_pair(Tables(spark, root).pings)


def hourly_leads_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_leads(Tables(spark, root).pings)


def hourly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sales(Tables(spark, root).pings)


def hourly_filtered_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_filtered(Tables(spark, root).pings)


def ping_reach_job(spark: SparkSession, root: str) -> DataFrame:
    p = recent_pings(Tables(spark, root).pings)
    return ping_reach(pings_by_tier(p), ping_day_totals(p))


def status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return status_mix(pings_by_tier(recent_pings(Tables(spark, root).pings)))


def acceptance_league_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acceptance_league(pings_by_tier(recent_pings(t.pings)), t.lender_tiers)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN_PINGS = """
clean AS (
  SELECT DISTINCT ON (id) *, CAST(date_created AS DATE) AS business_date,
         hour(date_created) AS hour
  FROM pings WHERE date_created IS NOT NULL
)"""

PINGS_BY_TIER_SQL = f"""
WITH {_CLEAN_PINGS}
SELECT business_date, coalesce(lender_id, 0) AS lender_id,
       coalesce(lender_tier_id, 0) AS lender_tier_id, coalesce(status_id, 0) AS status_id,
       count(*) AS pings, count(DISTINCT lower(lead_application_id)) AS applications,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost
FROM clean GROUP BY 1, 2, 3, 4
"""

PING_DAY_TOTALS_SQL = f"""
WITH {_CLEAN_PINGS}
SELECT business_date, count(*) AS pings, count(DISTINCT lower(lead_id)) AS leads,
       count(DISTINCT lower(lead_application_id)) AS applications
FROM clean GROUP BY 1
"""

PINGS_BY_AFFILIATE_SQL = f"""
WITH {_CLEAN_PINGS}
SELECT business_date, coalesce(affiliate_id, 0) AS affiliate_id,
       coalesce(status_id, 0) AS status_id, count(*) AS pings,
       count(DISTINCT lower(lead_application_id)) AS applications,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost
FROM clean GROUP BY 1, 2, 3
"""

PINGS_BY_PAIR_SQL = f"""
WITH {_CLEAN_PINGS}
SELECT business_date, coalesce(affiliate_id, 0) AS affiliate_id,
       coalesce(lender_id, 0) AS lender_id, coalesce(status_id, 0) AS status_id,
       count(*) AS pings, CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost
FROM clean GROUP BY 1, 2, 3, 4
"""

HOURLY_LEADS_SQL = f"""
WITH {_CLEAN_PINGS},
firsts AS (
  SELECT business_date, lower(lead_id) AS lead,
         arg_min(hour, (date_created, id)) AS hour,
         arg_min(coalesce(affiliate_id, 0), (date_created, id)) AS affiliate_id,
         bool_or(status_id = 1) AS sold
  FROM clean WHERE lead_id IS NOT NULL GROUP BY 1, 2
)
SELECT business_date, hour, affiliate_id, count(*) AS leads,
       count(*) FILTER (WHERE sold) AS sold_leads
FROM firsts GROUP BY 1, 2, 3
"""

HOURLY_SALES_SQL = f"""
WITH {_CLEAN_PINGS},
day_asof AS (SELECT business_date, date_trunc('minute', max(date_created)) AS as_of
         FROM clean GROUP BY 1)
SELECT c.business_date, hour, coalesce(affiliate_id, 0) AS affiliate_id,
       coalesce(lender_id, 0) AS lender_id, coalesce(lender_tier_id, 0) AS lender_tier_id,
       count(*) AS reached, count(*) FILTER (WHERE status_id = 1) AS sold,
       CAST(coalesce(sum(cost) FILTER (WHERE status_id = 1), 0) AS DECIMAL(18,2)) AS value,
       any_value(a.as_of) AS as_of
FROM clean c JOIN day_asof a USING (business_date)
WHERE status_id IN (1, 2, 3)
GROUP BY 1, 2, 3, 4, 5
"""

HOURLY_FILTERED_SQL = f"""
WITH {_CLEAN_PINGS}
SELECT business_date, hour, coalesce(affiliate_id, 0) AS affiliate_id,
       coalesce(lender_id, 0) AS lender_id, count(*) AS filtered
FROM clean WHERE status_id = 0 GROUP BY 1, 2, 3, 4
"""

STATUS_MIX_SQL = f"""
WITH t AS ({PINGS_BY_TIER_SQL}),
s AS (SELECT status_id, sum(pings) AS pings, CAST(sum(cost) AS DECIMAL(18,2)) AS cost
      FROM t WHERE business_date >= DATE '2026-11-01' AND lender_id NOT IN (22, 24)
      GROUP BY 1)
SELECT status_id, CAST(row_number() OVER (ORDER BY pings DESC, status_id) AS INTEGER) AS rank,
       CAST(pings AS BIGINT) AS pings, cost, pings / sum(pings) OVER () AS share
FROM s
"""


def live_hours(pings: DataFrame) -> DataFrame:
    """Per (day, hour, affiliate) with any ping: first-ping leads, sold leads, reached, sold,
    sold value and filtered pings, in one table."""
    rows = clean_pings(pings).withColumn("affiliate_id", F.coalesce("affiliate_id", F.lit(0)))
    s = F.col("status_id")
    base = rows.groupBy("business_date", "hour", "affiliate_id").agg(
        F.count_if(s.isin(*REACHED_STATUSES)).alias("reached"), F.count_if(s == 1).alias("sold"),
        F.coalesce(F.sum(F.when(s == 1, F.col("cost"))), F.lit(0)).cast("decimal(18,4)")
         .alias("value"),
        F.count_if(s == 0).alias("filtered"))
    leads = hourly_leads(pings)
    out = base.join(leads, ["business_date", "hour", "affiliate_id"], "left")
    return out.select("business_date", "hour", "affiliate_id",
                      F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
                      F.coalesce("sold_leads", F.lit(0)).cast("bigint").alias("sold_leads"),
                      "reached", "sold", "value", "filtered")


def live_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return live_hours(Tables(spark, root).pings)
