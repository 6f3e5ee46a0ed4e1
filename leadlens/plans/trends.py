"""Rolling trends and drop calls over daily report and ping roll-ups.

A series' axis is the set of business days present in its input; an entity
missing a day counts zero there. "Recent" is the last 7 axis days and "before"
the earlier ones, so only each day's position on the axis is needed: the axis
is a small table (one row per day) joined by broadcast, never a dense grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import TEST_AFFILIATES, TEST_LENDERS
from leadlens.functions.stats import AMOUNT_DROP, assess_rate, ratio
from leadlens.functions.time import as_date
from leadlens.plans.pings import in_window, not_test_lender, pings_by_pair, recent_pings
from leadlens.plans.quality import axis_positions
from leadlens.plans.reports import lender_rollup
from leadlens.plans.warehouse import clean_text
from leadlens.sources.reports import affiliate_rows, tier_rows
from leadlens.sources.tables import Tables

AS_OF = "2026-12-01"
TODAY = "2026-11-30"
DAYS = 30
RECENT = 7
TRENDABLE = 100

# Lender measures: name -> (numerator, denominator).
LENDER_MEASURES = (("filter_pass", "sent", "processed"), ("acceptance", "accepted", "sent"),
                   ("redirect_rate", "redirect", "accepted"))
# Affiliate measures: name -> (numerator, denominator).
AFFILIATE_MEASURES = (("leads_to_statement", "bs_extracted", "received"),
                      ("submitted_to_sold", "sold", "submitted"),
                      ("earnings_per_lead", "revenue", "received"))


def _split_sums(rows: DataFrame, keys, columns) -> DataFrame:
    """Per key: window, recent and before sums of each column (rows carry pos_from_end)."""
    recent = F.col("pos_from_end") <= RECENT
    aggs = []
    for c in columns:
        aggs += [F.sum(c).alias(f"{c}__all"),
                 F.sum(F.when(recent, F.col(c)).otherwise(0)).alias(f"{c}__recent"),
                 F.sum(F.when(~recent, F.col(c)).otherwise(0)).alias(f"{c}__before")]
    return rows.groupBy(*keys).agg(*aggs)


def _measure_rows(sums: DataFrame, keys, measures, extra: dict | None = None) -> DataFrame:
    """Long rows (keys, extra columns, measure, rn, rd, bn, bd, window_den) from split sums."""
    extra = extra or {}
    items = [F.struct(F.lit(name).alias("measure"),
                      F.col(f"{num}__recent").alias("rn"), F.col(f"{den}__recent").alias("rd"),
                      F.col(f"{num}__before").alias("bn"), F.col(f"{den}__before").alias("bd"),
                      F.col(f"{den}__all").alias("window_den"))
             for name, num, den in measures]
    return (sums.select(*keys, *[e.alias(n) for n, e in extra.items()],
                        F.explode(F.array(*items)).alias("m"))
                .select(*keys, *extra, "m.*"))


def lender_trends(rollup: DataFrame) -> DataFrame:
    """Per lender and rate: latest 7-day value against the earlier days, with a drop call."""
    axis = axis_positions(rollup)
    rows = rollup.join(F.broadcast(axis), "business_date")
    cols = ("processed", "sent", "accepted", "redirect")
    sums = _split_sums(rows, ["lender_id"], cols).where(F.col("processed__all") > 0)
    long = _measure_rows(sums, ["lender_id"], LENDER_MEASURES)
    a = assess_rate(F.col("rn"), F.col("rd"), F.col("bn"), F.col("bd"))
    return long.select("lender_id", "measure", a["current"].alias("current"),
                       a["baseline"].alias("baseline"), a["change"].alias("change"),
                       a["z"].alias("z"), a["enough"].alias("enough"), a["flag"].alias("flag"),
                       (F.col("window_den") >= TRENDABLE).alias("trendable"),
                       a["current"].alias("last_point"))


AFFILIATE_COLUMNS = ("received", "bs_extracted", "submitted", "sold", "revenue")


def affiliate_days(rows: DataFrame, as_of=AS_OF, days: int = DAYS,
                   source: str = "external") -> DataFrame:
    """One population's report figures per (affiliate, day) of the window, test affiliates out."""
    kept = (in_window(rows, as_of, days)
            .where((F.col("source") == source) & F.col("affiliate_id").isNotNull()
                   & ~F.col("affiliate_id").isin(*TEST_AFFILIATES)))
    return kept.groupBy("affiliate_id", "business_date").agg(
        *[F.sum(c).alias(c) for c in AFFILIATE_COLUMNS], F.max("name").alias("_report_name"))


def affiliate_trends(rows: DataFrame, affiliates: DataFrame, as_of=AS_OF, days: int = DAYS,
                     source: str = "external") -> DataFrame:
    """Per affiliate of one population: statement, sale and earnings rates with drop calls."""
    cols = AFFILIATE_COLUMNS
    daily = affiliate_days(rows, as_of, days, source)
    axis = axis_positions(daily)
    sums = (_split_sums(daily.join(F.broadcast(axis), "business_date"), ["affiliate_id"], cols)
            .where(F.col("received__all") > 0))
    names = (daily.groupBy("affiliate_id").agg(F.max("_report_name").alias("_report_name"))
                  .join(affiliates.select(F.col("id").alias("affiliate_id"),
                                          F.col("name").alias("_name"), "journey_version"),
                        "affiliate_id", "left"))
    long = _measure_rows(sums.join(names, "affiliate_id", "left"), ["affiliate_id"],
                         AFFILIATE_MEASURES,
                         extra={"name": F.coalesce("_name", "_report_name"),
                                "leads": F.col("received__all").cast("bigint"),
                                "revenue": F.col("revenue__all"),
                                "journey_version": F.col("journey_version")})
    long = long.where(~((F.col("measure") == "leads_to_statement")
                        & F.coalesce(F.col("journey_version") == 1, F.lit(False))))
    a = assess_rate(F.col("rn"), F.col("rd"), F.col("bn"), F.col("bd"))
    is_amount = F.col("measure") == "earnings_per_lead"
    amount_flag = F.coalesce(a["enough"] & (a["change"] <= AMOUNT_DROP), F.lit(False))
    return long.select(
        "affiliate_id", "measure", "name", "leads", "revenue", a["current"].alias("current"),
        a["baseline"].alias("baseline"), a["change"].alias("change"),
        F.when(~is_amount, a["z"]).alias("z"), a["enough"].alias("enough"),
        F.when(is_amount, amount_flag).otherwise(a["flag"]).alias("flag"),
        (F.col("leads") >= TRENDABLE).alias("trendable"))


def pair_days(by_pair: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Offered, passed, sold and value per (lender, affiliate, day) of the window, tests out."""
    rows = (in_window(by_pair, as_of, days).where(not_test_lender())
            .where(~F.col("affiliate_id").isin(*TEST_AFFILIATES)))
    s = F.col("status_id")
    return rows.groupBy("lender_id", "affiliate_id", "business_date").agg(
        F.sum("pings").alias("offered"),
        F.sum(F.when(s.isin(1, 2, 3), F.col("pings")).otherwise(0)).alias("passed"),
        F.sum(F.when(s == 1, F.col("pings")).otherwise(0)).alias("sold"),
        F.sum(F.when(s == 1, F.col("cost")).otherwise(0)).alias("value"))


def pair_drilldown(by_pair: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per (lender, affiliate): volumes, share of the lender's sales, pace and acceptance call."""
    return pair_trends(by_pair, as_of, days).drop("enough")


def pair_trends(by_pair: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """``pair_drilldown``, and whether a pair has enough pings to judge its change."""
    daily = pair_days(by_pair, as_of, days)
    axis = axis_positions(daily)
    sums = _split_sums(daily.join(F.broadcast(axis), "business_date"),
                       ["lender_id", "affiliate_id"], ("offered", "passed", "sold", "value"))
    lender = Window.partitionBy("lender_id")
    a = assess_rate(F.col("sold__recent"), F.col("passed__recent"), F.col("sold__before"),
                    F.col("passed__before"))
    rank = F.row_number().over(lender.orderBy(F.desc("value__all"), F.desc("sold__all"),
                                              F.desc("offered__all"), F.asc("affiliate_id")))
    lender_sold = F.sum("sold__all").over(lender)
    return sums.select(
        "lender_id", "affiliate_id", rank.alias("rank"),
        F.col("offered__all").cast("bigint").alias("offered"),
        F.col("passed__all").cast("bigint").alias("passed"),
        F.col("sold__all").cast("bigint").alias("sold"),
        F.col("value__all").cast("decimal(18,2)").alias("value"),
        ratio(F.col("sold__all"), lender_sold).alias("share"),
        (F.col("sold__recent") / RECENT).alias("sold_pace"),
        (F.col("sold__all") >= 10).alias("pace_trendable"),
        a["current"].alias("current"), a["baseline"].alias("baseline"),
        a["change"].alias("change"), a["flag"].alias("flag"), a["enough"].alias("enough"))


def paid_days(rows: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Ad spend, revenue and profit of the internal sources per day of the window."""
    return (in_window(rows, as_of, days).where(F.col("source") == "internal")
            .groupBy("business_date").agg(F.sum("adword_spent").alias("spend"),
                                          F.sum("revenue").alias("revenue"),
                                          F.sum("profit").alias("profit")))


def paid_acquisition(rows: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Internal sources' ad spend, revenue and profit recently against earlier, and return."""
    daily = paid_days(rows, as_of, days)
    axis = axis_positions(daily)
    d = daily.join(F.broadcast(axis), "business_date")
    recent = F.col("pos_from_end") <= RECENT
    agg = d.agg(
        F.sum(F.when(recent, 1).otherwise(0)).alias("rdays"),
        F.sum(F.when(~recent, 1).otherwise(0)).alias("bdays"),
        F.sum(F.abs(F.col("spend"))).alias("_any_spend"),
        *[F.sum(F.when(recent, F.col(c)).otherwise(0)).alias(f"{c}_r") for c in
          ("spend", "revenue", "profit")],
        *[F.sum(F.when(~recent, F.col(c)).otherwise(0)).alias(f"{c}_b") for c in
          ("spend", "revenue", "profit")],
        *[F.sum(c).alias(f"{c}_t") for c in ("spend", "revenue", "profit")])
    items = [F.struct(F.lit(m).alias("measure"), ratio(F.col(f"{m}_r"), F.col("rdays")).alias("current"),
                      ratio(F.col(f"{m}_b"), F.col("bdays")).alias("baseline"),
                      F.col(f"{m}_t").alias("window_total")) for m in ("spend", "revenue", "profit")]
    items.append(F.struct(F.lit("roas").alias("measure"),
                          ratio(F.col("revenue_r"), F.col("spend_r")).alias("current"),
                          ratio(F.col("revenue_b"), F.col("spend_b")).alias("baseline"),
                          F.lit(None).cast("double").alias("window_total")))
    long = (agg.where(F.col("_any_spend") > 0)
               .select(F.explode(F.array(*items)).alias("m")).select("m.*"))
    chg = F.when(F.col("current").isNotNull() & F.col("baseline").isNotNull()
                 & (F.col("baseline") != 0),
                 (F.col("current") - F.col("baseline")) / F.abs(F.col("baseline")))
    return long.select("measure", "current", "baseline", chg.alias("change"),
                       F.coalesce(chg <= AMOUNT_DROP, F.lit(False)).alias("flag"), "window_total")


def _date_range(today, days: int):
    end = as_date(today) - dt.timedelta(days=1)
    return end - dt.timedelta(days=days - 1), end


def tier_daily(rows: DataFrame, tiers: DataFrame, today=TODAY, days: int = 28):
    """Tier report figures per (tier, date) over the ``days`` ending yesterday, test lenders out.

    Returns (facts, per-tier names, first date, last date).
    """
    start, end = _date_range(today, days)
    r = rows.where((F.col("business_date") >= F.lit(start)) & (F.col("business_date") <= F.lit(end)))
    lookup = tiers.select(F.col("id").alias("lender_tier_id"), "lender_id",
                          clean_text("lender_name").alias("lender"),
                          F.col("name").alias("_lookup_name"))
    per = r.groupBy("lender_tier_id", "business_date").agg(
        F.sum("processed").alias("offered"), F.sum("sent").alias("passed"),
        F.sum("accepted").alias("bought"), F.sum("revenue").alias("revenue"),
        F.max("name").alias("_report_name"))
    joined = per.join(lookup, "lender_tier_id", "left").where(
        F.col("lender_id").isNull() | ~F.col("lender_id").isin(*TEST_LENDERS))
    names = joined.groupBy("lender_tier_id").agg(
        F.first("lender_id", ignorenulls=True).alias("lender_id"),
        F.first("lender", ignorenulls=True).alias("lender"),
        F.coalesce(F.first("_lookup_name", ignorenulls=True), F.max("_report_name"))
         .alias("tier_name"),
        F.max(F.greatest(F.abs("offered"), F.abs("passed"), F.abs("bought"),
                         F.abs("revenue"))).alias("_any"))
    return joined.select("lender_tier_id", "business_date", "offered", "passed", "bought",
                         "revenue"), names, start, end


def tier_days(rows: DataFrame, tiers: DataFrame, today=TODAY, days: int = 28) -> DataFrame:
    """Dense offered, passed, bought and revenue per tier and day; all-zero tiers omitted."""
    facts, names, start, end = tier_daily(rows, tiers, today, days)
    grid = (names.where(F.col("_any") > 0)
                 .select("lender_tier_id", "tier_name", "lender_id", "lender",
                         F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
                          .alias("business_date")))
    out = grid.join(facts, ["lender_tier_id", "business_date"], "left")
    return out.select("lender_tier_id", "business_date", "tier_name", "lender_id", "lender",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("offered", "passed", "bought")],
                      F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def tier_events(rows: DataFrame, tiers: DataFrame, today=TODAY, days: int = 35) -> DataFrame:
    """Tiers that began, went quiet or stopped buying, with when and their pace before."""
    facts, names, start, end = tier_daily(rows, tiers, today, days)
    idx = F.datediff(F.col("business_date"), F.lit(start))
    f = facts.withColumn("i", idx)
    bounds = f.where(F.col("offered") > 0).groupBy("lender_tier_id").agg(
        F.min("i").alias("first"), F.max("i").alias("last"))
    j = f.join(bounds, "lender_tier_id")
    i, first, last = F.col("i"), F.col("first"), F.col("last")
    quiet_from = F.greatest(F.lit(0), last - 13)
    per = j.groupBy("lender_tier_id", "first", "last").agg(
        F.sum(F.when(i >= first, F.col("offered")).otherwise(0)).alias("new_offered"),
        F.sum(F.when(i >= first, F.col("bought")).otherwise(0)).alias("new_bought"),
        F.sum(F.when((i >= quiet_from) & (i <= last), F.col("offered")).otherwise(0))
         .alias("quiet_offered"),
        F.sum(F.when((i >= quiet_from) & (i <= last), F.col("revenue")).otherwise(0))
         .alias("quiet_revenue"),
        F.sum(F.when(i <= days - 8, F.col("bought")).otherwise(0)).alias("early_bought"),
        F.sum(F.when(i >= days - 7, F.col("bought")).otherwise(0)).alias("late_bought"),
        F.sum(F.when(i >= days - 7, F.col("offered")).otherwise(0)).alias("late_offered"))
    is_new = first >= days - 14
    is_quiet = last <= days - 6
    is_stopped = ((F.col("early_bought") >= 14) & (F.col("late_bought") == 0)
                  & (F.col("late_offered") > 0))
    event = F.when(is_new, "new").when(is_quiet, "quiet").when(is_stopped, "stopped")

    def day(k):
        return F.date_add(F.lit(start), k)

    new_days = F.lit(days) - first
    quiet_days = last - quiet_from + 1
    e = F.col("event")
    out = per.withColumn("event", event).where(F.col("event").isNotNull()).join(
        names.select("lender_tier_id", "tier_name", "lender_id"), "lender_tier_id", "left")
    return out.select(
        "lender_tier_id", "tier_name", "lender_id", "event",
        F.when(e == "new", day(first)).when(e == "quiet", day(last + 1))
         .otherwise(day(F.lit(days - 7))).alias("since"),
        F.when(e == "new", F.col("new_offered") / new_days)
         .when(e == "quiet", F.col("quiet_offered") / quiet_days).alias("offered_per_day"),
        F.when(e == "new", F.col("new_bought") / new_days)
         .when(e == "stopped", F.col("early_bought") / F.lit(days - 7)).alias("bought_per_day"),
        F.when(e == "quiet", F.col("quiet_revenue") / quiet_days).alias("revenue_per_day"),
        F.when(e == "stopped", F.col("late_offered")).cast("bigint").alias("offered_last_7"))


def lender_weeks(rows: DataFrame, tiers: DataFrame, today=TODAY, weeks: int = 4) -> DataFrame:
    """Fixed 7-day blocks ending yesterday per lender; the last block against the others."""
    days = 7 * weeks
    facts, names, start, end = tier_daily(rows, tiers, today, days)
    f = (facts.join(names.select("lender_tier_id", "lender_id"), "lender_tier_id", "left")
              .withColumn("week", F.floor(F.datediff("business_date", F.lit(start)) / 7).cast("int") + 1))
    lenders = f.select("lender_id").distinct()
    grid = lenders.select("lender_id", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    per = f.groupBy("lender_id", "week").agg(
        *[F.sum(c).alias(c) for c in ("offered", "passed", "bought", "revenue")])
    out = grid.join(per, [grid.lender_id.eqNullSafe(per.lender_id), grid.week == per.week], "left")
    out = out.select(grid.lender_id, grid.week,
                     *[F.coalesce(per[c], F.lit(0)).cast("bigint").alias(c)
                       for c in ("offered", "passed", "bought")],
                     F.coalesce(per["revenue"], F.lit(0.0)).alias("revenue"))
    lender = Window.partitionBy("lender_id")
    prior = F.avg(F.when(F.col("week") < weeks, F.col("revenue"))).over(lender)
    last = F.max(F.when(F.col("week") == weeks, F.col("revenue"))).over(lender)
    return out.select(
        "lender_id", "week", F.date_add(F.lit(start), (F.col("week") - 1) * 7).alias("week_start"),
        "offered", "passed", "bought", "revenue", (last - prior).alias("revenue_gap"),
        F.when(prior != 0, last / prior - 1).alias("revenue_change"))


# ---------------------------------------------------------------- jobs over a table folder

def lender_trends_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lender_trends(lender_rollup(tier_rows(t.report_fetches), t.lender_tiers))


def affiliate_trends_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return affiliate_trends(affiliate_rows(t.report_fetches), t.affiliates)


def pair_drilldown_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_drilldown(pings_by_pair(recent_pings(Tables(spark, root).pings, AS_OF, DAYS)))


def paid_acquisition_job(spark: SparkSession, root: str) -> DataFrame:
    return paid_acquisition(affiliate_rows(Tables(spark, root).report_fetches))


def tier_days_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tier_days(tier_rows(t.report_fetches), t.lender_tiers)


def tier_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tier_events(tier_rows(t.report_fetches), t.lender_tiers)


def lender_weeks_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lender_weeks(tier_rows(t.report_fetches), t.lender_tiers)
