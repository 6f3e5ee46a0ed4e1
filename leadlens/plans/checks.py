"""Collection health, gap finding, reconciliation and definition checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import DAILY_KINDS
from leadlens.functions.time import as_date, as_datetime, ts_ntz
from leadlens.plans.norms import (PERIOD_END, PERIOD_START, collected_days, period_norm_days,
                                  period_vs_norm)
from leadlens.plans.pings import clean_pings, hourly_filtered, hourly_leads, hourly_sales, pings_by_tier
from leadlens.plans.reports import calendar
from leadlens.plans.warehouse import stage_fact, stage_seed
from leadlens.sources.reports import (affiliate_report, count_field, money_field, parse_object,
                                      report_of_record, tier_report)
from leadlens.sources.tables import Tables

TODAY = "2026-11-30"
SEVERITY = {"ok": 0, "warn": 1, "fail": 2}


def _good(fetches: DataFrame) -> DataFrame:
    return fetches.where((F.col("status") == "ok") & F.col("complete"))


def _kind_grid(spark: SparkSession, start, end, kinds) -> DataFrame:
    return calendar(spark, start, end).select(
        "business_date", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))


def missing_partitions(fetches: DataFrame, as_of=TODAY, days: int = 120,
                       kinds=DAILY_KINDS) -> DataFrame:
    """Finished (day, kind) pairs without a successful complete collection, newest first."""
    end = as_date(as_of) - dt.timedelta(days=1)
    start = as_date(as_of) - dt.timedelta(days=days)
    grid = _kind_grid(fetches.sparkSession, start, end, kinds)
    done = _good(fetches).select("business_date", "kind")
    return (grid.join(done, ["business_date", "kind"], "left_anti")
                .orderBy(F.desc("business_date"), F.asc("kind")))


def _worst(statuses: Column) -> Column:
    """The worst of an array of 'ok' / 'warn' / 'fail'."""
    return (F.when(F.array_contains(statuses, "fail"), "fail")
             .when(F.array_contains(statuses, "warn"), "warn").otherwise("ok"))


def collection_health(fetches: DataFrame, today=TODAY, kinds=DAILY_KINDS) -> DataFrame:
    """Per report kind: latest good day, good days in 30, recent failures and a verdict."""
    spark = fetches.sparkSession
    t = as_date(today)
    good = _good(fetches)
    per_kind = fetches.where(F.col("kind").isin(*kinds)).groupBy("kind").agg(
        F.max(F.when(F.col("status") == "ok", F.when(F.col("complete"), F.col("business_date"))))
         .alias("latest_ok"),
        F.countDistinct(F.when((F.col("status") == "ok") & F.col("complete")
                               & (F.col("business_date") >= F.lit(t - dt.timedelta(days=30))),
                               F.col("business_date"))).alias("ok_last_30"),
        F.count_if((F.col("status") != "ok")
                   & (F.col("business_date") >= F.lit(t - dt.timedelta(days=7))))
         .alias("failed_last_7"))
    grid = _kind_grid(spark, t - dt.timedelta(days=30), t - dt.timedelta(days=1), kinds)
    missing = (grid.join(good.select("business_date", "kind"), ["business_date", "kind"], "left_anti")
                   .agg(F.lit(None).cast("string").alias("kind"),
                        F.countDistinct("business_date").alias("missing_days")))
    kinds_df = spark.createDataFrame([(k,) for k in kinds], "kind string").join(
        per_kind, "kind", "left").withColumn("missing_days", F.lit(None).cast("bigint"))
    every = Window.partitionBy()
    j = (kinds_df.unionByName(missing, allowMissingColumns=True)
                 .withColumn("missing_days", F.max("missing_days").over(every))
                 .where(F.col("kind").isNotNull()))
    verdict = (F.when(F.col("missing_days") > 2, "fail")
                .when((F.col("missing_days") >= 1) | F.col("latest_ok").isNull()
                      | (F.col("latest_ok") < F.lit(t - dt.timedelta(days=1)))
                      | (F.coalesce(F.col("failed_last_7"), F.lit(0)) > 0), "warn")
                .otherwise("ok"))
    out = j.select("kind", "latest_ok", F.coalesce("ok_last_30", F.lit(0)).alias("ok_last_30"),
                   F.coalesce("failed_last_7", F.lit(0)).alias("failed_last_7"),
                   F.col("missing_days").cast("bigint"), verdict.alias("verdict"))
    every = Window.partitionBy()
    return out.withColumn("overall", _worst(F.collect_set("verdict").over(every)))


def _gap(left: Column, right: Column) -> Column:
    big = F.greatest(F.abs(left), F.abs(right))
    return F.when((left == 0) & (right == 0), F.lit(0.0)).otherwise(F.abs(left - right) / big)


def _grade(left: Column, right: Column, warn: float, fail: float) -> tuple[Column, Column]:
    gap = F.when(left.isNotNull() & right.isNotNull(), _gap(left, right))
    status = (F.when(gap.isNull(), "warn").when(gap > fail, "fail").when(gap > warn, "warn")
               .otherwise("ok"))
    return gap, status


def tier_fetch_totals(fetches: DataFrame) -> DataFrame:
    """Top-level revenue of every ok tiers fetch (record or not)."""
    return (fetches.where((F.col("kind") == "tiers") & (F.col("status") == "ok")
                          & F.col("body").isNotNull())
                   .select("fetch_id", "business_date", "fetched_at", "complete",
                           parse_object(F.col("body")).alias("j"))
                   .select("fetch_id", "business_date", "fetched_at", "complete",
                           money_field("j", ("TotalRevenue",)).alias("revenue")))


def data_check(fetches: DataFrame, pings: DataFrame, start="2026-08-03", end="2026-11-29") -> DataFrame:
    """Per finished day: the tier report against its rows, the ping log and any refetch."""
    spark = fetches.sparkSession
    days = calendar(spark, start, end)
    report = tier_report(fetches)
    totals = report.where(F.col("row_kind") == "totals").select(
        "business_date", F.col("sent").cast("double").alias("t_sent"),
        F.col("accepted").cast("double").alias("t_accepted"), F.col("revenue").alias("t_revenue"))
    items = report.where(F.col("row_kind") == "tier").groupBy("business_date").agg(
        F.sum("sent").cast("double").alias("i_sent"))
    sold = (clean_pings(pings).where(F.col("status_id") == 1).groupBy("business_date")
            .agg(F.count("*").cast("double").alias("p_sold")))
    with_body = fetches.where((F.col("kind") == "tiers") & F.col("body").isNotNull())
    record = report_of_record(with_body).select(
        "business_date", F.col("fetch_id").alias("record_id"))
    complete = tier_fetch_totals(fetches).where(F.col("complete"))
    order = Window.partitionBy("business_date").orderBy("fetched_at", "fetch_id")
    refetch = (complete.withColumn("prev_revenue", F.lag("revenue").over(order))
                       .withColumn("n", F.count("*").over(Window.partitionBy("business_date")))
                       .join(record.select("record_id"), F.col("fetch_id") == F.col("record_id"))
                       .where(F.col("n") >= 2)
                       .select("business_date", F.col("revenue").alias("r_revenue"),
                               "prev_revenue"))
    j = (days.join(record, "business_date", "left").join(totals, "business_date", "left")
             .join(items, "business_date", "left").join(sold, "business_date", "left")
             .join(refetch, "business_date", "left"))
    has = F.col("record_id").isNotNull()
    sent_gap, sent_status = _grade(F.col("t_sent"), F.col("i_sent"), 0.01, 0.05)
    sold_gap, sold_status = _grade(F.col("t_accepted"), F.coalesce(F.col("p_sold"), F.lit(0.0)),
                                   0.01, 0.05)
    rev_gap, rev_status = _grade(F.col("r_revenue"), F.col("prev_revenue"), 0.005, 0.03)

    def check(name, left, right, gap, status, present):
        return F.struct(F.lit(name).alias("check"), F.when(present, left).alias("left_value"),
                        F.when(present, right).alias("right_value"),
                        F.when(present, gap).alias("gap"),
                        F.when(present, status).otherwise("fail").alias("status"))

    sold_right = F.coalesce(F.col("p_sold"), F.lit(0.0))
    rows = F.array(
        check("rows_sent", F.col("t_sent"), F.col("i_sent"), sent_gap, sent_status, has),
        check("sold_vs_pings", F.col("t_accepted"), sold_right, sold_gap, sold_status, has))
    base = j.select("business_date", F.explode(rows).alias("c"), "r_revenue", "prev_revenue")
    refetch_rows = j.where(F.col("r_revenue").isNotNull()).select(
        "business_date", F.struct(F.lit("refetch_revenue").alias("check"),
                                  F.col("r_revenue").alias("left_value"),
                                  F.col("prev_revenue").alias("right_value"),
                                  rev_gap.alias("gap"), rev_status.alias("status")).alias("c"))
    checks = base.select("business_date", "c.*").unionByName(refetch_rows.select("business_date", "c.*"))
    overall = checks.groupBy("business_date").agg(
        _worst(F.collect_set("status")).alias("status")).select(
        "business_date", F.lit("overall").alias("check"), F.lit(None).cast("double").alias("left_value"),
        F.lit(None).cast("double").alias("right_value"), F.lit(None).cast("double").alias("gap"),
        "status")
    return checks.unionByName(overall)


def range_additivity(ranges: DataFrame, daily_totals: DataFrame, lo: float = 0.97,
                     hi: float = 1.03) -> DataFrame:
    """Per range report and figure: the single days' sum against the report of the whole span.

    ``daily_totals`` has one row per business day. A span with a day missing is
    incomplete; otherwise it matches if there is a ratio and all lie in [lo, hi].
    """
    names = {"sent": "TotalSent", "accepted": "TotalAccepted", "revenue": "TotalRevenue"}
    spans = (ranges.where("status = 'ok' and body is not null").dropDuplicates(["range_fetch_id"])
             .select("range_fetch_id", "start_date", "end_date",
                     parse_object(F.col("body")).alias("j"))
             .select("range_fetch_id", "start_date", "end_date",
                     count_field("j", (names["sent"],)).cast("double").alias("r_sent"),
                     count_field("j", (names["accepted"],)).cast("double").alias("r_accepted"),
                     money_field("j", (names["revenue"],)).alias("r_revenue")))
    days = F.when(F.col("start_date") <= F.col("end_date"),
                  F.sequence("start_date", "end_date", F.expr("interval 1 day")))
    keys = [*spans.columns]
    found = (spans.select("*", F.explode_outer(days).alias("business_date"))
             .join(daily_totals.select("business_date", F.lit(1).alias("_found"), *names),
                   "business_date", "left")
             .groupBy(*keys).agg(
                 F.count_if(F.col("business_date").isNotNull() & F.col("_found").isNull())
                  .alias("missing_days"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"d_{c}") for c in names]))
    ratios = F.array(*[F.when(F.col(f"r_{c}") != 0, F.col(f"d_{c}") / F.col(f"r_{c}"))
                       for c in names])
    known = F.filter(ratios, lambda r: r.isNotNull())
    verdict = (F.when(F.col("missing_days") > 0, "incomplete")
                .when((F.size(known) > 0) & F.forall(known, lambda r: r.between(lo, hi)), "match")
                .otherwise("mismatch"))
    figures = F.explode(F.array(*[F.struct(
        F.lit(c).alias("figure"), F.col(f"r_{c}").alias("range_value"),
        F.col(f"d_{c}").alias("daily_value"), F.get(ratios, i).alias("ratio"))
        for i, c in enumerate(names)]))
    return found.select("range_fetch_id", "start_date", "end_date", "missing_days",
                        verdict.alias("verdict"), figures.alias("f")).select(
        "range_fetch_id", "f.figure", "start_date", "end_date", "missing_days", "f.range_value",
        "f.daily_value", "f.ratio", "verdict")


def range_additivity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    totals = tier_report(t.report_fetches).where("row_kind = 'totals'")
    return range_additivity(t.range_fetches, totals)


def window_additivity(daily_totals: DataFrame, span_totals: DataFrame, start, end,
                      lo: float = 0.97, hi: float = 1.03) -> DataFrame:
    """Sum of single-day figures divided by the figure reported for the whole span.

    ``daily_totals`` has (business_date, sent, accepted, revenue) per day and
    ``span_totals`` the same figures once for [start, end]. Passes when at
    least one ratio exists and every ratio lies in [lo, hi].
    """
    measures = ("sent", "accepted", "revenue")
    days = daily_totals.where((F.col("business_date") >= F.lit(as_date(start)))
                              & (F.col("business_date") <= F.lit(as_date(end))))
    none = F.lit(None).cast("double")
    day_part = days.select(*[F.col(m).cast("double").alias(f"d_{m}") for m in measures],
                           *[none.alias(f"s_{m}") for m in measures], F.lit(1).alias("day"))
    span_part = span_totals.select(*[none.alias(f"d_{m}") for m in measures],
                                   *[F.col(m).cast("double").alias(f"s_{m}") for m in measures],
                                   F.lit(0).alias("day"))
    j = day_part.unionByName(span_part).agg(
        *[F.sum(f"{x}_{m}").alias(f"{x}_{m}") for x in ("d", "s") for m in measures],
        F.sum("day").alias("days"))
    items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"d_{m}").alias("days_sum"),
                               F.col(f"s_{m}").alias("span_value"),
                               F.when(F.col(f"s_{m}") != 0, F.col(f"d_{m}") / F.col(f"s_{m}"))
                                .alias("ratio")) for m in measures])
    long = j.select(F.lit(as_date(start)).alias("start"), F.lit(as_date(end)).alias("end"),
                    "days", F.explode(items).alias("x")).select("start", "end", "days", "x.*")
    every = Window.partitionBy()
    ok = (F.count("ratio").over(every) > 0) & (F.sum(F.when(
        F.col("ratio").isNotNull() & ((F.col("ratio") < lo) | (F.col("ratio") > hi)), 1)
        .otherwise(0)).over(every) == 0)
    return long.withColumn("passed", ok)


def day_figures(fetches: DataFrame, pings: DataFrame, affiliates: DataFrame,
                day="2026-11-20") -> DataFrame:
    """One business day as report totals, summed rows, ping statuses and the period view."""
    d = as_date(day)
    tiers = tier_report(fetches).where(F.col("business_date") == F.lit(d))
    affs = affiliate_report(fetches).where(F.col("business_date") == F.lit(d))

    def figures(df, prefix, cols):
        items = F.array(*[F.struct(F.concat(prefix, F.lit(f".{c}")).alias("figure"),
                                   F.col(c).cast("double").alias("value")) for c in cols])
        return df.select("row_kind", F.explode(items).alias("x")).select("row_kind", "x.*")

    t = figures(tiers, F.lit("tiers"), ("sent", "accepted", "revenue"))
    a = figures(affs, F.col("source"), ("received", "sold", "revenue"))
    both = t.unionByName(a)
    report_view = (both.groupBy(F.when(F.col("row_kind") == "totals", "totals")
                                 .otherwise("rows").alias("view"), "figure")
                       .agg(F.sum("value").alias("value")))
    status = (pings_by_tier(pings).where(F.col("business_date") == F.lit(d))
              .groupBy(F.concat(F.lit("status_"), F.col("status_id").cast("string")).alias("figure"))
              .agg(F.sum("pings").cast("double").alias("value"))
              .select(F.lit("pings").alias("view"), "figure", "value"))
    norms = period_norm_days(fetches)
    period = (period_vs_norm(hourly_leads(pings), hourly_sales(pings), hourly_filtered(pings),
                             norms, affiliates,
                             days=collected_days(fetches, PERIOD_START, PERIOD_END))
              .where((F.col("level") == "total") & (F.col("business_date") == F.lit(d)))
              .select(F.lit("period").alias("view"), F.col("measure").alias("figure"),
                      F.col("actual").alias("value")))
    return report_view.unionByName(status).unionByName(period)


def compare_definitions(accepts: DataFrame, stages: DataFrame, pings: DataFrame,
                        start="2026-10-01", end="2026-11-01") -> DataFrame:
    """Rows and distinct applications per candidate sale definition under two day boundaries."""
    spark = accepts.sparkSession
    s, e = as_datetime(start), as_datetime(end)
    shift = dt.timedelta(hours=10)
    bounds = {"utc": (s, e), "plus10": (s - shift, e - shift)}
    facts = stage_fact(stages, stage_seed(spark))
    parts = []
    for boundary, (lo, hi) in bounds.items():
        def within(col):
            return (F.col(col) >= ts_ntz(lo)) & (F.col(col) < ts_ntz(hi))
        parts.append(accepts.where(within("date_created")).select(
            F.lit("accepts").alias("candidate"), F.lit(boundary).alias("boundary"),
            F.lower("lead_application_id").alias("app"), F.lit(None).cast("int").alias("lender_id"),
            F.lit(None).cast("decimal(18,4)").alias("cost"), F.lit(False).alias("is_ping")))
        for name, sid in (("offer_stage", 10), ("offer_accepted_stage", 11)):
            parts.append(facts.where((F.col("stage_id") == sid) & within("stage_utc")).select(
                F.lit(name).alias("candidate"), F.lit(boundary).alias("boundary"),
                F.col("application_id").alias("app"), F.lit(None).cast("int").alias("lender_id"),
                F.lit(None).cast("decimal(18,4)").alias("cost"), F.lit(False).alias("is_ping")))
    local = clean_pings(pings).where((F.col("date_created") >= ts_ntz(s))
                                     & (F.col("date_created") < ts_ntz(e))
                                     & F.col("status_id").isNotNull())
    for boundary in bounds:
        parts.append(local.select(
            F.concat(F.lit("ping_status_"), F.col("status_id").cast("string")).alias("candidate"),
            F.lit(boundary).alias("boundary"), F.lower("lead_application_id").alias("app"),
            "lender_id", "cost", F.lit(True).alias("is_ping")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("candidate", "boundary").agg(
        F.count("*").alias("rows"), F.countDistinct("app").alias("applications"),
        F.when(F.max("is_ping"), F.countDistinct("lender_id")).alias("lenders"),
        F.when(F.max("is_ping"), F.coalesce(F.sum("cost"), F.lit(0))).cast("decimal(18,2)")
         .alias("cost"))


def latest_fetches(fetches: DataFrame, now="2026-12-01 00:00:00", max_age_hours: int = 336,
                   n: int = 3) -> DataFrame:
    """Per kind, the newest ``n`` successful fetches within an age limit."""
    cutoff = as_datetime(now) - dt.timedelta(hours=max_age_hours)
    ok = fetches.where((F.col("status") == "ok") & (F.col("fetched_at") >= ts_ntz(cutoff)))
    w = Window.partitionBy("kind").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return (ok.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
              .select("kind", "rank", "fetch_id", "business_date", "fetched_at", "complete"))


# ---------------------------------------------------------------- jobs over a table folder

def collection_health_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_health(Tables(spark, root).report_fetches)


def history_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_partitions(Tables(spark, root).report_fetches)


def data_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return data_check(t.report_fetches, t.pings)


def window_additivity_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals blocks against the tier rows re-aggregated over the same span."""
    report = tier_report(Tables(spark, root).report_fetches)
    start, end = "2026-11-01", "2026-11-29"
    daily = report.where(F.col("row_kind") == "totals")
    span = report.where((F.col("row_kind") == "tier")
                        & (F.col("business_date") >= F.lit(as_date(start)))
                        & (F.col("business_date") <= F.lit(as_date(end))))
    return window_additivity(daily, span, start, end)


def day_figures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return day_figures(t.report_fetches, t.pings, t.affiliates)


def compare_definitions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return compare_definitions(t.application_accepts, t.application_stages, t.pings)


def latest_fetches_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_fetches(Tables(spark, root).report_fetches)


HISTORY_BACKFILL_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS business_date
  FROM range(DATE '2026-08-02', DATE '2026-11-30', INTERVAL 1 DAY) t(d)
), kinds AS (
  SELECT unnest(['tiers', 'affiliates', 'internal_affiliates', 'lender_results', 'quality',
                 'quality_affiliates', 'quality_tiers']) AS kind
)
SELECT business_date, kind FROM days, kinds
WHERE NOT EXISTS (SELECT 1 FROM report_fetches f WHERE f.business_date = days.business_date
                  AND f.kind = kinds.kind AND f.status = 'ok' AND f.complete)
"""

LATEST_FETCHES_SQL = """
SELECT kind, CAST(rank AS INTEGER) AS rank, fetch_id, business_date, fetched_at, complete FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY fetched_at DESC, fetch_id DESC) AS rank
  FROM report_fetches
  WHERE status = 'ok' AND fetched_at >= TIMESTAMP '2026-11-17 00:00:00'
) WHERE rank <= 3
"""
