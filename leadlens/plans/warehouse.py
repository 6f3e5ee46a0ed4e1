"""The warehouse star model: dimensions, facts, funnel aggregates and their checks.

All inputs are the governed staging copies (UTC times). Each function returns
a lazy DataFrame; ``model_tables`` wires them together for one build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.cast import try_cast
from leadlens.constants import PERSONAL_COLUMNS, STAGE_SEED, TEST_AFFILIATES, TEST_LENDERS
from leadlens.functions.time import as_date, date_key, elapsed_seconds, local_time, ts_ntz
from leadlens.operators.dedupe import earliest_per_key
from leadlens.sources.tables import Tables

STAGE_SCHEMA = "stage_id int, label string, funnel_order int, in_funnel boolean"

# Stages flagged per application in the funnel summary: column -> stage id.
FUNNEL_FLAGS = (("accepted_tc", 3), ("extracted", 7), ("began_sell", 8), ("completed_sell", 9),
                ("interstitial", 12), ("offer", 10), ("declined", 13), ("offer_accepted", 11))

CALENDAR_START = dt.date(2026, 7, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def stage_seed(spark: SparkSession) -> DataFrame:
    """The fixed stage seed as a 17-row DataFrame."""
    return spark.createDataFrame(list(STAGE_SEED), STAGE_SCHEMA)


def seed_stage_dimension(existing: DataFrame, seed: DataFrame) -> DataFrame:
    """Merge the seed into a stage dimension: matches updated, new codes inserted, none deleted."""
    seeded = seed.select("stage_id", "label", "funnel_order", "in_funnel")
    kept = existing.select("stage_id", "label", "funnel_order", "in_funnel").join(
        seeded.select("stage_id"), "stage_id", "left_anti")
    return kept.unionByName(seeded)


def existing_stage_dimension(stages: DataFrame) -> DataFrame:
    """A bare dimension of the codes the events use, with no labels yet."""
    return (stages.select("stage_id").distinct()
                  .select("stage_id", F.lit(None).cast("string").alias("label"),
                          F.lit(None).cast("int").alias("funnel_order"),
                          F.lit(None).cast("boolean").alias("in_funnel")))


def date_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per calendar day; financial years start in July and are named for their end year."""
    start, end = as_date(start), as_date(end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d"))
    month = F.month("d")
    return days.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("date"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        month.alias("month"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.date_format("d", "EEEE").alias("day_name"),
        F.trunc("d", "month").alias("month_start"),
        (F.weekday("d") + 1).alias("iso_weekday"),
        F.weekofyear("d").alias("iso_week"),
        (F.weekday("d") >= 5).alias("is_weekend"),
        F.date_trunc("week", "d").cast("date").alias("week_start"),
        (F.year("d") + F.when(month >= 7, 1).otherwise(0)).alias("fiscal_year"),
        (F.floor(((month + 5) % 12) / 3) + 1).cast("int").alias("fiscal_quarter"),
    )


def affiliate_dim(affiliates: DataFrame) -> DataFrame:
    """Affiliate with its group, population and flags; no credentials or commission terms."""
    return affiliates.select(
        F.col("id").alias("affiliate_id"), "name", "display_name",
        F.col("affiliate_group_id").alias("group_id"), "group_name",
        F.col("is_internal_source").alias("is_internal"), "is_active", "is_deleted",
        F.col("id").isin(*TEST_AFFILIATES).alias("is_test"))


def most_frequent(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per key, the most frequent non-NULL value, ties to the smallest; keys with none get NULL."""
    counted = (df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n")))
    best = counted.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v"))).alias("_best"))
    return best.select(key, F.col("_best.v").alias(name))


def clean_text(col) -> F.Column:
    """Trimmed text, empty as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def lender_dim(tiers: DataFrame) -> DataFrame:
    """One row per lender in the tier lookup: cleaned commonest name, tier counts, test flag."""
    named = tiers.select("lender_id", clean_text("lender_name").alias("lender_name"))
    names = most_frequent(named, "lender_id", "lender_name", "lender_name")
    counts = tiers.groupBy("lender_id").agg(
        F.count("*").alias("tiers"),
        F.count_if(F.col("is_active")).alias("active_tiers"))
    return (counts.join(names, "lender_id", "left")
                  .select("lender_id", "lender_name", "tiers", "active_tiers",
                          F.col("lender_id").isin(*TEST_LENDERS).alias("is_test")))


def lead_dim(leads: DataFrame) -> DataFrame:
    """Lead geography and local creation day; personal fields never selected."""
    local = local_time("date_created")
    return leads.select(
        F.lower("id").alias("lead_id"), "city", "state_code",
        F.col("date_created").alias("created_utc"), local.alias("created_local"),
        date_key(local).alias("created_date_key"))


def application_fact(apps: DataFrame) -> DataFrame:
    """One row per application with local time and loan-to-income at 4 dp."""
    local = local_time("date_created")
    ratio = F.when(F.col("monthly_income") != 0,
                   F.round(F.try_divide(F.col("loan_amount"), F.col("monthly_income")), 4))
    return apps.select(
        F.lower("id").alias("application_id"), F.lower("lead_id").alias("lead_id"),
        "affiliate_id", "state_code", "post_code", "loan_amount", "monthly_income",
        ratio.cast("decimal(18,4)").alias("loan_to_income"),
        F.col("date_created").alias("created_utc"), local.alias("created_local"),
        date_key(local).alias("created_date_key"))


def accept_fact(accepts: DataFrame) -> DataFrame:
    """One row per accept event with its tier and local time."""
    local = local_time("date_created")
    return accepts.select(
        F.lower("id").alias("accept_id"), F.lower("lead_application_id").alias("application_id"),
        F.lower("lead_id").alias("lead_id"), "affiliate_id", "lender_tier_id",
        F.col("date_created").alias("accepted_utc"), local.alias("accepted_local"),
        date_key(local).alias("accepted_date_key"))


def dedupe_stages(stages: DataFrame) -> DataFrame:
    """Stage events with replays collapsed: per id, the earliest-loaded row."""
    cols = ["id", "lead_application_id", "affiliate_id", "stage_id", "date_created", "loaded_utc"]
    return earliest_per_key(stages.select(*cols), "id", "loaded_utc")


def label_stages(deduped: DataFrame, seed: DataFrame) -> DataFrame:
    """Adds stage label, order and funnel flag; codes without a seed row keep NULLs."""
    local = local_time("date_created")
    return (deduped.join(F.broadcast(seed), "stage_id", "left")
                   .select("id", F.lower("lead_application_id").alias("application_id"),
                           "affiliate_id", "stage_id", F.col("date_created").alias("stage_utc"),
                           local.alias("stage_local"), date_key(local).alias("stage_date_key"),
                           "loaded_utc", F.col("label").alias("stage_label"), "funnel_order",
                           "in_funnel"))


def stage_fact(stages: DataFrame, seed: DataFrame) -> DataFrame:
    """Stage events de-duplicated on id (earliest load), labelled from the seed."""
    return label_stages(dedupe_stages(stages), seed)


def unknown_codes(stages: DataFrame, seed: DataFrame) -> DataFrame:
    """Codes used by de-duplicated events that have no seed row."""
    facts = dedupe_stages(stages).where(F.col("stage_id").isNotNull())
    unknown = facts.join(F.broadcast(seed.select("stage_id")), "stage_id", "left_anti")
    return unknown.groupBy("stage_id").agg(
        F.count("*").alias("events"),
        F.countDistinct(F.lower("lead_application_id")).alias("applications"))


def application_funnel(facts: DataFrame) -> DataFrame:
    """Per application: depth, timing, outcome flags, offers and sells begun but not completed."""
    rows = facts.where(F.col("in_funnel") | (F.col("stage_id") == 11))
    flags = [F.max(F.when(F.col("stage_id") == sid, 1).otherwise(0)).alias(name)
             for name, sid in FUNNEL_FLAGS]
    agg = rows.groupBy("application_id").agg(
        F.min("affiliate_id").alias("affiliate_id"),
        F.count("*").alias("events"),
        F.countDistinct("stage_id").alias("distinct_stages"),
        F.max("funnel_order").alias("deepest_order"),
        F.min("stage_utc").alias("first_utc"),
        F.max("stage_utc").alias("last_utc"),
        *flags,
        F.count_if(F.col("stage_id") == 10).alias("offer_count"))
    return agg.select(
        "application_id", "affiliate_id", "events", "distinct_stages", "deepest_order",
        "first_utc", "last_utc",
        elapsed_seconds(F.col("first_utc"), F.col("last_utc")).alias("journey_seconds"),
        date_key(local_time("first_utc")).alias("first_date_key"),
        *[name for name, _ in FUNNEL_FLAGS], "offer_count",
        F.when((F.col("began_sell") == 1) & (F.col("completed_sell") == 0), 1).otherwise(0)
         .alias("sell_never_completed"))


def stage_funnel(facts: DataFrame) -> DataFrame:
    """Per (local day key, affiliate, funnel stage): applications, events and % of stage 1."""
    rows = facts.where(F.col("in_funnel"))
    agg = rows.groupBy("stage_date_key", "affiliate_id", "stage_id").agg(
        F.first("stage_label").alias("stage_label"),
        F.first("funnel_order").alias("funnel_order"),
        F.countDistinct("application_id").alias("applications"),
        F.count("*").alias("events"))
    day = Window.partitionBy("stage_date_key", "affiliate_id")
    stage1 = F.max(F.when(F.col("stage_id") == 1, F.col("applications"))).over(day)
    pct = F.round(F.col("applications") * F.lit(100).cast("decimal(10,0)")
                  / F.col("stage1_applications"), 2)
    return (agg.withColumn("stage1_applications", stage1)
               .withColumn("pct_of_stage1", try_cast(pct, "decimal(6,2)"))
               .select("stage_date_key", "affiliate_id", "stage_id", "stage_label",
                       "funnel_order", "applications", "events", "stage1_applications",
                       "pct_of_stage1"))


def daily_performance(app_fact: DataFrame, accepts: DataFrame, dates: DataFrame,
                      affiliates: DataFrame) -> DataFrame:
    """Per (local creation day key, affiliate): applications, leads, sold, accept events and means.

    Accepts are collapsed per application before the join, so a second accept
    raises accept_events but never applications or sold.
    """
    collapsed = (accepts.groupBy(F.lower("lead_application_id").alias("application_id"))
                        .agg(F.count("*").alias("accept_count")))
    cal = dates.select(F.col("date_key").alias("created_date_key"),
                       F.col("date").alias("local_date"), "fiscal_year")
    joined = (app_fact.join(F.broadcast(cal), "created_date_key")
                      .join(collapsed, "application_id", "left"))
    agg = joined.groupBy("created_date_key", "affiliate_id").agg(
        F.first("local_date").alias("local_date"),
        F.first("fiscal_year").alias("fiscal_year"),
        F.count("*").alias("applications"),
        F.countDistinct("lead_id").alias("distinct_leads"),
        F.count_if(F.col("accept_count").isNotNull()).alias("sold"),
        F.coalesce(F.sum("accept_count"), F.lit(0)).alias("accept_events"),
        F.avg("loan_amount").alias("avg_loan"),
        F.avg("monthly_income").alias("avg_income"))
    names = affiliates.select(F.col("id").alias("affiliate_id"),
                              F.col("name").alias("affiliate_name"),
                              F.col("is_internal_source").alias("is_internal"))
    pct = F.round(F.col("sold") * F.lit(100).cast("decimal(10,0)") / F.col("applications"), 2)
    return (agg.join(names, "affiliate_id", "left")
               .select("created_date_key", "affiliate_id", "local_date", "fiscal_year",
                       "affiliate_name", "is_internal", "applications", "distinct_leads", "sold",
                       "accept_events", try_cast(pct, "decimal(6,2)").alias("sold_pct"),
                       F.col("avg_loan").cast("decimal(18,4)").alias("avg_loan"),
                       F.col("avg_income").cast("decimal(18,4)").alias("avg_income")))


def normalise_name(name: str) -> str:
    return name.lower().replace("_", "").replace(" ", "")


# Column names (normalised) that must never reach staging: personal or secret.
PERSONAL_OR_SECRET = tuple(sorted({normalise_name(c) for c in PERSONAL_COLUMNS} | {
    "firstname", "lastname", "surname", "fullname", "email", "emailaddress", "mobile",
    "mobilenumber", "phone", "phonenumber", "dateofbirth", "dob", "employername", "password",
    "secret", "secretkey", "apikey", "token"}))


def _metrics(df: DataFrame, **named) -> DataFrame:
    """A one-row aggregate reshaped to long (name, value) rows."""
    agg = df.agg(*[expr.cast("double").alias(name) for name, expr in named.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in named)
    return agg.selectExpr(f"stack({len(named)}, {pairs}) as (name, value)")


def validate_model(spark: SparkSession, staging: dict[str, DataFrame], model: dict[str, DataFrame],
                   now: str = "2026-12-01 00:00:00", max_minutes: int = 1440) -> DataFrame:
    """Fourteen PASS/FAIL (one INFO) checks over the staging copies and the model."""
    facts, apps = model["stage_fact"], model["application_fact"]
    stages = staging["application_stages"]
    accepts, affiliates = model["accept_fact"], staging["affiliates"]
    dates = model["date_dimension"]
    funnel = model["application_funnel"]
    now_col = ts_ntz(now)

    is1 = F.col("stage_id") == 1
    parts = [
        _metrics(facts,
                 s1_events=F.count_if(is1),
                 s1_apps=F.countDistinct(F.when(is1, F.col("application_id"))),
                 fact_rows=F.count("*"),
                 s8=F.count_if(F.col("stage_id") == 8), s9=F.count_if(F.col("stage_id") == 9),
                 s3=F.count_if(F.col("stage_id") == 3), s4=F.count_if(F.col("stage_id") == 4),
                 unknown=F.countDistinct(F.when(F.col("stage_label").isNull(),
                                                F.col("stage_id"))),
                 retired=F.count_if(F.col("stage_id").isin(11, 14, 15, 16, 17)
                                    & F.coalesce(F.col("in_funnel"), F.lit(False)))),
        _metrics(stages, staged_ids=F.countDistinct("id")),
        _metrics(apps, app_rows=F.count("*")),
        _metrics(apps.where(F.col("affiliate_id").isNotNull())
                     .join(affiliates.select(F.col("id").alias("affiliate_id")), "affiliate_id",
                           "left_anti"),
                 orphan_affiliates=F.count("*")),
        _metrics(accepts.join(apps.select("application_id"), "application_id", "left_anti"),
                 orphan_accepts=F.count("*")),
        _metrics(apps.where(F.col("created_date_key").isNotNull())
                     .join(F.broadcast(dates.select(F.col("date_key").alias("created_date_key"))),
                           "created_date_key", "left_anti"),
                 orphan_dates=F.count("*")),
        _metrics(funnel,
                 both=F.count_if((F.col("offer") == 1) & (F.col("declined") == 1)),
                 either=F.count_if((F.col("offer") == 1) | (F.col("declined") == 1)),
                 accepted_apps=F.count_if(F.col("offer_accepted") == 1)),
    ]
    freshness = None
    for name in ("leads", "lead_applications", "application_accepts", "application_stages"):
        part = staging[name].agg(F.max("loaded_utc").alias("last"))
        freshness = part if freshness is None else freshness.unionByName(part)
    parts.append(_metrics(freshness, stale_minutes=F.max(
        F.floor(elapsed_seconds(F.col("last"), now_col) / 60))))
    personal = [f"{t}.{c}" for t, df in staging.items() for c in df.columns
                if normalise_name(c) in PERSONAL_OR_SECRET]
    parts.append(spark.createDataFrame([("personal_columns", float(len(personal)))],
                                       "name string, value double"))
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    names = ["s1_events", "s1_apps", "fact_rows", "s8", "s9", "s3", "s4", "unknown", "retired",
             "staged_ids", "app_rows", "orphan_affiliates", "orphan_accepts", "orphan_dates",
             "both", "either", "accepted_apps", "stale_minutes", "personal_columns"]
    wide = metrics.groupBy().pivot("name", names).agg(F.first("value"))

    c = F.col

    def pf(ok):
        return F.when(ok, "PASS").otherwise("FAIL")

    gap_pct = F.when(c("app_rows") > 0, F.abs(c("s1_apps") - c("app_rows")) * 100 / c("app_rows"))
    overlap = F.when(c("either") > 0, c("both") * 100 / c("either"))
    checks = [
        (1, "stage 1 once per application", pf(c("s1_events") == c("s1_apps")),
         c("s1_events") - c("s1_apps")),
        (2, "stage 1 matches applications within 1%", pf(F.coalesce(gap_pct < 1, F.lit(False))),
         gap_pct),
        (3, "stage fact de-duplicated", pf(c("fact_rows") == c("staged_ids")),
         c("fact_rows") - c("staged_ids")),
        (4, "no unknown stage codes", pf(c("unknown") == 0), c("unknown")),
        (5, "no orphan affiliates", pf(c("orphan_affiliates") == 0), c("orphan_affiliates")),
        (6, "no orphan accepts", pf(c("orphan_accepts") == 0), c("orphan_accepts")),
        (7, "every creation day in the calendar", pf(c("orphan_dates") == 0), c("orphan_dates")),
        (8, "sell completed within sells begun", pf(c("s9") <= c("s8")), c("s9") - c("s8")),
        (9, "statement requests within accepted terms", pf(c("s4") <= c("s3")), c("s4") - c("s3")),
        (10, "offer and decline overlap under 5%", pf(F.coalesce(overlap < 5, F.lit(False))),
         overlap),
        (11, "offer accepted applications", F.lit("INFO"), c("accepted_apps")),
        (12, "retired stages outside the funnel", pf(c("retired") == 0), c("retired")),
        (13, "no personal columns staged", pf(c("personal_columns") == 0), c("personal_columns")),
        (14, "loads fresh within a day", pf(F.coalesce(c("stale_minutes") <= max_minutes,
                                                       F.lit(False))), c("stale_minutes")),
    ]
    rows = F.explode(F.array(*[F.struct(F.lit(seq).alias("seq"), F.lit(name).alias("check"),
                                        res.alias("result"), val.cast("double").alias("value"))
                               for seq, name, res, val in checks]))
    return wide.select(rows.alias("r")).select("r.*")


def validation_tally(checks: DataFrame) -> DataFrame:
    """Counts of passed, failed and informational checks."""
    return checks.groupBy("result").agg(F.count("*").alias("checks"))


def store_validation(checks: DataFrame, target: str) -> DataFrame:
    """Stores the checks and their tally under ``target``; returns the stored checks."""
    from leadlens.sources.store import read_version, write_version
    write_version(checks, f"{target.rstrip('/')}/validation")
    stored = read_version(checks.sparkSession, f"{target.rstrip('/')}/validation")
    write_version(validation_tally(stored), f"{target.rstrip('/')}/validation_tally")
    return stored


def load_freshness(tables: dict[str, DataFrame], now: str = "2026-12-01 00:00:00",
                   incremental: tuple[str, ...] = ("application_stages",)) -> DataFrame:
    """Per target: rows held, key mark (incremental targets) and minutes since the last load."""
    out = None
    for name, df in tables.items():
        mark = F.max("id").cast("bigint") if name in incremental else F.lit(None).cast("bigint")
        part = df.agg(F.lit(name).alias("target"), F.count("*").alias("rows"),
                      mark.alias("last_value"), F.max("loaded_utc").alias("last_loaded"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn(
        "minutes_since_load",
        F.floor(elapsed_seconds(F.col("last_loaded"), ts_ntz(now)) / 60).cast("bigint"))


def summary_tables(staging: dict[str, DataFrame], model: dict[str, DataFrame]
                   ) -> dict[str, DataFrame]:
    """The funnels and the daily performance, from the model's facts and dates."""
    return {
        "application_funnel": application_funnel(model["stage_fact"]),
        "stage_funnel": stage_funnel(model["stage_fact"]),
        "daily_performance": daily_performance(
            model["application_fact"], staging["application_accepts"], model["date_dimension"],
            staging["affiliates"]),
    }


def model_tables(spark: SparkSession, staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every model table as a lazy DataFrame over the staging copies."""
    seed = stage_seed(spark)
    stages = staging["application_stages"]
    tables = {
        "stage_dim": seed_stage_dimension(existing_stage_dimension(stages), seed),
        "date_dimension": date_dimension(spark),
        "affiliate_dim": affiliate_dim(staging["affiliates"]),
        "lender_dim": lender_dim(staging["lender_tiers"]),
        "lead_dim": lead_dim(staging["leads"]),
        "application_fact": application_fact(staging["lead_applications"]),
        "accept_fact": accept_fact(staging["application_accepts"]),
        "stage_fact": stage_fact(stages, seed),
    }
    return tables | summary_tables(staging, tables)


# ---------------------------------------------------------------- jobs over a table folder

def _tables(spark, root):
    return Tables(spark, root)


def affiliate_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return affiliate_dim(_tables(spark, root).affiliates)


def lender_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return lender_dim(_tables(spark, root).lender_tiers)


def lead_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_dim(_tables(spark, root).leads)


def application_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return application_fact(_tables(spark, root).lead_applications)


def accept_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return accept_fact(_tables(spark, root).application_accepts)


def stage_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_fact(_tables(spark, root).application_stages, stage_seed(spark))


def seed_stage_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    stages = _tables(spark, root).application_stages
    return seed_stage_dimension(existing_stage_dimension(stages), stage_seed(spark))


def unknown_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_codes(_tables(spark, root).application_stages, stage_seed(spark))


def application_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return application_funnel(stage_fact_job(spark, root))


def stage_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_funnel(stage_fact_job(spark, root))


def daily_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return daily_performance(application_fact(t.lead_applications), t.application_accepts,
                             date_dimension(spark), t.affiliates)


def load_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return load_freshness({n: t.get(n) for n in ("leads", "lead_applications",
                                                 "application_accepts", "application_stages")})


def governed_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staging as governed projections of the sources (every column but the personal ones)."""
    from leadlens.sources.governed import governed_select
    t = _tables(spark, root)
    out = {}
    for name in ("leads", "lead_applications", "application_accepts", "application_stages",
                 "affiliates", "lender_tiers"):
        df = t.get(name)
        out[name] = governed_select(df, [c for c in df.columns if c not in PERSONAL_COLUMNS],
                                    where=name)
    return out


def validate_model_job(spark: SparkSession, root: str) -> DataFrame:
    """The checks of the model, stored with a tally of how many passed and failed."""
    from leadlens.session import run_folder
    staging = governed_staging(spark, root)
    return store_validation(validate_model(spark, staging, model_tables(spark, staging)),
                            run_folder(spark, "validation"))


SUMMARY_NAMES = ("application_funnel", "stage_funnel", "daily_performance")
MODEL_TABLE_NAMES = ("stage_dim", "date_dimension", "affiliate_dim", "lender_dim", "lead_dim",
                     "application_fact", "accept_fact", "stage_fact", *SUMMARY_NAMES)


def build_model(spark: SparkSession, staging: dict[str, DataFrame], model_root: str,
                stage_dim_table: str | None = None) -> DataFrame:
    """Write every model table as a new version, validate, and report row counts.

    Summaries are computed from the stored facts. The stage dimension is merged from its seed into the stored dimension (never
    deleting codes); validation results are stored beside the model.
    """
    from leadlens.sources.store import exists, read_version, replace_table
    tables = model_tables(spark, staging)
    dim_path = stage_dim_table or f"{model_root.rstrip('/')}/stage_dim"
    stored = (read_version(spark, dim_path) if exists(spark, dim_path)
              else existing_stage_dimension(staging["application_stages"]))
    tables["stage_dim"] = seed_stage_dimension(
        stored.unionByName(existing_stage_dimension(staging["application_stages"]))
              .groupBy("stage_id").agg(F.first("label", ignorenulls=True).alias("label"),
                                       F.first("funnel_order", ignorenulls=True).alias("funnel_order"),
                                       F.first("in_funnel", ignorenulls=True).alias("in_funnel")),
        stage_seed(spark))
    written = {}
    for name in MODEL_TABLE_NAMES:
        if name == SUMMARY_NAMES[0]:
            tables |= summary_tables(staging, written)
        written[name] = replace_table(tables[name], f"{model_root.rstrip('/')}/{name}")
    store_validation(validate_model(spark, staging, written), model_root)
    return spark.createDataFrame([(name, rows.count()) for name, rows in written.items()],
                                 "table_name string, rows bigint")


def warehouse_model_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract into fresh staging, build and validate the model, report table sizes."""
    from leadlens.session import run_folder
    from leadlens.sources.loads import staged_tables, staging_specs, warehouse_extract
    work = run_folder(spark, "warehouse")
    specs = staging_specs()
    warehouse_extract(spark, root, f"{work}/staging", specs)
    staging = staged_tables(spark, f"{work}/staging", specs)
    staging["lender_tiers"] = _tables(spark, root).lender_tiers
    return build_model(spark, staging, f"{work}/model")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOCAL = "timezone('Australia/Sydney', {c} AT TIME ZONE 'UTC')"

STAGE_FACT_SQL = f"""
WITH d AS (
  SELECT * FROM application_stages
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_utc) = 1
), seed(stage_id, stage_label, funnel_order, in_funnel) AS (VALUES
  (1, 'Received', 10, true), (2, 'Landed', 20, true), (3, 'AcceptedTC', 30, true),
  (4, 'RequireBankStatement', 40, true), (5, 'BankLinkLanded', 50, true),
  (6, 'BankUploadLanded', 50, true), (7, 'BankStatementExtracted', 60, true),
  (8, 'BeginSell', 70, true), (9, 'SellCompleted', 80, true), (10, 'Offer', 90, true),
  (11, 'OfferAccepted', 100, false), (12, 'Interstitial', 85, true), (13, 'Decline', 90, true),
  (14, 'DuplicateBankstatement', NULL, false), (15, 'RefreshBankStatement', NULL, false),
  (16, 'BankstatementRetry', NULL, false), (17, 'NoPrimaryIncomeSource', NULL, false))
SELECT d.id, lower(d.lead_application_id) AS application_id, d.affiliate_id, d.stage_id,
       d.date_created AS stage_utc, {_LOCAL.format(c="d.date_created")} AS stage_local,
       CAST(strftime({_LOCAL.format(c="d.date_created")}, '%Y%m%d') AS INTEGER) AS stage_date_key,
       d.loaded_utc, s.stage_label, CAST(s.funnel_order AS INTEGER) AS funnel_order, s.in_funnel
FROM d LEFT JOIN seed s USING (stage_id)
"""

UNKNOWN_CODES_SQL = """
WITH d AS (
  SELECT * FROM application_stages
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_utc) = 1
)
SELECT stage_id, count(*) AS events, count(DISTINCT lower(lead_application_id)) AS applications
FROM d WHERE stage_id IS NOT NULL AND stage_id NOT BETWEEN 1 AND 17
GROUP BY stage_id
"""

ACCEPT_FACT_SQL = f"""
SELECT lower(id) AS accept_id, lower(lead_application_id) AS application_id,
       lower(lead_id) AS lead_id, affiliate_id, lender_tier_id, date_created AS accepted_utc,
       {_LOCAL.format(c="date_created")} AS accepted_local,
       CAST(strftime({_LOCAL.format(c="date_created")}, '%Y%m%d') AS INTEGER) AS accepted_date_key
FROM application_accepts
"""

LEAD_DIM_SQL = f"""
SELECT lower(id) AS lead_id, city, state_code, date_created AS created_utc,
       {_LOCAL.format(c="date_created")} AS created_local,
       CAST(strftime({_LOCAL.format(c="date_created")}, '%Y%m%d') AS INTEGER) AS created_date_key
FROM leads
"""

AFFILIATE_DIM_SQL = """
SELECT id AS affiliate_id, name, display_name, affiliate_group_id AS group_id, group_name,
       is_internal_source AS is_internal, is_active, is_deleted,
       id IN (13, 144, 145, 162) AS is_test
FROM affiliates
"""

LOAD_FRESHNESS_SQL = """
WITH t AS (
  SELECT 'leads' AS target, count(*) AS rows, CAST(NULL AS BIGINT) AS last_value,
         max(loaded_utc) AS last_loaded FROM leads
  UNION ALL SELECT 'lead_applications', count(*), NULL, max(loaded_utc) FROM lead_applications
  UNION ALL SELECT 'application_accepts', count(*), NULL, max(loaded_utc) FROM application_accepts
  UNION ALL SELECT 'application_stages', count(*), max(id), max(loaded_utc) FROM application_stages
)
SELECT target, rows, last_value, last_loaded,
       CAST(floor(epoch(TIMESTAMP '2026-12-01 00:00:00' - last_loaded) / 60) AS BIGINT)
         AS minutes_since_load
FROM t
"""
