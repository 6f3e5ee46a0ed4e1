"""How lenders treat applications: whom each accepts, and what follows after one declines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import REACHED_STATUSES, TEST_AFFILIATES, TEST_LENDERS
from leadlens.functions.bands import band_by_metric
from leadlens.functions.stats import ratio
from leadlens.sources.tables import Tables

APPLICANT_TEXTS = ("state_code", "residential_status", "employment_status", "payment_frequency")
MIN_GROUP = 10


def reached_pings(pings: DataFrame) -> DataFrame:
    """Pings that reached a real lender, by application id in lower case; test traffic left out."""
    test_affiliate = F.coalesce(F.col("affiliate_id").isin(*TEST_AFFILIATES), F.lit(False))
    return (pings.where(F.col("status_id").isin(*REACHED_STATUSES) & ~F.col("lender_id").isin(*TEST_LENDERS)
                        & F.col("lead_application_id").isNotNull() & ~test_affiliate)
                 .withColumn("application_id", F.lower("lead_application_id")))


def lender_applicant_fit(pings: DataFrame, apps: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per (lender, attribute, value): applications reached and sold, and the lift over its average.

    Groups under ``min_group`` applications are withheld for privacy, but count in the
    lender's own average. An application counts once per lender, whatever its tiers.
    """
    per_lender = reached_pings(pings).groupBy("lender_id", "application_id").agg(
        F.max(F.col("status_id") == 1).alias("sold"))
    texts = [F.struct(F.lit(c).alias("attribute"), F.coalesce(
        F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("unknown")).alias("value")) for c in APPLICANT_TEXTS]
    loan = band_by_metric(F.lit("LoanAmount"), F.col("loan_amount").cast("double"))["band"]
    everyone = F.struct(F.lit(None).cast("string").alias("attribute"), F.lit(None).cast("string").alias("value"))
    facts = apps.select(F.lower("id").alias("application_id"), F.array(
        *texts, F.struct(F.lit("loan_amount").alias("attribute"), loan.alias("value")),
        everyone).alias("facts"))
    groups = (per_lender.join(facts, "application_id")
              .select("lender_id", "sold", F.explode("facts").alias("f"))
              .groupBy("lender_id", "f.attribute", "f.value")
              .agg(F.count("*").alias("reached"), F.count_if("sold").alias("sold")))
    acceptance = F.col("sold") / F.col("reached")
    overall = F.max(F.when(F.col("attribute").isNull(), acceptance)).over(Window.partitionBy("lender_id"))
    return (groups.withColumn("acceptance", acceptance).withColumn("lender_acceptance", overall)
                  .where(F.col("attribute").isNotNull() & (F.col("reached") >= min_group))
                  .select("lender_id", "attribute", "value", "reached", "sold", "acceptance",
                          "lender_acceptance",
                          ratio(F.col("acceptance"), F.col("lender_acceptance")).alias("lift")))


def after_decline(pings: DataFrame) -> DataFrame:
    """Per (declining lender, next lender): applications that went on, were bought, and their value.

    Each application's pings are first reduced to one row per lender, so its declines meet
    at most one row of each other lender. Only sold pings, for their value, are met one by one.
    """
    rows = reached_pings(pings).where("date_created is not null").select(
        "id", "application_id", "lender_id", "status_id", F.col("cost").cast("decimal(18,4)").alias("cost"),
        F.struct("date_created", "id").alias("moment"))

    def moment(pick, status: int | None = None) -> Column:
        return pick(F.col("moment") if status is None else F.when(F.col("status_id") == status,
                                                                  F.col("moment")))

    per = rows.groupBy("application_id", "lender_id").agg(
        moment(F.min, 2).alias("declined"), moment(F.max).alias("last_reached"),
        moment(F.max, 1).alias("last_sold"))
    declines = per.where("declined is not null and last_sold is null").select(
        "application_id", F.col("lender_id").alias("declined_by"), "declined")
    others = F.col("lender_id") != F.col("declined_by")
    later = (declines.join(per.drop("declined"), "application_id")
             .where(others & (F.col("last_reached") > F.col("declined")))
             .groupBy("declined_by", F.col("lender_id").alias("next_lender"))
             .agg(F.count("*").alias("reached"),
                  F.count_if(F.col("last_sold") > F.col("declined")).alias("bought")))
    value = (declines.join(rows.where("status_id = 1").dropDuplicates(["id"]), "application_id")
             .where(others & (F.col("moment") > F.col("declined")))
             .groupBy("declined_by", F.col("lender_id").alias("next_lender"))
             .agg(F.sum("cost").alias("value")))
    usual = per.groupBy(F.col("lender_id").alias("next_lender")).agg(
        (F.count("last_sold") / F.count("*")).alias("usual_acceptance"))
    totals = declines.groupBy("declined_by").agg(F.count("*").alias("declined"))
    return (later.join(value, ["declined_by", "next_lender"], "left").join(totals, "declined_by")
                 .join(usual, "next_lender")
                 .select("declined_by", "next_lender", "declined", "reached", "bought",
                         F.coalesce("value", F.lit(0)).cast("decimal(18,4)").alias("value"),
                         (F.col("bought") / F.col("reached")).alias("acceptance"), "usual_acceptance"))


# ---------------------------------------------------------------- reference SQL for tests

AFTER_DECLINE_SQL = """
WITH p AS (
  SELECT DISTINCT id, lower(lead_application_id) AS app, lender_id, status_id, cost, date_created
  FROM pings
  WHERE status_id IN (1, 2, 3) AND lender_id NOT IN (22, 24) AND date_created IS NOT NULL
    AND lead_application_id IS NOT NULL AND coalesce(affiliate_id, 0) NOT IN (13, 144, 145, 162)),
d AS (
  SELECT app, lender_id AS declined_by, min((date_created, id)) FILTER (status_id = 2) AS at
  FROM p GROUP BY ALL HAVING count_if(status_id = 2) > 0 AND count_if(status_id = 1) = 0),
usual AS (
  SELECT lender_id, count(DISTINCT app) FILTER (status_id = 1) / count(DISTINCT app) AS usual_acceptance
  FROM p GROUP BY ALL)
SELECT declined_by, p.lender_id AS next_lender,
       (SELECT count(*) FROM d AS x WHERE x.declined_by = d.declined_by) AS declined,
       count(DISTINCT app) AS reached, count(DISTINCT app) FILTER (status_id = 1) AS bought,
       coalesce(sum(cost) FILTER (status_id = 1), 0)::decimal(18,4) AS value,
       count(DISTINCT app) FILTER (status_id = 1) / count(DISTINCT app) AS acceptance,
       any_value(usual_acceptance) AS usual_acceptance
FROM d JOIN p USING (app) JOIN usual ON usual.lender_id = p.lender_id
WHERE p.lender_id <> declined_by AND (p.date_created, p.id) > d.at
GROUP BY ALL
"""

LENDER_APPLICANT_FIT_SQL = """
WITH p AS (
  SELECT lender_id, lower(lead_application_id) AS app, bool_or(status_id = 1) AS sold
  FROM pings
  WHERE status_id IN (1, 2, 3) AND lender_id NOT IN (22, 24)
    AND coalesce(affiliate_id, 0) NOT IN (13, 144, 145, 162)
  GROUP BY ALL),
j AS (SELECT p.*, a.* EXCLUDE (id) FROM p JOIN lead_applications a ON lower(a.id) = app),
own AS (SELECT lender_id, count_if(sold) / count(*) AS lender_acceptance FROM j GROUP BY ALL),
long AS (
  SELECT lender_id, sold, 'state_code' AS attribute, lower(trim(state_code)) AS value FROM j
  UNION ALL SELECT lender_id, sold, 'residential_status', lower(trim(residential_status)) FROM j
  UNION ALL SELECT lender_id, sold, 'employment_status', lower(trim(employment_status)) FROM j
  UNION ALL SELECT lender_id, sold, 'payment_frequency', lower(trim(payment_frequency)) FROM j
  UNION ALL SELECT lender_id, sold, 'loan_amount',
    CASE WHEN loan_amount < 1000 THEN '<1000' WHEN loan_amount < 2000 THEN '1000-2000'
         WHEN loan_amount < 3000 THEN '2000-3000' WHEN loan_amount < 5000 THEN '3000-5000'
         WHEN loan_amount IS NOT NULL THEN '5000+' END FROM j)
SELECT lender_id, attribute, coalesce(nullif(value, ''), 'unknown') AS value, count(*) AS reached,
       count_if(sold) AS sold, count_if(sold) / count(*) AS acceptance,
       any_value(lender_acceptance) AS lender_acceptance,
       count_if(sold) / count(*) / nullif(any_value(lender_acceptance), 0) AS lift
FROM long JOIN own USING (lender_id)
GROUP BY ALL HAVING count(*) >= 10
"""


# ---------------------------------------------------------------- jobs over a table folder

def lender_applicant_fit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lender_applicant_fit(t.pings, t.lead_applications)


def after_decline_job(spark: SparkSession, root: str) -> DataFrame:
    return after_decline(Tables(spark, root).pings)
