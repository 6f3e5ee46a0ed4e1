"""Sales seen from the application: which source knows them, and who applies again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.time import local_time
from leadlens.sources.store import write_version
from leadlens.sources.tables import Tables


def match_sales(accepts: DataFrame, pings: DataFrame) -> DataFrame:
    """Per application with a sale in either source: outcome, first local day, counts and value.

    Both sources are stacked and grouped once on the application id, whatever its
    case. Repeated pings are whole copies, so they collapse after the sold ones
    are picked.
    """
    accepted, sold = F.col("side") == "accept", F.col("side") == "ping"
    a = accepts.select(F.lit("accept").alias("side"),
                       F.lower("lead_application_id").alias("application_id"), "lender_tier_id",
                       local_time("date_created").alias("at"),
                       F.lit(None).cast("decimal(18,4)").alias("cost"))
    p = pings.where("status_id = 1").dropDuplicates(["id"]).select(
        F.lit("ping").alias("side"), F.lower("lead_application_id").alias("application_id"),
        "lender_tier_id", F.col("date_created").alias("at"),
        F.col("cost").cast("decimal(18,4)").alias("cost"))
    per = (a.unionByName(p).where("application_id is not null").groupBy("application_id").agg(
        F.count_if(accepted).alias("accept_events"), F.count_if(sold).alias("sold_pings"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(18,4)").alias("value"),
        F.to_date(F.min("at")).alias("local_date"),
        F.collect_set(F.when(accepted, F.col("lender_tier_id"))).alias("accept_tiers"),
        F.collect_set(F.when(sold, F.col("lender_tier_id"))).alias("ping_tiers")))
    outcome = (F.when(F.col("sold_pings") == 0, "accept_only")
                .when(F.col("accept_events") == 0, "ping_only")
                .when(F.arrays_overlap("accept_tiers", "ping_tiers"), "match")
                .otherwise("other_tier"))
    return per.select("application_id", "local_date", outcome.alias("outcome"), "accept_events",
                      "sold_pings", "value")


def sale_match(matched: DataFrame) -> DataFrame:
    """Per (first local day, outcome): applications, their accepts, sold pings and value."""
    return matched.groupBy("local_date", "outcome").agg(
        F.count("*").alias("applications"), F.sum("accept_events").alias("accept_events"),
        F.sum("sold_pings").alias("sold_pings"),
        F.sum("value").cast("decimal(18,4)").alias("value"))


def repeat_applicants(apps: DataFrame, accepts: DataFrame) -> DataFrame:
    """Per (attempt, sold before): sold rate, return, affiliate switching and days between.

    A person is a lead id, whatever its case. Applications without a lead or a time
    have no place in a sequence and are left out.
    """
    sold = accepts.select(F.lower("lead_application_id").alias("application_id"),
                          F.lit(True).alias("sold")).distinct()
    rows = (apps.where("lead_id is not null and date_created is not null")
                .select(F.lower("id").alias("application_id"), F.lower("lead_id").alias("person"),
                        "affiliate_id", "date_created")
                .join(sold, "application_id", "left")
                .withColumn("sold", F.coalesce("sold", F.lit(False))))
    person = Window.partitionBy("person").orderBy("date_created", "application_id")
    earlier = person.rowsBetween(Window.unboundedPreceding, -1)
    micros = F.unix_micros(F.col("date_created").cast("timestamp"))
    placed = rows.select(
        F.row_number().over(person).alias("attempt"), "sold",
        F.coalesce(F.max("sold").over(earlier), F.lit(False)).alias("sold_before"),
        F.lead(F.lit(True), 1, False).over(person).alias("returned"),
        (F.lag("affiliate_id").over(person) != F.col("affiliate_id")).alias("switched"),
        ((micros - F.lag(micros).over(person)) / 86_400_000_000).alias("days"))
    return placed.groupBy("attempt", "sold_before").agg(
        F.count("*").alias("applications"), F.count_if("sold").alias("sold"),
        (F.count_if("sold") / F.count("*")).alias("sold_rate"),
        F.count_if("returned").alias("returned"), F.count_if("switched").alias("switched"),
        F.avg("days").alias("mean_days"))


# ---------------------------------------------------------------- jobs over a table folder

def sale_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day and outcome; the unmatched applications are stored for review."""
    from leadlens.session import run_folder
    t = Tables(spark, root)
    matched = match_sales(t.application_accepts, t.pings)
    write_version(matched.where("outcome in ('accept_only', 'ping_only')"),
                  f"{run_folder(spark, 'sale_match')}/unmatched")
    return sale_match(matched)


def repeat_applicants_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repeat_applicants(t.lead_applications, t.application_accepts)
