"""A privacy-safe table of applications for analysts, under keyed pseudonyms."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.constants import REACHED_STATUSES
from leadlens.plans.warehouse import application_fact, application_funnel, stage_fact, stage_seed
from leadlens.sources.store import replace_table
from leadlens.sources.tables import Tables

SECRET_VARIABLE = "LEADLENS_EXPORT_SECRET"
# Stands in where no secret is set, for trials only: anyone can rebuild keys made under it.
TRIAL_SECRET = "test-secret"
BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_hash(spark: SparkSession, secret: str):
    """A function from a text column to its HMAC-SHA-256 under ``secret``, as lower-case hex.

    The padded key is looked up from a one-row table while the query runs. Plans, and the
    logs that hold them, show only that table's column names.
    """
    import hashlib
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))],
                                 "inner_pad binary, outer_pad binary")
    inner, outer = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()

    def keyed(text: Column) -> Column:
        digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
        return F.sha2(F.concat(outer, digest), 256)
    return keyed


def analyst_export(apps: DataFrame, stages: DataFrame, pings: DataFrame, accepts: DataFrame,
                   secret: str) -> DataFrame:
    """One row per application: pseudonyms, state, loan, funnel depth, lenders reached and sale.

    Pings and accepts are counted per application before they are joined. Ids match
    whatever their case, and leave only as keyed hashes.
    """
    spark = apps.sparkSession
    keyed = keyed_hash(spark, secret)
    per_lender = (pings.select("id", F.lower("lead_application_id").alias("application_id"), "lender_id",
                               "status_id", "cost")
                       .where("application_id is not null").dropDuplicates(["id"])
                       .groupBy("application_id", "lender_id").agg(
                           F.max(F.col("status_id").isin(*REACHED_STATUSES)).alias("reached"),
                           F.sum(F.when(F.col("status_id") == 1, F.col("cost"))).alias("value")))
    known = F.col("lender_id").isNotNull()
    offers = per_lender.groupBy("application_id").agg(
        F.count_if(known).alias("lenders_offered"),
        F.count_if(known & F.col("reached")).alias("lenders_reached"), F.sum("value").alias("sale_value"))
    sales = (accepts.select(F.lower("lead_application_id").alias("application_id"))
                    .groupBy("application_id").agg(F.count("*").alias("accepts")))
    depth = application_funnel(stage_fact(stages, stage_seed(spark))).select("application_id",
                                                                            "deepest_order")
    state = F.upper(F.trim("state_code"))
    rows = application_fact(apps)
    for side in (depth, offers, sales):
        rows = rows.join(side, "application_id", "left")
    return rows.select(
        keyed(F.col("application_id")).alias("application_key"), keyed(F.col("lead_id")).alias("lead_key"),
        "created_date_key", "affiliate_id", F.nullif(state, F.lit("")).alias("state_code"),
        F.col("loan_amount").cast("decimal(18,4)").alias("loan_amount"),
        F.col("monthly_income").cast("decimal(18,4)").alias("monthly_income"), "deepest_order",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("lenders_offered", "lenders_reached")],
        F.coalesce("sale_value", F.lit(0)).cast("decimal(18,4)").alias("sale_value"),
        F.coalesce("accepts", F.lit(0).cast("bigint")).alias("accepts"))


def analyst_export_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the export, replacing the last one in ``store`` whole, and returns it.

    The secret comes from the environment variable LEADLENS_EXPORT_SECRET.
    """
    from leadlens.session import run_folder
    t = Tables(spark, root)
    export = analyst_export(t.lead_applications, t.application_stages, t.pings, t.application_accepts,
                            os.environ.get(SECRET_VARIABLE) or TRIAL_SECRET)
    return replace_table(export, f"{store or run_folder(spark, 'analyst_export')}/applications")
