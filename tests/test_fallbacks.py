"""Rules for thin data: few norm days, missing bodies, empty lookups, refused columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.plans import warehouse
from leadlens.sources import reports


def test_bodiless_refetch_changes_nothing(spark, sf):
    log = spark.read.parquet(f"{sf}/report_fetches.parquet")
    good = log.where("kind = 'tiers' and status = 'ok' and complete and body is not null").orderBy(
        "fetch_id").limit(1)
    later = good.withColumn("body", F.lit(None).cast("string")).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("interval 1 day"))
    both = good.unionByName(later.withColumn("fetch_id", F.col("fetch_id") + 1))
    assert reports.tier_report(both).count() == reports.tier_report(good).count() > 0


def test_stage_share_beyond_the_column(spark):
    """One application received and 101 landed give a share that doesn't fit."""
    facts = spark.createDataFrame(
        [(1, 1, 1, "a", 10, "Received", True)]
        + [(1, 1, 2, f"b{i}", 20, "Landed", True) for i in range(101)],
        "stage_date_key int, affiliate_id int, stage_id int, application_id string, "
        "funnel_order int, stage_label string, in_funnel boolean")
    got = {r["stage_id"]: r["pct_of_stage1"] for r in warehouse.stage_funnel(facts).collect()}
    assert got == {1: 100, 2: None}
