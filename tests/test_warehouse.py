import pytest
from pyspark.sql import functions as F

from leadlens.plans import warehouse as w
from tests.oracle import assert_same


@pytest.mark.parametrize("fn,sql", [
    (w.stage_fact_job, w.STAGE_FACT_SQL),
    (w.unknown_codes_job, w.UNKNOWN_CODES_SQL),
    (w.accept_fact_job, w.ACCEPT_FACT_SQL),
    (w.lead_dim_job, w.LEAD_DIM_SQL),
    (w.affiliate_dim_job, w.AFFILIATE_DIM_SQL),
    (w.load_freshness_job, w.LOAD_FRESHNESS_SQL),
])
def test_model_matches_sql(spark, sf, odd, fn, sql):
    assert_same(fn(spark, sf), sql, sf)
    assert_same(fn(spark, odd), sql, odd)


def test_daylight_saving_switch(spark):
    # invented leads either side of the 2026-10-04 switch from +10 to +11
    rows = [("A", "2026-10-03 15:59:59"), ("B", "2026-10-03 16:00:00")]
    df = spark.createDataFrame(rows, "id string, ts string").select(
        "id", F.col("ts").cast("timestamp_ntz").alias("date_created"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("state_code"))
    got = {r.lead_id: str(r.created_local) for r in w.lead_dim(df).collect()}
    assert got == {"a": "2026-10-04 01:59:59", "b": "2026-10-04 03:00:00"}


def test_second_accept_raises_events_only(spark):
    import datetime as dt
    apps = spark.createDataFrame(
        [("APP1", "L1", 5, None, None, 1000.0, 2000.0, dt.datetime(2026, 11, 2, 1))],
        "id string, lead_id string, affiliate_id int, state_code string, post_code string, "
        "monthly_income double, loan_amount double, date_created timestamp_ntz") \
        .withColumn("monthly_income", F.col("monthly_income").cast("decimal(18,4)")) \
        .withColumn("loan_amount", F.col("loan_amount").cast("decimal(18,4)"))
    accepts = spark.createDataFrame([("app1",), ("App1",)], "lead_application_id string")
    affs = spark.createDataFrame([(5, "A", False)], "id int, name string, is_internal_source boolean")
    r = w.daily_performance(w.application_fact(apps), accepts, w.date_dimension(spark), affs).first()
    assert (r.applications, r.sold, r.accept_events, float(r.sold_pct)) == (1, 1, 2, 100.0)
    assert float(w.application_fact(apps).first().loan_to_income) == 2.0
