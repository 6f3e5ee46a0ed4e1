import pytest
from pyspark.sql import functions as F

from leadlens.plans import pings as p
from tests.oracle import assert_same

PING_SCHEMA = ("id bigint, lead_id string, lead_application_id string, affiliate_id int, "
               "lender_id int, lender_tier_id int, status_id int, cost double, "
               "date_created string")


def make_pings(spark, rows):
    return (spark.createDataFrame(rows, PING_SCHEMA)
                 .withColumn("date_created", F.col("date_created").cast("timestamp_ntz"))
                 .withColumn("cost", F.col("cost").cast("decimal(18,4)")))


@pytest.mark.parametrize("fn,sql", [
    (p.pings_by_tier_job, p.PINGS_BY_TIER_SQL),
    (p.ping_day_totals_job, p.PING_DAY_TOTALS_SQL),
    (p.pings_by_affiliate_job, p.PINGS_BY_AFFILIATE_SQL),
    (p.pings_by_pair_job, p.PINGS_BY_PAIR_SQL),
    (p.hourly_leads_job, p.HOURLY_LEADS_SQL),
    (p.hourly_sales_job, p.HOURLY_SALES_SQL),
    (p.hourly_filtered_job, p.HOURLY_FILTERED_SQL),
    (p.status_mix_job, p.STATUS_MIX_SQL),
])
def test_rollups_match_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sql, sf)


def test_rollups_match_sql_on_odd_rows(spark, odd):
    assert_same(p.hourly_leads_job(spark, odd), p.HOURLY_LEADS_SQL, odd)
    assert_same(p.pings_by_tier_job(spark, odd), p.PINGS_BY_TIER_SQL, odd)


def test_tier_rollup_worked_case(spark):
    rows = [(1, "L1", "A1", 5, 12, 10162, 0, 82.0, "2026-11-02 09:00:00"),
            (2, "L1", "A1", 5, 13, 10163, 1, 40.0, "2026-11-02 09:05:00"),
            (3, "L2", "A2", 5, 12, 10162, 0, 1.5, "2026-11-02 09:10:00"),
            (3, "L2", "A2", 5, 12, 10162, 0, 1.5, "2026-11-02 09:10:00")]
    df = make_pings(spark, rows)
    got = {(r.lender_id, r.lender_tier_id, r.status_id): r for r in p.pings_by_tier(df).collect()}
    r = got[(12, 10162, 0)]
    assert (r.pings, r.applications, float(r.cost)) == (2, 2, 83.5)
    day = p.ping_day_totals(df).collect()[0]
    assert (day.pings, day.leads, day.applications) == (3, 2, 2)
    assert "lead_id" not in p.pings_by_tier(df).columns


def test_hourly_worked_case(spark):
    rows = [(1, "A", "a", 7, 15, 1, 0, 10.0, "2026-11-02 09:10:00"),
            (2, "A", "a", 7, 15, 1, 1, 30.0, "2026-11-02 10:05:00"),
            (3, "a", "a", 7, 15, 1, 1, 0.0, "2026-11-02 10:06:00"),
            (4, "B", "b", 7, 15, 1, 2, 5.0, "2026-11-02 10:30:00"),
            (5, "C", "c", 7, 15, 1, 4, 5.0, "2026-11-02 22:26:41"),
            (6, "D", "d", 7, 15, 1, 4, 5.0, None)]
    df = make_pings(spark, rows)
    leads = {r.hour: r for r in p.hourly_leads(df).collect()}
    assert sum(r.leads for r in leads.values()) == 3
    assert leads[9].sold_leads == 1 and leads[9].leads == 1
    sales = p.hourly_sales(df).collect()
    assert sum(r.reached for r in sales) == 3
    assert sum(r.sold for r in sales) == 2
    assert float(sum(r.value for r in sales)) == 30
    assert str(sales[0].as_of) == "2026-11-02 22:26:00"
    assert p.hourly_filtered(df).collect()[0].filtered == 1
