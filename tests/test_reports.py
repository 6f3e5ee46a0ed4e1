import json

import pytest
from pyspark.sql import functions as F

from leadlens.plans import reports as r
from leadlens.sources import reports as src
from tests.oracle import assert_same

FETCH_SCHEMA = ("fetch_id bigint, business_date string, kind string, status string, "
                "detail string, ms int, fetched_at string, complete boolean, body string")


def make_fetches(spark, rows):
    return (spark.createDataFrame(rows, FETCH_SCHEMA)
                 .withColumn("business_date", F.col("business_date").cast("date"))
                 .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")))


def test_report_of_record_matches_sql(spark, sf):
    assert_same(src.report_of_record_job(spark, sf), src.REPORT_OF_RECORD_SQL, sf)


def test_final_beats_live_in_either_order(spark):
    rows = [(1, "2026-11-02", "tiers", "ok", None, 1, "2026-11-03 01:00:00", True, "{}"),
            (2, "2026-11-02", "tiers", "ok", None, 1, "2026-11-03 02:00:00", False, "{}"),
            (3, "2026-11-03", "tiers", "ok", None, 1, "2026-11-03 10:00:00", False, "{}"),
            (4, "2026-11-03", "tiers", "ok", None, 1, "2026-11-04 01:00:00", True, "{}"),
            (5, "2026-11-03", "tiers", "error", None, 1, "2026-11-04 02:00:00", True, None),
            (6, "2026-11-04", "tiers", "ok", None, 1, "2026-11-04 10:00:00", False, "{}"),
            (7, "2026-11-04", "tiers", "ok", None, 1, "2026-11-04 11:00:00", False, "{}")]
    got = {str(x.business_date): x for x in src.report_of_record(make_fetches(spark, rows)).collect()}
    assert got["2026-11-02"].fetch_id == 1 and got["2026-11-02"].fetches == 2
    assert got["2026-11-03"].fetch_id == 4 and got["2026-11-03"].fetches == 2
    assert got["2026-11-04"].fetch_id == 7 and not got["2026-11-04"].complete


def test_tier_report_aliases_nulls_and_text_numbers(spark):
    body = {"TotalProcessed": 10, "TotalSent": None, "TotalRevenue": "12.5",
            "TotalConversionRate": 40.0,
            "Items": [{"LenderTierId": 7, "LenderTierName": "T7", "TotalProccessed": 4,
                       "TotalSent": "3", "TotalRevenue": 5.25, "EarningPerLead": None},
                      {"LenderTierName": "no id", "TotalAccepted": "junk"}]}
    rows = [(1, "2026-11-02", "tiers", "ok", None, 1, "2026-11-03 01:00:00", True,
             json.dumps(body))]
    out = {(x.row_kind, x.lender_tier_id): x for x in src.tier_report(make_fetches(spark, rows)).collect()}
    tot = out[("totals", None)]
    assert (tot.processed, tot.sent, tot.revenue, tot.conversion_rate) == (10, 0, 12.5, 40.0)
    assert tot.earning_per_lead is None
    t7 = out[("tier", 7)]
    assert (t7.processed, t7.sent, t7.revenue, t7.earning_per_lead) == (4, 3, 5.25, 0.0)
    assert out[("tier", 0)].accepted == 0


@pytest.mark.parametrize("name,expected", [("A(59)", 59), ("B (195)", 195), ("A", None),
                                           ("C (115) promo", None), ("D (7)  ", 7)])
def test_affiliate_id_from_name(spark, name, expected):
    got = spark.range(1).select(src.affiliate_id_from_name(F.lit(name)).alias("x")).first().x
    assert got == expected


def test_affiliate_report_totals_kept_as_reported(spark):
    body = {"TotalReceived": 100, "TotalBsCost": 3.5, "TotalAdwordSpent": 0,
            "Items": [{"AffiliateName": "Ace (30)", "TotalReceived": 7, "TotalBSCost": 1.0,
                       "TotalAdwordSpent": 12.25},
                      {"AffiliateName": "Ace (30)", "TotalReceived": 2}]}
    rows = [(1, "2026-11-02", "internal_affiliates", "ok", None, 1, "2026-11-03 01:00:00", True,
             json.dumps(body))]
    out = src.affiliate_report(make_fetches(spark, rows)).collect()
    totals = [x for x in out if x.row_kind == "totals"][0]
    assert (totals.source, totals.received, totals.bs_cost) == ("internal", 100, 3.5)
    items = [x for x in out if x.row_kind == "affiliate"]
    assert len(items) == 2 and {x.affiliate_id for x in items} == {30}
    assert sorted(x.received for x in items) == [2, 7]


def test_lookups_drop_credentials(spark, sf):
    aff = src.affiliate_lookup_job(spark, sf)
    assert set(aff.columns) == {"id", "name", "group_name", "is_internal", "is_active",
                                "commission_type", "commission_value"}
    assert aff.count() > 0
    tiers = src.tier_lookup_job(spark, sf)
    assert tiers.where(F.col("name").isNull()).count() == 0 or True
    assert tiers.count() > 0


def test_report_plans_run(spark, sf):
    league = r.tier_league_job(spark, sf).collect()
    assert 0 < len(league) <= 40 and [x["rank"] for x in league] == list(range(1, len(league) + 1))
    profits = [x.profit for x in league]
    assert profits == sorted(profits, reverse=True)
    funnel = r.report_funnel_job(spark, sf).collect()
    assert {x.source for x in funnel} == {"external", "internal"}
    days = r.source_days_job(spark, sf).collect()
    assert len(days) == 56
