import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import mapping as m
from leadlens.plans import trends as t

START = dt.date(2026, 11, 2)


def _rollup(spark, days):
    rows = []
    for i, (acc, sent) in enumerate(days):
        rows.append((5, START + dt.timedelta(days=i), "L", 100, sent, acc, 0, 0.0, 0.0, 0.0))
    return spark.createDataFrame(rows, "lender_id int, business_date date, lender_name string, "
                                       "processed bigint, sent bigint, accepted bigint, "
                                       "redirect bigint, revenue double, commission double, "
                                       "profit double")


def test_rate_drop_is_flagged(spark):
    out = t.lender_trends(_rollup(spark, [(24, 60)] * 21 + [(12, 60)] * 7))
    r = out.where(F.col("measure") == "acceptance").first()
    assert abs(r.change + 0.5) < 1e-9 and r.enough and r.flag and r.z < -2
    assert abs(r.current - 0.2) < 1e-9 and abs(r.baseline - 0.4) < 1e-9


def test_small_samples_are_not_enough(spark):
    r = t.lender_trends(_rollup(spark, [(2, 4)] * 3 + [(0, 4)] * 7)).where(
        F.col("measure") == "acceptance").first()
    assert not r.enough and not r.flag and r.z is None
    r = t.lender_trends(_rollup(spark, [(800, 2000)] + [(770, 2000)] * 7)).where(
        F.col("measure") == "acceptance").first()
    assert r.enough and not r.flag


def _tier_rows(spark, series):
    rows = []
    for tier, per_day in series.items():
        for i, (offered, bought, revenue) in enumerate(per_day):
            d = dt.date(2026, 10, 26) + dt.timedelta(days=i)
            rows.append((d, "tier", tier, f"T{tier}", 0, offered, offered, bought, 0, 0,
                         0.0, 0.0, 0.0, revenue, 0.0, 0.0, 0.0))
    return spark.createDataFrame(rows, "business_date date, row_kind string, lender_tier_id int, "
                                       "name string, ignored bigint, processed bigint, sent bigint, "
                                       "accepted bigint, blacklist bigint, redirect bigint, "
                                       "conversion_rate double, earning_per_lead double, "
                                       "extra_income double, revenue double, commission double, "
                                       "profit double, blacklist_price double")


def test_tier_events_and_weeks(spark):
    steady = [(80, 4, 100.0)] * 35
    began = [(0, 0, 0.0)] * 30 + [(50, 2, 60.0)] * 5
    silent = [(80, 4, 100.0)] * 25 + [(0, 0, 0.0)] * 10
    stopped = [(80, 1, 100.0)] * 28 + [(80, 0, 0.0)] * 7
    rows = _tier_rows(spark, {1: steady, 2: began, 3: silent, 4: stopped})
    tiers = spark.createDataFrame([(1, "a", 15, "L15"), (2, "b", 15, "L15"), (3, "c", 16, "L16"),
                                   (4, "d", 17, "L17")], "id int, name string, lender_id int, "
                                                         "lender_name string")
    ev = {r.lender_tier_id: r for r in t.tier_events(rows, tiers).collect()}
    assert 1 not in ev
    assert ev[2].event == "new" and ev[2].since == dt.date(2026, 11, 25)
    assert ev[3].event == "quiet" and ev[3].offered_per_day == 80 and ev[3].since == dt.date(2026, 11, 20)
    assert ev[4].event == "stopped" and ev[4].offered_last_7 == 560
    weeks = {(r.lender_id, r.week): r for r in t.lender_weeks(rows, tiers).collect()}
    assert abs(weeks[(16, 4)].revenue_change + 1.0) < 1e-9
    days = t.tier_days(rows, tiers)
    assert days.count() == 4 * 28


def test_pair_drilldown_worked_case(spark):
    rows = []
    for i in range(14):
        d = START + dt.timedelta(days=i)
        rows += [(d, 30, 18, 0, 80, 0.0), (d, 30, 18, 2, 15, 0.0), (d, 30, 18, 1, 5, 250.0)]
    df = spark.createDataFrame(rows, "business_date date, affiliate_id int, lender_id int, "
                                     "status_id int, pings bigint, cost double") \
        .withColumn("cost", F.col("cost").cast("decimal(18,2)"))
    r = t.pair_drilldown(df).first()
    assert (r.offered, r.passed, r.sold, float(r.value)) == (1400, 280, 70, 3500.0)
    assert abs(r.current - 0.25) < 1e-9 and r.share == 1.0 and r.rank == 1


def test_paid_acquisition_uses_row_sums(spark):
    rows = [(START, "internal", "affiliate", "A (30)", 30, 1830.0, 4281.99687, 100.0)]
    df = spark.createDataFrame(rows, "business_date date, source string, row_kind string, "
                                     "name string, affiliate_id int, revenue double, "
                                     "adword_spent double, profit double")
    out = {r.measure: r for r in t.paid_acquisition(df).collect()}
    assert abs(out["roas"].current - 1830 / 4281.99687) < 1e-12


def test_consensus_worked_case(spark):
    resolved = spark.createDataFrame(
        [(1, "A", "Co", "direct"), (1, "A", None, "network"), (1, "B", "Co", None)],
        "lender_id int, brand string, company string, lender_type string")
    r = m.consensus_profile(resolved).first()
    assert (r.brand, r.company, r.lender_type) == ("A", "Co", None)


def test_mapping_audit(spark):
    # invented analyst edits
    at = lambda h: dt.datetime(2026, 11, 1, h)
    edits = spark.createDataFrame([
        (1, 101, 9, " Acme ", None, "Direct", None, "ann", at(1)),
        (2, 101, 9, "Acme", None, None, None, "bob", at(2)),
        (3, 101, 9, "", None, None, None, "bob", at(3)),
        (4, 101, 9, "X", None, "bank", None, "bob", at(4)),
        (5, None, 9, "Wide", "  ", "network", None, "cy", at(5)),
    ], "edit_id bigint, lender_tier_id int, lender_id int, brand string, company string, "
       "lender_type string, notes string, updated_by string, updated_at timestamp_ntz")
    tiers = spark.createDataFrame([(101, 9), (102, 9), (103, 8)], "id int, lender_id int")
    audit, mapping = m.tier_mapping_admin(edits, tiers)
    got = sorted((r.edit_id, r.lender_tier_id, r.field, r.before, r.after) for r in audit.collect())
    assert got == [(1, 101, "brand", None, "Acme"), (1, 101, "lender_type", None, "direct"),
                   (3, 101, "brand", "Acme", None),
                   (5, 101, "brand", None, "Wide"), (5, 101, "lender_type", "direct", "network"),
                   (5, 102, "brand", None, "Wide"), (5, 102, "lender_type", None, "network")]
    final = {r.lender_tier_id: r for r in mapping.collect()}
    assert final[101].brand == "Wide" and final[101].updated_by == "cy" and 103 not in final
