"""The movers digest: who is in it, in which order, and with which figures."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import digest

ROLLUP = ("lender_id int, business_date date, lender_name string, processed bigint, sent bigint, "
          "accepted bigint, redirect bigint, revenue double, commission double, profit double")


def _rollup(spark, lenders):
    """21 earlier and 7 recent days; each lender has (accepted before, accepted now, revenue)."""
    return spark.createDataFrame([
        (i, dt.date(2026, 11, 1) + dt.timedelta(days=d), "L", 100, 60, now if d >= 21 else before, 0,
         revenue, 0.0, 0.0) for i, (before, now, revenue) in lenders.items() for d in range(28)],
        ROLLUP)


def test_lenders_pairs_and_weeks_are_ranked_by_money(spark):
    rollup = _rollup(spark, {1: (30, 10, 5.0), 2: (30, 10, 9.0), 3: (30, 31, 100.0),
                             4: (30, 33, 1.0), 5: (30, 30, 50.0)})
    tiers = spark.createDataFrame(
        [(1, 10 + i, 50, float(i // 2)) for i in range(6)] + [(9, 90, 50, 99.0)],
        "lender_id int, lender_tier_id int, processed bigint, revenue double")
    pairs = spark.createDataFrame(
        [(1, 7, 1, 50.0, 0.1, 0.2, -0.5, True, True), (1, 8, 2, 60.0, 0.3, 0.2, 0.5, False, True),
         (1, 9, 3, 70.0, 0.3, 0.2, 0.5, False, False), (2, 7, 1, 80.0, 0.2, 0.2, 0.0, False, True)],
        "lender_id int, affiliate_id int, rank int, value double, current double, baseline double, "
        "change double, flag boolean, enough boolean")
    mix = spark.createDataFrame(
        [("lender", 1, "Age", "65+", 0.2, 0.1, 1.0, 1), ("lender", 2, "Age", "65+", 0.1, 0.4, -0.75, -1),
         ("tier", 10, "Age", "65+", 0.2, 0.1, 1.0, 1), ("lender", 3, "Age", "65+", 0.1, 0.1, 0.0, 0)],
        "buyer_kind string, buyer_id int, metric string, band string, current double, "
        "baseline double, change double, shift int")
    revenue = {1: [1000.0] * 3 + [900.0], 2: [10.0] * 3 + [0.0], None: [5.0] * 3 + [8.0]}
    weeks = spark.createDataFrame(
        [(i, w + 1, r[w], r[3] - r[0], r[3] / r[0] - 1) for i, r in revenue.items() for w in range(4)],
        "lender_id int, week int, revenue double, revenue_gap double, revenue_change double")
    profiles = spark.createDataFrame([(1, "A", None, "direct")],
                                     "lender_id int, brand string, company string, lender_type string")
    found = digest.movers_digest(rollup, tiers, pairs, mix, weeks, profiles)
    rows = found.orderBy("section", "rank", "lender_id", "measure").collect()

    def listed(section, *columns):
        return [tuple(r[c] for c in columns) for r in rows if r.section == section]

    assert [i for _, i in dict.fromkeys(listed("flagged", "rank", "lender_id"))] == [2, 1]
    assert len(listed("flagged", "measure")) == 6  # three measures each
    assert [i for _, i in dict.fromkeys(listed("mover", "rank", "lender_id"))] == [3, 4, 5]
    assert listed("tier", "lender_id", "item_id", "value") == [
        (1, 14, 2.0), (1, 15, 2.0), (1, 12, 1.0), (1, 13, 1.0)]
    assert listed("pair", "rank", "item_id", "value") == [(1, 8, 60.0), (2, 7, 50.0)]
    assert listed("mix", "lender_id", "measure", "change") == [(1, "Age", 1.0), (2, "Age", -0.75)]
    # A large lender's small fall costs more than a tiny lender's end.
    assert listed("fall", "lender_id", "value", "current", "baseline") == [
        (1, -100.0, 900.0, 1000.0), (2, -10.0, 0.0, 10.0)]
    assert listed("rise", "lender_id", "value") == [(None, 3.0)]
    assert {r.brand for r in rows if r.lender_id == 1} == {"A"}


def test_digest_of_the_tables(spark, sf):
    found = digest.movers_digest_job(spark, sf)
    keys = ["section", "lender_id", "item_id", "measure", "band"]
    most = {r.section: r["max(rank)"] for r in found.groupBy("section").agg(F.max("rank")).collect()}
    assert found.count() == found.select(*keys).distinct().count() > 0
    assert most["mover"] <= 8 and most["tier"] <= 4 and most.get("pair", 0) <= 20
