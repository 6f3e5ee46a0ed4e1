import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import checks, lines, pings, reports, trends


def test_seven_day_points(spark):
    first = dt.date(2026, 11, 1)
    days = [(1, first + dt.timedelta(days=i), 150 if i < 6 else 0, 300 if i < 6 else 3)
            for i in range(10)]
    daily = spark.createDataFrame(days, "lender_id int, business_date date, sold long, sent long")
    points = lines.rolling_sums(daily, daily.select("lender_id").distinct(), ["sold", "sent"])
    got = {r.business_date.day: (r.sold, r.sent) for r in points.collect()}
    assert sorted(got) == [7, 8, 9, 10] and got[7] == (900, 1803)
    few = daily.where("business_date < '2026-11-07'")
    assert lines.rolling_sums(few, few.select("lender_id").distinct(), ["sold"]).count() == 0


def test_last_points_are_current_values(spark, sf):
    found = lines.trend_lines_job(spark, sf).collect()
    last = {}
    for r in sorted(found, key=lambda r: r.business_date):
        last[r.section, r.entity_id, r.partner_id, r.measure] = r.value
    assert {k[0] for k in last} == {"lender", "external", "internal", "pair", "paid"}
    want = {("lender", r.lender_id, None, r.measure): r.current
            for r in trends.lender_trends_job(spark, sf).collect()}
    want |= {("external", r.affiliate_id, None, r.measure): r.current
             for r in trends.affiliate_trends_job(spark, sf).collect()}
    for r in trends.pair_drilldown_job(spark, sf).collect():
        want["pair", r.lender_id, r.affiliate_id, "acceptance"] = r.current
        want["pair", r.lender_id, r.affiliate_id, "sold"] = r.sold_pace
    for key, value in want.items():
        assert (value is None) == (last[key] is None), key
        assert value is None or abs(value - last[key]) < 1e-9, key


def test_range_report_of_more_days_than_asked(spark):
    daily = spark.createDataFrame([(dt.date(2026, 11, i), 10, 5, 50.0) for i in range(1, 6)],
                                  "business_date date, sent long, accepted long, revenue double")
    body = '{"TotalSent": %d, "TotalAccepted": %d, "TotalRevenue": null}'
    ranges = spark.createDataFrame(
        [(1, dt.date(2026, 11, 1), dt.date(2026, 11, 5), "ok", body % (60, 30)),
         (2, dt.date(2026, 11, 1), dt.date(2026, 11, 5), "ok", body % (50, 25)),
         (3, dt.date(2026, 11, 1), dt.date(2026, 11, 6), "ok", body % (50, 25)),
         (4, dt.date(2026, 11, 1), dt.date(2026, 11, 5), "error", None)],
        "range_fetch_id long, start_date date, end_date date, status string, body string")
    rows = {(r.range_fetch_id, r.figure): r
            for r in checks.range_additivity(ranges, daily).collect()}
    assert len(rows) == 9 and rows[1, "revenue"].ratio is None
    assert round(rows[1, "sent"].ratio, 4) == 0.8333
    assert [rows[i, "sent"].verdict for i in (1, 2, 3)] == ["mismatch", "match", "incomplete"]
    assert rows[3, "sent"].missing_days == 1


def test_tier_totals_add_up_to_their_lenders(spark, sf):
    per = reports.lender_tier_totals_job(spark, sf).groupBy("lender_id").agg(F.sum("processed"))
    whole = reports.lender_rollup_job(spark, sf).groupBy("lender_id").agg(
        F.sum("processed").alias("n")).where("n > 0")
    assert dict(map(tuple, per.collect())) == dict(map(tuple, whole.collect()))


def test_ping_window_reaches_the_scan(spark, sf):
    plan = pings.status_mix_job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_created" in plan
