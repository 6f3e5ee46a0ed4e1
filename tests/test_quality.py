import json

from pyspark.sql import functions as F
from leadlens.plans import quality as q

ROW_SCHEMA = ("quality_id bigint, business_date string, scope string, affiliate_id int, "
              "lender_tier_id int, record string")


def make_rows(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA).withColumn(
        "business_date", F.col("business_date").cast("date"))


def test_bands_absent_null_alias_and_text(spark):
    recs = [
        (1, {"WageAndCenterlinkMonthly": 2500}),
        (2, {"WagesAndCentrelinkMonthly": 2500}),
        (3, {"Age": None}),
        (4, {"Age": "30"}),
        (5, {"Age": "junk", "LoanAmount": 5000}),
        (6, {"TotalDishonours": 0, "GamblingPercentageOfIncome": 0.00005}),
        (7, {}),
        (8, {"WageAndCenterlinkMonthly": None, "WagesAndCentrelinkMonthly": 2500}),
    ]
    rows = make_rows(spark, [(i, "2026-11-02", "all", None, None, json.dumps(r)) for i, r in recs])
    got = {(r.quality_id, r.metric): (r.band, r.band_order)
           for r in q.band_metrics(rows).collect()}
    inc = "WagesAndCentrelinkMonthly"
    assert got[(1, inc)] == ("2000-3000", 3) and got[(2, inc)] == ("2000-3000", 3)
    assert got[(3, "Age")] == ("unknown", 99)
    assert got[(4, "Age")] == ("25-34", 2)
    assert got[(5, "Age")] == ("unknown", 99) and got[(5, "LoanAmount")] == ("5000+", 4)
    assert got[(6, "TotalDishonours")] == ("0", 0)
    assert got[(6, "GamblingPercentageOfIncome")] == ("0", 0)
    assert not [k for k in got if k[0] == 7]
    assert got[(8, inc)] == ("unknown", 99)
    assert len([k for k in got if k[0] == 1]) == 1


def test_histogram_counts_every_record_carrying_a_field(spark, sf):
    rows = spark.read.parquet(f"{sf}/quality_rows.parquet")
    hist = q.quality_histogram(rows)
    numeric = hist.where(F.col("metric").isin(*q.NUMERIC_METRICS)).groupBy(
        "business_date", "metric").agg(F.sum("n").alias("n"))
    direct = q.band_metrics(rows.where(F.col("scope") == "all")).join(
        rows.select("quality_id", "business_date"), "quality_id").groupBy(
        "business_date", "metric").agg(F.count("*").alias("m"))
    diff = numeric.join(direct, ["business_date", "metric"], "full").where(
        F.col("n").isNull() | F.col("m").isNull() | (F.col("n") != F.col("m")))
    assert diff.count() == 0


def test_histogram_caps_free_text(spark):
    base = [(i, "2026-11-02", "all", None, None,
             json.dumps({"TimeAtEmployer": f"{i} months", "Result": "Sold"})) for i in range(50)]
    got = q.quality_histogram(make_rows(spark, base)).where(
        F.col("metric") == "TimeAtEmployer").collect()
    assert {r.band for r in got} == {f"{i} months" for i in range(50)}
    extra = base + [(99, "2026-11-02", "all", None, None, json.dumps({"Result": "Sold"}))]
    got = q.quality_histogram(make_rows(spark, extra)).where(
        F.col("metric") == "TimeAtEmployer").collect()
    assert {r.band for r in got} == {"(high cardinality)"} and got[0].n == 50


def _hist_rows(spark, rows):
    return spark.createDataFrame(rows, "entity_kind string, entity_id int, business_date date, "
                                       "metric string, band string, result string, "
                                       "band_order int, n bigint")


def test_lender_demographics_worked_case(spark):
    import datetime as dt
    d = dt.date(2026, 11, 20)
    rows = [("tier", 10, d, "Age", "25-34", res, 2, n) for res, n in
            [("Sold", 5), ("Decline", 3), ("Error", 1), ("FilterFailed", 10), ("Ignored", 2)]]
    tiers = spark.createDataFrame([(10, 77)], "id int, lender_id int")
    out = {r.lender_id: r for r in q.lender_demographics(_hist_rows(spark, rows), tiers).collect()}
    assert (out[77].offered, out[77].passed, out[77].sold) == (21, 9, 5)
    assert (out[None].offered, out[None].passed, out[None].sold) == (21, 9, 5)


def test_buyer_profile_and_mix_trend_worked_case(spark):
    import datetime as dt
    start = dt.date(2026, 11, 3)
    pool, buyer = [], []
    for i in range(28):
        d = start + dt.timedelta(days=i)
        pool += [(d, "LoanAmount", "1000-2000", "Sold", 1, 250),
                 (d, "LoanAmount", "<1000", "Sold", 0, 750)]
        took = 30 if i < 21 else 60
        buyer += [("tier", 10, d, "LoanAmount", "1000-2000", "Sold", 1, took),
                  ("tier", 10, d, "LoanAmount", "<1000", "Sold", 0, 100 - took)]
    hist = spark.createDataFrame(pool, "business_date date, metric string, band string, "
                                       "result string, band_order int, n bigint")
    tiers = spark.createDataFrame([(10, 77)], "id int, lender_id int")
    prof = q.buyer_profile(hist, _hist_rows(spark, buyer), tiers)
    r = prof.where((F.col("buyer_kind") == "tier") & (F.col("band") == "1000-2000")).first()
    assert abs(r.share - 0.375) < 1e-9 and abs(r["index"] - 150) < 1e-9 and abs(r.take - 0.15) < 1e-9
    trend = q.buyer_mix_trend(_hist_rows(spark, buyer), tiers)
    t = trend.where((F.col("buyer_kind") == "lender") & (F.col("band") == "1000-2000")).first()
    assert abs(t.last_point - 0.6) < 1e-9 and t.shift == 1


def test_expected_rate_worked_case(spark):
    import datetime as dt
    d = dt.date(2026, 11, 20)
    inc = "WagesAndCentrelinkMonthly"
    hist = spark.createDataFrame([(d, inc, "1-1000", "Sold", 1, 48), (d, inc, "1-1000", "Decline", 1, 52),
                                  (d, inc, "3000+", "Sold", 4, 15), (d, inc, "3000+", "Decline", 4, 85)],
                                 "business_date date, metric string, band string, result string, "
                                 "band_order int, n bigint")
    by_entity = _hist_rows(spark, [
        ("affiliate", 1, d, inc, "1-1000", "Sold", 1, 48), ("affiliate", 1, d, inc, "1-1000", "Decline", 1, 52),
        ("affiliate", 2, d, inc, "3000+", "Sold", 4, 15), ("affiliate", 2, d, inc, "3000+", "Decline", 4, 85)])
    members = spark.createDataFrame([("external", 1), ("external", 2)],
                                    "population string, affiliate_id int")
    rates = q.band_sold_rates(hist, by_entity, members)
    exp = {r.affiliate_id: r.expected for r in q.expected_rate(by_entity, members, rates).collect()}
    assert abs(exp[1] - 0.48) < 1e-9 and abs(exp[2] - 0.15) < 1e-9


def test_merge_renamed_metric_worked_case(spark):
    import datetime as dt
    d1, d2 = dt.date(2026, 10, 11), dt.date(2026, 10, 12)
    hist = spark.createDataFrame([(d1, "old", 5), (d1, "new", 7), (d2, "old", 4)],
                                 "business_date date, metric string, n bigint")
    once = q.merge_renamed_metric(hist, "old", "new")
    got = sorted((r.business_date, r.metric, r.n) for r in once.collect())
    assert got == [(d1, "new", 7), (d2, "new", 4)]
    twice = sorted((r.business_date, r.metric, r.n)
                   for r in q.merge_renamed_metric(once, "old", "new").collect())
    assert twice == got


def test_quality_jobs_run(spark, sf):
    by_entity = q.quality_by_entity_job(spark, sf)
    assert by_entity.where(F.col("result") == "Not Processed").count() == 0
    assert by_entity.count() > 0
    lift = q.quality_lift_job(spark, sf)
    assert lift.select("result").distinct().count() == 4
    sc = q.scorecard_job(spark, sf).collect()
    assert 0 < len(sc) <= 80


def test_quality_lift_equals_brute_force(spark, sf):
    import datetime as dt
    import math
    hist = q.quality_histogram_job(spark, sf)
    pdf = hist.toPandas()
    pdf = pdf[pdf.business_date >= dt.date(2026, 11, 1)]
    totals = pdf.groupby("result").n.sum().reset_index().sort_values(["n", "result"],
                                                                     ascending=[False, True])
    top = list(totals.result[:4])
    band = pdf.groupby(["metric", "band"]).n.sum()
    metric_total = pdf.groupby("metric").n.sum()
    br = pdf.groupby(["metric", "band", "result"]).n.sum()
    mr = pdf.groupby(["metric", "result"]).n.sum()
    want = {}
    for (metric, b), n in band.items():
        for r in top:
            rate = 100 * br.get((metric, b, r), 0) / n
            lift = rate - 100 * mr.get((metric, r), 0) / metric_total[metric]
            want[(metric, b, r)] = (n, lift) if n >= 10 else (None, None)
    got = {(x.metric, x.band, x.result): (x.n, x.lift) for x in q.quality_lift(hist).collect()}
    assert set(got) == set(want)
    for k, (n, lift) in want.items():
        assert got[k][0] == n
        assert (lift is None and got[k][1] is None) or math.isclose(got[k][1], lift, abs_tol=1e-9)


def test_only_numbers_are_banded(spark):
    """Text that a plain cast would take for a number is unreadable."""
    texts = ["5", " 5.0 ", "5d", "1f", "NaN", "Infinity", "", "five", "+1e1", ".5", "0x5"]
    rows = spark.createDataFrame(
        [(i, '{"TotalDishonours": "%s"}' % t) for i, t in enumerate(texts)],
        "quality_id bigint, record string")
    got = {r["quality_id"]: r["band"] for r in q.band_metrics(rows).collect()}
    assert [got[i] for i in range(len(texts))] == [
        "3-5", "3-5", *["unknown"] * 6, "6-10", "0", "unknown"]


def test_records_are_parsed_once(spark, sf, capsys):
    q.quality_histogram_job(spark, sf).explain()
    assert "quality_rows" not in capsys.readouterr().out  # only the stored counts are read
