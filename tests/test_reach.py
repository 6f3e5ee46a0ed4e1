"""Distinct people over rolling spans, from stored daily summaries."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import reach
from leadlens.sources.store import read_keys


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact <= 100 else 0.08 * exact)


def test_spans_count_people_once(spark, sf):
    got = reach.rolling_reach_job(spark, sf).where(
        "end_date in ('2026-08-03', '2026-11-05', '2026-11-30')").collect()
    pings = spark.read.parquet(f"{sf}/pings.parquet").dropDuplicates(["id"]).select(
        F.to_date("date_created").alias("day"), F.lower("lead_id").alias("person"),
        F.coalesce("affiliate_id", F.lit(0)).alias("affiliate"),
        F.coalesce("lender_id", F.lit(0)).alias("lender")).where("day is not null").toPandas()
    expected = {}
    for end in (dt.date(2026, 8, 3), dt.date(2026, 11, 5), dt.date(2026, 11, 30)):
        for span in reach.SPANS:
            inside = pings[(pings.day <= end) & (pings.day > end - dt.timedelta(days=span))]
            for level in ("affiliate", "lender"):
                for entity, rows in inside.groupby(level):
                    expected[end, span, level, entity] = (len(rows), rows.person.nunique())
            if len(inside):
                expected[end, span, "total", 0] = (len(inside), inside.person.nunique())
    found = {(r.end_date, r.span_days, r.level, r.entity_id): (r.pings, r.people) for r in got}
    assert len(found) == len(got) and found.keys() == expected.keys()
    assert all(found[k][0] == n and _within(found[k][1], people) for k, (n, people) in expected.items())


def test_late_ping_renews_its_own_day(spark, tmp_out):
    def pings(rows):
        return spark.createDataFrame(rows, "id long, lead_id string, lead_application_id string, t string").select(
            "id", "lead_id", "lead_application_id", F.lit(5).alias("affiliate_id"), F.lit(None).cast("int").alias("lender_id"),
            F.lit(1).alias("lender_tier_id"), F.lit(1).alias("status_id"), F.lit(1.0).alias("cost"),
            F.col("t").cast("timestamp_ntz").alias("date_created"))

    first = [(1, "P", "x", "2026-11-01 10:00:00"), (1, "P", "x", "2026-11-01 10:00:00"),
             (2, "p", "y", "2026-11-02 10:00:00"), (3, None, None, "2026-11-02 10:00:00"), (4, "q", "z", None)]
    late = [(5, "r", "w", "2026-11-01 23:00:00")]
    table = f"{tmp_out}/days"
    reach.renew_days(pings(first), table)
    reach.renew_days(pings(first + late), table, pings(late))
    stored = read_keys(spark, table, ["business_date"])
    runs = {f.split("run=")[1].split("/")[0] for f in stored.inputFiles() if "run=" in f}
    assert len(runs) == 2  # the other day is still read from the first run
    got = {(str(r.end_date), r.level, r.entity_id): (r.pings, r.people, r.applications) for r in
           reach.rolling_reach(stored, "2026-11-01", "2026-11-02", (7,)).collect()}
    both, one = (4, 2, 3), (2, 2, 2)
    assert got == {(day, level, entity): figures for day, figures in (("2026-11-01", one), ("2026-11-02", both))
                   for level, entity in (("total", 0), ("affiliate", 5), ("lender", 0))}
