"""Date ranges that users pick, and the reports built for them."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadlens.functions.time import as_date
from leadlens.plans import ranges


@pytest.mark.parametrize("asked, want", [
    (("2026-11-23", "2026-12-05"), ("2026-11-23", "2026-11-29", "2026-11-01")),  # ends yesterday
    (("2026-11-20", "2026-11-10"), ("2026-11-10", "2026-11-20", "2026-10-23")),  # reversed
    (("2026-11-05", "2026-11-05"), ("2026-11-05", "2026-11-05", "2026-10-08")),  # one day
    (("2026-10-01", "2026-10-28"), ("2026-10-01", "2026-10-28", "2026-10-01")),  # long enough
    (("2026-10-02", "2026-10-28"), ("2026-10-02", "2026-10-28", "2026-09-30")),
    (("2024-01-01", "2026-10-28"), ("2025-10-28", "2026-10-28", "2025-10-28")),  # too long
])
def test_ranges_resolve(asked, want):
    got = ranges.resolve_range(*asked, today="2026-11-30")
    assert (got.first, got.last, got.trend_first) == tuple(map(as_date, want))


PAIR = ("business_date date, affiliate_id int, lender_id int, status_id int, pings bigint, "
        "cost decimal(18,2)")


def _pairs(spark, sold_of_40, days=40):
    """One pair's 40 pings a day up to 29 November, of which ``sold_of_40(day)`` sold."""
    rows = []
    for i in range(days):
        day = dt.date(2026, 11, 29) - dt.timedelta(days=i)
        rows += [(day, 5, 9, 1, sold_of_40(day), 10), (day, 5, 9, 2, 40 - sold_of_40(day), 0)]
    return spark.createDataFrame(
        [(*r[:5], Decimal(r[5])) for r in rows], PAIR)


def test_days_outside_the_range_change_trends_but_no_total(spark, sf):
    days = ranges.resolve_range("2026-11-23", "2026-12-05", "2026-11-30")
    tables = [spark.read.parquet(f"{sf}/{n}.parquet") for n in ("affiliates", "lender_tiers")]
    fetches = spark.read.parquet(f"{sf}/report_fetches.parquet").where(days.in_trend())
    reports = ranges.tier_rows(fetches), ranges.affiliate_rows(fetches)
    cut = dt.date(2026, 11, 23)
    same = ranges.range_report(*reports, _pairs(spark, lambda d: 10), *tables, days)["pair"].first()
    more = ranges.range_report(*reports, _pairs(spark, lambda d: 10 if d >= cut else 30),
                               *tables, days)["pair"].first()
    assert (same.entity_id, same.partner_id, same.measure) == (9, 5, "acceptance")
    assert same.total == more.total == 0.25
    assert same.change == 0 and not same.flag
    assert more.baseline == 0.75 and more.flag


def test_build_equals_its_parts_and_replaces_itself(spark, sf, tmp_out):
    built = ranges.range_report_build_job(spark, sf, tmp_out)
    rows = {tuple(r)[:4]: r for r in built.collect()}
    assert {k[0] for k in rows} == set(ranges.SECTIONS) and len(rows) == built.count()
    days = ranges.resolve_range(ranges.FIRST, ranges.LAST, ranges.TODAY)
    fetches = spark.read.parquet(f"{sf}/report_fetches.parquet")
    paid = (ranges.affiliate_rows(fetches).where(days.within() & (F.col("source") == "internal"))
            .agg(F.sum("adword_spent"), F.sum("revenue")).first())
    assert rows["paid", None, None, "spend"].total == pytest.approx(float(paid[0]))
    assert rows["paid", None, None, "roas"].total == pytest.approx(float(paid[1] / paid[0]))
    ranges.build_range_report(spark, sf, tmp_out, "2026-10-01", "2026-10-02")
    again = ranges.range_report_build_job(spark, sf, tmp_out)
    assert {tuple(r)[:5] for r in again.collect()} == {tuple(r)[:5] for r in rows.values()}
