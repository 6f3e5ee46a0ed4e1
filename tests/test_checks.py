import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import checks as c
from tests.oracle import assert_same

FETCH_SCHEMA = ("fetch_id bigint, business_date date, kind string, status string, detail string, "
                "ms int, fetched_at timestamp_ntz, complete boolean, body string")


def test_backfill_matches_sql(spark, sf):
    assert_same(c.history_backfill_job(spark, sf), c.HISTORY_BACKFILL_SQL, sf)


def test_latest_fetches_match_sql(spark, sf):
    assert_same(c.latest_fetches_job(spark, sf), c.LATEST_FETCHES_SQL, sf)


def test_backfill_worked_case(spark):
    empty = spark.createDataFrame([], FETCH_SCHEMA)
    got = c.missing_partitions(empty, "2026-10-14", 3).collect()
    assert [r.business_date for r in got[::7]] == [dt.date(2026, 10, 13), dt.date(2026, 10, 12),
                                                   dt.date(2026, 10, 11)]
    assert len(got) == 21
    done = spark.createDataFrame(
        [(1, dt.date(2026, 10, 13), "tiers", "ok", None, 1, dt.datetime(2026, 10, 14), True, None),
         (2, dt.date(2026, 10, 12), "tiers", "ok", None, 1, dt.datetime(2026, 10, 14), False, None)],
        FETCH_SCHEMA)
    got = c.missing_partitions(done, "2026-10-14", 3).collect()
    assert len(got) == 20


def test_collection_health_and_data_check_run(spark, sf):
    health = c.collection_health_job(spark, sf).collect()
    assert len(health) == 7 and len({r.overall for r in health}) == 1
    checks = c.data_check_job(spark, sf)
    per_day = checks.groupBy("business_date").count().collect()
    assert len(per_day) == (dt.date(2026, 11, 29) - dt.date(2026, 8, 3)).days + 1
    assert checks.where(F.col("status").isNull()).count() == 0


def test_definitions_and_figures_run(spark, sf):
    defs = c.compare_definitions_job(spark, sf).collect()
    assert {r.boundary for r in defs} == {"utc", "plus10"}
    assert all(r.lenders is None for r in defs if not r.candidate.startswith("ping_status_"))
    figs = c.day_figures_job(spark, sf).collect()
    assert {r.view for r in figs} >= {"totals", "rows", "pings"}
    add = c.window_additivity_job(spark, sf).collect()
    assert len(add) == 3
