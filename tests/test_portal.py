import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from leadlens.plans import portal as p
from tests.oracle import assert_same


def test_failure_bursts_match_sql(spark, sf, odd):
    assert_same(p.failure_bursts_job(spark, sf), p.FAILURE_BURSTS_SQL, sf)
    assert_same(p.failure_bursts_job(spark, odd), p.FAILURE_BURSTS_SQL, odd)


def test_user_activity_matches_sql(spark, sf):
    assert_same(p.user_activity_job(spark, sf), p.USER_ACTIVITY_SQL, sf)


def test_log_retention_matches_sql_and_is_idempotent(spark, sf):
    assert_same(p.log_retention_job(spark, sf), p.LOG_RETENTION_SQL, sf)
    act = spark.read.parquet(f"{sf}/portal_activity.parquet")
    once = p.apply_retention(act, "2027-02-15 00:00:00")
    assert p.apply_retention(once, "2027-02-15 00:00:00").count() == once.count()


def brute_sessions(pdf):
    out = []
    for user, g in pdf.sort_values(["at", "activity_id"]).groupby("username", sort=False):
        session, prev, rows = 0, None, []
        for r in g.itertuples():
            if prev is None or (r.at - prev) > pd.Timedelta(minutes=15):
                session += 1
                rows.append([user, session, r.at, r.at, 0, []])
            cur = rows[-1]
            cur[3] = r.at
            cur[4] += 1
            if r.path not in cur[5]:
                cur[5].append(r.path)
            prev = r.at
        out += rows
    return sorted((u, s, a, b, v, tuple(pg)) for u, s, a, b, v, pg in out)


def test_sessions_equal_brute_force(spark, sf, odd):
    for root in (sf, odd):
        act = spark.read.parquet(f"{root}/portal_activity.parquet")
        got = sorted((r.username, r.session_no, pd.Timestamp(r.started), pd.Timestamp(r.last),
                      r.views, tuple(r.pages)) for r in p.sessionize(act).collect())
        assert got == brute_sessions(act.toPandas())


def test_exactly_fifteen_minutes_stays_in_session(spark):
    t0 = dt.datetime(2026, 11, 2, 9, 0)
    # invented page views for the test
    rows = [(1, t0, "u", "/a"), (2, t0 + dt.timedelta(minutes=15), "u", "/b"),
            (3, t0 + dt.timedelta(minutes=30, microseconds=1), "u", "/a"),
            (4, t0 + dt.timedelta(hours=3), "u", "/c?x=1")]
    df = spark.createDataFrame(rows, "activity_id bigint, at timestamp_ntz, username string, path string")
    got = [(r.session_no, r.views, list(r.pages)) for r in p.sessionize(df).orderBy("session_no").collect()]
    assert got == [(1, 2, ["/a", "/b"]), (2, 1, ["/a"]), (3, 1, ["/c?x=1"])]


def test_burst_window_is_inclusive(spark):
    t0 = dt.datetime(2026, 11, 2, 9, 0)
    # invented failed sign-ins from one address
    rows = [(i, t0 + dt.timedelta(seconds=100 * i), "x", False, None, "10.0.0.1", "ua") for i in range(10)]
    rows.append((10, t0 + dt.timedelta(seconds=100 * 9 + 901), "x", False, None, "10.0.0.1", "ua"))
    df = spark.createDataFrame(rows, "sign_in_id bigint, at timestamp_ntz, username string, ok boolean, "
                                     "role string, ip string, user_agent string")
    r = p.failure_bursts(df).first()
    assert (r.failures, r.alerts, r.peak) == (11, 1, 10)
    assert r.first_locked == t0 + dt.timedelta(seconds=900)
