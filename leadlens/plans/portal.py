"""Portal logs: sessions, sign-in failure bursts, user activity and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.time import as_datetime, ts_ntz
from leadlens.operators.sessions import assign_sessions, trailing_counts
from leadlens.session import run_folder
from leadlens.sources.store import replace_table
from leadlens.sources.tables import Tables

SESSION_GAP_SECONDS = 15 * 60
BURST_WINDOW_SECONDS = 15 * 60
BURST_FAILURES = 10
RETENTION_DAYS = 180


def sessionize(activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, page views split into sessions by gaps strictly over ``gap_seconds``."""
    views = activity.select("activity_id", "at", "username", "path")
    tagged = assign_sessions(views, "username", "at", "activity_id", gap_seconds)
    keys = ["username", "session_no"]
    stats = tagged.groupBy(*keys).agg(F.min("at").alias("started"), F.max("at").alias("last"),
                                      F.count("*").alias("views"))
    # Pages in first-seen order: reduce to one row per distinct path first, so a session's
    # list is as long as its distinct pages, never its views.
    firsts = tagged.groupBy(*keys, "path").agg(F.min(F.struct("at", "activity_id")).alias("_f"))
    pages = firsts.groupBy(*keys).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_f", "path"))), lambda p: p["path"]).alias("pages"))
    return (stats.join(pages, keys)
                 .select("username", "session_no", "started", "last", "views", "pages"))


def failed_sign_ins(sign_ins: DataFrame) -> DataFrame:
    return sign_ins.where((~F.col("ok")) & F.col("ip").isNotNull()).select("sign_in_id", "ip", "at")


def failure_alerts(sign_ins: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS,
                   threshold: int = BURST_FAILURES) -> DataFrame:
    """Every failed sign-in whose address had ``threshold`` failures in the trailing window."""
    counted = trailing_counts(failed_sign_ins(sign_ins), "ip", "at", window_seconds)
    return counted.where(F.col("trailing") >= threshold).select("sign_in_id", "ip", "at", "trailing")


def failure_bursts(sign_ins: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS,
                   threshold: int = BURST_FAILURES) -> DataFrame:
    """Addresses that reached the lockout condition, with when, peak and alert counts."""
    counted = trailing_counts(failed_sign_ins(sign_ins), "ip", "at", window_seconds)
    locked = F.col("trailing") >= threshold
    per_ip = counted.groupBy("ip").agg(
        F.min(F.when(locked, F.col("at"))).alias("first_locked"),
        F.max("trailing").alias("peak"), F.count("*").alias("failures"),
        F.count_if(locked).alias("alerts"))
    return per_ip.where(F.col("alerts") > 0)


def device_class(agent: Column) -> Column:
    """Browser and system from a user agent by ordered substring rules; 'other' if neither."""
    ua = F.lower(F.coalesce(agent, F.lit("")))
    system = (F.when(ua.contains("iphone") | ua.contains("ipad"), "iOS")
               .when(ua.contains("android"), "Android").when(ua.contains("mac os"), "Mac")
               .when(ua.contains("windows"), "Windows").when(ua.contains("linux"), "Linux")
               .otherwise(""))
    browser = (F.when(ua.contains("edg/"), "Edge").when(ua.contains("chrome"), "Chrome")
                .when(ua.contains("firefox"), "Firefox").when(ua.contains("safari"), "Safari")
                .otherwise(""))
    device = F.trim(F.concat_ws(" ", browser, system))
    return F.when(device == "", "other").otherwise(device)


def user_activity(sign_ins: DataFrame, activity: DataFrame) -> DataFrame:
    """Per user with a successful sign-in: sign-ins, last sign-in, last page view and device."""
    ok = sign_ins.where(F.col("ok")).groupBy("username").agg(
        F.count("*").alias("sign_ins"), F.max("at").alias("last_sign_in"),
        F.max(F.struct("at", "sign_in_id", "user_agent")).alias("_latest"))
    seen = activity.groupBy("username").agg(F.max("at").alias("last_seen"))
    return (ok.join(seen, "username", "left")
              .select("username", "sign_ins", "last_sign_in", "last_seen",
                      device_class(F.col("_latest.user_agent")).alias("device")))


def retention_horizon(now, days: int = RETENTION_DAYS) -> dt.datetime:
    return as_datetime(now) - dt.timedelta(days=days)


def apply_retention(log: DataFrame, now, days: int = RETENTION_DAYS, ts: str = "at") -> DataFrame:
    """Rows not older than the horizon; rows exactly at it stay. Idempotent."""
    return log.where(F.col(ts) >= ts_ntz(retention_horizon(now, days)))


def retained_logs(activity: DataFrame, sign_ins: DataFrame, now="2027-02-15 00:00:00",
                  days: int = RETENTION_DAYS) -> DataFrame:
    """Kept rows of both logs, tagged with the log they belong to."""
    a = apply_retention(activity, now, days).select(
        F.lit("activity").alias("log"), F.col("activity_id").alias("id"), "at", "username")
    s = apply_retention(sign_ins, now, days).select(
        F.lit("sign_in").alias("log"), F.col("sign_in_id").alias("id"), "at", "username")
    return a.unionByName(s)


def rewrite_retained(activity: DataFrame, sign_ins: DataFrame, target: str,
                     now="2027-02-15 00:00:00",
                     days: int = RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """Replaces both stored logs under ``target`` by their kept rows; returns the stored logs."""
    root = target.rstrip("/")
    return (replace_table(apply_retention(activity, now, days), f"{root}/portal_activity"),
            replace_table(apply_retention(sign_ins, now, days), f"{root}/portal_sign_ins"))


# ---------------------------------------------------------------- jobs over a table folder

def sessionize_job(spark: SparkSession, root: str) -> DataFrame:
    return sessionize(Tables(spark, root).portal_activity)


def failure_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_bursts(Tables(spark, root).portal_sign_ins)


def user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return user_activity(t.portal_sign_ins, t.portal_activity)


def log_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """The rows that both logs keep, after the logs were rewritten without the old ones."""
    t = Tables(spark, root)
    return retained_logs(*rewrite_retained(t.portal_activity, t.portal_sign_ins,
                                           run_folder(spark, "log_retention")))


FAILURE_BURSTS_SQL = """
WITH f AS (SELECT sign_in_id, ip, "at" FROM portal_sign_ins WHERE NOT ok AND ip IS NOT NULL),
t AS (
  SELECT a.sign_in_id, a.ip, a."at", count(*) AS trail_n
  FROM f a JOIN f b ON a.ip = b.ip AND b."at" BETWEEN a."at" - INTERVAL 15 MINUTE AND a."at"
  GROUP BY 1, 2, 3
)
SELECT ip, min("at") FILTER (WHERE trail_n >= 10) AS first_locked, max(trail_n) AS peak,
       count(*) AS failures, count(*) FILTER (WHERE trail_n >= 10) AS alerts
FROM t GROUP BY ip HAVING count(*) FILTER (WHERE trail_n >= 10) > 0
"""

USER_ACTIVITY_SQL = """
WITH ok AS (
  SELECT username, count(*) AS sign_ins, max("at") AS last_sign_in,
         lower(coalesce(arg_max(user_agent, ("at", sign_in_id)), '')) AS ua
  FROM portal_sign_ins WHERE ok GROUP BY username
), seen AS (SELECT username, max("at") AS last_seen FROM portal_activity GROUP BY username),
d AS (
  SELECT ok.*, seen.last_seen,
    CASE WHEN ua LIKE '%iphone%' OR ua LIKE '%ipad%' THEN 'iOS' WHEN ua LIKE '%android%' THEN 'Android'
         WHEN ua LIKE '%mac os%' THEN 'Mac' WHEN ua LIKE '%windows%' THEN 'Windows'
         WHEN ua LIKE '%linux%' THEN 'Linux' ELSE '' END AS sys,
    CASE WHEN ua LIKE '%edg/%' THEN 'Edge' WHEN ua LIKE '%chrome%' THEN 'Chrome'
         WHEN ua LIKE '%firefox%' THEN 'Firefox' WHEN ua LIKE '%safari%' THEN 'Safari' ELSE '' END AS br
  FROM ok LEFT JOIN seen USING (username)
)
SELECT username, sign_ins, last_sign_in, last_seen,
       CASE WHEN trim(br || ' ' || sys) = '' THEN 'other' ELSE trim(br || ' ' || sys) END AS device
FROM d
"""

LOG_RETENTION_SQL = """
SELECT 'activity' AS log, activity_id AS id, "at", username FROM portal_activity
WHERE "at" >= TIMESTAMP '2026-08-19 00:00:00'
UNION ALL
SELECT 'sign_in' AS log, sign_in_id AS id, "at", username FROM portal_sign_ins
WHERE "at" >= TIMESTAMP '2026-08-19 00:00:00'
"""
