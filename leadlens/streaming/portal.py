"""Portal logs as streams: sessions split by 15 quiet minutes, and lockout alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.operators.sessions import MICROS, assign_sessions, trailing_counts
from leadlens.plans.portal import BURST_FAILURES, BURST_WINDOW_SECONDS, SESSION_GAP_SECONDS
from leadlens.sources.store import computed_once, exists, read_keys, replace_keys
from leadlens.sources.tables import read_table
from leadlens.streaming.common import (append_new, begin_epoch, read_stream, run_stream, stored_rows,
                                       table_glob)

SESSION_OUT = ("username string, session_no int, started timestamp_ntz, last timestamp_ntz, "
               "views bigint, pages array<string>")
SESSION_STATE = ("username string, session_no int, started timestamp_ntz, last timestamp_ntz, "
                 "views bigint, seen array<struct<at:timestamp_ntz,activity_id:bigint,path:string>>")
CLOSINGS_SCHEMA = ("epoch bigint, username string, started timestamp_ntz, last timestamp_ntz, "
                   "views bigint, pages array<string>, change string")
ALERTS_SCHEMA = "sign_in_id bigint, ip string, at timestamp_ntz, trailing bigint"


def merge_sessions(spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Joins pieces of sessions that are at most ``gap_seconds`` apart, and numbers them per user.

    Each piece holds its first and last time, views and first sight of every page. A
    user's pieces are more than a gap apart within each source, so they stay few
    however many views the user has.
    """
    def micros(name: str) -> Column:
        return F.unix_micros(F.col(name).cast("timestamp"))

    order = Window.partitionBy("username").orderBy("started", "last")
    reached = F.max(micros("last")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(micros("started") - F.col("reached") <= gap_seconds * MICROS, 0).otherwise(1)
    numbered = (spans.withColumn("reached", reached).withColumn("opens", opens)
                     .withColumn("session_no", F.sum("opens").over(order).cast("int")))
    keys = ["username", "session_no"]
    stats = numbered.groupBy(*keys).agg(F.min("started").alias("started"), F.max("last").alias("last"),
                                        F.sum("views").alias("views"))
    firsts = (numbered.select(*keys, F.explode("seen").alias("s"))
                      .groupBy(*keys, "s.path").agg(F.min(F.struct("s.at", "s.activity_id")).alias("f")))
    seen = firsts.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("f.at", "f.activity_id", "path"))).alias("seen"))
    return stats.join(seen, keys).select("username", "session_no", "started", "last", "views", "seen")


def session_pieces(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of one batch of views, as pieces for ``merge_sessions``."""
    tagged = assign_sessions(views, "username", "at", "activity_id", gap_seconds)
    keys = ["username", "session_no"]
    paths = tagged.groupBy(*keys, "path").agg(F.min(F.struct("at", "activity_id")).alias("f"),
                                              F.max("at").alias("last"), F.count("*").alias("views"))
    return paths.groupBy(*keys).agg(
        F.min("f.at").alias("started"), F.max("last").alias("last"), F.sum("views").alias("views"),
        F.collect_list(F.struct("f.at", "f.activity_id", "path")).alias("seen")).drop("session_no")


def session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of closed sessions: 'closed', 'corrected' by a late view, or 'withdrawn'.

    A session is known by its user and start. It is withdrawn when a late view reopened
    it or gave it an earlier start; it is then closed anew.
    """
    key = ["username", "started"]
    old = before.select(*key, F.struct("last", "views", "seen").alias("old"))
    new = after.select(*key, F.struct("last", "views", "seen").alias("new"))
    change = (F.when(F.col("old").isNull(), "closed").when(F.col("new").isNull(), "withdrawn")
               .when(F.col("old") != F.col("new"), "corrected"))
    now = F.coalesce("new", "old")
    return (old.join(new, key, "full").select(
        *key, now["last"].alias("last"), now["views"].alias("views"),
        now["seen"]["path"].alias("pages"), change.alias("change")).where("change is not null"))


def _quiet(clock: dt.datetime | None, gap_seconds: int) -> Column:
    """Whether more than the gap has passed since a session's last view."""
    if clock is None:
        return F.lit(False)
    return F.col("last") < F.lit(clock - dt.timedelta(seconds=gap_seconds)).cast("timestamp_ntz")


def sessions_batch(batch: DataFrame, epoch_id: int, store: str,
                   gap_seconds: int = SESSION_GAP_SECONDS) -> None:
    """Merge new page views into the stored sessions, and log each session that closes.

    The stream's clock is its newest view. A session closes once the clock is more than
    the gap past its last view, whether or not its user has new views. All steps start
    from the tables as they were when the epoch first began, so a replay after a stop
    logs every closing once.
    """
    spark = batch.sparkSession
    views = batch.select("activity_id", "at", "username", "path")
    epoch = begin_epoch(spark, f"{store}/epochs", epoch_id, batch.agg(F.max("at")).first()[0])
    new = append_new(views, f"{store}/views", "activity_id", epoch_id)
    users = new.select("username").distinct()
    pieces, columns = session_pieces(new, gap_seconds), ["username", "started", "last", "views", "seen"]
    known = still_open = spark.createDataFrame([], SESSION_STATE)
    if exists(spark, f"{store}/sessions"):
        known = read_keys(spark, f"{store}/sessions", ["username"], before=epoch.run).join(
            users, "username", "left_semi")
        still_open = read_keys(spark, f"{store}/open", ["part"], before=epoch.run).drop("part").join(
            users, "username", "left_anti")
    merged = computed_once(merge_sessions(
        known.select(*columns).unionByName(pieces.select(*columns)), gap_seconds), "merged_sessions")
    changes = session_changes(
        known.where(_quiet(epoch.clock_before, gap_seconds)).select(*columns),
        merged.where(_quiet(epoch.clock, gap_seconds)).select(*columns)).unionByName(
        still_open.where(_quiet(epoch.clock, gap_seconds)).select(
            "username", "started", "last", "views", F.col("seen.path").alias("pages"),
            F.lit("closed").alias("change")))
    this_epoch = spark.createDataFrame([(epoch_id,)], "epoch bigint")
    replace_keys(changes.withColumn("epoch", F.lit(epoch_id).cast("bigint")), f"{store}/closings",
                 ["epoch"], this_epoch)
    now_open = (still_open.select(*merged.columns).unionByName(merged)
                .where(~_quiet(epoch.clock, gap_seconds)).withColumn("part", F.lit(0)))
    replace_keys(now_open, f"{store}/open", ["part"], spark.createDataFrame([(0,)], "part int"))
    replace_keys(merged, f"{store}/sessions", ["username"], users)


def stream_sessions(spark: SparkSession, source: str, schema, store: str,
                    gap_seconds: int = SESSION_GAP_SECONDS, available_now: bool = True,
                    max_files: int | None = None):
    """Sessionize a page-view stream; views may arrive in any order, however late."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        sessions_batch(batch, epoch_id, store, gap_seconds)

    stream = read_stream(spark, source, schema, max_files)
    return run_stream(stream, handle, f"{store}/_checkpoint", available_now)


def stored_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Every session as far as it is known, open ones included."""
    if not exists(spark, f"{store}/sessions"):
        return spark.createDataFrame([], SESSION_OUT)
    return read_keys(spark, f"{store}/sessions", ["username"]).select(
        "username", "session_no", "started", "last", "views", F.col("seen.path").alias("pages"))


def session_closings(spark: SparkSession, store: str) -> DataFrame:
    """The log of closed sessions, with the corrections that late views made (see ``epoch``)."""
    if not exists(spark, f"{store}/closings"):
        return spark.createDataFrame([], CLOSINGS_SCHEMA)
    return read_keys(spark, f"{store}/closings", ["epoch"]).select(
        "epoch", "username", "started", "last", "views", "pages", "change")


def _bucket(ts: str = "at"):
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (BURST_WINDOW_SECONDS * MICROS))


def alerts_batch(batch: DataFrame, epoch_id: int, store: str,
                 window_seconds: int = BURST_WINDOW_SECONDS, threshold: int = BURST_FAILURES) -> None:
    """Store new failures, then recompute alerts of every (address, window bucket) they reach."""
    spark = batch.sparkSession
    failures = batch.where((~F.col("ok")) & F.col("ip").isNotNull()).select("sign_in_id", "ip", "at")
    new = append_new(failures, f"{store}/failures", "sign_in_id", epoch_id)
    touched = (new.select("ip", _bucket().alias("b"))
                  .select("ip", F.explode(F.array(F.col("b"), F.col("b") + 1)).alias("bucket"))
                  .distinct())
    stored = stored_rows(spark, f"{store}/failures").drop("epoch").withColumn("b", _bucket())
    reach = stored.select("*", F.explode(F.array(F.col("b"), F.col("b") + 1)).alias("bucket"))
    needed = (reach.join(touched, ["ip", "bucket"], "left_semi")
                   .select("sign_in_id", "ip", "at").distinct())
    counted = (trailing_counts(needed, "ip", "at", window_seconds)
               .withColumn("bucket", _bucket())
               .join(touched, ["ip", "bucket"], "left_semi")
               .where(F.col("trailing") >= threshold))
    replace_keys(counted.select("sign_in_id", "ip", "at", "trailing", "bucket"),
                 f"{store}/alerts", ["ip", "bucket"], touched)


def stream_failure_alerts(spark: SparkSession, source: str, schema, store: str,
                          available_now: bool = True, max_files: int | None = None):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        alerts_batch(batch, epoch_id, store)

    stream = read_stream(spark, source, schema, max_files)
    return run_stream(stream, handle, f"{store}/_checkpoint", available_now)


def stored_alerts(spark: SparkSession, store: str) -> DataFrame:
    if not exists(spark, f"{store}/alerts"):
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return read_keys(spark, f"{store}/alerts", ["ip", "bucket"]).select(
        "sign_in_id", "ip", "at", "trailing")


def stream_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    from leadlens.session import run_folder
    store = run_folder(spark, "stream_sessions")
    schema = read_table(spark, root, "portal_activity").schema
    stream_sessions(spark, table_glob(root, "portal_activity"), schema, store)
    return stored_sessions(spark, store)


def stream_failure_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    from leadlens.session import run_folder
    store = run_folder(spark, "stream_failure_alerts")
    schema = read_table(spark, root, "portal_sign_ins").schema
    stream_failure_alerts(spark, table_glob(root, "portal_sign_ins"), schema, store)
    return stored_alerts(spark, store)
