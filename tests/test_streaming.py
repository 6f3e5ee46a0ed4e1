"""Streams fed file by file (with a restart half way) end equal to the batch definitions."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlens.plans import portal, warehouse
from leadlens.plans.pings import hourly_filtered, hourly_sales, live_hours
from leadlens.sources.reports import report_of_record
from leadlens.streaming import live, market, portal as sportal, stages


def land_in_files(df, order, folder, parts, which=None):
    """Write ``df`` cut into ``parts`` files in ``order``; only the parts in ``which`` land."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in (which or range(1, parts + 1)):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _landing(tmp_out, name):
    path = os.path.join(tmp_out, "landing", name)
    os.makedirs(path)
    return path


def test_stage_streams_equal_batch_across_restart(spark, odd, tmp_out):
    src = spark.read.parquet(f"{odd}/application_stages.parquet")
    landing = _landing(tmp_out, "stages")
    land_in_files(src, ["loaded_utc", "id"], landing, 4, which=[1, 2])
    glob = f"{landing}/*/*.parquet"
    dedupe, counts = f"{tmp_out}/dedupe", f"{tmp_out}/counts"
    stages.stream_stage_dedupe(spark, glob, src.schema, dedupe, max_files=1)
    stages.stream_stage_counts(spark, glob, src.schema, counts, max_files=1)
    land_in_files(src, ["loaded_utc", "id"], landing, 4, which=[3, 4])
    stages.stream_stage_dedupe(spark, glob, src.schema, dedupe, max_files=1)
    stages.stream_stage_counts(spark, glob, src.schema, counts, max_files=1)
    expected = warehouse.stage_fact(src, warehouse.stage_seed(spark))
    _same(stages.stage_fact_from_store(spark, dedupe), expected)
    batch_counts = stages.day_counts(warehouse.dedupe_stages(src))
    _same(stages.stored_counts(spark, counts), batch_counts)


def test_replayed_batch_changes_nothing(spark, sf, tmp_out):
    src = spark.read.parquet(f"{sf}/application_stages.parquet")
    landing = _landing(tmp_out, "stages")
    src.coalesce(1).write.parquet(f"{landing}/first")
    store = f"{tmp_out}/dedupe"
    glob = f"{landing}/*/*.parquet"
    stages.stream_stage_dedupe(spark, glob, src.schema, store)
    before = stages.stage_fact_from_store(spark, store)
    replay = src.limit(500).withColumn("loaded_utc", F.col("loaded_utc") + F.expr("interval 3 days"))
    replay.coalesce(1).write.parquet(f"{landing}/replay")
    stages.stream_stage_dedupe(spark, glob, src.schema, store)
    _same(stages.stage_fact_from_store(spark, store), before)


def test_live_hours_stream_equals_batch(spark, odd, tmp_out):
    src = spark.read.parquet(f"{odd}/pings.parquet")
    landing = _landing(tmp_out, "pings")
    # late pings land last: files are cut in id order, not time order
    land_in_files(src, ["id"], landing, 3)
    store = f"{tmp_out}/live"
    live.stream_live_hours(spark, f"{landing}/*/*.parquet", src.schema, store, max_files=1)
    _same(live.stored_hours(spark, store), live_hours(src))
    per_day = live.stored_hours(spark, store).groupBy("business_date").agg(F.sum("leads").alias("l"))
    distinct = (src.where(F.col("date_created").isNotNull() & F.col("lead_id").isNotNull())
                   .groupBy(F.to_date("date_created").alias("business_date"))
                   .agg(F.countDistinct(F.lower("lead_id")).alias("l")))
    _same(per_day, distinct)


def test_portal_streams_equal_batch(spark, sf, tmp_out):
    act = spark.read.parquet(f"{sf}/portal_activity.parquet")
    landing = _landing(tmp_out, "activity")
    land_in_files(act, ["at", "activity_id"], landing, 3)
    store = f"{tmp_out}/sessions"
    sportal.stream_sessions(spark, f"{landing}/*/*.parquet", act.schema, store, max_files=1)
    _same(sportal.stored_sessions(spark, store), portal.sessionize(act))

    sign = spark.read.parquet(f"{sf}/portal_sign_ins.parquet")
    landing = _landing(tmp_out, "signins")
    # out of time order on purpose
    land_in_files(sign, [F.desc("sign_in_id")], landing, 3)
    store = f"{tmp_out}/alerts"
    sportal.stream_failure_alerts(spark, f"{landing}/*/*.parquet", sign.schema, store, max_files=1)
    _same(sportal.stored_alerts(spark, store), portal.failure_alerts(sign))


def test_late_views_join_their_sessions(spark, odd, tmp_out):
    """Files land in reverse time order, with a restart half way."""
    views = spark.read.parquet(f"{odd}/portal_activity.parquet").where("username is not null")
    views = views.dropDuplicates(["activity_id"])
    landing, store = _landing(tmp_out, "late"), f"{tmp_out}/late_sessions"
    for parts in ([1, 2], [3, 4]):
        land_in_files(views, [F.desc("at"), "activity_id"], landing, 4, which=parts)
        sportal.stream_sessions(spark, f"{landing}/*/*.parquet", views.schema, store, max_files=1)
    landed = spark.read.parquet(f"{landing}/*")
    got, want = sportal.stored_sessions(spark, store), portal.sessionize(landed)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def _views(spark, rows):
    return spark.createDataFrame(rows, "activity_id long, username string, path string, t string").select(
        "activity_id", "username", "path", F.concat(F.lit("2026-11-01 "), "t").cast("timestamp_ntz").alias("at"))


def _closings(spark, store):
    return sorted((r.epoch, r.username, r.started.strftime("%H:%M"), r.last.strftime("%H:%M"), r.views,
                   ",".join(r.pages), r.change) for r in sportal.session_closings(spark, store).collect())


def test_sessions_close_once_and_late_views_correct_them(spark, tmp_out):
    store = f"{tmp_out}/closing"
    batches = [
        [(1, "ann", "/a", "10:00"), (2, "ann", "/b", "10:15"), (3, "bob", "/a", "10:20")],
        [(4, "cat", "/a", "10:31")],                                # ann is quiet for 16 minutes
        [(5, "ann", "/c", "10:05"), (6, "cat", "/a", "10:36")],     # late, inside ann's session
        [(7, "ann", "/d", "09:50"), (8, "ann", "/a", "11:00")],     # late, an earlier start
    ]
    expected = [(1, "ann", "10:00", "10:15", 2, "/a,/b", "closed"),
                (2, "ann", "10:00", "10:15", 3, "/a,/c,/b", "corrected"),
                (2, "bob", "10:20", "10:20", 1, "/a", "closed"),
                (3, "ann", "09:50", "10:15", 4, "/d,/a,/c,/b", "closed"),
                (3, "ann", "10:00", "10:15", 3, "/a,/c,/b", "withdrawn"),
                (3, "cat", "10:31", "10:36", 2, "/a", "closed")]
    for epoch, rows in enumerate(batches):
        sportal.sessions_batch(_views(spark, rows), epoch, store)
    assert _closings(spark, store) == expected
    # The last epoch again, as after a stop before its end was noted.
    sportal.sessions_batch(_views(spark, batches[-1]), len(batches) - 1, store)
    assert _closings(spark, store) == expected
    everything = _views(spark, [row for rows in batches for row in rows])
    _same(sportal.stored_sessions(spark, store), portal.sessionize(everything))


def test_market_streams_equal_batch_and_never_wait(spark, odd, tmp_out):
    """Pings land late first and restart half way; reports come afterwards."""
    pings = spark.read.parquet(f"{odd}/pings.parquet")
    fetches = spark.read.parquet(f"{odd}/report_fetches.parquet")
    landing, store = _landing(tmp_out, "market"), f"{tmp_out}/market"
    for parts in ([2], [1]):
        land_in_files(pings, ["id"], landing, 2, which=parts)
        market.stream_market_pings(spark, f"{landing}/*/*.parquet", pings.schema, store)
    sales = ["business_date", "hour", "affiliate_id", "lender_id", "lender_tier_id", "reached", "sold", "value"]
    got = market.market_days(spark, store)
    _same(got.where("section = 'sale'").select(*sales), hourly_sales(pings).select(*sales))
    assert got.where("final or section = 'money'").count() == 0

    landing = _landing(tmp_out, "market_reports")
    for parts in ([2], [1]):  # complete reports are in either half
        land_in_files(fetches, ["fetched_at", "fetch_id"], landing, 2, which=parts)
        market.stream_market_reports(spark, f"{landing}/*/*.parquet", fetches.schema, store)
    got = market.market_days(spark, store)
    money = ["business_date", "source", "received", "final"]
    _same(got.where("section = 'money'").select(*money), market.population_money(fetches).select(*money))
    done = report_of_record(fetches.where("kind = 'lender_results'")).where("complete").select("business_date")
    _same(got.where("section = 'filtered' and final").select("business_date", "hour", "filtered"),
          hourly_filtered(pings).join(done, "business_date").select("business_date", "hour", "filtered"))
