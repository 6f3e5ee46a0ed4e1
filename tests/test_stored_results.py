"""Jobs that store what they return, and what happens when a part of a run fails."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import collect, portal, warehouse
from leadlens.sources.store import read_keys, read_version, replace_table
from leadlens.streaming import live


def test_replaced_table_holds_new_rows_only(spark, tmp_out):
    replace_table(spark.range(5), f"{tmp_out}/t")
    assert [r.id for r in replace_table(spark.range(7, 8), f"{tmp_out}/t").collect()] == [7]


def test_rewritten_logs_keep_rows_at_the_horizon(spark, tmp_out):
    rows = "SELECT {0} AS {1}, timestamp_ntz '{2}' AS at, 'u' AS username"
    logs = [spark.sql(" UNION ALL ".join([rows.format(1, key, "2026-08-19 00:00:00"),
                                          rows.format(2, key, "2026-08-18 23:59:59")]))
            for key in ("activity_id", "sign_in_id")]
    kept = portal.rewrite_retained(*logs, tmp_out, now="2027-02-15 00:00:00", days=180)
    assert [[r[0] for r in log.collect()] for log in kept] == [[1], [1]]
    assert read_version(spark, f"{tmp_out}/portal_activity").count() == 1


def test_validation_is_stored_with_its_tally(spark, tmp_out):
    checks = spark.createDataFrame(
        [(1, "a", "PASS", 0.0), (2, "b", "FAIL", 3.0), (3, "c", "PASS", 0.0)],
        "seq int, check string, result string, value double")
    assert warehouse.store_validation(checks, tmp_out).count() == 3
    tally = read_version(spark, f"{tmp_out}/validation_tally")
    assert {r.result: r.checks for r in tally.collect()} == {"PASS": 2, "FAIL": 1}


def test_failing_kind_is_recorded_and_others_run(spark, sf, tmp_out, monkeypatch):
    plain = collect._rollups

    def broken(inputs, kind):
        if kind == "tiers":
            raise ValueError("no tiers today")
        return plain(inputs, kind)

    monkeypatch.setattr(collect, "_rollups", broken)
    rows = collect.collect_days(spark, sf, tmp_out, days=3, kinds=("tiers", "affiliates")).collect()
    found = {(r.kind, r.status, r.detail) for r in rows}
    assert ("tiers", "error", "no tiers today") in found and ("affiliates", "ok", "") in found


def test_live_day_becomes_final_with_the_first_batch_of_a_later_day(spark, sf, tmp_out):
    pings = spark.read.parquet(f"{sf}/pings.parquet").where("date_created is not null")
    day = pings.agg(F.to_date(F.max("date_created"))).first()[0]
    one, two = (pings.where(F.to_date("date_created") == F.lit(d)).limit(20)
                for d in (day - dt.timedelta(days=1), day))

    def complete():
        return [r.complete for r in read_keys(spark, f"{tmp_out}/hour_meta", ["business_date"])
                .orderBy("business_date").collect()]

    live.refresh_batch(one, 0, tmp_out, day - dt.timedelta(days=1))
    assert complete() == [False]
    live.refresh_batch(two, 1, tmp_out, day)
    assert complete() == [True, False]
