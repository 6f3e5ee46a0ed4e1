from pyspark.sql import functions as F

from leadlens.plans import collect as c
from leadlens.plans.pings import pings_by_tier
from leadlens.plans.quality import quality_by_entity
from leadlens.sources.store import read_keys


def test_collect_replaces_days_and_skips_done_work(spark, sf, tmp_out):
    store = f"{tmp_out}/store"
    first = c.collect_days(spark, sf, store, as_of="2026-11-30", days=6).collect()
    assert {r.kind for r in first} == set(c.DAILY_KINDS)
    ok = {(r.business_date, r.kind) for r in first if r.status == "ok"}
    fetches = spark.read.parquet(f"{sf}/report_fetches.parquet")
    landed = {(r.business_date, r.kind) for r in fetches.where(
        (F.col("status") == "ok") & F.col("complete")).collect()}
    assert ok <= landed
    for r in first:
        if r.kind == "quality_tiers" and r.status == "ok":
            assert (r.business_date, "tiers") in ok
    stored = read_keys(spark, f"{store}/lender_result_day", ["business_date"])
    days = [d for d, k in ok if k == "lender_results"]
    fresh = pings_by_tier(spark.read.parquet(f"{sf}/pings.parquet")).where(
        F.col("business_date").isin(days))
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0
    second = c.collect_days(spark, sf, store, as_of="2026-11-30", days=6).collect()
    assert not {(r.business_date, r.kind) for r in second} & ok
    ledger = c.ledger(spark, store)
    assert ledger.groupBy("business_date", "kind").count().where("count > 1").count() == 0


def test_each_entity_kind_reads_its_own_records_once(spark, sf):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    inputs = {"report_fetches": spark.read.parquet(f"{sf}/report_fetches.parquet"),
              "quality_rows": spark.read.parquet(f"{sf}/quality_rows.parquet"),
              "pings": spark.read.parquet(f"{sf}/pings.parquet")}
    every = quality_by_entity(inputs["quality_rows"], inputs["report_fetches"])
    for kind, entity in (("quality_affiliates", "affiliate"), ("quality_tiers", "tier")):
        rows, _ = c._rollups(inputs, kind)[f"quality_{entity}_day"]
        want = every.where(F.col("entity_kind") == entity)
        assert rows.count() == want.count() > 0 and rows.exceptAll(want).count() == 0
    # The ping roll-ups share one cleaned copy, so none collapses repeats again.
    for rows, _ in c._rollups(inputs, "lender_results").values():
        assert "first(lead_id" not in plan(rows) and "Aggregate [id" not in plan(rows)
