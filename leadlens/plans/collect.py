"""Daily collection: reduce landed reports, the ping log and quality rows to stored roll-ups.

For every finished business day and report kind still missing from the
ledger, the kind's roll-ups are computed for all those days in one job and
written as a replacement of exactly those days (an empty day clears the old
rows). A ledger row per (day, kind) records the outcome; a kind whose source
has not landed, or whose parent report is not stored yet, is recorded as an
error and retried on a later run.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.constants import DAILY_KINDS
from leadlens.plans.checks import missing_partitions
from leadlens.plans.pings import (clean_pings, hourly_filtered, hourly_leads, hourly_sales,
                                  ping_day_totals, pings_by_affiliate, pings_by_pair, pings_by_tier)
from leadlens.plans.quality import quality_by_entity, quality_histogram
from leadlens.sources.reports import affiliate_report, tier_report
from leadlens.sources.store import computed_once, exists, read_keys, replace_keys
from leadlens.sources.tables import Tables

LEDGER_SCHEMA = ("business_date date, kind string, status string, detail string, ms bigint, "
                 "ran_at timestamp_ntz")
# Characters of an error message that the ledger keeps.
DETAIL_LENGTH = 500
# Quality kinds and the report kind each needs stored first.
PARENTS = {"quality_affiliates": ("affiliates", "internal_affiliates"), "quality_tiers": ("tiers",)}


def _table(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """The collection ledger: the latest outcome per (business_date, kind)."""
    if not exists(spark, _table(store, "ledger")):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return read_keys(spark, _table(store, "ledger"), ["business_date", "kind"])


def _landed(fetches: DataFrame, kind: str) -> DataFrame:
    return (fetches.where((F.col("kind") == kind) & (F.col("status") == "ok") & F.col("complete"))
                   .select("business_date").distinct())


def _day_inputs(t: Tables, days: list[dt.date]) -> dict[str, DataFrame]:
    """Source tables cut to the days being collected, with predicates the scans can use."""
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    pings = t.pings.where((F.col("date_created") >= F.lit(lo).cast("timestamp_ntz"))
                          & (F.col("date_created") < F.lit(hi).cast("timestamp_ntz"))
                          & F.to_date("date_created").isin(days))
    return {"report_fetches": t.report_fetches.where(F.col("business_date").isin(days)),
            "quality_rows": t.quality_rows.where(F.col("business_date").isin(days)),
            "pings": pings}


def _rollups(inputs: dict[str, DataFrame], kind: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Stored tables of one kind: name -> (rows, partition keys)."""
    f = inputs["report_fetches"]
    if kind == "tiers":
        r = tier_report(f)
        return {"lender_tier_day": (r.where(F.col("row_kind") == "tier"), ["business_date"]),
                "totals_day": (r.where(F.col("row_kind") == "totals"), ["business_date"])}
    if kind in ("affiliates", "internal_affiliates"):
        source = "external" if kind == "affiliates" else "internal"
        r = affiliate_report(f).where(F.col("source") == source)
        keys = ["business_date", "source"]
        return {"affiliate_day": (r.where(F.col("row_kind") == "affiliate"), keys),
                "affiliate_totals_day": (r.where(F.col("row_kind") == "totals"), keys)}
    if kind == "lender_results":
        p = computed_once(clean_pings(inputs["pings"]), "clean_pings")
        return {"lender_result_day": (pings_by_tier(p), ["business_date"]),
                "lender_result_meta": (ping_day_totals(p), ["business_date"]),
                "affiliate_result_day": (pings_by_affiliate(p), ["business_date"]),
                "affiliate_lender_day": (pings_by_pair(p), ["business_date"]),
                "hour_leads": (hourly_leads(p), ["business_date"]),
                "hour_sales": (hourly_sales(p), ["business_date"]),
                "hour_filtered": (hourly_filtered(p), ["business_date"])}
    if kind == "quality":
        rows = inputs["quality_rows"]
        meta = (rows.where(F.col("scope") == "all").groupBy("business_date")
                    .agg(F.count("*").alias("rows")))
        return {"quality_day": (quality_histogram(rows), ["business_date"]),
                "quality_meta": (meta, ["business_date"])}
    if kind in PARENTS:
        entity = "affiliate" if kind == "quality_affiliates" else "tier"
        q = quality_by_entity(inputs["quality_rows"].where(F.col("scope") == entity), f)
        return {f"quality_{entity}_day": (q, ["business_date"])}
    raise ValueError(f"unknown report kind: {kind}")


def _store_days(t: Tables, store: str, kind: str, days: list[dt.date]) -> None:
    """Replaces the given days in every stored table of one kind."""
    listed = t.spark.createDataFrame([(d,) for d in days], "business_date date")
    for name, (rows, keys) in _rollups(_day_inputs(t, days), kind).items():
        replaced = listed if keys == ["business_date"] else listed.withColumn(
            "source", F.lit("external" if kind == "affiliates" else "internal"))
        replace_keys(rows, _table(store, name), keys, replaced)


def collect_days(spark: SparkSession, root: str, store: str, as_of="2026-11-30", days: int = 120,
                 kinds=DAILY_KINDS) -> DataFrame:
    """Collect every missing finished (day, kind); returns this run's ledger rows."""
    t = Tables(spark, root)
    fetches = t.report_fetches
    done = ledger(spark, store).where(F.col("status") == "ok").select(
        "business_date", "kind", F.lit("ok").alias("status"), F.lit(True).alias("complete"))
    todo = missing_partitions(done, as_of, days, kinds)
    run_rows = None
    # Parent reports first, so quality kinds can see them stored in the same run.
    for kind in sorted(kinds, key=lambda k: k in PARENTS):
        start = time.perf_counter()
        wanted = todo.where(F.col("kind") == kind).select("business_date")
        ready = wanted.join(_landed(fetches, kind), "business_date", "left_semi")
        failed = wanted.join(ready, "business_date", "left_anti")
        detail = "source not landed"
        if kind in PARENTS:
            stored = ledger(spark, store).where(F.col("status") == "ok")
            for parent in PARENTS[kind]:
                parent_days = stored.where(F.col("kind") == parent).select("business_date")
                blocked = ready.join(parent_days, "business_date", "left_anti")
                failed = failed.unionByName(blocked)
                ready = ready.join(parent_days, "business_date", "left_semi")
            detail = "source not landed or parent report not stored"
        # The day list is small (at most ``days`` dates); it becomes literal scan predicates.
        ready_days = sorted(r.business_date for r in ready.collect())
        failed_days = sorted({r.business_date for r in failed.collect()})
        outcomes = [(d, "error", detail) for d in failed_days]
        try:
            if ready_days:
                _store_days(t, store, kind, ready_days)
            outcomes += [(d, "ok", "") for d in ready_days]
        except Exception as error:  # recorded in the ledger; the other kinds still run
            outcomes += [(d, "error", str(error)[:DETAIL_LENGTH]) for d in ready_days]
        ms = int((time.perf_counter() - start) * 1000)
        part = spark.createDataFrame(
            outcomes, "business_date date, status string, detail string").select(
            "business_date", F.lit(kind).alias("kind"), "status", "detail",
            F.lit(ms).cast("bigint").alias("ms"),
            F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
             .alias("ran_at"))
        replace_keys(part, _table(store, "ledger"), ["business_date", "kind"], part)
        run_rows = part if run_rows is None else run_rows.unionByName(part)
    return run_rows


def collect_day_job(spark: SparkSession, root: str) -> DataFrame:
    """One collection run into a fresh store under the shared checkpoint root; its ledger."""
    from leadlens.session import run_folder
    store = run_folder(spark, "collect")
    collect_days(spark, root, store)
    return ledger(spark, store)
