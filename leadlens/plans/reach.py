"""How many different people were seen over any span of days, from one stored summary a day.

Daily counts can't be added up: someone seen on two days would count twice. Each day is
therefore kept as mergeable distinct-count sketches, which hold no lead or application id.
Any span is the union of its days, and a late ping renews its own day only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.time import as_date
from leadlens.plans.pings import clean_pings
from leadlens.sources.store import read_keys, replace_keys
from leadlens.sources.tables import Tables

FIRST_END, LAST_END = "2026-08-03", "2026-11-30"
SPANS = (7, 28, 91)
# 2^14 registers: a standard error of about 0.8 % after merging, 16 KB a sketch at most.
LOG_REGISTERS = 14


def day_reach(pings: DataFrame) -> DataFrame:
    """Per (day, level, entity): pings, and sketches of the people and applications behind them.

    Levels are total, affiliate and lender, made in one pass over the pings.
    """
    rows = clean_pings(pings).select(
        "business_date", F.coalesce("affiliate_id", F.lit(0)).alias("affiliate_id"),
        F.coalesce("lender_id", F.lit(0)).alias("lender_id"), F.lower("lead_id").alias("person"),
        F.lower("lead_application_id").alias("application"))
    day, affiliate, lender = (F.col(c) for c in ("business_date", "affiliate_id", "lender_id"))
    level = (F.when(F.grouping("affiliate_id") == 0, "affiliate")
              .when(F.grouping("lender_id") == 0, "lender").otherwise("total"))
    return (rows.groupingSets([[day], [day, affiliate], [day, lender]], day, affiliate, lender)
                .agg(level.alias("level"), F.count("*").alias("pings"),
                     F.hll_sketch_agg("person", F.lit(LOG_REGISTERS)).alias("people"),
                     F.hll_sketch_agg("application", F.lit(LOG_REGISTERS)).alias("applications"))
                .select("business_date", "level",
                        F.coalesce("affiliate_id", "lender_id", F.lit(0)).alias("entity_id"),
                        "pings", "people", "applications"))


def renew_days(pings: DataFrame, table: str, arrived: DataFrame | None = None) -> None:
    """Stores the summary of each day that ``arrived`` pings fall on; of every day without it."""
    touched = ((pings if arrived is None else arrived).where("date_created is not null")
               .select(F.to_date("date_created").alias("business_date")).distinct())
    if arrived is not None:
        days = [r.business_date for r in touched.collect()]  # bounded by the calendar
        if not days:
            return
        first, after = min(days), max(days) + dt.timedelta(days=1)
        pings = pings.where((F.col("date_created") >= F.lit(first).cast("timestamp_ntz"))
                            & (F.col("date_created") < F.lit(after).cast("timestamp_ntz"))
                            & F.to_date("date_created").isin(days))
    replace_keys(day_reach(pings), table, ["business_date"], touched)


def _merged(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("pings").alias("pings"), F.hll_union_agg("people").alias("people"),
        F.hll_union_agg("applications").alias("applications"))


def rolling_reach(days: DataFrame, first_end=FIRST_END, last_end=LAST_END,
                  spans: Sequence[int] = SPANS) -> DataFrame:
    """Pings, people and applications of the spans that end on each day from first to last.

    Spans are whole weeks. Days are merged into rolling weeks first, and longer spans from
    those, so a day's sketches are copied 7 times and not once for each day of each span.
    """
    if any(span % 7 for span in spans):
        raise ValueError("spans must be whole weeks")
    first, last = as_date(first_end), as_date(last_end)
    reach_back = first - dt.timedelta(days=max(spans) - 1)
    entity = ["end_date", "level", "entity_id"]
    sketches = ["pings", "people", "applications"]
    recent = days.where(F.col("business_date").between(F.lit(reach_back), F.lit(last)))
    weeks = _merged(recent.select(
        F.explode(F.sequence("business_date", F.date_add("business_date", 6))).alias("end_date"),
        "level", "entity_id", *sketches).where(F.col("end_date") <= F.lit(last)), entity)
    parts = F.array(*[F.struct(F.lit(span).alias("span_days"), F.lit(back).alias("back"))
                      for span in spans for back in range(0, span, 7)])
    pieces = weeks.withColumn("part", F.explode(parts)).select(
        F.date_add("end_date", F.col("part.back")).alias("end_date"),
        F.col("part.span_days").alias("span_days"), "level", "entity_id", *sketches)
    spanned = _merged(pieces.where(F.col("end_date").between(F.lit(first), F.lit(last))),
                      [*entity, "span_days"])
    return spanned.select("end_date", "span_days", "level", "entity_id", "pings",
                          F.hll_sketch_estimate("people").alias("people"),
                          F.hll_sketch_estimate("applications").alias("applications"))


def rolling_reach_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stores each day's summary, in ``store`` if given, and answers all spans from them."""
    from leadlens.session import run_folder
    table = f"{store or run_folder(spark, 'reach')}/days"
    renew_days(Tables(spark, root).pings, table)
    return rolling_reach(read_keys(spark, table, ["business_date"]))
