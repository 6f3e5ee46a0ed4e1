"""Trend lines: every point of the rolling rates and daily means that the trend jobs judge.

A point covers one business day and the six axis days before it. Each day's
figures are added to the seven points they belong to, so one grouped sum gives
all points. Days on which an entity has no figures count zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.stats import ratio
from leadlens.functions.time import as_date
from leadlens.plans.pings import pings_by_pair, recent_pings
from leadlens.plans.quality import axis_positions
from leadlens.plans.reports import lender_rollup
from leadlens.plans.trends import (AFFILIATE_MEASURES, AS_OF, DAYS, LENDER_MEASURES, RECENT,
                                   affiliate_days, paid_days, pair_days)
from leadlens.sources.reports import affiliate_rows, tier_rows
from leadlens.sources.tables import Tables


def rolling_sums(daily: DataFrame, entities: DataFrame, columns, as_of=AS_OF,
                 days: int = DAYS) -> DataFrame:
    """Per entity and axis day from the seventh on, the sums over the last seven axis days.

    The axis is the set of days in ``daily``; ``entities`` holds the keys to show.
    """
    keys, last = entities.columns, as_date(as_of)
    axis = axis_positions(daily).select("business_date", "pos_from_end")
    place = F.col("pos_from_end")
    sums = (daily.join(F.broadcast(axis), "business_date")
                 .select(*keys, *columns, F.explode(F.sequence(
                     F.greatest(place - (RECENT - 1), F.lit(1)), place)).alias("point"))
                 .groupBy(*keys, "point").agg(*[F.sum(c).alias(c) for c in columns]))
    points = (axis.withColumn("_days", F.count("*").over(Window.partitionBy()))
                  .where(place <= F.col("_days") - (RECENT - 1))
                  .select("business_date", place.alias("point")))
    dates = F.sequence(F.lit(last - dt.timedelta(days=days)), F.lit(last),
                       F.expr("interval 1 day"))
    grid = (entities.select(*keys, F.explode(dates).alias("business_date"))
                    .join(F.broadcast(points), "business_date"))
    return grid.join(sums, [*keys, "point"], "left")


def _lines(section: str, sums: DataFrame, entity, partner, ratios, means=()) -> DataFrame:
    items = [F.struct(F.lit(name).alias("measure"), ratio(F.col(num), F.col(den)).alias("value"))
             for name, num, den in ratios]
    items += [F.struct(F.lit(name).alias("measure"),
                       (F.coalesce(F.col(name), F.lit(0)).cast("double") / RECENT).alias("value"))
              for name in means]
    return (sums.select(F.lit(section).alias("section"), entity.cast("int").alias("entity_id"),
                        partner.cast("int").alias("partner_id"), "business_date",
                        F.explode(F.array(*items)).alias("m"))
                .select("section", "entity_id", "partner_id", "m.measure", "business_date",
                        "m.value"))


def _with_volume(daily: DataFrame, keys, column: str) -> DataFrame:
    return daily.groupBy(*keys).agg(F.sum(column).alias("_n")).where("_n > 0").select(*keys)


def trend_lines(rollup: DataFrame, affiliate_report: DataFrame, by_pair: DataFrame,
                affiliates: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """All points of the lender, affiliate, pair and paid-advertising lines."""
    none = F.lit(None)
    lenders = rolling_sums(rollup, _with_volume(rollup, ["lender_id"], "processed"),
                           ["processed", "sent", "accepted", "redirect"], as_of, days)
    out = _lines("lender", lenders, F.col("lender_id"), none, LENDER_MEASURES)
    # Journeys of version 1 have no statement step.
    no_statement = affiliates.where("journey_version = 1").select(
        F.col("id").alias("entity_id"), F.lit("leads_to_statement").alias("measure"))
    for source in ("external", "internal"):
        daily = affiliate_days(affiliate_report, as_of, days, source)
        sums = rolling_sums(daily, _with_volume(daily, ["affiliate_id"], "received"),
                            ["received", "bs_extracted", "submitted", "sold", "revenue"], as_of,
                            days)
        lines = _lines(source, sums, F.col("affiliate_id"), none, AFFILIATE_MEASURES)
        out = out.unionByName(lines.join(no_statement, ["entity_id", "measure"], "left_anti"))
    pairs = pair_days(by_pair, as_of, days)
    sums = rolling_sums(pairs, pairs.select("lender_id", "affiliate_id").distinct(),
                        ["passed", "sold"], as_of, days)
    out = out.unionByName(_lines("pair", sums, F.col("lender_id"), F.col("affiliate_id"),
                                 [("acceptance", "sold", "passed")], ["sold"]))
    paid = paid_days(affiliate_report, as_of, days).withColumn("account", F.lit(1))
    spenders = paid.groupBy("account").agg(F.sum(F.abs("spend")).alias("_n")).where(
        "_n > 0").select("account")
    sums = rolling_sums(paid, spenders, ["spend", "revenue", "profit"], as_of, days)
    return out.unionByName(_lines("paid", sums, none, none, [("roas", "revenue", "spend")],
                                  ["spend", "revenue", "profit"]))


def trend_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trend_lines(lender_rollup(tier_rows(t.report_fetches), t.lender_tiers),
                       affiliate_rows(t.report_fetches),
                       pings_by_pair(recent_pings(t.pings, AS_OF, DAYS)), t.affiliates)
