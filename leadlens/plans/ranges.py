"""Period reports for a date range that a user picks.

A range resolves to two windows: the days that totals cover, and the days that trend calls
read, which start earlier when the range is too short to show a trend.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.stats import ratio
from leadlens.functions.time import as_date
from leadlens.plans.pings import pings_by_pair
from leadlens.plans.reports import lender_rollup
from leadlens.plans.trends import (AFFILIATE_MEASURES, LENDER_MEASURES, affiliate_days,
                                   affiliate_trends, lender_trends, paid_acquisition, paid_days,
                                   pair_days, pair_drilldown)
from leadlens.session import run_folder
from leadlens.sources.reports import affiliate_rows, tier_rows
from leadlens.sources.store import computed_once, read_keys, replace_keys
from leadlens.sources.tables import Tables

FIRST, LAST, TODAY = "2026-11-23", "2026-12-05", "2026-11-30"
MOST_DAYS = 366
TREND_DAYS = 28
SECTIONS = ("lender", "external", "internal", "pair", "paid")
STORED_KEYS = ("range_start", "range_end", "section")
FIGURES = ("current", "baseline", "change", "flag")


@dataclass(frozen=True)
class DateRange:
    """Days that totals cover, both ends included, and the first day that trends read."""

    first: dt.date
    last: dt.date
    trend_first: dt.date

    @property
    def trend_days(self) -> int:
        """Days from the first trend day to the last day, as windows count them back."""
        return (self.last - self.trend_first).days

    def within(self, day: str = "business_date") -> Column:
        return F.col(day).between(F.lit(self.first), F.lit(self.last))

    def in_trend(self, day: str = "business_date") -> Column:
        return F.col(day).between(F.lit(self.trend_first), F.lit(self.last))


def resolve_range(first, last, today) -> DateRange:
    """The range asked for, made readable.

    The end is cut to yesterday, as today isn't finished; then reversed dates are swapped, and
    of a very long range the latest ``MOST_DAYS`` stay. Ranges of fewer than ``TREND_DAYS``
    read their trends from that many days before their end.
    """
    first, last = as_date(first), min(as_date(last), as_date(today) - dt.timedelta(days=1))
    first, last = min(first, last), max(first, last)
    first = max(first, last - dt.timedelta(days=MOST_DAYS - 1))
    short = (last - first).days + 1 < TREND_DAYS
    return DateRange(first, last, last - dt.timedelta(days=TREND_DAYS) if short else first)


def _totals(daily: DataFrame, keys, measures, volume: str) -> DataFrame:
    """(keys, measure, total): summed numerators over summed denominators, by ``volume`` > 0."""
    columns = sorted({volume, *(c for _, *parts in measures for c in parts)})
    sums = daily.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns]).where(F.col(volume) > 0)
    return sums.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 ratio(F.col(num), F.col(den)).cast("double").alias("total"))
        for name, num, den in measures])))


def _section(name: str, totals: DataFrame, trends: DataFrame, keys) -> DataFrame:
    """Totals of the range beside the trend figures of the same entity and measure."""
    joined = totals.join(trends.select(*keys, "measure", *FIGURES), [*keys, "measure"])
    ids = [F.col(k) for k in keys] + [F.lit(None)] * (2 - len(keys))
    return joined.select(F.lit(name).alias("section"), ids[0].cast("int").alias("entity_id"),
                         ids[1].cast("int").alias("partner_id"), "measure", "total", *FIGURES)


def range_report(tiers_report: DataFrame, affiliates_report: DataFrame, by_pair: DataFrame,
                 affiliates: DataFrame, tiers: DataFrame, days: DateRange) -> dict[str, DataFrame]:
    """One frame per section: each entity's measures over the range, with trend calls.

    The reports and pair counts may hold any days; those outside the trend days are never
    read, and those outside the range never change a total.
    """
    tiers_report, affiliates_report, by_pair = (
        df.where(days.in_trend()) for df in (tiers_report, affiliates_report, by_pair))
    window = {"as_of": days.last, "days": days.trend_days}
    rollup = lender_rollup(tiers_report, tiers, **window)
    found = {"lender": _section(
        "lender", _totals(rollup.where(days.within()), ["lender_id"], LENDER_MEASURES, "processed"),
        lender_trends(rollup), ["lender_id"])}
    for source in ("external", "internal"):
        daily = affiliate_days(affiliates_report, source=source, **window).where(days.within())
        found[source] = _section(
            source, _totals(daily, ["affiliate_id"], AFFILIATE_MEASURES, "received"),
            affiliate_trends(affiliates_report, affiliates, source=source, **window),
            ["affiliate_id"])
    pairs = ["lender_id", "affiliate_id"]
    found["pair"] = _section(
        "pair", _totals(pair_days(by_pair, **window).where(days.within()), pairs,
                        [("acceptance", "sold", "passed")], "offered"),
        pair_drilldown(by_pair, **window).withColumn("measure", F.lit("acceptance")), pairs)
    paid = (
        paid_days(affiliates_report, **window).where(days.within())
        .agg(*[F.sum(c).alias(c) for c in ("spend", "revenue", "profit")]).where("spend > 0")
        .select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("measure"), value.cast("double").alias("total"))
            for name, value in (("spend", F.col("spend")), ("revenue", F.col("revenue")),
                                ("profit", F.col("profit")),
                                ("roas", ratio(F.col("revenue"), F.col("spend"))))]))))
    found["paid"] = _section("paid", paid, paid_acquisition(affiliates_report, **window), [])
    return found


def build_range_report(spark: SparkSession, root: str, store: str, first=FIRST, last=LAST,
                       today=TODAY) -> DataFrame:
    """Builds and stores the reports of a range; returns the stored rows.

    Only the range's trend days are read. Report bodies are parsed once and pings counted
    once, into a folder of this run. Each section replaces what an earlier build of the same
    range stored, also if it has no rows now.
    """
    days, t = resolve_range(first, last, today), Tables(spark, root)
    fetches = t.report_fetches.where(days.in_trend())
    after = F.lit(days.last + dt.timedelta(days=1)).cast("timestamp_ntz")
    # Repeated pings are whole copies, so their days may be cut before they are collapsed.
    pings = t.pings.where((F.col("date_created") >= F.lit(days.trend_first).cast("timestamp_ntz"))
                          & (F.col("date_created") < after))
    parts = [computed_once(rows, name) for name, rows in (
        ("range_tiers", tier_rows(fetches)), ("range_affiliates", affiliate_rows(fetches)),
        ("range_pairs", pings_by_pair(pings)))]
    built = None
    for section in range_report(*parts, t.affiliates, t.lender_tiers, days).values():
        built = section if built is None else built.unionByName(section)
    span = [F.lit(days.first).alias("range_start"), F.lit(days.last).alias("range_end")]
    replaced = spark.createDataFrame([(s,) for s in SECTIONS], "section string").select(
        *span, "section")
    replace_keys(built.select(*span, "*"), store, STORED_KEYS, replaced)
    return read_range_report(spark, store, days)


def read_range_report(spark: SparkSession, store: str, days: DateRange) -> DataFrame:
    """The stored reports of one range."""
    return (read_keys(spark, store, STORED_KEYS)
            .where((F.col("range_start") == F.lit(days.first))
                   & (F.col("range_end") == F.lit(days.last)))
            .drop("range_start", "range_end"))


def range_report_build_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The default range's reports, stored in ``store`` or in a folder of their own."""
    return build_range_report(spark, root, store or run_folder(spark, "range_reports"))
