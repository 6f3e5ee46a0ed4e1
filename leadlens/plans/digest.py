"""The lender movers digest: which lenders, pairs and mixes moved, ranked by what it costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.plans.mapping import consensus_profile, resolve_mapping, tier_mapping_admin
from leadlens.plans.pings import in_window, pings_by_pair, recent_pings
from leadlens.plans.quality import buyer_mix_trend, quality_by_entity
from leadlens.plans.reports import lender_rollup, lender_tier_totals
from leadlens.plans.trends import AS_OF, lender_trends, lender_weeks, pair_trends
from leadlens.sources.reports import tier_rows
from leadlens.sources.store import computed_once
from leadlens.sources.tables import Tables

DAYS = 28
MOVERS, TIERS, PAIRS, FALLS, RISES = 8, 4, 20, 10, 5
MOVED = 0.25
COLUMNS = {"section": "string", "rank": "int", "lender_id": "int", "item_id": "int",
           "measure": "string", "band": "string", "value": "double", "current": "double",
           "baseline": "double", "change": "double"}


def _rows(df: DataFrame, section: str, **values: str | Column) -> DataFrame:
    """``df`` in the digest's columns: given values, else its own columns, else NULL."""
    own = {"section": F.lit(section)} | {
        c: F.col(v) if isinstance(v, str) else v for c, v in values.items()}
    return df.select(*[own.get(c, F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                       for c, t in COLUMNS.items()])


def _ranked(df: DataFrame, *order: Column, by: tuple = (), most: int | None = None) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= most) if most else ranked


def movers_digest(rollup: DataFrame, tier_totals: DataFrame, pairs: DataFrame, mix: DataFrame,
                  weeks: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per moved thing, in sections, each ranked from 1.

    ``flagged`` has lenders with a significant drop; ``mover`` those whose change in
    acceptance moves the most revenue without being flagged; ``tier`` the best tiers of both
    (ranked per lender); ``pair`` affiliate and lender pairs that dropped, or changed by a
    quarter on enough pings; ``mix`` significant shifts in what a lender buys; ``fall`` and
    ``rise`` the largest gaps in revenue of the last week.
    """
    trends = lender_trends(rollup)
    size = [F.desc("revenue"), F.desc("sent"), F.desc("processed"), F.asc("lender_id")]
    lenders = (
        rollup.groupBy("lender_id").agg(*[F.sum(c).alias(c) for c in (
            "revenue", "sent", "processed")])
        .join(trends.groupBy("lender_id").agg(
            F.max("flag").alias("flagged"),
            F.max(F.when(F.col("measure") == "acceptance", F.col("change"))).alias("moved")),
            "lender_id"))
    weight = F.coalesce(F.abs(F.col("moved") * F.col("revenue")), F.lit(0.0))
    flagged = _ranked(lenders.where("flagged"), *size)
    movers = _ranked(lenders.where("not flagged"), weight.desc(), *size, most=MOVERS)
    shown = flagged.select("lender_id").unionByName(movers.select("lender_id"))
    parts = [_rows(chosen.select("lender_id", "rank", "revenue").join(trends, "lender_id"),
                   section, value="revenue")
             for section, chosen in (("flagged", flagged), ("mover", movers))]
    parts.append(_rows(
        _ranked(tier_totals.join(shown, "lender_id", "left_semi"), F.desc("revenue"),
                F.desc("processed"), F.asc("lender_tier_id"), by=("lender_id",), most=TIERS),
        "tier", item_id="lender_tier_id", value="revenue"))
    changed = F.col("flag") | F.coalesce(
        F.col("enough") & (F.abs("change") >= MOVED), F.lit(False))
    parts.append(_rows(
        _ranked(pairs.drop("rank").where(changed), F.desc("value"), F.asc("lender_id"),
                F.asc("affiliate_id"), most=PAIRS),
        "pair", item_id="affiliate_id", measure=F.lit("acceptance")))
    parts.append(_rows(
        _ranked(mix.where("buyer_kind = 'lender' and shift <> 0"), F.abs("change").desc(),
                F.asc("buyer_id"), F.asc("metric"), F.asc("band")),
        "mix", lender_id="buyer_id", measure="metric"))
    last = F.col("week") == 4
    gaps = weeks.groupBy("lender_id").agg(
        F.max("revenue_gap").alias("value"), F.max(F.when(last, F.col("revenue"))).alias("current"),
        F.avg(F.when(~last, F.col("revenue"))).alias("baseline"),
        F.max("revenue_change").alias("change"))
    parts.append(_rows(_ranked(gaps.where("value < 0"), F.asc("value"), F.asc("lender_id"),
                               most=FALLS), "fall"))
    parts.append(_rows(_ranked(gaps.where("value > 0"), F.desc("value"), F.asc("lender_id"),
                               most=RISES), "rise"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.join(profiles, "lender_id", "left").select(
        "section", "rank", "lender_id", "item_id", "measure", "band", "brand", "company",
        "lender_type", "value", "current", "baseline", "change")


def movers_digest_job(spark: SparkSession, root: str, days: int = DAYS) -> DataFrame:
    """The digest of the ``days`` up to the default date."""
    t = Tables(spark, root)
    rows = computed_once(tier_rows(in_window(t.report_fetches, AS_OF, max(days, 31))),
                         "digest_tiers")
    mapping = tier_mapping_admin(t.tier_mapping_edits, t.lender_tiers)[1]
    quality = quality_by_entity(in_window(t.quality_rows, AS_OF, days),
                                in_window(t.report_fetches, AS_OF, days))
    return movers_digest(
        computed_once(lender_rollup(rows, t.lender_tiers, AS_OF, days), "digest_lenders"),
        lender_tier_totals(rows, t.lender_tiers, AS_OF, days),
        pair_trends(pings_by_pair(recent_pings(t.pings, AS_OF, days)), AS_OF, days),
        buyer_mix_trend(quality, t.lender_tiers, AS_OF, days),
        lender_weeks(rows, t.lender_tiers),
        consensus_profile(resolve_mapping(t.lender_tiers, mapping)))


def monthly_digest_job(spark: SparkSession, root: str) -> DataFrame:
    """The digest of 30 days, as long as the other reports' window."""
    return movers_digest_job(spark, root, 30)
