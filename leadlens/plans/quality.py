"""Lead-quality histograms, band sold rates, expected rates and buyer profiles.

Each quality record is a JSON object. It is parsed once into an exact-key
map, so an absent field (no row) and an explicit null ('unknown') stay apart.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import TEST_AFFILIATES
from leadlens.functions.bands import (CATEGORICAL_METRICS, ENTITY_CATEGORICALS, INCOME_METRIC,
                                      NUMERIC_METRICS, UNKNOWN, band_by_metric, metric_fields)
from leadlens.functions.cast import as_number
from leadlens.functions.stats import assess_rate, assess_shift, ratio
from leadlens.operators.topk import top_k
from leadlens.plans.pings import in_window, not_test_lender, pings_by_pair, recent_pings
from leadlens.plans.reports import not_test_affiliate
from leadlens.sources.reports import affiliate_rows, tier_rows
from leadlens.sources.store import computed_once
from leadlens.sources.tables import Tables

AS_OF = "2026-12-01"
DAYS = 30
CATEGORY_CAP = 50
MANY = "(many)"
HIGH_CARDINALITY = "(high cardinality)"
NOT_PROCESSED = "Not Processed"
MIN_PURCHASES = 20
SCORE_METRIC = INCOME_METRIC


def _record(col: str = "record") -> Column:
    return F.from_json(F.col(col), "map<string,string>")


def _raw_entries(parsed: DataFrame, categoricals) -> DataFrame:
    """One row per record and measure, before banding: metric, numeric, present and text.

    ``parsed`` has the record's map as ``rec``; its other columns stay. The text is that of the
    first field present, NULL if that is a JSON null. The measures are exploded from a constant,
    so one small expression serves all of them; one for each would grow past what the JVM compiles.
    """
    measures = F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.lit(numeric).alias("numeric"),
                 F.array(*[F.lit(f) for f in metric_fields(metric)]).alias("fields"))
        for numeric, metrics in ((True, NUMERIC_METRICS), (False, categoricals))
        for metric in metrics])
    kept = [c for c in parsed.columns if c != "rec"]
    present = F.filter("m.fields", lambda f: F.map_contains_key("rec", f))
    found = parsed.select(*kept, "rec", F.explode(measures).alias("m")).select(
        *kept, "rec", "m.metric", "m.numeric", F.try_element_at(present, F.lit(1)).alias("field"))
    return found.select(*kept, "metric", "numeric", F.col("field").isNotNull().alias("present"),
                        F.try_element_at("rec", F.col("field")).alias("text"))


def _banded(entries: DataFrame, keys) -> DataFrame:
    """Adds band and band_order: numeric bands by edge, categoricals as their text.

    The number is a column first, so that it is read once and not again for every edge.
    """
    kept = [*keys, "metric", "present", "numeric", "text"]
    numbers = entries.select(*kept, F.when(F.col("numeric"), as_number(F.col("text"))).alias("number"))
    bands = numbers.select(*kept, band_by_metric(F.col("metric"), F.col("number")).alias("b"))
    return bands.select(
        *keys, "metric", "present",
        F.when(F.col("numeric"), F.col("b.band")).otherwise(category_text(F.col("text"))).alias("band"),
        F.when(F.col("numeric"), F.col("b.band_order")).otherwise(F.lit(0)).alias("band_order"))


def category_text(text: Column) -> Column:
    """A categorical value as text; JSON booleans spelled True/False; null -> unknown."""
    return (F.when(text.isNull(), F.lit(UNKNOWN))
             .when(text == "true", F.lit("True"))
             .when(text == "false", F.lit("False"))
             .otherwise(text))


def result_text(rec: Column) -> Column:
    """The record's Result; absent, null or empty -> unknown."""
    r = F.try_element_at(rec, F.lit("Result"))
    return F.when(r.isNull() | (r == ""), F.lit(UNKNOWN)).otherwise(r)


def band_metrics(rows: DataFrame) -> DataFrame:
    """Per (quality_id, numeric metric present): band and band order."""
    parsed = rows.select("quality_id", _record().alias("rec"))
    return _banded(_raw_entries(parsed, ()).where("present"), ["quality_id"]).select(
        "quality_id", "metric", "band", "band_order")


def _entries(rows: DataFrame, keys, categoricals) -> DataFrame:
    """One row per (record, metric present): keys, metric, band, order, result, is_categorical."""
    parsed = rows.select(*keys, _record().alias("rec")).select(
        *keys, "rec", result_text(F.col("rec")).alias("result"))
    return _banded(_raw_entries(parsed, categoricals), [*keys, "result"])


def _distinct_counts(df: DataFrame, keys, value: Column, name: str) -> DataFrame:
    """Distinct values per key, counted in two steps so that no task holds a key's values."""
    return df.select(*keys, value.alias("_value")).distinct().groupBy(*keys).agg(
        F.count("*").alias(name))


def quality_histogram(rows: DataFrame) -> DataFrame:
    """Daily whole-population histogram per (metric, band, result), with free-text guards.

    Records are parsed once and counted per (day, metric, band, result),
    absent fields included; both caps (distinct results per day, distinct
    categorical values per day with absent and null as one) are then read off
    that small aggregate before absent entries are dropped.
    """
    scoped = rows.where(F.col("scope") == "all")
    entries = _entries(scoped, ["business_date"], CATEGORICAL_METRICS)
    counted = entries.groupBy("business_date", "metric", "present", "band", "result").agg(
        F.min("band_order").alias("band_order"), F.count("*").alias("n"))
    counted = computed_once(counted, "quality_counts")
    value = F.when(F.col("present") & (F.col("band") != UNKNOWN), F.col("band")).otherwise(
        F.lit("\u0000missing"))
    capped = (counted.where(F.col("present"))
              .join(_distinct_counts(counted, ["business_date"], F.col("result"), "_results"),
                    "business_date")
              .join(_distinct_counts(counted, ["business_date", "metric"], value, "_values"),
                    ["business_date", "metric"]))
    categorical = F.col("metric").isin(*CATEGORICAL_METRICS)
    labelled = capped.select(
        "business_date", "metric",
        F.when(categorical & (F.col("_values") > CATEGORY_CAP), F.lit(HIGH_CARDINALITY))
         .otherwise(F.col("band")).alias("band"),
        F.when(F.col("_results") > CATEGORY_CAP, F.lit(MANY)).otherwise(F.col("result"))
         .alias("result"),
        "band_order", "n")
    return (labelled.groupBy("business_date", "metric", "band", "result")
                    .agg(F.min("band_order").alias("band_order"), F.sum("n").alias("n")))


def entity_days(fetches: DataFrame) -> DataFrame:
    """(entity_kind, entity_id, business_date) with traffic in that day's parent report."""
    aff = (affiliate_rows(fetches).where((F.col("received") > 0) & F.col("affiliate_id").isNotNull())
           .select(F.lit("affiliate").alias("entity_kind"), F.col("affiliate_id").alias("entity_id"),
                   "business_date"))
    tiers = (tier_rows(fetches).where(F.col("processed") > 0)
             .select(F.lit("tier").alias("entity_kind"), F.col("lender_tier_id").alias("entity_id"),
                     "business_date"))
    return aff.unionByName(tiers).distinct()


def quality_by_entity(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Daily histograms per affiliate and per lender tier; two categoricals capped per entity-day."""
    scoped = rows.where(F.col("scope").isin("affiliate", "tier")).select(
        F.col("scope").alias("entity_kind"),
        F.when(F.col("scope") == "affiliate", F.col("affiliate_id"))
         .otherwise(F.col("lender_tier_id")).alias("entity_id"),
        "business_date", "record")
    keyed = scoped.join(entity_days(fetches), ["entity_kind", "entity_id", "business_date"],
                        "left_semi")
    keys = ["entity_kind", "entity_id", "business_date"]
    entries = _entries(keyed, keys, ENTITY_CATEGORICALS).where("present")
    counts = (entries.groupBy(*keys, "metric", "band", "result")
                     .agg(F.min("band_order").alias("band_order"), F.count("*").alias("n")))
    counts = computed_once(counts, "entity_quality_counts")
    # Distinct values per (entity, day, metric) read off the aggregate; the cap only
    # applies to the two categoricals.
    values = _distinct_counts(counts, [*keys, "metric"], F.col("band"), "_v")
    capped = counts.join(values, [*keys, "metric"]).where(
        ~(F.col("metric").isin(*ENTITY_CATEGORICALS) & (F.col("_v") > CATEGORY_CAP)))
    return (capped.where(F.col("result") != NOT_PROCESSED)
                  .select(*keys, "metric", "band", "result", "band_order", "n"))


def quality_lift(hist: DataFrame, as_of=AS_OF, days: int = DAYS, columns: int = 4,
                 min_band: int = 10) -> DataFrame:
    """Per (metric, band) and each of the commonest results: rate and lift against the metric."""
    rows = in_window(hist, as_of, days)
    top = top_k(rows.groupBy("result").agg(F.sum("n").alias("_n")), columns,
                [F.desc("_n"), F.asc("result")], "_col").select("_col", "result")
    band = rows.groupBy("metric", "band").agg(F.sum("n").alias("n"),
                                              F.min("band_order").alias("band_order"))
    metric_total = band.groupBy("metric").agg(F.sum("n").alias("_mt"))
    band_result = (rows.join(F.broadcast(top.select("result")), "result")
                       .groupBy("metric", "band", "result").agg(F.sum("n").alias("_nr")))
    metric_result = band_result.groupBy("metric", "result").agg(F.sum("_nr").alias("_mr"))
    # Every band gets one row per column result: explode the column positions, then
    # look each position's result up in the (at most ``columns``-row) top table.
    grid = (band.select("*", F.explode(F.sequence(F.lit(1), F.lit(columns))).alias("_col"))
                .join(F.broadcast(top), "_col").drop("_col"))
    out = (grid.join(metric_total, "metric")
               .join(band_result, ["metric", "band", "result"], "left")
               .join(metric_result, ["metric", "result"], "left"))
    nr = F.coalesce(F.col("_nr"), F.lit(0))
    rate = 100 * nr / F.col("n")
    metric_rate = 100 * F.coalesce(F.col("_mr"), F.lit(0)) / F.col("_mt")
    lift = rate - metric_rate
    shown = F.col("n") >= min_band
    mark = F.when(F.abs(lift) >= 10, "strong").when(F.abs(lift) >= 5, "notable")
    return out.select("metric", "band", "result", "band_order",
                      F.when(shown, F.col("n")).alias("n"),
                      F.when(shown, F.col("n") / F.col("_mt")).alias("share"),
                      F.when(shown, rate).alias("rate"), F.when(shown, lift).alias("lift"),
                      F.when(shown, mark).alias("mark"))


def population_members(fetches: DataFrame) -> DataFrame:
    """(population, affiliate_id): non-test affiliates ever seen with an id in that report."""
    return (affiliate_rows(fetches)
            .where(F.col("affiliate_id").isNotNull() & ~F.col("affiliate_id").isin(*TEST_AFFILIATES))
            .select(F.col("source").alias("population"), "affiliate_id").distinct())


def _band_rates(rows: DataFrame, keys) -> DataFrame:
    return (rows.groupBy(*keys, "band").agg(
        F.sum("n").alias("leads"),
        F.coalesce(F.sum(F.when(F.col("result") == "Sold", F.col("n"))), F.lit(0)).alias("_sold"))
        .select(*keys, "band", F.col("leads").cast("bigint").alias("leads"),
                F.coalesce(ratio(F.col("_sold"), F.col("leads")), F.lit(0.0)).alias("sold_rate")))


def band_sold_rates(hist: DataFrame, by_entity: DataFrame, members: DataFrame,
                    metric: str = SCORE_METRIC, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Leads and sold rate per band, for everyone and within each affiliate population."""
    everyone = (in_window(hist, as_of, days).where(F.col("metric") == metric)
                .withColumn("population", F.lit("all")))
    entity = _population_rows(by_entity, members, metric, as_of, days)
    return _band_rates(everyone.select("population", "band", "result", "n")
                       .unionByName(entity.select("population", "band", "result", "n")),
                       ["population"])


def _population_rows(by_entity, members, metric, as_of, days) -> DataFrame:
    rows = (in_window(by_entity, as_of, days)
            .where((F.col("entity_kind") == "affiliate") & (F.col("metric") == metric))
            .withColumnRenamed("entity_id", "affiliate_id"))
    return rows.join(members, "affiliate_id")


def expected_rate(by_entity: DataFrame, members: DataFrame, rates: DataFrame,
                  metric: str = SCORE_METRIC, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per (population, affiliate): the sold rate its band mix earns at the population's rates."""
    rows = _population_rows(by_entity, members, metric, as_of, days)
    bands = rows.groupBy("population", "affiliate_id", "band").agg(F.sum("n").alias("_n"))
    pop_rates = rates.where(F.col("population") != "all").select("population", "band", "sold_rate")
    joined = bands.join(F.broadcast(pop_rates), ["population", "band"], "left")
    agg = joined.groupBy("population", "affiliate_id").agg(
        F.sum("_n").alias("leads"),
        F.sum(F.col("_n") * F.coalesce(F.col("sold_rate"), F.lit(0.0))).alias("_w"))
    return (agg.where(F.col("leads") > 0)
               .select("population", "affiliate_id", F.col("leads").cast("bigint"),
                       (F.col("_w") / F.col("leads")).alias("expected")))


def scorecard(rows: DataFrame, by_pair: DataFrame, expected: DataFrame, affiliates: DataFrame,
              as_of=AS_OF, days: int = DAYS, k: int = 80) -> DataFrame:
    """Top affiliate sources by profit per lead, with ping acceptance and a quality index."""
    sums = ("sold", "revenue", "commission", "bs_cost", "profit")
    per = (in_window(rows, as_of, days).where(not_test_affiliate())
           .groupBy("name", "source").agg(F.max("affiliate_id").alias("affiliate_id"),
                                          F.sum("received").alias("leads"),
                                          *[F.sum(c).alias(c) for c in sums])
           .where(F.col("leads") > 0))
    s = F.col("status_id")
    pings = (in_window(by_pair, as_of, days).where(not_test_lender())
             .groupBy("affiliate_id").agg(
                 F.sum(F.when(s.isin(1, 2, 3), F.col("pings"))).alias("reached"),
                 F.sum(F.when(s == 1, F.col("pings"))).alias("ping_sold")))
    exp = expected.select(F.col("population").alias("source"), "affiliate_id", "expected")
    names = affiliates.select(F.col("id").alias("affiliate_id"), F.col("name").alias("_aname"))
    j = (per.join(pings, "affiliate_id", "left").join(exp, ["source", "affiliate_id"], "left")
            .join(names, "affiliate_id", "left"))
    sold_rate = F.col("sold") / F.col("leads")
    scored = j.select(
        "name", "source", "affiliate_id",
        F.coalesce(F.col("_aname"), F.col("name")).alias("display_name"),
        F.col("leads").cast("bigint"), F.col("sold").cast("bigint"), sold_rate.alias("sold_rate"),
        "revenue", "profit", (F.col("revenue") / F.col("leads")).alias("revenue_per_lead"),
        (F.col("profit") / F.col("leads")).alias("profit_per_lead"),
        F.coalesce(F.col("reached"), F.lit(None)).cast("bigint").alias("reached"),
        ratio(F.col("ping_sold"), F.col("reached")).alias("acceptance"), "expected",
        F.when((F.col("expected") > 0) & (F.col("leads") >= 100), sold_rate / F.col("expected"))
         .alias("quality_index"))
    top = top_k(scored, k, [F.desc("profit_per_lead"), F.asc_nulls_first("name"), F.asc("source")])
    return top.select("rank", *[c for c in scored.columns])


def tier_lenders(tiers: DataFrame) -> DataFrame:
    return tiers.select(F.col("id").alias("lender_tier_id"), F.col("lender_id").alias("_lender"))


def lender_demographics(by_entity: DataFrame, tiers: DataFrame, as_of=AS_OF,
                        days: int = DAYS) -> DataFrame:
    """Offered, passed and sold per (metric, lender, band), plus all lenders together."""
    rows = (in_window(by_entity, as_of, days).where(F.col("entity_kind") == "tier")
            .withColumnRenamed("entity_id", "lender_tier_id")
            .join(tier_lenders(tiers), "lender_tier_id", "left")
            .withColumn("lender_id", F.coalesce(F.col("_lender"), -F.col("lender_tier_id"))))
    r = F.col("result")
    per = rows.groupBy("metric", "lender_id", "band").agg(
        F.min("band_order").alias("band_order"), F.sum("n").alias("offered"),
        F.sum(F.when(r.isin("Sold", "Decline", "Error"), F.col("n")).otherwise(0)).alias("passed"),
        F.sum(F.when(r == "Sold", F.col("n")).otherwise(0)).alias("sold"))
    every = per.groupBy("metric", "band").agg(
        F.lit(None).cast("int").alias("lender_id"), F.min("band_order").alias("band_order"),
        F.sum("offered").alias("offered"), F.sum("passed").alias("passed"),
        F.sum("sold").alias("sold"))
    cols = ["metric", "lender_id", "band", "band_order", "offered", "passed", "sold"]
    out = per.select(*cols).unionByName(every.select(*cols))
    return out.select("metric", "lender_id", "band", "band_order",
                      *[F.col(c).cast("bigint").alias(c) for c in ("offered", "passed", "sold")])


def purchases(by_entity: DataFrame, tiers: DataFrame, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Sold tier-histogram counts attributed to both the tier and its lender."""
    rows = (in_window(by_entity, as_of, days)
            .where((F.col("entity_kind") == "tier") & (F.col("result") == "Sold")
                   & ~((F.col("metric") == "Age") & (F.col("band") == "<18")))
            .withColumnRenamed("entity_id", "lender_tier_id")
            .join(tier_lenders(tiers), "lender_tier_id", "left"))
    buyer = F.explode(F.array(
        F.struct(F.lit("tier").alias("buyer_kind"), F.col("lender_tier_id").alias("buyer_id")),
        F.struct(F.lit("lender").alias("buyer_kind"),
                 F.coalesce(F.col("_lender"), -F.col("lender_tier_id")).alias("buyer_id"))))
    return rows.select("business_date", "metric", "band", "n", buyer.alias("b")).select(
        "b.buyer_kind", "b.buyer_id", "business_date", "metric", "band", "n")


def _shown_buyers(bought: DataFrame, minimum: int) -> DataFrame:
    """Buyers whose largest purchase count over metrics reaches ``minimum``."""
    return (bought.groupBy("buyer_kind", "buyer_id").agg(F.max("bought").alias("_m"))
                  .where(F.col("_m") >= minimum).select("buyer_kind", "buyer_id"))


def buyer_profile(hist: DataFrame, by_entity: DataFrame, tiers: DataFrame, as_of=AS_OF,
                  days: int = DAYS, minimum: int = MIN_PURCHASES) -> DataFrame:
    """Per buyer, metric and pool band: share of purchases against the pool, index and take."""
    pool = (in_window(hist, as_of, days)
            .where(~((F.col("metric") == "Age") & (F.col("band") == "<18")))
            .groupBy("metric", "band").agg(F.sum("n").alias("pool")))
    pool = pool.withColumn("pool_share",
                           F.col("pool") / F.sum("pool").over(Window.partitionBy("metric")))
    bought_band = (purchases(by_entity, tiers, as_of, days)
                   .groupBy("buyer_kind", "buyer_id", "metric", "band").agg(F.sum("n").alias("n")))
    bought = bought_band.groupBy("buyer_kind", "buyer_id", "metric").agg(
        F.sum("n").alias("bought"))
    shown = bought.join(_shown_buyers(bought, minimum), ["buyer_kind", "buyer_id"], "left_semi")
    grid = shown.where(F.col("bought") > 0).join(pool, "metric")
    out = grid.join(bought_band, ["buyer_kind", "buyer_id", "metric", "band"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    share = n / F.col("bought")
    return out.select("buyer_kind", "buyer_id", "metric", "band", n.alias("n"),
                      share.alias("share"), "pool_share",
                      F.when(F.col("pool_share") != 0, 100 * share / F.col("pool_share"))
                       .alias("index"),
                      F.when(F.col("pool") != 0, n / F.col("pool")).alias("take"))


def axis_positions(dates: DataFrame) -> DataFrame:
    """Distinct dates numbered from the latest (1) backwards, and how many there are."""
    d = dates.select("business_date").distinct()
    w = Window.orderBy(F.desc("business_date"))
    return d.select("business_date", F.row_number().over(w).alias("pos_from_end"),
                    F.count("*").over(Window.partitionBy()).alias("axis_days"))


def buyer_mix_trend(by_entity: DataFrame, tiers: DataFrame, as_of=AS_OF, days: int = DAYS,
                    minimum: int = MIN_PURCHASES, recent: int = 7) -> DataFrame:
    """Per buyer, metric and bought band: rolling 7-day share and a two-sided shift call."""
    axis = axis_positions(in_window(by_entity, as_of, days).where(F.col("entity_kind") == "tier"))
    bought_rows = purchases(by_entity, tiers, as_of, days)
    bought = bought_rows.groupBy("buyer_kind", "buyer_id", "metric").agg(F.sum("n").alias("bought"))
    keys = ["buyer_kind", "buyer_id"]
    rows = (bought_rows.join(_shown_buyers(bought, minimum), keys, "left_semi")
            .join(F.broadcast(axis), "business_date"))
    is_recent = F.col("pos_from_end") <= recent
    per_band = rows.groupBy(*keys, "metric", "band").agg(
        F.sum(F.when(is_recent, F.col("n")).otherwise(0)).alias("band_recent"),
        F.sum(F.when(~is_recent, F.col("n")).otherwise(0)).alias("band_before"),
        F.max("axis_days").alias("axis_days"))
    per_metric = rows.groupBy(*keys, "metric").agg(
        F.sum(F.when(is_recent, F.col("n")).otherwise(0)).alias("metric_recent"),
        F.sum(F.when(~is_recent, F.col("n")).otherwise(0)).alias("metric_before"))
    j = per_band.join(per_metric, keys + ["metric"])
    a = assess_rate(F.col("band_recent"), F.col("metric_recent"), F.col("band_before"), F.col("metric_before"))
    last = F.when(F.col("axis_days") >= recent, ratio(F.col("band_recent"), F.col("metric_recent")))
    return j.select(*keys, "metric", "band", last.alias("last_point"),
                    a["current"].alias("current"), a["baseline"].alias("baseline"),
                    a["change"].alias("change"),
                    assess_shift(F.col("band_recent"), F.col("metric_recent"), F.col("band_before"), F.col("metric_before")).alias("shift"))


def merge_renamed_metric(history: DataFrame, old: str, new: str) -> DataFrame:
    """Renames ``old`` to ``new`` through (business_date, metric, n) history.

    On a day holding both names the old rows are dropped; elsewhere they take the
    new name. Rerunning it changes nothing.
    """
    new_days = history.where(F.col("metric") == new).select("business_date").distinct()
    old_rows = (history.where(F.col("metric") == old)
                       .join(new_days, "business_date", "left_anti")
                       .withColumn("metric", F.lit(new)))
    return history.where(F.col("metric") != old).unionByName(old_rows)


def field_presence(rows: DataFrame, fields) -> DataFrame:
    """Per (business_date, field): scope-'all' records whose object carries the field."""
    rec = _record()
    present = F.explode(F.array(*[F.struct(F.lit(f).alias("metric"),
                                           F.map_contains_key(rec, F.lit(f)).alias("has"))
                                  for f in fields]))
    return (rows.where(F.col("scope") == "all").select("business_date", present.alias("p"))
                .where("p.has").groupBy("business_date", F.col("p.metric").alias("metric"))
                .agg(F.count("*").alias("n")))


# ---------------------------------------------------------------- jobs over a table folder

OLD_INCOME_NAME = "WagesAndCentrelinkMonthly"
NEW_INCOME_NAME = "WageAndCenterlinkMonthly"


def band_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return band_metrics(Tables(spark, root).quality_rows)


def quality_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_histogram(Tables(spark, root).quality_rows)


def quality_by_entity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality_by_entity(t.quality_rows, t.report_fetches)


def quality_lift_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_lift(quality_histogram_job(spark, root))


def _rates(spark, root):
    t = Tables(spark, root)
    by_entity = quality_by_entity(t.quality_rows, t.report_fetches)
    members = population_members(t.report_fetches)
    rates = band_sold_rates(quality_histogram(t.quality_rows), by_entity, members)
    return t, by_entity, members, rates


def band_sold_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return _rates(spark, root)[3]


def expected_rate_job(spark: SparkSession, root: str) -> DataFrame:
    _, by_entity, members, rates = _rates(spark, root)
    return expected_rate(by_entity, members, rates)


def scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t, by_entity, members, rates = _rates(spark, root)
    return scorecard(affiliate_rows(t.report_fetches), pings_by_pair(recent_pings(t.pings, AS_OF, DAYS)),
                     expected_rate(by_entity, members, rates), t.affiliates)


def lender_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lender_demographics(quality_by_entity(t.quality_rows, t.report_fetches), t.lender_tiers)


def buyer_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyer_profile(quality_histogram(t.quality_rows),
                         quality_by_entity(t.quality_rows, t.report_fetches), t.lender_tiers)


def buyer_mix_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyer_mix_trend(quality_by_entity(t.quality_rows, t.report_fetches), t.lender_tiers)


def merge_renamed_metric_job(spark: SparkSession, root: str) -> DataFrame:
    history = field_presence(Tables(spark, root).quality_rows, (OLD_INCOME_NAME, NEW_INCOME_NAME))
    return merge_renamed_metric(history, OLD_INCOME_NAME, NEW_INCOME_NAME).select(
        "business_date", "metric", "n")
