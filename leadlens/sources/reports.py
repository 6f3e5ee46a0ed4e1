"""Landed report bodies: choosing the report of record and parsing it into rows.

Bodies are JSON text. Every numeric field is read as text first and then
``try_cast``, so numbers sent as strings parse and junk reads as NULL rather than
discarding the whole document. Absent and JSON-null numbers read 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.constants import AFFILIATE_REPORT_SOURCES
from leadlens.functions.cast import try_cast
from leadlens.session import run_folder
from leadlens.sources.store import replace_table
from leadlens.sources.tables import Tables

# Tier report fields: output column -> JSON field names, first non-null wins.
TIER_COUNTS = (("ignored", ("TotalIgnored",)),
               ("processed", ("TotalProccessed", "TotalProcessed")),
               ("sent", ("TotalSent",)), ("accepted", ("TotalAccepted",)),
               ("blacklist", ("TotalBlacklist",)), ("redirect", ("TotalRedirect",)))
TIER_MONEY = (("revenue", ("TotalRevenue",)), ("commission", ("TotalCommission",)),
              ("profit", ("TotalProfit",)), ("blacklist_price", ("TotalBlacklistPrice",)))

# Affiliate report fields: output column -> JSON field names, first non-null wins.
AFFILIATE_COUNTS = (("received", ("TotalReceived",)), ("accepted_tc", ("TotalAcceptedTC",)),
                    ("bs_refreshed", ("TotalBsRefreshed",)), ("duplicate", ("TotalDuplicate",)),
                    ("bs_extracted", ("TotalBsExtracted",)), ("submitted", ("TotalSubmitted",)),
                    ("sold", ("TotalSold",)), ("decline", ("TotalDecline",)),
                    ("redirect", ("TotalRedirect",)), ("funded", ("TotalFunded",)))
AFFILIATE_MONEY = (("revenue", ("TotalRevenue",)), ("commission", ("TotalCommission",)),
                   ("bs_cost", ("TotalBSCost", "TotalBsCost")),
                   ("final_commission", ("TotalFinalCommission",)),
                   ("profit", ("TotalProfit",)), ("final_profit", ("TotalFinalProfit",)),
                   ("adword_spent", ("TotalAdwordSpent",)),
                   ("volume_comparison_pct", ("VolumeComparisonPercentage",)))

# Trailing "(digits)" in an affiliate name carries its id.
AFFILIATE_ID_PATTERN = r"\((\d+)\)\s*$"


TEXT_MAP = "map<string,string>"


def _text_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in sorted(set(fields))])


def member(obj: str, name: str) -> Column:
    """A member of a parsed JSON object (exact, case-sensitive key), NULL when absent."""
    return F.try_element_at(F.col(obj), F.lit(name))


def _first(obj: str, names) -> Column:
    return F.coalesce(*[member(obj, n) for n in names])


def count_field(obj: str, names) -> Column:
    return F.coalesce(try_cast(try_cast(_first(obj, names), "double"), "decimal(38,6)")
                       .cast("bigint"), F.lit(0).cast("bigint"))


def money_field(obj: str, names) -> Column:
    return F.coalesce(try_cast(_first(obj, names), "double"), F.lit(0.0))


def report_of_record(fetches: DataFrame) -> DataFrame:
    """Per (business_date, kind), the ok fetch that stands.

    Applying ok fetches in (fetched_at, fetch_id) order where complete replaces
    anything and live replaces only live leaves the latest complete fetch if
    there is one, else the latest live fetch: a single grouped max over
    (complete, fetched_at, fetch_id).
    """
    ok = fetches.where(F.col("status") == "ok")
    best = ok.groupBy("business_date", "kind").agg(
        F.max(F.struct("complete", "fetched_at", "fetch_id")).alias("_s"),
        F.count("*").alias("fetches"))
    return best.select("business_date", "kind", F.col("_s.fetch_id").alias("fetch_id"),
                       F.col("_s.fetched_at").alias("fetched_at"),
                       F.col("_s.complete").alias("complete"), "fetches")


def record_bodies(fetches: DataFrame, kinds) -> DataFrame:
    """Bodies of the reports of record of the given kinds, chosen among fetches with a body."""
    wanted = fetches.where(F.col("kind").isin(*kinds) & F.col("body").isNotNull())
    rec = report_of_record(wanted).select("fetch_id", F.col("complete").alias("record_complete"))
    return wanted.join(rec, "fetch_id").select("business_date", "kind", "fetch_id", "fetched_at",
                                               "complete", "body")


def parse_object(body: Column) -> Column:
    """A JSON object as key -> member text; nested members stay JSON text."""
    return F.from_json(body, TEXT_MAP)


def _items(obj: str) -> Column:
    """The ``Items`` array of a parsed object, each element as key -> member text."""
    return F.from_json(member(obj, "Items"), f"array<{TEXT_MAP}>")


def tier_report(fetches: DataFrame) -> DataFrame:
    """Per day of record: one row per tier in the tiers report plus its totals row."""
    bodies = record_bodies(fetches, ["tiers"]).where(F.col("body").isNotNull())
    parsed = bodies.select("business_date", parse_object(F.col("body")).alias("j"))
    items = parsed.select("business_date", F.explode(_items("j")).alias("i"))
    tier_rows = items.select(
        "business_date", F.lit("tier").alias("row_kind"),
        F.coalesce(try_cast(try_cast(member("i", "LenderTierId"), "double"), "int"), F.lit(0))
         .alias("lender_tier_id"),
        member("i", "LenderTierName").alias("name"),
        *[count_field("i", n).alias(c) for c, n in TIER_COUNTS],
        money_field("i", ("ConversionRate",)).alias("conversion_rate"),
        money_field("i", ("EarningPerLead",)).alias("earning_per_lead"),
        money_field("i", ("ExtraIncome",)).alias("extra_income"),
        *[money_field("i", n).alias(c) for c, n in TIER_MONEY])
    totals = parsed.where(F.col("j").isNotNull()).select(
        "business_date", F.lit("totals").alias("row_kind"),
        F.lit(None).cast("int").alias("lender_tier_id"), F.lit(None).cast("string").alias("name"),
        *[count_field("j", n).alias(c) for c, n in TIER_COUNTS],
        money_field("j", ("TotalConversionRate",)).alias("conversion_rate"),
        F.lit(None).cast("double").alias("earning_per_lead"),
        money_field("j", ("TotalExtraIncome",)).alias("extra_income"),
        *[money_field("j", n).alias(c) for c, n in TIER_MONEY])
    cols = ["business_date", "row_kind", "lender_tier_id", "name", "ignored", "processed", "sent",
            "accepted", "blacklist", "redirect", "conversion_rate", "earning_per_lead",
            "extra_income", "revenue", "commission", "profit", "blacklist_price"]
    return tier_rows.select(*cols).unionByName(totals.select(*cols))


def affiliate_id_from_name(name: Column) -> Column:
    """The digits of a final '(digits)' in the name (trailing spaces allowed), else NULL."""
    digits = F.regexp_extract(name, AFFILIATE_ID_PATTERN, 1)
    return try_cast(F.nullif(digits, F.lit("")), "int")


def affiliate_report(fetches: DataFrame) -> DataFrame:
    """Per day of record and population: one row per affiliate name plus a totals row."""
    bodies = record_bodies(fetches, list(AFFILIATE_REPORT_SOURCES)).where(
        F.col("body").isNotNull())
    source = F.create_map(*[F.lit(x) for kv in AFFILIATE_REPORT_SOURCES.items() for x in kv])
    parsed = bodies.select("business_date", source[F.col("kind")].alias("source"),
                           parse_object(F.col("body")).alias("j"))
    items = parsed.select("business_date", "source", F.explode(_items("j")).alias("i"))
    measures = [c for c, _ in AFFILIATE_COUNTS + AFFILIATE_MONEY]
    rows = items.select(
        "business_date", "source", F.lit("affiliate").alias("row_kind"),
        member("i", "AffiliateName").alias("name"),
        affiliate_id_from_name(member("i", "AffiliateName")).alias("affiliate_id"),
        *[count_field("i", n).alias(c) for c, n in AFFILIATE_COUNTS],
        *[money_field("i", n).alias(c) for c, n in AFFILIATE_MONEY])
    totals = parsed.where(F.col("j").isNotNull()).select(
        "business_date", "source", F.lit("totals").alias("row_kind"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("affiliate_id"),
        *[count_field("j", n).alias(c) for c, n in AFFILIATE_COUNTS],
        *[money_field("j", n).alias(c) for c, n in AFFILIATE_MONEY])
    cols = ["business_date", "source", "row_kind", "name", "affiliate_id"] + measures
    return rows.select(*cols).unionByName(totals.select(*cols))


def affiliate_rows(fetches: DataFrame) -> DataFrame:
    return affiliate_report(fetches).where(F.col("row_kind") == "affiliate")


def tier_rows(fetches: DataFrame) -> DataFrame:
    return tier_report(fetches).where(F.col("row_kind") == "tier")


def latest_ok_body(fetches: DataFrame, kind: str) -> DataFrame:
    """The body of the latest ok fetch of a kind, by (fetched_at, fetch_id)."""
    ok = fetches.where((F.col("kind") == kind) & (F.col("status") == "ok"))
    latest = ok.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_s"))
    return ok.join(F.broadcast(latest), F.col("fetch_id") == F.col("_s.fetch_id")).select("body")


def lookup_elements(body: Column, fields) -> Column:
    """Array elements of a bare array, or of an object's ``Items``."""
    element = _text_struct(fields)
    bare = F.from_json(body, T.ArrayType(element))
    wrapped = F.from_json(body, T.StructType([T.StructField("Items", T.ArrayType(element))]))
    return F.when(F.ltrim(body).startswith("["), bare).otherwise(wrapped["Items"])


def _is_true(col: Column) -> Column:
    return F.coalesce(F.lower(F.trim(col)) == "true", F.lit(False))


# The only fields ever read from the lookups; the rest, credentials among them, stay in the body.
TIER_LOOKUP_FIELDS = ("Id", "Name", "DisplayName", "LenderId", "LenderName", "Code", "Price", "IsActive")
AFFILIATE_LOOKUP_FIELDS = ("Id", "Name", "GroupName", "IsInternalSource", "IsActive", "IsDeleted",
                           "CommissionType", "CommissionValue")


def tier_lookup(fetches: DataFrame) -> DataFrame:
    """Tier lookup snapshot: naming, lender, price and activity fields only."""
    return tier_elements(latest_ok_body(fetches, "lookup_tiers").select(
        F.explode(lookup_elements(F.col("body"), TIER_LOOKUP_FIELDS)).alias("e")))


def tier_elements(rows: DataFrame, *keep: str) -> DataFrame:
    """The tiers in ``e``, beside the columns to keep."""
    return rows.select(
        *keep,
        F.coalesce(try_cast(try_cast("e.Id", "double"), "int"), F.lit(0)).alias("id"),
        F.coalesce(F.nullif(F.col("e.Name"), F.lit("")), F.col("e.DisplayName")).alias("name"),
        F.coalesce(try_cast(try_cast("e.LenderId", "double"), "int"), F.lit(0))
         .alias("lender_id"),
        F.col("e.LenderName").alias("lender_name"), F.col("e.Code").alias("code"),
        F.coalesce(try_cast("e.Price", "double"), F.lit(0.0)).alias("price"),
        _is_true(F.col("e.IsActive")).alias("is_active"))


def affiliate_lookup(fetches: DataFrame) -> DataFrame:
    """Affiliate lookup snapshot; credentials and any unlisted field are never read out."""
    return affiliate_elements(latest_ok_body(fetches, "lookup_affiliates").select(
        F.explode(lookup_elements(F.col("body"), AFFILIATE_LOOKUP_FIELDS)).alias("e")))


def affiliate_elements(rows: DataFrame, *keep: str) -> DataFrame:
    """The affiliates in ``e``, beside the columns to keep."""
    return rows.select(
        *keep,
        try_cast(try_cast("e.Id", "double"), "int").alias("id"),
        F.col("e.Name").alias("name"), F.col("e.GroupName").alias("group_name"),
        _is_true(F.col("e.IsInternalSource")).alias("is_internal"),
        (_is_true(F.col("e.IsActive")) & ~_is_true(F.col("e.IsDeleted"))).alias("is_active"),
        F.col("e.CommissionType").alias("commission_type"),
        F.col("e.CommissionValue").alias("commission_value"))


# ---------------------------------------------------------------- jobs over a table folder

def report_of_record_job(spark: SparkSession, root: str) -> DataFrame:
    return report_of_record(Tables(spark, root).report_fetches)


def tier_report_job(spark: SparkSession, root: str) -> DataFrame:
    return tier_report(Tables(spark, root).report_fetches)


def affiliate_report_job(spark: SparkSession, root: str) -> DataFrame:
    return affiliate_report(Tables(spark, root).report_fetches)


def tier_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The tier lookup, after it has replaced the stored one whole."""
    return replace_table(tier_lookup(Tables(spark, root).report_fetches),
                         run_folder(spark, "tier_lookup"))


def affiliate_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The affiliate lookup, after it has replaced the stored one whole."""
    return replace_table(affiliate_lookup(Tables(spark, root).report_fetches),
                         run_folder(spark, "affiliate_lookup"))


REPORT_OF_RECORD_SQL = """
SELECT business_date, kind,
       arg_max(fetch_id, (complete, fetched_at, fetch_id)) AS fetch_id,
       arg_max(fetched_at, (complete, fetched_at, fetch_id)) AS fetched_at,
       arg_max(complete, (complete, fetched_at, fetch_id)) AS complete,
       count(*) AS fetches
FROM report_fetches WHERE status = 'ok'
GROUP BY business_date, kind
"""
