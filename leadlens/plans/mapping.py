"""Analysts' lender-tier mapping: replaying edits with an audit trail, and its consensus.

Edits are applied in (updated_at, edit_id) order. For one (tier, field) the
value after an edit is simply the value that edit supplied, so replaying the
log is a window over each (tier, field): the audit row compares an edit's
value with the previous supplied one, and the final mapping keeps the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.constants import LENDER_TYPES
from leadlens.plans.warehouse import clean_text, most_frequent
from leadlens.session import run_folder
from leadlens.sources.store import replace_table
from leadlens.sources.tables import Tables

FIELDS = ("brand", "company", "lender_type", "notes")
LENDER_WIDE_FIELDS = ("brand", "company", "lender_type")
MAX_LENGTH = {"brand": 120, "company": 120, "lender_type": 120, "notes": 1000}


def _clean(field: str) -> Column:
    value = F.trim(F.col(field))
    if field == "lender_type":
        value = F.lower(value)
    return F.nullif(F.substring(value, 1, MAX_LENGTH[field]), F.lit(""))


def clean_edits(edits: DataFrame) -> DataFrame:
    """Edits with cleaned fields and a supplied flag per field; invalid types rejected whole."""
    typed = F.lower(F.trim(F.col("lender_type")))
    valid = F.col("lender_type").isNull() | (typed == "") | typed.isin(*LENDER_TYPES)
    return edits.where(valid).select(
        "edit_id", "lender_tier_id", "lender_id", "updated_by", "updated_at",
        *[F.struct(F.col(f).isNotNull().alias("supplied"), _clean(f).alias("value")).alias(f)
          for f in FIELDS])


def field_sets(edits: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per (edit, tier, field) the edit sets: the cleaned value (NULL clears)."""
    cleaned = clean_edits(edits)
    per_tier = cleaned.where(F.col("lender_tier_id").isNotNull())
    wide = (cleaned.where(F.col("lender_tier_id").isNull()).drop("lender_tier_id")
            .join(tiers.select(F.col("id").alias("lender_tier_id"), "lender_id"), "lender_id"))

    def unpivot(df: DataFrame, fields, keep_blank: bool) -> DataFrame:
        items = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}.value").alias("value"),
                                   (F.col(f"{f}.supplied") if keep_blank
                                    else F.col(f"{f}.value").isNotNull()).alias("sets"))
                          for f in fields])
        return (df.select("edit_id", "lender_tier_id", "updated_by", "updated_at",
                          F.explode(items).alias("s"))
                  .where("s.sets")
                  .select("edit_id", "lender_tier_id", "updated_by", "updated_at", "s.field",
                          "s.value"))

    return unpivot(per_tier, FIELDS, True).unionByName(unpivot(wide, LENDER_WIDE_FIELDS, False))


def tier_mapping_admin(edits: DataFrame, tiers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(audit rows, final mapping). One audit row per real field change."""
    sets = field_sets(edits, tiers)
    order = Window.partitionBy("lender_tier_id", "field").orderBy("updated_at", "edit_id")
    before = F.lag("value").over(order)
    audit = (sets.withColumn("before", before)
                 .where(~F.col("before").eqNullSafe(F.col("value")))
                 .select("edit_id", "lender_tier_id", "field", "before",
                         F.col("value").alias("after"), F.col("updated_by").alias("username"),
                         F.col("updated_at").alias("at")))
    last = sets.groupBy("lender_tier_id", "field").agg(
        F.max(F.struct("updated_at", "edit_id", "value", "updated_by")).alias("l"))
    mapping = last.groupBy("lender_tier_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("l.value"))).alias(f) for f in FIELDS],
        F.max(F.struct(F.col("l.updated_at"), F.col("l.edit_id"), F.col("l.updated_by")))
         .alias("_u"))
    mapping = mapping.select("lender_tier_id", *FIELDS,
                             F.col("_u.updated_by").alias("updated_by"),
                             F.col("_u.updated_at").alias("updated_at"))
    return audit, mapping


def resolve_mapping(tiers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every tier with its mapping applied; brand falls back to lender name, then tier name."""
    m = mapping.select(F.col("lender_tier_id").alias("tier_id"), "brand", "company", "lender_type",
                       "notes", F.lit(True).alias("_mapped"))
    t = tiers.select(F.col("id").alias("tier_id"), F.col("name").alias("tier_name"), "lender_id",
                     clean_text("lender_name").alias("lender"), "price",
                     F.coalesce(F.col("is_active"), F.lit(False)).alias("active"))
    j = t.join(m, "tier_id", "left")
    return j.select("tier_id", "tier_name", "lender_id", "lender", "price", "active",
                    F.coalesce("brand", "lender", "tier_name").alias("brand"), "company",
                    "lender_type", "notes", F.coalesce("_mapped", F.lit(False)).alias("mapped"))


def consensus_profile(resolved: DataFrame) -> DataFrame:
    """Per lender: commonest brand and company; type only when every typed tier agrees."""
    lenders = resolved.select("lender_id").distinct()
    brand = most_frequent(resolved.select("lender_id", clean_text("brand").alias("brand")),
                          "lender_id", "brand", "brand")
    company = most_frequent(resolved.select("lender_id", clean_text("company").alias("company")),
                            "lender_id", "company", "company")
    types = resolved.groupBy("lender_id").agg(
        F.countDistinct("lender_type").alias("_n"), F.max("lender_type").alias("_t"))
    return (lenders.join(brand, "lender_id", "left").join(company, "lender_id", "left")
                   .join(types, "lender_id", "left")
                   .select("lender_id", "brand", "company",
                           F.when(F.col("_n") == 1, F.col("_t")).alias("lender_type")))


# ---------------------------------------------------------------- jobs over a table folder

def tier_mapping_admin_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail of all edits, stored beside the mapping they lead to."""
    t = Tables(spark, root)
    audit, mapping = tier_mapping_admin(t.tier_mapping_edits, t.lender_tiers)
    store = run_folder(spark, "tier_mapping")
    replace_table(mapping, f"{store}/mapping")
    return replace_table(audit, f"{store}/audit")


def resolve_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_mapping(t.lender_tiers, tier_mapping_admin(t.tier_mapping_edits,
                                                               t.lender_tiers)[1])


def consensus_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return consensus_profile(resolve_mapping_job(spark, root))
