"""The history of lender tiers and affiliates, so that past days are read with their own facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.sources.reports import (AFFILIATE_LOOKUP_FIELDS, TIER_LOOKUP_FIELDS, affiliate_elements,
                                      lookup_elements, tier_elements)
from leadlens.sources.store import exists, read_version, write_version
from leadlens.sources.tables import Tables

ENTITIES = {"lookup_tiers": "tier", "lookup_affiliates": "affiliate"}
FACTS = {"lender_id": "int", "price": "double", "is_active": "boolean", "is_internal": "boolean",
         "commission_type": "string", "commission_value": "string"}
RUN = ("from_fetch_id", "valid_from", "change")
COLUMNS = ("entity", "id", "from_fetch_id", "valid_from", "valid_to", "change", *FACTS)


def read_lookups(fetches: DataFrame) -> DataFrame:
    """Good lookups with a body, by entity and place in time."""
    order = Window.partitionBy("kind").orderBy("fetched_at", "fetch_id")
    good = fetches.where(F.col("kind").isin(*ENTITIES) & (F.col("status") == "ok") & F.col("body").isNotNull())
    # Only the small rows are put in order; the bodies join them afterwards.
    places = good.select("kind", "fetch_id", "fetched_at").distinct().withColumn(
        "place", F.row_number().over(order))
    names = F.create_map(*[F.lit(x) for pair in ENTITIES.items() for x in pair])
    return places.join(good.select("fetch_id", "body").dropDuplicates(["fetch_id"]), "fetch_id").withColumn(
        "entity", names[F.col("kind")])


def lookup_facts(lookups: DataFrame) -> DataFrame:
    """Per (entity, place, id) the facts of its first element; elements without an id left out."""
    parts = []
    for entity, fields, read in (("tier", TIER_LOOKUP_FIELDS, tier_elements),
                                 ("affiliate", AFFILIATE_LOOKUP_FIELDS, affiliate_elements)):
        elements = lookups.where(F.col("entity") == entity).select(
            "entity", "place", F.posexplode(lookup_elements(F.col("body"), fields)).alias("position", "e"))
        rows = read(elements.where(F.col("e.Id").isNotNull()), "entity", "place", "position")
        parts.append(rows.where("id is not null").select("entity", "place", "id", "position", *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in FACTS.items()]))
    return parts[0].unionByName(parts[1]).groupBy("entity", "place", "id").agg(
        F.min_by(F.struct(*FACTS), "position").alias("facts"))


def lookup_history(fetches: DataFrame, known: DataFrame | None = None,
                   continued: Sequence[str] = ()) -> DataFrame:
    """One row per unbroken run of lookups that hold an id with the same facts.

    ``known`` is the history so far. Its open runs then stand as the lookup before the
    first of ``fetches``, and go on where the facts are the same. ``continued`` names the
    entities that had lookups by then, even empty ones.
    """
    lookups = read_lookups(fetches)
    facts = lookup_facts(lookups).withColumn("run", F.lit(None).cast(
        "struct<from_fetch_id:bigint,valid_from:timestamp_ntz,change:string>"))
    if known is not None:
        facts = facts.unionByName(known.where("valid_to is null").select(
            "entity", F.lit(0).alias("place"), "id", F.struct(*FACTS).alias("facts"),
            F.struct(*RUN).alias("run")))
    order = Window.partitionBy("entity", "id").orderBy("place")
    before = F.lag("place").over(order)
    same = (before == F.col("place") - 1) & F.lag("facts").over(order).eqNullSafe(F.col("facts"))
    marked = (facts.withColumn("held_before", F.coalesce(before == F.col("place") - 1, F.lit(False)))
                   .withColumn("opens", F.when(same, 0).otherwise(1))
                   .withColumn("no", F.sum("opens").over(order)))
    runs = marked.groupBy("entity", "id", "no").agg(
        F.min("place").alias("first"), (F.max("place") + 1).alias("after"),
        F.min_by(F.struct("facts", "run", "held_before"), "place").alias("start"))
    times = lookups.select("entity", "place", "fetch_id", "fetched_at")
    began = times.select("entity", F.col("place").alias("first"), "fetch_id", F.col("fetched_at").alias("began"))
    ended = times.select("entity", F.col("place").alias("after"), F.col("fetched_at").alias("valid_to"))
    change = (F.when((F.col("first") == 1) & ~F.col("entity").isin(*continued), "first")
               .when(F.col("start.held_before"), "changed").otherwise("new"))
    history = (runs.join(began, ["entity", "first"], "left").join(ended, ["entity", "after"], "left")
               .select("entity", "id", F.coalesce("start.run.from_fetch_id", "fetch_id").alias("from_fetch_id"),
                       F.coalesce("start.run.valid_from", "began").alias("valid_from"), "valid_to",
                       F.coalesce("start.run.change", change).alias("change"), "start.facts.*"))
    if known is not None:
        history = history.unionByName(known.where("valid_to is not null").select(*COLUMNS))
    return history.select(*COLUMNS)


def extend_history(fetches: DataFrame, store: str) -> DataFrame:
    """Adds the lookups that came after the last stored ones; returns the stored history.

    Lookups are taken in time order. After one has arrived late, build the history anew.
    """
    spark = fetches.sparkSession
    history, seen = f"{store}/history", f"{store}/seen"
    known, continued, latest = None, [], fetches.where(F.col("kind").isin(*ENTITIES))
    if exists(spark, seen):
        known = read_version(spark, history)
        last = read_version(spark, seen).withColumnRenamed("moment", "last")
        continued = [ENTITIES[r.kind] for r in last.select("kind").collect()]  # two at most
        latest = latest.join(last, "kind", "left").where(
            F.col("last").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("last"))).drop("last")
    write_version(lookup_history(latest, known, continued), history)
    write_version(read_lookups(fetches).groupBy("kind").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("moment")), seen)
    return read_version(spark, history)


def lookup_history_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Extends the history in ``store``, or starts one, by the lookups that have landed."""
    from leadlens.session import run_folder
    return extend_history(Tables(spark, root).report_fetches, store or run_folder(spark, "lookup_history"))
