"""Profiling the warehouse copies before modelling: coverage, codes, journeys, columns, shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.time import as_datetime, ts_ntz
from leadlens.operators.sessions import ordered_positions
from leadlens.operators.topk import top_k
from leadlens.plans.warehouse import dedupe_stages
from leadlens.sources.tables import DAILY_TABLES, Tables

COVERAGE_TABLES = ("leads", "lead_applications", "application_accepts", "application_stages",
                   "pings", "affiliates")
LOOKUP_MAX_ROWS = 500

# Sensitive-name substrings by category, matched in this order on names lower-cased
# with underscores removed; the first category with a match wins.
SENSITIVE_SUBSTRINGS = (
    ("BANKING", ("bsb", "sortcode", "accountnum", "accountno", "acct", "iban", "swift", "cardnum",
                 "cvv", "bankaccount")),
    ("IDENTITY", ("tfn", "medicare", "passport", "licen", "ssn", "nationalid", "dob",
                  "dateofbirth", "birth")),
    ("CREDENTIAL", ("password", "passwd", "secret", "token", "apikey", "hash", "salt")),
    ("CONTACT/PII", ("email", "phone", "mobile", "address", "postcode", "surname", "lastname",
                     "firstname", "fullname", "ipaddress")),
)
# Substrings that make a lower-cased column name look like an identifier.
IDENTIFIER_SUBSTRINGS = ("leadid", "lead_id", "guid", "uuid", "reference")

GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
DATE_LIKE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
MAX_DEPTH = 8


def _is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def date_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and first/last of every date or timestamp column, overall and by year."""
    out = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if _is_temporal(f.dataType)]
        if not cols:
            continue
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("timestamp_ntz").alias("v"))
            for c in cols])).alias("x")).select("x.*")
        overall = long.groupBy("column_name").agg(
            F.lit(None).cast("int").alias("year"), F.count("*").alias("rows"),
            F.count("v").alias("filled"), F.min("v").alias("first"), F.max("v").alias("last"))
        yearly = long.where(F.col("v").isNotNull()).groupBy(
            "column_name", F.year("v").alias("year")).agg(
            F.count("*").alias("rows"), F.count("*").alias("filled"),
            F.min("v").alias("first"), F.max("v").alias("last"))
        part = overall.unionByName(yearly).withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "year", "rows", "filled", "first", "last")


def code_profile(stages: DataFrame) -> DataFrame:
    """Per stage code: events, applications, first/last UTC day, share of events, affiliates."""
    rows = dedupe_stages(stages)
    per = rows.groupBy("stage_id").agg(
        F.count("*").alias("events"),
        F.countDistinct(F.lower("lead_application_id")).alias("applications"),
        F.min(F.to_date("date_created")).alias("first_day"),
        F.max(F.to_date("date_created")).alias("last_day"),
        F.countDistinct("affiliate_id").alias("affiliates"))
    total = F.sum("events").over(Window.partitionBy())
    return per.select("stage_id", "events", "applications", "first_day", "last_day",
                      (100 * F.col("events") / total).alias("pct_of_events"), "affiliates")


def numbered_journeys(stages: DataFrame) -> DataFrame:
    """De-duplicated timed events numbered 1, 2, ... within their application."""
    rows = dedupe_stages(stages).where(F.col("date_created").isNotNull()).withColumn(
        "application_id", F.lower("lead_application_id"))
    return ordered_positions(rows, "application_id", "date_created", "id")


def journey_positions(stages: DataFrame) -> DataFrame:
    """Per stage: occurrences and mean, lowest and highest position within its journey."""
    return numbered_journeys(stages).groupBy("stage_id").agg(
        F.count("*").alias("occurrences"), F.avg("position").alias("mean_position"),
        F.min("position").cast("int").alias("min_position"),
        F.max("position").cast("int").alias("max_position"))


def journey_paths(stages: DataFrame, now="2026-12-01 00:00:00", k: int = 20,
                  hours: int = 48) -> DataFrame:
    """Full ordered stage paths of the k most recent applications busy in the last two days."""
    rows = (dedupe_stages(stages).where(F.col("date_created").isNotNull())
            .withColumn("application_id", F.lower("lead_application_id")))
    since = ts_ntz(as_datetime(now) - dt.timedelta(hours=hours))
    per = rows.groupBy("application_id").agg(
        F.count_if(F.col("date_created") >= since).alias("_recent"),
        F.max("date_created").alias("_last"))
    chosen = top_k(per.where(F.col("_recent") > 2), k,
                   [F.desc("_last"), F.asc("application_id")]).select("application_id")
    picked = rows.join(F.broadcast(chosen), "application_id")
    agg = picked.groupBy("application_id").agg(
        F.count("*").alias("events"), F.min("date_created").alias("first_utc"),
        F.max("date_created").alias("last_utc"),
        F.array_sort(F.collect_list(F.struct("date_created", "id", "stage_id"))).alias("_p"))
    path = F.array_join(F.transform(F.col("_p"), lambda e: e["stage_id"].cast("string")), " -> ")
    return agg.select("application_id", "events", "first_utc", "last_utc", path.alias("path"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table and, per column, position, type and NULL count."""
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count("*").alias("rows"),
                        *[F.sum(F.when(F.col(f.name).isNull(), 1).otherwise(0)).alias(f"n{i}")
                          for i, f in enumerate(fields)])
        items = [F.struct(F.lit(None).cast("string").alias("column_name"),
                          F.lit(0).alias("position"), F.lit(None).cast("string").alias("data_type"),
                          F.lit(None).cast("bigint").alias("nulls"))]
        items += [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                           F.lit(f.dataType.simpleString()).alias("data_type"),
                           F.col(f"n{i}").cast("bigint").alias("nulls"))
                  for i, f in enumerate(fields)]
        part = counts.select(F.lit(name).alias("table_name"), "rows",
                             F.explode(F.array(*items)).alias("x"))
        out = part if out is None else out.unionByName(part)
    lookup = (F.col("rows") >= 1) & (F.col("rows") <= LOOKUP_MAX_ROWS)
    return out.select("table_name", "x.column_name", "x.position", "x.data_type", "rows",
                      "x.nulls", lookup.alias("lookup_candidate"))


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name) for every column of the given tables, from their schemas."""
    rows = [(name, f.name) for name, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def classify_columns(catalog: DataFrame) -> DataFrame:
    """Sensitivity category, identifier-like flag and single-table flag per column name."""
    squashed = F.regexp_replace(F.lower("column_name"), "_", "")
    lowered = F.lower("column_name")
    category = None
    for label, subs in SENSITIVE_SUBSTRINGS:
        cond = None
        for sub in subs:
            c = squashed.contains(sub)
            cond = c if cond is None else cond | c
        category = F.when(cond, label) if category is None else category.when(cond, label)
    ident = (lowered == "id") | lowered.endswith("_id")
    for sub in IDENTIFIER_SUBSTRINGS:
        ident = ident | lowered.contains(sub)
    tables_per_name = F.count("*").over(Window.partitionBy("column_name"))
    return catalog.select("table_name", "column_name", category.alias("category"),
                          ident.alias("identifier_like"), (tables_per_name == 1).alias("in_one_table"))


def json_shape(fetches: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Every path of the landed bodies with its value kind, per report kind.

    Objects contribute their members ('.key'), arrays record themselves and
    descend into element 0 ('[0]'), empty objects are 'empty_object'. Each
    level is one explode over the previous level, so the whole walk is a
    single linear plan over the parsed documents.
    """
    docs = fetches.where(F.col("body").isNotNull()).select(
        "kind", "fetch_id", F.try_parse_json("body").alias("v")).where(F.col("v").isNotNull())
    node = F.struct(F.lit("$").alias("path"), F.lit(0).alias("depth"), F.col("v").alias("v"),
                    F.lit(False).alias("done"), F.lit(None).cast("string").alias("value_kind"),
                    F.lit(None).cast("int").alias("length"))
    nodes = docs.select("kind", "fetch_id", node.alias("n"))
    for _ in range(max_depth + 1):
        nodes = nodes.select("kind", "fetch_id", F.explode(_step(F.col("n"), max_depth)).alias("n"))
    done = nodes.select("kind", "fetch_id", "n.path", "n.value_kind", "n.length")
    return done.groupBy("kind", "path", "value_kind").agg(
        F.countDistinct("fetch_id").alias("documents"), F.max("length").alias("max_length"))


def _step(n: Column, max_depth: int) -> Column:
    """One walk step: finished nodes pass through; open nodes become records and children."""
    v, path, depth = n["v"], n["path"], n["depth"]
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    arr = F.try_variant_get(v, "$", "array<variant>")
    text = F.try_variant_get(v, "$", "string")
    scalar = F.schema_of_variant(v)
    string_kind = (F.when(text.rlike(GUID_PATTERN), "guid")
                    .when(text.rlike(DATE_LIKE_PATTERN), "date_like").otherwise("string"))
    kind = (F.when(F.is_variant_null(v), "null")
             .when(obj.isNotNull(), F.when(F.size(obj) == 0, "empty_object"))
             .when(arr.isNotNull(), "array")
             .when(scalar == "BOOLEAN", "bool")
             .when(scalar == "STRING", string_kind)
             .otherwise("number"))
    is_text = scalar == "STRING"
    record = F.struct(path.alias("path"), depth.alias("depth"),
                      F.lit(None).cast("variant").alias("v"), F.lit(True).alias("done"),
                      kind.alias("value_kind"),
                      F.when(is_text, F.length(text)).cast("int").alias("length"))
    deeper = depth < max_depth
    members = F.transform(F.map_entries(obj), lambda e: F.struct(
        F.concat(path, F.lit("."), e["key"]).alias("path"), (depth + 1).alias("depth"),
        e["value"].alias("v"), F.lit(False).alias("done"),
        F.lit(None).cast("string").alias("value_kind"), F.lit(None).cast("int").alias("length")))
    first = F.array(F.struct(F.concat(path, F.lit("[0]")).alias("path"), (depth + 1).alias("depth"),
                             arr[0].alias("v"), F.lit(False).alias("done"),
                             F.lit(None).cast("string").alias("value_kind"),
                             F.lit(None).cast("int").alias("length")))
    own = F.array(F.when(kind.isNotNull(), record))
    combined = (F.when(deeper & obj.isNotNull(), F.concat(own, members))
                 .when(deeper & arr.isNotNull() & (F.size(arr) > 0), F.concat(own, first))
                 .otherwise(own))
    opened = F.filter(combined, lambda x: x.isNotNull())
    return F.when(n["done"], F.array(n)).otherwise(opened)


# ---------------------------------------------------------------- jobs over a table folder

def _tables(spark, root, names):
    t = Tables(spark, root)
    return {n: t.get(n) for n in names}


def date_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return date_coverage(_tables(spark, root, COVERAGE_TABLES))


def code_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return code_profile(Tables(spark, root).application_stages)


def journey_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return journey_positions(Tables(spark, root).application_stages)


def journey_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return journey_paths(Tables(spark, root).application_stages)


def table_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(_tables(spark, root, DAILY_TABLES))


def classify_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_columns(column_catalog(spark, _tables(spark, root, DAILY_TABLES)))


def json_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return json_shape(Tables(spark, root).report_fetches)


MODEL_SOURCES = ("leads", "lead_applications", "application_accepts", "application_stages",
                 "affiliates", "lender_tiers")


def discovery_run(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The pre-modelling profile: inventory, date coverage, code usage and classification."""
    tables = _tables(spark, root, MODEL_SOURCES)
    return {
        "table_profile": table_profile(tables),
        "date_coverage": date_coverage({n: tables[n] for n in tables if n != "lender_tiers"}),
        "code_profile": code_profile(tables["application_stages"]),
        "classify_columns": classify_columns(column_catalog(spark, tables)),
    }


def discovery_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the discovery run as one long table: (report, subject, detail, value)."""
    parts = discovery_run(spark, root)
    out = [
        parts["table_profile"].select(F.lit("table_profile").alias("report"),
                                      F.concat_ws(".", "table_name", "column_name").alias("subject"),
                                      F.col("data_type").alias("detail"),
                                      F.coalesce(F.col("nulls"), F.col("rows")).cast("double")
                                       .alias("value")),
        parts["date_coverage"].select(F.lit("date_coverage").alias("report"),
                                      F.concat_ws(".", "table_name", "column_name").alias("subject"),
                                      F.coalesce(F.col("year").cast("string"), F.lit("all"))
                                       .alias("detail"), F.col("filled").cast("double").alias("value")),
        parts["code_profile"].select(F.lit("code_profile").alias("report"),
                                     F.col("stage_id").cast("string").alias("subject"),
                                     F.lit("events").alias("detail"),
                                     F.col("events").cast("double").alias("value")),
        parts["classify_columns"].where(F.col("category").isNotNull()).select(
            F.lit("classify_columns").alias("report"),
            F.concat_ws(".", "table_name", "column_name").alias("subject"),
            F.col("category").alias("detail"), F.lit(None).cast("double").alias("value")),
    ]
    res = out[0]
    for p in out[1:]:
        res = res.unionByName(p)
    return res


CODE_PROFILE_SQL = """
WITH d AS (
  SELECT * FROM application_stages
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_utc) = 1
), p AS (
  SELECT stage_id, count(*) AS events, count(DISTINCT lower(lead_application_id)) AS applications,
         min(CAST(date_created AS DATE)) AS first_day, max(CAST(date_created AS DATE)) AS last_day,
         count(DISTINCT affiliate_id) AS affiliates
  FROM d GROUP BY stage_id
)
SELECT stage_id, events, applications, first_day, last_day,
       100.0 * events / sum(events) OVER () AS pct_of_events, affiliates
FROM p
"""

JOURNEY_POSITIONS_SQL = """
WITH d AS (
  SELECT * FROM application_stages
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_utc) = 1
), n AS (
  SELECT stage_id, row_number() OVER (PARTITION BY lower(lead_application_id)
                                      ORDER BY date_created, id) AS pos
  FROM d WHERE date_created IS NOT NULL
)
SELECT stage_id, count(*) AS occurrences, avg(pos) AS mean_position,
       CAST(min(pos) AS INTEGER) AS min_position, CAST(max(pos) AS INTEGER) AS max_position
FROM n GROUP BY stage_id
"""
