"""Reading the marketplace tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables copied from the warehouse (UTC times).
WAREHOUSE_TABLES = ("leads", "lead_applications", "application_stages", "application_accepts",
                    "affiliates")
# Service inputs and fixed lookups.
SERVICE_TABLES = ("pings", "quality_rows", "portal_activity", "portal_sign_ins", "lender_tiers",
                  "tier_mapping_edits", "report_fetches", "range_fetches")
ALL_TABLES = WAREHOUSE_TABLES + SERVICE_TABLES
# Tables with single days or no dates; reports of whole spans repeat their columns.
DAILY_TABLES = tuple(t for t in ALL_TABLES if t != "range_fetches")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Named access to the tables under one folder: ``Tables(spark, root).pings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
