"""Stored tables that are replaced safely: whole versions, or whole day partitions.

Parquet has no transactions, so a rewrite never touches the rows readers are
using. New rows go to a fresh ``run=<id>`` folder; only after they are written
is a commit row appended to the table's ``_commits`` log. Readers follow the
log: for a versioned table, the newest committed run; for a day-partitioned
table, per key (such as a business day) the newest run that replaced it. A
key replaced with no rows therefore reads as empty. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadlens.session import run_folder


def new_run_id() -> str:
    """Sortable, unique run id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _commits_path(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def _data_path(table: str) -> str:
    return f"{table.rstrip('/')}/data"


def _read_commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_commits_path(table))
    except AnalysisException:
        return None


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as a new version of ``table`` and switch readers to it."""
    spark = df.sparkSession
    run = new_run_id()
    df.write.mode("overwrite").parquet(f"{_data_path(table)}/run={run}")
    spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "run string, committed_at timestamp_ntz") \
        .write.mode("append").parquet(_commits_path(table))
    return run


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of ``table``."""
    commits = _read_commits(spark, table)
    if commits is None:
        raise FileNotFoundError(f"no committed version of {table}")
    latest = commits.agg(F.max("run").alias("run")).first()["run"]
    return spark.read.parquet(f"{_data_path(table)}/run={latest}")


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` whole with ``df``; returns the stored rows."""
    write_version(df, table)
    return read_version(df.sparkSession, table)


def replace_keys(df: DataFrame, table: str, keys: Sequence[str], replaced: DataFrame) -> str:
    """Replace every key combination listed in ``replaced`` with the rows of ``df``.

    Keys listed in ``replaced`` but absent from ``df`` end up empty; keys not
    listed keep their current rows. Rerunning with the same input changes
    nothing a reader sees.
    """
    spark = df.sparkSession
    run = new_run_id()
    df.write.mode("overwrite").parquet(f"{_data_path(table)}/run={run}")
    (replaced.select(*keys).distinct()
             .withColumn("run", F.lit(run))
             .withColumn("committed_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                         .cast("timestamp_ntz"))
             .write.mode("append").parquet(_commits_path(table)))
    return run


def read_keys(spark: SparkSession, table: str, keys: Sequence[str], where: Column | None = None,
              before: str | None = None) -> DataFrame:
    """Current rows of a key-partitioned table: per key, the rows of its newest run.

    ``where``, a condition on the keys, limits the read to the runs that hold such keys;
    superseded runs are never opened. ``before`` reads the table as it was when the run of
    that id began.
    """
    commits = _read_commits(spark, table)
    if commits is None:
        raise FileNotFoundError(f"no committed rows in {table}")
    every = commits
    if before is not None:
        commits = commits.where(F.col("run") < before)
    if where is not None:
        commits = commits.where(where)
    current = commits.groupBy(*keys).agg(F.max("run").alias("run"))
    runs = [r.run for r in current.select("run").distinct().collect()]
    # Without a run to read, any one still tells the columns.
    opened = runs or [every.agg(F.min("run")).first()[0]]
    data = spark.read.option("basePath", _data_path(table)).parquet(
        *[f"{_data_path(table)}/run={run}" for run in opened])
    return data.join(current, [*keys, "run"], "left_semi").drop("run")


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a folder of this run and reads it back, for plans that use it often."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, table: str) -> bool:
    return _read_commits(spark, table) is not None


def exists_path(spark: SparkSession, path: str) -> bool:
    """Whether a folder of Parquet files is there."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False
