"""Shared pieces of the streaming jobs: sources, checkpointed runs and first-seen stores.

Each job reads new files of a landed table as a stream and, per micro-batch,
writes through ``foreachBatch`` into tables that are themselves the job's
durable state. Writes are keyed replacements or anti-joined appends, so a
batch retried after a failure (Spark replays the same epoch after a restart
from the checkpoint) rewrites the same result: nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.sources.store import exists, exists_path, new_run_id, read_keys, replace_keys


def table_glob(root: str, name: str) -> str:
    """A path pattern matching the file(s) a table has landed as."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None,
               output_mode: str = "append") -> StreamingQuery:
    """Start a checkpointed foreachBatch query; with ``available_now`` wait until it drains."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
                    .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stored_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """Every committed row of an epoch-keyed table, or None before the first commit."""
    if not exists(spark, table):
        return None
    return read_keys(spark, table, ["epoch"])


def append_new(batch: DataFrame, table: str, key: str, epoch_id: int) -> DataFrame:
    """Commit the batch rows whose key no earlier epoch stored; returns exactly those rows.

    The stored table is the de-duplication state. A replayed epoch is compared
    only with the other epochs, and its commit replaces its own earlier attempt,
    so replaying it stores the same rows again and nothing twice.
    """
    spark = batch.sparkSession
    stored = stored_rows(spark, table)
    fresh = batch
    if stored is not None:
        fresh = batch.join(stored.where(F.col("epoch") != epoch_id).select(key), key, "left_anti")
    fresh = fresh.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    replace_keys(fresh, table, ["epoch"],
                 spark.createDataFrame([(epoch_id,)], "epoch bigint"))
    return read_keys(spark, table, ["epoch"], F.col("epoch") == epoch_id).drop("epoch")


@dataclass(frozen=True)
class Epoch:
    """When a batch began, and the stream's clock before and after it."""
    run: str
    clock_before: dt.datetime | None
    clock: dt.datetime | None


def begin_epoch(spark: SparkSession, table: str, epoch_id: int, newest: dt.datetime | None) -> Epoch:
    """Notes the start of a batch whose newest event is ``newest``.

    The stream's clock is the newest event time of all batches so far. A replayed epoch
    gets back its first start, so tables read as of that run show none of what the
    interrupted attempt wrote.
    """
    schema = "epoch bigint, run string, clock timestamp_ntz"
    noted = spark.read.schema(schema).parquet(table).collect() if exists_path(spark, table) else []
    earlier = [r.clock for r in noted if r.epoch < epoch_id and r.clock]
    starts = [r.run for r in noted if r.epoch == epoch_id]
    before = max(earlier, default=None)
    clock = max([*earlier, *([newest] if newest else [])], default=None)
    if not starts:
        starts = [new_run_id()]
        spark.createDataFrame([(epoch_id, starts[0], clock)], schema).write.mode("append").parquet(table)
    return Epoch(min(starts), before, clock)
