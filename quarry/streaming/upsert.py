"""Exactly-once keyed upserts from a file stream.

Each micro-batch is appended to a store folder named by its batch id, split
into coarse partitions (a day, a key bucket). The result rows of every
partition that new batches touched are then recomputed from the store and
written with dynamic partition overwrite, so the result table is upserted one
partition at a time.

A backlog of many batches brings the result up to date each time the number of
batches has doubled, and once more at its end. So the rows read again add up to
about twice the rows there are, where an update after every batch would read
them once per batch.

Restarts are safe: Spark replays an uncommitted batch with the same id and
the same rows, which overwrite the batch's own store folder. The last batch
that the result holds is noted after each update; a restart recomputes what
later batches touched. Late rows simply touch an older partition. The state
kept between batches is the store itself, in the shared folder, rather than an
unbounded in-memory state store.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import shared_folder

PART = "_part"
#: Small files share a batch of up to so many bytes, as every batch has a cost of its own.
BATCH_BYTES = 128 << 20


def table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a file stream
    with a declared schema. Without ``files_per_batch`` a batch takes files up
    to ``BATCH_BYTES``, at least one."""
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isdir(path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    # a single file is matched by a one-file glob under its folder
    return reader.option("basePath", folder).parquet(os.path.join(folder, f"[{name[0]}]{name[1:]}"))


class PartitionUpsert:
    """foreachBatch sink that keeps ``result`` equal to
    ``recompute(all rows so far)``, partition by partition. Call ``update``
    after the last batch, for those that the result does not hold yet."""

    def __init__(self, spark: SparkSession, base: str, part: Column,
                 recompute: Callable[[DataFrame], DataFrame]):
        self.spark, self.part, self.recompute = spark, part, recompute
        self.store, self.result, self.progress = (os.path.join(base, n) for n in ("store", "result", "progress"))
        self._note(-1)
        self.held = spark.read.parquet(self.progress).agg(F.max("batch")).first()[0]

    def _note(self, batch_id: int) -> None:
        self.spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch").write.mode("append").parquet(self.progress)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # one file per partition, however many tasks read the batch
        (batch.withColumn(PART, self.part).repartition(PART).write.mode("overwrite").partitionBy(PART)
         .parquet(os.path.join(self.store, f"batch={batch_id}")))
        if batch_id >= 2 * self.held + 1:
            self.update()

    def update(self) -> None:
        try:
            stored = self.spark.read.option("basePath", self.store).parquet(self.store)
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return  # no batch had a row
        # partitions touched since the last update: bounded by days or key buckets
        touched = stored.where(F.col("batch") > self.held).groupBy(PART).agg(F.max("batch")).collect()
        if not touched:
            return
        history = stored.where(F.col(PART).isin([r[0] for r in touched])).drop("batch")
        (self.recompute(history).repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.result))
        self.held = max(r[1] for r in touched)
        self._note(self.held)


def run_upsert_stream(spark: SparkSession, stream: DataFrame, part: Column,
                      recompute: Callable[[DataFrame], DataFrame], purpose: str,
                      folder: str | None = None) -> str:
    """Run ``stream`` to the end of its input (available-now trigger) into a
    partition-upserted result table; returns the result folder. With
    ``folder`` set, a rerun resumes from the progress saved there."""
    base = folder or shared_folder(spark, purpose)
    sink = PartitionUpsert(spark, base, part, recompute)
    q = (stream.writeStream.trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .foreachBatch(sink).start())
    q.awaitTermination()
    sink.update()
    return sink.result
