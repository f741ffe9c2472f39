"""Streams into tables that are upserted by partition: how often rows are read
again, and what an interrupted update leaves to do."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quarry.streaming.upsert import PART, run_upsert_stream, table_stream

SCHEMA = "k long, v long"


def _files(spark, folder: str, first: int, last: int) -> None:
    """One file of ten made-up rows per number."""
    for i in range(first, last):
        spark.range(10).selectExpr("id % 4 AS k", f"id + {i} AS v").coalesce(1).write.mode("append").parquet(folder)


def _sums(history):
    return history.groupBy("k", PART).agg(F.sum("v").alias("v"), F.count("*").alias("n"))


def test_a_backlog_of_files_reads_stored_rows_a_few_times_only(spark):
    folder, read = os.path.join(tempfile.mkdtemp(prefix="quarry-upsert-"), "in"), []
    _files(spark, folder, 0, 12)

    def recompute(history):
        read.append(history.count())
        return _sums(history)

    result = run_upsert_stream(spark, table_stream(spark, folder, SCHEMA), F.col("k") % 2, recompute, "upsert-test")
    assert read[-1] == 120 and sum(read) <= 3 * 120
    assert spark.read.parquet(result).agg(F.sum("n"), F.sum("v")).first() == (120, 12 * 45 + 10 * 66)


def test_an_interrupted_update_is_made_up_for(spark):
    work = tempfile.mkdtemp(prefix="quarry-upsert-")
    folder, state = os.path.join(work, "in"), os.path.join(work, "state")
    _files(spark, folder, 0, 3)

    def fail_at_last(history):
        if history.count() == 30:
            raise RuntimeError("made up for the test")
        return _sums(history)

    with pytest.raises(RuntimeError):
        run_upsert_stream(spark, table_stream(spark, folder, SCHEMA), F.col("k") % 2, fail_at_last, "upsert-test", state)
    result = run_upsert_stream(spark, table_stream(spark, folder, SCHEMA), F.col("k") % 2, _sums, "upsert-test", state)
    assert spark.read.parquet(result).agg(F.sum("n")).first()[0] == 30
