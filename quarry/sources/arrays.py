"""Array shards: directories of NumPy ``.npz`` files to one row per sample.

Each shard holds ``signal`` (N x steps x channels), ``label`` (N x classes)
and ``sample_id`` (N); the folder a shard sits in names its split. Spark's
``binaryFile`` source lists and reads the shards, so every shard is parsed
by one task and shards spread over the cluster; a shard must fit in a
task's memory, which the writer bounds by its row count. Numbers stay in
arrays on both ways.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_SCHEMA = "sample_id bigint, split string, signal array<array<double>>, label array<int>"
#: Samples of a shard that are handed on together.
ROWS_AT_ONCE = 512


def _lists(values: np.ndarray) -> pa.Array:
    """An array of two or more dimensions as (nested) lists, without a Python
    object per number. NaN becomes null."""
    found = pa.array(values.ravel(), from_pandas=True)
    for axis in range(values.ndim - 1, 0, -1):
        rows = int(np.prod(values.shape[:axis]))
        found = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype="i4") * np.int32(values.shape[axis])), found)
    return found


def _dense(lists: pa.Array) -> np.ndarray:
    """(Nested) lists of one shape as an array; null becomes NaN."""
    shape = [len(lists)]
    while pa.types.is_list(lists.type):
        lengths = pc.unique(pc.list_value_length(lists)).to_pylist()
        if len(lengths) != 1 or lengths[0] is None:
            raise ValueError(f"samples of a shard must have one shape, not lengths {lengths}")
        shape.append(lengths[0])
        lists = lists.flatten()
    return lists.to_numpy(zero_copy_only=False).reshape(shape)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            with np.load(io.BytesIO(content.as_buffer()), allow_pickle=False) as z:
                signal, label, ids = z["signal"].astype(float, copy=False), z["label"].astype("i4"), z["sample_id"].astype("i8", copy=False)
            split = os.path.basename(os.path.dirname(path.as_py()))
            for start in range(0, len(ids), ROWS_AT_ONCE):
                rows = slice(start, start + ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array([split] * len(ids[rows])), _lists(signal[rows]), _lists(label[rows])],
                                                 names=["sample_id", "split", "signal", "label"])


def read_array_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per sample from every ``*.npz`` shard under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.npz")
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInArrow(_parse, WINDOW_SCHEMA)


def write_array_shards(df: DataFrame, path: str, rows_per_shard: int = 4096) -> str:
    """Write windows of one fixed shape as ``<path>/<split>/part-*.npz``;
    every task writes its own shards, named by partition and sequence so a
    retried task rewrites the same files."""
    def write(it):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        seq = 0
        for batch in it:
            splits = batch.column("split")
            for split in sorted(splits.drop_null().unique().to_pylist()):
                own = np.flatnonzero(pc.fill_null(pc.equal(splits, split), False).to_numpy(zero_copy_only=False))
                for start in range(0, len(own), rows_per_shard):
                    chunk = batch.take(pa.array(own[start:start + rows_per_shard]))
                    folder = os.path.join(path, split)
                    os.makedirs(folder, exist_ok=True)
                    target = os.path.join(folder, f"part-{pid:05d}-{seq:05d}.npz")
                    np.savez(target, signal=_dense(chunk.column("signal")).astype(float, copy=False),
                             label=_dense(chunk.column("label")).astype(np.int64),
                             sample_id=_dense(chunk.column("sample_id")).astype(np.int64))
                    seq += 1
                    yield pa.RecordBatch.from_pydict({"file": [target], "rows": [chunk.num_rows]})

    written = df.select("sample_id", "split", "signal", "label").mapInArrow(write, "file string, rows bigint")
    written.agg(F.sum("rows")).collect()
    return path
