"""Token ids on disk as byte planes with a chunk index.

Ids are cut into blocks of fixed size. Each block is transposed, so that the
lowest bytes of all its ids come first, then the next bytes and so on; each of
these planes is compressed on its own, and planes that hold little (the high
bytes) shrink to almost nothing. Chunks of whole documents are rows of a
Parquet table, so that Spark commits, lists and reads the files on any store;
the columns beside the planes are the chunk index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import END_ID, word_encoder

BLOCK_IDS = 65_536
#: A chunk closes with the document that reaches this many ids.
CHUNK_IDS = 1_000_000


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Four compressed byte planes per block of ``BLOCK_IDS`` uint32 ids."""
    pack = zstandard.ZstdCompressor(level=level)
    blocks = (ids[at:at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS))
    return [pack.compress(plane.tobytes()) for b in blocks for plane in b.astype("<u4").view("u1").reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpack.decompress(p), "u1") for p in planes]
    blocks = [np.stack(raw[at:at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(documents: DataFrame, path: str, vocabulary: Broadcast, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, close it with the end id and write all in ascending
    id order (null ids first, repeated ids one after the other). Null text
    counts as empty; an empty table writes no chunks; other columns are not
    read. A range partition is one file's stretch of the order."""
    kind = documents.schema[id_column].dataType
    schema = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        ids, tokens, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            sizes = [len(t) for t in tokens]
            return pa.RecordBatch.from_pylist([{"part": part, "start_in_part": start, "ids": ids, "sizes": sizes, "planes": to_planes(np.concatenate(tokens))}], schema=schema)

        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids.append(doc)
                tokens.append(np.append(own, np.uint32(END_ID)))
                held += len(tokens[-1])
                if held >= CHUNK_IDS:
                    yield chunk()
                    start, ids, tokens, held = start + held, [], [], 0
        if ids:
            yield chunk()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), text_column)
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, "part int, start_in_part long, ids array<long>, sizes array<long>, planes array<binary>")
     .withColumn("ids", F.col("ids").cast(f"array<{kind.simpleString()}>"))
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start`` (ids of all documents before
    it) and ``ids`` (little-endian uint32, with the end id)."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["ids"].dataType.elementType.simpleString()
    totals = chunks.groupBy("part").agg(F.max(F.col("start_in_part") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, sizes, planes = (batch.column(c)[row] for c in range(4))
                sizes = np.array(sizes.as_py())
                ends = np.cumsum(sizes)
                tokens = from_planes(planes.as_py()).tobytes()
                own = [tokens[4 * (e - n):4 * e] for e, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(start.as_py() + ends - sizes), pa.array(own, pa.binary())], names=[id_column, "start", "ids"])

    # one row per written file, so the broadcast side stays small at any size
    placed = chunks.join(F.broadcast(offsets), "part").select((F.col("part_start") + F.col("start_in_part")).alias("start"), "ids", "sizes", "planes")
    return placed.mapInArrow(run, f"`{id_column}` {kind}, start bigint, ids binary")
