"""A training corpus from raw documents: good text, once each, mixed by source
and packed into sequences.

``run(spark, root)`` applies ``STAGES`` in turn to the documents table in
``root``. Each stage is written and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import load_vocabulary
from quarry.llm.compression_quality import fit_quality, quality_score
from quarry.llm.exact_copies import drop_copies
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.jobs import GOOD_FROM
from quarry.llm.packing import pack
from quarry.llm.source_mix import mix
from quarry.sources.tables import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores like those labelled good."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return drop_copies(docs)


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.
    Rows are told apart by id and text together, so an id that stands for
    several texts, or none at all, costs no text of its own."""
    row = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    extra = similar_documents(docs.select(row.alias("doc_id"), "text")).where("component_id < doc_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(extra, row == F.col("_row"), "left_anti").select(*_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them (0 to 3 times). Rows
    that repeat an id are taken as often as the one taken most."""
    copies = mix(docs).groupBy(F.col("id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024."""
    return pack(docs, load_vocabulary(spark))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
