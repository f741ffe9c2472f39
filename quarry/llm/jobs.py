"""The jobs of this package: one function ``job(spark, root)`` per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import load_vocabulary
from quarry.llm.compression_quality import fit_quality, quality_score
from quarry.llm.exact_copies import copy_groups
from quarry.llm.filter_audit import filter_orders, later_copies, measure_texts
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.line_dedup import repeated_lines
from quarry.llm.packing import pack
from quarry.llm.repeated_spans import without_repeats
from quarry.llm.source_mix import mix
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.url_templates import judge_urls
from quarry.llm.vector_search import nearest
from quarry.sources.tables import read_table, shared_folder


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids: where each piece lies
    and a checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents"), load_vocabulary(spark))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back: position, length
    and checksum of each document's ids."""
    path = shared_folder(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), path, load_vocabulary(spark))
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of one another, and which of each group stays."""
    groups = copy_groups(read_table(spark, root, "documents"), hash_all=True)
    return groups.withColumnRenamed("text_hash", "text_sha256")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    drawn = mix(read_table(spark, root, "documents"))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their distinct 4-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), width=4, percent=85)


GOOD_FROM = 0.7


def _held_out() -> Column:
    """A quarter of the ids, kept from fitting so that the score can be judged."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones outside the held-out quarter."""
    documents = read_table(spark, root, "documents")
    model = fit_quality(documents, read_table(spark, root, "labels").where(~_held_out()))
    scored = documents.select("doc_id", _held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document: the group of like lines it belongs to and whether it stays."""
    return repeated_lines(read_table(spark, root, "documents"))


#: Sites known to be worth keeping or not, most of them whole domains.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page, by rule or by its path template."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order of
    applying them: too short (A), too repetitive (B), too many capitals (C),
    symbols (D), and copies of an earlier document (E)."""
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    measured = measure_texts(read_table(spark, root, "documents"), "doc_id", "source")
    fails = {"A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"), "C": 100 * F.col("n_capitals") > 5 * F.col("n_points"), "D": F.col("n_symbols") > 0}
    rows = measured.select("doc_id", "text_hash", F.coalesce("source", F.lit("")).alias("part"), *[c.alias(x) for x, c in fails.items()])
    rows = rows.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    counted = later_copies(rows, "doc_id", "text_hash", "part", *fails, "good", "toxic")
    return filter_orders(counted, "part", {x: F.col(x) for x in fails} | {"E": F.col("copied")}, F.col("n"), F.col("good"), F.col("toxic"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 20 words or more that occur earlier."""
    rest = without_repeats(read_table(spark, root, "documents"), span=20)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
