"""Groups of documents with identical text, found by progressive refinement.

Every text is first looked at by its length and a hash of its beginning. Only
where both repeat is the whole text read and hashed. The signatures that repeat
travel as a fixed-size bitmap, so no text is shuffled to find the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.membership import key_bitmap, mark_possible
from quarry.sources.tables import materialize

HEAD_CHARS = 256


def _look(text: Column) -> list[Column]:
    return [F.octet_length(text), F.xxhash64(F.substring(text, 1, HEAD_CHARS))]


def _suspects(documents: DataFrame, text: Column) -> DataFrame:
    """``documents`` with ``_suspect``: length and beginning occur elsewhere too."""
    length, head = _look(text)
    looks = documents.select(length.alias("_length"), head.alias("_head")).groupBy("_length", "_head").count()
    return mark_possible(documents, key_bitmap(looks.where("count > 1"), "_length", "_head"), [length, head], "_suspect")


def copy_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per input row: its id, ``keep_id`` (largest id of its group),
    ``group_size``, ``kept`` and ``text_hash`` (SHA-256 in hex; null for texts
    found unique without it, unless ``hash_all``).

    Null text counts as empty, so null and empty texts form one group. Of rows
    that repeat the kept id too, one is kept. A null id is below all others.
    An empty table gives no rows; other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(text, 256) if hash_all else F.when(F.col("_suspect"), F.sha2(text, 256))
    rows = _suspects(documents.select(id_column, text_column), text).select(
        F.col(id_column), "_suspect", digest.alias("text_hash"), F.monotonically_increasing_id().alias("_row"))
    rows = materialize(rows, "text-hashes")
    best = F.struct(id_column, "_row")
    groups = rows.where("_suspect").groupBy("text_hash").agg(F.max(best).alias("_best"), F.count("*").alias("group_size"))
    # written first, so that a join on a hot hash can be split
    groups = materialize(groups.where("group_size > 1"), "copy-groups")
    joined = rows.where("_suspect").join(groups, "text_hash", "left")
    alone = rows.where("NOT _suspect").withColumns({"_best": best, "group_size": F.lit(1).cast("long")})
    result = joined.unionByName(alone)
    kept = F.coalesce(F.col("_best._row") == F.col("_row"), F.lit(True))
    keep_id = F.when(F.col("_best").isNull(), F.col(id_column)).otherwise(F.col(f"_best.`{id_column}`"))
    return result.select(id_column, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), kept.alias("kept"), "text_hash")


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row per distinct text, the one with the largest
    id. Texts without a double pass straight through; of the others a task
    forwards one row per text, so a large group costs no more than a small
    one. Cases are as in ``copy_groups``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = _suspects(documents, text)
    columns = [F.col(f"`{c}`") for c in documents.columns]
    row = F.struct(*columns)
    kept = (marked.where("_suspect").groupBy(F.sha2(text, 256).alias("_hash"))
            .agg(F.max_by(row, F.struct(F.col(id_column), F.lit(0))).alias("_kept")).select("_kept.*"))
    return marked.where("NOT _suspect").select(*columns).unionByName(kept)
