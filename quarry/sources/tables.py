"""Table access: Parquet tables by name, delimited text in and out."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Whether Spark deletes the files of a query's shuffles as soon as it ends.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def csv_scan(spark: SparkSession, path: str, schema=None, sep: str = ",",
             columns: list[str] | None = None) -> DataFrame:
    """Delimited text with a header line.

    With ``schema`` the types are declared (no inference pass over the data);
    without it types are inferred. ``columns`` keeps a subset.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write UTF-8 CSV with a header line and no index column; returns ``path``."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
       .option("encoding", "UTF-8").csv(path))
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by the cluster.

    Taken from the context or from ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh scratch folder; on a cluster the
    setting is required, because machine-local space is not visible to
    every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current[len("file:"):] if current.startswith("file:") else current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(base)
    current = sc.getCheckpointDir()
    return current[len("file:"):] if current.startswith("file:") else current


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    read it back. Unlike ``checkpoint()``, the result carries nothing of the
    original plan (no inferred constraints), so wide derived tables stay
    cheap to plan on. What was shuffled to make it is deleted at once, rather
    than when the driver next collects garbage."""
    path, conf = shared_folder(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(_CLEAN_SHUFFLES, "false")
    conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(_CLEAN_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
