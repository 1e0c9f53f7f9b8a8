"""Session helpers: shared storage for stage tables and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present: stage tables and checkpoints have
    to live on storage every executor can reach.  Only a local session without
    the setting gets a fresh private folder, which is then registered so that
    ``DataFrame.checkpoint`` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="zonecast-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared storage root (not created)."""
    return os.path.join(storage_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in the shared storage folder and read it back.

    A written table survives the loss of an executor, unlike cached blocks,
    keeps later plans short when a table is read several times, and Parquet's
    columnar writer is far cheaper than serialising rows for an RDD
    checkpoint.  The folder is new for every call.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def store_by_key(df: DataFrame, key: str, name: str = "stage", least_buckets: int = 1) -> tuple[DataFrame, DataFrame]:
    """Like ``cut_lineage``, but in buckets, so that joins on ``key`` leave these rows where they are.

    Returns the rows twice: to scan, and to join.  The table's entry in the
    catalog is dropped at once; its files stay.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    table = os.path.basename(folder).replace("-", "_")
    # With fewer buckets than a shuffle has partitions, Spark would shuffle these rows all the same.
    buckets = max(least_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.write.format("parquet").option("compression", "zstd").option("path", folder).bucketBy(buckets, key).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return spark.read.schema(stored.schema).parquet(folder), stored
