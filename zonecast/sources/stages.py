"""Stored stage tables that a reader never sees half written.

A stage is a Parquet folder.  It is written into a fresh sibling folder first;
only after Spark's job commit has finished is a small marker file written next
to it naming that folder.  Readers follow the marker, so a stopped run leaves
either the previous complete version or nothing, never a partial table.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_CURRENT.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def read_json(spark: SparkSession, path: str):
    """A small file's content, or None if there is no such file."""
    text = _read_text(spark, path)
    return None if text is None else json.loads(text)


def write_json(spark: SparkSession, path: str, value) -> None:
    """Replace a small file in one step."""
    _write_text_atomic(spark, path, json.dumps(value))


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file next to ``path`` and rename it into place."""
    fs, hpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # One step replaces the old file, so a stop at any time leaves the old or the new one.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.makeQualified(hpath).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), options)


def current_version(spark: SparkSession, stage: str) -> str | None:
    """Folder of the last completely written version of ``stage``, if any."""
    text = _read_text(spark, os.path.join(stage, MARKER))
    if text is None:
        return None
    folder = os.path.join(stage, json.loads(text)["version"])
    fs, hpath = _fs(spark, os.path.join(folder, "_SUCCESS"))
    return folder if fs.exists(hpath) else None


def is_complete(spark: SparkSession, stage: str) -> bool:
    return current_version(spark, stage) is not None


def write_stage(df: DataFrame, stage: str, partition_by: list[str] | None = None, extra: dict | None = None) -> str:
    """Write ``df`` as a new version of ``stage`` and publish it; returns the folder."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:16]}"
    folder = os.path.join(stage, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    meta = {"version": version}
    if extra:
        meta.update(extra)
    _write_text_atomic(spark, os.path.join(stage, MARKER), json.dumps(meta))
    return folder


def publish_version(spark: SparkSession, stage: str, version: str) -> None:
    """Mark ``stage/version`` complete and make it the current version."""
    fs, hpath = _fs(spark, os.path.join(stage, version, "_SUCCESS"))
    if not fs.exists(hpath):
        fs.create(hpath, True).close()
    _write_text_atomic(spark, os.path.join(stage, MARKER), json.dumps({"version": version}))


def new_version_name() -> str:
    return f"v-{uuid.uuid4().hex[:16]}"


def stage_metadata(spark: SparkSession, stage: str) -> dict:
    text = _read_text(spark, os.path.join(stage, MARKER))
    return json.loads(text) if text else {}


def read_stage(spark: SparkSession, stage: str) -> DataFrame:
    folder = current_version(spark, stage)
    if folder is None:
        raise FileNotFoundError(f"no complete version of stage {stage}")
    return spark.read.parquet(folder)


def materialize_stage(
    spark: SparkSession,
    stage: str,
    build: Callable[[], DataFrame],
    force: bool = False,
    sort_within: list[str] | None = None,
    repartition_by: list[str] | None = None,
) -> DataFrame:
    """Return the stored stage if complete, else build, store and return it.

    A partly written earlier attempt is ignored: it never got a marker.  The
    returned DataFrame reads the stored files, which cuts the lineage of the
    build for every later reader.
    """
    if not force and is_complete(spark, stage):
        return read_stage(spark, stage)
    df = build()
    if repartition_by:
        df = df.repartition(*repartition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    write_stage(df, stage)
    return read_stage(spark, stage)
