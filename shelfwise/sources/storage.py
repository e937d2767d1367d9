"""Small file operations on the cluster's file system (local, HDFS, object stores),
through the Hadoop FileSystem API of the session, for commit markers and listings, and tables
that are stored for several uses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists, so two writers cannot both commit."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def put_in_place(spark: SparkSession, made: str, path: str) -> None:
    """Move a finished folder to ``path``. A folder that is there already goes to ``_replaced`` beside it.

    If the second move fails, the old folder comes back.
    """
    fs, target = _fs(spark, path)
    _, source = _fs(spark, made)
    _, aside = _fs(spark, f"{target.getParent()}/_replaced/{target.getName()}-{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    replaced = bool(fs.exists(target))
    if replaced:
        fs.mkdirs(aside.getParent())
        fs.rename(target, aside)
    if not fs.rename(source, target):
        if replaced:
            fs.rename(aside, target)
        raise OSError(f"could not move {made} to {path}")


def stored_rows(df: DataFrame, folder: str) -> DataFrame:
    """The rows written to a new folder under ``folder`` and read back, for use in several tables."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
