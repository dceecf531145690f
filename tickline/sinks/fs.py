"""Small-file helpers on the cluster's file system (Hadoop ``FileSystem``).

Paths may be local, HDFS or object stores: whatever the session's Hadoop
configuration can open.  Only small metadata files go through here; data
is always written by Spark on the executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that must not exist yet, atomically.

    The content goes to a hidden temporary name in the same folder and is
    renamed into place, so readers see the whole file or none.  Raises
    ``FileExistsError`` when ``path`` already exists.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def mkdirs(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if absent."""
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)
