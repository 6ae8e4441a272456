"""Small file-system helpers over Hadoop's FileSystem, so they work on any URI Spark can write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it is missing."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data file names under a folder written by Spark (no _SUCCESS, no hidden files)."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> bool:
    """Create a small text file; returns False if it exists and overwrite is off.

    The text goes to a hidden file first, which is then renamed, so a file under
    its own name is always whole, and of two writers at once one succeeds.
    """
    jvm = spark.sparkContext._jvm
    target, _ = _jvm_path(spark, path)
    hidden, fs = _jvm_path(spark, f"{target.getParent()}/.{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    mode = spark.sparkContext._gateway.new_array(rename, 1)
    mode[0] = rename.OVERWRITE if overwrite else rename.NONE
    qualified = hidden.makeQualified(fs.getUri(), fs.getWorkingDirectory())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        qualified.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    try:
        files.rename(qualified, target.makeQualified(fs.getUri(), fs.getWorkingDirectory()), mode)
    except Exception as exc:  # FileAlreadyExistsException surfaces as a Py4J error
        fs.delete(hidden, False)
        if "AlreadyExists" in str(exc) or "already exists" in str(exc):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _jvm_path(spark, path)
    fs.mkdirs(p)
