"""CSV and Parquet layers: read, replace, and single-file extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemart.sources import fs

# Microsecond timestamps with an offset, so a CSV round trip keeps the instant exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Quotes within a quoted value are doubled; a backslash is a character like any other.
QUOTING = {"quote": '"', "escape": '"'}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read CSV files with a header; an explicit schema avoids the inference pass."""
    reader = (
        spark.read.options(**QUOTING)
        .option("header", True)
        .option("multiLine", True)
        .option("encoding", encoding)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else list(path)))


# A CSV file whose text may hold line breaks is read by one task, so parts are kept short.
MOST_ROWS_A_PART = 1_000_000


def write_csv(df: DataFrame, path: str, most_rows: int = MOST_ROWS_A_PART, compression: str = "none") -> None:
    """Replace a folder with CSV parts of at most ``most_rows`` rows (0: no limit), each with a header."""
    (
        df.write.mode("overwrite")
        .options(**QUOTING)
        .option("header", True)
        .option("maxRecordsPerFile", most_rows)
        .option("compression", compression)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(
    df: DataFrame,
    path: str,
    compression: str = "snappy",
    partition_by: Sequence[str] | None = None,
    only_written: bool = False,
    rebalance: bool = True,
) -> None:
    """Replace a folder with Parquet files, optionally partitioned.

    With ``only_written``, partitions that get no rows stay as they are.

    Before a partitioned write the rows are rebalanced by the partition
    columns, so each partition folder gets a few well-sized files instead of
    one small file per task; adaptive execution splits a partition value that
    holds too many rows over several tasks.  ``rebalance=False`` saves that
    shuffle where the rows already lie by partition, or small files do no harm.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_written:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str, order_by: Sequence | None = None) -> None:
    """Replace a folder with exactly one CSV file with a header, in the given order.

    Meant for marts and extracts a reporting tool opens as one file.  The one
    task that writes sits after ``repartition(1)``, so the aggregation and sort
    before it still run in parallel; only the final write is serial.
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    write_csv(single, path, most_rows=0)
    if len(fs.data_files(df.sparkSession, path)) > 1:
        raise RuntimeError(f"expected one data file in {path}")


def read_written_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a folder written by ``write_csv`` with the schema it was written with."""
    return read_csv(spark, path, schema=schema)
