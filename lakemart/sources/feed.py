"""The raw import feed and its bronze landing.

The feed arrives as CSV files with a header.  Bronze is a landed copy: every
text value loses surrounding characters at or below U+0020 and blank text
becomes null, ``RecordId`` stays a 64-bit integer and ``DeliveredAt`` a
timestamp, and nothing else is reinterpreted.  Reading with an explicit schema
skips inference and keeps '2019.0' or '007' as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakemart.operators.clean import FEED_COLUMNS, land
from lakemart.sources.files import QUOTING, TIMESTAMP_FORMAT, read_csv, write_csv

FEED_SCHEMA = StructType(
    [StructField("RecordId", LongType())]
    + [StructField(c, StringType()) for c in FEED_COLUMNS[1:-1]]
    + [StructField("DeliveredAt", TimestampType())]
)

FILES_SCHEMA = StructType(
    [
        StructField("SourceFile", StringType()),
        StructField("DeliveredAt", TimestampType()),
        StructField("Encoding", StringType()),
        StructField("HeaderLine", StringType()),
        StructField("ReplacesFile", StringType()),
    ]
)


def feed_frame(source: DataFrame) -> DataFrame:
    """The feed's columns in their standard order and types, matched by name, then all others as they are.

    A column the source does not have (a file whose header misnames it) comes
    out null; text that does not parse as the column's type becomes null.
    """
    present = set(source.columns)
    cols = []
    for f in FEED_SCHEMA.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif source.schema[f.name].dataType == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    standard = set(FEED_SCHEMA.names)
    return source.select(*cols, *[F.col(f"`{c}`") for c in source.columns if c not in standard])


def read_feed_csv(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read delivered feed CSV files that share one header, mapping columns by header name.

    Every value is read as text; nothing is inferred, so '2019.0' and '007'
    stay as written.  Files with different column orders need
    ``read_delivered_files``.
    """
    raw = (
        spark.read.options(**QUOTING)
        .option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return feed_frame(raw)


@dataclass
class Landing:
    """Result of landing: the bronze rows read back and the number of lines read."""

    bronze: DataFrame
    lines_read: int


def land_to_bronze(
    spark: SparkSession, source: DataFrame | str, bronze_path: str, encoding: str = "utf-8"
) -> Landing:
    """Land the feed as a bronze copy in gzipped CSV, replacing the previous copy, and count the lines.

    ``source`` is a folder of delivered CSV files in ``encoding`` or an already
    loaded feed.  The count is observed on the write itself, so the feed is
    scanned once.
    """
    raw = read_feed_csv(spark, source, encoding) if isinstance(source, str) else feed_frame(source)
    seen = Observation("bronze_lines")
    landed = land(raw).observe(seen, F.count(F.lit(1)).alias("lines"))
    write_csv(landed, bronze_path, compression="gzip")
    lines = int(seen.get["lines"])
    return Landing(read_bronze(spark, bronze_path), lines)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze copy: the feed's columns with their types, any others as text."""
    known = {f.name: f for f in FEED_SCHEMA.fields}
    names = spark.read.options(**QUOTING).option("header", True).csv(bronze_path).columns or FEED_SCHEMA.names
    return read_csv(spark, bronze_path, schema=StructType([known.get(n, StructField(n, StringType())) for n in names]))
