"""Reading delivered feed files as they arrive: each with its own header order and character set.

``feed_files`` describes every delivered file: its declared charset and its
header line.  Files are read in one pass per charset, headerless lines are
mapped to columns by position in that file's own header, and the file's
arrival time is attached from ``feed_files``.  A header that misnames a
column delivers that column as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemart.sources.feed import FEED_SCHEMA, feed_frame
from lakemart.sources.files import QUOTING

# Charset names Spark's CSV reader accepts without session settings.
UTF_8 = "UTF-8"
ISO_8859_1 = "ISO-8859-1"
WINDOWS_1252 = "windows-1252"

# windows-1252 and ISO-8859-1 agree on every byte but 0x80-0x9F, where
# windows-1252 has printable characters (the euro sign, curly quotes, dashes).
# The table is taken from Python's codec: byte -> character for that range,
# bytes it leaves undefined keep their ISO-8859-1 control character.
C1 = "".join(chr(b) for b in range(0x80, 0xA0))
CP1252 = "".join(
    bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in range(0x80, 0xA0)
)


def decode_windows_1252(column: Column) -> Column:
    """Text read as ISO-8859-1 from windows-1252 bytes, turned into what those bytes mean."""
    return F.translate(column, C1, CP1252)


def read_as(charset: str) -> str:
    """The character set that Spark's CSV files of a declared one are read and written in."""
    return ISO_8859_1 if charset.lower() in ("windows-1252", "cp1252") else charset


def _positional_schema(width: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType()) for i in range(width)])


def read_delivered_files(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    file_column: str = "SourceFile",
) -> DataFrame:
    """The feed lines of delivered CSV files stored as ``root/SourceFile=<name>/``.

    Every value is text, as delivered; nothing is trimmed or parsed here, so
    the result is the raw feed and ``land`` still applies.
    """
    meta = files.select(
        F.col("SourceFile").alias("_file"),
        "Encoding",
        F.transform(F.split("HeaderLine", ","), lambda n: F.trim(n)).alias("_names"),
        F.col("DeliveredAt").alias("_delivered"),
    )
    width = meta.agg(F.max(F.size("_names"))).first()[0] or 0
    charsets = sorted(r[0] for r in meta.select("Encoding").distinct().collect())
    parts = []
    for charset in charsets:
        reads_as = read_as(charset)
        names = meta.where(F.col("Encoding") == charset).select("_file")
        lines = (
            spark.read.options(**QUOTING)
            .option("header", True)
            .option("enforceSchema", True)
            .option("multiLine", True)
            .option("encoding", reads_as)
            .option("basePath", root)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .schema(_positional_schema(width).add(StructField(file_column, StringType())))
            .csv(root)
            .join(names, F.col(file_column) == F.col("_file"), "left_semi")
        )
        if reads_as != charset:
            lines = lines.select(
                *[decode_windows_1252(F.col(f"_c{i}")).alias(f"_c{i}") for i in range(width)], file_column
            )
        parts.append(lines)
    if not parts:
        return feed_frame(spark.createDataFrame([], FEED_SCHEMA))
    lines = parts[0]
    for more in parts[1:]:
        lines = lines.unionByName(more)
    with_meta = lines.join(meta, F.col(file_column) == F.col("_file"))
    values = F.array(*[F.col(f"_c{i}") for i in range(width)])
    cols = []
    for field in FEED_SCHEMA.fields:
        if field.name == "SourceFile":
            cols.append(F.col(file_column).alias("SourceFile"))
        elif field.name == "DeliveredAt":
            cols.append(F.col("_delivered").alias("DeliveredAt"))
        else:
            pos = F.array_position(F.col("_names"), field.name).cast("int")
            cols.append(F.when(pos > 0, F.element_at(values, pos)).alias(field.name))
    return feed_frame(with_meta.select(*cols))
