"""Rendering and saving report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netcadastre.functions.text import joined_text
from netcadastre.sources.snapshots import enable_legacy_charsets

GEOMETRY_TYPES = (T.StructType, T.ArrayType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def row_text(df: DataFrame, separator: str = "--", null_marker: str = "////") -> DataFrame:
    """Each row as one line: values in column order, ``separator`` between, nulls marked."""
    return df.select(joined_text(df.columns, separator, null_marker).alias("row_text"))


def rows_as_records(df: DataFrame, key: str) -> DataFrame:
    """``key`` plus a compact JSON object of every text column, nulls written as null."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    record = F.to_json(F.struct(*[F.col(c) for c in text_cols]), {"ignoreNullFields": "false"})
    return df.select(F.col(key), record.alias("record"))


def exportable_columns(df: DataFrame, hidden: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Projection onto columns that are neither geometry, nor integer, nor hidden."""
    keep = [f.name for f in df.schema.fields
            if not isinstance(f.dataType, GEOMETRY_TYPES + INTEGER_TYPES) and f.name not in hidden]
    return df.select(*keep)


def export_report_csv(df: DataFrame, path: str, order: list[Column], encoding: str = "windows-1251") -> str:
    """Write ``df`` as one text file: header line, then one line per row in ``order``.

    Every value is followed by ``;`` (null as empty); ``/`` and ``-`` inside
    values become ``\\``; values holding ``;``, a quote or a line break are
    quoted with doubled quotes.  The rows are sorted within the one partition
    that is written, since the report must be one file.  A letter that the
    encoding lacks fails the export.  Returns ``path``.
    """
    spark = df.sparkSession
    enable_legacy_charsets(spark)
    # checked in a filter: the writer would put a question mark for such a letter
    encodable = F.length(F.encode(F.concat_ws("", *df.columns), encoding)) >= 0
    ordered = df.where(encodable).repartition(1).sortWithinPartitions(*order)
    cleaned = ordered.select(*[F.translate(F.col(c).cast("string"), "/-", "\\\\").alias(c)
                          for c in df.columns])
    # an unnamed empty last column puts a ';' after the last value of every line
    cleaned = cleaned.withColumn("", F.lit(None).cast("string"))
    (cleaned.write.mode("errorifexists")
     .option("sep", ";").option("header", "true").option("encoding", encoding)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("emptyValue", "")
     .option("lineSep", "\n")
     .csv(path))
    return path


def read_lines(spark: SparkSession, path: str, encoding: str = "windows-1251") -> DataFrame:
    """Lines of the text file(s) under ``path`` in file order, as column ``line``.

    Large files are read in parts by several tasks.  The encoding must write a
    line break as the one byte that ASCII has for it.
    """
    enable_legacy_charsets(spark)
    lines = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(path)
    # within a part of a file the generated ids follow the lines
    return (lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                         F.monotonically_increasing_id().alias("pos"),
                         F.decode(F.col("value").cast("binary"), encoding).alias("line"))
            .orderBy("file", "part", "pos").select("line"))
