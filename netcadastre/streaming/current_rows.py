"""Keeping the rows of every key's latest export while files arrive in any order.

The stream's state holds the latest report day seen for each key.  Whenever rows
of a key arrive, that day is written down; each micro-batch has a folder of its
own for this.  After a stop in the middle of a batch Spark restores the state of
the batch before and runs it again, which writes the same folder anew.

The rows themselves are appended to a log with key and day, each exactly once.
Readers take those with the latest day of their key, so late rows of an older
export change nothing.  State and days are built with Spark's own aggregation:
no key costs a call into Python.

Rows without key have no state.  They go through a stream of their own into a
table beside the log, each exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from netcadastre.functions.dates import report_day

UNDATED = ""


def _read(spark: SparkSession, landing: str, schema: StructType, file_format: str, files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(file_format)
    return (reader.option("maxFilesPerTrigger", files) if files else reader).load(landing)


def start_current_rows(spark: SparkSession, landing: str, table: str, schema: StructType, key: str, day: str,
                       file_format: str = "parquet", files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Take in everything that has landed since the last run; returns the running streams.

    ``table`` is the folder that holds latest days, log, set-aside rows and checkpoints.
    """
    def write_days(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/latest/batch={number}")

    def append(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
        return (rows.writeStream.format("parquet").option("path", f"{table}/{folder}")
                .option("checkpointLocation", f"{table}/{checkpoint}").trigger(availableNow=True).start())

    def landed() -> DataFrame:
        return _read(spark, landing, schema, file_format, files_per_batch)

    def keyed(*columns: Column) -> DataFrame:
        export = F.coalesce(report_day(F.col(day)).cast("string"), F.lit(UNDATED)).alias("day")
        return landed().where(F.col(key).isNotNull()).select(F.col(key).alias("key"), export, *columns)

    latest = keyed().groupBy("key").agg(F.max("day").alias("day"))
    return [
        latest.writeStream.outputMode("update").foreachBatch(write_days)
        .option("checkpointLocation", f"{table}/checkpoint-current").trigger(availableNow=True).start(),
        append(keyed(F.struct(*schema.names).alias("row")), "log", "checkpoint-log"),
        append(landed().where(F.col(key).isNull()), "set-aside", "checkpoint-set-aside"),
    ]


def take_in(spark: SparkSession, landing: str, table: str, schema: StructType, key: str, day: str, **options) -> None:
    """Run the streams until all landed files are taken in."""
    for query in start_current_rows(spark, landing, table, schema, key, day, **options):
        query.awaitTermination()


def read_current_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of every key's latest export, equal rows once; to be read when no stream is running."""
    days = StructType().add("key", StringType()).add("day", StringType())
    latest = spark.read.schema(days).parquet(f"{table}/latest").groupBy("key").agg(F.max("day").alias("latest"))
    log = spark.read.schema(days.add("row", schema)).parquet(f"{table}/log")
    return log.join(latest, "key").where("day = latest").select("key", "row").distinct().select("row.*")


def read_set_aside(spark: SparkSession, table: str) -> DataFrame:
    """The rows without key."""
    return spark.read.parquet(f"{table}/set-aside")
