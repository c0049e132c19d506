"""Exactly-once ingestion of snapshot files into a bronze table.

Snapshot files land one by one in a folder.  A file-source stream picks up
every new file, and a Parquet file sink appends its rows to the bronze table.
The stream's checkpoint records which files each micro-batch took, and the
sink's own log records which batches were committed, so a stopped and
restarted job neither skips nor repeats a file: every input row appears in the
bronze table exactly as often as in the input.  Readers of the bronze folder
go through the sink log and never see files of an unfinished batch.

``Trigger.AvailableNow`` processes everything that has landed and stops, which
suits a scheduled job; a continuously running job uses a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netcadastre.schemas import SWITCH_SNAPSHOT_SCHEMA


def start_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                 schema=SWITCH_SNAPSHOT_SCHEMA, file_format: str = "csv",
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream from ``landing_dir`` into ``bronze_dir``."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = (reader.option("header", "true").option("quote", '"').option("escape", '"')
                  .option("multiLine", "true").option("mode", "FAILFAST"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.load(landing_dir).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).option("path", bronze_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, landing_dir: str, bronze_dir: str,
                     checkpoint_dir: str, **options) -> None:
    """Ingest every file landed so far and return when it is in the bronze table."""
    query = start_ingest(spark, landing_dir, bronze_dir, checkpoint_dir, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Committed rows of the bronze table."""
    return spark.read.parquet(bronze_dir)
