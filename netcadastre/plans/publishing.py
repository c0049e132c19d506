"""Publishing an inventory table as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcadastre.session import scratch_path
from netcadastre.sources.publish import publish, read_published
from netcadastre.sources.tables import read_table


def register_publish(spark: SparkSession, base: str, root: str | None = None,
                     name: str = "switch_register") -> DataFrame:
    """Publish the switch inventory under ``root`` and return the published version."""
    root = root or scratch_path(spark, "published")
    publish(read_table(spark, base, name), root, name)
    return read_published(spark, root, name)
