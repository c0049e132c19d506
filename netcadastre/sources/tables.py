"""Inventory tables stored as Parquet, one folder per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_TABLES = ("house_snapshot", "duct_snapshot", "ctv_snapshot", "switch_snapshot")
REGISTER_TABLES = ("house_register", "house_entrances", "micro_zones", "service_zones",
                   "duct_pits", "duct_channels", "ctv_register", "switch_register")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
