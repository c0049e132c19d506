"""Report outputs: text rows, CSV export, JSON records, exportable columns, cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.functions.transliteration import romanize
from netcadastre.plans.buildings import unmatched_houses as unmatched_houses_job, unmatched_houses_order
from netcadastre.session import scratch_path
from netcadastre.sources.reports import (
    export_report_csv, exportable_columns as exportable, read_lines, row_text, rows_as_records,
)
from netcadastre.sources.tables import read_table


def served_cities(buildings: DataFrame) -> DataFrame:
    """Cities of the buildings inventory, local and Latin spelling, with building counts.

    Spellings that differ only in case or surrounding blanks are one city; its
    local name is the most frequent trimmed spelling (then the smallest).
    """
    named = buildings.select(F.trim(F.col("cubic_city")).alias("spelling")) \
        .where(F.col("spelling").isNotNull() & (F.col("spelling") != ""))
    per_spelling = named.groupBy(F.lower("spelling").alias("_key"), "spelling").count()
    per_city = per_spelling.groupBy("_key").agg(
        F.min(F.struct((-F.col("count")).alias("rank"), F.col("spelling"))).alias("_top"),
        F.sum("count").alias("buildings"))
    return per_city.select(F.col("_top")["spelling"].alias("city"),
                           romanize(F.col("_top")["spelling"]).alias("city_eng"),
                           F.col("buildings"))


def report_row_text(spark: SparkSession, base: str) -> DataFrame:
    return row_text(unmatched_houses_job(spark, base))


def report_csv_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the unmatched-houses report as one windows-1251 file and read its lines back."""
    out_dir = out_dir or scratch_path(spark, "unmatched-houses-report")
    export_report_csv(unmatched_houses_job(spark, base), out_dir, unmatched_houses_order())
    return read_lines(spark, out_dir)


def rows_as_json_records(spark: SparkSession, base: str) -> DataFrame:
    return rows_as_records(read_table(spark, base, "ctv_register"), "cubic_code")


def exportable_columns(spark: SparkSession, base: str, hidden: tuple[str, ...] = ()) -> DataFrame:
    return exportable(read_table(spark, base, "duct_pits"), hidden)


def list_cities(spark: SparkSession, base: str) -> DataFrame:
    return served_cities(read_table(spark, base, "house_register"))
