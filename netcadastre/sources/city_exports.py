"""Loading the exports of all cities in one run.

Each city delivers one file per table, ``csv/cubic/<table>/<city><table>.csv``
under a common folder, where ``<table>`` is a name such as ``_switches``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.schemas import SWITCH_SNAPSHOT_COLUMNS, SWITCH_SNAPSHOT_UNLIMITED, TEXT_LIMIT
from netcadastre.sources.publish import file_system
from netcadastre.sources.snapshots import check_lengths, read_text_snapshot

SWITCHES = "_switches"
HIDDEN_FILE = re.compile(r"^[._]")


def export_folder(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/csv/cubic/{table}"


def export_path(base: str, city: str, table: str) -> str:
    """Where ``city`` delivers its file of ``table``."""
    return f"{export_folder(base, table)}/{city}{table}.csv"


def delivered_files(spark: SparkSession, base: str, table: str) -> tuple[list[str], list[str]]:
    """The export files of all cities, and the names in their folder that break the rule.

    Hidden files (checksums, success marks) are neither.  There is one file for
    each city, so the lists are short.
    """
    fs, folder = file_system(spark, export_folder(base, table))
    entries = [(status.getPath().getName(), status.isFile()) for status in fs.listStatus(folder)]
    named = re.compile(rf"^[^._].*{re.escape(table)}\.csv$")
    files = sorted(name for name, is_file in entries if is_file and named.match(name))
    others = sorted(name for name, _ in entries if name not in files and not HIDDEN_FILE.match(name))
    return [f"{export_folder(base, table)}/{name}" for name in files], others


def load_city_switches(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(rows, unmatched): the switch rows of all cities, and the files that break the path rule.

    The rows have the city of their file in ``file_city``, followed by the 35
    columns as text; ``unmatched`` has the column ``file_name``.  A record with
    a wrong number of fields or an over-long value fails the whole load with an
    error that names the file.
    """
    files, others = delivered_files(spark, base, SWITCHES)
    unmatched = spark.createDataFrame([(name,) for name in others], "file_name string")
    if not files:
        return spark.createDataFrame([], f"file_city string, {', '.join(f'{c} string' for c in SWITCH_SNAPSHOT_COLUMNS)}"), unmatched
    rows = check_lengths(read_text_snapshot(spark, files, SWITCH_SNAPSHOT_COLUMNS), TEXT_LIMIT, SWITCH_SNAPSHOT_UNLIMITED)
    city = F.regexp_extract(F.url_decode("_metadata.file_name"), rf"^(.+){SWITCHES}\.csv$", 1)
    return rows.select(city.alias("file_city"), *SWITCH_SNAPSHOT_COLUMNS), unmatched
