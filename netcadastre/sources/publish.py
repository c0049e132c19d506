"""Publishing table versions so readers see the old or the new version, never a mix.

A published table is a folder of versions ``<root>/<name>/v<NNNNNNNN>``.  A new
version is written beside the old ones; once its Parquet write has committed
(every data file in place), an empty ``_PUBLISHED`` marker file is created in
it.  Readers open the highest version that carries the marker, so the switch
from old to new is that single file creation.  A failed or interrupted write
leaves a version without marker, which readers skip; the previous version stays
readable and untouched, and a rerun simply writes the next version.  Because
the new version never overwrites the old one, a job may read the table it
replaces.

File listing goes through the Hadoop FileSystem of the path, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from netcadastre.session import file_system, scratch_path

VERSION_PATTERN = re.compile(r"^v(\d{8})$")
COMMIT_MARKER = "_PUBLISHED"


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    """(version number, committed?) of every version folder of a table."""
    fs, jpath = file_system(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = VERSION_PATTERN.match(name)
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            found.append((int(m.group(1)), bool(fs.exists(marker))))
    return sorted(found)


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version, or None if nothing is published."""
    committed = [v for v, ok in _versions(spark, table_dir(root, name)) if ok]
    if not committed:
        return None
    return f"{table_dir(root, name)}/v{committed[-1]:08d}"


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the next version of table ``name``, not yet visible to readers; returns its folder."""
    spark = df.sparkSession
    existing = _versions(spark, table_dir(root, name))
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{table_dir(root, name)}/v{number:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def switch_readers(spark: SparkSession, path: str) -> None:
    """Make a written version the current one."""
    fs, jpath = file_system(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, COMMIT_MARKER), False).close()


def publish(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the next version of table ``name``, make it current and return its folder."""
    path = write_version(df, root, name)
    switch_readers(df.sparkSession, path)
    return path


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of table ``name``."""
    path = current_version_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)


def publish_table(df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Publish ``df`` as the next version of ``name`` and return that version.

    ``root`` is the folder of published tables; without one (a stand-alone
    run) a fresh folder under the session's checkpoint folder is used.
    """
    spark = df.sparkSession
    root = root or scratch_path(spark, "published")
    return spark.read.parquet(publish(df, root, name))


def publish_tables(tables: dict[str, DataFrame], root: str | None) -> dict[str, DataFrame]:
    """Publish tables that do not read each other; their writes are submitted
    together from separate threads, so Spark runs the jobs side by side.

    Readers are switched only when every table is written: if one fails, all
    tables stay as they were."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    root = root or scratch_path(spark, "published")
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_version, df, root, name) for name, df in tables.items()}
        paths = {name: future.result() for name, future in futures.items()}
    for path in paths.values():
        switch_readers(spark, path)
    return {name: spark.read.parquet(path) for name, path in paths.items()}
