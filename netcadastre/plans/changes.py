"""What changed between exports: renumbered buildings, changed attributes, switch history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcadastre.functions.dates import report_day
from netcadastre.operators.pairs import join_in_blocks
from netcadastre.schemas import HOUSE_UPDATE_MAPPING, SWITCH_UPDATE_MAPPING
from netcadastre.sources.publish import publish_tables
from netcadastre.sources.tables import read_table

ADDRESS = ("city", "street", "house")
#: All white space: separators of any script, no-break spaces, and the control characters that end lines or fields.
WHITE_SPACE = r"[\p{Z}\s\x0B\x1C-\x1F\x85]"
#: Rows of both versions compared in one task; each is taken apart into as many values as it has attributes.
COMPARED_ROWS = 25000
HISTORY_COLUMNS = list(SWITCH_UPDATE_MAPPING.values())


# ------------------------------------------------------- renumbered buildings
def address_part(text: Column) -> Column:
    """``text`` for comparison: without case and white space; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(text, WHITE_SPACE, "")), F.lit(""))


def _addressed(houses: DataFrame, columns: list[str]) -> DataFrame:
    parts = {f"_{part}": address_part(F.col(column)) for part, column in zip(ADDRESS, columns, strict=True)}
    return houses.select("*", *[value.alias(name) for name, value in parts.items()]).dropna(subset=list(parts))


def renumbered_pairs(snapshot: DataFrame, register: DataFrame) -> DataFrame:
    """Every pair of a new snapshot house and a lost inventory building at the same address.

    New: a house id the inventory does not hold.  Lost: a building without id,
    or whose id the snapshot does not list.  A crowded address gives all its
    pairs, worked through in blocks.
    """
    known = register.select("cubic_house_id").where("cubic_house_id is not null").distinct()
    listed = snapshot.select("house_id").where("house_id is not null").distinct()
    new = snapshot.where("house_id is not null").join(known, F.col("house_id") == F.col("cubic_house_id"), "left_anti")
    buildings = register.select("cubic_house_id", "cubic_city", "cubic_street", "cubic_house")
    lost = buildings.where("cubic_house_id is not null").join(
        listed, F.col("cubic_house_id") == F.col("house_id"), "left_anti").unionByName(buildings.where("cubic_house_id is null"))
    keys = [f"_{part}" for part in ADDRESS]
    written = F.min(F.struct("street", "house")).alias("written")
    new = _addressed(new.select("house_id", *ADDRESS), list(ADDRESS)).groupBy("house_id", *keys).agg(written)
    lost = _addressed(lost, ["cubic_city", "cubic_street", "cubic_house"]).select("cubic_house_id", *keys).distinct()
    pairs = join_in_blocks(new, lost, keys).groupBy("house_id", "cubic_house_id").agg(F.min("written").alias("written"))
    return pairs.select("house_id", "cubic_house_id", "written.street", "written.house")


def renumbered_houses(spark: SparkSession, base: str) -> DataFrame:
    return renumbered_pairs(read_table(spark, base, "house_snapshot"), read_table(spark, base, "house_register"))


# --------------------------------------------------------- changed attributes
def attribute_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, attribute, value, change): the values that only one of two versions holds.

    Both versions have the same text columns.  A key may have several rows; for
    each attribute the sets of its values are compared, null being a value.
    Taking the removed values from the old ones and adding the added ones gives
    the new ones.  Records that both versions hold are matched first, so only
    the keys with a differing record are taken apart into attributes.  The keys
    are dealt into more tasks the more rows there are.
    """
    attributes = [c for c in old.columns if c != key]
    tasks = max(int(old.sparkSession.conf.get("spark.sql.shuffle.partitions")), (old.count() + new.count()) // COMPARED_ROWS + 1)
    in_old, in_new = F.max("_old").alias("_old"), F.max(~F.col("_old")).alias("_new")
    records = (old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False)))
               .where(F.col(key).isNotNull()).repartition(tasks, key).groupBy(key, *attributes).agg(in_old, in_new))
    differing = records.where("_old != _new").select(key).distinct()
    values = records.join(differing, key, "left_semi").select(key, "_old", "_new", F.explode(F.array(
        *[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in attributes])).alias("v"))
    return (values.groupBy(key, "v.attribute", "v.value").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
            .where("_old != _new").select(key, "attribute", "value", F.when(F.col("_new"), "added").otherwise("removed").alias("change")))


def building_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Every building attribute that the snapshot changes against the inventory."""
    register = read_table(spark, base, "house_register").select(
        *[F.col(column).alias(attribute) for column, attribute in HOUSE_UPDATE_MAPPING.items()])
    snapshot = read_table(spark, base, "house_snapshot").select(*HOUSE_UPDATE_MAPPING.values())
    return attribute_changes(register, snapshot, "house_id")


# -------------------------------------------------------------- switch history
def validity_intervals(rows: DataFrame, key: str, day: str, attributes: list[str]) -> DataFrame:
    """(key, valid_from, valid_to, attributes): how long each record was in the exports of its key.

    An export is all rows of a key with the same day.  A record holds from the
    first export of an unbroken run that has it to the next export without it;
    ``valid_to`` is null while it still holds.  The exports of a key are
    numbered on their own, one row per day, so no window is longer than the
    number of days, however many rows a key has.
    """
    exports = rows.select(key, day).distinct()
    by_day = Window.partitionBy(key).orderBy(day)
    exports = exports.withColumns({"_number": F.row_number().over(by_day), "_next": F.lead(day).over(by_day)})
    records = rows.select(key, day, *attributes).distinct().join(exports, [key, day])
    in_order = Window.partitionBy(key, *attributes).orderBy("_number")
    runs = records.withColumn("_run", F.col("_number") - F.row_number().over(in_order))
    return runs.groupBy(key, "_run", *attributes).agg(
        F.min(day).alias("valid_from"), F.max_by("_next", "_number").alias("valid_to")).select(
        key, "valid_from", "valid_to", *attributes)


def switch_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The records of every switch with the days on which they held, published.

    Rows without id or without a readable report date are published apart as
    ``switch_history_set_aside``.
    """
    snapshot = read_table(spark, base, "switch_snapshot")
    dated = snapshot.withColumn("_day", report_day(F.col("report_date")))
    usable = F.col("id").isNotNull() & F.col("_day").isNotNull()
    return publish_tables({
        "switch_history": validity_intervals(dated.where(usable), "id", "_day", HISTORY_COLUMNS),
        "switch_history_set_aside": dated.where(~usable).drop("_day"),
    }, root)["switch_history"]
