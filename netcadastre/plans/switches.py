"""Ethernet switches: synchronisation, placement checks, placement, parents, roots.

The switch snapshot has one row per switch and child link, so switch ids
repeat.  Jobs add unknown switches, remove vanished ones and refresh fourteen
attributes of matched ones; check each switch's point against its building
outline and recorded entrance; place switches on entrances; attach parent
role, model and point; copy the building address; and assign every switch the
aggregation switch it hangs under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.functions.geometry import make_line, same_point, within_buffer
from netcadastre.operators.graph import assign_roots
from netcadastre.operators.sync import (
    delete_absent, insert_missing, left_join_spreading_nulls, replay_snapshot, rows_with_new_key, update_from,
)
from netcadastre.schemas import SWITCH_INSERT_MAPPING, SWITCH_UPDATE_MAPPING
from netcadastre.session import staged
from netcadastre.sources.publish import publish_table, publish_tables
from netcadastre.sources.tables import read_table

SWITCH_ID = "cubic_switch_id"
HOUSE = "cubic_house_id"
# Tolerance around a building outline within which a switch counts as placed on it.
BUILDING_TOLERANCE_M = 1.0
AGGREGATION_ROLE = "agr"
# What placing a switch reads and writes, what the later steps of the update do, and what these change.
PLACE_COLUMNS = [SWITCH_ID, HOUSE, "cubic_house_entrance_num", "switches_geom"]
LINK_COLUMNS = [SWITCH_ID, "cubic_switch_role", "cubic_switch_model", "cubic_parent_switch_id",
                "cubic_parent_switch_role", "cubic_parent_switch_model", "parent_switches_geom", "topology_line_geom",
                "cubic_switch_agr_id"]
LINKED_COLUMNS = ["switches_geom", "cubic_parent_switch_role", "cubic_parent_switch_model", "parent_switches_geom",
                  "topology_line_geom", "cubic_switch_agr_id"]
ADDRESS_COLUMNS = ["cubic_city", "cubic_district", "cubic_street", "cubic_house_num"]

MISSING_REPORT_COLUMNS = ["id", "parent_id", "mac_address", "ip_address", "serial_number",
                          "hostname", "sw_model", "house_id", "doorway", "location", "floor",
                          "sw_inv_state", "date_create", "date_change"]


def entrance_key(house: Column, entrance_number: Column) -> Column:
    """Entrance id ``<house id>p<entrance number>`` (null if either part is null)."""
    return F.concat(house, F.lit("p"), entrance_number)


# ------------------------------------------------------------------ sync
def insert_new_switches(register: DataFrame, snapshot: DataFrame) -> DataFrame:
    return insert_missing(register, snapshot, "id", SWITCH_ID, SWITCH_INSERT_MAPPING)


def remove_absent_switches(register: DataFrame, snapshot: DataFrame) -> DataFrame:
    return delete_absent(register, snapshot, SWITCH_ID, "id")


def update_switches(register: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Fourteen attributes from the snapshot row of the same id (parent id never changes)."""
    return update_from(register, snapshot, [SWITCH_ID], ["id"], SWITCH_UPDATE_MAPPING)


def sync_switches(register: DataFrame, snapshot: DataFrame) -> DataFrame:
    return replay_snapshot(register, snapshot, SWITCH_ID, "id", SWITCH_UPDATE_MAPPING)


def missing_switch_report(snapshot: DataFrame, register: DataFrame,
                          buildings: DataFrame) -> DataFrame:
    """Snapshot switch rows unknown to the inventory, with their building's street and house.

    Every building row of the house gives one output row; none gives one row
    with null street and house.
    """
    missing = rows_with_new_key(snapshot.select(*MISSING_REPORT_COLUMNS), register, "id", SWITCH_ID)
    houses = buildings.select(F.col(HOUSE).alias("_h"), "cubic_street", "cubic_house") \
        .where(F.col("_h").isNotNull())
    joined = left_join_spreading_nulls(missing, [missing["house_id"]], houses, ["_h"])
    return joined.select("cubic_street", "cubic_house", *[missing[c] for c in MISSING_REPORT_COLUMNS])


# ------------------------------------------------------ placement checks
def misplaced_switch_flags(register: DataFrame, buildings: DataFrame,
                           entrances: DataFrame) -> DataFrame:
    """Switch ids with a point outside their building or off their entrance.

    ``outside_building``: for some building row of the house, the point is
    neither strictly inside the outline nor nearer than 1 m to a ring edge.
    ``off_entrance``: the entrance ``<house>p<number>`` of a house with a
    building row has a point that differs from the switch's.  Each distinct
    (id, house, entrance number, point) is tested once.
    """
    points = (register.where(F.col(SWITCH_ID).isNotNull() & F.col("switches_geom").isNotNull())
              .select(SWITCH_ID, HOUSE, "cubic_house_entrance_num", "switches_geom")
              .distinct())
    outlines = buildings.where(F.col(HOUSE).isNotNull()) \
        .select(F.col(HOUSE).alias("_h"), F.col("building_geom").alias("_g"))
    with_building = points.join(outlines, points[HOUSE] == outlines["_h"])
    outside = F.col("_g").isNotNull() & ~within_buffer(F.col("_g"), F.col("switches_geom"),
                                                       BUILDING_TOLERANCE_M)
    per_point = with_building.groupBy(SWITCH_ID, HOUSE, "cubic_house_entrance_num",
                                      "switches_geom").agg(
        F.max(outside).alias("outside_building"))
    doors = entrances.where(F.col("geom").isNotNull()) \
        .select(F.col("cubic_entrance_id").alias("_e"), F.col("geom").alias("_door"))
    key = entrance_key(per_point[HOUSE], per_point["cubic_house_entrance_num"])
    with_door = left_join_spreading_nulls(per_point, [key], doors, ["_e"])
    off = F.coalesce(~same_point(F.col("_door"), F.col("switches_geom")), F.lit(False))
    flags = with_door.groupBy(SWITCH_ID).agg(
        F.max("outside_building").alias("outside_building"), F.max(off).alias("off_entrance"))
    return flags.where(F.col("outside_building") | F.col("off_entrance"))


def rows_placing_leaves_open(register: DataFrame, buildings: DataFrame) -> DataFrame:
    """All rows of the switch ids that have a row without known building.

    Placement gives every other row a new point, whatever its old one was.
    """
    houses = buildings.where(F.col(HOUSE).isNotNull()).select(F.col(HOUSE).alias("_h")).distinct()
    open_ids = (left_join_spreading_nulls(register, [register[HOUSE]], houses, ["_h"])
                .where(F.col("_h").isNull() & register[SWITCH_ID].isNotNull())
                .select(register[SWITCH_ID].alias("_open")).distinct())
    return register.where(F.col(SWITCH_ID).isNotNull()).join(
        open_ids, F.col(SWITCH_ID) == F.col("_open"), "left_semi")


def unplace_misplaced(register: DataFrame, buildings: DataFrame, entrances: DataFrame,
                      checked: DataFrame | None = None) -> DataFrame:
    """Clear the point of every row whose switch id is flagged as misplaced.

    With ``checked`` only the switches of these rows are tested.
    """
    flagged = misplaced_switch_flags(register if checked is None else checked, buildings, entrances) \
        .select(F.col(SWITCH_ID).alias("_flagged"))
    joined = left_join_spreading_nulls(register, [register[SWITCH_ID]], flagged, ["_flagged"])
    cleared = F.when(F.col("_flagged").isNotNull(), F.lit(None)).otherwise(register["switches_geom"])
    return joined.select(*[cleared.alias(c) if c == "switches_geom" else register[c]
                           for c in register.columns])


# -------------------------------------------------------------- placement
def place_switches(register: DataFrame, buildings: DataFrame, entrances: DataFrame,
                   strict: bool = False) -> DataFrame:
    """Put switches of a known building on their entrance point.

    Rows with an id and a building row for their house move to the entrance
    ``<house>p<number>``; when the entrance is unknown (or, with ``strict``,
    when it is recorded without a point) they go to the building's third
    anchor point.  With ``strict`` only switches whose entrance is recorded
    move at all.
    """
    houses = (buildings.where(F.col(HOUSE).isNotNull())
              .groupBy(F.col(HOUSE).alias("_h"))
              .agg(F.min(F.struct(F.col("building_geom_thirdpoint").alias("p"))).alias("_b")))
    doors = (entrances.groupBy(F.col("cubic_entrance_id").alias("_e"))
             .agg(F.min("geom").alias("_door")))
    with_house = left_join_spreading_nulls(register, [register[HOUSE]], houses, ["_h"])
    key = entrance_key(register[HOUSE], register["cubic_house_entrance_num"])
    joined = left_join_spreading_nulls(with_house, [key], doors, ["_e"])
    movable = register[SWITCH_ID].isNotNull() & F.col("_b").isNotNull()
    if strict:
        movable = movable & F.col("_e").isNotNull()
    target = F.coalesce(F.col("_door"), F.col("_b")["p"])
    placed = F.when(movable, target).otherwise(register["switches_geom"])
    return joined.select(*[placed.alias(c) if c == "switches_geom" else register[c]
                           for c in register.columns])


def attach_parent_switches(register: DataFrame) -> DataFrame:
    """Parent's role, model and point onto each switch; link line parent -> switch."""
    out = update_from(register, register, ["cubic_parent_switch_id"], [SWITCH_ID], {
        "cubic_parent_switch_role": "cubic_switch_role",
        "cubic_parent_switch_model": "cubic_switch_model",
        "parent_switches_geom": "switches_geom"})
    both = F.col("parent_switches_geom").isNotNull() & F.col("switches_geom").isNotNull()
    return out.withColumn("topology_line_geom", F.when(
        both, make_line(F.col("parent_switches_geom"), F.col("switches_geom")))
        .otherwise(F.col("topology_line_geom")))


def attach_addresses(register: DataFrame, buildings: DataFrame) -> DataFrame:
    """City, district, street and house number of the switch's building."""
    return update_from(register, buildings, [HOUSE], [HOUSE], {
        "cubic_city": "cubic_city", "cubic_district": "cubic_distr_new",
        "cubic_street": "cubic_street", "cubic_house_num": "cubic_house"})


def assign_aggregation_roots(register: DataFrame) -> DataFrame:
    return assign_roots(register, SWITCH_ID, "cubic_parent_switch_id", "cubic_parent_switch_role",
                        AGGREGATION_ROLE, "cubic_switch_agr_id")


def update_switches_full(register: DataFrame, snapshot: DataFrame, buildings: DataFrame,
                         entrances: DataFrame, strict: bool = False,
                         unplace: bool = True) -> DataFrame:
    """The switch update job in order: sync, un-place misplaced, place, parents,
    addresses, aggregation roots.

    Every step shuffles its rows, so each gets only the columns that it works on;
    the others wait in the synchronised table and are joined by row number.
    """
    rows = staged(sync_switches(register, snapshot).withColumn("_row", F.monotonically_increasing_id()), "switches-synchronised")
    out = rows.select("_row", *PLACE_COLUMNS)
    if unplace:
        checked = out if strict else rows_placing_leaves_open(out, buildings)
        out = unplace_misplaced(out, buildings, entrances, checked)
    placed = place_switches(out, buildings, entrances, strict).select("_row", "switches_geom")
    # the parent lookup joins the table with itself: write it once first
    out = staged(rows.select("_row", *LINK_COLUMNS).join(placed, "_row"), "switches-placed")
    linked = assign_aggregation_roots(attach_parent_switches(out)).select("_row", *LINKED_COLUMNS)
    addressed = attach_addresses(rows.select("_row", HOUSE, *ADDRESS_COLUMNS), buildings).drop(HOUSE)
    others = rows.drop(*LINKED_COLUMNS, *ADDRESS_COLUMNS)
    return others.join(linked, "_row").join(addressed, "_row").select(*register.columns)


# -------------------------------------------------------- table-level jobs
def _pair(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "switch_snapshot"), read_table(spark, base, "switch_register")


def _placement_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base, "switch_register"), read_table(spark, base, "house_register"),
            read_table(spark, base, "house_entrances"))


def switch_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The switch inventory extended with new snapshot switches, published."""
    snapshot, register = _pair(spark, base)
    return publish_table(insert_new_switches(register, snapshot), root, "switch_register")


def switch_delete_absent(spark: SparkSession, base: str) -> DataFrame:
    snapshot, register = _pair(spark, base)
    return remove_absent_switches(register, snapshot)


def switch_update_from_snapshot(spark: SparkSession, base: str) -> DataFrame:
    snapshot, register = _pair(spark, base)
    return update_switches(register, snapshot)


def switch_sync_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The switch inventory synchronised with the snapshot, published."""
    snapshot, register = _pair(spark, base)
    return publish_table(sync_switches(register, snapshot), root, "switch_register")


def missing_switches(spark: SparkSession, base: str) -> DataFrame:
    snapshot, register = _pair(spark, base)
    return missing_switch_report(snapshot, register, read_table(spark, base, "house_register"))


def misplaced_switches(spark: SparkSession, base: str) -> DataFrame:
    return misplaced_switch_flags(*_placement_inputs(spark, base))


def switch_unplace_misplaced(spark: SparkSession, base: str) -> DataFrame:
    return unplace_misplaced(*_placement_inputs(spark, base))


def switch_placement(spark: SparkSession, base: str) -> DataFrame:
    return place_switches(*_placement_inputs(spark, base))


def switch_placement_strict(spark: SparkSession, base: str) -> DataFrame:
    return place_switches(*_placement_inputs(spark, base), strict=True)


def switch_parent_attributes(spark: SparkSession, base: str) -> DataFrame:
    return attach_parent_switches(read_table(spark, base, "switch_register"))


def switch_address_lookup(spark: SparkSession, base: str) -> DataFrame:
    return attach_addresses(read_table(spark, base, "switch_register"),
                            read_table(spark, base, "house_register"))


def switch_aggregation_root(spark: SparkSession, base: str) -> DataFrame:
    return assign_aggregation_roots(read_table(spark, base, "switch_register"))


def switch_update(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The updated switch inventory, published together with the report of missing switches."""
    snapshot, register = _pair(spark, base)
    buildings = read_table(spark, base, "house_register")
    updated = update_switches_full(register, snapshot, buildings, read_table(spark, base, "house_entrances"))
    missing = missing_switch_report(snapshot, remove_absent_switches(register, snapshot), buildings)
    return publish_tables({"switch_register": updated, "missing_switches": missing}, root)["switch_register"]
