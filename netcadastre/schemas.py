"""Column layouts of the snapshot and inventory tables.

Snapshots are plain text tables as exported by the operations system; the
inventory ("register") tables carry ``cubic_``-prefixed copies of the snapshot
attributes plus derived columns and geometry.  Geometry is stored as plain
Spark types: a point is ``struct<x double, y double>``, a line is
``array<point>``, a polygon is ``array<ring>`` with ``ring = array<point>``,
exterior ring first.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)

# ---------------------------------------------------------------- buildings
# Building snapshot columns, in file order.
HOUSE_SNAPSHOT_COLUMNS = [
    "city", "region", "distr_new", "street", "house", "comm", "csd", "house_type", "uso",
    "lname", "ladress", "hpname", "hpadress", "hpcode", "freq", "date_building",
    "date_building_eth", "date_ct", "segment", "digital_segment", "digital_stage",
    "digital_date", "subdep", "box_type", "house_id", "sector_cnt", "cnt", "parnet",
    "serv_parnet", "nettype", "cnt_atv", "cnt_vbb", "cnt_eth", "cnt_docsis", "cnt_ktv",
    "cnt_active_contr", "max_speed_ethernet", "max_speed_docsis", "report_date",
]

# Snapshot columns without a declared length limit (free text).
HOUSE_SNAPSHOT_UNLIMITED = ("comm", "parnet", "serv_parnet")
TEXT_LIMIT = 100


def house_register_name(snapshot_column: str) -> str:
    """Inventory column that stores a building snapshot column."""
    if snapshot_column == "nettype":
        return "cubic_network_type"
    return "cubic_" + snapshot_column


# snapshot column -> inventory column, for every stored snapshot column
HOUSE_UPDATE_MAPPING = {
    house_register_name(c): c for c in HOUSE_SNAPSHOT_COLUMNS if c != "report_date"
}

HOUSE_TEXT_COLUMNS = ["cubic_house_id"] + [
    house_register_name(c) for c in HOUSE_SNAPSHOT_COLUMNS if c not in ("house_id", "report_date")
]
ANCHOR_COLUMNS = [
    "building_geom_firstpoint", "building_geom_secondpoint",
    "building_geom_thirdpoint", "building_geom_fourthpoint",
]
HOUSE_REGISTER_COLUMNS = HOUSE_TEXT_COLUMNS + ["building_geom"] + ANCHOR_COLUMNS

# The seven subscriber counts rolled up into coverage areas.
COVERAGE_COUNT_COLUMNS = [
    "cubic_cnt", "cubic_cnt_docsis", "cubic_cnt_ktv", "cubic_cnt_atv",
    "cubic_cnt_vbb", "cubic_cnt_eth", "cubic_cnt_active_contr",
]

# --------------------------------------------------------------- cable TV
CTV_SNAPSHOT_COLUMNS = [
    "city", "street", "house", "flat", "code", "name", "pgs_addr", "ou_op_addr", "date_reg",
    "coment", "uname", "net_type", "ou_code", "house_id", "report_date",
]
CTV_UPDATE_MAPPING = {"cubic_" + c: c for c in CTV_SNAPSHOT_COLUMNS if c != "report_date"}
CTV_REGISTER_COLUMNS = [
    "cubic_code", "cubic_city", "cubic_street", "cubic_house", "cubic_flat", "cubic_name",
    "cubic_pgs_addr", "cubic_ou_op_addr", "cubic_date_reg", "cubic_coment", "cubic_uname",
    "cubic_net_type", "cubic_ou_code", "cubic_house_id", "cubic_ou_name", "cubic_ou_street",
    "cubic_ou_house", "archive_link", "microdistrict", "district", "she_num",
    "equipment_geom", "mother_equipment_geom", "topology_line_geom",
]
CTV_TEXT_COLUMNS = CTV_REGISTER_COLUMNS[:21]

# ---------------------------------------------------------------- switches
SWITCH_SNAPSHOT_COLUMNS = [
    "id", "mac_address", "ip_address", "serial_number", "hostname", "dev_full_name",
    "vendor_model", "sw_model", "sw_role", "house_id", "doorway", "location", "floor",
    "sw_mon_type", "sw_inv_state", "vlan", "date_create", "date_change", "is_control",
    "is_opt82", "parent_id", "parent_mac", "parent_port", "child_id", "child_mac",
    "child_port", "port_number", "port_state", "contract_cnt", "contract_active_cnt",
    "guest_vlan", "city_id", "city", "city_code", "report_date",
]
# Snapshot columns without a declared length limit.
SWITCH_SNAPSHOT_UNLIMITED = ("dev_full_name",)

SWITCH_REGISTER_COLUMNS = [
    "cubic_switch_id", "cubic_mac_address", "cubic_ip_address", "cubic_switch_serial_number",
    "cubic_hostname", "cubic_switch_model", "cubic_switch_role", "cubic_house_id",
    "cubic_house_entrance_num", "cubic_switch_location", "cubic_house_floor",
    "cubic_monitoring_method", "cubic_inventary_state", "cubic_vlan",
    "cubic_switch_date_create", "cubic_switch_date_change", "cubic_switch_is_control",
    "cubic_switch_is_opt82", "cubic_parent_switch_id", "cubic_parent_mac_address",
    "cubic_parent_down_port", "cubic_up_port", "cubic_switch_contract_cnt",
    "cubic_switch_contract_active_cnt", "cubic_rgu", "cubic_parent_switch_role",
    "cubic_parent_switch_model", "cubic_city", "cubic_district", "cubic_street",
    "cubic_house_num", "cubic_switch_agr_id", "switches_geom", "parent_switches_geom",
    "topology_line_geom",
]

# Snapshot columns copied into the first 24 inventory columns when a switch is added.
SWITCH_INSERT_SOURCE = [
    "id", "mac_address", "ip_address", "serial_number", "hostname", "sw_model", "sw_role",
    "house_id", "doorway", "location", "floor", "sw_mon_type", "sw_inv_state", "vlan",
    "date_create", "date_change", "is_control", "is_opt82", "parent_id", "parent_mac",
    "parent_port", "port_number", "contract_cnt", "contract_active_cnt",
]
SWITCH_INSERT_MAPPING = dict(zip(SWITCH_REGISTER_COLUMNS[:24], SWITCH_INSERT_SOURCE))

# Inventory column <- snapshot column for the fourteen attributes refreshed on update.
SWITCH_UPDATE_MAPPING = {
    "cubic_mac_address": "mac_address",
    "cubic_ip_address": "ip_address",
    "cubic_hostname": "hostname",
    "cubic_switch_model": "sw_model",
    "cubic_switch_role": "sw_role",
    "cubic_house_id": "house_id",
    "cubic_house_entrance_num": "doorway",
    "cubic_monitoring_method": "sw_mon_type",
    "cubic_inventary_state": "sw_inv_state",
    "cubic_vlan": "vlan",
    "cubic_parent_down_port": "parent_port",
    "cubic_parent_mac_address": "parent_mac",
    "cubic_up_port": "port_number",
    "cubic_rgu": "contract_cnt",
}

# ------------------------------------------------------------------- ducts
DUCT_SNAPSHOT_COLUMNS = ["pit_id_1", "pit_id_2", "distance"]
DUCT_CHANNEL_COLUMNS = [
    "pit_id_1", "pit_id_2", "distance", "pit_1", "pit_2", "she_n_1", "she_n_2",
    "microdistrict_1", "microdistrict_2", "she_1", "she_2", "pit_1_geom", "pit_2_geom",
    "channel_geom", "map_distance",
]
PIT_COLUMNS = [
    "pit_id", "pit_number", "pit_district", "microdistrict", "district", "archive_link",
    "json_data", "geom",
]


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema, the form of every snapshot file."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


DUCT_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("pit_id_1", T.LongType()),
    T.StructField("pit_id_2", T.LongType()),
    T.StructField("distance", T.StringType()),
])
HOUSE_SNAPSHOT_SCHEMA = text_schema(HOUSE_SNAPSHOT_COLUMNS)
CTV_SNAPSHOT_SCHEMA = text_schema(CTV_SNAPSHOT_COLUMNS)
SWITCH_SNAPSHOT_SCHEMA = text_schema(SWITCH_SNAPSHOT_COLUMNS)
