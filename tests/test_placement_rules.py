"""Equipment and switch rules on rows and expected values written out by hand (all made up for the tests)."""

import pytest

from netcadastre.plans import switches

POINT = "struct<x:double,y:double>"
ANCHORS = ", ".join(f"building_geom_{n}point {POINT}" for n in ("first", "second", "third", "fourth"))
SQUARE = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]]


def test_snapshot_values_land_in_their_switch_columns(spark):
    expected = {
        "cubic_mac_address": "mac_address", "cubic_ip_address": "ip_address", "cubic_hostname": "hostname",
        "cubic_switch_model": "sw_model", "cubic_switch_role": "sw_role", "cubic_house_id": "house_id",
        "cubic_house_entrance_num": "doorway", "cubic_monitoring_method": "sw_mon_type",
        "cubic_inventary_state": "sw_inv_state", "cubic_vlan": "vlan", "cubic_parent_down_port": "parent_port",
        "cubic_parent_mac_address": "parent_mac", "cubic_up_port": "port_number", "cubic_rgu": "contract_cnt",
        "cubic_parent_switch_id": "old", "cubic_switch_id": "s1"}
    register = spark.createDataFrame([tuple("s1" if c == "cubic_switch_id" else "old" for c in expected)], list(expected))
    columns = [c for c in expected.values() if c not in ("old", "s1")]
    # every snapshot value is the name of its column
    snapshot = spark.createDataFrame([("s1", "other", *columns)], ["id", "parent_id", *columns])
    assert switches.update_switches(register, snapshot).first().asDict() == expected


def _switch_tables(spark):
    register = spark.createDataFrame(
        [("inside", "h", "1", (5.0, 5.0)), ("near", "h", "9", (10.5, 5.0)), ("away", "h", "9", (12.0, 5.0)),
         ("at door", "h", "1", (1.0, 1.0)), ("homeless", "x", "1", (50.0, 50.0)), ("no point", "h", "2", None)],
        f"cubic_switch_id string, cubic_house_id string, cubic_house_entrance_num string, switches_geom {POINT}")
    houses = spark.createDataFrame([("h", SQUARE, (3.0, 3.0))], "cubic_house_id string, "
                                   f"building_geom array<array<{POINT}>>, building_geom_thirdpoint {POINT}")
    doors = spark.createDataFrame([("hp1", (1.0, 1.0)), ("hp2", None)], f"cubic_entrance_id string, geom {POINT}")
    return register, houses, doors


def test_misplaced_switches(spark):
    tables = _switch_tables(spark)
    assert {tuple(r) for r in switches.misplaced_switch_flags(*tables).collect()} == {
        ("inside", False, True), ("away", True, False)}
    cleared = {r["cubic_switch_id"] for r in switches.unplace_misplaced(*tables).where("switches_geom is null").collect()}
    assert cleared == {"inside", "away", "no point"}


def test_switch_placement(spark):
    tables = _switch_tables(spark)
    placed = {r["cubic_switch_id"]: r["switches_geom"] for r in switches.place_switches(*tables).collect()}
    assert placed == {"inside": (1.0, 1.0), "near": (3.0, 3.0), "away": (3.0, 3.0), "at door": (1.0, 1.0),
                      "homeless": (50.0, 50.0), "no point": (3.0, 3.0)}
    strict = {r["cubic_switch_id"]: r["switches_geom"] for r in switches.place_switches(*tables, strict=True).collect()}
    assert strict == {**placed, "near": (10.5, 5.0), "away": (12.0, 5.0)}


def test_only_switches_with_a_row_outside_known_buildings_stay_open(spark):
    rows = [("both", "h"), ("both", "x"), ("known", "h"), ("nowhere", None), (None, "x")]
    register = spark.createDataFrame(rows, "cubic_switch_id string, cubic_house_id string")
    houses = spark.createDataFrame([("h",), ("h",), (None,)], "cubic_house_id string")
    out = switches.rows_placing_leaves_open(register, houses).collect()
    assert sorted(map(tuple, out), key=str) == [("both", "h"), ("both", "x"), ("nowhere", None)]


def test_parent_attributes_and_address(spark):
    register = spark.createDataFrame(
        [("p", None, "h", "agr", "m1", (1.0, 2.0), "r", "m", None, None, "c", "d", "s", "n"),
         ("c", "p", "x", "acc", "m2", (3.0, 4.0), "r", "m", None, None, "c", "d", "s", "n")],
        "cubic_switch_id string, cubic_parent_switch_id string, cubic_house_id string, cubic_switch_role string, "
        f"cubic_switch_model string, switches_geom {POINT}, cubic_parent_switch_role string, "
        f"cubic_parent_switch_model string, parent_switches_geom {POINT}, topology_line_geom array<{POINT}>, "
        "cubic_city string, cubic_district string, cubic_street string, cubic_house_num string")
    child = switches.attach_parent_switches(register).where("cubic_switch_id = 'c'").first()
    assert (child["cubic_parent_switch_role"], child["cubic_parent_switch_model"]) == ("agr", "m1")
    assert child["parent_switches_geom"] == (1.0, 2.0)
    assert child["topology_line_geom"] == [(1.0, 2.0), (3.0, 4.0)]
    houses = spark.createDataFrame([("h", "City", "District", "Street", "5a")],
                                   "cubic_house_id string, cubic_city string, cubic_distr_new string, "
                                   "cubic_street string, cubic_house string")
    address = ["cubic_city", "cubic_district", "cubic_street", "cubic_house_num"]
    out = {r["cubic_switch_id"]: tuple(r[c] for c in address)
           for r in switches.attach_addresses(register, houses).collect()}
    assert out == {"p": ("City", "District", "Street", "5a"), "c": ("c", "d", "s", "n")}
