"""Reference SQL of the switch jobs."""

from __future__ import annotations

from netcadastre.plans.reference.common import (
    LINE_TYPE, POINT_TYPE, contains, kept_by_key, make_line, near_any_edge, new_key_rows,
    projected, update_from,
)
from netcadastre.schemas import SWITCH_INSERT_MAPPING, SWITCH_REGISTER_COLUMNS, SWITCH_UPDATE_MAPPING

_TYPES = {"switches_geom": POINT_TYPE, "parent_switches_geom": POINT_TYPE,
          "topology_line_geom": LINE_TYPE}


def _cols(replace: dict[str, str], alias: str = "") -> str:
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else f"{alias}{c}"
                     for c in SWITCH_REGISTER_COLUMNS)


SWITCH_LOAD = ("SELECT * FROM switch_register UNION ALL " + projected(
    new_key_rows("switch_snapshot", "id", "switch_register", "cubic_switch_id"),
    SWITCH_REGISTER_COLUMNS, SWITCH_INSERT_MAPPING, _TYPES))
SWITCH_DELETE_ABSENT = kept_by_key("switch_register", "cubic_switch_id", "switch_snapshot", "id")
SWITCH_UPDATE_FROM_SNAPSHOT = update_from("switch_register", SWITCH_REGISTER_COLUMNS, "switch_snapshot",
                                          ["cubic_switch_id"], ["id"], SWITCH_UPDATE_MAPPING)
SWITCH_SYNC_SNAPSHOT = update_from(f"({SWITCH_DELETE_ABSENT})", SWITCH_REGISTER_COLUMNS,
                                   "switch_snapshot", ["cubic_switch_id"], ["id"], SWITCH_UPDATE_MAPPING)

_MISSING = ["id", "parent_id", "mac_address", "ip_address", "serial_number", "hostname", "sw_model",
            "house_id", "doorway", "location", "floor", "sw_inv_state", "date_create", "date_change"]
MISSING_SWITCHES = (
    f"SELECT b.cubic_street, b.cubic_house, {', '.join('m.' + c for c in _MISSING)} FROM "
    f"({new_key_rows('switch_snapshot', 'id', 'switch_register', 'cubic_switch_id')}) m "
    f"LEFT JOIN (SELECT * FROM house_register WHERE cubic_house_id IS NOT NULL) b "
    f"ON m.house_id = b.cubic_house_id")

_FLAGS = f"""
SELECT s.cubic_switch_id,
  coalesce(bool_or(b.building_geom IS NOT NULL AND NOT ({contains('b.building_geom', 's.switches_geom')}
      OR {near_any_edge('b.building_geom', 's.switches_geom', 1.0)})), FALSE) AS outside_building,
  coalesce(bool_or(e.geom IS NOT NULL AND (e.geom.x <> s.switches_geom.x OR e.geom.y <> s.switches_geom.y)), FALSE) AS off_entrance
FROM switch_register s
JOIN house_register b ON b.cubic_house_id = s.cubic_house_id
LEFT JOIN house_entrances e ON e.cubic_entrance_id = s.cubic_house_id || 'p' || s.cubic_house_entrance_num
WHERE s.cubic_switch_id IS NOT NULL AND s.switches_geom IS NOT NULL
GROUP BY s.cubic_switch_id
"""
MISPLACED_SWITCHES = f"SELECT * FROM ({_FLAGS}) WHERE outside_building OR off_entrance"
SWITCH_UNPLACE_MISPLACED = (
    f"SELECT {_cols({'switches_geom': 'CASE WHEN f.cubic_switch_id IS NOT NULL THEN NULL ELSE r.switches_geom END'}, 'r.')} "
    f"FROM switch_register r LEFT JOIN ({MISPLACED_SWITCHES}) f ON r.cubic_switch_id = f.cubic_switch_id")


def _placement(strict: bool) -> str:
    houses = ("(SELECT * EXCLUDE (_rn) FROM (SELECT cubic_house_id AS _h, building_geom_thirdpoint AS third, "
              "row_number() OVER (PARTITION BY cubic_house_id ORDER BY building_geom_thirdpoint NULLS FIRST) AS _rn "
              "FROM house_register WHERE cubic_house_id IS NOT NULL) WHERE _rn = 1)")
    doors = "(SELECT cubic_entrance_id AS _e, min(geom) AS door FROM house_entrances GROUP BY cubic_entrance_id)"
    movable = "r.cubic_switch_id IS NOT NULL AND h._h IS NOT NULL" + (" AND d._e IS NOT NULL" if strict else "")
    geom = f"CASE WHEN {movable} THEN coalesce(d.door, h.third) ELSE r.switches_geom END"
    return (f"SELECT {_cols({'switches_geom': geom}, 'r.')} FROM switch_register r "
            f"LEFT JOIN {houses} h ON r.cubic_house_id = h._h "
            f"LEFT JOIN {doors} d ON r.cubic_house_id || 'p' || r.cubic_house_entrance_num = d._e")


SWITCH_PLACEMENT = _placement(False)
SWITCH_PLACEMENT_STRICT = _placement(True)

_PARENTS = update_from("switch_register", SWITCH_REGISTER_COLUMNS, "switch_register",
                       ["cubic_parent_switch_id"], ["cubic_switch_id"],
                       {"cubic_parent_switch_role": "cubic_switch_role",
                        "cubic_parent_switch_model": "cubic_switch_model",
                        "parent_switches_geom": "switches_geom"})
SWITCH_PARENT_ATTRIBUTES = (
    f"SELECT {_cols({'topology_line_geom': 'CASE WHEN parent_switches_geom IS NOT NULL AND switches_geom IS NOT NULL THEN ' + make_line('parent_switches_geom', 'switches_geom') + ' ELSE topology_line_geom END'})} "
    f"FROM ({_PARENTS})")
SWITCH_ADDRESS_LOOKUP = update_from(
    "switch_register", SWITCH_REGISTER_COLUMNS, "house_register", ["cubic_house_id"], ["cubic_house_id"],
    {"cubic_city": "cubic_city", "cubic_district": "cubic_distr_new", "cubic_street": "cubic_street",
     "cubic_house_num": "cubic_house"})

SWITCH_AGGREGATION_ROOT = f"""
WITH RECURSIVE walk(node, root, depth, path) AS (
  SELECT cubic_switch_id, cubic_parent_switch_id, 1, [cubic_switch_id]
  FROM switch_register WHERE cubic_parent_switch_role = 'agr' AND cubic_switch_id IS NOT NULL
  UNION ALL
  SELECT s.cubic_switch_id, w.root, w.depth + 1, list_append(w.path, s.cubic_switch_id)
  FROM walk w JOIN (SELECT DISTINCT cubic_switch_id, cubic_parent_switch_id FROM switch_register
                    WHERE cubic_switch_id IS NOT NULL) s
    ON s.cubic_parent_switch_id = w.node
  WHERE NOT list_contains(w.path, s.cubic_switch_id)),
best AS (SELECT node, min(struct_pack(depth := depth, unknown := root IS NULL, root := root)) AS b FROM walk GROUP BY node),
rows AS (SELECT r.*, p.b.root AS found FROM switch_register r LEFT JOIN best p ON r.cubic_switch_id = p.node)
SELECT {_cols({'cubic_switch_agr_id': "CASE WHEN cubic_switch_id IS NOT NULL THEN found WHEN EXISTS (SELECT 1 FROM walk) THEN cubic_switch_agr_id END"})}
FROM rows
"""

SQL = {
    "switch_load": SWITCH_LOAD,
    "switch_delete_absent": SWITCH_DELETE_ABSENT,
    "switch_update_from_snapshot": SWITCH_UPDATE_FROM_SNAPSHOT,
    "switch_sync_snapshot": SWITCH_SYNC_SNAPSHOT,
    "missing_switches": MISSING_SWITCHES,
    "misplaced_switches": MISPLACED_SWITCHES,
    "switch_unplace_misplaced": SWITCH_UNPLACE_MISPLACED,
    "switch_placement": SWITCH_PLACEMENT,
    "switch_placement_strict": SWITCH_PLACEMENT_STRICT,
    "switch_parent_attributes": SWITCH_PARENT_ATTRIBUTES,
    "switch_address_lookup": SWITCH_ADDRESS_LOOKUP,
    "switch_aggregation_root": SWITCH_AGGREGATION_ROOT,
}
