"""Reference SQL of the cable-TV equipment jobs."""

from __future__ import annotations

from netcadastre.functions.text import ANCHOR_BY_KIND, ARCHIVE_FOLDER_BY_KIND
from netcadastre.plans.ducts import DEFAULT_ARCHIVE_ROOT, DEFAULT_CITY
from netcadastre.plans.reference.common import (
    LINE_TYPE, POINT_TYPE, kept_by_key, make_line, new_key_rows, projected, update_from, zone_choice,
)
from netcadastre.schemas import ANCHOR_COLUMNS, CTV_REGISTER_COLUMNS, CTV_UPDATE_MAPPING

_TYPES = {"equipment_geom": POINT_TYPE, "mother_equipment_geom": POINT_TYPE,
          "topology_line_geom": LINE_TYPE}


def _cols(replace: dict[str, str], alias: str = "") -> str:
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else f"{alias}{c}"
                     for c in CTV_REGISTER_COLUMNS)


def _insert(register: str) -> str:
    added = projected(new_key_rows("ctv_snapshot", "code", register, "cubic_code"),
                      CTV_REGISTER_COLUMNS, CTV_UPDATE_MAPPING,
                      _TYPES)
    return f"SELECT * FROM {register} UNION ALL {added}"


CTV_INSERT_MISSING = _insert("ctv_register")
CTV_DELETE_ABSENT = kept_by_key("ctv_register", "cubic_code", "ctv_snapshot", "code")
CTV_LOAD = ("WITH inserted AS (" + _insert("ctv_register") + ") " +
            kept_by_key("inserted", "cubic_code", "ctv_snapshot", "code"))

CTV_UPDATE_CODE_ONLY = update_from("ctv_register", CTV_REGISTER_COLUMNS, "ctv_snapshot",
                                   ["cubic_code"], ["code"], CTV_UPDATE_MAPPING)
CTV_UPDATE_COMPOUND_KEY = update_from(
    "ctv_register", CTV_REGISTER_COLUMNS, "ctv_snapshot",
    ["cubic_code", "cubic_house_id", "cubic_name"], ["code", "house_id", "name"], CTV_UPDATE_MAPPING)

_REPORT = ["city", "street", "house", "flat", "code", "name", "pgs_addr", "ou_op_addr", "ou_code",
           "date_reg", "coment", "uname", "net_type", "house_id"]
MISSING_AND_REUSED_EQUIPMENT = (
    f"SELECT {', '.join(_REPORT)}, 'missing' AS state FROM ("
    f"{new_key_rows('ctv_snapshot', 'code', 'ctv_register', 'cubic_code')}) "
    f"UNION ALL SELECT {', '.join('s.' + c for c in _REPORT)}, 'reused code' FROM ctv_snapshot s "
    f"WHERE s.code IN (SELECT cubic_code FROM ctv_register WHERE cubic_code IS NOT NULL) "
    f"AND NOT EXISTS (SELECT 1 FROM ctv_register r WHERE r.cubic_code = s.code "
    f"AND r.cubic_house_id = s.house_id AND r.cubic_name = s.name)")


def _first_rule(text: str, rules) -> str:
    branches = " ".join(f"WHEN contains({text}, '{p}') THEN {v!r}" for p, v in rules)
    return f"(CASE {branches} END)"


def _placement(register: str) -> str:
    anchors = ", ".join(f"{a}" for a in ANCHOR_COLUMNS)
    lookup = (f"(SELECT * EXCLUDE (_rn) FROM (SELECT cubic_house_id AS _h, {anchors}, row_number() OVER "
              f"(PARTITION BY cubic_house_id ORDER BY {', '.join(a + ' NULLS FIRST' for a in ANCHOR_COLUMNS)}) AS _rn "
              f"FROM house_register WHERE cubic_house_id IS NOT NULL) WHERE _rn = 1)")
    idx = _first_rule("e.cubic_name", ANCHOR_BY_KIND)
    chosen = f"[b.{ANCHOR_COLUMNS[0]}, b.{ANCHOR_COLUMNS[1]}, b.{ANCHOR_COLUMNS[2]}, b.{ANCHOR_COLUMNS[3]}][{idx}]"
    geom = (f"CASE WHEN e.equipment_geom IS NULL AND b._h IS NOT NULL THEN "
            f"(CASE WHEN {idx} IS NOT NULL THEN {chosen} END) ELSE e.equipment_geom END")
    return (f"SELECT {_cols({'equipment_geom': geom}, 'e.')} FROM ({register}) e "
            f"LEFT JOIN {lookup} b ON e.cubic_house_id = b._h")


def _parents(register: str) -> str:
    attached = update_from(f"({register})", CTV_REGISTER_COLUMNS, f"({register})",
                           ["cubic_ou_code"], ["cubic_code"],
                           {"cubic_ou_name": "cubic_name", "cubic_ou_street": "cubic_street",
                            "cubic_ou_house": "cubic_house", "mother_equipment_geom": "equipment_geom"})
    line = (f"CASE WHEN mother_equipment_geom IS NOT NULL AND equipment_geom IS NOT NULL THEN "
            f"{make_line('mother_equipment_geom', 'equipment_geom')} ELSE topology_line_geom END")
    return f"SELECT {_cols({'topology_line_geom': line})} FROM ({attached})"


def _links(register: str) -> str:
    folder = _first_rule("cubic_name", ARCHIVE_FOLDER_BY_KIND)
    link = f"'{DEFAULT_ARCHIVE_ROOT}{DEFAULT_CITY}/topology/' || {folder} || '/' || cubic_code || '/'"
    return f"SELECT {_cols({'archive_link': link})} FROM ({register})"


def _zones(register: str) -> str:
    locs = f"SELECT equipment_geom.x AS px, equipment_geom.y AS py FROM ({register})"
    micro = zone_choice(locs, "micro_zones", "coverage_geom", ["micro_district", "district"])
    svc = zone_choice(locs, "service_zones", "geom_area", ["coverage_zone"], "z.geom_area IS NOT NULL")
    repl = {"microdistrict": "CASE WHEN m.px IS NOT NULL THEN m.micro_district ELSE e.microdistrict END",
            "district": "CASE WHEN m.px IS NOT NULL THEN m.district ELSE e.district END",
            "she_num": "CASE WHEN s.px IS NOT NULL THEN s.coverage_zone ELSE e.she_num END"}
    return (f"SELECT {_cols(repl, 'e.')} FROM ({register}) e "
            f"LEFT JOIN {micro} m ON e.equipment_geom.x = m.px AND e.equipment_geom.y = m.py "
            f"LEFT JOIN {svc} s ON e.equipment_geom.x = s.px AND e.equipment_geom.y = s.py")


EQUIPMENT_PLACEMENT_BY_NAME = _placement("SELECT * FROM ctv_register")
EQUIPMENT_PARENT_ATTRIBUTES = _parents("SELECT * FROM ctv_register")
EQUIPMENT_ARCHIVE_LINKS = _links("SELECT * FROM ctv_register")
EQUIPMENT_ZONE_ASSIGNMENT = _zones("SELECT * FROM ctv_register")
CTV_UPDATE = _zones(_links(_parents(_placement(CTV_UPDATE_COMPOUND_KEY))))

SQL = {
    "ctv_insert_missing": CTV_INSERT_MISSING,
    "ctv_delete_absent": CTV_DELETE_ABSENT,
    "ctv_load": CTV_LOAD,
    "ctv_update_code_only": CTV_UPDATE_CODE_ONLY,
    "ctv_update_compound_key": CTV_UPDATE_COMPOUND_KEY,
    "missing_and_reused_equipment": MISSING_AND_REUSED_EQUIPMENT,
    "equipment_placement_by_name": EQUIPMENT_PLACEMENT_BY_NAME,
    "equipment_parent_attributes": EQUIPMENT_PARENT_ATTRIBUTES,
    "equipment_archive_links": EQUIPMENT_ARCHIVE_LINKS,
    "equipment_zone_assignment": EQUIPMENT_ZONE_ASSIGNMENT,
    "ctv_update": CTV_UPDATE,
}
