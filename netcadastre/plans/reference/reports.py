"""Reference SQL of the report outputs and ingests."""

from __future__ import annotations

from netcadastre.plans.reference.buildings import UNMATCHED_HOUSES
from netcadastre.schemas import (
    CTV_TEXT_COLUMNS, SWITCH_REGISTER_COLUMNS, SWITCH_SNAPSHOT_COLUMNS,
)

_REPORT = ["city", "street", "house", "house_id", "cnt"]

REPORT_ROW_TEXT = (
    "SELECT concat_ws('--', " + ", ".join(f"coalesce({c}, '////')" for c in _REPORT) +
    f") AS row_text FROM ({UNMATCHED_HOUSES})")


def _csv_value(c: str) -> str:
    v = f"translate({c}, '/-', '\\\\')"
    quoted = f"CASE WHEN regexp_matches({v}, '[;\"\\n\\r]') THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END"
    return f"coalesce({quoted}, '')"


REPORT_CSV_EXPORT = (
    "SELECT line FROM (SELECT 0 AS _k, NULL AS cnt, 'city;street;house;house_id;cnt;' AS line "
    "UNION ALL SELECT 1, cnt, " + " || ".join(f"{_csv_value(c)} || ';'" for c in _REPORT) +
    f" FROM ({UNMATCHED_HOUSES})) ORDER BY _k, cnt DESC NULLS FIRST")

ROWS_AS_JSON_RECORDS = (
    "SELECT cubic_code, to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in CTV_TEXT_COLUMNS) +
    ")) AS record FROM ctv_register")

EXPORTABLE_COLUMNS = ("SELECT pit_number, pit_district, microdistrict, district, archive_link, json_data "
                      "FROM duct_pits")

SWITCH_CSV_INGEST = ("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in SWITCH_SNAPSHOT_COLUMNS) +
                     " FROM switch_snapshot")
DUCT_CSV_INGEST = "SELECT pit_id_1, pit_id_2, nullif(distance, '') AS distance FROM duct_snapshot"
SWITCH_SNAPSHOT_STREAM_INGEST = "SELECT * FROM switch_snapshot"
REGISTER_PUBLISH = "SELECT " + ", ".join(SWITCH_REGISTER_COLUMNS) + " FROM switch_register"

SQL = {
    "report_row_text": REPORT_ROW_TEXT,
    "report_csv_export": REPORT_CSV_EXPORT,
    "rows_as_json_records": ROWS_AS_JSON_RECORDS,
    "exportable_columns": EXPORTABLE_COLUMNS,
    "switch_snapshot_stream_ingest": SWITCH_SNAPSHOT_STREAM_INGEST,
    "register_publish": REGISTER_PUBLISH,
}
