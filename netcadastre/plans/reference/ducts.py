"""Reference SQL of the duct jobs."""

from __future__ import annotations

from netcadastre.plans.ducts import DEFAULT_ARCHIVE_ROOT, DEFAULT_CITY
from netcadastre.plans.reference.common import (
    LINE_TYPE, POINT_TYPE, contains, distance, make_line, projected, update_from,
    zone_choice,
)
from netcadastre.schemas import DUCT_CHANNEL_COLUMNS, PIT_COLUMNS

LABEL = "ПГС№"

POINT_ZONE_MATCHES = (
    f"SELECT p.pit_id, z.micro_district, z.district FROM duct_pits p JOIN micro_zones z "
    f"ON {contains('z.coverage_geom', 'p.geom')}")

PIT_ARCHIVE_LINK = f"'{DEFAULT_ARCHIVE_ROOT}{DEFAULT_CITY}/topology/pits/' || CAST(pit_id AS VARCHAR) || '/'"

PIT_ARCHIVE_LINKS = "SELECT " + ", ".join(
    f"{PIT_ARCHIVE_LINK} AS archive_link" if c == "archive_link" else c for c in PIT_COLUMNS
) + " FROM duct_pits"


def _pit_zones(pits: str) -> str:
    locs = f"SELECT geom.x AS px, geom.y AS py FROM ({pits})"
    micro = zone_choice(locs, "micro_zones", "coverage_geom", ["micro_district", "district"])
    svc = zone_choice(locs, "service_zones", "geom_area", ["notes"], "z.geom_area IS NOT NULL")
    cols = []
    for c in PIT_COLUMNS:
        if c == "microdistrict":
            cols.append("CASE WHEN m.px IS NOT NULL THEN m.micro_district ELSE p.microdistrict END AS microdistrict")
        elif c == "district":
            cols.append("CASE WHEN m.px IS NOT NULL THEN m.district ELSE p.district END AS district")
        elif c == "pit_district":
            cols.append("CASE WHEN s.px IS NOT NULL THEN s.notes ELSE p.pit_district END AS pit_district")
        elif c == "archive_link":
            cols.append(f"'{DEFAULT_ARCHIVE_ROOT}{DEFAULT_CITY}/topology/pits/' || CAST(p.pit_id AS VARCHAR) || '/' AS archive_link")
        else:
            cols.append(f"p.{c}")
    return (f"SELECT {', '.join(cols)} FROM ({pits}) p "
            f"LEFT JOIN {micro} m ON p.geom.x = m.px AND p.geom.y = m.py "
            f"LEFT JOIN {svc} s ON p.geom.x = s.px AND p.geom.y = s.py")


PIT_ZONE_REFRESH = _pit_zones("SELECT * FROM duct_pits")

_TYPES = {"pit_id_1": "BIGINT", "pit_id_2": "BIGINT", "pit_1_geom": POINT_TYPE,
          "pit_2_geom": POINT_TYPE, "channel_geom": LINE_TYPE, "map_distance": "DOUBLE"}

DUCT_INSERT_MISSING_PAIRS = (
    "SELECT * FROM duct_channels UNION ALL " + projected(
        "SELECT * FROM duct_snapshot s WHERE NOT EXISTS (SELECT 1 FROM duct_channels c "
        "WHERE c.pit_id_1 = s.pit_id_1 AND c.pit_id_2 = s.pit_id_2)",
        DUCT_CHANNEL_COLUMNS, {"pit_id_1": "pit_id_1", "pit_id_2": "pit_id_2", "distance": "distance"},
        _TYPES))


def _end(n: int) -> dict[str, str]:
    return {f"pit_{n}": "pit_number", f"she_n_{n}": "pit_district",
            f"microdistrict_{n}": "microdistrict", f"pit_{n}_geom": "geom"}


def _attributes(channels: str) -> str:
    end1 = update_from(f"({channels})", DUCT_CHANNEL_COLUMNS, "duct_pits", ["pit_id_1"], ["pit_id"], _end(1))
    end2 = update_from(f"({end1})", DUCT_CHANNEL_COLUMNS, "duct_pits", ["pit_id_2"], ["pit_id"], _end(2))
    both = "pit_1_geom IS NOT NULL AND pit_2_geom IS NOT NULL"
    cols = [f"CASE WHEN {both} THEN {make_line('pit_1_geom', 'pit_2_geom')} ELSE channel_geom END AS channel_geom"
            if c == "channel_geom" else
            f"CASE WHEN {both} THEN {distance('pit_1_geom', 'pit_2_geom')} ELSE map_distance END AS map_distance"
            if c == "map_distance" else c for c in DUCT_CHANNEL_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM ({end2})"


def _backfill(channels: str) -> str:
    neither = "pit_1_geom IS NULL AND pit_2_geom IS NULL"
    first = "SELECT " + ", ".join(
        f"CASE WHEN {neither} THEN channel_geom[1] ELSE pit_1_geom END AS pit_1_geom" if c == "pit_1_geom" else
        f"CASE WHEN {neither} THEN channel_geom[len(channel_geom)] ELSE pit_2_geom END AS pit_2_geom"
        if c == "pit_2_geom" else c for c in DUCT_CHANNEL_COLUMNS) + f" FROM ({channels})"
    located = "(SELECT geom.x AS _x, geom.y AS _y, * FROM duct_pits WHERE geom IS NOT NULL)"
    out = first
    for n in (1, 2):
        keyed = f"(SELECT *, pit_{n}_geom.x AS _ex, pit_{n}_geom.y AS _ey FROM ({out}))"
        mapping = {f"pit_id_{n}": "pit_id", **_end(n)}
        out = update_from(keyed, DUCT_CHANNEL_COLUMNS, located, ["_ex", "_ey"], ["_x", "_y"],
                          mapping, where=f"t.pit_id_{n} IS NULL")
    return out


def _labels(channels: str) -> str:
    locs = (f"SELECT pit_1_geom.x AS px, pit_1_geom.y AS py FROM ({channels}) UNION ALL "
            f"SELECT pit_2_geom.x, pit_2_geom.y FROM ({channels})")
    zone = zone_choice(locs, "service_zones", "geom_area", ["coverage_zone"], "z.geom_area IS NOT NULL")
    cols = []
    for c in DUCT_CHANNEL_COLUMNS:
        if c in ("she_1", "she_2"):
            z = "z1" if c == "she_1" else "z2"
            cols.append(f"CASE WHEN {z}.px IS NOT NULL THEN '{LABEL}' || {z}.coverage_zone ELSE c.{c} END AS {c}")
        else:
            cols.append(f"c.{c}")
    return (f"SELECT {', '.join(cols)} FROM ({channels}) c "
            f"LEFT JOIN {zone} z1 ON c.pit_1_geom.x = z1.px AND c.pit_1_geom.y = z1.py "
            f"LEFT JOIN {zone} z2 ON c.pit_2_geom.x = z2.px AND c.pit_2_geom.y = z2.py")


SEGMENT_END_ATTRIBUTES = _attributes("SELECT * FROM duct_channels")
SEGMENT_END_BACKFILL = _backfill("SELECT * FROM duct_channels")
SEGMENT_END_ZONE_PREFIX = _labels("SELECT * FROM duct_channels")
DUCT_SEGMENT_REFRESH = _labels(_backfill(_attributes(DUCT_INSERT_MISSING_PAIRS)))

PIT_ADJACENCY_JSON = f"""
WITH ends AS (
  SELECT pit_id_1 AS node, TRUE AS outgoing, pit_id_2 AS other FROM duct_channels WHERE pit_id_1 IS NOT NULL
  UNION ALL
  SELECT pit_id_2, FALSE, pit_id_1 FROM duct_channels WHERE pit_id_2 IS NOT NULL),
lists AS (
  SELECT node,
    coalesce(list(other ORDER BY other NULLS FIRST) FILTER (WHERE outgoing), []) AS a,
    coalesce(list(other ORDER BY other NULLS FIRST) FILTER (WHERE NOT outgoing), []) AS b
  FROM ends GROUP BY node),
filled AS (
  SELECT node, CASE WHEN len(a) = 0 THEN [NULL]::BIGINT[] ELSE a END AS a,
               CASE WHEN len(b) = 0 THEN [NULL]::BIGINT[] ELSE b END AS b FROM lists),
sided AS (
  SELECT node, CASE WHEN len(a) = 1 AND a[1] IS NULL THEN b ELSE a END AS parents,
               CASE WHEN len(a) = 1 AND a[1] IS NULL THEN a ELSE b END AS children FROM filled)
SELECT p.pit_id, p.pit_number, p.pit_district, p.microdistrict, p.district, p.archive_link,
  CASE WHEN s.node IS NOT NULL THEN to_json(struct_pack(id := p.pit_id, archive_link := p.archive_link,
       parents := s.parents, children := s.children)) ELSE p.json_data END AS json_data,
  p.geom, s.parents, s.children
FROM duct_pits p LEFT JOIN sided s ON p.pit_id = s.node
"""

SQL = {
    "point_zone_matches": POINT_ZONE_MATCHES,
    "pit_zone_refresh": PIT_ZONE_REFRESH,
    "pit_archive_links": PIT_ARCHIVE_LINKS,
    "duct_insert_missing_pairs": DUCT_INSERT_MISSING_PAIRS,
    "segment_end_attributes": SEGMENT_END_ATTRIBUTES,
    "segment_end_backfill": SEGMENT_END_BACKFILL,
    "segment_end_zone_prefix": SEGMENT_END_ZONE_PREFIX,
    "duct_segment_refresh": DUCT_SEGMENT_REFRESH,
    "pit_adjacency_json": PIT_ADJACENCY_JSON,
}
