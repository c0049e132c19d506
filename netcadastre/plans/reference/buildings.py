"""Reference SQL of the building jobs."""

from __future__ import annotations

from netcadastre.plans.reference.common import new_key_rows, update_from
from netcadastre.schemas import (
    ANCHOR_COLUMNS, COVERAGE_COUNT_COLUMNS, HOUSE_REGISTER_COLUMNS, HOUSE_SNAPSHOT_COLUMNS,
    HOUSE_SNAPSHOT_UNLIMITED, HOUSE_TEXT_COLUMNS, HOUSE_UPDATE_MAPPING, TEXT_LIMIT,
)

NODE = ["cubic_lname", "cubic_ladress"]
DEPARTMENT = ["cubic_subdep"]
USO = ["cubic_uso"]


def _members(group: list[str], extra: list[str]) -> str:
    """One row per house id (smallest by group, extra columns), rows of a known area."""
    cols = group + extra
    ranked = (f"SELECT cubic_house_id, {', '.join(cols)}, row_number() OVER (PARTITION BY "
              f"cubic_house_id ORDER BY {', '.join(c + ' NULLS FIRST' for c in cols)}) AS _rn "
              f"FROM house_register")
    cond = f"{group[0]} IS NOT NULL"
    if group == NODE:
        cond += " AND cubic_lname <> 'не опр'"
    return (f"SELECT *, dense_rank() OVER (ORDER BY {', '.join(g + ' NULLS FIRST' for g in group)}) AS gid "
            f"FROM ({ranked}) WHERE _rn = 1 AND {cond}")


def _num(v: str) -> str:
    return (f"(CASE WHEN {v} = round({v}) THEN CAST(CAST({v} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({v} AS VARCHAR) END)")


def _cross(a: str, b: str, p: str) -> str:
    return f"(({b}x - {a}x) * ({p}y - {a}y) - ({b}y - {a}y) * ({p}x - {a}x))"


# Monotone chain: pop while the last two stack points and the next point do not turn left.
_POP = ("(len(c.stack) >= 2 AND ((c.stack[-1].x - c.stack[-2].x) * (s.y - c.stack[-2].y) - "
        "(c.stack[-1].y - c.stack[-2].y) * (s.x - c.stack[-2].x)) <= 0)")

# Hull of every group of ``members`` (gid, building_geom): corners, WKT, area.
# Points strictly inside the quadrilateral of the four extreme points are
# dropped first; the rest go through a monotone chain kept as a list.
HULL_STEPS = f"""
verts AS (SELECT gid, unnest(flatten(building_geom)) AS v FROM members WHERE building_geom IS NOT NULL),
pts AS (SELECT DISTINCT gid, v.x AS x, v.y AS y FROM verts WHERE v IS NOT NULL),
ext AS (SELECT gid,
        first(x ORDER BY x, y) AS lx, first(y ORDER BY x, y) AS ly,
        first(x ORDER BY y, x DESC) AS dx, first(y ORDER BY y, x DESC) AS dy,
        first(x ORDER BY x DESC, y DESC) AS rx, first(y ORDER BY x DESC, y DESC) AS ry,
        first(x ORDER BY y DESC, x) AS tx, first(y ORDER BY y DESC, x) AS ty
        FROM pts GROUP BY gid),
cand AS (SELECT p.gid, p.x, p.y FROM pts p JOIN ext e USING (gid)
         WHERE NOT ({_cross('e.l', 'e.d', 'p.')} > 0 AND {_cross('e.d', 'e.r', 'p.')} > 0
                AND {_cross('e.r', 'e.t', 'p.')} > 0 AND {_cross('e.t', 'e.l', 'p.')} > 0)),
srt AS (SELECT gid, x, y, row_number() OVER (PARTITION BY gid ORDER BY x, y) AS i,
        count(*) OVER (PARTITION BY gid) AS n FROM cand),
chain(gid, dir, k, n, stack) AS (
  SELECT s.gid, d.dir, 1, s.n, [struct_pack(x := s.x, y := s.y)]
  FROM srt s, (VALUES (1), (-1)) d(dir)
  WHERE (d.dir = 1 AND s.i = 1) OR (d.dir = -1 AND s.i = s.n)
  UNION ALL
  SELECT c.gid, c.dir,
    CASE WHEN {_POP} THEN c.k ELSE c.k + 1 END, c.n,
    CASE WHEN {_POP} THEN c.stack[1:len(c.stack) - 1]
         ELSE list_append(c.stack, struct_pack(x := s.x, y := s.y)) END
  FROM chain c JOIN srt s ON s.gid = c.gid
   AND s.i = CASE WHEN c.dir = 1 THEN c.k + 1 ELSE c.n - c.k END
  WHERE c.k < c.n),
halves AS (SELECT gid, dir, stack FROM chain WHERE k = n),
hull_lists AS (SELECT l.gid, CASE WHEN len(l.stack) = 1 THEN l.stack
         ELSE l.stack[1:len(l.stack) - 1] || u.stack[1:len(u.stack) - 1] END AS h
         FROM halves l JOIN halves u ON l.gid = u.gid AND l.dir = 1 AND u.dir = -1),
hulls AS (SELECT gid, CAST(len(h) AS INTEGER) AS hull_vertices,
          CASE WHEN len(h) >= 3 THEN abs(list_sum(list_transform(range(1, len(h) + 1), lambda i:
               h[i].x * h[(i % len(h)) + 1].y - h[i].y * h[(i % len(h)) + 1].x))) / 2 ELSE 0.0 END AS hull_area,
          CASE WHEN len(h) = 1 THEN 'POINT(' || {_num('h[1].x')} || ' ' || {_num('h[1].y')} || ')'
               WHEN len(h) = 2 THEN 'LINESTRING(' || array_to_string(list_transform(h, lambda q:
                    {_num('q.x')} || ' ' || {_num('q.y')}), ',') || ')'
               ELSE 'POLYGON((' || array_to_string(list_transform(h, lambda q:
                    {_num('q.x')} || ' ' || {_num('q.y')}), ',') || ',' || {_num('h[1].x')} || ' '
                    || {_num('h[1].y')} || '))' END AS wkt
          FROM hull_lists)
"""


def coverage(group: list[str]) -> str:
    members = _members(group, COVERAGE_COUNT_COLUMNS + ["building_geom"])
    sums = ", ".join(f"CAST(sum(CAST(trim({c}) AS INTEGER)) AS BIGINT) AS {c}"
                     for c in COVERAGE_COUNT_COLUMNS)
    keys = ", ".join(f"any_value({g}) AS {g}" for g in group)
    return (f"WITH RECURSIVE members AS ({members}), {HULL_STEPS}, "
            f"counts AS (SELECT gid, {keys}, {sums} FROM members GROUP BY gid) "
            f"SELECT {', '.join('c.' + g for g in group)}, "
            f"{', '.join('c.' + c for c in COVERAGE_COUNT_COLUMNS)}, h.wkt AS beauty_geom "
            f"FROM counts c LEFT JOIN hulls h USING (gid)")


COVERAGE_HULL_METRICS = (
    f"WITH RECURSIVE members AS ({_members(NODE, ['building_geom'])}), {HULL_STEPS}, "
    f"groups AS (SELECT gid, any_value(cubic_lname) AS cubic_lname, any_value(cubic_ladress) AS cubic_ladress "
    f"FROM members GROUP BY gid) "
    f"SELECT g.cubic_lname, g.cubic_ladress, CAST(coalesce(h.hull_vertices, 0) AS INTEGER) AS hull_vertices, "
    f"CAST(coalesce(h.hull_area, 0.0) AS DOUBLE) AS hull_area FROM groups g LEFT JOIN hulls h USING (gid)")

HOUSE_IDS_BY_NODE = (
    f"SELECT cubic_lname, cubic_ladress, list(cubic_house_id ORDER BY cubic_house_id NULLS FIRST) AS house_ids, "
    f"count(*) AS house_count FROM ({_members(NODE, [])}) GROUP BY gid, cubic_lname, cubic_ladress")

DISTINCT_HOUSE_ROWS = (
    f"SELECT {', '.join(HOUSE_REGISTER_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY "
    f"cubic_house_id ORDER BY {', '.join(c + ' NULLS FIRST' for c in HOUSE_REGISTER_COLUMNS[1:])}) AS _rn "
    f"FROM house_register) WHERE _rn = 1")

_UPDATE_MAPPING = {t: s for t, s in HOUSE_UPDATE_MAPPING.items() if t != "cubic_house_id"}

BUILDING_UPDATE_FROM_SNAPSHOT = update_from(
    "house_register", HOUSE_REGISTER_COLUMNS, "house_snapshot", ["cubic_house_id"], ["house_id"],
    _UPDATE_MAPPING)


def _cleanup(source: str) -> str:
    cols = [c if c == "cubic_house_id" or c not in HOUSE_TEXT_COLUMNS
            else f"CASE WHEN cubic_house_id IS NULL THEN NULL ELSE {c} END AS {c}"
            for c in HOUSE_REGISTER_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM ({source})"


def _anchors(source: str) -> str:
    cols = [f"coalesce({c}, building_geom[1][{ANCHOR_COLUMNS.index(c) + 1}]) AS {c}"
            if c in ANCHOR_COLUMNS else c for c in HOUSE_REGISTER_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM ({source})"


BUILDING_NULL_ID_CLEANUP = _cleanup("SELECT * FROM house_register")
BUILDING_ANCHOR_POINTS = _anchors("SELECT * FROM house_register")
BUILDING_REFRESH = _anchors(_cleanup(BUILDING_UPDATE_FROM_SNAPSHOT))

NOT_CONNECTED = "('Off_net SMART HD', 'Не подключен', 'Off_net SMART HD, 0к, РБ')"
UNMATCHED_HOUSES = (
    f"SELECT city, street, house, house_id, cnt FROM ({new_key_rows('house_snapshot', 'house_id', 'house_register', 'cubic_house_id')}) "
    f"WHERE nettype IS NOT NULL AND nettype NOT IN {NOT_CONNECTED} ORDER BY cnt DESC NULLS FIRST")

SNAPSHOT_LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT house_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length FROM house_snapshot "
    f"WHERE length({c}) > {TEXT_LIMIT}"
    for c in HOUSE_SNAPSHOT_COLUMNS if c not in HOUSE_SNAPSHOT_UNLIMITED)

SQL = {
}
