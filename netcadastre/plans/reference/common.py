"""SQL building blocks shared by the reference statements."""

from __future__ import annotations


def order_by(columns: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in columns)


def first_per_key(table: str, keys: list[str], order: list[str], where: str = "TRUE") -> str:
    """Rows of ``table`` with non-null keys, one per key: the smallest by ``order``."""
    non_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"{', '.join(keys)} ORDER BY {order_by(order)}) AS _rn FROM {table} "
            f"WHERE {non_null} AND ({where})) WHERE _rn = 1)")


def update_from(target: str, target_columns: list[str], source: str, target_keys: list[str],
                source_keys: list[str], mapping: dict[str, str], where: str | None = None) -> str:
    """``UPDATE target SET mapping FROM source WHERE keys equal [AND where]`` as a SELECT.

    ``mapping`` maps target columns to source column names or expressions
    over the source columns; the source row used is the smallest by the
    mapped values in mapping order.
    """
    picked = ", ".join(f"({expr}) AS _v_{name}" for name, expr in mapping.items())
    src_keys = ", ".join(f"{k} AS _k{i}" for i, k in enumerate(source_keys))
    inner = f"(SELECT {src_keys}, {picked} FROM {source})"
    lookup = first_per_key(inner, [f"_k{i}" for i in range(len(source_keys))],
                           [f"_v_{n}" for n in mapping])
    cond = " AND ".join(f"t.{t} = s._k{i}" for i, t in enumerate(target_keys))
    hit = "s._k0 IS NOT NULL" + (f" AND coalesce(({where}), FALSE)" if where else "")
    cols = []
    for c in target_columns:
        if c in mapping:
            cols.append(f"CASE WHEN {hit} THEN s._v_{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"t.{c}")
    return f"SELECT {', '.join(cols)} FROM {target} t LEFT JOIN {lookup} s ON {cond}"


def new_key_rows(source: str, source_key: str, target: str, target_key: str) -> str:
    """Source rows whose key is not among the target's non-null keys (null key: only if none)."""
    return (f"SELECT * FROM {source} WHERE ({source_key} IS NOT NULL AND {source_key} NOT IN "
            f"(SELECT {target_key} FROM {target} WHERE {target_key} IS NOT NULL)) OR "
            f"({source_key} IS NULL AND NOT EXISTS (SELECT 1 FROM {target} WHERE "
            f"{target_key} IS NOT NULL))")


def kept_by_key(target: str, target_key: str, source: str, source_key: str) -> str:
    """Target rows whose key is among the source's non-null keys (null key: only if any)."""
    return (f"SELECT * FROM {target} WHERE {target_key} IN (SELECT {source_key} FROM {source} "
            f"WHERE {source_key} IS NOT NULL) OR ({target_key} IS NULL AND EXISTS "
            f"(SELECT 1 FROM {source} WHERE {source_key} IS NOT NULL))")


def projected(source: str, target_columns: list[str], mapping: dict[str, str],
              types: dict[str, str]) -> str:
    cols = [f"{mapping[c]} AS {c}" if c in mapping else f"CAST(NULL AS {types.get(c, 'VARCHAR')}) AS {c}"
            for c in target_columns]
    return f"SELECT {', '.join(cols)} FROM ({source})"


POINT_TYPE = "STRUCT(x DOUBLE, y DOUBLE)"
LINE_TYPE = "STRUCT(x DOUBLE, y DOUBLE)[]"


# ------------------------------------------------------------------ geometry
def _cross(a: str, b: str, p: str) -> str:
    return f"(({b}.x - {a}.x) * ({p}.y - {a}.y) - ({b}.y - {a}.y) * ({p}.x - {a}.x))"


def on_ring_edge(r: str, p: str) -> str:
    a, b = f"{r}[i]", f"{r}[i + 1]"
    return (f"coalesce(list_bool_or(list_transform(range(1, len({r})), lambda i: "
            f"{_cross(a, b, p)} = 0 AND {p}.x BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) "
            f"AND {p}.y BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))), FALSE)")


def odd_crossings(r: str, p: str) -> str:
    a, b = f"{r}[i]", f"{r}[i + 1]"
    return (f"(len(list_filter(range(1, len({r})), lambda i: (({a}.y > {p}.y) <> ({b}.y > {p}.y)) "
            f"AND (({_cross(a, b, p)} > 0) = ({b}.y > {a}.y)))) % 2 = 1)")


def contains(poly: str, p: str) -> str:
    """Strictly inside the exterior ring, outside every hole, on no ring edge."""
    return (f"coalesce({poly} IS NOT NULL AND {p} IS NOT NULL AND len({poly}) > 0 "
            f"AND {odd_crossings(f'{poly}[1]', p)} "
            f"AND NOT coalesce(list_bool_or(list_transform({poly}, lambda rr: {on_ring_edge('rr', p)})), FALSE) "
            f"AND NOT coalesce(list_bool_or(list_transform({poly}[2:], lambda hh: {odd_crossings('hh', p)})), FALSE), FALSE)")


def near_any_edge(poly: str, p: str, radius: float) -> str:
    """Some ring edge lies nearer than ``radius``: squared segment distance by
    cases (before a, beyond b, in between as cross^2 < r^2 * |b-a|^2)."""
    a, b = "rr[i]", "rr[i + 1]"
    dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
    ax, ay = f"({p}.x - {a}.x)", f"({p}.y - {a}.y)"
    bx, by = f"({p}.x - {b}.x)", f"({p}.y - {b}.y)"
    along = f"({ax} * {dx} + {ay} * {dy})"
    l2 = f"({dx} * {dx} + {dy} * {dy})"
    cross = f"({dx} * {ay} - {dy} * {ax})"
    r2 = radius * radius
    near = (f"(CASE WHEN {along} <= 0 THEN {ax} * {ax} + {ay} * {ay} < {r2} "
            f"WHEN {along} >= {l2} THEN {bx} * {bx} + {by} * {by} < {r2} "
            f"ELSE {cross} * {cross} < {r2} * {l2} END)")
    return (f"coalesce(list_bool_or(list_transform({poly}, lambda rr: coalesce(list_bool_or("
            f"list_transform(range(1, len(rr)), lambda i: {near})), FALSE))), FALSE)")


def distance(p: str, q: str) -> str:
    return f"sqrt(({p}.x - {q}.x) * ({p}.x - {q}.x) + ({p}.y - {q}.y) * ({p}.y - {q}.y))"


def make_line(p: str, q: str) -> str:
    return f"CASE WHEN {p} IS NOT NULL AND {q} IS NOT NULL THEN [{p}, {q}] END"


def zone_choice(points_sql: str, zones: str, geom: str, values: list[str], where: str = "TRUE") -> str:
    """(px, py, values...) of the smallest zone row containing each distinct location."""
    vals = ", ".join(f"z.{v} AS {v}" for v in values)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT l.px, l.py, {vals}, row_number() OVER "
            f"(PARTITION BY l.px, l.py ORDER BY {order_by(['z.' + v for v in values])}) AS _rn "
            f"FROM (SELECT DISTINCT px, py FROM ({points_sql}) WHERE px IS NOT NULL AND py IS NOT NULL) l "
            f"JOIN {zones} z ON z.{geom} IS NOT NULL AND ({where}) AND "
            f"{contains('z.' + geom, 'struct_pack(x := l.px, y := l.py)')}"
            f") WHERE _rn = 1)")
