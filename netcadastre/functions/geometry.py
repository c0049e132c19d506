"""Planar geometry on plain Spark columns.

Points are ``struct<x, y>``, lines ``array<point>``, polygons ``array<ring>``
(exterior ring first, then holes; rings closed).  Every function returns a
Column built from built-in expressions and higher-order functions, so the
work stays inside the JVM and is evaluated per row by the executors.

Predicates use exact arithmetic without division, which is exact for the
integer-valued metric coordinates of the inventory and robust otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def make_line(p: Column, q: Column) -> Column:
    """Two-point line from ``p`` to ``q``; null unless both points are present."""
    return F.when(p.isNotNull() & q.isNotNull(), F.array(p, q))


def start_point(line: Column) -> Column:
    return F.get(line, 0)


def end_point(line: Column) -> Column:
    return F.get(line, F.size(line) - 1)


def exterior_ring(polygon: Column) -> Column:
    return F.get(polygon, 0)


def nth_vertex(polygon: Column, n: int) -> Column:
    """Vertex ``n`` (1-based) of the exterior ring in stored order, or null."""
    return F.get(exterior_ring(polygon), n - 1)


def distance(p: Column, q: Column) -> Column:
    """Planar Euclidean distance."""
    dx = p["x"] - q["x"]
    dy = p["y"] - q["y"]
    return F.sqrt(dx * dx + dy * dy)


def same_point(p: Column, q: Column) -> Column:
    """Exact coordinate equality (null when either point is null)."""
    return (p["x"] == q["x"]) & (p["y"] == q["y"])


def ring_edges(ring: Column, fn) -> Column:
    """Array of ``fn(a, b)`` over the edges a->b (consecutive vertices) of ``ring``.

    The two vertices are bound as lambda variables of one ``zip_with`` over the
    ring and its copy shifted by one, so each edge reads its end points once
    instead of indexing the ring again in every sub-expression.  Higher-order
    functions are interpreted rather than compiled, so this keeps the per-edge
    work to the arithmetic itself.
    """
    edges = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, edges), F.slice(ring, 2, edges), fn)


def _edge_exists(ring: Column, predicate) -> Column:
    """True when ``predicate(a, b)`` holds for some edge a->b of ``ring``."""
    return F.coalesce(F.exists(ring_edges(ring, predicate), lambda hit: hit), F.lit(False))


def _cross(a: Column, b: Column, p: Column) -> Column:
    """z of (b - a) x (p - a): > 0 when p lies left of a->b."""
    return (b["x"] - a["x"]) * (p["y"] - a["y"]) - (b["y"] - a["y"]) * (p["x"] - a["x"])


def on_ring_edge(ring: Column, p: Column) -> Column:
    """True when ``p`` lies on some edge of ``ring`` (end points included)."""
    def on_edge(a, b):
        return (
            (_cross(a, b, p) == 0)
            & (p["x"] >= F.least(a["x"], b["x"])) & (p["x"] <= F.greatest(a["x"], b["x"]))
            & (p["y"] >= F.least(a["y"], b["y"])) & (p["y"] <= F.greatest(a["y"], b["y"]))
        )
    return _edge_exists(ring, on_edge)


def odd_crossings(ring: Column, p: Column) -> Column:
    """Even-odd rule: a ray from ``p`` towards +x crosses the ring an odd number of times.

    Decides inside/outside for points not on the ring itself.
    """
    def crosses(a, b):
        straddles = (a["y"] > p["y"]) != (b["y"] > p["y"])
        right_of_p = (_cross(a, b, p) > 0) == (b["y"] > a["y"])
        return straddles & right_of_p

    hits = F.filter(ring_edges(ring, crosses), lambda hit: hit)
    return F.coalesce((F.size(hits) % 2) == 1, F.lit(False))


def contains(polygon: Column, p: Column) -> Column:
    """Strict containment: inside the exterior ring, outside every hole, on no edge.

    Points on any ring edge are outside; a null point or polygon gives False.
    """
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    inside = (
        odd_crossings(exterior_ring(polygon), p)
        & ~F.exists(polygon, lambda ring: on_ring_edge(ring, p))
        & ~F.exists(holes, lambda ring: odd_crossings(ring, p))
    )
    return F.when(polygon.isNull() | p.isNull() | (F.size(polygon) == 0), F.lit(False)) \
        .otherwise(F.coalesce(inside, F.lit(False)))


def near_any_edge(polygon: Column, p: Column, radius: float) -> Column:
    """True when ``p`` is nearer than ``radius`` to an edge of any ring.

    The squared distance to segment a->b is |p-a|^2 before a, |p-b|^2 beyond b
    and cross^2 / |b-a|^2 in between; the last case is compared as
    cross^2 < r^2 |b-a|^2, so the test needs no division and is exact on
    integer coordinates.
    """
    r2 = F.lit(float(radius) * float(radius))

    def near(a, b):
        dx = b["x"] - a["x"]
        dy = b["y"] - a["y"]
        ax = p["x"] - a["x"]
        ay = p["y"] - a["y"]
        bx = p["x"] - b["x"]
        by = p["y"] - b["y"]
        along = ax * dx + ay * dy
        length2 = dx * dx + dy * dy
        cross = dx * ay - dy * ax
        return (F.when(along <= 0, ax * ax + ay * ay < r2)
                .when(along >= length2, bx * bx + by * by < r2)
                .otherwise(cross * cross < r2 * length2))

    return F.coalesce(F.exists(polygon, lambda ring: _edge_exists(ring, near)), F.lit(False))


def squared_distance(polygon: Column, p: Column) -> Column:
    """Squared distance from ``p`` to ``polygon``: 0 inside, else to the closest edge of any ring.

    A hole is outside.  Null for a polygon without edges.  Squares of distances
    between integer coordinates compare exactly, so ties stay ties.
    """
    def to_edge(a, b):
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        ax, ay = p["x"] - a["x"], p["y"] - a["y"]
        bx, by = p["x"] - b["x"], p["y"] - b["y"]
        along, length2, cross = ax * dx + ay * dy, dx * dx + dy * dy, dx * ay - dy * ax
        return (F.when(along <= 0, ax * ax + ay * ay)
                .when(along >= length2, bx * bx + by * by)
                .otherwise(cross * cross / length2))

    to_rings = F.array_min(F.transform(polygon, lambda ring: F.array_min(ring_edges(ring, to_edge))))
    return F.when(contains(polygon, p), F.lit(0.0)).otherwise(to_rings)


def within_buffer(polygon: Column, p: Column, radius: float) -> Column:
    """Inside the polygon or nearer than ``radius`` to its outline."""
    return contains(polygon, p) | near_any_edge(polygon, p, radius)


def bounding_box(polygon: Column) -> tuple[Column, Column, Column, Column]:
    """(min x, min y, max x, max y) of the exterior ring."""
    ring = exterior_ring(polygon)
    xs = F.transform(ring, lambda q: q["x"])
    ys = F.transform(ring, lambda q: q["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
