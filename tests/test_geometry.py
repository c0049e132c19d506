"""Point-in-polygon, buffer and distance expressions against a plain Python version."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from netcadastre.functions.geometry import contains, distance, near_any_edge, nth_vertex
from netcadastre.schemas import POINT, POLYGON
from pyspark.sql import types as T


def _on_segment(a, b, p):
    cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return cross == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) \
        and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _inside_ring(ring, p):
    """Winding number with exact fractions (independent of the job's formula)."""
    inside = False
    for a, b in zip(ring, ring[1:]):
        if (a[1] > p[1]) != (b[1] > p[1]):
            x = Fraction(a[0]) + Fraction(p[1] - a[1]) * Fraction(b[0] - a[0]) / Fraction(b[1] - a[1])
            if x > p[0]:
                inside = not inside
    return inside


def brute_contains(poly, p):
    if poly is None or p is None:
        return False
    for ring in poly:
        if any(_on_segment(a, b, p) for a, b in zip(ring, ring[1:])):
            return False
    return _inside_ring(poly[0], p) and not any(_inside_ring(h, p) for h in poly[1:])


SQUARE_WITH_HOLE = [[(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)],
                    [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]]
L_SHAPE_CW = [[(0, 0), (0, 8), (4, 8), (4, 4), (8, 4), (8, 0), (0, 0)]]


def _frame(spark, cases):
    schema = T.StructType([T.StructField("poly", POLYGON), T.StructField("p", POINT)])
    data = [([[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] if poly else None,
             {"x": float(p[0]), "y": float(p[1])} if p else None) for poly, p in cases]
    return spark.createDataFrame(data, schema)


def test_contains_edges_holes_and_nulls(spark):
    cases = [
        (SQUARE_WITH_HOLE, (1, 1)), (SQUARE_WITH_HOLE, (5, 5)), (SQUARE_WITH_HOLE, (0, 5)),
        (SQUARE_WITH_HOLE, (10, 10)), (SQUARE_WITH_HOLE, (4, 5)), (SQUARE_WITH_HOLE, (3, 5)),
        (SQUARE_WITH_HOLE, (11, 5)), (L_SHAPE_CW, (6, 6)), (L_SHAPE_CW, (2, 6)), (L_SHAPE_CW, (4, 6)),
        (None, (1, 1)), (SQUARE_WITH_HOLE, None),
    ]
    got = [r[0] for r in _frame(spark, cases).select(contains(F.col("poly"), F.col("p"))).collect()]
    assert got == [True, False, False, False, False, True, False, False, True, False, False, False]


def test_contains_matches_brute_force_on_random_grid_points(spark):
    rng = random.Random(7)
    polys = [SQUARE_WITH_HOLE, L_SHAPE_CW,
             [[(0, 0), (6, 2), (3, 9), (0, 0)]],
             [[(2, 0), (9, 3), (5, 5), (9, 9), (1, 7), (2, 0)]]]
    cases = [(rng.choice(polys), (rng.randint(-1, 11), rng.randint(-1, 11))) for _ in range(600)]
    got = [r[0] for r in _frame(spark, cases).select(contains(F.col("poly"), F.col("p"))).collect()]
    want = [brute_contains(poly, p) for poly, p in cases]
    assert got == want


def test_buffer_distance_and_vertices(spark):
    cases = [(SQUARE_WITH_HOLE, (11, 5)), (SQUARE_WITH_HOLE, (10.5, 5)), (SQUARE_WITH_HOLE, (-0.5, -0.5)),
             (SQUARE_WITH_HOLE, (5, 5))]
    df = _frame(spark, cases)
    near = [r[0] for r in df.select(near_any_edge(F.col("poly"), F.col("p"), 1.0)).collect()]
    # (5, 5) lies exactly 1 m from each hole edge, which is not nearer than 1 m
    assert near == [False, True, True, False]
    r = df.select(distance(F.col("p"), nth_vertex(F.col("poly"), 2)).alias("d"),
                  nth_vertex(F.col("poly"), 6).alias("v6")).first()
    assert abs(r["d"] - 26 ** 0.5) < 1e-12 and r["v6"] is None


def _segment_distance2(a, b, p):
    """Squared distance from p to segment a-b in exact fractions."""
    ax, ay, bx, by, px, py = (Fraction(v) for v in (*a, *b, *p))
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    t = Fraction(0) if length2 == 0 else min(Fraction(1), max(Fraction(0), ((px - ax) * dx + (py - ay) * dy) / length2))
    ex, ey = px - (ax + t * dx), py - (ay + t * dy)
    return ex * ex + ey * ey


def brute_near(poly, p, radius):
    if poly is None or p is None:
        return False
    return any(_segment_distance2(a, b, p) < Fraction(radius) ** 2
               for ring in poly for a, b in zip(ring, ring[1:]))


def test_near_matches_exact_distance_on_random_points(spark):
    rng = random.Random(11)
    polys = [SQUARE_WITH_HOLE, L_SHAPE_CW,
             [[(0, 0), (6, 2), (3, 9), (0, 0)]],
             # repeated vertices make zero-length edges
             [[(2, 0), (2, 0), (9, 3), (5, 5), (5, 5), (2, 0)]],
             # a ring of one vertex and a ring of two
             [[(3, 3)]], [[(1, 1), (7, 4)]]]
    cases = [(rng.choice(polys), (rng.randint(-2, 12) / 2, rng.randint(-2, 12) / 2)) for _ in range(800)]
    df = _frame(spark, cases)
    for radius in (1.0, 1.5):
        got = [r[0] for r in df.select(near_any_edge(F.col("poly"), F.col("p"), radius)).collect()]
        want = [brute_near(poly, p, radius) for poly, p in cases]
        assert got == want
