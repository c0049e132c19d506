"""Exact search for the vectors with the highest inner products.

Vectors are kept in trees of pages.  A page knows a pivot, the radius that
covers all vectors below it and the distance to its parent's pivot.  A search
opens the most promising page first; distances already known and the triangle
inequality rule out pages and single vectors without computing their distance.
Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, a lower bound of a distance gives an
upper bound of an inner product.
"""

from __future__ import annotations

import heapq
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcadastre.session import staged
from netcadastre.sources.tables import read_table

SCALE = 1024
TREE_ROWS = 8192
QUERY_ROWS = 4096
PAGE_ROWS = 512
FAN_OUT = 16


def build_tree(rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Pages over the vectors, top page first; a page's vectors or sub-pages lie side by side."""
    rng = np.random.default_rng(0)
    order = np.arange(len(ids))
    norms = np.einsum("nd,nd->n", vectors, vectors)
    pivots, radius, norm, to_parent, first, last, leaf = [], [], [], [], [], [], []
    to_pivot = np.zeros(len(ids))

    def add(low: int, high: int, pivot: np.ndarray, parent: np.ndarray) -> int:
        members = order[low:high]
        away = np.sqrt(((vectors[members] - pivot) ** 2).sum(axis=1))
        to_pivot[low:high] = away
        pivots.append(pivot)
        radius.append(away.max())
        norm.append(norms[members].max())
        to_parent.append(np.sqrt(((pivot - parent) ** 2).sum()))
        first.append(low)
        last.append(high)
        leaf.append(True)
        return len(pivots) - 1

    start = vectors.mean(axis=0)
    waiting = [add(0, len(ids), start, start)]
    while waiting:
        page = waiting.pop(0)
        low, high = first[page], last[page]
        if high - low <= PAGE_ROWS:
            continue
        members = order[low:high]
        seeds = vectors[rng.choice(members, min(FAN_OUT, len(members)), replace=False)]
        apart = (seeds ** 2).sum(axis=1) - 2 * vectors[members] @ seeds.T
        nearest = apart.argmin(axis=1)
        if (nearest == nearest[0]).all():  # equal vectors: any split is as good
            nearest = np.arange(len(members)) * FAN_OUT // len(members)
        by_seed = np.argsort(nearest, kind="stable")
        order[low:high] = members[by_seed]
        edges = np.searchsorted(nearest[by_seed], np.arange(len(seeds) + 1)) + low
        leaf[page], first[page] = False, len(pivots)
        for seed, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
            if b > a:
                waiting.append(add(a, b, seeds[seed], pivots[page]))
        last[page] = len(pivots)
    return {"rows": rows[order], "ids": ids[order], "vectors": vectors[order], "norms": norms[order],
            "to_pivot": to_pivot, "pivots": np.array(pivots), "radius": np.array(radius), "norm": np.array(norm),
            "to_parent": np.array(to_parent), "first": np.array(first), "last": np.array(last), "leaf": np.array(leaf)}


def search_tree(tree: dict[str, np.ndarray], query_row: int, query: np.ndarray,
                count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``count`` best vectors other than the query's own row."""
    own = float(query @ query)

    def ceiling(norm: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return (own + norm - np.maximum(distance, 0) ** 2) / 2 + 0.5  # half a unit covers rounding

    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    away = float(np.sqrt(((query - tree["pivots"][0]) ** 2).sum()))
    pages = [(-np.inf, 0, away)]
    while pages:
        bound, page, away = heapq.heappop(pages)
        least = best[-1] if len(best) == count else -np.inf
        if -bound < least:
            break
        low, high = tree["first"][page], tree["last"][page]
        if tree["leaf"][page]:
            hopeful = ceiling(tree["norms"][low:high], np.abs(away - tree["to_pivot"][low:high])) >= least
            rows = np.flatnonzero(hopeful & (tree["rows"][low:high] != query_row)) + low
            products = tree["vectors"][rows] @ query
            better = products >= least
            if not better.any():
                continue
            best_ids = np.concatenate([best_ids, tree["ids"][rows[better]]])
            best = np.concatenate([best, products[better]])
            top = np.lexsort((best_ids, -best))[:count]
            best_ids, best = best_ids[top], best[top]
        else:
            below = np.arange(low, high)
            known = np.abs(away - tree["to_parent"][below]) - tree["radius"][below]
            below = below[ceiling(tree["norm"][below], known) >= least]
            distance = np.sqrt(((tree["pivots"][below] - query) ** 2).sum(axis=1))
            bounds = ceiling(tree["norm"][below], distance - tree["radius"][below])
            for entry in zip((-bounds).tolist(), below.tolist(), distance.tolist(), strict=True):
                if -entry[0] >= least:
                    heapq.heappush(pages, entry)
    return best_ids, best


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _packed_blocks(rows: DataFrame, size: int, pack) -> DataFrame:
    """Rows (row, vec_id, whole) in blocks of at most ``size``, each packed into one binary value."""

    def run(batches):
        waiting: list[pa.RecordBatch] = []

        def packed():
            table = pa.Table.from_batches(waiting).combine_chunks()
            whole = table.column("whole").combine_chunks()
            vectors = whole.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
            value = pack(table.column("row").to_numpy(), table.column("vec_id").to_numpy(), vectors)
            return pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["block"])

        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room) if batch.num_rows > room else batch.slice(0, 0)
                if sum(b.num_rows for b in waiting) == size:
                    yield packed()
                    waiting.clear()
        if waiting:
            yield packed()

    return rows.select("row", "vec_id", "whole").mapInArrow(run, "block binary")


def whole_vectors(embeddings: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """row, vec_id and ``whole``, the components as floor(1024 x); vectors with unusable components are left out.

    ``row`` is a number that tells rows apart also where a vec_id is repeated.
    The table is written once, so that selections from it keep the numbers.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col(vector_col).isNotNull()
                              & (F.size(vector_col) > 0) & finite)
    return staged(usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("whole")), "whole-vectors")


def top_matches(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the highest inner products for every query, other than its own row.

    Both tables have row (a query has the number of its own row among the
    vectors), vec_id and whole (whole numbers as doubles, all of one length;
    products are exact up to 2**53).  Ties go to the smaller vec_id.  Rows with
    the same vec_id are queries and candidates of their own.
    Queries and vectors meet in blocks: every block of queries is searched for
    in every tree.  Returns query_id, rank (from 1), vec_id and score.
    """
    trees = staged(_packed_blocks(vectors, TREE_ROWS, lambda rows, ids, v: _pack(**build_tree(rows, ids, v)))
                   .select(F.col("block").alias("tree"), F.monotonically_increasing_id().alias("tree_no")),
                   "vector-trees")
    blocks = staged(_packed_blocks(queries.repartition(1 + queries.count() // QUERY_ROWS), QUERY_ROWS,
                                   lambda rows, ids, v: _pack(rows=rows, ids=ids, vectors=v))
                    .select("block", F.monotonically_increasing_id().alias("block_no")), "query-blocks")
    numbers = blocks.agg(F.collect_list("block_no")).first()[0]
    searches = max(1, trees.count() * len(numbers))

    def search(batches):
        for batch in batches:
            for packed_tree, packed_block in zip(batch.column("tree"), batch.column("block"), strict=True):
                tree = dict(np.load(io.BytesIO(packed_tree.as_py())))
                block = np.load(io.BytesIO(packed_block.as_py()))
                found = [search_tree(tree, r, q, count) for r, q in zip(block["rows"], block["vectors"], strict=True)]
                matches = [len(ids) for ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(block["rows"], matches).astype(np.int64)),
                     pa.array(np.repeat(block["ids"], matches).astype(np.int64)),
                     pa.array(np.concatenate([ids for ids, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([products for _, products in found]).astype(np.int64))],
                    ["query_row", "query_id", "vec_id", "score"])

    found = (trees.withColumn("block_no", F.explode(F.array(*[F.lit(n) for n in numbers]).cast("array<long>")))
             .join(blocks, "block_no").repartition(searches, "tree_no", "block_no").select("tree", "block")
             .mapInArrow(search, "query_row long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding under ``base`` among all others."""
    vectors = whole_vectors(read_table(spark, base, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))
