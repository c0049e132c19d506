"""A Merkle tree over the rows of a table, with a proof for every row.

Leaves are appended in order.  Every open subtree keeps the partial witnesses of
its leaves; whenever a sibling is completed, the witnesses on both sides are
extended by the other side's root.  Appends are aligned: leaves are dealt into
blocks of 2^10 by their position, each block is one task's stream of appends,
and the roots of the blocks are appended in the same way one round later.

Each group of rows has a tree of its own, and the roots of the groups, in the
order of their names, are the leaves of the last tree.  A node is the SHA-256
digest of its children's digests, written as hex text one after another; the
last node of a level may have one child only.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcadastre.session import staged

#: A block has two to this power leaves.
BLOCK_LEVELS = 10
#: What a witness step begins with: where the sibling stands.  A node without sibling has an empty step.
LEFT, RIGHT = "<", ">"


def joined_digest(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class WitnessedAppends:
    """Takes digests one by one and keeps the witness of each; open subtrees shrink in height from left to right."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, str, list[list[str]]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self.open.append((0, digest, self.witnesses[-1:]))
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._complete()

    def _complete(self) -> None:
        """The last subtree is the sibling that the one before it was waiting for."""
        (level, left, before), (_, right, after) = self.open[-2:]
        for witness in before:
            witness.append(RIGHT + right)
        for witness in after:
            witness.append(LEFT + left)
        self.open[-2:] = [(level + 1, joined_digest(left, right), before + after)]

    def close(self, least_level: int = 0) -> str:
        """The root once nothing follows; a block among others reaches ``least_level`` in any case."""
        while len(self.open) > 1 or self.open[0][0] < least_level:
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._complete()
                continue
            level, root, leaves = self.open[-1]
            for witness in leaves:
                witness.append("")
            self.open[-1] = (level + 1, joined_digest(root), leaves)
        return self.open[0][1]


def _appended(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, position, nodes, digest, ...) with the witness of each within its block, and the block's root."""
    def append_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        appends = WitnessedAppends()
        for digest in block.column("digest").to_pylist():
            appends.append(digest)
        root = appends.close(levels if block.column("nodes")[0].as_py() > 1 << levels else 0)
        return (block.append_column("steps", pa.array(appends.witnesses, pa.list_(pa.string())))
                .append_column("block_root", pa.array([root] * block.num_rows)))

    nodes = nodes.withColumn("block", F.floor(F.col("position") / (1 << levels)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return staged(nodes.groupBy("tree", "block").applyInArrow(append_block, f"{schema}, steps array<string>, block_root string"),
                  "witnesses")


def _in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``position`` in their tree, from 0, and the number of ``nodes`` it has.

    Rows are sorted over all partitions by tree and order, equal ones in any
    order, so a tree with most of the rows is spread like the others.
    """
    spread = F.monotonically_increasing_id().alias("_spread")
    by = ["tree", *order, "_spread"]
    ranged = leaves.select("*", spread).repartitionByRange(*by).sortWithinPartitions(*by).drop("_spread")
    ranged = staged(ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "leaves-in-order")
    parts = ranged.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_count"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_count").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_count").over(whole).alias("nodes"))
    return ranged.join(parts, ["tree", "_part"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def _trees(leaves: DataFrame, order: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with all their ``steps`` up to the root of their tree, and the roots (tree, root)."""
    rounds = [_appended(_in_order(leaves, order), levels)]
    while not rounds[-1].where(F.col("nodes") > 1 << levels).isEmpty():
        blocks = rounds[-1].where(F.col("position") % (1 << levels) == 0)
        rounds.append(_appended(blocks.select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("nodes") / (1 << levels)).alias("nodes"),
            F.col("block_root").alias("digest")), levels))
    roots = rounds[-1].where("position = 0").select("tree", F.col("block_root").alias("root"))

    def with_steps_above(upper: DataFrame, lower: DataFrame) -> DataFrame:
        above = upper.select("tree", F.col("position").alias("block"), F.col("steps").alias("_above"))
        return lower.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "_above")).drop("_above")

    return reduce(with_steps_above, reversed(rounds)).drop("position", "nodes", "block", "block_root"), roots


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over values as text: each ``-`` if null, else its length in bytes, a colon and the value."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
                             for c in columns]), 256)


def with_witnesses(leaves: DataFrame, group: str, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with the roots above them and their witnesses.

    ``leaves`` has the digest of each row in ``digest``.  Rows with the same
    ``group`` form a tree in the order of the columns ``order`` (nulls first,
    equal rows in any order); null is a group of its own and comes first.  Added
    are ``subroot`` (of the group's tree), ``root`` and ``steps``, the siblings
    on the way to the root.  The names tree, nodes, position and block are used
    inside and must be free.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows, subroots = _trees(leaves.withColumn("tree", tree), order, block_levels)
    tops, root = _trees(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"], block_levels)
    tops = tops.join(root, "tree").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("_above"))
    return rows.join(tops, "tree").withColumn("steps", F.concat("steps", "_above")).drop("tree", "_above")


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its witness."""
    def up(current: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(sibling, current)).otherwise(F.concat(current, sibling)), 256)

    return F.aggregate(steps, digest, up)


def siblings_digest(steps: Column) -> Column:
    """SHA-256 over all siblings of a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.substring(step, 2, 64)), ""), 256)
