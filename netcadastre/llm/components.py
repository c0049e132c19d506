"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcadastre.session import staged


def _tidy(links: DataFrame) -> DataFrame:
    """Every link once, smaller end first, without loops."""
    return (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    In every round each node joins its smallest neighbour, and the neighbour's
    own smallest neighbour where it has one; the links are then redrawn between
    what is left, so they and the number of separate parts shrink quickly.
    Rounds are written to the shared checkpoint folder and read back; the
    driver sees only whether links are left.  Null ends and loops are ignored.
    """
    links = staged(_tidy(links.where("a is not null and b is not null")), "graph-links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        joined = links.groupBy(F.col("b").alias("label")).agg(F.min("a").alias("up"))
        above = joined.select(F.col("label").alias("up"), F.col("up").alias("top"))
        joined = staged(joined.join(above, "up", "left").select("label", F.coalesce("top", "up").alias("up")),
                        "graph-joined")
        labels = staged(labels.join(joined, "label", "left").select("node", F.coalesce("up", "label").alias("label")),
                        "graph-labels")
        for end in ("a", "b"):
            links = (links.join(joined.select(F.col("label").alias(end), "up"), end, "left")
                     .withColumn(end, F.coalesce("up", end)).drop("up"))
        links = staged(_tidy(links), "graph-links")
    return labels.select("node", F.col("label").alias("component"))
