"""Mixing sources to target weights with a limit on repetition.

Sources share a word budget by weight.  A source whose share would repeat its
texts more than ``max_epochs`` times is clamped there and its excess is shared
among the others by weight, until no source is above its limit.  Each source
then takes whole repetitions of all its documents and, for the rest of its
target, one more repetition of documents in a seeded order until the words are
spent.

The seeded order is found in two steps: word sums of ``DRAW_BUCKETS`` ranges of
the draw show in which range a source's words run out, and only the documents
of that range are put in order.  A source holding a third of all documents is
thereby never sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcadastre.llm.rows import free_name
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BUCKETS = 1024
DRAWS = 1 << 62


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(id_col: Column, seed: int) -> Column:
    """A number below DRAWS that depends on the seed and the id alone."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(DRAWS))


def _bucket(drawn: Column) -> Column:
    return F.shiftright(drawn, 52)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (with weight and source_size) and the ``target`` words of each.

    Every round clamps the sources whose share by weight exceeds
    ``max_epochs`` times their size and raises the level of the others; only
    sums over the sources reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped_before = 0.0, -1
    while True:
        clamped = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(F.coalesce(F.sum(F.when(clamped, limit)), F.lit(0.0)).alias("fixed"),
                          F.coalesce(F.sum(F.when(~clamped, F.col("weight").cast("double"))), F.lit(0.0))
                          .alias("weights"),
                          F.count(F.when(clamped, 1)).alias("clamped")).first()
        if row["clamped"] == clamped_before or row["weights"] <= 0:
            break
        clamped_before = row["clamped"]
        level = max(0.0, budget - row["fixed"]) / row["weights"]
    share = F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.when(F.lit(row["weights"] <= 0), limit)
                              .otherwise(F.least(limit, share)))


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """What to take of every source.

    ``sizes`` has source, size and drawn per document, ``weights`` source and
    weight.  Returns source, source_size, target, repeats (whole repetitions)
    and last_draw (documents drawn up to it are taken once more, -1: none).
    """
    totals = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                    .withColumnRenamed("source", "of_source"), "source-sizes")
    sources = staged(totals.join(weights, F.col("of_source").eqNullSafe(F.col("source")), "left")
                     .select(F.col("of_source").alias("source"), "source_size",
                             F.coalesce("weight", F.lit(0)).alias("weight")), "source-weights")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (water_fill(sources, share * words, max_epochs)
            .withColumn("repeats", repeats.cast("long"))
            .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
            .withColumnRenamed("source", "of_source"))
    same_source = F.col("of_source").eqNullSafe(F.col("source"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    buckets = (sizes.groupBy("source", _bucket(F.col("drawn")).alias("bucket"))
               .agg(F.sum("size").alias("words")).withColumn("before", before))
    last_buckets = staged(buckets.join(plan, same_source)
                          .where((F.col("before") <= F.col("rest"))
                                 & (F.col("rest") < F.col("before") + F.col("words")))
                          .select("of_source", F.col("bucket").alias("last_bucket"),
                                  (F.col("rest") - F.col("before")).alias("left")), "last-draw-ranges")
    taken_before = (F.sum("size").over(Window.partitionBy("source").orderBy("drawn")
                                       .rowsBetween(Window.unboundedPreceding, -1)))
    last_draws = (sizes.join(last_buckets, same_source & (_bucket(F.col("drawn")) == F.col("last_bucket")))
                  .withColumn("taken_before", F.coalesce(taken_before, F.lit(0)))
                  .where(F.col("taken_before") + F.col("size") / 2 <= F.col("left"))
                  .groupBy("source").agg(F.max("drawn").alias("drawn_last")))
    range_start = F.shiftleft(F.col("last_bucket"), 52) - 1
    return staged(plan.join(last_buckets.withColumnRenamed("of_source", "ends_source"),
                            F.col("of_source").eqNullSafe(F.col("ends_source")), "left")
                  .join(last_draws, same_source, "left")
                  .select(F.col("of_source"), "source_size", "target", "repeats",
                          F.when(F.col("rest") <= 0, -1)
                          .when(F.col("last_bucket").isNull(), DRAWS)
                          .otherwise(F.coalesce("drawn_last", range_start)).alias("last_draw")), "mix-plan")


def repeating_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights that repeat over the distinct sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in cycle])
    return sources.select("source").distinct().select(
        "source", F.get(weights, F.pmod(place, F.lit(len(cycle)))).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, size (words of the text; null: 0), source_size, target
    (of the document's source), copies and taken (size times copies).  Sources
    missing from ``weights`` get nothing; without ``weights`` they weigh 5, 2,
    1, repeating.  Null is a source of its own.  Rows that share an id are drawn
    together.  Each source's taken words differ from its target by at most half
    of one document.
    """
    sizes = staged(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                               draw(docs["doc_id"], seed).alias("drawn")), "document-sizes")
    weights = repeating_weights(sizes) if weights is None else weights
    plan = plan_mix(sizes, weights, share, max_epochs)
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.col("repeats") + (F.col("drawn") <= F.col("last_draw")).cast("long"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged."""
    sizes = staged(docs.select("source", word_count(docs["text"]).alias("size"),
                               draw(docs["doc_id"], seed).alias("drawn")), "document-sizes")
    weights = repeating_weights(sizes) if weights is None else weights
    plan = plan_mix(sizes, weights, share, max_epochs).select("of_source", "repeats", "last_draw")
    copies = plan["repeats"] + (draw(docs["doc_id"], seed) <= plan["last_draw"]).cast("long")
    copy = free_name(docs, "copy")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["of_source"]))
            .select(*[docs[c] for c in docs.columns],
                    F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias(copy))
            .drop(copy))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mix the documents under ``base``: 150 % of all words, sources weighing 5, 2, 1."""
    return mix_sources(read_table(spark, base, "documents"))
