"""Exact deduplication of texts by merging runs of digests in a tree.

Texts are equal when they are identical after deleting white space.  Every
document is read once and reduced to its digest.  Each input partition forms a
run with one entry per distinct text; in every round the runs of ``fan_in``
neighbouring partitions are merged into one, keeping the best row and the
number of copies of each text, until a single run (spread over the cluster by
digest) is left.  A text that fills a third of the collection therefore never
meets in one task: a merge sees at most one entry per run and text.

The best row is held in a struct, which Spark aggregates by sorting, so a round
is a merge of runs sorted by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.rows import ROW, numbered_rows, of_document, without_rows
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAN_IN = 4


def without_white_space(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.coalesce(text, F.lit(""))


def digests(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its digest, the order in which equal texts are preferred, its run."""
    kept = without_white_space(docs[text_col])
    return docs.select(
        docs[id_col].alias("doc_id"),
        F.unhex(F.sha2(kept, 256)).alias("digest"),
        F.octet_length(kept).alias("octets"),
        F.struct((-F.coalesce(F.length(docs[text_col]), F.lit(0))).alias("shortness"),
                 docs[id_col].isNull().alias("unnamed"),
                 docs[id_col].alias("doc_id"),
                 F.monotonically_increasing_id().alias("row")).alias("best"),
        F.spark_partition_id().alias("run"))


def merge_runs(runs: DataFrame, run_count: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge the runs of all partitions: the best row and the number of copies of every text.

    Entries meet only when both the digest and the length of the text agree.
    """
    merged = runs.select("digest", "octets", "best", "run", F.lit(1).cast("long").alias("copies"))
    while True:
        run_count = -(-run_count // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in))
                  .groupBy("digest", "octets", "run")
                  .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
        if run_count <= 1:
            return merged.drop("run")


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Which of several equal texts stays, for every document.

    Returns doc_id, keep_id (the row that stays), group_size, kept and
    text_sha256 (of the text without white space).  The longest original text
    stays, then the smallest id (null ids last), then the first row, so of
    fully repeated rows exactly one is kept.  Null and blank texts form one
    group.  An empty table gives an empty result.
    """
    marks = staged(digests(docs, text_col, id_col), "text-digests")
    last_run = marks.agg(F.max("run")).first()[0]
    groups = staged(merge_runs(marks, (last_run or 0) + 1).where("copies > 1")
                    .select("digest", "octets", F.col("best").alias("stays"), "copies"), "text-copies")
    alone = F.col("copies").isNull()
    return marks.join(groups, ["digest", "octets"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("stays.row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged.

    The longest text of a group stays, of equally long ones the first row.
    """
    numbered = numbered_rows(docs)
    marks = mark_copies(numbered.select(ROW, of_document(text_col).alias("text")), "text", ROW)
    return without_rows(numbered, marks.where(~F.col("kept")).select(F.col("doc_id").alias(ROW)))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Mark exact copies among the documents under ``base``."""
    return mark_copies(read_table(spark, base, "documents"))
