"""Labelled samples for training text classifiers on the driver, and scoring with them in tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcadastre.llm.words import text_blocks

#: Labelled texts that a classifier learns from at most, and the longest of them in bytes.
SAMPLE_ROWS = 6000
SAMPLE_TEXT_BYTES = 1 << 16
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging the model."""
    fold = F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))
    return fold == HELD_OUT_FOLD


def training_sample(docs: DataFrame, labels: DataFrame, label: str,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, lang, label) that are not held out.

    The sample is the same in every run: the smallest hashes of the ids.
    """
    chosen = (labels.where(~held_out(labels["doc_id"]) & labels[label].isNotNull())
              .select(labels["doc_id"].alias("_id"), labels[label].cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    # bounded by ``rows``, so the texts are not shuffled to find them
    return (docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_TEXT_BYTES)
            .select("doc_id", "text", "lang", "label"))


def passes(texts: int, least: int, steps: int, batch: int) -> int:
    """How often to go through a sample: ``least`` times, a small one until ``steps`` batches were seen."""
    return max(least, round(steps * batch / max(texts, 1)))


def score_texts(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], columns: list[str],
                text_col: str = "text", block_bytes: int = 1 << 20, score_col: str = "score") -> DataFrame:
    """``columns`` of ``docs`` and, as ``score_col``, the score of every whole text.

    A column of ``docs`` with that name gives way.
    """

    def run(batches):
        for block in text_blocks(batches, text_col, block_bytes):
            values = score(block.column(text_col)).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in columns), pa.array(values)], [*columns, score_col])

    columns = [c for c in columns if c != score_col]
    kept = docs.select(*dict.fromkeys([*columns, text_col]))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return kept.mapInArrow(run, f"{schema}, `{score_col}` double")


def text_score(text: Column, score: Callable[[pa.Array], np.ndarray], block_bytes: int = 1 << 20) -> Column:
    """The score of a whole text as a column; the row itself stays where it is."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(
            score(block.column("text")) for block in text_blocks([batch], "text", block_bytes))]))

    return scored(text)
