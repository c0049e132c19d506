"""Turning raw documents into packed training sequences.

Toxic documents are rejected, exact and near copies reduced to one document,
sources mixed to their target weights, and the mix packed into sequences of
tokens.  Every stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from netcadastre.llm.exact_dedup import drop_copies
from netcadastre.llm.near_dedup import drop_near_duplicates
from netcadastre.llm.packing import pack_documents
from netcadastre.llm.source_mix import mixed_documents
from netcadastre.llm.toxicity import drop_toxic
from netcadastre.session import dropping_intermediates, scratch_path
from netcadastre.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", with_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``.

    Returns every piece with its token ids and its place in the sequences.
    What a stage wrote for its own use is removed once its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = scratch_path(spark, name.replace(" ", "-"))
        with dropping_intermediates():
            stage(spark, docs, sf_dir).write.parquet(result)
        docs = spark.read.parquet(result)
    return docs
