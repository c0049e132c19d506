"""Intermediate tables are removed with the block that wrote them, and only those."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from netcadastre.session import dropping_intermediates, staged


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_intermediates_go_with_their_block(spark):
    before = staged(spark.range(3), "kept")
    with dropping_intermediates():
        outer = _folder(staged(spark.range(3), "outer"))
        with dropping_intermediates():
            inner = _folder(staged(spark.range(3), "inner"))
        assert os.path.exists(outer) and not os.path.exists(inner)
        with ThreadPoolExecutor(1) as pool:
            elsewhere = pool.submit(staged, spark.range(3), "other-thread").result()
    assert not os.path.exists(outer)
    assert before.count() == elsewhere.count() == 3


def test_intermediate_texts_take_less_disk_than_in_a_plain_table(spark, tmp_path):
    texts = spark.range(20000).selectExpr("sha2(cast(id as string), 256) as text").coalesce(1)
    texts.write.parquet(f"{tmp_path}/plain")

    def size(folder: str) -> int:
        return sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.endswith(".parquet"))

    assert size(_folder(staged(texts, "texts"))) < 0.75 * size(f"{tmp_path}/plain")


def test_a_failed_job_leaves_no_intermediates(spark):
    with pytest.raises(ValueError), dropping_intermediates():
        folder = _folder(staged(spark.range(3), "failed"))
        raise ValueError
    assert not os.path.exists(folder)
