"""Classifiers, URL rules and mixing on rows that the tests make up."""

import numpy as np
import pyarrow as pa
import pytest

from netcadastre.llm import toxicity
from netcadastre.llm.quality import score_quality
from netcadastre.llm.source_mix import mix_sources, mixed_documents
from netcadastre.llm.toxicity import drop_toxic, score_toxicity
from netcadastre.llm.url_rules import DOMAIN_RULES, RULE_SCHEMA, judge_urls

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    return spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")


@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_held_out_labels_are_predicted(labelled, score, label):
    docs, labels = labelled
    judged = score(docs, labels).where("held_out").join(labels, "doc_id")
    right, total = judged.selectExpr(f"sum(int(predicted = {label}))", "count(*)").first()
    assert total > 500 and right / total > 0.97


def test_scores_of_odd_texts(spark, labelled):
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "en", "a"), (2, "x" * 300_000, "xx", "a"),
                                 (None, " \n", "de", None)], DOCS).selectExpr("*", "1 as score")
    for score in (score_toxicity, score_quality):
        rows = score(odd, labelled[1].limit(0)).collect()
        assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
        assert score(odd.limit(0), labelled[1]).count() == 0
    assert drop_toxic(odd.drop("score"), labelled[1].limit(0)).columns == ["doc_id", "text", "lang", "source"]


def classifier_of(strengths):
    """A classifier made up for the tests: the strongest known word of a text decides its score."""
    embeddings = np.zeros((toxicity.BUCKETS + 1, toxicity.DIMENSIONS), np.float32)
    for word, strength in strengths.items():
        embeddings[toxicity.padded_words(pa.array([word]))[0][0, 0], 0] = strength
    filters = {w: np.ones((w, toxicity.DIMENSIONS, toxicity.FILTERS), np.float32) for w in toxicity.WIDTHS}
    return toxicity.TextClassifier(embeddings, filters, np.full(toxicity.FILTERS * len(filters), 0.1, np.float32), -2.0)


def test_toxicity_of_a_text_ignores_the_text_behind_it():
    model = classifier_of({"awful": 3, "calm": -1})
    for text in ("calm", "calm words", "", "calm calm calm"):
        alone = model.score(pa.array([text]))[0]
        assert model.score(pa.array([text, "awful awful", text]))[[0, 2]] == pytest.approx(alone, abs=1e-6)


def test_a_small_language_has_its_own_toxicity_threshold(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda *_: classifier_of({"awful": 3, "odd": 1}))
    # made-up labels: "odd" is toxic in the small language only, which has 1 toxic text in 100
    rows = spark.range(12_000).selectExpr(
        "id as doc_id", "if(id % 50 = 0, 'es', 'en') as lang", "'a' as source",
        "if(id % 50 = 0, id % 100 = 0, id % 10 = 1) as bad").selectExpr(
        "*", "case when lang = 'es' then if(bad, 'odd', 'calm') when bad then 'awful' else 'odd' end as text")
    labels = rows.selectExpr("doc_id", "int(bad) as toxic")
    rejected = score_toxicity(rows.drop("bad"), labels).join(rows, "doc_id")
    assert rejected.where("rejected != bad").count() == 0
    assert drop_toxic(rows, labels).where("bad").count() == 0


def test_url_rules(spark):
    urls = {"http://A.example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
            "https://example.org/en/9": ("example.org", "/en/9", "org/", "allow"),
            "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
            "x://b.com/de/": ("b.com", "/de/", "com/de/", "block"), "x://b.com": ("b.com", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*urls, None, None])],
                                  "page_id long, url string, verdict string")
    rows = judge_urls(pages, spark.createDataFrame(DOMAIN_RULES, RULE_SCHEMA)).collect()
    assert len(rows) == len(urls) + 2
    for row in rows:
        want = urls[row["url"]] if row["url"] is not None else ("", "", None, "allow")
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == want


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, s) for i, s in enumerate(["a"] * 400 + ["b"] * 60 + ["c"] * 40 + [None] * 9)]
    docs = spark.createDataFrame([*rows, (900, None, None, "a")], DOCS)
    taken = {r["source"]: r for r in mix_sources(docs).join(docs, "doc_id").groupBy("source").agg(
        {"taken": "sum", "target": "max", "source_size": "max"}).collect()}
    for row in taken.values():
        assert abs(row["sum(taken)"] - row["max(target)"]) <= 4
        assert row["max(target)"] <= 2 * row["max(source_size)"] + 1e-9
    words = mix_sources(docs).selectExpr("sum(taken)").first()[0]
    assert mixed_documents(docs).selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == words
    assert mix_sources(docs.limit(0)).count() == 0
