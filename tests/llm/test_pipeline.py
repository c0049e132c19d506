"""The corpus pipeline's stages on documents with extra columns and odd rows that the test makes up."""

import corpus_pipeline

WORKING_NAMES = ["score", "_id", "repeats", "last_draw", "copy", "label", "set_id", "size", "digest", "document_row"]


def test_stages_keep_all_columns_of_the_documents(spark, data_dir):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "en", "a"), (2, text + " ", "en", "a"), (3, text + " more", "en", "b"), (4, None, None, None),
            (5, "quite another text", "de", "b"), (5, "quite another text", "de", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", *[f"'own' as `{name}`" for name in WORKING_NAMES])
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, f"{data_dir}/sf0.01")
        found = docs.collect()
        assert docs.columns == columns
        assert all(row[name] == "own" for row in found for name in WORKING_NAMES)
        docs = spark.createDataFrame(found, docs.schema)
        left.append(sorted({row["doc_id"] for row in found}))
    assert left[0] == [1, 2, 3, 4, 5]
    assert left[1] == [2, 3, 4, 5]
    assert len(left[2]) == 3 and {4, 5} < set(left[2])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/sf0.01").collect()
    # a document that the mix takes twice has two copies
    assert len({row["copy"] for row in pieces}) == len(found)
    assert {row["doc_id"] for row in pieces} == {row["doc_id"] for row in found}
    assert all(len(row["ids"]) == 2 * row["length"] for row in pieces)
