"""Snapshot synchronisation on small hand-built tables with null and repeated keys."""

from pyspark.sql import functions as F

from netcadastre.operators.sync import (
    delete_absent, distinct_on, insert_missing, insert_missing_pairs, null_out, replay_snapshot,
    rows_with_new_key, update_from,
)

T_SCHEMA = "k string, v string, extra string"
S_SCHEMA = "key string, val string"


def rows(df):
    return sorted(tuple(r) for r in df.collect()) if df.count() else []


def test_insert_missing_adds_new_keys_and_repeats(spark):
    target = spark.createDataFrame([("a", "1", "x"), (None, "2", "y")], T_SCHEMA)
    source = spark.createDataFrame([("a", "9"), ("b", "3"), ("b", "3"), (None, "4")], S_SCHEMA)
    out = insert_missing(target, source, "key", "k", {"k": "key", "v": "val"})
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", "1", "x"), (None, "2", "y"), ("b", "3", None), ("b", "3", None)], key=str)


def test_insert_missing_null_key_added_only_when_target_has_no_key(spark):
    target = spark.createDataFrame([(None, "2", "y")], T_SCHEMA)
    source = spark.createDataFrame([(None, "4")], S_SCHEMA)
    out = insert_missing(target, source, "key", "k", {"k": "key", "v": "val"})
    assert out.count() == 2


def test_delete_absent_keeps_null_keys_only_if_snapshot_has_keys(spark):
    target = spark.createDataFrame([("a", "1", None), ("gone", "2", None), (None, "3", None),
                                    ("a", "1", None)], T_SCHEMA)
    source = spark.createDataFrame([("a", "x"), (None, "y")], S_SCHEMA)
    kept = delete_absent(target, source, "k", "key")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [("a", "1", None), ("a", "1", None), (None, "3", None)], key=str)
    empty = spark.createDataFrame([(None, "y")], S_SCHEMA)
    assert delete_absent(target, empty, "k", "key").count() == 0


def test_update_from_takes_nulls_and_one_whole_source_row(spark):
    target = spark.createDataFrame([("a", "old", "keep"), ("b", "old", "keep"), (None, "old", "keep")],
                                   T_SCHEMA)
    source = spark.createDataFrame([("a", None), ("b", "z"), ("b", "m"), (None, "n")], S_SCHEMA)
    out = update_from(target, source, ["k"], ["key"], {"v": "val"})
    got = {r["k"]: (r["v"], r["extra"]) for r in out.collect()}
    assert got == {"a": (None, "keep"), "b": ("m", "keep"), None: ("old", "keep")}


def test_update_from_where_limits_rows(spark):
    target = spark.createDataFrame([("a", None, "1"), ("a", "set", "2")], T_SCHEMA)
    source = spark.createDataFrame([("a", "new")], S_SCHEMA)
    out = update_from(target, source, ["k"], ["key"], {"v": "val"}, where=F.col("v").isNull())
    assert sorted(r["v"] for r in out.collect()) == ["new", "set"]


def test_insert_missing_pairs_direction_and_nulls(spark):
    target = spark.createDataFrame([(1, 2, "t")], "a long, b long, d string")
    source = spark.createDataFrame([(1, 2, "s"), (2, 1, "s"), (None, 2, "s"), (None, 2, "s")],
                                   "a long, b long, d string")
    out = insert_missing_pairs(target, source, ["a", "b"])
    assert out.count() == 4


def test_null_out_and_distinct_on(spark):
    df = spark.createDataFrame([(None, "1", "x"), ("a", "2", "y"), ("a", "1", "z"), (None, "0", "w")],
                               T_SCHEMA)
    cleared = null_out(df, ["v"], F.col("k").isNull())
    assert sorted(str(r["v"]) for r in cleared.collect()) == ["1", "2", "None", "None"]
    one = {r["k"]: (r["v"], r["extra"]) for r in distinct_on(df, ["k"]).collect()}
    assert one == {"a": ("1", "z"), None: ("0", "w")}


def test_replay_deletes_and_updates_by_one_join(spark):
    target = spark.createDataFrame([("a", "1", "x"), ("a", "2", None), ("gone", "3", "y"), (None, "4", "z")], T_SCHEMA)
    source = spark.createDataFrame([("a", "9"), ("a", "8"), ("new", "5"), (None, "6")], S_SCHEMA)
    for snapshot in (source, source.where("key is null"), source.where("key = 'new'")):
        replayed = replay_snapshot(target, snapshot, "k", "key", {"v": "val"})
        in_two_steps = update_from(delete_absent(target, snapshot, "k", "key"), snapshot, ["k"], ["key"], {"v": "val"})
        assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, in_two_steps.collect()), key=str)
        assert replayed._jdf.queryExecution().optimizedPlan().toString().count("Join") <= 1


def test_rows_with_new_keys_are_found_without_shuffling_the_source(spark):
    target = spark.range(100000).selectExpr("cast(id as string) as k", "'old' as v")
    source = spark.range(99998, 100002).unionByName(spark.range(100000)).selectExpr("cast(id as string) as key", "repeat('x', 50) as val")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        added = rows_with_new_key(source, target, "key", "k")
        assert sorted(r["key"] for r in added.collect()) == ["100000", "100001"]
        assert "SortMergeJoin" not in added._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
