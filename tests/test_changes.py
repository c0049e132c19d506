"""Renumbered houses, attribute changes, history and current rows of exports, on small rows built here."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from netcadastre.functions.dates import report_day
from netcadastre.operators.pairs import join_in_blocks
from netcadastre.plans.changes import attribute_changes, renumbered_pairs, validity_intervals
from netcadastre.schemas import text_schema
from netcadastre.streaming.current_rows import read_current_rows, read_set_aside, start_current_rows, take_in


def test_report_days(spark):
    days = {"2026-11-30": date(2026, 11, 30), " 30.11.2026 ": date(2026, 11, 30), "2026-02-30": None, "31.02.2026": None,
            "30.11.26": None, "": None, None: None, "2026-11-30x": None, "20261130": None}
    rows = spark.createDataFrame([(text,) for text in days], "text string").select("text", report_day("text").alias("day"))
    assert {r["text"]: r["day"] for r in rows.collect()} == days


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_block_join_returns_every_pair_of_a_crowded_key(spark, block_rows):
    left = [("hot", i) for i in range(60)] + [("b", 1), ("only left", 2), ("b", 1)]
    right = [("hot", i) for i in range(45)] + [("b", 5), ("b", 6), ("only right", 7)]
    got = join_in_blocks(spark.createDataFrame(left, "k string, l long"), spark.createDataFrame(right, "k string, r long"),
                         ["k"], block_rows)
    assert Counter(map(tuple, got.collect())) == Counter((k, a, b) for k, a in left for m, b in right if k == m)


def test_renumbered_houses_meet_at_equal_addresses(spark):
    snapshot = [("10", "Київ", "вул. Лісова", "5 А"), ("11", "київ", "ВУЛ. ЛІСОВА", "5а"), ("12", "Київ", None, "5"),
                ("13", " ", "x", "1"), ("1", "Київ", "вул. Лісова", "5а"), (None, "Київ", "вул. Лісова", "5а"),
                ("10", "Київ", "вул. Лісова", "5 А")]
    register = [("1", "Київ", "вул. Лісова", "5а"), ("2", "КИЇВ", "вул.Лісова", "5\tА"), (None, "Київ", "вул. лісова", "5а"),
                ("3", "Київ", None, "5"), ("4", " ", "x", "1"), ("2", "КИЇВ", "вул.Лісова", "5\tА")]
    got = renumbered_pairs(spark.createDataFrame(snapshot, "house_id string, city string, street string, house string"),
                           spark.createDataFrame(register, "cubic_house_id string, cubic_city string, cubic_street string, cubic_house string"))
    assert {tuple(r) for r in got.collect()} == {
        (new, old, *address) for new, address in [("10", ("вул. Лісова", "5 А")), ("11", ("ВУЛ. ЛІСОВА", "5а"))]
        for old in ("2", None)}
    assert got.count() == 4


def test_applying_the_change_log_gives_the_new_version(spark):
    rng = random.Random(3)

    def version():
        return [(rng.choice(["a", "b", "c", "d", None]), rng.choice(["x", "X", None, ""]), rng.choice(["1", "2", None])) for _ in range(12)]

    def values(rows):
        held = defaultdict(set)
        for key, *attributes in rows:
            for name, value in zip("pq", attributes, strict=True):
                if key is not None:
                    held[key, name].add(value)
        return held

    for _ in range(3):
        old, new = version(), version()
        log = attribute_changes(*[spark.createDataFrame(v, "id string, p string, q string") for v in (old, new)], "id").collect()
        state, wanted = values(old), values(new)
        assert len(log) == sum(len(state[k] ^ wanted[k]) for k in {*state, *wanted})
        for key, name, value, change in log:
            assert (value in state[key, name]) == (change == "removed")
            (state[key, name].add if change == "added" else state[key, name].remove)(value)
        assert {k: v for k, v in state.items() if v} == {k: v for k, v in wanted.items() if v}


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("netcadastre.plans.changes.COMPARED_ROWS", 10)
    old, new = (spark.range(200).select(F.col("id").cast("string").alias("id"), F.lit(value).alias("p")) for value in "xy")
    log = attribute_changes(old, new, "id")
    assert log.count() == 400 and log.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 40


def test_history_gives_the_state_of_every_day(spark):
    rng = random.Random(9)
    days = [date(2026, 1, d) for d in range(1, 9)]
    rows = [(rng.choice("ab"), rng.choice(days), rng.choice(["x", "y", None]), rng.choice(["1", "2"])) for _ in range(25)]
    got = validity_intervals(spark.createDataFrame(rows, "id string, day date, p string, q string"), "id", "day", ["p", "q"]).collect()
    for day in [date(2025, 12, 31), *days, date(2026, 2, 1)]:
        for key in "ab":
            exports = [d for k, d, *_ in rows if k == key and d <= day]
            want = Counter({(p, q) for k, d, p, q in rows if k == key and exports and d == max(exports)})
            assert Counter((r["p"], r["q"]) for r in got if r["id"] == key and r["valid_from"] <= day
                           and (r["valid_to"] is None or r["valid_to"] > day)) == want
    # an unbroken run is one row
    assert not any(a["id"] == b["id"] and (a["p"], a["q"]) == (b["p"], b["q"]) and a["valid_to"] == b["valid_from"] for a in got for b in got)


def test_current_rows_do_not_depend_on_arrival_or_a_stop_in_mid_batch(spark, tmp_path):
    schema = text_schema(["id", "child", "report_date"])
    rows = [("a", "1", "2026-11-30"), ("a", "2", " 30.11.2026"), ("a", "old", "2026-11-01"), ("a", "1", "2026-11-30"),
            ("b", None, None), ("b", "", "no date"), ("c", 'quoted "x",\n', "2026-01-01"), (None, "lost", "2026-11-30"), (None, None, None)]
    want = Counter(r for r in {*rows} if r[0] is not None and r[1] != "old")
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")

    def land(part):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)

    random.Random(1).shuffle(rows)
    for row in rows[:5]:
        land([row])
    # the first batch is written, then the job stops before Spark notes it as done
    queries = start_current_rows(spark, landing, table, schema, "id", "report_date", files_per_batch=2)
    for query in queries:
        query.awaitTermination()
    commits = sorted((tmp_path / "table" / "checkpoint-current" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for leftover in [commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")]:
        leftover.unlink(missing_ok=True)
    for row in rows[5:]:
        land([row])
    take_in(spark, landing, table, schema, "id", "report_date", files_per_batch=2)
    take_in(spark, landing, table, schema, "id", "report_date")
    assert Counter(map(tuple, read_current_rows(spark, table, schema).collect())) == want
    assert Counter(map(tuple, read_set_aside(spark, table).collect())) == Counter(r for r in rows if r[0] is None)
