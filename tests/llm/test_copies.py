"""Exact copies, near copies and repeated passages against brute-force versions on made-up texts."""

import random
import re

import numpy as np
import pytest

from netcadastre.llm import near_dedup
from netcadastre.llm.components import connected_components
from netcadastre.llm.exact_dedup import digests, drop_copies, mark_copies, merge_runs
from netcadastre.llm.near_dedup import drop_near_duplicates, near_duplicates
from netcadastre.llm.repeated_passages import CELL_RANGES, SKETCH_ROWS, later_occurrences, remove_repeats, repeated_places

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(0, 90))) for _ in range(60)]
    for text in list(made[:30]):
        for _ in range(3):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                if words:
                    words[rng.randrange(len(words))] = "new"
            made.append("  ".join(words))
    return [*made, None, "", " \t\n", "one", "ONE", "one two", made[0] + " " + made[1], "x" * 100_000]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_exact_copies(spark, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in mark_copies(_table(spark, texts)).collect()}
    assert got == want
    assert drop_copies(_table(spark, texts)).count() == len(groups)
    marks = digests(_table(spark, texts)).cache()
    merged = [{tuple(r) for r in merge_runs(marks, 5, fan_in=f).select("best.doc_id", "copies").collect()} for f in (2, 64)]
    assert merged[0] == merged[1] and len(merged[0]) == len(groups)
    rounds = merge_runs(marks, 16)._jdf.queryExecution().analyzed().toString().count("Aggregate")
    assert rounds == 2


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (None, "c", 2), (None, "c", 2)],
                                 "doc_id long, text string, keep_id int")
    for drop in (drop_copies, drop_near_duplicates):
        assert sorted(drop(rows).collect(), key=str) == [(1, "a b", 1), (None, "c", 2)]
        assert drop(rows.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", block)
    monkeypatch.setattr(near_dedup, "SET_BLOCK", block)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(_table(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_repeated_passages(spark, texts):
    words, first = [(t or "").split() for t in texts], {}
    for i, own in enumerate(words):
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at:at + 13]), i)
    want = {}
    for i, own in enumerate(words):
        gone = {k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(at, at + 13)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r[0]: tuple(r)[1:] for r in remove_repeats(_table(spark, texts)).collect()}
    assert got == want and any(w[1] for w in want.values())
    assert remove_repeats(_table(spark, texts).limit(0)).count() == 0


def test_repeated_passages_with_missing_and_repeated_ids(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = [(None, f"{shared} " + " ".join(f"n{i}x{k}" for k in range(i % 40))) for i in range(3000)]
    rows += [(4, f"{shared} four"), (4, f"other {shared}"), (9, f"{shared} nine"), (9, "nine " * 12)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    want = [(i, len(t.split()), 0 if i == 4 or shared not in t else 20) for i, t in rows]
    assert sorted(tuple(r)[:3] for r in got if r[0]) == sorted(w for w in want if w[0])
    assert sorted(tuple(r)[1:3] for r in got if not r[0]) == sorted(w[1:] for w in want if not w[0])


def test_windows_with_one_equal_hash_are_told_apart():
    windows, checks = np.array([5, 5, 5, 7], np.uint64), np.array([1, 2, 1, 1], np.uint32)
    assert later_occurrences(windows, checks, np.array([3, 9, 4, 8])).tolist() == [False, False, True, False]


def test_components_of_a_chain_a_circle_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 1), (200, 200)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}


def test_ranges_of_the_sketch_are_merged_in_common_jobs(spark):
    def last_job():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)

    made = " ".join(WORDS)
    docs = spark.createDataFrame([(1, 0, made), (2, 0, made)], "id long, tag long, text string")
    before = last_job()
    assert [r["id"] for r in repeated_places(docs).collect()] == [2]
    assert last_job() - before < SKETCH_ROWS * CELL_RANGES
