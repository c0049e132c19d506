"""Repeated lines, periodic runs and Merkle proofs, against brute force on small rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netcadastre.llm.merkle import folded, row_digest, with_witnesses
from netcadastre.llm.periodic_runs import FIRST_SCALE, collapse_runs
from netcadastre.llm.repeated_lines import (
    BUCKETS, CuckooFilter, add_documents, delete_documents, drop_repeated_lines, index_lines,
)


# ---------------------------------------------------------------------- lines
def test_cuckoo_filter_keeps_all_keys_it_holds_and_forgets_removed_ones():
    rng = np.random.default_rng(1)
    crowded = np.arange(20, dtype=np.uint64) * np.uint64(BUCKETS)     # all with the same mark and buckets
    keys = np.concatenate([rng.integers(1 << 50, 1 << 63, 5000, dtype=np.uint64), crowded])
    cuckoo = CuckooFilter()
    cuckoo.add(keys)
    assert cuckoo.contains(keys).all() and cuckoo.apart
    cuckoo.remove(keys[::2])
    assert cuckoo.contains(keys[1::2]).all()
    cuckoo.remove(keys[1::2])
    assert not cuckoo.marks.any() and not cuckoo.apart
    again = CuckooFilter(cuckoo.marks.tobytes(), cuckoo.apart)
    assert not again.contains(keys).any()


LINES = [f"Line number {i} of a page footer" for i in range(6)]
SHORT = "Read more"


def pages(rng, ids):
    """Made-up texts that share lines, in varying case and white space."""
    def line():
        return rng.choice([rng.choice(LINES), f"\t{rng.choice(LINES).upper()} ", SHORT, "", f"only here {rng.random()}"])
    return [(i, "\n".join(line() for _ in range(rng.randrange(1, 9)))) for i in ids]


def kept_lines(rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()
    owners = {}
    for i, text in rows:
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                owners.setdefault(key(line), set()).add(i)
    common = {k: max(found) for k, found in owners.items() if len(found) >= 3}
    return {i: "\n".join(x for x in text.split("\n") if common.get(key(x), i) == i) for i, text in rows}


def test_lines_follow_documents_that_are_added_and_deleted(spark):
    rng = random.Random(8)
    rows = pages(rng, range(30))

    def table(part):
        return spark.createDataFrame(part, "doc_id long, text string")

    def kept(index, part):
        return {r["doc_id"]: r["kept_text"] for r in drop_repeated_lines(table(part), index).collect()}

    index = index_lines(table(rows[:12]))
    assert kept(index, rows[:12]) == kept_lines(rows[:12])
    index = add_documents(index, table(rows[12:]))
    assert kept(index, rows) == kept_lines(rows)
    index = delete_documents(index, spark.createDataFrame([(i,) for i in range(3, 30)], "doc_id long"))
    assert kept(index, rows[:3]) == kept_lines(rows[:3])


def test_lines_of_odd_rows(spark):
    line = LINES[0]
    rows = [(None, line, "x"), (1, None, None), (2, "", "x"), (3, line, "x"), (4, line, "x"), (4, line, "x"), (5, f"{line}\n{line}\nend", "x"), (6, line, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    got = sorted(map(tuple, drop_repeated_lines(docs, index_lines(docs)).collect()), key=str)
    assert got == sorted([(None, 1, 0, line), (1, 1, 0, ""), (2, 1, 0, ""), (3, 1, 1, ""), (4, 1, 1, ""), (4, 1, 1, ""), (5, 3, 2, "end"), (6, 1, 0, line)], key=str)
    none = docs.where("false")
    assert drop_repeated_lines(none, index_lines(none)).count() == 0


# ----------------------------------------------------------------------- runs
def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def repeated_text(rng, size):
    """Made-up words with passages that repeat, some within others."""
    words = []
    while len(words) < size:
        part = [rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 31, 40, 90]))]
        words += part * rng.choice([1, 1, 3, 4, 9]) + part[:rng.randrange(len(part))]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(12)
    texts = [repeated_text(rng, rng.choice([30, 200, 900])) for _ in range(25)]
    texts += [["a"] * n for n in (23, 24, 25, 500)] + [["a", "b"] * 12, ["x"] * 12 + ["y"] * 12]
    texts += [[str(i) for i in range(200)] * 3, [str(i) for i in range(200)] * 3 + ["0"]]
    long_line = [rng.choice("ab") for _ in range(FIRST_SCALE * 40)] + ["c", "d"] * 400       # runs over several tiles
    texts.append(long_line)
    docs = spark.createDataFrame([(i, " \t".join(w)) for i, w in enumerate(texts)] + [(-1, None), (-2, " \n"), (-3, " ".join(texts[0]))],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts) + 3
    for i, words in [*enumerate(texts), (-1, []), (-2, []), (-3, texts[0])]:
        want = brute_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == want, i
        gone = {k for start, period, length in want for k in range(start + period, start + length)}
        assert got[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_texts_stay_where_they_are_read(spark):
    docs = spark.createDataFrame([(1, "a b " * 30), (2, "c")], "doc_id long, text string")
    assert "Exchange" not in collapse_runs(docs)._jdf.queryExecution().toString()


# --------------------------------------------------------------------- proofs
def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 3])
def test_every_witness_leads_to_the_root_and_no_altered_row_does(spark, levels):
    sizes = {None: 1, "": 2, "b": 8, "c": 21, "é": 9}
    rows = [(i, lang, digest(str(lang), str(i))) for lang, size in sizes.items() for i in range(size)]
    random.Random(2).shuffle(rows)
    df = with_witnesses(spark.createDataFrame(rows, "id long, lang string, digest string"), "lang", ["id"], levels)
    subroots = {lang: root_of([digest(str(lang), str(i)) for i in range(size)]) for lang, size in sizes.items()}
    root = root_of(list(subroots.values()))
    got = df.select("*", folded(F.col("digest"), F.col("steps")).alias("found"),
                    folded(F.sha2("digest", 256), F.col("steps")).alias("altered")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["found"]) == (subroots[r["lang"]], root, root)
        assert r["altered"] != root


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é"), (None, "-"), (12, None)], "a long, b string").select(
        row_digest([F.col("a"), F.col("b")]).alias("d"))
    assert {r["d"] for r in rows.collect()} == {digest("1:1", "2:é"), digest("-", "1:-"), digest("2:12", "-")}
