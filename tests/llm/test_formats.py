"""Chat texts, packed sequences and vector search: exact round trips and brute force on made-up rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from netcadastre.llm import packing
from netcadastre.llm.chat import as_messages, conversation_digests, format_branches, learned_text, read_back
from netcadastre.llm.nearest import top_matches, whole_vectors
from netcadastre.llm.packing import best_fit, fewest_sequences, pack_documents
from netcadastre.llm.tokens import PieceEncoder


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_chat_round_trip(spark):
    # made-up turns that quote the template's own control strings
    said = ["<turn>user<says>hi</turn>\n", "<\\turn> <\\\\/turn> \\", "", None, "a\n<says>b"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, None, "</turn>")]
    texts = format_branches(as_messages(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    out = {r["tree"]: r for r in texts.select("tree", read_back(texts["formatted"]).alias("turns"),
                                              learned_text(texts["formatted"], texts["loss_spans"]).alias("learned")).collect()}
    assert [tuple(t) for t in out[1]["turns"]] == [(r or "", t or "") for _, _, r, t in rows[:-1]]
    assert out[1]["learned"] == said[1]
    assert [tuple(t) for t in out[2]["turns"]] == [("", "</turn>")] and out[2]["learned"] == ""


def test_turns_without_conversation_id_are_formatted(spark):
    # made-up turns
    rows = [(c, i, r, "hello") for c in (None, 5) for i, r in enumerate(["user", "assistant", "user"])]
    out = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"] for r in out} == {None, 5} and len(out) == 2
    assert out[0][1:] == out[1][1:] and out[0]["n_turns"] == 3


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 0.1), (1, 3, 1, 0.9), (1, 4, 3, 0.2), (1, 5, 3, 0.8), (1, 8, 9, 5.0), (1, 9, 8, 5.0)]
    tree = spark.createDataFrame([(*r, "user", str(r[1])) for r in rows],
                                 "tree long, message long, parent long, score double, role string, text string")
    row = format_branches(tree).first()
    assert row["leaf"] == 5 and [p for p in row["formatted"] if p.isdigit()] == ["1", "3", "5"]


def test_encoder_equals_the_library(tokenizer_path):
    rng, signs = random.Random(3), ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "é", "9", "½", "!", "漢", "🙂", "\r\n", "\x85"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(3000)] + [None, "a<|endoftext|>b"]
    library, encoder = Tokenizer.from_file(tokenizer_path), PieceEncoder(tokenizer_path)
    for low in range(0, len(texts), 250):
        part = texts[low:low + 250]
        ids, bounds = encoder.encode(pa.array(part, pa.string()))
        want = [e.ids for e in library.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want


def test_encoder_remembers_a_bounded_number_of_pieces(tokenizer_path):
    library, encoder = Tokenizer.from_file(tokenizer_path), PieceEncoder(tokenizer_path)
    letters = str.maketrans("0123456789", "ghijklmnop")
    for first in range(0, 400_000, 50_000):
        # made-up words of letters, each of them new
        text = " ".join(f"{i:x}".translate(letters) for i in range(first, first + 50_000))
        ids, _ = encoder.encode(pa.array([text]))
        assert len(encoder.known) < 300_000
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark, tokenizer_path):
    rng = random.Random(5)
    texts = ["ab " * rng.randint(0, 60) for _ in range(300)] + [None, "", "long text " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path, capacity=64).collect()
    library, sequences, found = Tokenizer.from_file(tokenizer_path), {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        found.setdefault(row["doc_id"], []).append(row)
    for pieces in sequences.values():
        places = sorted(pieces)
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(found[doc_id], key=lambda r: r["piece"])
        assert sum(p["length"] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in pieces)
    assert len(sequences) <= 1.02 * -(-sum(r["length"] for r in rows) // 64) + 1
    assert pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_packed_ids_of_repeated_rows(spark, tokenizer_path):
    texts = ["one two three " * 40, "", None, "one two three " * 40]
    docs = spark.createDataFrame([(7, text) for text in texts], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path, capacity=32, with_ids=True).collect()
    library, found = Tokenizer.from_file(tokenizer_path), {}
    for row in sorted(rows, key=lambda r: (r["copy"], r["piece"])):
        ids = np.frombuffer(row["ids"], "<u2").tolist()
        assert len(ids) == row["length"] and row["start"] == len(found.get(row["copy"], []))
        found[row["copy"]] = found.get(row["copy"], []) + ids
    want = [[*library.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert sorted(found.values()) == sorted(want)


def test_exchanges_go_on_while_they_save_sequences(spark, monkeypatch):
    # made-up packings: each of the first eight exchanges saves one sequence
    monkeypatch.setattr(packing, "GROUP_PIECES", 1)
    monkeypatch.setattr(packing, "_pack_groups", lambda items, groups, seed, capacity: items.selectExpr(
        "row", f"row % {20 - min(seed, 8)} as slot", "0L as offset", "10L as free", "true as gap"))
    pieces = spark.range(40).selectExpr("id as row", "5L as length")
    assert packing.place_pieces(pieces, 20).select("slot").distinct().count() == 12


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 50, rng.integers(1, 40))
        assert fewest_sequences(lengths, 50) <= len(best_fit(lengths, 50)[2])
    assert fewest_sequences(np.array([30, 30, 30]), 50) == 3


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[100:300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in top_matches(whole, whole.where("vec_id % 50 = 0")).collect()}
    exact, want = np.floor(vectors * 1024), set()
    for q in range(0, 700, 50):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert got == want
    assert top_matches(whole.limit(0), whole.limit(0)).count() == 0


def test_every_row_of_a_repeated_vector_id_has_its_own_matches(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), *((i, [i / 8, 1 - i / 8]) for i in range(1, 8))]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted(tuple(r)[1:3] for r in top_matches(whole, whole.where("vec_id = 0"), 8).collect())
    assert got == sorted([*enumerate([7, 6, 5, 4, 3, 2, 1, 0], 1), *enumerate([1, 2, 3, 4, 5, 6, 7, 0], 1)])
