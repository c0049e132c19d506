"""Removing passages that already occur in an earlier document.

A window is a run of 13 words.  Nearly all windows of a collection occur once,
so a count-min sketch sorts them out first.  Every partition counts its windows
in sketch cells; the partial sketches are merged by ranges of cells, and what
is broadcast is one bit per cell: counted at least twice.  The sketch can only
overestimate, so a window left out by it is certainly unique.  The second pass
groups the remaining windows exactly, by 96 bits of two independent hashes, and
finds the smallest document of each.

Within a block of texts only the first document of a window is unsettled; its
other occurrences are known to repeat at once.  A passage found in a third of
all documents is thereby sent once per block and not once per document.

The sketch grows with the collection up to ``MAX_CELL_BITS``.  Beyond about 130
million words it fills up and lets more unique windows through, which costs
shuffled bytes in the second pass but does not change the result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.words import text_blocks, window_checks, window_hashes, window_starts, word_hashes
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

WINDOW_WORDS = 13
SKETCH_ROWS = 2
MIN_CELL_BITS, MAX_CELL_BITS = 20, 28
CELL_RANGES = 32
BLOCK_WINDOWS = 1 << 21
BYTES_PER_WORD = 6
LAST_ID = (1 << 63) - 1


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers as planes of equal-valued bytes, which the shuffle's compression shrinks well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def unpack_numbers(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def sketch_cells(windows: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of every window in each row of the sketch."""
    high = np.uint64(64 - bits)
    return [(windows >> high).astype(np.uint32), ((windows * np.uint64(0x9E3779B97F4A7C15)) >> high).astype(np.uint32)]


def later_occurrences(windows: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the same window, by both hashes, is also there with a smaller id."""
    order = np.lexsort((ids, checks, windows))
    windows, checks, ids = windows[order], checks[order], ids[order]
    first = np.ones(len(windows), bool)
    first[1:] = (windows[1:] != windows[:-1]) | (checks[1:] != checks[:-1])
    later = np.zeros(len(windows), bool)
    later[order] = ids > ids[np.flatnonzero(first)][np.cumsum(first) - 1]
    return later


def _repeated_cells(docs: DataFrame, bits: int) -> np.ndarray:
    """One bit per sketch cell: whether at least two windows were counted in it."""
    width = 1 << bits
    in_range = width // CELL_RANGES

    def count(batches):
        waiting: list[np.ndarray] = []

        def partial():
            windows = np.concatenate(waiting)
            for row, cells in enumerate(sketch_cells(windows, bits)):
                cells.sort()
                edges = np.searchsorted(cells, np.arange(CELL_RANGES + 1, dtype=np.uint64) * in_range)
                for part, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    if high > low:
                        steps = np.diff(cells[low:high], prepend=np.uint32(part * in_range))
                        yield row * CELL_RANGES + part, pack_numbers(steps)

        def batch_of(rows):
            keys, values = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(values, pa.binary())],
                                              ["part", "cells"])

        for block in text_blocks(batches, "text"):
            words, bounds = word_hashes(block.column("text"))
            found = window_hashes(words, WINDOW_WORDS)[window_starts(bounds, WINDOW_WORDS)]
            if len(found):
                waiting.append(found)
            if sum(map(len, waiting)) >= BLOCK_WINDOWS:
                yield batch_of(partial())
                waiting.clear()
        if waiting:
            yield batch_of(partial())

    def merge(batches):
        counted: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("cells"), strict=True):
                once, twice = counted.setdefault(part, (np.zeros(in_range, bool), np.zeros(in_range, bool)))
                cells = np.cumsum(unpack_numbers(packed.as_py(), np.uint32), dtype=np.int64)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        for part, (_, twice) in counted.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(
                [np.packbits(twice).tobytes()], pa.binary())], ["part", "cells"])

    merged = (docs.select("text").mapInArrow(count, "part int, cells binary")
              .repartition(SKETCH_ROWS * CELL_RANGES, "part").mapInArrow(merge, "part int, cells binary"))
    bits_of = np.zeros((SKETCH_ROWS * CELL_RANGES, in_range // 8), np.uint8)
    # written first: the ranges are merged side by side, while the iterator takes one at a time
    for row in staged(merged, "repeated-windows").toLocalIterator():
        bits_of[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return bits_of.reshape(SKETCH_ROWS, width // 8)


ENTRY_BINARIES = ["windows", "checks", "firsts", "ids", "tags", "places"]
ENTRY_COLUMNS = "shard int, block long, settled boolean, " + ", ".join(f"{name} binary" for name in ENTRY_BINARIES)
ENTRY_SCHEMA = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("settled", pa.bool_()),
                          *((name, pa.binary()) for name in ENTRY_BINARIES)])


def _entries(shard, block, settled, windows, checks, ids, tags, places) -> pa.RecordBatch:
    """Places of one block in one row; id and tag are held once for neighbouring places of a document."""
    firsts = np.ones(len(ids), bool)
    firsts[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
    return pa.RecordBatch.from_pylist([{
        "shard": int(shard), "block": int(block), "settled": settled, "windows": windows.tobytes(),
        "checks": checks.tobytes(), "firsts": np.packbits(firsts).tobytes(),
        "ids": pack_numbers(np.diff(ids[firsts], prepend=np.int64(0))), "tags": tags[firsts].tobytes(),
        "places": pack_numbers(places)}], ENTRY_SCHEMA)


def _read_entries(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, ...]:
    """Windows, checks, ids, tags and places of a row made by ``_entries``."""
    value = {name: batch.column(name)[at].as_py() for name in ENTRY_BINARIES}
    places = unpack_numbers(value["places"], np.uint32)
    document = np.cumsum(np.unpackbits(np.frombuffer(value["firsts"], np.uint8), count=len(places)), dtype=np.int64) - 1
    return (np.frombuffer(value["windows"], np.uint64), np.frombuffer(value["checks"], np.uint32),
            np.cumsum(unpack_numbers(value["ids"], np.int64))[document],
            np.frombuffer(value["tags"], np.int64)[document], places)


def repeated_places(docs: DataFrame) -> DataFrame:
    """Where windows start that also start in a document with a smaller id.

    ``docs`` has id (long), tag (long, tells rows with the same id apart) and
    text.  Returns id, tag and places, the packed word numbers, one row per
    document with any.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = text_bytes // BYTES_PER_WORD + 1
    bits = min(MAX_CELL_BITS, max(MIN_CELL_BITS, int(2 * words).bit_length()))
    repeated = spark.sparkContext.broadcast(_repeated_cells(docs, bits))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(words // BLOCK_WINDOWS) + 1)

    def candidates(batches):
        waiting: list[tuple[np.ndarray, ...]] = []
        block = None

        def settled_and_open():
            windows, checks, ids, tags, places = map(np.concatenate, zip(*waiting, strict=True))
            later = later_occurrences(windows, checks, ids)
            if later.any():
                yield _entries(block % shards, block, True, windows[:0], checks[:0], ids[later], tags[later],
                               places[later])
            rest = np.flatnonzero(~later)
            shard = (windows[rest] % np.uint64(shards)).astype(np.int64)
            rest = rest[np.argsort(shard, kind="stable")]
            edges = np.searchsorted(np.sort(shard), np.arange(shards + 1))
            for number in np.flatnonzero(np.diff(edges)):
                own = rest[edges[number]:edges[number + 1]]
                yield _entries(number, block, False, windows[own], checks[own], ids[own], tags[own], places[own])

        for texts in text_blocks(batches, "text"):
            words, bounds = word_hashes(texts.column("text"))
            starts = window_starts(bounds, WINDOW_WORDS)
            windows = window_hashes(words, WINDOW_WORDS)[starts]
            cells = sketch_cells(windows, bits)
            likely = np.ones(len(windows), bool)
            for row, at in zip(repeated.value, cells, strict=True):
                likely &= (row[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            likely = np.flatnonzero(likely)
            if len(likely) == 0:
                continue
            ids = texts.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            tags = texts.column("tag").to_numpy(zero_copy_only=False).astype(np.int64)
            windows, starts = windows[likely], starts[likely]
            owner = np.searchsorted(bounds, starts, side="right") - 1
            if block is None:
                block = int(windows[0] >> np.uint64(2)) ^ int(ids[0]) & 0xFFFFFFFF
            waiting.append((windows, window_checks(words, starts, WINDOW_WORDS), ids[owner], tags[owner],
                            (starts - bounds[owner]).astype(np.uint32)))
            if sum(len(w[0]) for w in waiting) >= BLOCK_WINDOWS:
                yield from settled_and_open()
                waiting.clear()
                block = None
        if waiting:
            yield from settled_and_open()

    def settle(batches):
        rows: list[tuple[int, tuple[np.ndarray, ...]]] = []
        for batch in batches:
            for at, (block, settled) in enumerate(zip(batch.column("block").to_pylist(),
                                                      batch.column("settled").to_pylist(), strict=True)):
                if settled:
                    yield batch.slice(at, 1)
                else:
                    rows.append((block, _read_entries(batch, at)))
        if not rows:
            return
        later = later_occurrences(*(np.concatenate([r[1][column] for r in rows]) for column in range(3)))
        low = 0
        for block, (own, checks, ids, tags, places) in rows:
            kept = later[low:low + len(own)]
            low += len(own)
            if kept.any():
                yield _entries(0, block, True, own[:0], checks[:0], ids[kept], tags[kept], places[kept])

    def by_document(batches):
        blocks: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for at, block in enumerate(batch.column("block").to_pylist()):
                blocks.setdefault(block, []).append(_read_entries(batch, at)[2:])
        for entries in blocks.values():
            ids, tags, places = map(np.concatenate, zip(*entries, strict=True))
            order = np.lexsort((places, tags, ids))
            ids, tags, places = ids[order], tags[order], places[order]
            edges = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])]))
            packed = [pack_numbers(np.diff(p, prepend=np.uint32(0))) for p in np.split(places, edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(ids[edges]), pa.array(tags[edges]),
                                              pa.array(packed, pa.binary())], ["id", "tag", "places"])

    return (docs.mapInArrow(candidates, ENTRY_COLUMNS).repartition(shards, "shard")
            .mapInArrow(settle, ENTRY_COLUMNS).repartition("block")
            .mapInArrow(by_document, "id long, tag long, places binary"))


def _drop_places(batches):
    for block in text_blocks(batches, "text"):
        counts, removed, texts = [], [], []
        for text, places in zip(block.column("text"), block.column("places").to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            gone = 0
            if places:
                edges = np.zeros(len(words) + 1, np.int32)
                for packed in places:
                    starts = np.cumsum(unpack_numbers(packed, np.uint32))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WINDOW_WORDS, -1)
                kept = np.cumsum(edges[:-1]) == 0
                gone = len(words) - int(kept.sum())
                words = compress(words, kept.tolist())
            removed.append(gone)
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages that an earlier document has.

    A word goes when it lies in a window of 13 words that also starts in a
    document with a smaller doc_id; windows are judged on the texts as given.
    Returns doc_id (a whole number), n_words, n_removed and kept_text, the
    remaining words joined by blanks.  Null texts have no words.  Rows without
    id count as last; rows with the same id do not remove words of one another.
    """
    marked = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                         F.xxhash64("text").alias("tag"))
    places = (repeated_places(marked.select("id", "tag", "text"))
              .groupBy("id", "tag").agg(F.collect_list("places").alias("places")))
    # the places grow with the collection: always merged, never broadcast
    return marked.join(places.hint("merge"), ["id", "tag"], "left").select("doc_id", "text", "places").mapInArrow(
        _drop_places, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                      "n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Remove repeated passages from the documents under ``base``; texts are returned as digests."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
