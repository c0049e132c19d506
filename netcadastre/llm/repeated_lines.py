"""Dropping lines that many documents share, in a way that documents can be added to and taken from.

The index of a collection has three tables.  ``holders`` says which document has
which line.  ``repeated`` is exact: the lines that at least three documents have,
with the number of these documents and the last of them, which keeps the line.
``filters`` are cuckoo filters over the repeated lines, one for each shard of the
hash range.  A cuckoo filter can forget a line again, so all three follow when
documents are added or deleted: only the lines of these documents are counted
anew, and what has become repeated, or is no longer, goes into or out of the
filters.

Nearly all lines of a collection are in one or two documents.  The filters tell
them apart where they are read; what passes is looked up in the exact table, so
a line that passes by mistake stays in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.words import text_blocks
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_CHARACTERS, LEAST_DOCUMENTS = 20, 3
KEY = ["key_a", "key_b"]
BUCKETS, SLOTS, MOST_MOVES = 1 << 16, 4, 500
#: Lines for which a shard is planned; it has room for twice as many.
SHARD_LINES = BUCKETS * SLOTS // 2
#: Filters are sent to all tasks up to this size, which is half a megabyte for each shard.
MOST_SHARDS_SENT = 64


class CuckooFilter:
    """A set of 64-bit keys that may report keys it does not hold, and can remove keys it does.

    Each key has a mark of 16 bits in one of two buckets; either bucket follows
    from the other and the mark.  A mark that finds no place is kept apart.
    """

    def __init__(self, marks: bytes = b"", apart: list[int] | None = None):
        self.marks = np.frombuffer(marks, np.uint16).reshape(-1, SLOTS).copy() if marks else np.zeros((BUCKETS, SLOTS), np.uint16)
        self.apart = list(apart or [])

    @staticmethod
    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark and both buckets of every key."""
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & np.uint64(BUCKETS - 1)
        return marks, first, first ^ CuckooFilter.distance(marks)

    @staticmethod
    def distance(marks: np.ndarray) -> np.ndarray:
        return (marks * np.uint64(0x9E3779B1) >> np.uint64(7)) & np.uint64(BUCKETS - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        found = ((self.marks[first] == marks[:, None]) | (self.marks[second] == marks[:, None])).any(axis=1)
        if self.apart:
            found |= np.isin((marks << np.uint64(32)) | np.minimum(first, second), np.array(self.apart, np.uint64))
        return found

    def add(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*(p.tolist() for p in self.places(keys)), strict=True):
            bucket = next((b for b in buckets if not self.marks[b].all()), buckets[0])
            for move in range(MOST_MOVES):
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    break
                # take the place of another mark, which moves on to its other bucket
                mark, self.marks[bucket, move % SLOTS] = int(self.marks[bucket, move % SLOTS]), mark
                bucket ^= int(self.distance(np.uint64(mark)))
            else:
                self.apart.append(mark << 32 | min(bucket, bucket ^ int(self.distance(np.uint64(mark)))))

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added before."""
        for mark, first, second in zip(*(p.tolist() for p in self.places(keys)), strict=True):
            for bucket in (first, second):
                at = np.flatnonzero(self.marks[bucket] == mark)
                if len(at):
                    self.marks[bucket, at[0]] = 0
                    break
            else:
                self.apart.remove(mark << 32 | min(first, second))


@dataclass
class LineIndex:
    holders: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: str) -> bytes | None:
    """What stands for a line: without white space around it and with A-Z as a-z; None if it is short."""
    line = line.strip(WHITE_SPACE)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= LEAST_CHARACTERS else None


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        keys = [{*map(line_key, (text.as_py() or "").split("\n"))} - {None} for text in block.column("text")]
        owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        parts = np.frombuffer(b"".join(key for found in keys for key in found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(owner)), *map(pa.array, parts.T.copy())], ["doc_id", *KEY])


def _holders(docs: DataFrame) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return staged(docs.select("doc_id", "text").where("doc_id is not null")
                  .mapInArrow(_line_keys, f"doc_id {id_type}, key_a long, key_b long"), "line-holders")


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(16)) % np.uint64(shards)


def _filters(spark: SparkSession, shards: int, filters: DataFrame | None, changed: DataFrame) -> DataFrame:
    """The filters (shard, marks, apart) after lines were added or removed (key_a, added)."""
    def update(held: pa.Table, lines: pa.Table) -> pa.Table:
        shard = held.column("shard")[0].as_py()
        cuckoo = CuckooFilter(held.column("marks")[0].as_py(), held.column("apart")[0].as_py())
        keys = lines.column("key_a").to_numpy().view(np.uint64)
        added = lines.column("added").to_numpy(zero_copy_only=False).astype(bool)
        cuckoo.remove(keys[~added])
        cuckoo.add(keys[added])
        return pa.Table.from_pylist([{"shard": shard, "marks": cuckoo.marks.tobytes(), "apart": cuckoo.apart}], pa.schema(
            [("shard", pa.int64()), ("marks", pa.binary()), ("apart", pa.list_(pa.int64()))]))

    if filters is None:
        filters = spark.range(shards).select(F.col("id").alias("shard"), F.lit(b"").alias("marks"), F.array().cast("array<bigint>").alias("apart"))
    # the shift is that of unsigned numbers, as in _shard_of
    lines = changed.withColumn("shard", F.shiftrightunsigned("key_a", 16) % shards)
    return staged(filters.groupBy("shard").cogroup(lines.groupBy("shard")).applyInArrow(
        update, "shard long, marks binary, apart array<long>"), "line-filters")


def _counted(holders: DataFrame) -> DataFrame:
    """The repeated lines among ``holders``; a line in most documents is combined before the shuffle."""
    return holders.groupBy(*KEY).agg(F.countDistinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")).where(
        F.col("documents") >= LEAST_DOCUMENTS)


def _renewed(index: LineIndex, holders: DataFrame, touched: DataFrame) -> LineIndex:
    """The index for ``holders``, of which only the lines in ``touched`` have changed."""
    touched = touched.select(*KEY).distinct()
    repeated = staged(index.repeated.join(touched, KEY, "left_anti").unionByName(
        _counted(holders.join(touched, KEY, "left_semi"))), "repeated-lines")
    shards = repeated.count() // SHARD_LINES + 1
    if shards > 2 * index.shards:
        return _indexed(holders, repeated, shards)
    added = repeated.join(index.repeated, KEY, "left_anti").select("key_a", F.lit(True).alias("added"))
    removed = index.repeated.join(repeated, KEY, "left_anti").select("key_a", F.lit(False).alias("added"))
    return LineIndex(holders, repeated, _filters(holders.sparkSession, index.shards, index.filters, added.unionByName(removed)), index.shards)


def _indexed(holders: DataFrame, repeated: DataFrame, shards: int) -> LineIndex:
    added = repeated.select("key_a", F.lit(True).alias("added"))
    return LineIndex(holders, repeated, _filters(holders.sparkSession, shards, None, added), shards)


def index_lines(docs: DataFrame) -> LineIndex:
    """The line index of ``docs`` (doc_id, text)."""
    holders = _holders(docs)
    repeated = staged(_counted(holders), "repeated-lines")
    return _indexed(holders, repeated, repeated.count() // SHARD_LINES + 1)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after ``docs`` have joined the collection."""
    new = _holders(docs)
    return _renewed(index, index.holders.unionByName(new), new)


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents in ``ids`` (doc_id); lines that only they made repeated count no longer."""
    ids = ids.select("doc_id").distinct()
    return _renewed(index, staged(index.holders.join(ids, "doc_id", "left_anti"), "line-holders"),
                    index.holders.join(ids, "doc_id", "left_semi"))


def _likely_repeated(index: LineIndex) -> DataFrame:
    """The holders whose line passes the filters; all of them where the filters are too large to be sent."""
    if index.shards > MOST_SHARDS_SENT:
        return index.holders
    shards = index.shards
    sent = index.holders.sparkSession.sparkContext.broadcast(
        {row["shard"]: (bytes(row["marks"]), row["apart"]) for row in index.filters.toLocalIterator()})

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: CuckooFilter(*held) for shard, held in sent.value.items()}
        for batch in batches:
            keys = batch.column("key_a").to_numpy().view(np.uint64)
            own = _shard_of(keys, shards)
            found = np.zeros(len(keys), bool)
            for shard, cuckoo in filters.items():
                found[own == shard] = cuckoo.contains(keys[own == shard])
            yield batch.filter(pa.array(found))

    return index.holders.mapInArrow(passing, index.holders.schema)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        counts, kept = [], []
        for text, dropped in zip(block.column("text"), block.column("dropped"), strict=True):
            lines = (text.as_py() or "").split("\n")
            counts.append(len(lines))
            if dropped.is_valid:
                gone = {np.array([key["key_a"], key["key_b"]], np.int64).tobytes() for key in dropped.as_py()}
                lines = [line for line in lines if line_key(line) not in gone]
            kept.append((counts[-1] - len(lines), "\n".join(lines)))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array([k[0] for k in kept], pa.int64()),
             pa.array([k[1] for k in kept], pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_text"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Every document without the lines that it shares with two others or more, unless it is the last to have them.

    ``docs`` are documents of the index.  Lines compare without case (A-Z) and
    white space around them; those shorter than 20 characters always stay.
    Returns doc_id, n_lines, n_dropped and kept_text, the other lines joined by
    line breaks.  Null texts are one empty line.  Rows without id keep all their
    lines and count for nothing; rows with the same id are one document.
    """
    dropped = staged(_likely_repeated(index).join(index.repeated, KEY).where("doc_id != keeper")
                     .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("dropped")), "dropped-lines")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(dropped, "doc_id", "left").mapInArrow(
        _without_lines, f"doc_id {id_type}, n_lines long, n_dropped long, kept_text string")


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Drop repeated lines from the documents under ``base``; texts are returned as digests."""
    docs = read_table(spark, base, "documents")
    return drop_repeated_lines(docs, index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
