"""Packing documents into as few training sequences as possible.

Every document becomes token ids followed by an end mark.  Documents longer
than a sequence are cut; full pieces are sequences of their own, and the rest
is packed by best-fit decreasing within groups of bounded size.  For each group
a lower bound from dual-feasible functions tells whether its packing is proven
to be the best.  The loosely filled sequences of groups with a gap are opened,
their documents are exchanged between groups and packed again, as long as that
saves sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from itertools import count as count_from

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.tokens import shared_encoder
from netcadastre.llm.words import text_blocks
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 8192
#: A sequence with at least this share of free places is opened when its group has a gap.
LOOSE_SHARE = 1 / 64
PIECE_COLUMNS = "doc_id {id_type}, copy long, piece int, start long, length long, ids_crc32 long"
PLACED_COLUMNS = "row long, slot long, offset long, free long, gap boolean"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document: doc_id, copy, piece, start, length and the checksum of its ids.

    Only documents longer than ``capacity`` are cut; their first piece takes
    what the full pieces leave.  Null texts count as empty and consist of the
    end mark.  ``copy`` is the same for all pieces of a row and differs between
    rows.  ``with_ids`` adds the ids themselves as little-endian numbers of 16
    bits each, or of 32 where the vocabulary has more than 65536 ids.
    """

    def cut(batches):
        encoder = shared_encoder(tokenizer_path)
        for block in text_blocks(batches, "text", 1 << 19):
            ids, bounds = encoder.encode(block.column("text"))
            marked = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
            raw, at, owner, rows = memoryview(marked.tobytes()), 0, [], []
            for i, total in enumerate((np.diff(bounds) + 1).tolist()):
                start, number = 0, 0
                stop = total if total <= capacity else (total % capacity or capacity)
                while start < total:
                    length = stop - start
                    owner.append(i)
                    rows.append((number, start, length, zlib.crc32(raw[4 * at:4 * (at + length)])))
                    at += length
                    start, stop, number = stop, stop + capacity, number + 1
            columns = np.array(rows, np.int64).reshape(-1, 4)
            found = [*(block.column(c).take(pa.array(owner, pa.int64())) for c in ("doc_id", "copy")),
                     pa.array(columns[:, 0].astype(np.int32)), *(pa.array(columns[:, c]) for c in (1, 2, 3))]
            if with_ids:
                edges = np.concatenate([[0], np.cumsum(columns[:, 2])]) * encoder.id_type.itemsize
                found.append(pa.Array.from_buffers(pa.binary(), len(columns), [
                    None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(marked.astype(encoder.id_type))]))
            yield pa.RecordBatch.from_arrays(found, names)

    schema = PIECE_COLUMNS.format(id_type=docs.schema["doc_id"].dataType.simpleString())
    names = ["doc_id", "copy", "piece", "start", "length", "ids_crc32"]
    if with_ids:
        schema, names = f"{schema}, ids binary", [*names, "ids"]
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("copy")).mapInArrow(cut, schema)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For every cut-off, pieces that leave less than it free count as a whole
    sequence, pieces below it as nothing and others by their length; each such
    weighing is dual feasible, so its sum is a lower bound.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    words = counts * np.arange(capacity + 1)
    above, below = np.cumsum(counts[::-1])[::-1], np.cumsum(words)
    cuts = np.arange(1, capacity // 2 + 1)
    whole = np.append(above, 0)[capacity - cuts + 1]
    between = below[capacity - cuts] - below[cuts - 1]
    by_cut = whole + -(-between // capacity)
    return int(max(-(-words.sum() // capacity), by_cut.max(initial=0)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest first, each piece into the fullest sequence that takes it: sequence, offset, free places."""
    slots, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_slots: list[tuple[int, int]] = []
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(open_slots, (length, -1))
        if at < len(open_slots):
            left, slot = open_slots.pop(at)
        else:
            left, slot = capacity, len(free)
            free.append(capacity)
        slots[i], offsets[i] = slot, capacity - left
        free[slot] = left - length
        if free[slot]:
            insort(open_slots, (free[slot], slot))
    return slots, offsets, np.array(free, np.int64)


def _pack_groups(items: DataFrame, groups: int, seed: int, capacity: int) -> DataFrame:
    """Deal the pieces (row, length) to groups and pack each group."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        lengths = table.column("length").to_numpy()
        slots, offsets, free = best_fit(lengths, capacity)
        gap = len(free) > fewest_sequences(lengths, capacity)
        group = table.column("dealt")[0].as_py()
        return pa.table({"row": table.column("row"), "slot": (((seed << 27) + group) << 16) + slots,
                         "offset": offsets, "free": free[slots], "gap": np.full(len(slots), gap)})

    dealt = items.select("row", "length", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(groups)).alias("dealt"))
    return dealt.groupBy("dealt").applyInArrow(pack, PLACED_COLUMNS)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequence and offset of every piece; ``pieces`` has row (unique) and length.

    Returns row, slot (sequence) and offset.
    """
    items = pieces.where(F.col("length") < capacity).select("row", "length")
    count = items.count()
    groups = max(1, -(-count // GROUP_PIECES))
    placed = staged(_pack_groups(items, groups, 0, capacity), "packed-pieces")
    for exchange in count_from(1):
        loose = F.col("gap") & (F.col("free") >= int(capacity * LOOSE_SHARE))
        opened = placed.where(loose)
        before = opened.agg(F.count_distinct("slot").alias("slots"), F.count("*").alias("pieces")).first()
        if groups == 1 or before["slots"] < 2:
            break
        groups = max(1, -(-before["pieces"] // GROUP_PIECES))
        again = staged(_pack_groups(items.join(opened.select("row"), "row", "left_semi"), groups, exchange, capacity),
                       "packed-pieces")
        if again.agg(F.count_distinct("slot")).first()[0] >= before["slots"]:
            break
        placed = staged(placed.where(~loose).unionByName(again), "packed-pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "row", (-1 - F.col("row")).alias("slot"), F.lit(0).cast("long").alias("offset"))
    return placed.select("row", "slot", "offset").unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id,
    offset (from 0, without gaps) and copy (a number that tells rows with the
    same doc_id apart); ``with_ids`` adds ids, the piece's token ids as in
    ``token_pieces``.  Repeated rows are packed as often as they occur; an empty
    table gives an empty result.
    """
    pieces = staged(token_pieces(docs, tokenizer_path, capacity, with_ids)
                    .withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(place_pieces(pieces, capacity), "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("slot").alias("sequence_id"), "offset", "copy",
        *(["ids"] if with_ids else []))


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents under ``base`` into sequences of 2048 tokens.

    ``tokenizer_dir`` holds the tokenizer file and defaults to the folder in TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base, "documents"), f"{folder}/byte_bpe_50k.json")
