"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text is reduced to the minima of 160 hash functions over its word
   shingles.  Bands of five minima give the bucket keys; of each minimum two
   bits are kept and packed.  Texts with the same shingle set count as one.
2. Texts in one bucket are compared by counting equal bit pairs.  Unequal
   minima agree by chance in a quarter of the cases, which the estimate
   corrects.  Only links that hold the likely similar texts of a bucket
   together are passed on, not all pairs.
3. The connected groups so found are compared on their full shingle sets; the
   links confirmed there give the result.

Members are compared in the order of their set ids, so the buckets of one group
mostly name the same links.  Large buckets and groups are cut into blocks, so
none has to fit into one task.  Each block is first compared within itself and
with the first member of all, which connects nearly everything that belongs
together.  Only what is still apart from the largest connected part then meets
all other blocks, two blocks at a time.

Two texts with a similarity of exactly 0.8 share no bucket with a chance of
3e-6 and fall below the margin of the estimate with a chance of 4e-6.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.components import connected_components
from netcadastre.llm.rows import ROW, numbered_rows, of_document, without_rows
from netcadastre.llm.words import mix, text_blocks, window_hashes, word_hashes
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 32, 5
FUNCTIONS = BANDS * BAND_ROWS
MARGIN = 4.5
BUCKET_BLOCK, SET_BLOCK = 1024, 128

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 1 << 31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _rng.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(0x5555555555555555)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle, a text without words has none.
    """
    words, bounds = word_hashes(texts, lower=True)
    windows = window_hashes(words, width)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= width:
            sets.append(np.unique(windows[low:high - width + 1]))
        else:
            sets.append(window_hashes(words[low:high], high - low) if high > low else windows[:0])
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over each set; sets must not be empty."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS], axis=1)


def pack_bits(lowest: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, 32 of them to a number."""
    bits = mix(lowest.astype(np.uint64)) & np.uint64(3)
    shifts = np.arange(32, dtype=np.uint64) * np.uint64(2)
    return np.bitwise_or.reduce(bits.reshape(len(lowest), -1, 32) << shifts, axis=2)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity by the share of equal bit pairs, corrected for the quarter that agrees by chance."""
    differ = one ^ others
    differ = (differ | (differ >> np.uint64(1))) & _LOW_BITS
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / FUNCTIONS
    return (equal - 0.25) / 0.75


def least_estimate(percent: int) -> float:
    """The estimate below which a pair of the wanted similarity hardly ever falls."""
    equal = 0.25 + 0.75 * percent / 100
    return percent / 100 - MARGIN * (equal * (1 - equal) / FUNCTIONS) ** 0.5 / 0.75


def holding_links(count: int, linked: Callable[[int], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect what the relation ``linked`` (a mask for each member) connects, at most ``count``."""
    rest, one, other = np.ones(count, bool), [], []
    for start in range(count):
        if not rest[start]:
            continue
        rest[start] = False
        waiting = [start]
        while waiting and rest.any():
            member = waiting.pop(0)
            found = np.flatnonzero(linked(member) & rest).tolist()
            rest[found] = False
            one += [member] * len(found)
            other += found
            waiting += found
    return one, other


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, row, mark (of the text), n_shingles, set_id, bits and bucket keys; no set_id without words."""

    def sign(batches):
        for block in text_blocks(batches, "text", 1 << 20):
            sets = shingle_sets(block.column("text"), width)
            filled = [i for i, s in enumerate(sets) if len(s)]
            set_ids: list[int | None] = [None] * len(sets)
            packed: list[bytes | None] = [None] * len(sets)
            keys: list[list[int] | None] = [None] * len(sets)
            if filled:
                lowest = minima([sets[i] for i in filled])
                bits = pack_bits(lowest)
                bands = mix(lowest.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS) + np.uint64(1)) * _BAND_FACTORS
                bands = mix(bands.sum(axis=2, dtype=np.uint64)).view(np.int64)
                for at, i in enumerate(filled):
                    total = mix(sets[i] + np.uint64(len(sets[i]))).sum(dtype=np.uint64)
                    set_ids[i] = int(total.view(np.int64))
                    packed[i], keys[i] = bits[at].tobytes(), bands[at]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("mark"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(set_ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "mark", "n_shingles", "set_id", "bits", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(
        sign, f"doc_id {id_type}, mark long, n_shingles long, set_id long, bits binary, keys array<long>"
    ).withColumn("row", F.monotonically_increasing_id())


def own_blocks(group: str, block: int) -> Column:
    """The blocks in which a member of a group is compared first.

    Rows have ``size`` and ``first`` (number and smallest set_id of the group's
    members).  The first member is in all blocks, others are in one.
    """
    blocks = F.ceil(F.col("size") / block)
    numbers = F.when(F.col("set_id") == F.col("first"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), blocks)))
    return F.transform(numbers, lambda number: F.xxhash64(group, number))


def blocks_between_parts(members: DataFrame, group: str, links: DataFrame, block: int) -> DataFrame:
    """Where members of groups that ``links`` leave in several parts meet again.

    ``members`` has the group and set_id.  Members outside the largest part of
    their group meet all others, those of the largest part only them.  Returns
    the group, set_id and meets, the pairs of blocks to which a member belongs.
    """
    ids = members.select(F.col("set_id").alias("a")).distinct()
    parts = connected_components(links.join(ids, "a", "left_semi")).toDF("set_id", "part")
    placed = staged(members.select(group, "set_id").join(parts, "set_id", "left")
                    .select(group, "set_id", F.coalesce("part", "set_id").alias("part")), "group-parts")
    largest = (placed.groupBy(group, "part").agg(F.count("*").alias("size"))
               .groupBy(group).agg(F.max(F.struct("size", "part")).alias("main"), F.sum("size").alias("size"))
               .where(F.col("size") > F.col("main.size")))
    outside = F.ceil((F.col("size") - F.col("main.size")) / block)
    inside = F.ceil(F.col("main.size") / block)
    in_main, dealt = F.col("part") == F.col("main.part"), F.xxhash64("set_id")
    own = F.when(in_main, outside + F.pmod(dealt, inside)).otherwise(F.pmod(dealt, outside))
    others = F.sequence(F.lit(0).cast("long"), F.when(in_main, outside).otherwise(outside + inside) - 1)
    return (placed.join(largest, group).withColumn("own", own).withColumn("others", others)
            .select(group, "set_id", F.transform(
                F.filter("others", lambda other: other != F.col("own")),
                lambda other: F.xxhash64(F.col(group), F.least("own", other), F.greatest("own", other)))
                .alias("meets")))


def links_in_groups(members: DataFrame, group: str, large: DataFrame, block: int,
                    compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect what belongs together in every group.

    ``members`` has the group, size, first and set_id, ``large`` those of the
    groups with more than ``block`` members; ``compare`` finds links among
    members that share an entry of ``meets``.
    """
    links = compare(members.select(group, "set_id", own_blocks(group, block).alias("meets")))
    if large.isEmpty():
        return links
    links = staged(links, "links-within-blocks")
    return links.unionByName(compare(blocks_between_parts(large, group, links, block)))


def _groups(batches, columns: list[str]) -> Iterator[dict[str, list]]:
    """Consecutive rows with the same ``pair``, also across batches."""
    current, rows = None, {c: [] for c in columns}
    for batch in batches:
        pairs = batch.column("pair").to_numpy()
        edges = [0, *(np.flatnonzero(pairs[1:] != pairs[:-1]) + 1).tolist(), len(pairs)]
        values = {c: batch.column(c).to_pylist() for c in columns}
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if high == low:
                continue
            if current is not None and pairs[low] != current:
                yield rows
                rows = {c: [] for c in columns}
            current = pairs[low]
            for c in columns:
                rows[c] += values[c][low:high]
    if current is not None:
        yield rows


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])


def likely_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a bucket and look similar by their packed bits."""
    floor = least_estimate(percent)

    def compare(batches):
        found: list[tuple[int, int]] = []
        for group in _groups(batches, ["set_id", "n_shingles", "bits"]):
            ids = group["set_id"]
            bits = np.frombuffer(b"".join(group["bits"]), np.uint64).reshape(len(ids), -1)
            sizes = np.array(group["n_shingles"])

            def similar(i: int) -> np.ndarray:
                near_size = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
                return near_size & (estimated_similarity(bits[i], bits) >= floor)

            one, other = holding_links(len(ids), similar)
            found += [(ids[a], ids[b]) for a, b in zip(one, other, strict=True)]
            if len(found) > 1 << 16:
                yield _links(found)
                found = []
        yield _links(found)

    def compared(placed: DataFrame) -> DataFrame:
        return (placed.join(classes.select("set_id", "n_shingles", "bits"), "set_id")
                .select(F.explode("meets").alias("pair"), "set_id", "n_shingles", "bits")
                .repartition("pair").sortWithinPartitions("pair", "set_id")
                .mapInArrow(compare, "a long, b long").distinct())

    entries = classes.select("set_id", F.explode("keys").alias("key"))
    shared = staged(entries.groupBy("key").agg(F.count("*").alias("size"), F.min("set_id").alias("first"))
                    .where("size > 1"), "shared-buckets")
    large = staged(shared.where(F.col("size") > BUCKET_BLOCK), "large-buckets")
    return links_in_groups(entries.join(shared, "key"), "key", entries.join(large, "key"), BUCKET_BLOCK, compared)


def confirmed_links(docs: DataFrame, wanted: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts of one group whose full shingle sets are similar enough.

    ``wanted`` has component, size (of the component), set_id, and named and
    mark, by which the text is found in ``docs``.
    """

    def shingle(batches):
        for block in text_blocks(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(block.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [block.column("meets"), block.column("set_id"), pa.array(sets, pa.binary())],
                ["meets", "set_id", "shingles"])

    def compare(batches):
        for group in _groups(batches, ["set_id", "shingles"]):
            ids = group["set_id"]
            sizes = np.array([len(s) // 8 for s in group["shingles"]])
            starts = np.cumsum(sizes) - sizes
            different, codes = np.unique(np.frombuffer(b"".join(group["shingles"]), np.uint64), return_inverse=True)
            own = np.zeros(len(different), bool)

            def similar(i: int) -> np.ndarray:
                mine = codes[starts[i]:starts[i] + sizes[i]]
                own[mine] = True
                common = np.add.reduceat(own[codes], starts, dtype=np.int64)
                own[mine] = False
                return 100 * common >= percent * (sizes + sizes[i] - common)

            one, other = holding_links(len(ids), similar)
            yield _links([(ids[a], ids[b]) for a, b in zip(one, other, strict=True)])

    def compared(placed: DataFrame) -> DataFrame:
        # the wanted rows grow with the collection: always merged, never broadcast
        named = placed.join(wanted.select("set_id", "named", "mark"), "set_id").hint("merge")
        texts = (docs.select("doc_id", "text").join(
            named, F.col("doc_id").eqNullSafe(F.col("named")) & (F.xxhash64("text") == F.col("mark")))
            .dropDuplicates(["set_id"]))
        return (texts.select("meets", "set_id", "text").mapInArrow(
                    shingle, "meets array<long>, set_id long, shingles binary")
                .select(F.explode("meets").alias("pair"), "set_id", "shingles")
                .repartition("pair").sortWithinPartitions("pair", "set_id")
                .mapInArrow(compare, "a long, b long").distinct())

    members = wanted.withColumn("first", F.col("component"))
    return links_in_groups(members, "component", members.where(F.col("size") > SET_BLOCK), SET_BLOCK, compared)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near-duplicates of every document.

    Words are compared with A-Z in lower case.  Two documents are linked when
    their common shingles are at least ``percent`` per cent of all their
    shingles; groups are connected by links.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (the row that
    stays; of rows repeated with their id only one).  Null texts and texts
    without words have no shingles and stay alone.
    """
    signed = staged(signatures(docs, width), "text-signatures")
    classes = staged(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark", "n_shingles", "bits", "keys"))
        .alias("one")).select("set_id", "one.*"), "shingle-sets")
    groups = connected_components(likely_links(classes, percent))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    wanted = staged(groups.join(sizes, "component").join(classes, F.col("node") == classes["set_id"])
                    .select("component", "size", "set_id", F.col("doc_id").alias("named"), "mark"), "likely-groups")
    linked = connected_components(confirmed_links(docs, wanted, width, percent))
    placed = signed.select("doc_id", "n_shingles", "set_id", "row").join(
        linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("component", "set_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    firsts = staged(placed.where("group is not null").groupBy("group").agg(first, F.count("*").alias("rows"))
                    .where("rows > 1").select(F.col("group").alias("of_group"), "first"), "group-firsts")
    alone = F.col("of_group").isNull()
    return placed.join(firsts, F.col("group") == F.col("of_group"), "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with the first row of every group of near-duplicates, all columns unchanged."""
    numbered = numbered_rows(docs)
    groups = near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), of_document("text").alias("text")),
                             width, percent)
    return without_rows(numbered, groups.where(~F.col("kept")).select(F.col("doc_id").alias(ROW)))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among the documents under ``base`` by shingles of four words."""
    return near_duplicates(read_table(spark, base, "documents"), width=4)
