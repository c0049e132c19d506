"""Finding and collapsing passages that repeat themselves: the same words over and over.

A run is a longest stretch of words in which each word equals the one a period
before, three periods and 24 words long at least.  Periods are dealt with scale
by scale, each scale up to twice the last.  For every scale a text is cut into
overlapping tiles that are as long as eight of the scale's longest periods, and
each tile is solved on its own: from boundaries a shortest period apart it
compares the words behind a boundary with those one period further on, which is
the boundary's Z-function, and in the same way those before it.  Any run within
the tile covers a boundary and so shows up there.

Tiles overlap by three periods, so pieces of a run that several tiles have found
overlap by a period at least and are put together.  All of this happens where
the text is read, so no text is shuffled, however many of them have runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcadastre.llm.words import power_tables, text_blocks, word_hashes

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Shortest period of the second scale.  The first one has all periods below it.
FIRST_SCALE = 8
TILE_SCALES, OVERLAP_SCALES = 16, 6
BLOCK_BYTES = 2 << 20
COMPARED_AT_ONCE = 1 << 20
WHITE_SPACE = " \t\n\x0b\x0c\r"
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


class Passages:
    """Compares passages of a word sequence by hashes of any length."""

    def __init__(self, words: np.ndarray):
        up, self.down = power_tables(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:len(words)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.down[starts]

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on (or before them), up to ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            same = self.hashes(a - shift, middle) == self.hashes(b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def tiles(bounds: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the overlapping tiles of all texts that can hold a run of this scale."""
    length, step = TILE_SCALES * scale, (TILE_SCALES - OVERLAP_SCALES) * scale
    sizes = np.diff(bounds)
    texts = np.flatnonzero(sizes >= LEAST_WORDS if scale == FIRST_SCALE else sizes >= LEAST_PERIODS * scale)
    counts = 1 + np.maximum(0, -((length - sizes[texts]) // step))
    owner = np.repeat(texts, counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + number * step
    return starts, np.minimum(starts + length, bounds[owner + 1])


def _with_shortest_period(found: np.ndarray) -> np.ndarray:
    """Of sorted rows (start, end, period), the first of every stretch: it has the multiples of its period, too."""
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first]


def solve_tiles(passages: Passages, starts: np.ndarray, ends: np.ndarray, scale: int,
                periods: np.ndarray) -> Iterator[np.ndarray]:
    """(start, end, period) of the runs within each tile, for the periods of one scale."""
    whole = passages.hashes(np.arange(len(passages.sums) - scale), scale)
    counts = np.maximum((ends - starts - scale - periods[0]) // scale + 1, 0)
    tile = np.repeat(np.arange(len(starts)), counts)
    boundaries = starts[tile] + (np.arange(len(tile)) - np.repeat(np.cumsum(counts) - counts, counts)) * scale
    rows = max(1, COMPARED_AT_ONCE // len(periods))
    for low in range(0, len(boundaries), rows):
        at, of = boundaries[low:low + rows], tile[low:low + rows]
        further = np.minimum(at[:, None] + periods, len(whole) - 1)
        row, which = np.nonzero(whole[further] == whole[at][:, None])
        at, of, period = at[row], of[row], periods[which]
        inside = at + period + scale <= ends[of]
        at, of, period = at[inside], of[inside], period[inside]
        end = at + period + passages.common(at, at + period, ends[of] - at - period)
        start = at - passages.common(at, at + period, at - starts[of], backwards=True)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        yield _with_shortest_period(np.unique(np.stack([start, end, period], axis=1)[long], axis=0))


def run_pieces(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(start, end, period) of the runs in all tiles of all scales; several texts lie end to end."""
    found = [np.zeros((0, 3), np.int64)]
    longest = int(np.diff(bounds).max(initial=0))
    if longest >= LEAST_WORDS:
        passages = Passages(words)
        found.extend(solve_tiles(passages, *tiles(bounds, FIRST_SCALE), FIRST_SCALE, np.arange(1, FIRST_SCALE)))
        scale = FIRST_SCALE
        while LEAST_PERIODS * scale <= longest:
            found.extend(solve_tiles(passages, *tiles(bounds, scale), scale, np.arange(scale, 2 * scale)))
            scale *= 2
    return np.concatenate(found)


def stitched_runs(pieces: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end, period) of the whole runs from their pieces, by text, start and period, and the text of each."""
    start, end, period = pieces.T
    text = np.searchsorted(bounds, start, side="right") - 1
    order = np.lexsort((end, start, period, text))
    start, end, period, text = start[order], end[order], period[order], text[order]
    other = np.ones(len(start), bool)
    other[1:] = (text[1:] != text[:-1]) | (period[1:] != period[:-1])
    # ends rise from group to group by more than a text's length, so the running maximum starts anew in each
    raised = np.cumsum(other) * (int(bounds[-1]) + 1)
    reached = np.maximum.accumulate(end + raised) - raised
    other[1:] |= start[1:] > reached[:-1] - period[1:]
    first = np.flatnonzero(other)
    if len(first) == 0:
        return pieces, text
    runs = np.stack([start[first], np.maximum.reduceat(end, first), period[first]], axis=1)
    runs = _with_shortest_period(np.unique(runs, axis=0))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs, np.searchsorted(bounds, runs[:, 0], side="right") - 1


def _add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        words, bounds = word_hashes(block.column("text"))
        runs, text = stitched_runs(run_pieces(words, bounds), bounds)
        start, end, period = runs.T
        offsets = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays(
            [pa.array(start - bounds[text]), pa.array(period), pa.array(end - start)], ["start", "period", "length"])
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text"), pa.ListArray.from_arrays(pa.array(offsets), values)],
            ["doc_id", "text", "runs"])


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, also where ``use`` has it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(WHITE_SPACE)), "[ \\t-\\r]+")


def _kept_words(words: Column) -> Column:
    """``words`` outside the later periods of ``runs``."""
    gone = F.array_sort(F.transform("runs", lambda r: F.struct(
        (r["start"] + r["period"]).alias("low"), (r["start"] + r["length"]).alias("high"))))
    nothing = F.struct(F.array().cast("array<struct<low:bigint,high:bigint>>").alias("kept"), F.lit(0).cast("long").alias("at"))
    kept = F.aggregate(gone, nothing, lambda state, part: F.struct(
        F.when(part["low"] > state["at"], F.concat(state["kept"], F.array(F.struct(
            state["at"].alias("low"), part["low"].alias("high"))))).otherwise(state["kept"]).alias("kept"),
        F.greatest(state["at"], part["high"]).alias("at")))
    return computed_once(kept, lambda k: F.concat(
        F.flatten(F.transform(k["kept"], lambda part: F.slice(
            words, (part["low"] + 1).cast("int"), (part["high"] - part["low"]).cast("int")))),
        F.slice(words, (k["at"] + 1).cast("int"), F.size(words))))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs, and its text with only the first period of each.

    Returns doc_id, runs (start, period, length in words, by start; empty where
    there is none) and kept_text, the remaining words joined by blanks.  Words
    are separated by blanks, tabs and line ends; a null text has none.  A word
    stays only if no run has it behind its first period.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with_runs = docs.mapInArrow(_add_runs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, runs {RUNS}")
    words = words_of(F.col("text"))
    kept = F.when(F.size("runs") == 0, words).otherwise(computed_once(words, _kept_words))
    return with_runs.select("doc_id", "runs", F.array_join(kept, " ").alias("kept_text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, the one with the most repetitions, and digests of all runs and of the kept text."""
    best = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"))
