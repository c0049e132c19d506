"""Hashes of words and word windows, computed with numpy over Arrow text columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  No Python object is made per word: word hashes come
from prefix sums over the column's bytes, window hashes from prefix sums over
the word hashes.  Texts are worked through in slices of bounded size, cut only
at white space, so memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BLOCK_BYTES = 8 << 20

_CHECK_SEED = np.uint64(0xD1B54A32D192ED03)
_rng = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: bytes that end a word when punctuation does not belong to words: all of ASCII but letters and digits
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, SLICE_BYTES)
_DOWN = _powers(_BASE_INVERSE, SLICE_BYTES)


def power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= SLICE_BYTES:
        return _UP, _DOWN
    return _powers(_BASE, count), _powers(_BASE_INVERSE, count)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset where each text starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize)
    starts = starts.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def text_blocks(batches, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that no block holds more than ``max_bytes`` of text, single texts apart."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, starts = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(starts, starts[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def _slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about SLICE_BYTES that end after white space."""
    low = 0
    while low < len(data):
        high = min(low + SLICE_BYTES, len(data))
        if high < len(data):
            gaps = np.flatnonzero(_SPACE[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
            else:
                while high < len(data):
                    gaps = np.flatnonzero(_SPACE[data[high:high + SLICE_BYTES]])
                    if len(gaps):
                        high += int(gaps[0]) + 1
                        break
                    high = min(high + SLICE_BYTES, len(data))
        yield low, high
        low = high


def word_spans(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never runs over the end of its text."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    opens[edges] = inside[edges]
    closes = inside
    closes[:-1] &= breaks[data[1:]]
    ends = edges[edges > 0] - 1
    closes[ends] = ~breaks[data[ends]]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_hashes(column: pa.Array, lower: bool = False,
                breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and where each text's words start.

    ``lower`` treats the letters A-Z as a-z; ``breaks`` tells the bytes between words.
    Equal words have equal hashes; the chance that two given different words
    share one is about 2**-60.
    """
    (hashes,), bounds = _hash_words(column, lower, breaks, [None])
    return hashes, bounds


def word_and_stem_hashes(column: pa.Array, stem_bytes: int, lower: bool = True,
                         breaks: np.ndarray = PUNCTUATION) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word and of its first bytes, and where each text's words start."""
    (hashes, stems), bounds = _hash_words(column, lower, breaks, [None, stem_bytes])
    return hashes, stems, bounds


def _hash_words(column: pa.Array, lower: bool, breaks: np.ndarray,
                lengths: list[int | None]) -> tuple[list[np.ndarray], np.ndarray]:
    data, starts = text_bytes(column)
    codes = _LOWER_CODES if lower else _BYTE_CODES
    found: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in lengths]
    firsts = [np.zeros(0, np.int64)]
    for low, high in _slices(data):
        part = data[low:high]
        up, down = power_tables(len(part))
        inner = starts[np.searchsorted(starts, low):np.searchsorted(starts, high)] - low
        opens, closes = word_spans(part, np.append(inner, len(part)), breaks)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        before, back = sums[opens], down[opens]
        for hashes, length in zip(found, lengths, strict=True):
            ends = closes if length is None else np.minimum(closes, opens + length)
            hashes.append(mix((sums[ends] - before) * back))
        firsts.append(opens + low)
    return [np.concatenate(h) for h in found], np.searchsorted(np.concatenate(firsts), starts)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by its first word.

    Runs over the end of a text are included; ``window_starts`` tells which count.
    """
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes *= _BASE
        hashes += words[step:step + count]
    return mix(hashes)


def window_checks(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A second, independent hash (32 bits) of the windows that begin at the given words."""
    words = mix(words ^ _CHECK_SEED)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes *= _BASE
        hashes += words[starts + step]
    return (mix(hashes) >> np.uint64(32)).astype(np.uint32)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Word positions at which a window lies within one text."""
    lengths = np.maximum(np.diff(bounds) - width + 1, 0)
    return ragged_ranges(bounds[:-1], lengths)


def ragged_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges [first, first + length) one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(firsts - before, lengths)
