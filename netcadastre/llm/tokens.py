"""Token ids of whole text columns with a byte-level BPE tokenizer file.

Numpy splits the texts into pieces (a word with its blank, a number, a run of
signs), each different piece is encoded once, and numpy puts the ids together.
The result equals encoding text by text with the tokenizers library.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from netcadastre.llm.words import mix, power_tables, ragged_ranges, text_bytes

SPACE, LETTER, NUMBER, SIGN, UNSURE = range(5)
#: Code points of white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters that an apostrophe takes with it when they follow it directly.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
#: Pieces remembered before a block of texts adds its own.  Worker processes outlive their tasks and keep this memory.
POOL_LIMIT = 1 << 17


def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    by_first = {"L": LETTER, "N": NUMBER}
    for point in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(point))
        kinds[point] = UNSURE if category in ("Cn", "Cs") else by_first.get(category[0], SIGN)
    kinds[SPACES] = SPACE
    return kinds


def _byte_signs() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceEncoder:
    """Encodes text columns with the tokenizer in ``path`` (a tokenizers file
    with byte-level BPE, ids in merge order)."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        # ids are in merge order, so the vocabulary alone encodes single pieces, without the library's start-up per text
        signs = _byte_signs()
        self.pieces = tiktoken.Encoding("pieces", pat_str="(?s).+", special_tokens={}, mergeable_ranks={
            bytes(map(signs.__getitem__, word)): i for word, i in content["model"]["vocab"].items()
            if word not in self.special})
        #: The narrowest numbers that hold every id.
        largest = max([*content["model"]["vocab"].values(), *self.special.values()])
        self.id_type = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self.kinds = _character_kinds()
        self.codes = mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64)) | np.uint64(1)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts, self.sizes, self.filled = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        """Add the ids of new pieces to the pool."""
        encoded = list(map(self.pieces.encode_ordinary, pieces))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        count, total = len(self.known), int(sizes.sum())
        while self.filled + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + len(pieces) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.ids[self.filled:self.filled + total] = np.fromiter((i for e in encoded for i in e), np.uint32, total)
        self.sizes[count:count + len(pieces)] = sizes
        self.starts[count:count + len(pieces)] = self.filled + np.cumsum(sizes) - sizes
        self.filled += total
        self.known.update(zip(hashes, range(count, count + len(pieces)), strict=True))

    def piece_starts(self, points: np.ndarray, kinds: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where pieces start among the characters of texts laid end to end."""
        size = len(points)
        cut = np.ones(size + 1, bool)
        cut[1:size] = kinds[1:] != kinds[:-1]
        cut[text_starts] = True
        edge = np.zeros(size + 1, bool)
        edge[text_starts] = edge[size] = True
        # the last white space before a word stands alone; a blank goes with the word
        after = np.flatnonzero(cut[1:size] & (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:size]) + 1
        cut[after - 1] = True
        cut[after] = points[after - 1] != 32
        # an apostrophe at the start of a piece takes a short ending with it
        marks = np.flatnonzero((points == 39) & cut[:size])
        marks = marks[(marks + 1 < size)]
        marks = marks[~edge[marks + 1] & (kinds[np.minimum(marks + 1, size - 1)] == LETTER)]
        if len(marks):
            first = points[marks + 1]
            second = np.where((marks + 2 < size) & ~edge[np.minimum(marks + 2, size)],
                              points[np.minimum(marks + 2, size - 1)], 0)
            short = np.isin(first, [ord(c) for c in SHORT_ENDINGS])
            long = np.zeros(len(marks), bool)
            for one, two in LONG_ENDINGS:
                long |= (first == ord(one)) & (second == ord(two))
            cut[marks[short | long] + 1] = False
            cut[marks[short] + 2] = True
            cut[marks[long] + 2] = False
            cut[marks[long] + 3] = True
        return np.flatnonzero(cut[:size])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start (null: no ids)."""
        data, starts = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        raw = data.tobytes()
        text = raw.decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[starts]
        kinds = self.kinds[points]
        if (kinds == UNSURE).any() or any(word.encode() in raw for word in self.special):
            return self._one_by_one(texts)
        cuts = self.piece_starts(points, kinds, characters[:-1][characters[:-1] < len(points)])
        ends = np.append(cuts[1:], len(points))
        hashes = self._hash(points, cuts, ends)
        different, at, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > POOL_LIMIT:
            self._forget()
        keys = different.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            lows, highs = cuts[at[new]].tolist(), ends[at[new]].tolist()
            self._learn([keys[i] for i in new], [text[a:b] for a, b in zip(lows, highs, strict=True)])
        numbers = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[place]
        sizes = self.sizes[numbers]
        ids = self.ids[ragged_ranges(self.starts[numbers], sizes)]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ids, before[np.searchsorted(cuts, characters)]

    def _hash(self, points: np.ndarray, cuts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = power_tables(len(points))
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(self.codes[points] * up[:len(points)], out=sums[1:])
        return mix((sums[ends] - sums[cuts]) * down[cuts])

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            [t or "" for t in texts.to_pylist()], add_special_tokens=False)]
        return (np.concatenate([*found, np.zeros(0, np.uint32)]).astype(np.uint32),
                np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)]))


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so tasks profit from the pieces that earlier tasks met."""
    return PieceEncoder(path)
