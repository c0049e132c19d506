"""Quality scores from a factorisation machine.

Features of a text are its hashed words, statistics of its structure (shares
of capitals, digits, symbols, line ends, repeated words, words said twice in a row) and what is
known of it as a whole (its length).  Besides a weight for each feature the
model has a short vector per feature; the products of all pairs of vectors are
summed in linear time as half the difference between the square of the sum and
the sum of the squares.  It is trained with numpy on a bounded sample of
labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.labelled import held_out, passes, score_texts, training_sample
from netcadastre.llm.words import ragged_ranges, text_bytes, word_hashes
from netcadastre.sources.tables import read_table

BUCKETS = 1 << 15
FACTORS = 6
EPOCHS, STEPS = 6, 560
BATCH = 64
RATE = 0.05
SHRINK = 1e-4
PREDICTED_FROM = 0.7

#: Kinds of bytes: 0 other letters, 1 capitals, 2 digits, 3 blanks, 4 line ends, 5 sentence marks, 6 symbols.
_KINDS = np.zeros(256, np.uint8)
for _byte in range(128):
    _sign = chr(_byte)
    _KINDS[_byte] = (1 if _sign.isupper() else 0 if _sign.isalpha() else 2 if _sign.isdigit() else 4 if _sign == "\n"
                     else 3 if _sign.isspace() else 5 if _sign in ".,;:'\"-()?" else 6)
KINDS = 7
STATISTICS = KINDS + 6


@dataclass
class Features:
    """Sparse rows: of text i, the entries bounds[i] to bounds[i + 1]."""
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, texts: np.ndarray) -> Features:
        lengths = np.diff(self.bounds)[texts]
        entries = ragged_ranges(self.bounds[texts], lengths)
        return Features(self.columns[entries], self.values[entries], np.concatenate([[0], np.cumsum(lengths)]))


def byte_shares(texts: pa.Array) -> np.ndarray:
    """Share of every kind of byte in each text."""
    data, starts = text_bytes(texts)
    lengths = np.diff(starts)
    shares = np.zeros((len(lengths), KINDS))
    filled = np.flatnonzero(lengths)
    if len(filled):
        kinds = _KINDS[data]
        for kind in range(1, KINDS):
            shares[filled, kind] = np.add.reduceat(kinds == kind, starts[filled], dtype=np.int64) / lengths[filled]
        shares[filled, 0] = 1 - shares[filled].sum(axis=1)
    return shares


def text_features(texts: pa.Array) -> Features:
    """Words weighed by the logarithm of their count, then the statistics; every text has the latter."""
    hashes, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    text_of_word = np.repeat(np.arange(len(lengths)), lengths)
    keys, counts = np.unique(text_of_word * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    owner, columns = keys // BUCKETS, keys % BUCKETS
    distinct = np.bincount(owner, minlength=len(lengths))
    values = (1 + np.log(counts)) / np.sqrt(np.maximum(distinct, 1))[owner]
    total = np.diff(text_bytes(texts)[1])
    again = (hashes[1:] == hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])
    repeats = np.concatenate([[0, 0], np.cumsum(again)])[:len(hashes) + 1]
    stutter = (repeats[bounds[1:]] - repeats[bounds[:-1]]) / np.maximum(lengths, 1)
    statistics = np.column_stack([
        3 * byte_shares(texts),
        1 - distinct / np.maximum(lengths, 1),
        3 * stutter,
        stutter > 0.05,
        np.log1p(total) / 10,
        np.minimum(total / np.maximum(lengths, 1) / 10, 5),
        lengths == 0])
    sizes = distinct + STATISTICS
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = Features(np.empty(starts[-1], np.int64), np.empty(starts[-1], np.float32), starts)
    words = ragged_ranges(starts[:-1], distinct)
    out.columns[words], out.values[words] = columns, values
    last = starts[1:, None] - STATISTICS + np.arange(STATISTICS)
    out.columns[last], out.values[last] = BUCKETS + np.arange(STATISTICS), statistics
    return out


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The value before the logistic function, and the sum of weighted vectors of each text."""
        starts = x.bounds[:-1]
        weighed = self.factors[x.columns] * x.values[:, None]
        sums = np.add.reduceat(weighed, starts, axis=0)
        squares = np.add.reduceat(np.einsum("nk,nk->n", weighed, weighed), starts)
        linear = np.add.reduceat(self.weights[x.columns] * x.values, starts)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def score(self, texts: pa.Array) -> np.ndarray:
        return logistic(self.margins(text_features(texts))[0])


def train(x: Features, labels: np.ndarray, seed: int = 1) -> FactorisationMachine:
    """Fit with adaptive gradient steps; both kinds of labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    size = BUCKETS + STATISTICS
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                                 rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    if labels.min(initial=1) == labels.max(initial=0):
        model.factors[:] = 0
        return model
    model.bias = 0.0
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    squares_w, squares_v, squares_b = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(passes(len(labels), EPOCHS, STEPS, BATCH)):
        order = rng.permutation(len(labels))
        for first in range(0, len(order), BATCH):
            texts = order[first:first + BATCH]
            part = x.take(texts)
            margins, sums = model.margins(part)
            error = ((logistic(margins) - labels[texts]) * importance[texts] / len(texts)).astype(np.float32)
            owner = np.repeat(np.arange(len(texts)), np.diff(part.bounds))
            columns, place = np.unique(part.columns, return_inverse=True)
            pull = error[owner] * part.values
            to_weights = np.bincount(place, pull, len(columns)) + SHRINK * model.weights[columns]
            old = model.factors[part.columns]
            each = pull[:, None] * (sums[owner] - old * part.values[:, None])
            to_factors = np.stack([np.bincount(place, each[:, k], len(columns)) for k in range(FACTORS)], axis=1)
            to_factors += SHRINK * model.factors[columns]
            squares_w[columns] += to_weights ** 2
            squares_v[columns] += to_factors ** 2
            squares_b += float(error.sum()) ** 2
            model.weights[columns] -= RATE * to_weights / np.sqrt(squares_w[columns])
            model.factors[columns] -= RATE * to_factors / np.sqrt(squares_v[columns])
            model.bias -= RATE * float(error.sum()) / squares_b ** 0.5
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    sample = training_sample(docs, labels, "quality").toArrow()
    if sample.num_rows == 0:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + STATISTICS, np.float32),
                                    np.zeros((BUCKETS + STATISTICS, FACTORS), np.float32))
    return train(text_features(sample.column("text")), np.asarray(sample.column("label").to_pylist(), np.float32))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every whole text.

    Returns doc_id, held_out (its label took no part in training), score (0 to
    1, higher: better) and predicted (1 from 0.7 on).  Null and empty texts get
    the score of a text without words.  Without labels every score is 0.5;
    with labels of one kind only, nearly that label.
    """
    scored = score_texts(docs, fit_quality(docs, labels).score, ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score the documents under ``base`` with a model trained on its labels."""
    return score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
