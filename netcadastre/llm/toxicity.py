"""Toxicity scores from a convolutional text classifier.

Words are hashed into a table of embeddings, a word's vector being the sum of one
for the word and one for its first letters, which inflected forms and compounds
share.  Filters one, two and three words
wide slide over the whole text, the strongest response of each filter counts
(max pooling) and a logistic layer turns the responses into a score.  The model
is trained with numpy on a bounded sample of labelled documents.  The score
depends on the text alone; the threshold above which a document is rejected is
calibrated for each language on all labelled documents that the model has not
learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.llm.labelled import held_out, passes, score_texts, text_score, training_sample
from netcadastre.llm.words import ragged_ranges, word_and_stem_hashes
from netcadastre.session import staged
from netcadastre.sources.tables import read_table

BUCKETS = 1 << 17
STEM_BYTES = 4
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PADDING = max(WIDTHS) - 1
EPOCHS, STEPS = 4, 300
BATCH = 64
RATE = 0.1
CALIBRATION_SHARE = 5
#: Toxic and other texts that a threshold of its own needs at least.
CALIBRATION_TEXTS = 20
#: Steps of equal width in which scores are counted; a power of two, so that cuts between them are exact.
SCORE_BINS = 1 << 12
PREDICTED_FROM = 0.3
SLICE_WORDS = 1 << 16


def padded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows (word, stem) of all words, each text followed by empty rows, and where texts start."""
    hashes, stems, bounds = word_and_stem_hashes(texts, STEM_BYTES)
    lengths = np.diff(bounds)
    starts = np.concatenate([[0], np.cumsum(lengths + PADDING)])
    rows = np.full((2, starts[-1]), BUCKETS, np.int32)
    places = ragged_ranges(starts[:-1], lengths)
    rows[0, places] = (hashes % np.uint64(BUCKETS)).astype(np.int32)
    rows[1, places] = (stems % np.uint64(BUCKETS)).astype(np.int32)
    return rows, starts


@dataclass
class TextClassifier:
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float

    def responses(self) -> list[np.ndarray]:
        """What each embedding adds to the filters at their first, second and third place."""
        return [self.embeddings @ np.hstack([self.filters[w][place] for w in WIDTHS if w > place])
                for place in range(max(WIDTHS))]

    def pooled(self, rows: np.ndarray, starts: np.ndarray, responses: list[np.ndarray]) -> np.ndarray:
        """The strongest response of every filter in every text; 0 in a text without words."""
        texts = len(starts) - 1
        strongest = np.full((texts, len(self.weights)), -np.inf, np.float32)
        usable = rows.shape[1] - PADDING
        for low in range(0, usable, SLICE_WORDS):
            high = min(low + SLICE_WORDS, usable)
            first = int(np.searchsorted(starts, low, side="right")) - 1
            last = int(np.searchsorted(starts[:-1], high))
            found = np.take(responses[0], rows[0, low:high], axis=0)
            found += np.take(responses[0], rows[1, low:high], axis=0)
            for place in range(1, len(responses)):
                wider = found[:, place * FILTERS:]
                wider += np.take(responses[place], rows[0, low + place:high + place], axis=0)
                wider += np.take(responses[place], rows[1, low + place:high + place], axis=0)
            # windows that start behind a text's last word would read the next text
            found[rows[0, low:high] == BUCKETS] = -np.inf
            edges = np.maximum(starts[first:last] - low, 0)
            part = strongest[first:last]
            np.maximum(part, np.maximum.reduceat(found, edges, axis=0), out=part)
        strongest[np.diff(starts) <= PADDING] = 0
        return strongest

    def score(self, texts: pa.Array) -> np.ndarray:
        if not hasattr(self, "_responses"):
            self._responses = self.responses()
        rows, starts = padded_words(texts)
        return logistic(self.pooled(rows, starts, self._responses) @ self.weights + self.bias)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def train(rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 1) -> TextClassifier:
    """Fit the classifier with adaptive gradient steps; only the strongest places get a gradient."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[BUCKETS] = 0
    filters = {w: rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
    share = float(np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3))
    model = TextClassifier(embeddings, filters, weights, float(np.log(share / (1 - share))))
    if labels.min(initial=1) == labels.max(initial=0):
        model.weights = weights * 0
        return model
    squares = {"embeddings": np.full(len(embeddings), 1e-4, np.float32), "weights": np.full(len(weights), 1e-2),
               "bias": 1e-2, **{w: np.full(f.shape, 1e-2, np.float32) for w, f in filters.items()}}
    for _ in range(passes(len(labels), EPOCHS, STEPS, BATCH)):
        order = rng.permutation(len(labels))
        for first in range(0, len(order), BATCH):
            texts = order[first:first + BATCH]
            best = np.zeros((len(texts), len(weights)), np.int64)
            pool = np.zeros((len(texts), len(weights)), np.float32)
            for i, text in enumerate(texts):
                low, high = starts[text], starts[text + 1]
                vectors = embeddings[rows[0, low:high]] + embeddings[rows[1, low:high]]
                count = high - low - PADDING
                if count <= 0:
                    best[i] = low
                    continue
                for at, width in enumerate(WIDTHS):
                    found = vectors[:count] @ filters[width][0]
                    for step in range(1, width):
                        found += vectors[step:count + step] @ filters[width][step]
                    top = found.argmax(axis=0)
                    best[i, at * FILTERS:(at + 1) * FILTERS] = top + low
                    pool[i, at * FILTERS:(at + 1) * FILTERS] = found[top, np.arange(FILTERS)]
            error = (logistic(pool @ model.weights + model.bias) - labels[texts]).astype(np.float32)
            error /= len(texts)
            to_pool = error[:, None] * model.weights
            step_weights = error @ pool
            to_embeddings = np.zeros_like(embeddings)
            for at, width in enumerate(WIDTHS):
                part = slice(at * FILTERS, (at + 1) * FILTERS)
                change = np.zeros_like(filters[width])
                for step in range(width):
                    words, stems = rows[:, best[:, part] + step]
                    change[step] = np.einsum("bf,bfd->df", to_pool[:, part], embeddings[words] + embeddings[stems])
                    back = to_pool[:, part, None] * filters[width][step].T[None]
                    np.add.at(to_embeddings, words, back)
                    np.add.at(to_embeddings, stems, back)
                squares[width] += change ** 2
                filters[width] -= RATE * change / np.sqrt(squares[width])
            to_embeddings[BUCKETS] = 0
            touched = np.flatnonzero(to_embeddings.any(axis=1))
            squares["embeddings"][touched] += (to_embeddings[touched] ** 2).mean(axis=1)
            embeddings[touched] -= RATE * to_embeddings[touched] / np.sqrt(squares["embeddings"][touched])[:, None]
            squares["weights"] += step_weights ** 2
            model.weights = model.weights - (RATE * step_weights / np.sqrt(squares["weights"])).astype(np.float32)
            squares["bias"] += float(error.sum()) ** 2
            model.bias -= RATE * float(error.sum()) / squares["bias"] ** 0.5
    return model


def best_threshold(bins: np.ndarray, toxic: np.ndarray, others: np.ndarray, default: float = 0.5) -> float:
    """The cut with the best F1 on the given texts; of equally good cuts, the one nearest to ``default``.

    ``toxic`` and ``others`` count the texts of each kind in the score bins
    ``bins``.  Fewer than ``CALIBRATION_TEXTS`` of either kind say too little;
    then it is ``default``.
    """
    if min(toxic.sum(), others.sum()) < CALIBRATION_TEXTS:
        return default
    order = np.argsort(bins)
    ordered = bins[order]
    cuts = np.append((ordered[1:] + ordered[:-1] + 1) // 2 / SCORE_BINS, default)
    above = np.searchsorted(ordered, cuts * SCORE_BINS)
    hits = np.append(np.cumsum(toxic[order][::-1])[::-1], 0)[above]
    flagged = hits + np.append(np.cumsum(others[order][::-1])[::-1], 0)[above]
    f1 = 2 * hits / (flagged + toxic.sum())
    best = cuts[f1 >= f1.max() - 1e-9]
    return float(best[np.abs(best - default).argmin()])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[TextClassifier, DataFrame]:
    """The classifier and the labels (doc_id, toxic) that its thresholds can be calibrated on.

    These are all labels that are neither held out nor learned from.  A part of
    the sample is not learned from, so that few labels leave some as well.
    """
    sample = training_sample(docs, labels, "toxic").toArrow()
    learned = sample.filter(pa.array(np.arange(sample.num_rows) % CALIBRATION_SHARE != 0))
    rows, starts = padded_words(learned.column("text"))
    model = train(rows, starts, np.asarray(learned.column("label").to_pylist(), np.float32))
    known = docs.sparkSession.createDataFrame(learned.select(["doc_id"]))
    left = labels.where(~held_out(labels["doc_id"]) & labels["toxic"].isNotNull())
    return model, left.join(F.broadcast(known), "doc_id", "left_anti").select("doc_id", "toxic")


def calibrated_thresholds(scores: DataFrame, labels: DataFrame) -> dict[str | None, float]:
    """The threshold of every language, from all texts in ``scores`` (doc_id, lang, score) that ``labels`` judge.

    Languages with few labels of either kind are left out; they have that of
    all languages together, which stands under None.
    """
    toxic = F.col("toxic").cast("long")
    counts = staged(scores.join(labels, "doc_id")
                    .groupBy("lang", F.floor(F.col("score") * SCORE_BINS).alias("bin"))
                    .agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("others")), "toxicity-counts")
    enough = counts.groupBy("lang").agg(F.least(F.sum("toxic"), F.sum("others")).alias("least")).where(
        F.col("least") >= CALIBRATION_TEXTS)

    def columns(table: pa.Table) -> list[np.ndarray]:
        return [table.column(c).to_numpy() for c in ("bin", "toxic", "others")]

    overall = best_threshold(*columns(
        counts.groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")).toArrow()))
    own = counts.join(enough, "lang", "left_semi").toArrow()
    return {None: overall, **{language: best_threshold(*columns(own.filter(pc.equal(own.column("lang"), language))),
                                                       overall)
                              for language in own.column("lang").unique().to_pylist()}}


def language_threshold(thresholds: dict[str | None, float]) -> Column:
    """The threshold of the language in ``lang``; other languages have that of all together."""
    threshold = F.lit(thresholds[None])
    for language, value in thresholds.items():
        if language is not None:
            threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    return threshold


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts whose score reaches the threshold of their language.

    Texts are scored a second time once the thresholds are known: only scores
    leave the tasks, so that texts are never shuffled, however many are rejected.
    """
    model, judged = fit_toxicity(docs, labels)
    scores = staged(score_texts(docs, model.score, ["doc_id", "lang"]), "toxicity-scores")
    threshold = language_threshold(calibrated_thresholds(scores, judged))
    return docs.where(text_score(docs["text"], model.score) < threshold)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text.

    Returns doc_id, held_out (its label took no part in training), score (0 to
    1), predicted (1 from 0.3 on) and rejected (the score reaches the threshold
    of the document's language).  Null and empty texts get the score of a text
    without words.  Without usable labels every score is the share of toxic
    labels in the sample.
    """
    model, judged = fit_toxicity(docs, labels)
    scores = staged(score_texts(docs, model.score, ["doc_id", "lang"]), "toxicity-scores")
    threshold = language_threshold(calibrated_thresholds(scores, judged))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
        (F.col("score") >= threshold).alias("rejected"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score the documents under ``base`` with a classifier trained on its labels."""
    return score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
