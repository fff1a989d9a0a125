"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a vector; the product of two terms' vectors is
what their meeting in one text adds. An insult can so weigh more next to the
mention of a group than both do alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.tokens import PUNCTUATION, batches_of_words

#: Hashed terms; labelled documents from which the model is learned, about; terms that it keeps.
BUCKETS = 1 << 20
TRAINING_DOCUMENTS = 20_000
TERMS = 1024
#: A term is kept only if this many training documents have it.
LEAST_DOCUMENTS = 5
FACTORS = 4
STEPS, RATE, PENALTY = 400, 0.05, 0.0003
#: Besides words, their first bytes are terms, for inflected forms and compounds.
STEM_BYTES = 6
#: The score of every text when no labelled document is given.
UNTAUGHT = 0.05
#: Scores from here on count as toxic.
THRESHOLD = 0.3


@dataclass(frozen=True)
class FactorizationMachine:
    """``place`` gives each hashed term's row in ``weights`` and ``factors``, or -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """The probabilities of ``n`` texts; text ``rows[i]`` holds term ``terms[i]``, each pair once."""
        return _sigmoid(_margin(self.bias, self.weights, self.factors, rows, terms, n)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margin(bias: float, weights: np.ndarray, factors: np.ndarray, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The scores before the sigmoid, and the sum of each text's vectors."""
    sums = np.stack([np.bincount(rows, f[terms], n) for f in factors.T], axis=1)
    squares = np.bincount(rows, (factors**2).sum(axis=1)[terms], n)
    return bias + np.bincount(rows, weights[terms], n) + ((sums**2).sum(axis=1) - squares) / 2, sums


def fit(documents: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """A model from the distinct hashed terms of each document and its label, 0 or 1.

    Of the terms in at least ``LEAST_DOCUMENTS`` documents, those whose share of
    positive labels is the least likely by chance are kept.
    """
    n, labels = len(documents), np.asarray(labels, float)
    rows = np.repeat(np.arange(n), [len(d) for d in documents])
    terms = np.concatenate([np.zeros(0, np.int64), *documents]).astype(np.int64)
    rate = (labels.sum() + 1) / (n + 2) if n else UNTAUGHT
    seen, positive = np.bincount(terms, minlength=BUCKETS), np.bincount(terms, labels[rows], BUCKETS)
    surprise = np.where(seen >= LEAST_DOCUMENTS, np.abs(positive - rate * seen) / np.sqrt(rate * (1 - rate) * np.maximum(1, seen)), 0)
    kept = np.argsort(-surprise, kind="stable")[:TERMS]
    kept = kept[surprise[kept] > 3]
    place = np.full(BUCKETS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    inside = place[terms] >= 0
    rows, terms = rows[inside], place[terms[inside]]

    random = np.random.RandomState(0)
    values = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(kept)), random.normal(0, 0.01, (len(kept), FACTORS))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        bias, weights, factors = values
        margin, sums = _margin(bias[0], weights, factors, rows, terms, n)
        error = (_sigmoid(margin) - labels) / max(1, n)
        own = np.bincount(terms, error[rows], len(kept))
        pulls = np.stack([np.bincount(terms, error[rows] * s[rows], len(kept)) for s in sums.T], axis=1) - own[:, None] * factors
        for i, slope in enumerate((np.array([error.sum()]), own + PENALTY * weights, pulls + PENALTY * factors)):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            values[i] = values[i] - RATE * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(place, float(values[0][0]), values[1], values[2])


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, rows from 0, hashed terms) for a column, piece by piece; terms may repeat."""
    for words, stems in zip(batches_of_words(texts, PUNCTUATION), batches_of_words(texts, PUNCTUATION, STEM_BYTES), strict=True):
        low, high, hashes, ends = words
        rows = np.repeat(np.arange(high - low), np.diff(ends))
        yield low, high, np.tile(rows, 2), (np.concatenate([hashes, stems[2]]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    It reads about ``documents`` labelled rows, drawn by a hash of doc_id, with
    their whole texts; fewer are all read. Rows without a label are left out.
    Without any label all texts score ``UNTAUGHT``.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("__toxic"))
    share = min(1.0, documents / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(10**15)) < round(share * 10**15))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for low, high, rows, found in _terms(batch.column("text")):
                rows, found = np.divmod(np.unique(rows * BUCKETS + found), BUCKETS)
                out += [x.astype(np.int32).tobytes() for x in np.split(found, np.searchsorted(rows, np.arange(1, high - low)))]
            yield pa.RecordBatch.from_arrays([batch.column("__toxic"), pa.array(out, pa.binary())], ["toxic", "terms"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").drop("doc_id")  # about ``documents`` rows
    rows = texts.select("__toxic", "text").mapInArrow(terms, "toxic int, terms binary").collect()
    rows.sort(key=lambda r: (r["toxic"], bytes(r["terms"])))  # the same model whatever the order of the tasks
    return fit([np.frombuffer(r["terms"], np.int32) for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The toxicity of each whole text of ``docs`` (doc_id, text), one row for each of its rows.

    Null and empty texts get the score of a text without known terms. Other
    columns are ignored. Returns doc_id, score (0 to 1) and predicted (1 from
    ``THRESHOLD`` on).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = np.zeros(len(batch))
            for low, high, rows, found in _terms(batch.column("text")):
                terms = model.place[found]
                known = terms >= 0
                pairs = np.unique(rows[known] * len(model.weights) + terms[known])
                out[low:high] = model.scores(*np.divmod(pairs, max(1, len(model.weights))), high - low)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out), pa.array((out >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, f"doc_id {kind}, score double, predicted int")
