"""A word bigram model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of words and writes them as sorted arrays of
hashes and ids to the shared folder. Workers map these files into memory, so a
model larger than a worker's memory still scores text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import local_file, shared_folder, write_bytes
from tablelens.llm.tokens import WHITE_SPACE, batches_of_words

#: Stands for the end of a text, and before its first word.
END = np.uint64(0)
#: Text bytes for each file of the model, about.
PART_BYTES = 16 << 20
#: Tokens that a task gathers before it adds them up.
GATHERED = 2_000_000
LARGEST_COUNT = (1 << 32) - 1


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes as in :func:`batches_of_words`, with ``END`` after each text."""
    for low, high, words, ends in batches_of_words(texts, WHITE_SPACE):
        yield low, high, np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; ``END`` closes a text and so also stands before the next."""
    return np.concatenate([tokens[-1:], tokens[:-1]])


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


_BLOCKS = "part int, keys binary, counts binary"


def _blocks(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row for each part, of sorted ``keys`` whose parts ascend with them.

    Counts take 32 bits; a key with a larger one stands several times, and readers add its counts up.
    """
    times = np.maximum(1, -(-counts // LARGEST_COUNT))
    if (times > 1).any():
        again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        keys, part, counts = (np.repeat(x, times) for x in (keys, part, counts))
        counts = np.minimum(counts - again * LARGEST_COUNT, LARGEST_COUNT)
    parts, first = np.unique(part, return_index=True)
    bounds = [*first, len(keys)]
    slices = [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array([keys[s].tobytes() for s in slices], pa.binary()), pa.array([counts[s].astype(np.uint32).tobytes() for s in slices], pa.binary())],
        ["part", "keys", "counts"],
    )


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]]
    return _added(np.concatenate(keys), np.concatenate(counts).astype(np.int64))


class SortedParts:
    """Sorted 64-bit keys in several files, each with columns of values beside them, mapped into memory."""

    def __init__(self, folder: str, name: str, sizes: tuple[int, ...], columns: dict[str, type]) -> None:
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self._maps: dict[str, list[np.ndarray]] = {}
        for column, kind in {"keys": np.uint64, **columns}.items():
            self._maps[column] = []
            for part, size in enumerate(sizes):
                if not size:
                    self._maps[column].append(np.zeros(0, kind))
                    continue
                path, copied = local_file(f"{folder}/{name}-{column}-{part}")
                self._maps[column].append(np.memmap(path, kind, "r", shape=(size,)))
                if copied:
                    os.unlink(path)  # the mapping keeps the content

    def places(self, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The place of each of the sorted ``keys`` among all keys, or -1. ``part`` says in which file each would be."""
        out = np.full(len(keys), -1, np.int64)
        bounds = np.searchsorted(part, np.arange(len(self.offsets)))
        for i, own in enumerate(self._maps["keys"]):
            some = keys[bounds[i] : bounds[i + 1]]
            if len(some) and len(own):
                at = np.searchsorted(own, some)
                found = own[np.minimum(at, len(own) - 1)] == some
                out[bounds[i] : bounds[i + 1]] = np.where(found, at + self.offsets[i], -1)
        return out

    def values(self, column: str, places: np.ndarray) -> np.ndarray:
        """The column's values at ascending ``places``, all of which exist."""
        bounds = np.searchsorted(places, self.offsets)
        return np.concatenate([own[places[a:b] - start] for own, start, a, b in zip(self._maps[column], self.offsets, bounds, bounds[1:], strict=False)])


@dataclass(frozen=True)
class BigramModel:
    """Where the arrays are, their sizes, and the figures that scoring needs.

    ``tokens``: all training tokens. ``discounts``: what words and pairs that
    occur once, twice, or three times and more give up. ``unseen``: the share
    of probability that single words so leave to all words alike.
    """

    folder: str
    parts: int
    words: tuple[int, ...]
    pairs: tuple[int, ...]
    tokens: int
    kinds_of_pairs: int
    unseen: float
    word_discounts: tuple[float, float, float]
    pair_discounts: tuple[float, float, float]

    @property
    def vocabulary(self) -> int:
        return sum(self.words)

    def word_part(self, hashes: np.ndarray) -> np.ndarray:
        """The file of each word; it ascends with the hash."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def id_part(self, ids: np.ndarray) -> np.ndarray:
        """The file of all pairs in which these words stand first."""
        return np.searchsorted(np.cumsum(self.words), ids, "right")


@lru_cache(maxsize=2)
def _words(model: BigramModel, continued: bool) -> SortedParts:
    return SortedParts(model.folder, "words", model.words, {"counts": np.int64} | ({"before": np.int64, "rest": np.float64} if continued else {}))


@lru_cache(maxsize=1)
def _pairs(model: BigramModel) -> SortedParts:
    return SortedParts(model.folder, "pairs", model.pairs, {"counts": np.int64})


def _ids(model: BigramModel, words: SortedParts, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct ids in order, or -1 once for unknown words; where each token is among them)."""
    distinct, where = np.unique(tokens, return_inverse=True)
    return words.places(distinct, model.word_part(distinct)), where


def discounts(counts_of_counts: np.ndarray) -> tuple[float, float, float]:
    """The three discounts from how many items occur once to four times; halves where too few do."""
    n = np.asarray(counts_of_counts, float)
    if (n <= 0).any():
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    found = (k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3))
    return tuple(float(min(max(d, 0.1), k + 0.9)) for k, d in enumerate(found))


def discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    """What is taken from each of ``counts``."""
    return np.where(counts > 0, np.array([0.0, *by])[np.minimum(counts, 3)], 0)


def train(docs: DataFrame) -> BigramModel:
    """Count all words and pairs in the texts of ``docs`` (text) and write the model to the shared folder.

    Words are what stands between ASCII white space, with A-Z in lower case; a
    null text is empty. An empty table gives a model without words, by which
    every text is certain.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, parts = shared_folder(spark, "language-model"), max(8, -(-size // PART_BYTES))
    model = BigramModel(folder, parts, (), (), 0, 0, 1.0, (0.5,) * 3, (0.5,) * 3)

    def summed(batches: Iterator[pa.RecordBatch], keys_of, part_of) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [], [], 0
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column("text")):
                keys.append(keys_of(tokens))
                waiting += len(tokens)
                if waiting >= GATHERED:
                    found, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield _blocks(found, n, part_of(found))
                    keys, waiting = [], 0
        if keys:
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            yield _blocks(found, n, part_of(found))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed(batches, lambda tokens: tokens, model.word_part)

    def write_words(table: pa.Table) -> pa.Table:
        keys, counts = _read(table)
        part = table["part"][0].as_py()
        write_bytes(f"{folder}/words-keys-{part}", keys)
        write_bytes(f"{folder}/words-counts-{part}", counts)
        return pa.table({"part": pa.array([part], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())]})

    rows = texts.mapInArrow(count_words, _BLOCKS).groupBy("part").applyInArrow(write_words, "part int, n long, total long").collect()
    sizes = {r["part"]: r["n"] for r in rows}
    words = tuple(sizes.get(i, 0) for i in range(parts))
    if sum(words) > 1 << 32:
        raise ValueError(f"the texts have {sum(words)} distinct words; pairs of words hold ids up to 2**32")
    model = BigramModel(folder, parts, words, (), sum(r["total"] for r in rows), 0, 1.0, (0.5,) * 3, (0.5,) * 3)

    # Pairs are first gathered by their second word, which gives how many words stand before each word.
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys(tokens: np.ndarray) -> np.ndarray:
            places, where = _ids(model, _words(model, False), tokens)
            ids = places[where].astype(np.uint64)
            return ids << np.uint64(32) | _before(ids)

        yield from summed(batches, keys, lambda keys: model.id_part((keys >> np.uint64(32)).astype(np.int64)))

    def count_before(table: pa.Table) -> pa.Table:
        keys, counts = _read(table)
        part = table["part"][0].as_py()
        start = sum(words[:part])
        before = np.bincount((keys >> np.uint64(32)).astype(np.int64) - start, minlength=words[part]).astype(np.int64)
        write_bytes(f"{folder}/words-before-{part}", before)
        turned, n = _added(keys << np.uint64(32) | keys >> np.uint64(32), counts)
        blocks = pa.Table.from_batches([_blocks(turned, n, model.id_part((turned >> np.uint64(32)).astype(np.int64)))])
        # One row more, with part -1, for the figures of this part.
        figures = np.array([len(keys), *(np.sum(counts == k) for k in range(1, 5)), *(np.sum(before == k) for k in range(1, 5))], np.uint64)
        return pa.concat_tables([blocks, pa.table({"part": pa.array([-1], pa.int32()), "keys": pa.array([figures.tobytes()], pa.binary()), "counts": pa.array([b""], pa.binary())})])

    gathered = texts.mapInArrow(count_pairs, _BLOCKS).groupBy("part").applyInArrow(count_before, _BLOCKS)
    gathered.write.parquet(f"{folder}/pairs")
    gathered = spark.read.schema(_BLOCKS).parquet(f"{folder}/pairs")
    figures = np.sum([np.zeros(9, np.uint64), *(np.frombuffer(r["keys"], np.uint64) for r in gathered.where("part = -1").collect())], axis=0)
    word_discounts, pair_discounts = discounts(figures[5:]), discounts(figures[1:5])
    once, twice = int(figures[5]), int(figures[6])
    given_up = np.dot(word_discounts, (once, twice, sum(words) - once - twice))
    unseen = float(given_up) / int(figures[0]) if figures[0] else 1.0

    def write_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        blocks = table.filter(pa.array([bool(len(x.as_buffer())) for x in table["counts"]]))
        keys, counts = _read(blocks) if blocks.num_rows else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if len(keys):
            write_bytes(f"{folder}/pairs-keys-{part}", keys)
            write_bytes(f"{folder}/pairs-counts-{part}", counts)
        own = _words(model, False).values("counts", np.arange(words[part]) + sum(words[:part]))
        kept = np.bincount((keys >> np.uint64(32)).astype(np.int64) - sum(words[:part]), counts - discounted(counts, pair_discounts), words[part])
        write_bytes(f"{folder}/words-rest-{part}", 1 - kept / np.maximum(1, own))
        return pa.table({"part": pa.array([part], pa.int32()), "n": [len(keys)]})

    every = spark.createDataFrame([(i, b"", b"") for i in range(parts) if words[i]], _BLOCKS)
    rows = gathered.where("part >= 0").unionByName(every).groupBy("part").applyInArrow(write_pairs, "part int, n long").collect()
    sizes = {r["part"]: r["n"] for r in rows}
    return BigramModel(folder, parts, words, tuple(sizes.get(i, 0) for i in range(parts)), model.tokens, int(figures[0]), unseen, word_discounts, pair_discounts)


def log_probabilities(model: BigramModel, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(training count, log10 probability after the token before it) of each token; the texts each end with ``END``."""
    words = _words(model, True)
    places, where = _ids(model, words, tokens)
    known = places >= 0
    counts, before, rest = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64), np.ones(len(places))
    counts[known], before[known], rest[known] = (words.values(c, places[known]) for c in ("counts", "before", "rest"))
    # A word alone: by how many words stand before it, and what these give up spread over all words and one unknown.
    pairs_kinds = max(1, model.kinds_of_pairs)
    alone = (before - discounted(before, model.word_discounts)) / pairs_kinds
    alone += model.unseen / (model.vocabulary + 1)

    previous = _before(where)
    keys = places[previous].astype(np.uint64) << np.uint64(32) | places[where].astype(np.uint64)
    both = np.flatnonzero(known[previous] & known[where])
    distinct, back = np.unique(keys[both], return_inverse=True)
    pairs = _pairs(model)
    at = pairs.places(distinct, model.id_part((distinct >> np.uint64(32)).astype(np.int64)))
    seen = np.zeros(len(distinct), np.int64)
    seen[at >= 0] = pairs.values("counts", at[at >= 0])
    direct = np.zeros(len(tokens))
    direct[both] = (seen - discounted(seen, model.pair_discounts))[back] / np.maximum(1, counts[previous[both]])
    return counts[where], np.log10(direct + rest[previous] * alone[where])


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """The probability of each whole text of ``docs`` (doc_id, text), one row for each of its rows.

    A null text is empty and consists of its end alone. Unknown words share the
    probability of one. Other columns are ignored. Returns doc_id, n_tokens
    (words and the end), n_known (those in the training texts), train_tokens,
    base_score (log10 probability by single words with one added to each count),
    score (log10 probability by the model) and perplexity.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, out = np.zeros((2, len(batch)), np.int64), np.zeros((2, len(batch)))
            for low, high, tokens, ends in _tokens(batch.column("text")):
                counts, scores = log_probabilities(model, tokens)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                n[0, low:high], n[1, low:high] = np.diff(ends), np.add.reduceat(counts > 0, ends[:-1], dtype=np.int64)
                out[0, low:high], out[1, low:high] = np.add.reduceat(base, ends[:-1]), np.add.reduceat(scores, ends[:-1])
            columns = [batch.column("doc_id"), n[0], n[1], np.full(len(batch), model.tokens), *out, 10 ** np.minimum(300, -out[1] / np.maximum(1, n[0]))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    )
