"""Language identification with one Bloom filter for all languages.

Each cell of the filter holds one bit for each language. Looking up an n-gram
therefore gives all languages that it is typical of at once, and a text's
language is the one with the most hits, less those expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import stored
from tablelens.llm.tokens import CHUNK_BYTES, chunks, mix, text_bytes

#: Documents from which the filter is learned, about; they are drawn by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
#: Of each language at least so many are read, or all, so that rare languages are learned, too.
LEAST_DOCUMENTS = 1_000
#: An n-gram is typical of a language if it is this common there, against the language where it is most common.
TYPICAL = 0.3
LEAST_COUNT = 3
CELLS = 1 << 21
UNDETERMINED = "und"

_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(128)] + [True] * 128)


def ngrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes in the texts, as integers, and where each text's runs start and end.

    Anything between letters counts as one space. ``data`` is in lower case.
    """
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    text = np.where(letter, data, np.uint8(32))[kept].astype(np.uint32)
    bounds = np.concatenate([[0], np.cumsum(kept)])[ends]
    if len(text) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
    grams = text[:-3] << 24 | text[1:-2] << 16 | text[2:-1] << 8 | text[3:]
    inside = np.ones(len(grams), bool)
    for back in (1, 2, 3):  # runs that reach into the next text
        at = bounds[1:-1] - back
        inside[at[(at >= 0) & (at < len(grams))]] = False
    return grams[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, len(grams))]


@dataclass(frozen=True)
class LanguageFilter:
    """``cells``: a bit for each of ``languages``, in as many rows as these need; ``chance``: how often each is hit by an n-gram that it lacks."""

    languages: tuple[str, ...]
    cells: np.ndarray
    chance: np.ndarray

    @staticmethod
    def _places(grams: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(grams.astype(np.uint64) + np.uint64(1))
        return (mixed & np.uint64(cells - 1)).astype(np.int64), (mixed >> np.uint64(40) & np.uint64(cells - 1)).astype(np.int64)

    @classmethod
    def build(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]], cells: int = CELLS) -> LanguageFilter:
        """``counts``: by language, sorted n-grams and how often each occurs."""
        languages = tuple(sorted(counts))
        grams = np.unique(np.concatenate([np.zeros(0, np.uint32), *(counts[x][0] for x in languages)]))
        share = np.zeros((len(languages), len(grams)))
        for i, x in enumerate(languages):
            found, n = counts[x]
            share[i, np.searchsorted(grams, found)] = np.where(n >= LEAST_COUNT, n, 0) / max(1, n.sum())
        typical = (share > 0) & (share >= TYPICAL * share.max(axis=0, initial=0))
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        bits = 8 * np.dtype(kind).itemsize
        table = np.zeros((-(-len(languages) // bits), cells), kind)
        full = np.zeros(len(languages))
        for i in range(len(languages)):
            row, bit = table[i // bits], kind(i % bits)
            for places in cls._places(grams[typical[i]], cells):
                row[places] |= kind(1) << bit
            full[i] = (row >> bit & kind(1)).mean()
        return cls(languages, table, full**2)

    def hits(self, grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """By text and language, the share of n-grams that are typical of it, corrected for chance."""
        first, second = self._places(grams, self.cells.shape[1])
        bits = 8 * self.cells.itemsize
        n = np.maximum(1, np.diff(ends))
        out = np.zeros((len(ends) - 1, len(self.languages)))
        for i, chance in enumerate(self.chance):
            if i % bits == 0:
                found = self.cells[i // bits][first] & self.cells[i // bits][second]
            total = np.concatenate([[0], np.cumsum(found >> found.dtype.type(i % bits) & found.dtype.type(1), dtype=np.int64)])
            out[:, i] = np.maximum(0, (np.diff(total[ends]) / n - chance) / (1 - chance))
        return out


def _prepared(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.lower(F.coalesce("text", F.lit(""))).alias("text"))


def learn_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageFilter:
    """A filter from ``docs`` (doc_id, text, lang); rows without a lang are left out.

    It reads about ``documents`` of them, whole, drawn by a hash of doc_id, and
    more of languages that would have less than ``LEAST_DOCUMENTS`` there; a
    smaller table is read in full.
    """
    labelled = docs.where("lang is not null")
    of_language = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    total = of_language.agg(F.sum("n")).first()[0] or 1
    share = F.greatest(F.lit(documents / total), LEAST_DOCUMENTS / F.col("n"))
    chance = F.pmod(F.xxhash64(F.lit("languages"), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    drawn = labelled.join(stored(of_language.select("lang", share.alias("share")), "language-shares"), "lang").where(chance < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in sorted(set(languages)):
                found = []
                for row in np.flatnonzero(languages == language):
                    piece = data[ends[row] : ends[row + 1]]
                    found.append(ngrams(piece, np.array([0, len(piece)]))[0])
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language]), pa.array([grams.tobytes()]), pa.array([n.astype(np.int64).tobytes()])], ["lang", "grams", "n"]
                )

    def add(table: pa.Table) -> pa.Table:
        grams = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["grams"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["n"]])
        distinct, where = np.unique(grams, return_inverse=True)
        total = np.bincount(where, counts, len(distinct)).astype(np.int64)
        return pa.table({"lang": table["lang"][:1], "grams": pa.array([distinct.tobytes()]), "n": pa.array([total.tobytes()])})

    schema = "lang string, grams binary, n binary"
    rows = _prepared(drawn, "lang").mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect()
    return LanguageFilter.build({r["lang"]: (np.frombuffer(r["grams"], np.uint32), np.frombuffer(r["n"], np.int64)) for r in rows})


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The language of each whole text of ``docs`` (doc_id, text), one row for each of its rows.

    Null texts and texts without a letter are ``und`` with score 0. Ties go to
    the language whose code sorts first. Other columns are ignored.

    Returns doc_id, lang_pred and score, the share (0 to 1) of the text's
    n-grams that are typical of the language, corrected for chance.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for low, high in chunks(ends, CHUNK_BYTES) if model.languages else ():
                hits = model.hits(*ngrams(data[ends[low] : ends[high]], ends[low : high + 1] - ends[low]))
                best[low:high], score[low:high] = hits.argmax(axis=1), hits.max(axis=1)
            wordless = ~np.array(batch.column("has_letter").to_pylist(), bool)
            best[wordless], score[wordless] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    texts = _prepared(docs, "doc_id").withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    return texts.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
