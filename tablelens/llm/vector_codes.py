"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the
sum of their components. For vectors of w components the squared distance is
at least the squared gap between their sums over w, so the search starts at
the entry whose sum is next to the part's own and moves outward on both sides;
a side ends where that bound exceeds the best distance so far.

All arithmetic is on integers (1024 to a unit), so codes and codebooks do not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablelens.llm.storage import stored

UNIT = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components beyond this are not finite for our purposes: squared distances would not fit into 64 bits.
LARGEST = float(1 << 15)
#: Vectors compared at once in a task.
BLOCK = 4096


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]`` holds the entries of part p as rows of integers."""

    entries: tuple[np.ndarray, ...]

    @property
    def width(self) -> int:
        return self.entries[0].shape[1]

    def sha256(self) -> str:
        """A digest of all components in decimal, by part, entry and position, separated by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel().tolist()).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``: the nearest row of ``book`` (of equals the first) and the squared distance."""
    sums = book.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, book = sums[order], book[order]
    own, width = parts.sum(axis=1), book.shape[1]
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(book))
    right = np.searchsorted(sums, own)
    sides = [(np.arange(len(parts)), right, 1), (np.arange(len(parts)), right - 1, -1)]
    while sides:
        further = []
        for rows, at, step in sides:
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            gap = (sums[at] - own[rows]).astype(float)
            # The margin covers rounding: it can only make the search go on for longer.
            near = gap * gap <= best[rows] * (width * (1 + 1e-9))
            rows, at = rows[near], at[near]
            if not len(rows):
                continue
            apart = parts[rows] - book[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            entry = order[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            further.append((rows, at + step, step))
        sides = further
    return found, best


def _integers(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """A column of vectors as integers, shaped (rows, parts, width); missing last components are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    whole = np.zeros((len(vectors), parts * width), np.int64)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    whole[np.repeat(np.arange(len(vectors)), lengths), column] = np.floor(values * UNIT)
    return whole.reshape(len(vectors), parts, width)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has components, all of them numbers within ``LARGEST``."""
    v = F.col("embedding")
    return vectors.where(
        (F.size(F.array_compact(v)) == F.size(v)) & (F.array_max(v) <= LARGEST) & (F.array_min(v) >= -LARGEST)
    )


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of ``entries`` entries for each of ``parts`` equal parts of the vectors; None without usable vectors.

    They start as the vectors with the smallest ids. In each round every part
    of every vector goes to its nearest entry, and each entry becomes the mean
    of its parts, rounded down; an entry without parts stays. Tasks add up
    their own rows, so one small row for each task and entry is shuffled and
    only the new codebooks reach the driver.
    """
    usable = usable_vectors(vectors).select("vec_id", "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    width = -(-longest // parts)
    first = usable.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    start = _integers(first, parts, width)
    books = Codebooks(tuple(start[:, p] for p in range(parts)))

    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, len(books.entries[0]), width), np.int64)
            counts = np.zeros((parts, len(books.entries[0])), np.int64)
            for _, whole in _blocks(batches, parts, width):
                for p, book in enumerate(books.entries):
                    entry, _ = nearest_entries(whole[:, p], book)
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    sums[p, used] += np.add.reduceat(whole[order, p], starts)
                    counts[p] += np.bincount(entry, minlength=len(book))
            p, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(p), pa.array(entry), pa.array(counts[p, entry]), pa.array(list(sums[p, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"],
            )

        added = usable.select("embedding").mapInArrow(totals, "part long, entry long, n long, sums array<long>")
        means = added.groupBy("part", "entry").agg(
            F.sum("n").alias("n"),
            F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width))).alias("sums"),
        )
        entries_now = [book.copy() for book in books.entries]
        for row in means.collect():
            entries_now[row.part][row.entry] = [int(total) // row.n for total in row.sums]
        books = Codebooks(tuple(entries_now))
    return books


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            piece = batch.slice(low, BLOCK)
            yield piece, _integers(piece["embedding"], parts, width)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, label, code and error of every usable vector.

    ``code`` has two hexadecimal digits for each part, ``error`` is the
    squared distance between the vector and what its code stands for.
    """
    parts, width = len(books.entries), books.width

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _blocks(batches, parts, width):
            found = [nearest_entries(whole[:, p], book) for p, book in enumerate(books.entries)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            errors = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(errors)], names)

    names = ["vec_id", "label", "code", "error"]
    rows = usable_vectors(vectors).select("vec_id", "label", "embedding")
    kinds = StructType([rows.schema["vec_id"], rows.schema["label"], StructField("code", StringType()), StructField("error", LongType())])
    return rows.mapInArrow(encoded, kinds)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Every usable vector of ``vectors`` (vec_id, embedding, label) as a code, with the error that it makes.

    Rows are left out whose vector is null or empty, or holds a null, a value
    that is not finite or one beyond ``LARGEST``. A vector shorter than the
    longest, or than a multiple of ``parts``, counts as if zeros followed.
    Repeated rows each get their row; other columns are ignored. With fewer
    vectors than ``entries``, the codebooks have one entry for each. No usable
    vectors give an empty result.

    Returns vec_id, code, error, label_error (the errors of all vectors with
    that label; null is a label too) and codebooks_sha256.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits for each part: use 1 to 256 entries")
    books = learn_codebooks(vectors, parts, entries, rounds)
    if books is None:
        empty = vectors.limit(0)
        return empty.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")), F.lit("").alias("codebooks_sha256"))
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    a, b = coded.alias("a"), by_label.alias("b")
    return a.join(b, F.col("a.label").eqNullSafe(F.col("b.label"))).select(
        "a.vec_id", "a.code", "a.error", "b.label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
