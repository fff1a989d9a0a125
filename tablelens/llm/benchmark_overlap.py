"""Benchmark passages in documents, found by spaced seeds that tolerate changed words.

A seed is a mask of words that count and words that don't. Masked hashes of
every place in the documents are joined with those of the benchmark; around
each hit, document and benchmark item are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import stored
from tablelens.llm.tokens import PUNCTUATION, batches_of_words, mix

#: 1: the word counts; 0: any word may stand there. Each of these masks needs 6 equal words.
MASKS = ("111111", "1101011001", "1011010011", "110010100101")
#: Further masks for items of fewer than ``PASSAGE_WORDS`` words, where one changed word leaves no 6 in a row.
SHORT_MASKS = ("110011", "101101")
#: A passage has this many words at least, or is the whole item, which then needs ``LEAST_WORDS``.
PASSAGE_WORDS = 13
LEAST_WORDS = 6
#: The share of a passage's words that must be equal.
EQUAL = 0.8
#: The filter of benchmark seeds has 2 to the power of these limits in bits: 32 MB at most, whatever the benchmark.
LEAST_BITS, MOST_BITS = 16, 28


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The masked hash of each place where the mask fits into ``words``."""
    places = len(words) - len(mask) + 1
    if places <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(places, int(mask, 2), np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + places]
    return mix(total)


def passage(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest stretch of ``item`` (first word, end, equal words) that stands ``shift`` words later in ``words``.

    It starts and ends with equal words, ``EQUAL`` of its words are equal, and
    it has ``PASSAGE_WORDS`` or is all of a shorter item.
    """
    low, high = max(0, -shift), min(len(item), len(words) - shift)
    same = item[low:high] == words[low + shift : high + shift]
    at = np.flatnonzero(same)
    if not len(at):
        return None
    # With f(i) = equal words before i - EQUAL * i, a stretch from i to j qualifies if f(j) >= f(i).
    equal = np.concatenate([[0], np.cumsum(same)])
    first = 1000 * equal[at] - round(1000 * EQUAL) * at
    last = 1000 * equal[at + 1] - round(1000 * EQUAL) * (at + 1)
    lowest = np.minimum.accumulate(first)  # the first start that is low enough for each end
    start = at[np.searchsorted(-lowest, -last, "left").clip(0, len(at) - 1)]
    length = np.where(start <= at, at + 1 - start, 0)
    best = int(np.argmax(length))
    if length[best] < min(PASSAGE_WORDS, len(item)):
        return None
    a, b = int(start[best]), int(at[best]) + 1
    return low + a, low + b, int(equal[b] - equal[a])


def _as_lists(texts: Sequence[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *(len(t) for t in texts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*texts, np.zeros(0, np.uint64)]).view(np.int64)))


def _words(lists: pa.Array) -> list[np.ndarray]:
    """The word hashes of each row of a column of lists."""
    flat, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *lists.value_lengths().to_pylist()])
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def _items(benchmark: DataFrame) -> DataFrame:
    """item (a number), item_id, words (hashes) of the benchmark texts with ``LEAST_WORDS`` words or more."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, ends in batches_of_words(batch.column("text"), PUNCTUATION):
                part = batch.slice(low, high - low).select(["item", "item_id"])
                yield pa.RecordBatch.from_arrays([*part.columns, _as_lists([words[a:b] for a, b in zip(ends, ends[1:])])], ["item", "item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    texts = benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(split, f"item long, item_id {kind}, words array<long>").where(F.size("words") >= LEAST_WORDS), "benchmark-items")


def _item_seeds(items: DataFrame) -> DataFrame:
    """seed, item, place, length (words of the item) for each place of a mask in each item."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column("item").to_pylist(), _words(batch.column("words"))):
                for mask in MASKS + SHORT_MASKS if len(words) < PASSAGE_WORDS else MASKS:
                    found = seeds(words, mask).view(np.int64)
                    columns = found, np.full(len(found), item), np.arange(len(found), dtype=np.int32), np.full(len(found), len(words), np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "item", "place", "length"])

    return stored(items.select("item", "words").mapInArrow(index, "seed long, item long, place int, length int"), "benchmark-seeds")


def _document_seeds(texts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """doc_id, seed, at for the places of ``texts`` whose seed the benchmark may have.

    A filter with one bit for each seed's first bits drops nearly all others
    before they leave their task. It only saves work: the join decides.
    """
    found = item_seeds.agg(F.count("*").alias("n"), F.min("length").alias("shortest")).first()
    bits = min(MOST_BITS, max(LEAST_BITS, int(found.n).bit_length() + 6))
    masks = MASKS + SHORT_MASKS if (found.shortest or PASSAGE_WORDS) < PASSAGE_WORDS else MASKS
    bucket = F.shiftrightunsigned("seed", 64 - bits)
    marked = item_seeds.select(bucket.alias("bucket")).groupBy(F.shiftright("bucket", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bucket & 63 as int)))").alias("bits"))
    table = marked.toArrow()
    shared = texts.sparkSession.sparkContext.broadcast((table["at"].to_numpy(), table["bits"].to_numpy().view(np.uint64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(1 << (bits - 6), np.uint64)
        marks[shared.value[0]] = shared.value[1]
        for batch in batches:
            for low, _, words, ends in batches_of_words(batch.column("text"), PUNCTUATION):
                for mask in masks:
                    found = seeds(words, mask)
                    bucket = found >> np.uint64(64 - bits)
                    at = np.flatnonzero((marks[(bucket >> np.uint64(6)).astype(np.int64)] >> (bucket & np.uint64(63))) & np.uint64(1))
                    row = np.searchsorted(ends, at, "right") - 1
                    inside = at + len(mask) <= ends[row + 1]
                    at, row = at[inside], row[inside]
                    columns = [batch.column("doc_id").take(pa.array(low + row)), pa.array(found[at].view(np.int64)), pa.array((at - ends[row]).astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "seed", "at"])

    return texts.mapInArrow(search, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, seed long, at int")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in the whole texts of ``docs`` (doc_id, text).

    Words are compared without case or punctuation. Passages have 13 words or
    more, of which four in five are equal; items of 6 to 12 words must stand
    there whole, with as many changes, and shorter, empty and null ones match
    nothing. The longest passage for each document and item is returned:
    doc_id, item_id, first_word, n_words, n_equal. Texts with one doc_id, also
    null, count as one document; repeated items give repeated rows.

    The seeds find every passage of up to 14 words and, with the most changes
    allowed, 97% of those of 15 words, 99% of 16 and more of longer ones.

    Seeds of documents and benchmark are joined in Spark. Documents with a hit
    are then read again, and only the words beside each hit go to its item.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    items = _items(benchmark)
    item_seeds = _item_seeds(items)
    hits = (
        _document_seeds(texts, item_seeds)
        .join(item_seeds, "seed")
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.collect_set(F.struct("item", (F.col("at") - F.col("place")).alias("shift"), "length")).alias("hits"))
    )

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("hits").to_pylist()
            for low, high, words, ends in batches_of_words(batch.column("text"), PUNCTUATION):
                for row in range(low, high):
                    text = words[ends[row - low] : ends[row - low + 1]]
                    for first in range(0, len(found[row]), 1000):
                        part = found[row][first : first + 1000]
                        slices = _as_lists([text[max(0, h["shift"]) : max(0, h["shift"] + h["length"])] for h in part])
                        ids = batch.column("doc_id").take(pa.array([row] * len(part)))
                        numbers = pa.array([h["item"] for h in part], pa.int64()), pa.array([h["shift"] for h in part], pa.int32())
                        yield pa.RecordBatch.from_arrays([ids, *numbers, slices], ["doc_id", "item", "shift", "beside"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (shift, text, item) in enumerate(zip(batch.column("shift").to_pylist(), _words(batch.column("beside")), _words(batch.column("words")))):
                if stretch := passage(text, item, min(0, shift)):
                    rows.append(row)
                    found.append((stretch[0] + shift, stretch[1] - stretch[0], stretch[2]))
            part = batch.select(["doc_id", "item", "item_id"]).take(pa.array(rows, pa.int64()))
            numbers = [pa.array([f[i] for f in found], pa.int32()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*part.columns, *numbers], ["doc_id", "item", "item_id", "first_word", "n_words", "n_equal"])

    item_kind = items.schema["item_id"].dataType.simpleString()
    return (
        texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .select("doc_id", "text", "hits")
        .mapInArrow(beside, f"doc_id {kind}, item long, shift int, beside array<long>")
        .join(items, "item")
        .select("doc_id", "item", "item_id", "shift", "beside", "words")
        .mapInArrow(compare, f"doc_id {kind}, item long, item_id {item_kind}, first_word int, n_words int, n_equal int")
        .groupBy("doc_id", "item", "item_id")
        .agg(F.max(F.struct("n_words", (-F.col("first_word")).alias("before"), "n_equal")).alias("longest"))
        .select("doc_id", "item_id", (-F.col("longest.before")).alias("first_word"), "longest.n_words", "longest.n_equal")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with their columns. Rows without a doc_id stay."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
