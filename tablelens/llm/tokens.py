"""Word hashes of whole Arrow columns of text, computed with NumPy.

A word's hash is a polynomial in its bytes modulo 2**64, taken from one
running sum over the column's bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits each depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _folded(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it separates words, and its 64-bit value with A-Z folded to a-z."""
    fold = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    return separates, mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[fold]


#: Words are what stands between ASCII white space.
WHITE_SPACE = _folded(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
PUNCTUATION = _folded(bytes(b for b in range(128) if not chr(b).isalnum()))

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base & _U64, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without copying, and where each text starts and ends.

    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def chunks(ends: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes each; a longer text is a range of its own."""
    low, n = 0, len(ends) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + size, "right")) - 1)
        yield low, high
        low = high


def word_hashes(data: np.ndarray, ends: np.ndarray, alphabet: tuple[np.ndarray, np.ndarray], length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts in order, and where each text's words start and end.

    With ``length``, only that many bytes of each word count.
    """
    separates, values = alphabet
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separates[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    bounds = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]  # a word ends where its text ends
    first[bounds] |= inside[bounds]
    last[bounds - 1] |= inside[bounds - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    if length:
        stops = np.minimum(stops, starts + length)
    powers, inverse = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts]), np.searchsorted(starts, ends)


def batches_of_words(texts: pa.Array, alphabet: tuple[np.ndarray, np.ndarray], length: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, word hashes, where each row's words start and end) for a column, piece by piece."""
    data, ends = text_bytes(texts)
    for low, high in chunks(ends):
        yield low, high, *word_hashes(data[ends[low] : ends[high]], ends[low : high + 1] - ends[low], alphabet, length)
