"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents above a third of a sequence can share one only in pairs, so these are
matched first, largest with the largest partner that fits; smaller documents
then go where the least room is left. All pieces of one length are alike, so
the plan works on the number of pieces of each length, and its size depends on
the length of a sequence, not on the number of documents.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelens.llm.storage import stored

CAPACITY = 1024
END_OF_TEXT = 2
#: tiktoken runs out of stack on several times as much white space in a row.
LONG_SPACE = 100_000
#: How byte-level BPE cuts text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """The byte-level BPE tokenizer in a ``tokenizers`` file, run by tiktoken, which gives the same ids in a fifth of the time."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        # The file writes each byte as a printable character: itself, or for the others the next one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in word): i for word, i in self._tokenizer.get_vocab().items() if word not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian 32-bit integers."""
        slow = self._special.search(text) or len(text) >= LONG_SPACE and self._long_space.search(text)
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids if slow else self._fast.encode_ordinary(text)
        return np.array(ids, "<u4")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_of_text: int = END_OF_TEXT) -> DataFrame:
    """The pieces of each document of ``docs`` (doc_id, text): ids of the whole text and ``end_of_text``, cut to ``capacity``.

    Only the first piece of a document that is cut may be shorter. A null text
    is empty and gives one piece of one id. ``tokenizer_path`` must be readable
    on every worker.

    Returns doc_id, piece (from 0), start (ids before it), length, ids_crc32 (of its ids as little-endian 32-bit integers).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_of_text], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.concatenate([tokenizer.encode(text.as_py() or ""), end])
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    out.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
            columns += [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def packing_plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """How to pack ``counts[length]`` pieces of each length: (number of sequences, lengths in each) for each kind of sequence."""
    left = Counter({length: n for length, n in counts.items() if n})
    #: By the room left: kinds of sequence that can still take a piece.
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at >= 0 and (large[at] != longest or left[longest] > 1):
            partner = large[at]
            n = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            lengths = (longest, partner)
        else:
            n, lengths = left[longest], (longest,)
        left.subtract({length: n * k for length, k in Counter(lengths).items()})
        open_[capacity - sum(lengths)].append((n, lengths))
        large = [length for length in large if left[length]]

    rooms = sorted(open_)
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, n, lengths = capacity, -(-left[length] // (capacity // length)), ()
            else:
                room = rooms[at]
                n, lengths = open_[room].pop()
                if not open_[room]:
                    del rooms[at], open_[room]
            each = min(room // length, left[length])
            filled = min(n, left[length] // each)
            left[length] -= filled * each
            for some, new in ((filled, lengths + (length,) * each), (n - filled if lengths else 0, lengths)):
                if some:
                    rest = capacity - sum(new)
                    if rest not in open_:
                        insort(rooms, rest)
                    open_[rest].append((some, new))
    return [kind for room in sorted(open_) for kind in open_[room]]


def pack(pieces: DataFrame, capacity: int = CAPACITY, ranges: int | None = None) -> DataFrame:
    """``pieces`` (doc_id, piece, length from 1 to ``capacity``) with sequence_id and offset, gapless from 0.

    ``pieces`` must read the same each time, as a stored table does. The pieces
    of one length are numbered within ``ranges`` hashed parts, so that no task
    holds a length as a whole. An empty table gives an empty result. Columns
    named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.drop("sequence_id", "offset").withColumn("__part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(ranges)))
    parts = pieces.groupBy("length", "__part").agg(F.count("*").alias("__n"))
    before = parts.withColumn("__before", F.sum("__n").over(Window.partitionBy("length").orderBy("__part")) - F.col("__n")).drop("__n")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("__n").alias("n")).collect()}  # one row for each length at most

    slots, used, sequence = [], Counter(), 0
    for n, lengths in packing_plan(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    slots = spark.createDataFrame(slots, "length long, __low long, __high long, __sequence long, offset long")

    order = Window.partitionBy("length", "__part").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("__rank", F.row_number().over(order)).join(before, ["length", "__part"]).withColumn("__rank", F.col("__rank") - 1 + F.col("__before"))
    a, b = numbered.alias("a"), F.broadcast(slots).alias("b")  # its rows depend on the capacity alone
    joined = a.join(b, (F.col("a.length") == F.col("b.length")) & (F.col("a.__rank") >= F.col("b.__low")) & (F.col("a.__rank") < F.col("b.__high")))
    columns = [F.col(f"a.{c}") for c in pieces.columns if c != "__part"]
    return joined.select(*columns, (F.col("b.__sequence") + F.col("a.__rank") - F.col("b.__low")).alias("sequence_id"), F.col("b.offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """All documents of ``docs`` (doc_id, text) tokenised and packed; see :func:`token_pieces` and :func:`pack`."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity), "token-pieces"), capacity)
