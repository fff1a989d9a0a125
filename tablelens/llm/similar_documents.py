"""Documents that share four fifths of their word shingles, found without missing a pair.

Two sets of similar size that overlap so much differ in few elements. Cut the
universe of shingles into more segments than that, and some segment holds the
same shingles in both sets. Documents are therefore indexed by the shingles
they have in each segment. For some segments the index also holds each subset
with one shingle left out, which finds segments that differ in one shingle and
so makes up for two others; how many do is chosen by cost for each size.
Candidates are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.storage import stored, stored_alone
from tablelens.llm.tokens import WHITE_SPACE, batches_of_words, mix

SHINGLE_WORDS = 5
#: Sets are similar if 100 * intersection >= SIMILAR * union.
SIMILAR = 80
#: Each size band starts half as high again as the one before.
BAND_GROWTH = 1.5
#: One in so many documents of a size is expected to share a small subset by chance.
CHANCE = 100_000
#: A key that more sets have is common.
COMMON = 8
#: Columns of keys that are compared round by round.
SIZED = ("key", "set_id", "n_shingles", "largest")
#: Cells of the counts that rule out pairs before their sets are fetched, at least.
CELLS = 64
#: Larger sets have four times the cells, or 16 times and so on, so that each counts so many shingles at most, about.
CELL_SHINGLES = 8
#: Text bytes for each part of the index, about.
PART_BYTES = 8 << 20
#: Index entries that a task gathers before it passes them on.
GATHERED = 250_000
#: Bits of the filter that keeps documents nobody asked for from being shuffled; it takes 16 MB at most.
FILTER_BITS = 1 << 27


@lru_cache(maxsize=1)
def bands() -> np.ndarray:
    """The smallest set size in each band."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * BAND_GROWTH)))
    return np.array(sizes, np.int64)


@dataclass(frozen=True)
class Segments:
    """``count`` segments, of which the first ``loose`` also match with one shingle more or less.

    ``spare`` is how many of them may be empty in a document before it must
    index its empty ones as well.
    """

    count: int
    loose: int
    spare: int


def segments_for(band: int, documents: int) -> Segments | None:
    """The cheapest segments for pairs whose smaller set is in ``band``; None if such sets must be equal.

    Each key costs one, and so does each document that shares a small subset by
    chance. A pair differs in at most ``differ`` shingles; the weights of all
    segments, one each and two for loose ones, exceed that by ``spare``.
    """
    low, high = int(bands()[band]), int(bands()[band + 1]) - 1
    differ = (high + high * 100 // SIMILAR) * (100 - SIMILAR) // (100 + SIMILAR)
    if not differ:
        return None
    best = None
    for share in (0, 0.05, 0.1, 0.2, 0.4, 0.7, 1):
        count, spare = 1, 0
        while True:
            loose = round(share * count)
            empty = math.exp(-low / count)
            weak = (count + loose) * empty + loose * empty * low / count
            spare = math.ceil(weak + 3 * math.sqrt(weak)) if count > 1 else 0
            missing = differ + 1 + spare - count - loose
            if missing <= 0 or count > 4 * differ + 8:
                break
            count += max(1, missing // 4)
        if missing <= 0:
            cost = count + loose * (low / count) + documents / CHANCE * count * empty
            if best is None or cost < best[0]:
                best = (cost, Segments(count, loose, count + loose - differ - 1))
    return best[1] if best else Segments(differ + 1, 0, 0)


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's start and end.

    A text with fewer words than a shingle has them all as its one shingle.
    """
    n = np.diff(ends)
    row = np.repeat(np.arange(len(n)), n)
    left = ends[1:][row] - np.arange(len(words))  # words from here to the end of the text
    starts = (left >= SHINGLE_WORDS) | (left == n[row])
    total = np.minimum(left, SHINGLE_WORDS).astype(np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for i in range(SHINGLE_WORDS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, padded[i : i + len(words)], np.uint64(0))
    row, total = row[starts], mix(total[starts])
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
    return total[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def signatures(found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each set of shingles; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    total = sums[ends[1:]] - sums[ends[:-1]]
    return np.where(np.diff(ends) > 0, mix(total + np.diff(ends).astype(np.uint64)) | np.uint64(1), np.uint64(0))


def index_keys(found: np.ndarray, ends: np.ndarray, plans: dict[int, Segments]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, the row, band and room of each): two similar sets that differ have a key in common.

    A set is indexed with the segments of its own band and, for smaller
    partners, with those of the band below if these reach it. With each similar
    set it shares more than ``room`` keys of one of these bands.
    """
    sizes = np.diff(ends)
    own = np.searchsorted(bands(), sizes, "right") - 1
    least = np.searchsorted(bands(), -(-sizes * SIMILAR // 100), "right") - 1
    keys, rows, of_band, rooms = [], [], [], []
    for band, plan in plans.items():
        chosen = np.flatnonzero((sizes > 0) & (least <= band) & (band <= own))
        if not len(chosen):
            continue
        own_sizes = sizes[chosen]
        row = np.repeat(np.arange(len(chosen)), own_sizes)
        items = found[np.repeat(ends[chosen] - np.concatenate([[0], np.cumsum(own_sizes)[:-1]]), own_sizes) + np.arange(len(row))]
        segment = ((items >> np.uint64(32)) * np.uint64(plan.count) >> np.uint64(32)).astype(np.int64)
        cell, value = row * plan.count + segment, mix(items + np.uint64(band + 1))
        sums = np.zeros(len(chosen) * plan.count, np.uint64)
        np.add.at(sums, cell, value)
        held = np.bincount(cell, minlength=len(sums))
        salt = mix((np.arange(plan.count, dtype=np.uint64) << np.uint64(8)) + np.uint64(band + 1))

        loose = np.arange(len(sums)) % plan.count < plan.loose
        weak = np.where(held == 0, 1 + loose, (held == 1) & loose).reshape(len(chosen), -1).sum(axis=1)
        complete = np.repeat(weak > plan.spare, plan.count)  # such a set indexes its empty subsets too
        whole = np.flatnonzero((held > 0) | complete)
        keys.append(mix(sums[whole] + salt[whole % plan.count]))
        rows.append(chosen[whole // plan.count])
        less = np.flatnonzero((segment < plan.loose) & ((held[cell] > 1) | complete[cell]))
        keys.append(mix(sums[cell[less]] - value[less] + salt[segment[less]]))
        rows.append(chosen[row[less]])
        # A loose segment counts twice, so half as many keys are surely shared.
        room = np.maximum(0, plan.spare - weak) // (2 if plan.loose else 1)
        rooms.append(np.concatenate([room[whole // plan.count], room[row[less]]]))
        of_band.append(np.full(len(whole) + len(less), band))
    return np.concatenate([*keys, np.zeros(0, np.uint64)]), *(np.concatenate([*x, np.zeros(0, np.int64)]) for x in (rows, of_band, rooms))


def _shingled(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for low, high, words, ends in batches_of_words(texts, WHITE_SPACE):
        yield low, high, *shingles(words, ends)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, set_id and cells.

    ``set_id`` is equal for equal sets and 0 for none; ``cells`` says how many
    shingles fall into each of ``CELLS`` equal shares of the universe, or of
    more for larger sets.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, found, ends in _shingled(batch.column("text")):
                sizes = np.diff(ends)
                shares = CELLS << 2 * np.searchsorted(CELLS * CELL_SHINGLES << 2 * np.arange(20), sizes)
                first = np.concatenate([[0], np.cumsum(shares)])
                cell = np.repeat(first[:-1], sizes) + ((found & np.uint64(0xFFFFFFFF)) * np.repeat(shares, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                cells = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(np.bincount(cell, minlength=first[-1]).astype(np.int32)))
                columns = [batch.column("doc_id")[low:high], pa.array(sizes), pa.array(signatures(found, ends).view(np.int64)), cells]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "cells"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_id long, cells array<int>")


def _pack(keys: np.ndarray, sets: np.ndarray, bands_: np.ndarray, rooms: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part of the index: each set and band with its room and number of keys there, and 40 bits of each key."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.lexsort((bands_, sets, part))
    keys, sets, part, bands_, rooms = keys[order], sets[order], part[order], bands_[order], rooms[order]
    first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (sets[1:] != sets[:-1]) | (bands_[1:] != bands_[:-1])]))
    sizes = np.diff([*first, len(keys)])
    distinct, start = np.unique(part, return_index=True)
    of_keys, of_sets = [*start, len(keys)], [*np.searchsorted(first, start), len(first)]

    def cut(values: np.ndarray, bounds: list[int]) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())

    about = np.stack([sizes, bands_[first], np.minimum(rooms[first], 1 << 30)], axis=1).astype(np.uint32)
    low, high = keys.astype(np.uint32), (mix(keys) >> np.uint64(56)).astype(np.uint8)
    columns = [pa.array(distinct.astype(np.int32)), cut(sets[first], of_sets), cut(about, of_sets), cut(low, of_keys), cut(high, of_keys)]
    return pa.RecordBatch.from_arrays(columns, ["part", "sets", "about", "low", "high"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, the set of each, its band and room) of one part of the index."""
    sets, about, low, high = (
        np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
        for name, kind in (("sets", np.uint64), ("about", np.uint32), ("low", np.uint32), ("high", np.uint8))
    )
    about = about.reshape(-1, 3)
    return low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32), np.repeat(sets, about[:, 0]), np.repeat(about[:, 1:], about[:, 0], axis=0)


def shared_keys(docs: DataFrame, plans: dict[int, Segments], parts: int) -> DataFrame:
    """All index keys that two different sets have: key, set_id, n (of the key's sets), band and room.

    Keys travel in blocks, one for each part of the index and
    task, and are matched inside their part; keys of one set alone, nearly all,
    end there.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for _, _, found, ends in _shingled(batch.column("text")):
                keys, rows, band, room = index_keys(found, ends, plans)
                waiting.append((keys, signatures(found, ends)[rows], band, room))
                n += len(keys)
                if n >= GATHERED:
                    yield _pack(*map(np.concatenate, zip(*waiting, strict=True)), parts)
                    waiting, n = [], 0
        if n:
            yield _pack(*map(np.concatenate, zip(*waiting, strict=True)), parts)

    def match(table: pa.Table) -> pa.Table:
        keys, sets, about = _unpack(table)
        order = np.argsort(keys, kind="stable")
        keys, sets, about = keys[order], sets[order], about[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.repeat(np.minimum.reduceat(sets, first) != np.maximum.reduceat(sets, first), np.diff([*first, len(keys)]))
        keys, sets, about = keys[several], sets[several], about[several]
        order = np.lexsort((sets, keys))
        keys, sets, about = keys[order], sets[order], about[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        keys, sets, about = keys[new], sets[new], about[new]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        sizes = np.diff([*first, len(keys)])
        part = np.uint64(table["part"][0].as_py()) << np.uint64(40)
        columns = [(keys | part).view(np.int64), sets.view(np.int64), np.repeat(sizes, sizes).astype(np.int64), *about.T.astype(np.int32)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["key", "set_id", "n", "band", "room"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    blocks = texts.mapInArrow(index, "part int, sets binary, about binary, low binary, high binary").groupBy("part")
    return blocks.applyInArrow(match, "key long, set_id long, n long, band int, room int")


def _wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``docs`` whose doc_id is in ``wanted`` (doc_id).

    Few are, so a bitmap of their hashes drops nearly all others before texts
    are shuffled, however many ids there are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bitmap"))
    byte = F.conv(F.hex(F.expr("substring(bitmap, int(position div 8) + 1, 1)")), 16, 10).cast("int")
    placed = docs.select("*", bucket.alias("bucket"), position.alias("position")).join(F.broadcast(bitmaps), "bucket")
    return placed.where(F.getbit(byte, (F.col("position") % 8).cast("int")) == 1).select(*docs.columns).join(wanted, "doc_id", "left_semi")


def _shingle_arrays(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of each text of ``docs`` whose doc_id is in ``wanted``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found, ends in _shingled(batch.column("text")):
                sets = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(signatures(found, ends).view(np.int64)), sets], ["set_id", "shingles"])

    texts = _wanted(docs.select("doc_id", F.col("text").cast("string").alias("text")), wanted).select("text")
    return texts.mapInArrow(collect, "set_id long, shingles array<long>")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Each round links every node's neighbours to the smallest of them, so paths
    shorten by half and no node gathers its neighbours in one task.
    """
    links = stored(links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a != b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = links.join(smallest.withColumnRenamed("a", "b"), "b").selectExpr("a", "low AS b").union(smallest.selectExpr("a", "low AS b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").selectExpr("b AS a", "low AS b").union(least.selectExpr("a", "low AS b"))
        new = stored(small.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a != b").distinct(), "links")
        before, after = (x.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first() for x in (links, new))
        links = new
        if before == after:
            return links.selectExpr("a AS node", "b AS root")


def _linked(pairs: DataFrame, samples: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar; ``samples`` has a document for each set.

    Two sets differ in at least as many shingles as the counts in their cells.
    Only pairs that these don't rule out have their texts read again.
    """
    a, b = (samples.select(*(F.col(c).alias(f"{c}_{x}") for c in samples.columns)).withColumnRenamed(f"set_id_{x}", x) for x in "ab")
    # The larger of two sets can have four times the cells of the other; four of them then make one.
    alike = "if(size({0}) > size({1}), transform(sequence(0, size({0}) - 4, 4), i -> {0}[i] + {0}[i + 1] + {0}[i + 2] + {0}[i + 3]), {0})"
    differ = f"aggregate(zip_with({alike.format('cells_a', 'cells_b')}, {alike.format('cells_b', 'cells_a')}, (x, y) -> abs(x - y)), 0L, (x, y) -> x + y)"
    near = f"100 * least(n_shingles_a, n_shingles_b) >= {SIMILAR} * greatest(n_shingles_a, n_shingles_b)"
    few = f"{100 + SIMILAR} * {differ} <= {100 - SIMILAR} * (n_shingles_a + n_shingles_b)"
    likely = pairs.join(a, "a").join(b, "b").where(f"CASE WHEN {near} THEN {few} ELSE false END")
    likely = stored(likely.select("a", "b", "doc_id_a", "doc_id_b"), "likely-pairs")

    def sets(side: str, shingles: str) -> DataFrame:
        wanted = likely.select(F.col(f"doc_id_{side}").alias("doc_id")).distinct()
        return _shingle_arrays(docs, wanted).toDF(side, shingles)

    # Neither side is written: hubs are few, and the sets compared with them travel once.
    return (
        likely.select("a", "b").join(sets("a", "first"), "a").join(sets("b", "second"), "b")
        .where((100 + SIMILAR) * F.size(F.array_intersect("first", "second")) >= SIMILAR * (F.size("first") + F.size("second")))
        .select("a", "b")
    )


def _open(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """Those of ``keys`` (key, set_id and others) whose sets are not all in one group yet."""
    rooted = keys.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(*keys.columns, F.coalesce("root", "set_id").alias("root"))
    rooted = rooted.repartition("key")  # serves the sums and the join
    several = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    return stored(rooted.join(several, "key").select(*keys.columns), "open-keys")


def _needed(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """Open keys (key, set_id) of ``keys`` without the common ones of sets that have few of these.

    A set shares more than ``room`` keys with each similar set. If no more of
    its keys are common, a rarer one leads to each of them, too.
    """
    keys = _open(keys.select("key", "set_id", (F.col("n") > COMMON).alias("common"), "band", "room"), roots)
    few = keys.where("common").groupBy("set_id", "band").agg(F.count("*").alias("n"), F.max("room").alias("room")).where("n <= room").select("set_id", "band", F.lit(True).alias("common"))
    return _open(keys.join(few, ["set_id", "band", "common"], "left_anti").select("key", "set_id"), roots)


def _split_common(keys: DataFrame, samples: DataFrame, docs: DataFrame) -> DataFrame:
    """``keys`` (key, set_id) with the entries of common ones replaced by those of single shingles.

    Many sets can share small subsets, such as those of a passage, and yet
    differ. The sets with common keys are therefore indexed once more, by single
    shingles, from the rarest to the most common. Similar sets lack at most a
    fifth of each other's shingles, so the first one that they share stands
    among the first fifth of both, or right after it; no other is indexed.

    These entries carry n_shingles and ``largest``: two sets whose first common
    shingle this is need comparing only if neither is larger than the other's
    ``largest``. Both are null for other keys.
    """
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > COMMON)
    crowded = keys.join(common, "key").select("set_id").distinct()
    members = stored(samples.join(crowded, "set_id").select("set_id", "doc_id", "n_shingles"), "crowded-sets")
    single = _shingle_arrays(docs, members.select("doc_id").distinct()).select("set_id", F.explode("shingles").alias("key"))
    single = single.repartition("key").distinct()  # one shuffle serves this, the sums and the join
    several = single.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    of_set = Window.partitionBy("set_id")
    placed = (
        single.join(several, "key").join(members.drop("doc_id"), "set_id")
        # Shingles of one set alone come first.
        .withColumn("place", F.col("n_shingles") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("n", "key")))
        .where(100 * (F.col("place") - 1) <= (100 - SIMILAR) * F.col("n_shingles"))
    )
    # A set that shares no earlier shingle with this one has at most those from here on in common with it.
    largest = F.floor(((100 + SIMILAR) * (F.col("n_shingles") - F.col("place") + 1) - SIMILAR * F.col("n_shingles")) / SIMILAR)
    sized = stored_alone(placed.select("key", "set_id", "n_shingles", largest.alias("largest")), "first-shingles")
    limits = sized.groupBy("key").agg(F.min("n_shingles").alias("low"), F.max("largest").alias("high"))
    still = sized.join(limits, "key").where("largest >= low AND n_shingles <= high")
    return keys.join(common, "key", "left_anti").unionByName(still.select(*SIZED), allowMissingColumns=True)


def _hubs(keys: DataFrame, roots: DataFrame, samples: DataFrame, shares: int) -> DataFrame:
    """For each key the hubs of ``shares`` random shares of its sets, written once for all of them."""
    share = F.pmod(F.xxhash64("set_id", F.lit(shares)), F.lit(shares))
    hub = F.max(F.struct("rank", F.struct(*SIZED[1:]).alias("hub")))["hub"].alias("hub")
    return stored(_ranked(keys, roots, samples).groupBy("key", share.alias("share")).agg(hub).groupBy("key").agg(F.collect_list("hub").alias("hubs")), "hubs")


def _ranked(keys: DataFrame, roots: DataFrame, samples: DataFrame) -> DataFrame:
    """``keys`` with ``rank``: sets of small groups come first, then those that meet the most others."""
    sizes = roots.groupBy("root").agg(F.count("*").alias("n"))
    grouped = roots.join(sizes, "root").select(F.col("node").alias("set_id"), "n").union(sizes.select("root", "n"))
    rank = F.struct((-F.coalesce("n", F.lit(0))).alias("group"), "degree", "set_id").alias("rank")
    return keys.join(samples.select("set_id", "degree").join(grouped, "set_id", "left").select("set_id", rank), "set_id")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the group of similar documents it belongs to.

    Words are what stands between ASCII white space, with A-Z in lower case; a
    document's set holds its distinct runs of five words, or all words of a
    shorter text. Documents link when four fifths of their joint set are in
    both. Texts without words, null ones included, link with nothing. Other
    columns are ignored; an empty table gives an empty result.

    Equal sets are joined first, then each set with the one that leads most of
    its keys. Keys that many sets still share are cut into single shingles.
    Then, round by round, all sets with a key in common are compared with a few
    of them; sets that are already in one group need no comparison, so large
    groups take few. Rounds end when every pair
    with a common key is compared or in one group.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to, itself included.
    """
    rows = stored(shingle_sets(docs), "shingle-sets")
    band = F.expr(f"size(filter(array({', '.join(f'{b}L' for b in bands())}), b -> b <= n_shingles)) - 1")
    found = rows.where("set_id != 0").groupBy(band.alias("band")).agg(F.countDistinct("set_id").alias("n")).collect()  # one row for each band
    plans = {r["band"]: plan for r in found if (plan := segments_for(r["band"], r["n"]))}
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    keys = stored_alone(shared_keys(docs, plans, max(8, -(-size // PART_BYTES))), "shared-keys")

    degrees = keys.groupBy("set_id").agg(F.sum("n").alias("degree"))
    samples = rows.join(degrees, "set_id").groupBy("set_id", "degree").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("cells").alias("cells")
    )
    samples = stored(samples, "compared-samples")
    # First each set is compared with the one that is the hub of most of its keys, which joins most of each group.
    # Hubs are the sets that meet the most others, such as the text that many copies were made from.
    hub = F.max(F.struct("degree", "set_id"))["set_id"].alias("hub")
    hubs = keys.join(samples.select("set_id", "degree"), "set_id").groupBy("key").agg(hub)
    nearest = keys.join(hubs, "key").where("set_id != hub").groupBy("set_id").agg(F.mode("hub", True).alias("hub"))
    roots = connected(stored_alone(_linked(nearest.selectExpr("set_id AS a", "hub AS b"), samples, docs), "new-links"))
    keys, hubs_each = _open(_split_common(_needed(keys, roots), samples, docs), roots), 16
    while keys.limit(1).count():
        # Each key's sets are compared with the hub of each of ``hubs_each`` random shares of them. Hubs now are
        # sets outside the large groups: once these are done, the rest of a key's sets are in one group.
        hubs = _hubs(keys, roots, samples, hubs_each)
        # Which hubs can be similar depends on sizes alone, so this is settled once for all of a key's sets of one kind.
        kind = ["key", "n_shingles", "largest"]
        fits = F.expr("transform(filter(hubs, h -> h.largest IS NULL OR (n_shingles <= h.largest AND h.n_shingles <= largest)), h -> h.set_id)")
        fitting = keys.select(kind).distinct().join(hubs, "key").select(*kind, fits.alias("hubs")).where("size(hubs) > 0")
        a, b = keys.alias("a"), fitting.alias("b")
        met = a.join(b, (F.col("a.key") == F.col("b.key")) & F.col("a.n_shingles").eqNullSafe(F.col("b.n_shingles")) & F.col("a.largest").eqNullSafe(F.col("b.largest")))
        of_set = met.groupBy("set_id").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))  # most keys of a set have the same hubs
        pairs = of_set.select("set_id", F.explode("hubs").alias("hub")).where("set_id != hub").selectExpr("greatest(set_id, hub) AS a", "least(set_id, hub) AS b").distinct()
        a, b = roots.selectExpr("node AS a", "root AS root_a"), roots.selectExpr("node AS b", "root AS root_b")
        apart = pairs.join(a, "a", "left").join(b, "b", "left").where("NOT coalesce(coalesce(root_a, a) = coalesce(root_b, b), false)").select("a", "b")
        new = stored_alone(_linked(apart, samples, docs), "new-links")
        if new.limit(1).count():
            roots = connected(new.union(roots.selectExpr("node AS a", "root AS b")))
        # Hubs are done, and so is a key when the rest of its sets are in one group.
        keys, hubs_each = _open(keys.join(hubs.select("key", F.inline("hubs")), ["key", "set_id"], "left_anti"), roots), hubs_each * 4

    grouped = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.when(F.col("set_id") != 0, F.coalesce("root", "set_id"))
    )
    first = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return grouped.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def without_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of each group of similar ones, and its columns."""
    dropped = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
