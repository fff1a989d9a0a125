"""Shuffle documents uniformly into shards of exactly equal size.

Each partition permutes its own rows. How many of them go to each shard is
drawn beforehand, as a matrix with a row for each partition and a column for
each shard. The rows are then exchanged and permuted again within their shard.
So every order of all documents is equally likely, though no task sorts them
all.

In a uniform shuffle the matrix follows the multivariate hypergeometric law
with the partitions' and the shards' sizes as totals. It is drawn from lots,
one for each row: every lot takes a shard at random, then the shards that got
too many give up lots chosen at random to those that got too few. Which lots
these are does not depend on the partition, so among all ways to reach the
exact sizes none is preferred, and counting lots gives that law. About the
square root of the number of rows change their shard in this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.storage import stored

#: Rows that are put in order at once within a shard, on average.
BLOCK_ROWS = 10_000
#: monotonically_increasing_id() has the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def _partition() -> Column:
    return F.shiftright("place", PLACE_BITS)


def _chance(seed: int, use: str) -> Column:
    """A number from 0 to 1 for each place, independent for each ``use``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(use), "place"), F.lit(1 << 53)) / float(1 << 53)


def communication_matrix(places: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """partition and counts: how many rows of each partition go to each shard, drawn as a uniform shuffle would.

    ``places`` has the column place, as :func:`monotonically_increasing_id`
    numbers rows. The shards' sizes differ by one row at most, the first being
    the larger.
    """
    lots = places.select("place", F.floor(_chance(seed, "shard") * shards).cast("int").alias("shard"))
    counts = stored(lots.groupBy(_partition().alias("partition"), "shard").agg(F.count("*").alias("n")), "shard-lots")
    got = dict.fromkeys(range(shards), 0) | {r.shard: r.n for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    rows = sum(got.values())
    excess = [got[s] - (rows + shards - 1 - s) // shards for s in range(shards)]

    def of_shard(values: list[float]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("shard"))

    # Twice the lots wanted and 100 more are looked at: fewer than wanted come once in 10**20 draws.
    looked_at = of_shard([(2.0 * e + 100) / max(1, got[s]) if e > 0 else 0.0 for s, e in enumerate(excess)])
    order = Window.partitionBy("shard").orderBy(_chance(seed, "leave"), "place")
    leaving = (
        lots.where(_chance(seed, "leave") < looked_at)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= of_shard([max(0, e) for e in excess]))
    )
    lacking = [sum(max(0, -e) for e in excess[: s + 1]) for s in range(shards)]
    number = F.row_number().over(Window.orderBy(_chance(seed, "enter"), "place"))
    moved = leaving.withColumn("number", number).select(
        _partition().alias("partition"), "shard", F.size(F.filter(F.lit(lacking), lambda end: end < F.col("number"))).alias("to")
    )
    changes = moved.select("partition", F.inline(F.array(
        F.struct(F.col("shard"), F.lit(-1).cast("long").alias("n")), F.struct(F.col("to").alias("shard"), F.lit(1).cast("long").alias("n"))
    )))
    by_shard = counts.unionByName(changes).groupBy("partition", "shard").agg(F.sum("n").alias("n")).groupBy("partition").agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("n")
    )
    every_shard = F.sequence(F.lit(0), F.lit(shards - 1))
    return by_shard.select("partition", F.transform(every_shard, lambda s: F.coalesce(F.try_element_at("n", s), F.lit(0))).alias("counts"))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in uniformly random order, dealt to ``shards`` shards whose sizes differ by one row at most.

    Adds shard (from 0) and slot (the place in its shard, from 0 without
    gaps), which replace columns of these names. Every row counts, whatever
    it holds, repeated ones too; an empty table gives an empty result. With
    fewer rows than shards, some shards are empty. The order depends on
    ``seed`` and on how Spark splits the input.

    The documents are written once in their partitions' own random order, so
    that a lost executor changes nothing, and exchanged once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    permuted = stored(
        docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"))
        .sortWithinPartitions(F.rand(seed))
        .withColumn("place", F.monotonically_increasing_id()),
        "permuted-documents",
    )
    matrix = stored(communication_matrix(permuted.select("place"), shards, seed), "communication-matrix")

    def with_end(ends: Column, n: Column) -> Column:
        return F.concat(ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + n))

    ends = F.aggregate("counts", F.array().cast("array<bigint>"), with_end)
    rank = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    blocks = permuted.count() // (shards * BLOCK_ROWS) + 1
    exchanged = permuted.withColumn("partition", _partition()).join(matrix.select("partition", ends.alias("ends")), "partition").select(
        "document",
        "place",
        F.size(F.filter("ends", lambda end: end <= rank)).alias("shard"),
        F.floor(_chance(seed, "order") * blocks).alias("block"),
    )
    before = Window.partitionBy("shard").orderBy("block")
    starts = stored(
        exchanged.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", (F.sum("n").over(before) - F.col("n")).alias("start")),
        "shard-blocks",
    )
    within = Window.partitionBy("shard", "block").orderBy(_chance(seed, "order"), "place")
    return (
        exchanged.join(starts, ["shard", "block"])
        .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
        .select("document.*", "shard", "slot")
    )
