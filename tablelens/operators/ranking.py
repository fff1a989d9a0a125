"""Equal-count tiles over a global order, without a single-partition window.

``ntile(k) OVER (ORDER BY ...)`` with no partition clause moves every row to
one task. Here the rows are range-partitioned on the ordering key (Spark
samples split points; the key must end in a unique tie-break so heavy values
are split across partitions), sorted inside each partition, and numbered by
``monotonically_increasing_id``, whose low 33 bits are the row's position
inside its partition and whose high bits are the partition index. The rows per
partition - one small row per partition - are cumulated into offsets and
broadcast back, giving every row its exact global rank. The numbered table is
written once to the checkpoint folder so the offsets and the rows come from
the same partitions.

The input itself - typically a filtered join - is written once first, so the
sampling of range bounds and the numbering both read that copy instead of
recomputing the join. Select only the columns needed
downstream before ranking; the copy holds exactly the given columns.

Tiles follow SQL ``ntile``: with ``n`` rows, ``q = n div k`` and
``r = n mod k``, the first ``r`` tiles hold ``q + 1`` rows and the rest ``q``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.partitioning import materialize, range_partitions

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order_by: Sequence[Column | str], partitions: int | None = None,
                write_input: bool = True) -> DataFrame:
    """Add ``row_index`` (0-based global position) and ``row_count`` (n).

    ``order_by`` must identify rows uniquely (end it with a key), otherwise
    rows with equal keys are numbered in an arbitrary order. ``write_input=False``
    skips the copy of the input when it is already a cheap read of a written
    table.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if write_input:
        df = materialize(df, "rank-input")
    nparts = range_partitions(df.sparkSession, partitions)
    numbered = materialize(
        df.repartitionByRange(nparts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))),
        "ranked-rows",
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_pcnt"))
    # One row per range partition: bounded by the partition count, so this
    # small window and the broadcast below never grow with the data.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_pcnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
        F.sum("_pcnt").over(Window.partitionBy()).alias("row_count"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("row_index", F.col("_start") + F.col("_local"))
        .drop("_rid", "_part", "_local", "_start")
    )


def tile_of(row_index: Column, row_count: Column, tiles: int) -> Column:
    """SQL ``ntile`` bucket (1-based) of a 0-based ``row_index`` among ``row_count`` rows."""
    k = F.lit(tiles).cast("long")
    r = row_count % k
    q = ((row_count - r) / k).cast("long")
    big = r * (q + 1)
    first = F.floor(row_index / (q + 1))
    rest = r + F.floor((row_index - big) / F.greatest(q, F.lit(1)))
    return (F.when(row_index < big, first).otherwise(rest) + 1).cast("int")


def global_ntile(
    df: DataFrame,
    order_by: Sequence[Column | str],
    tiles: int,
    output: str = "tile",
    partitions: int | None = None,
    write_input: bool = True,
) -> DataFrame:
    """Assign every row to one of ``tiles`` equal-count ordered buckets."""
    ranked = global_rank(df, order_by, partitions, write_input)
    return ranked.withColumn(output, tile_of(F.col("row_index"), F.col("row_count"), tiles)).drop(
        "row_index", "row_count"
    )
