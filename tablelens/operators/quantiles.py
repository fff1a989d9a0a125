"""Exact quantiles computed without gathering a column in one task.

Spark's ``percentile`` and ``percentile_disc`` aggregates merge every distinct
value of a group into one buffer in one task. That is fine for a column with
few distinct values but not for a near-unique measure such as price per
square metre over billions of listings, and an exact answer is required: the
outlier filter compares strictly against these limits, so a limit off by one
rank removes every flat sharing that value.

The plan is fully distributed:

1. count rows per ``(key, value)`` with a map-side partial aggregate, so
   repeated values collapse before any shuffle;
2. range-partition the distinct values on ``(key, value)``; Spark samples the
   split points, and a key holding a third of all rows is spread over many
   partitions. The partitioned table is written to the checkpoint folder, so
   every later branch sees the same partitions;
3. total the counts per ``(key, partition)`` - at most one row per key and
   partition - and cumulate them in partition order to get each partition's
   rank range;
4. locate the partitions holding the wanted ranks and run a running-sum
   window only inside those partitions;
5. pick the value whose cumulative count covers each rank.

Ranks use exact decimal arithmetic: a discrete percentile is the value at rank
``ceil(p*n)``; an interpolated one lies at zero-based position ``p*(n-1)``,
linear between its neighbours (``lo + (hi - lo) * frac``).

The ``(key, value, count)`` table of step 1 is written once to the checkpoint
folder. The ranking and the plain moments (count, min, max,
mean, standard deviation, see :func:`keyed_summary`) all read that copy, so
the input - often a join of two large tables - is computed exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.partitioning import (
    materialize,
    range_partitions,
)


@dataclass(frozen=True)
class Quantile:
    """One wanted quantile: output ``name``, probability ``p`` and method.

    ``interpolate=False`` gives the discrete percentile (a value that occurs),
    ``interpolate=True`` the linearly interpolated one.
    """

    name: str
    p: float
    interpolate: bool = False


def _decimal(p: float) -> Column:
    return F.lit(Decimal(repr(float(p)))).cast("decimal(20,12)")


def _rank_slots(wanted: Sequence[Quantile]) -> Column:
    """Array of (slot, side, rank) structs; ranks are 1-based."""
    n = F.col("_n")
    slots = []
    for i, q in enumerate(wanted):
        if q.interpolate:
            pos = _decimal(q.p) * (n - F.lit(1))
            slots.append(F.struct(F.lit(i).alias("slot"), F.lit(0).alias("side"),
                                  (F.floor(pos) + 1).cast("long").alias("rank")))
            slots.append(F.struct(F.lit(i).alias("slot"), F.lit(1).alias("side"),
                                  (F.ceil(pos) + 1).cast("long").alias("rank")))
        else:
            k = F.greatest(F.ceil(_decimal(q.p) * n).cast("long"), F.lit(1).cast("long"))
            slots.append(F.struct(F.lit(i).alias("slot"), F.lit(0).alias("side"), k.alias("rank")))
    return F.array(*slots)


def keyed_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    wanted: Sequence[Quantile],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` for every combination of ``keys``.

    Returns one row per key combination that has at least one non-null value:
    the keys, ``n`` (the count of non-null values) and one double column per
    ``wanted`` quantile. With no keys the result has one row, or none when
    there is no value at all.

    The distinct ``(key, value)`` pairs are counted first, then ranked in
    range partitions, which spread every key over many tasks.
    """
    counted, ckeys = value_counts(values, keys, value)
    result = counted_quantiles(counted, ckeys, value, wanted, partitions)
    return result.drop("_all") if not keys else result


def value_counts(values: DataFrame, keys: Sequence[str], value: str) -> tuple[DataFrame, list[str]]:
    """Rows per distinct non-null ``(keys, value)``, written once; returns the table and its keys.

    ``value`` is cast to double and the count is ``_cnt``. With no keys a
    constant key ``_all`` stands in, so every later step is keyed. Repeated
    values collapse map-side before the shuffle, and the written copy is what
    every later pass reads.
    """
    keys = list(keys)
    if not keys:
        values = values.withColumn("_all", F.lit(0))
        keys = ["_all"]
    counted = (
        values.select(*keys, F.col(value).cast("double").alias(value))
        .where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    return materialize(counted, "value-counts"), keys


def counted_quantiles(
    counted: DataFrame,
    keys: list[str],
    value: str,
    wanted: Sequence[Quantile],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles per key from a :func:`value_counts` table.

    Range partitions spread every key over many tasks, whatever its size.
    """
    picked, totals = _pick_in_ranges(counted, keys, value, wanted, partitions)
    return _assemble(picked, totals, keys, wanted)


def counted_moments(counted: DataFrame, keys: list[str], value: str, with_std: bool = False) -> DataFrame:
    """Per key: ``n``, ``min``, ``max``, ``mean`` and optionally sample ``std``, from value counts.

    The mean is the count-weighted sum over ``n``. The standard deviation
    takes a second pass over the counts around that mean (``sum(c * (v -
    mean)^2) / (n - 1)``), which avoids the cancellation of the one-pass
    sum-of-squares form; it is NULL below two values.
    """
    v, c = F.col(value), F.col("_cnt")
    moments = counted.groupBy(*keys).agg(
        F.sum(c).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        (F.sum(v * c) / F.sum(c)).alias("mean"),
    )
    if not with_std:
        return moments
    spread = (
        counted.join(moments.select(*keys, "mean"), keys)
        .groupBy(*keys)
        .agg(F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("_ss"))
    )
    return moments.join(spread, keys).select(
        *keys, "n", "min", "max", "mean",
        F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("std"),
    )


def keyed_summary(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    wanted: Sequence[Quantile],
    with_std: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Count, extremes, mean, optional std and exact quantiles of ``value`` per key, from one input pass.

    One row per key combination with a non-null value (at most one row with
    no keys): the keys, ``n``, ``min``, ``max``, ``mean``, ``std`` when asked
    and one column per ``wanted`` quantile.
    """
    counted, ckeys = value_counts(values, keys, value)
    quants = counted_quantiles(counted, ckeys, value, wanted, partitions).drop("n")
    moments = counted_moments(counted, ckeys, value, with_std)
    result = moments.join(quants, ckeys)
    return result.drop("_all") if not keys else result


def _wanted_ranks(totals: DataFrame, keys: list[str], wanted: Sequence[Quantile]) -> DataFrame:
    return totals.select(*keys, "_n", F.inline(_rank_slots(wanted)))


def _pick_in_ranges(counted: DataFrame, keys: list[str], value: str, wanted: Sequence[Quantile],
                    partitions: int | None):
    """Range-partitioned ranking for many distinct values (see the module notes)."""
    spark = counted.sparkSession
    nparts = range_partitions(spark, partitions)
    ranged = materialize(
        counted.repartitionByRange(nparts, *keys, value).withColumn("_part", F.spark_partition_id()),
        "quantile-ranges",
    )
    parts = ranged.groupBy(*keys, "_part").agg(F.sum("_cnt").alias("_pcnt"))
    by_key = Window.partitionBy(*keys)
    parts = parts.withColumn(
        "_end", F.sum("_pcnt").over(by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = parts.groupBy(*keys).agg(F.sum("_pcnt").alias("_n"))
    ranks = _wanted_ranks(totals, keys, wanted)
    located = (
        ranks.join(parts, keys)
        .where((F.col("rank") > F.col("_end") - F.col("_pcnt")) & (F.col("rank") <= F.col("_end")))
        .select(*keys, "_part", "slot", "side", (F.col("rank") - (F.col("_end") - F.col("_pcnt"))).alias("_local"))
    )
    hits = ranged.join(located.select(*keys, "_part").distinct(), keys + ["_part"], "left_semi")
    hits = hits.withColumn(
        "_cum",
        F.sum("_cnt").over(
            Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    picked = (
        hits.join(located, keys + ["_part"])
        .where((F.col("_local") > F.col("_cum") - F.col("_cnt")) & (F.col("_local") <= F.col("_cum")))
        .select(*keys, "slot", "side", F.col(value).alias("_v"))
    )
    return picked, totals


def _assemble(picked: DataFrame, totals: DataFrame | None, keys: list[str], wanted: Sequence[Quantile]) -> DataFrame:
    """One row per key from the picked values; ``totals`` gives ``_n`` unless ``picked`` carries it."""
    aggs = [] if totals is not None else [F.max("_n").alias("_n")]
    for i, q in enumerate(wanted):
        lo = F.max(F.when((F.col("slot") == i) & (F.col("side") == 0), F.col("_v")))
        aggs.append(lo.alias(f"_lo{i}"))
        if q.interpolate:
            hi = F.max(F.when((F.col("slot") == i) & (F.col("side") == 1), F.col("_v")))
            aggs.append(hi.alias(f"_hi{i}"))
    gathered = picked.groupBy(*keys).agg(*aggs)
    outs = []
    for i, q in enumerate(wanted):
        lo = F.col(f"_lo{i}")
        if q.interpolate:
            pos = _decimal(q.p) * (F.col("_n") - F.lit(1))
            frac = (pos - F.floor(pos)).cast("double")
            hi = F.col(f"_hi{i}")
            outs.append(F.when(hi == lo, lo).otherwise(lo + (hi - lo) * frac).alias(q.name))
        else:
            outs.append(lo.alias(q.name))
    joined = gathered if totals is None else totals.join(gathered, keys, "left")
    return joined.select(*keys, F.col("_n").alias("n"), *outs)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    wanted: Sequence[Quantile],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of several columns in one pass.

    The columns are unpivoted to ``(column_name, value)`` so all of them share
    one aggregation, one range shuffle and one window. Returns one row per
    column that has a non-null value: ``column_name``, ``n`` and the quantiles.
    """
    long = df.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                for c in columns
            ])
        )
    )
    return keyed_quantiles(long, ["column_name"], "value", wanted, partitions)


def quantile_row(
    df: DataFrame,
    spec: dict[str, tuple[str, float, bool]],
    partitions: int | None = None,
) -> DataFrame:
    """One-row table of named quantiles: ``{out: (column, p, interpolate)}``.

    Always returns exactly one row; a column without values gives NULL.
    """
    columns = sorted({c for c, _, _ in spec.values()})
    wanted = []
    for out, (_, p, interp) in spec.items():
        wanted.append(Quantile(f"_q_{out}", p, interp))
    per_column = column_quantiles(df, columns, wanted, partitions)
    aggs = [
        F.max(F.when(F.col("column_name") == c, F.col(f"_q_{out}"))).alias(out)
        for out, (c, _, _) in spec.items()
    ]
    return per_column.agg(*aggs)
