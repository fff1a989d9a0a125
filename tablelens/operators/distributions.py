"""Distributions behind the usual charts: histograms, box plots, summaries.

Each returns the table a chart would draw, computed on Spark. The input is
first reduced to counts per distinct value (written once, see
:func:`tablelens.operators.quantiles.value_counts`), so an expensive input
such as a join is computed a single time. Bin edges, quartiles and fences are
one-row aggregates of that table, fixed as literals for the counting pass,
which is a grouped aggregate with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.parameters import exactly_one_row, literal, one_row
from tablelens.operators.quantiles import Quantile, counted_quantiles, keyed_summary, value_counts


def bin_index(v: Column, lo: Column, width: Column, bins: Column) -> Column:
    """1-based equal-width bin of ``v``: bin i spans [lo+(i-1)w, lo+iw).

    The last bin also holds its upper edge. The first guess from
    ``floor((v - lo) / w)`` is corrected against the edges as computed
    (``lo + j * w``), so a value printed on an edge lands in the bin whose
    reported bounds contain it.
    """
    last = bins - 1
    j0 = F.least(F.greatest(F.floor((v - lo) / width), F.lit(0)), last)
    below = v < lo + j0 * width
    above = (j0 < last) & (v >= lo + (j0 + 1) * width)
    j = F.when(below, j0 - 1).when(above, j0 + 1).otherwise(j0)
    return (F.least(F.greatest(j, F.lit(0)), last) + 1).cast("int")


def histogram_edges(lo: float | None, hi: float | None) -> tuple[float | None, float | None]:
    """Histogram range from the data's min and max, widened by 0.5 each way when equal."""
    if lo is not None and lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def equal_width_histogram(df: DataFrame, column: str, bins: int = 25) -> DataFrame:
    """Histogram of non-null ``column`` over ``bins`` equal-width bins.

    The range runs from the minimum to the maximum, widened by 0.5 each way
    when they are equal. Every bin is returned, empty ones with count 0;
    counts sum to the number of values. No rows when there are no values.
    """
    counted, _ = value_counts(df, [], column)
    stats = one_row(counted.agg(F.min(column).alias("mn"), F.max(column).alias("mx")))
    lo_v, hi_v = histogram_edges(stats["mn"], stats["mx"])
    lo, hi = literal(lo_v), literal(hi_v)
    width = (hi - lo) / F.lit(float(bins))
    counts = counted.groupBy(bin_index(F.col(column), lo, width, F.lit(bins)).alias("bin")).agg(
        F.sum("_cnt").alias("count")
    )
    grid = df.sparkSession.range(1, bins + 1 if lo_v is not None else 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def box_stats(df: DataFrame, column: str, whis: float = 1.5) -> DataFrame:
    """Box-plot figures of non-null ``column``.

    Quartiles are interpolated; whiskers are the furthest values within
    ``whis`` IQRs of the box; outliers are counted on each side. One row,
    NULLs and zero counts when there are no values.
    """
    counted, keys = value_counts(df, [], column)
    quarts = one_row(exactly_one_row(counted_quantiles(
        counted, keys, column,
        [Quantile("q1", 0.25, True), Quantile("median", 0.5, True), Quantile("q3", 0.75, True)],
    ).select("q1", "median", "q3")))
    q1, med, q3 = literal(quarts["q1"]), literal(quarts["median"]), literal(quarts["q3"])
    iqr = q3 - q1
    lo_fence = q1 - F.lit(whis) * iqr
    hi_fence = q3 + F.lit(whis) * iqr
    v, c = F.col(column), F.col("_cnt")
    return counted.agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.sum(F.when(v < lo_fence, c)).alias("outliers_low"),
        F.sum(F.when(v > hi_fence, c)).alias("outliers_high"),
    ).select(
        q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        "lower_whisker", "upper_whisker",
        F.coalesce(F.col("outliers_low"), F.lit(0)).cast("long").alias("outliers_low"),
        F.coalesce(F.col("outliers_high"), F.lit(0)).cast("long").alias("outliers_high"),
    )


def describe(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``column``.

    One row; ``count`` is 0 and the rest NULL when there are no values.
    """
    summary = keyed_summary(
        df, [], column,
        [Quantile("q25", 0.25, True), Quantile("q50", 0.5, True), Quantile("q75", 0.75, True)],
        with_std=True,
    )
    return exactly_one_row(summary.select("n", "mean", "std", "min", "q25", "q50", "q75", "max")).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


__all__ = ["Quantile", "bin_index", "box_stats", "describe", "equal_width_histogram", "histogram_edges"]
