"""Shares, crosstabs and grouped summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_share(df: DataFrame, column: str, scale: float = 1.0) -> DataFrame:
    """Rows per non-null value of ``column`` over all rows with a value, times ``scale``.

    The total is the sum of the grouped counts, taken as a scalar subquery
    over the same grouped table: the input is grouped once (Spark reuses that
    shuffle for the total), and the grouped counts never travel to one
    partition to be normalised.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_count"))
    total = counts.agg(F.sum("_count").alias("n")).select("n").scalar()
    return counts.select(column, (F.lit(scale) * F.col("_count") / total).alias("share"))


def flag_share(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Per non-null ``key``: percentage of rows flagged (NULL flag counts as 0), unrounded."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        (100.0 * F.sum(F.coalesce(F.col(flag).cast("long"), F.lit(0))) / F.count(F.lit(1))).alias("pct")
    )


def crosstab_fractions(df: DataFrame, row: str, column: str, levels: dict[str, object]) -> DataFrame:
    """Per non-null ``row`` value, fraction of each column level among rows with a column value.

    ``levels`` maps output names to level values; a level that never occurs
    gives 0, not NULL. Conditional counts replace ``pivot`` so no level
    discovery pass is needed.
    """
    present = F.col(column).isNotNull()
    aggs = [F.count_if(present).alias("_n")]
    aggs += [F.count_if(F.col(column) == F.lit(v)).alias(f"_c_{name}") for name, v in levels.items()]
    counts = df.where(F.col(row).isNotNull()).groupBy(row).agg(*aggs)
    return counts.select(
        row,
        *[F.coalesce(F.try_divide(F.col(f"_c_{name}").cast("double"), F.col("_n")), F.lit(0.0)).alias(name)
          for name in levels],
    )
