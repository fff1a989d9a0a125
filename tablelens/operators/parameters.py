"""One-row parameters computed on Spark and fixed as literals.

Limits, edges and quartiles are global aggregates: exactly one small row
whatever the data size. Collecting that row and using its values as literals
keeps later plans small (no nested subqueries repeated inside expressions),
lets filters on raw columns reach the Parquet scan, and makes every later
pass see identical values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType


def one_row(df: DataFrame) -> Row | None:
    """The single row of a global aggregate, or None if it has none."""
    rows = df.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("expected at most one row")
    return rows[0] if rows else None


def literal(value, kind: DataType | None = None) -> Column:
    """``value`` as a typed literal; None becomes a typed NULL."""
    kind = kind or DoubleType()
    return F.lit(value).cast(kind)


def exactly_one_row(df: DataFrame) -> DataFrame:
    """``df`` (at most one row) as exactly one row: its values, or NULLs when it is empty.

    A global aggregate over at most one row, so column types are kept and no
    data moves beyond that row.
    """
    return df.agg(*[F.max(c).alias(c) for c in df.columns])
