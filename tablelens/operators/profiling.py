"""Profiling operators: schema, missing values, duplicates, distinct values.

Every profile is one aggregate pass over the input producing a handful of
rows; wide results are turned long with ``inline`` on the single result row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import round_half_even


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, Spark short type, non-null count, row count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
            F.col("_rows").cast("long").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries))).orderBy("position")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: missing count and its percentage of rows (2 places, halves to even)."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("long").alias("missing"))
        for i, c in enumerate(cols)
    ]
    return counts.select("_rows", F.inline(F.array(*entries))).select(
        "column_name", "missing",
        round_half_even(F.try_divide(100.0 * F.col("missing"), F.col("_rows")), 2).alias("missing_pct"),
    )


def distinct_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row table with the number of distinct combinations of ``columns`` (NULL equals NULL)."""
    return df.groupBy(*columns).agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("distinct"))


def duplicate_counts(df: DataFrame, name: str, key: str = "id") -> DataFrame:
    """Rows, repeated whole rows, repeated keys and rows repeated apart from the key.

    Each figure is ``rows - distinct(...)``; grouping compares NULL as equal
    to NULL and text exactly. One row labelled ``name``.

    The input is grouped once by all its columns (with its copies counted);
    the row total, the distinct keys and the distinct rows without the key
    are all taken from that grouped table. The three one-row figures are
    stacked and folded into one row within a single plan, so Spark computes
    the shared grouping once and reuses its shuffle. Each grouping combines
    map-side, so a key holding a third of all rows is reduced before it is
    shuffled.
    """
    others = [c for c in df.columns if c != key]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    none = F.lit(None).cast("long")
    figures = per_row.agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("whole"), none.alias("keys"), none.alias("rest")
    ).unionByName(
        distinct_count(per_row, [key]).select(
            none.alias("rows"), none.alias("whole"), F.col("distinct").alias("keys"), none.alias("rest")
        )
    )
    if others:
        figures = figures.unionByName(
            distinct_count(per_row, others).select(
                none.alias("rows"), none.alias("whole"), none.alias("keys"), F.col("distinct").alias("rest")
            )
        )
    folded = figures.agg(*[F.max(c).alias(c) for c in ("rows", "whole", "keys", "rest")])
    rows = F.coalesce(F.col("rows"), F.lit(0))
    rest = F.col("rest") if others else F.col("whole")
    return folded.select(
        F.lit(name).alias("table_name"),
        rows.cast("long").alias("rows"),
        (rows - F.coalesce(F.col("whole"), F.lit(0))).cast("long").alias("repeated_rows"),
        (rows - F.coalesce(F.col("keys"), F.lit(0))).cast("long").alias("repeated_ids"),
        (rows - F.coalesce(rest, F.lit(0))).cast("long").alias("repeated_without_id"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of each column with its row count; NULL is its own value."""
    long = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ]))
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def missing_cause(df: DataFrame, derived: Sequence[str], source: str, separator: str = ":") -> DataFrame:
    """Why derived columns are missing: per derived column, the source prefixes of its NULL rows.

    The prefix is the source text before its first ``separator`` (all of it
    if there is none, NULL if the source is NULL).
    """
    prefix = F.substring_index(F.col(source), separator, 1)
    long = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("derived"), F.col(d).isNull().alias("_missing"), prefix.alias("prefix"))
            for d in derived
        ]))
    )
    return (
        long.where("_missing")
        .groupBy("derived", "prefix")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


# Integer storage types from narrowest to widest, with their inclusive ranges.
INTEGER_TYPES = (
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
)


def downcast_plan(df: DataFrame, integer_columns: Sequence[str], float_columns: Sequence[str]) -> DataFrame:
    """Narrowest storage type per numeric column from its observed range.

    Integer columns get the narrowest integer type holding min and max
    (``tinyint`` when there are no values); float columns get ``float``.
    One aggregate pass.
    """
    cols = list(integer_columns) + list(float_columns)
    ranges = df.agg(*[
        agg(F.col(c).cast("double")).alias(f"_{kind}{i}")
        for i, c in enumerate(cols)
        for kind, agg in (("min", F.min), ("max", F.max))
    ])
    entries = []
    for i, c in enumerate(cols):
        mn, mx = F.col(f"_min{i}"), F.col(f"_max{i}")
        if c in integer_columns:
            target = F.lit(INTEGER_TYPES[-1][0])
            for name, lo, hi in reversed(INTEGER_TYPES[:-1]):
                target = F.when(mn.isNull() | ((mn >= lo) & (mx <= hi)), F.lit(name)).otherwise(target)
        else:
            target = F.lit("float")
        entries.append(F.struct(F.lit(c).alias("column_name"), mn.alias("min"), mx.alias("max"),
                                target.alias("target_type")))
    return ranges.select(F.inline(F.array(*entries)))


def narrowed(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``df`` with the columns of ``types`` stored in the types given there, as :func:`downcast_plan` names them.

    Numbers become the nearest value of a narrower ``float``. A value that an
    integer type can't hold stops the job in Spark's default ANSI mode.
    """
    return df.select(*(F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns))
