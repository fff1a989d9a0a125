"""Cleaning operators: percentile trimming and attribute reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablelens.operators.parameters import literal, one_row
from tablelens.operators.partitioning import materialize
from tablelens.operators.quantiles import quantile_row


@dataclass(frozen=True)
class TrimRule:
    """Keep ``lower_limit < column < upper_limit``, limits as discrete percentiles.

    ``lower_p`` / ``upper_p`` may be None for a one-sided rule. With
    ``keep_null`` a missing value passes; otherwise it fails. Comparisons are
    strict, so a column whose values are all equal passes no non-null row.
    """

    column: str
    lower_p: float | None
    upper_p: float | None
    keep_null: bool


def trim_limits(df: DataFrame, rules: Sequence[TrimRule], partitions: int | None = None) -> DataFrame:
    """One-row table of the limits named ``<column>_p<percent>``.

    All limits come from one distributed pass over the untrimmed input.
    """
    spec = {}
    for rule in rules:
        for p in (rule.lower_p, rule.upper_p):
            if p is not None:
                spec[limit_name(rule.column, p)] = (rule.column, p, False)
    return quantile_row(df, spec, partitions)


def limit_name(column: str, p: float) -> str:
    return f"{column}_p{round(p * 100):d}"


def percentile_trim(df: DataFrame, rules: Sequence[TrimRule], limits: DataFrame | Row | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` passing every rule.

    The one-row limits table is computed first (or passed in, as a table or
    an already collected row, when several reports share it) and its values
    enter the filter as literals, so the comparisons are pushed into the
    Parquet scan of ``df`` and no join is needed.
    """
    if limits is None:
        limits = trim_limits(df, rules, partitions)
    row = limits if isinstance(limits, Row) else one_row(limits)
    conds: list[Column] = []
    for rule in rules:
        c = F.col(rule.column)
        kind = df.schema[rule.column].dataType
        parts = []
        if rule.lower_p is not None:
            parts.append(c > literal(row[limit_name(rule.column, rule.lower_p)], kind))
        if rule.upper_p is not None:
            parts.append(c < literal(row[limit_name(rule.column, rule.upper_p)], kind))
        passed = F.coalesce(reduce(lambda a, b: a & b, parts), F.lit(False))
        conds.append(c.isNull() | passed if rule.keep_null else passed)
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def attribute_conflicts(df: DataFrame, entity: str, attribute: str, marker: str | None = None) -> DataFrame:
    """Entities carrying more than one distinct non-null ``attribute`` value.

    Returns ``entity``, ``type_count`` (distinct values) and, when ``marker``
    is given, ``has_marker``: whether any row carries that value. NULL
    entities and NULL attribute values are ignored. Counting distinct values
    goes through a ``(entity, attribute)`` pre-aggregation, so an entity with
    a third of all rows is reduced map-side before the shuffle.
    """
    pairs = (
        df.where(F.col(entity).isNotNull() & F.col(attribute).isNotNull())
        .groupBy(entity, attribute)
        .agg(F.lit(1).alias("_one"))
    )
    aggs = [F.count(F.lit(1)).alias("type_count")]
    if marker is not None:
        aggs.append(F.bool_or(F.col(attribute) == F.lit(marker)).alias("has_marker"))
    return pairs.groupBy(entity).agg(*aggs).where(F.col("type_count") > 1)


def entities_with(df: DataFrame, entity: str, attribute: str, value: str) -> DataFrame:
    """Distinct non-null entities having at least one row with ``attribute = value``."""
    return (
        df.where((F.col(attribute) == F.lit(value)) & F.col(entity).isNotNull())
        .select(entity)
        .distinct()
    )


def resolve_attribute(df: DataFrame, entity: str, attribute: str, preferred: str, output: str) -> DataFrame:
    """Give ``preferred`` to every row of an entity that has it on any row.

    Other rows keep their own value (which may be NULL or unknown). The set of
    entities having the preferred value is written first: Spark then knows its
    size and broadcasts a small one, so that ``df`` is not shuffled by entity.
    """
    having = materialize(entities_with(df, entity, attribute, preferred), "entities").withColumn("_has", F.lit(True))
    return (
        df.join(having, entity, "left")
        .withColumn(output, F.when(F.col("_has"), F.lit(preferred)).otherwise(F.col(attribute)))
        .drop("_has")
    )
