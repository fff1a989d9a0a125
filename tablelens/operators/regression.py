"""Linear regression with one level for each group, from one pass over the rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.partitioning import materialize


#: Terms are cut into a multiple of the first of these and a rest, rounded to a multiple of the second.
GRAINS = 2.0**-24, 2.0**-50


def _steady_sum(term: Column) -> Column:
    """The sum of ``term``, the same in any order of the rows: sums of such multiples are exact below 2**29 and 2**28 rows."""
    coarse, fine = GRAINS
    large = F.rint(term / coarse) * coarse
    return F.sum(large) + F.sum(F.rint((term - large) / fine) * fine)


@dataclass(frozen=True)
class GroupedRegression:
    """``level of the row's group + sum(weights[f] * feature f)``; rows of unknown groups take ``common_level``."""

    weights: dict[str, float]
    levels: DataFrame
    group: str
    common_level: float

    def predict(self, rows: DataFrame, features: Mapping[str, Column], name: str) -> DataFrame:
        """``rows`` with the prediction as column ``name``. The levels have one row for each group."""
        effect = sum((F.lit(self.weights[f]) * x for f, x in features.items()), F.lit(0.0))
        return (
            rows.join(self.levels, self.group, "left")
            .withColumn(name, F.coalesce("_level", F.lit(self.common_level)) + effect)
            .drop("_level")
        )


def grouped_regression(rows: DataFrame, group: str, features: Mapping[str, Column], target: Column, prior_rows: float = 5.0) -> GroupedRegression | None:
    """Least squares of ``target`` on ``features``, with a level of its own for each value of ``group``.

    The weights come from differences within groups alone, so a feature that
    is merely commoner in some groups takes no credit for their level. A
    group's level is drawn towards the common one as if ``prior_rows`` rows of
    it stood there, so that few rows decide little. Rows with null ``group``
    share a level that no row is given. None without rows.

    Each task adds up products of features for each group; one row for each
    group is shuffled and stored, and one row in all reaches the driver.
    """
    names = list(features)
    x = [f"_x{i}" for i in range(len(names))]
    pairs = [(a, b) for i, a in enumerate(["_y", *x]) for b in ["_y", *x][i:]]
    sums = materialize(
        rows.select(F.col(group), target.alias("_y"), *(features[f].cast("double").alias(c) for f, c in zip(names, x)))
        .groupBy(group)
        .agg(
            F.count("*").alias("_n"),
            *(_steady_sum(F.col(c)).alias(f"_sum{c}") for c in ["_y", *x]),
            *(_steady_sum(F.col(a) * F.col(b)).alias(f"_sum{a}{b}") for a, b in pairs),
        ),
        "regression-sums",
    )
    totals = sums.agg(
        F.sum("_n").alias("_n"),
        *(_steady_sum(F.col(f"_sum{c}")).alias(f"_sum{c}") for c in ["_y", *x]),
        *(_steady_sum(F.col(f"_sum{a}{b}") - F.col(f"_sum{a}") * F.col(f"_sum{b}") / F.col("_n")).alias(f"{a}{b}") for a, b in pairs),
    ).first()
    if not totals._n:
        return None
    within = np.array([[totals[f"{x[min(i, j)]}{x[max(i, j)]}"] for j in range(len(x))] for i in range(len(x))])
    # A feature that never varies within a group gets weight 0.
    weights = np.linalg.pinv(within, rcond=1e-10, hermitian=True) @ np.array([totals[f"_y{a}"] for a in x])
    common = (totals._sum_y - sum(w * totals[f"_sum{c}"] for w, c in zip(weights, x))) / totals._n
    rest = F.col("_sum_y") - sum((F.lit(float(w)) * F.col(f"_sum{c}") for w, c in zip(weights, x)), F.lit(0.0))
    levels = materialize(
        sums.where(F.col(group).isNotNull()).select(group, ((rest + prior_rows * common) / (F.col("_n") + prior_rows)).alias("_level")),
        "regression-levels",
    )
    return GroupedRegression(dict(zip(names, map(float, weights))), levels, group, float(common))
