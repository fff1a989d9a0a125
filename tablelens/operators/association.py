"""Association between mixed categorical and numeric columns: chi-square and phi-K.

phi-K (Baak, Koopman, Snoek and Klous, arXiv:1811.11440) turns the Pearson
chi-square of a contingency table into a correlation-like number in [0, 1]:
it is the correlation ``rho`` of a standard bivariate normal whose
discretisation on an equal ``r x k`` grid over [-5, 5]^2 would give the
observed chi-square, after removing the noise pedestal ``(r-1)(k-1)``.

The heavy part - counting the cells of every pair of variables - is one Spark
aggregation: each row emits one record per variable pair (a fixed fan-out),
partial aggregation collapses them map-side, and only the non-empty cells are
shuffled. Margins and chi-square are small aggregates over the cells. Only the
final root finding, one tiny computation per pair, runs in Python through an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelens.operators.distributions import bin_index
from tablelens.operators.parameters import literal, one_row

GRID_LIMIT = 5.0


def equal_width_levels(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, Column]:
    """Level label of each column on ``bins`` equal-width bins from its min to its max.

    The last bin is closed; a constant column has the single level ``'1'``
    and a column without values gives NULL. The minima and maxima of all
    columns come from one global aggregate (one pass over ``df``, whatever
    the number of columns) and enter the labels as literals.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    stats = one_row(df.agg(*[
        agg(v).alias(f"{name}_{c}") for c, v in values.items() for name, agg in (("mn", F.min), ("mx", F.max))
    ]))
    levels = {}
    for c, v in values.items():
        lo, hi = stats[f"mn_{c}"], stats[f"mx_{c}"]
        if lo is None:
            levels[c] = F.lit(None).cast("string")
        elif lo == hi:
            levels[c] = F.when(v.isNotNull(), F.lit("1"))
        else:
            mn, mx = literal(lo), literal(hi)
            width = (mx - mn) / F.lit(float(bins))
            levels[c] = F.when(v.isNotNull(), bin_index(v, mn, width, F.lit(bins)).cast("string"))
    return levels


def variable_pairs(variables: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]


def pairwise_chi2(levels: DataFrame, variables: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Pearson chi-square for every pair of level columns (``var_a`` before ``var_b``), or for ``pairs`` only.

    ``levels`` holds one string level column per variable. Missing values are
    dropped per pair. Returns var_a, var_b, n, r, k (observed levels) and
    ``chi2 = n * (sum(O^2 / (R*C)) - 1)``, NULL when n = 0.
    """
    pairs = pairs or variable_pairs(variables)
    records = F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                        F.col(a).alias("la"), F.col(b).alias("lb")))
        for a, b in pairs
    ])
    cells = (
        levels.select(F.inline(F.filter(records, lambda r: r.isNotNull())))
        .groupBy("var_a", "var_b", "la", "lb")
        .agg(F.count(F.lit(1)).alias("o"))
    )
    # Row and column totals are windows over the one cell table (no self-joins,
    # so the input is computed once); the first cell of each row or column
    # level marks it for counting the observed levels.
    by_row = Window.partitionBy("var_a", "var_b", "la").orderBy("lb")
    by_col = Window.partitionBy("var_a", "var_b", "lb").orderBy("la")
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    margins = cells.select(
        "var_a", "var_b", "o",
        F.sum("o").over(by_row.rowsBetween(*whole)).alias("r_tot"),
        (F.row_number().over(by_row) == 1).alias("new_row"),
        F.sum("o").over(by_col.rowsBetween(*whole)).alias("c_tot"),
        (F.row_number().over(by_col) == 1).alias("new_col"),
    )
    per_pair = margins.groupBy("var_a", "var_b").agg(
        F.sum("o").alias("n"),
        F.count_if("new_row").alias("r"),
        F.count_if("new_col").alias("k"),
        F.sum(F.col("o") * F.col("o") / (F.col("r_tot") * F.col("c_tot"))).alias("_s"),
    )
    spark = levels.sparkSession
    order = spark.createDataFrame(
        [(a, b, i) for i, (a, b) in enumerate(pairs)], "var_a string, var_b string, _order int"
    )
    return (
        order.join(per_pair, ["var_a", "var_b"], "left")
        .select(
            "var_a", "var_b",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.coalesce(F.col("r"), F.lit(0)).cast("int").alias("r"),
            F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("k"),
            F.when(F.col("n") > 0, F.col("n") * (F.col("_s") - 1.0)).alias("chi2"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


# ---------------------------------------------------------------- phi-K inversion

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)
_erf = np.frompyfunc(math.erf, 1, 1)


def _phi(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(np.asarray(x, dtype=float) / math.sqrt(2.0)).astype(float))


def _bvn_cdf(x: np.ndarray, y: np.ndarray, rho: float) -> np.ndarray:
    """Standard bivariate normal CDF on a grid, by Gauss-Legendre over asin(rho)."""
    xx, yy = np.meshgrid(x, y, indexing="ij")
    base = _phi(xx) * _phi(yy)
    if rho >= 1.0:
        return _phi(np.minimum(xx, yy))
    if rho == 0.0:
        return base
    top = math.asin(rho)
    theta = 0.5 * top * (_NODES + 1.0)
    s, c2 = np.sin(theta), np.cos(theta) ** 2
    expo = -(xx[..., None] ** 2 + yy[..., None] ** 2 - 2.0 * xx[..., None] * yy[..., None] * s) / (2.0 * c2)
    integral = 0.5 * top * np.sum(_WEIGHTS * np.exp(expo), axis=-1)
    return base + integral / (2.0 * math.pi)


def _grid_chi2(rho: float, r: int, k: int) -> float:
    """Chi-square against independence of the binned bivariate normal (unit total)."""
    xe = np.linspace(-GRID_LIMIT, GRID_LIMIT, r + 1)
    ye = np.linspace(-GRID_LIMIT, GRID_LIMIT, k + 1)
    cdf = _bvn_cdf(xe, ye, rho)
    cells = cdf[1:, 1:] - cdf[:-1, 1:] - cdf[1:, :-1] + cdf[:-1, :-1]
    cells = np.clip(cells, 0.0, None)
    total = cells.sum()
    expected = np.outer(cells.sum(axis=1), cells.sum(axis=0)) / total
    mask = expected > 0
    return float(np.sum((cells[mask] - expected[mask]) ** 2 / expected[mask]) / total)


def phik_from_chi2(chi2: float | None, n: int, r: int, k: int, iterations: int = 60) -> float | None:
    """phi-K for one contingency table summarised by chi2, n, r and k."""
    if chi2 is None or (isinstance(chi2, float) and math.isnan(chi2)) or r < 2 or k < 2 or n <= 0:
        return None
    pedestal = (r - 1) * (k - 1)
    top = n * (min(r, k) - 1)
    if chi2 <= pedestal:
        return 0.0
    if chi2 >= top:
        return 1.0
    g1 = _grid_chi2(1.0, r, k)
    target = (chi2 - pedestal) / (top - pedestal) * g1
    lo, hi = 0.0, 1.0
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        if _grid_chi2(mid, r, k) < target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@F.pandas_udf(DoubleType())
def _phik_udf(chi2: pd.Series, n: pd.Series, r: pd.Series, k: pd.Series) -> pd.Series:
    out = [
        phik_from_chi2(None if pd.isna(c) else float(c), int(nn), int(rr), int(kk))
        for c, nn, rr, kk in zip(chi2, n, r, k)
    ]
    return pd.Series(out, dtype="float64")


def phik_matrix(chi2_table: DataFrame) -> DataFrame:
    """phi-K per pair from the output of :func:`pairwise_chi2`."""
    return chi2_table.select(
        "var_a", "var_b", _phik_udf(F.col("chi2"), F.col("n"), F.col("r"), F.col("k")).alias("phik")
    )


def association_ranking(phik: DataFrame, target: str) -> DataFrame:
    """Variables ranked by phi-K with ``target``: strongest first, ties by name, NULL last."""
    with_target = phik.where((F.col("var_a") == target) | (F.col("var_b") == target)).select(
        F.when(F.col("var_a") == target, F.col("var_b")).otherwise(F.col("var_a")).alias("variable"), "phik"
    )
    # At most one row per other variable: the window below is over a bounded set.
    order = Window.orderBy(F.col("phik").desc_nulls_last(), F.col("variable").asc())
    return with_target.select("variable", "phik", F.row_number().over(order).cast("int").alias("rank")).orderBy("rank")
