"""How long entities last, and what makes them end sooner, when some of them have not ended yet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.parameters import one_row

#: Newton steps of a rate regression; about six are usual.
MAX_STEPS = 60
#: A direction in which the likelihood bends less than this share of its sharpest bend counts as flat.
FLAT = 1e-9


def survival_curve(counts: DataFrame, keys: Sequence[str], duration: str, n: str, ended: str) -> DataFrame:
    """Share of entities that last longer than each duration, per combination of ``keys``.

    ``counts`` is already counted: rows of ``keys`` and ``duration`` with
    ``n`` entities observed that long, ``ended`` of which ended then; the
    others were still going when last seen. The share is the product of
    ``1 - ended / at_risk`` over the durations so far, where ``at_risk``
    counts the entities observed at least that long. So an entity that has
    not ended counts for as long as it was seen, and no longer.

    The windows run over distinct durations, not entities: one key has a few
    thousand rows at most, whatever the size of the data.

    Returns ``keys``, ``duration``, ``n``, ``ended``, at_risk and remaining.
    """
    ordered = Window.partitionBy(*keys).orderBy(duration)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.groupBy(*keys, duration)
        .agg(F.sum(n).alias(n), F.sum(ended).alias(ended))
        .withColumn("at_risk", F.sum(n).over(onward))
        .withColumn("remaining", F.product(1 - F.col(ended) / F.col("at_risk")).over(so_far))
    )


@dataclass(frozen=True)
class RateRatio:
    """How many times as fast entities end where a feature is one standard deviation higher, with 95% limits."""

    ratio: float
    low: float
    high: float


def rate_ratios(rows: DataFrame, features: Mapping[str, Column], duration: str, ended: str) -> dict[str, RateRatio | None]:
    """The effect of each feature on the rate at which entities end, the other features being equal.

    A proportional hazards regression: at each duration that an entity ends,
    its features are compared with those of all entities that lasted at least
    as long, ended (boolean ``ended``) or not. Entities that end on the same
    duration are all compared with the same others. Features must not be null;
    they are scaled to mean 0 and population standard deviation 1.

    None for a feature without a single best value: it is constant, follows
    from other features, or so few entities differ in it that its ratio could
    be as near to 0, or as large, as one likes.

    Each step reads ``rows`` once, so pass a stored table. Tasks add up their
    rows for each duration; the running sums are over distinct durations, of
    which whole days give a few thousand at most, and one row reaches the driver.
    """
    limits = one_row(rows.agg(*(
        f(x.cast("double")).alias(f"{name}_{i}") for i, x in enumerate(features.values())
        for name, f in (("min", F.min), ("max", F.max), ("mean", F.avg), ("sd", F.stddev_pop))
    )))
    varying = {f: i for i, f in enumerate(features) if limits[f"min_{i}"] is not None and limits[f"min_{i}"] < limits[f"max_{i}"]}
    result: dict[str, RateRatio | None] = dict.fromkeys(features)
    if not varying:
        return result
    x = [f"_x{i}" for i in varying.values()]
    scaled = rows.select(
        F.col(duration).alias("_duration"), F.col(ended).cast("int").alias("_ended"),
        *(((features[f].cast("double") - limits[f"mean_{i}"]) / limits[f"sd_{i}"]).alias(f"_x{i}") for f, i in varying.items()),
    )
    weights, step, best = np.zeros(len(x)), np.zeros(len(x)), None
    for _ in range(MAX_STEPS):
        found = _likelihood(scaled, x, weights + step)
        if best is not None and not found[0] >= best[0] - 1e-12 * abs(best[0]):  # too far, or not a number
            step = step / 2
            continue
        weights, best = weights + step, found
        _, slope, bend = found
        sizes, directions = np.linalg.eigh(bend)
        clear = sizes > max(FLAT * sizes[-1], 0.0)
        inverse = (directions[:, clear] / sizes[clear]) @ directions[:, clear].T
        step = inverse @ slope
        if slope @ step < 1e-10:
            break
    flat = (directions[:, ~clear] ** 2).sum(axis=1) > 1e-6
    for k, f in enumerate(varying):
        if not flat[k]:
            b, margin = weights[k] + step[k], 1.96 * np.sqrt(inverse[k, k])
            result[f] = RateRatio(*(float(np.exp(v)) for v in (b, b - margin, b + margin)))
    return result


def _likelihood(scaled: DataFrame, x: Sequence[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Logarithm of the partial likelihood at ``weights``, its slope, and its negated second derivatives."""
    pairs = [(a, b) for i, a in enumerate(x) for b in x[i:]]
    effect = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, x)), F.lit(0.0))
    by_duration = (
        scaled.withColumn("_rate", F.exp(effect))
        .groupBy("_duration")
        .agg(
            F.sum("_ended").alias("_ended"),
            *(F.sum(F.col("_ended") * F.col(c)).alias(f"_ended{c}") for c in x),
            F.sum("_rate").alias("_rate"),
            *(F.sum(F.col("_rate") * F.col(c)).alias(f"_rate{c}") for c in x),
            *(F.sum(F.col("_rate") * F.col(a) * F.col(b)).alias(f"_rate{a}{b}") for a, b in pairs),
        )
    )
    lasting = Window.orderBy(F.col("_duration").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ["_rate", *(f"_rate{c}" for c in x), *(f"_rate{a}{b}" for a, b in pairs)]
    at_risk = by_duration.select("_ended", *(f"_ended{c}" for c in x), *(F.sum(c).over(lasting).alias(c) for c in sums)).where("_ended > 0")

    def mean(columns: str) -> Column:
        return F.col(f"_rate{columns}") / F.col("_rate")

    total = one_row(at_risk.agg(
        F.sum(F.col("_ended") * F.ln("_rate")).alias("rates"),
        *(F.sum(f"_ended{c}").alias(f"ended{c}") for c in x),
        *(F.sum(F.col("_ended") * mean(c)).alias(f"slope{c}") for c in x),
        *(F.sum(F.col("_ended") * (mean(a + b) - mean(a) * mean(b))).alias(f"bend{a}{b}") for a, b in pairs),
    ))
    if total.rates is None:  # nothing has ended
        return 0.0, np.zeros(len(x)), np.zeros((len(x), len(x)))
    ended = np.array([total[f"ended{c}"] for c in x])
    bend = np.array([[total[f"bend{x[min(i, j)]}{x[max(i, j)]}"] for j in range(len(x))] for i in range(len(x))])
    return float(ended @ weights - total.rates), ended - np.array([total[f"slope{c}"] for c in x]), bend
