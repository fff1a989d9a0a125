"""Exact quantiles and global tiles against brute-force NumPy results."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelens.operators.quantiles import Quantile, column_quantiles, keyed_quantiles, keyed_summary, quantile_row
from tablelens.operators.ranking import global_ntile


def discrete(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(1, math.ceil(round(p * len(vals), 9)))
    return vals[k - 1]


def interpolated(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    pos = p * (len(vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


def test_hand_made_medians(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = quantile_row(df, {"d": ("v", 0.5, False), "c": ("v", 0.5, True)}).collect()[0]
    assert row["d"] == 2.0
    assert row["c"] == 2.5


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_keyed_quantiles_match_bruteforce(spark, partitions):
    rng = np.random.default_rng(7)
    rows = []
    # A heavy key holding most rows, heavy repeated values, and a one-value key.
    for i in range(3000):
        key = "heavy" if i % 10 < 7 else f"k{i % 4}"
        v = float(rng.integers(0, 50)) if i % 3 == 0 else float(np.round(rng.normal(100, 30), 3))
        rows.append((key, v if i % 17 else None))
    rows.append(("single", 5.0))
    rows.append(("allnull", None))
    df = spark.createDataFrame(rows, "k string, v double")
    wanted = [Quantile("p01", 0.01), Quantile("p50", 0.5), Quantile("p99", 0.99),
              Quantile("q25", 0.25, True), Quantile("q50", 0.5, True), Quantile("q99", 0.99, True)]
    got = {r["k"]: r for r in keyed_quantiles(df, ["k"], "v", wanted, partitions=partitions).collect()}
    assert "allnull" not in got
    for key in {r[0] for r in rows if r[0] != "allnull"}:
        vals = [v for k, v in rows if k == key]
        r = got[key]
        assert r["n"] == sum(v is not None for v in vals)
        for q in wanted:
            ref = interpolated(vals, q.p) if q.interpolate else discrete(vals, q.p)
            assert r[q.name] == pytest.approx(ref, rel=1e-12, abs=1e-12), (key, q)


def test_column_quantiles_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    got = {r["column_name"]: r for r in column_quantiles(
        df, ["a", "b"], [Quantile("m", 0.5)]).collect()}
    assert got["a"]["m"] == 1.0
    assert "b" not in got
    row = quantile_row(df, {"a50": ("a", 0.5, False), "b50": ("b", 0.5, False)}).collect()[0]
    assert row["a50"] == 1.0 and row["b50"] is None


@pytest.mark.parametrize("n,k", [(1, 3), (2, 3), (11, 3), (60, 7), (997, 3)])
def test_global_ntile_matches_builtin(spark, n, k):
    df = spark.createDataFrame([(i, float((i * 37) % 5)) for i in range(n)], "id long, d double")
    ours = global_ntile(df, ["d", "id"], k, partitions=4)
    builtin = df.withColumn("ref", F.ntile(k).over(Window.orderBy("d", "id")))
    joined = ours.join(builtin, ["id", "d"])
    assert joined.count() == n
    assert joined.where(F.col("tile") != F.col("ref")).count() == 0


def test_equal_values_tile_sizes(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(11)], "id long, d double")
    sizes = {r["tile"]: r["count"] for r in global_ntile(df, ["d", "id"], 3).groupBy("tile").count().collect()}
    assert sizes == {1: 4, 2: 4, 3: 3}


def test_keyed_summary_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("heavy", float(v)) for v in rng.integers(0, 500, 3000)]
    rows += [("heavy", None)] * 50
    rows += [("one", 4.5), ("constant", 2.0), ("constant", 2.0), ("constant", 2.0), ("empty", None)]
    rows += [("spread", float(v)) for v in rng.normal(10.0, 3.0, 257)]
    df = spark.createDataFrame(rows, "k string, v double")
    wanted = [Quantile("p50", 0.5, True), Quantile("d90", 0.9, False)]
    got = {r["k"]: r for r in keyed_summary(df, ["k"], "v", wanted, with_std=True,
                                            partitions=5).collect()}
    assert "empty" not in got
    for key in ("heavy", "one", "constant", "spread"):
        values = np.array(sorted(v for k, v in rows if k == key and v is not None))
        row = got[key]
        assert row["n"] == len(values)
        assert row["min"] == values.min() and row["max"] == values.max()
        assert row["mean"] == pytest.approx(values.mean(), rel=1e-12)
        if len(values) < 2:
            assert row["std"] is None
        else:
            assert row["std"] == pytest.approx(values.std(ddof=1), rel=1e-9, abs=1e-12)
        assert row["p50"] == pytest.approx(np.percentile(values, 50), rel=1e-12)
        assert row["d90"] == discrete(list(values), 0.9)
