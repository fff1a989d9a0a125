"""Dashboard extract, comparable flats, monthly limits and the publication feed on small made-up listings."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tablelens.plans import listing_jobs as J
from tablelens.plans import listing_sql as S
from tablelens.plans.listing_offers import (
    _around_medians,
    limits_by_month,
    listing_comparables,
    listing_dashboard_extract,
    month_summaries,
    with_totals,
)
from tablelens.plans.listings import listings
from tablelens.sources.readers import read_listing_tables
from tablelens.sources.schemas import ADVERTISEMENT, FLATS
from tablelens.streaming.listing_feed import take_in_listings, with_problems
from tests.conftest import data_folder
from tests.oracle import assert_same_rows
from tests.test_listing_market import day, flat, market

JOBS = [
    (J.run_listing_comparables, S.LISTING_COMPARABLES_SQL),
    (J.run_listing_dashboard_extract, S.LISTING_DASHBOARD_EXTRACT_SQL),
    (J.run_listing_feed_intake, S.LISTING_FEED_INTAKE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__.removeprefix("run_") for j in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_folder(scale)), data_folder(scale), sql)


def test_nearest_areas_come_first_then_the_latest_sales(spark):
    sold = [flat(1, 0, 5, area=50.0), flat(2, 0, 9, area=50.0), flat(3, 0, 9, area=49.9), flat(4, 0, 1, area=50.2), flat(5, 0, 9, area=70.0),
            flat(6, 0, 9, area=90.0), flat(7, 0, -1, area=50.1), flat(8, 0, 9, area=50.1, rooms=3), flat(9, 4, 5, area=50.2)]
    offers = [flat(20, 0, None, area=50.1), flat(21, 0, None, area=500.0, city="C2"), flat(22, 0, None, area=None)]
    found = sorted(listing_comparables(market(spark, sold + offers)).collect())
    assert [(r.id, r.rank, r.comparable_id, r.area_gap) for r in found] == [(20, 1, 2, 0.1), (20, 2, 9, 0.1), (20, 3, 1, 0.1), (20, 4, 4, 0.1), (20, 5, 3, 0.2)]
    assert found[0].closing_date == day(9)


def test_flats_with_missing_or_endless_values_are_compared_as_far_as_they_go(spark):
    sold = [flat(1, 0, 5, None, area=50.0), flat(2, 0, 5, area=math.inf), flat(3, 0, 5, city=None), flat(4, 0, 5, rooms=None), flat(5, 0, 5, area=0.0)]
    offers = [flat(20, 0, None), flat(21, 0, None, area=math.inf), flat(22, 0, None, city=None), flat(23, 0, None, rooms=None)]
    found = sorted(listing_comparables(market(spark, sold + offers)).select("id", "rank", "comparable_id", "area_gap", "last_price").collect())
    assert found == [(20, 1, 1, 0.0, None), (20, 2, 2, math.inf, 1e6), (21, 1, 2, None, 1e6), (21, 2, 1, math.inf, None)]
    assert listing_comparables(market(spark, [flat(1, 0, 5), flat(2, 0, 5)])).count() == 0


def test_comparables_are_those_of_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [flat(i, rng.randint(0, 9), rng.choice([None, 0, 3, 7]), area=rng.randint(300, 330) / 10, rooms=rng.randint(1, 2)) for i in range(300)]
    expected = set()
    for i, _, days, _, _, area, rooms, _ in rows:
        if days is None:
            pairs = sorted((round(abs(area - s[5]), 2), -s[1] - s[2], s[0]) for s in rows if s[2] is not None and s[6] == rooms)
            expected |= {(i, rank, s, gap) for rank, (gap, _, s) in enumerate(pairs[:5], 1)}
    found = listing_comparables(market(spark, rows)).select("id", "rank", "comparable_id", "area_gap").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_totals_and_missing_values_have_rows_of_their_own(spark):
    rows = [flat(1, 0, 10, 100.0, area=1.0), flat(2, 0, 20, 200.0, area=1.0), flat(3, 400, None, 600.0, rooms=None, area=1.0), flat(4, 0, 30, city=None, area=0.0)]
    found = {tuple(r)[:6]: tuple(r)[6:] for r in listing_dashboard_extract(market(spark, rows)).collect()}
    assert found[None, None, None, True, True, True] == (4, 3, 20.0, 200.0)
    assert found[None, None, None, True, False, True] == (1, 0, None, 600.0)
    assert found[None, 2, 2020, False, False, False] == (1, 1, 30.0, None)
    assert found["C1", 2, 2020, False, False, False] == (2, 2, 10.0, 150.0)


def test_few_values_are_repeated_for_the_totals(spark):
    rng = random.Random(2)
    rows = [(f"C{i % 7}", i % 3 or None, 2015 + i % 4, "price", rng.lognormvariate(11, 0.5), 1) for i in range(20_000)]
    values = spark.createDataFrame(rows, "city_id string, rooms int, year int, measure string, value double, _cnt long").withColumn("step", F.expr("floor(log(value) * 64)"))
    dimensions = {"city_id": "all_localities", "rooms": "all_rooms", "year": "all_years"}
    around = _around_medians(values, dimensions).cache()
    assert around.count() < len(rows) / 2  # all values for all totals would be 8 times as many rows
    medians = "median(value)", "percentile_disc(0.5) WITHIN GROUP (ORDER BY value)"
    exact = with_totals(values, dimensions).groupBy("cell").agg(F.count("*"), *map(F.expr, medians)).collect()
    found = around.withColumn("value", F.explode(F.array_repeat("value", F.col("_cnt").cast("int")))).groupBy("cell").agg(F.count("*"), *map(F.expr, medians)).collect()
    assert len(exact) == 8 * 4 * 5 and set(found) == set(exact)


def test_limits_of_separate_deliveries_are_near_the_exact_ones(spark):
    rng = random.Random(1)
    rows = [(i, dt.date(2020, 1 + i % 3, 5), rng.lognormvariate(4, 1), i % 9, None if i % 3 == 0 else float(i % 6), None) for i in range(60_000)]
    df = spark.createDataFrame(rows, "id long, first_day_exposition date, total_area double, rooms int, balcony double, ceiling_height double")
    summaries = month_summaries(df.where("id % 2 = 0")).unionByName(month_summaries(df.where("id % 2 = 1")))
    found = limits_by_month(summaries).orderBy("month").collect()
    assert [(r.month.month, r.listings) for r in found] == [(1, 20_000), (2, 40_000), (3, 60_000)]
    for r in found:
        values = sorted(x[2] for x in rows if x[1].month <= r.month.month)
        assert abs(values.index(r.total_area_p99) + 1 - math.ceil(0.99 * len(values))) <= math.ceil(0.002 * len(values))
        assert r.ceiling_height_p1 is None
    assert found[0].balcony_p99 is None and found[1].balcony_p99 in (4.0, 5.0) and found[2].rooms_p99 == 8


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_limits_end_at_those_of_all_listings(spark, scale):
    rows = listings(read_listing_tables(spark, data_folder(scale)))
    last = J.run_listing_limits_by_month(spark, data_folder(scale)).orderBy(F.desc("month")).first()
    exact = rows.agg(F.count("*"), F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY total_area)"), F.expr("percentile_disc(0.01) WITHIN GROUP (ORDER BY ceiling_height)")).first()
    assert (last.listings, last.total_area_p99, last.ceiling_height_p1) == tuple(exact)  # so few rows are stored exactly


def test_the_feed_goes_on_where_it_stopped(spark, tmp_path):
    flats = spark.createDataFrame([(i, "C1", "T", 50.0, 2, None, None, 1) for i in range(1, 5)], FLATS)
    deliveries = [
        [(1, day(0), 5.0, 10.0), (1, day(0), 5.0, 10.0), (2, day(0), -1.0, 0.0), (9, day(0), -1.0, 10.0)],
        [(1, day(0), 5.0, 10.0), (9, day(0), -1.0, 10.0), (3, day(1), None, 0.0), (4, day(1), None, 10.0)],
        [],
    ]
    seen = []
    for rows in deliveries:
        spark.createDataFrame(rows, ADVERTISEMENT).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        taken = take_in_listings(spark, str(tmp_path / "in"), flats, str(tmp_path / "out"))
        seen.append(sorted((r.id, r.problem) for r in taken.collect()))
    assert seen[0] == [(1, None), (2, "bad duration"), (9, "no flat")]
    assert seen[1] == seen[2] == [(1, None), (2, "bad duration"), (3, "bad price"), (4, None), (9, "no flat")]
    assert {r.id for r in spark.read.parquet(str(tmp_path / "out/accepted")).collect()} == {1, 4}


def test_the_feed_never_gathers_all_flats(spark):
    t = market(spark, [flat(i, 0, None) for i in range(3)])
    plan = with_problems(t.advertisement, t.flats)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
