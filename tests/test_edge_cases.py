"""Small hand-made tables with known answers, including awkward rows."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tablelens.functions import round_half_even, round_half_up
from tablelens.operators.association import pairwise_chi2, phik_from_chi2, phik_matrix
from tablelens.operators.cleaning import TrimRule, percentile_trim
from tablelens.operators.distributions import box_stats, equal_width_histogram
from tablelens.operators.profiling import duplicate_counts
from tablelens.plans import listings as L
from tablelens.plans import venues as V
from tablelens.sources.readers import ListingTables, VenueTables, read_csv
from tablelens.sources.schemas import ADVERTISEMENT, CITY, FLATS, REST_INFO, REST_PRICE, SETTLEMENT_TYPE
from tablelens.sources.writers import write_csv

NO_TRIM = Row(total_area_p99=1e9, rooms_p99=1000, balcony_p99=1000.0,
              ceiling_height_p99=1000.0, ceiling_height_p1=-1.0)


def listing_tables(spark, ads, flats, city=None, types=None):
    city = city or [("C1", "Town one"), ("C2", "Town two"), ("M0", "Metro")]
    types = types or [("T", "town"), ("V", "village")]
    return ListingTables(
        advertisement=spark.createDataFrame(ads, ADVERTISEMENT),
        flats=spark.createDataFrame(flats, FLATS),
        city=spark.createDataFrame(city, CITY),
        settlement_type=spark.createDataFrame(types, SETTLEMENT_TYPE),
    )


def test_rounding_halves(spark):
    row = spark.createDataFrame([(0.125, 1.015, -2.5)], "a double, b double, c double").select(
        round_half_up("a", 2).alias("up"), round_half_even("a", 2).alias("even"),
        round_half_up("b", 2).alias("b_up"), round_half_even("b", 2).alias("b_even"),
        round_half_up("c", 0).alias("c_up"),
    ).collect()[0]
    assert (row.up, row.even, row.b_up, row.b_even, row.c_up) == (0.13, 0.12, 1.02, 1.01, -3.0)


def test_rounding_keeps_values_too_large_for_a_decimal(spark):
    df = spark.createDataFrame([(1, 1e30), (2, -1e300), (3, None), (4, float("nan"))], "i int, x double")
    assert [r.x for r in df.orderBy("i").select(round_half_up("x").alias("x")).collect()] == [1e30, -1e300, None, None]


def test_trim_one_to_hundred(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(None,)], "v double")
    kept = percentile_trim(df, [TrimRule("v", 0.01, 0.99, keep_null=False)])
    assert sorted(r.v for r in kept.collect()) == [float(i) for i in range(2, 99)]
    kept_null = percentile_trim(df, [TrimRule("v", 0.01, 0.99, keep_null=True)])
    assert kept_null.where(F.col("v").isNull()).count() == 1


def test_trim_constant_column_keeps_no_value(spark):
    df = spark.createDataFrame([(5.0,)] * 10 + [(None,)], "v double")
    assert percentile_trim(df, [TrimRule("v", None, 0.99, keep_null=False)]).count() == 0
    assert percentile_trim(df, [TrimRule("v", None, 0.99, keep_null=True)]).count() == 1


def _flat(i, city, type_id, area=50.0):
    return (i, city, type_id, area, 2, 1.0, 2.7, 3)


def test_town_rules(spark):
    ads, flats = [], []
    i = 0
    # Two namesake towns C1 and C2 ("Twin") together with 101 listings, one sold.
    for n, city in [(60, "C1"), (41, "C2")]:
        for _ in range(n):
            i += 1
            ads.append((i, dt.date(2017, 3, 1), 10.0 if i == 1 else None, 1000.0))
            flats.append(_flat(i, city, "T"))
    # A town with exactly 100 listings, all sold: not more than 100, so absent.
    for _ in range(100):
        i += 1
        ads.append((i, dt.date(2017, 3, 1), 5.0, 1000.0))
        flats.append(_flat(i, "C3", "T"))
    # A town with 101 listings and no sale: absent.
    for _ in range(101):
        i += 1
        ads.append((i, dt.date(2017, 3, 1), None, 1000.0))
        flats.append(_flat(i, "C4", "T"))
    city = [("C1", "Twin"), ("C2", "Twin"), ("C3", "Hundred"), ("C4", "Unsold")]
    t = listing_tables(spark, ads, flats, city=city)
    rows = L.town_ranking(t, "M0", "T", 100, limits=NO_TRIM).collect()
    assert [(r.city, r.advs_count) for r in rows] == [("Twin", 101)]
    assert rows[0].sales_share == round(100 / 101, 2)
    unknown = listing_tables(spark, ads, flats, city=city, types=[("V", "village")])
    assert L.town_ranking(unknown, "M0", "T", 100, limits=NO_TRIM).count() == 0


def test_seasonality_town_and_village_rows(spark):
    ads = [
        (1, dt.date(2018, 12, 20), 30.0, 3000.0),   # town row, sold in January
        (2, dt.date(2018, 1, 5), 10.0, 2000.0),     # village row of a town locality, sold in January
        (3, dt.date(2018, 1, 7), None, 1000.0),     # town row published in January, not sold
    ]
    flats = [_flat(1, "C1", "T"), _flat(2, "C1", "V"), _flat(3, "C1", "T")]
    t = listing_tables(spark, ads, flats)
    rows = {r.month: r for r in L.monthly_seasonality(t, "T", 2015, 2018, limits=NO_TRIM).collect()}
    # January: one published (row 3); two sold (rows 1 and 2, the village row counts as sold).
    assert rows[1].published == 1 and rows[1].sold == 2
    # December: published but nothing closes in December, so the month is dropped.
    assert 12 not in rows


def test_resolution_and_unknown_types(spark):
    flats = [_flat(1, "C1", "T"), _flat(2, "C1", "V"), _flat(3, "C2", "V"), _flat(4, "C2", "X"),
             _flat(5, None, "T"), _flat(6, "C2", None)]
    t = listing_tables(spark, [], flats)
    resolved = {r.id: r.resolved_type_id for r in L.locality_type_resolution(t.flats, "T").collect()}
    assert resolved == {1: "T", 2: "T", 3: "V", 4: "X", 5: "T", 6: None}
    by_type = {r.type: r.count_adv for r in L.listings_by_type(t.flats, t.settlement_type).collect()}
    assert by_type == {"town": 2, "village": 2, None: 2}
    conflicts = {r.city_id: (r.type_count, r.has_town) for r in L.locality_type_conflicts(t.flats, "T").collect()}
    assert conflicts == {"C1": (2, True), "C2": (2, False)}


def test_zero_area_and_empty_tables(spark):
    ads = [(1, dt.date(2017, 1, 1), 3.0, 100.0), (2, dt.date(2017, 1, 1), None, 100.0)]
    flats = [_flat(1, "C1", "T", 0.0), _flat(2, "C1", "T", None)]
    t = listing_tables(spark, ads, flats)
    row = L.listing_unit_price_stats(t).collect()[0]
    assert row.min_ppm is None and row.med_ppm is None
    assert L.unit_price_histogram(t).count() == 0
    empty = listing_tables(spark, [], [])
    assert L.listing_duration_stats(empty.advertisement).collect()[0].med_de is None
    assert L.listing_sold_share(empty.advertisement).collect()[0].sold_share is None
    profile = L.listing_feature_profile(empty.flats).collect()
    assert len(profile) == 5 and all(r["min"] is None for r in profile)


def test_identical_rows_with_null(spark):
    df = spark.createDataFrame([("a", None)] * 3 + [("b", 1.0)], "id string, v double")
    row = duplicate_counts(df, "t").collect()[0]
    assert (row.rows, row.repeated_rows, row.repeated_ids, row.repeated_without_id) == (4, 2, 2, 2)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "v double")
    rows = equal_width_histogram(df, "v", 25).collect()
    assert len(rows) == 25 and rows[-1]["count"] == 1 and rows[-1].upper == 10.0
    assert sum(r["count"] for r in rows) == 11
    for r in rows:
        inside = [v for v in range(11) if r.lower <= v < r.upper or (r.bin == 25 and v == r.upper)]
        assert r["count"] == len(inside)
    same = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 5).collect()
    assert (same[0].lower, same[-1].upper) == (2.5, 3.5)
    assert [r["count"] for r in same] == [0, 0, 2, 0, 0]


def test_box_stats(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "v double")
    r = box_stats(df, "v").collect()[0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == (2.0, 3.0, 4.0, 1.0, 4.0)
    assert (r.outliers_low, r.outliers_high) == (0, 1)


def venue_tables(spark, info, price):
    return VenueTables(spark.createDataFrame(info, REST_INFO), spark.createDataFrame(price, REST_PRICE))


def test_venue_outer_join_and_flags(spark):
    info = [
        ("a", "Кафе", "x", "D1", "кафе", None, 4.0, 0, None),
        ("b", "Chain", "y", "D1", "бар", "ежедневно, круглосуточно", 4.5, 1, 10.0),
        ("c", "Chain", "z", "D2", "бар", "Ежедневно, круглосуточно", 3.5, 1, 20.0),
    ]
    price = [("b", "средние", None, None, None), ("p", "странные", None, None, None)]
    t = venue_tables(spark, info, price)
    venues = {r.id: r for r in V.venue_table(t, ["низкие", "средние", "выше среднего", "высокие"],
                                             "ежедневно, круглосуточно").collect()}
    assert set(venues) == {"a", "b", "c", "p"}
    assert venues["a"].is_24h is False and venues["b"].is_24h is True and venues["c"].is_24h is False
    assert venues["b"].price == "средние" and venues["p"].price is None and venues["p"].name is None
    mix = {r.category: (r.independent, r.chain_share) for r in V.venue_chain_mix_by_category(t.rest_info).collect()}
    assert mix == {"кафе": (1.0, 0.0), "бар": (0.0, 1.0)}
    shares = {r.category: r.is_chain for r in V.venue_chain_share_by_category(t.rest_info).collect()}
    assert shares == {"кафе": 0.0, "бар": 100.0}


def test_phik_extremes(spark):
    independent = [(a, b) for a in "xyz" for b in "pq" for _ in range(5)]
    diagonal = [(a, a) for a in "xyz" for _ in range(20)]
    for rows, expected in [(independent, 0.0), (diagonal, 1.0)]:
        df = spark.createDataFrame(rows, "u string, w string")
        phik = phik_matrix(pairwise_chi2(df, ["u", "w"])).collect()[0].phik
        assert phik == pytest.approx(expected, abs=1e-9)
    constant = spark.createDataFrame([("x", "p"), ("x", "q")], "u string, w string")
    assert phik_matrix(pairwise_chi2(constant, ["u", "w"])).collect()[0].phik is None


def test_phik_recovers_correlation():
    rng = np.random.default_rng(3)
    for rho in (0.0, 0.5, 0.8):
        n = 100000
        x = rng.standard_normal(n)
        y = rho * x + math.sqrt(1 - rho * rho) * rng.standard_normal(n)
        edges = np.linspace(-5, 5, 11)[1:-1]
        table = np.zeros((10, 10))
        np.add.at(table, (np.digitize(x, edges), np.digitize(y, edges)), 1)
        table = table[table.sum(1) > 0][:, table.sum(0) > 0]
        chi2 = n * ((table ** 2 / (table.sum(1, keepdims=True) * table.sum(0, keepdims=True))).sum() - 1)
        assert phik_from_chi2(chi2, n, *table.shape) == pytest.approx(rho, abs=0.05)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up venue rows with commas, quotes, a line break, spaces and Cyrillic text.
    rows = [
        ("1", 'Bar "Quote"', "street, 5", "D1", "бар,паб", "ежедневно, круглосуточно", 4.5, 1, 10.0),
        ("2", "Кафе ", " leading", "D2", "кафе", None, 3.0, 0, None),
        ("3", "Multi\nline", "x" * 600, "D3", "кофейня", "пн-пт 9:00–18:00", None, None, 0.0),
    ]
    df = spark.createDataFrame(rows, REST_INFO)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "venues")
    write_csv(df, path)
    back = {r.id: r for r in read_csv(spark, path, REST_INFO, multi_line=True).collect()}
    assert {r[0]: tuple(r) for r in rows} == {k: tuple(v) for k, v in back.items()}


def test_price_levels_and_name_groups_per_district(spark):
    levels = ["низкие", "средние", "выше среднего", "высокие"]
    info = [
        ("a", "Лазоша", "x", "D1", "бар", None, 4.0, 1, None),
        ("b", "ЛАЗОША", "x", "D1", "бар", None, 5.0, 1, None),
        ("c", "Лазоша ", "x", "D2", "кафе", None, 3.0, 0, None),
        ("d", "Ёлка", "x", "D2", "кафе", None, None, 0, None),
        ("e", "Елка", "x", None, "кафе", None, 4.0, 0, None),
    ]
    price = [
        ("a", "низкие", None, None, None),
        ("b", "низкие", None, None, None),
        ("c", "высокие", None, None, None),
        ("d", "средние", None, None, None),
        ("e", "низкие", None, None, None),     # no district: left out
        ("z", "низкие", None, None, None),     # price only, no venue: left out
    ]
    t = venue_tables(spark, info, price)
    got = {(r.district, r.price): (r.level_order, r.venues, r.share)
           for r in V.venue_price_level_by_district(t, levels).collect()}
    assert got == {
        ("D1", "низкие"): (1, 2, 100.0), ("D1", "средние"): (2, 0, 0.0),
        ("D1", "выше среднего"): (3, 0, 0.0), ("D1", "высокие"): (4, 0, 0.0),
        ("D2", "низкие"): (1, 0, 0.0), ("D2", "средние"): (2, 1, 50.0),
        ("D2", "выше среднего"): (3, 0, 0.0), ("D2", "высокие"): (4, 1, 50.0),
    }
    variants = {r.name_key: (r.spellings, r.venues, r.chain_venues, r.names)
                for r in V.venue_name_variants(t.rest_info).collect()}
    assert variants == {
        "лазоша": (3, 3, 2, ["ЛАЗОША", "Лазоша", "Лазоша "]),
        "елка": (2, 2, 0, ["Ёлка", "Елка"]),
    }
    top = [(r.name_key, r.category, r.outlets, r.spellings)
           for r in V.venue_top_chains_by_name_key(t.rest_info, "Кафе", 15).collect()]
    assert top == [("лазоша", "бар", 2, 2), ("елка", "кафе", 1, 2), ("лазоша", "кафе", 1, 1)]


def test_cup_price_per_district(spark):
    info = [(i, "n", "x", d, "кафе", None, 4.0, 0, None) for i, d in (("a", "D1"), ("b", "D1"), ("c", "D2"), ("d", "D3"), ("e", "D3"))]
    price = [(i, None, None, None, cup) for i, cup in (("a", 100.0), ("b", 250.0), ("c", 300.0), ("d", 0.0), ("e", None), ("z", 90.0))]
    rows = V.venue_cup_price_by_district(venue_tables(spark, info, price)).collect()
    assert [tuple(r) for r in rows] == [("D2", 1, 300.0, 300.0, 300.0), ("D1", 2, 100.0, 175.0, 250.0)]
