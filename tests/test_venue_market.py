"""Opening hours, gaps in the offer and the compact table on small made-up venues with answers worked out by hand."""

import random

import pytest
from pyspark.sql import functions as F

from tablelens.functions.opening_hours import open_hours
from tablelens.plans import venue_jobs as J
from tablelens.plans.venue_market import (
    venue_hours_read,
    venue_open_by_hour,
    venue_opening_gaps,
    venue_repeated_entries,
    venue_street_market,
    venues_with_unreadable_hours,
    venues_without_street,
)
from tablelens.plans.venue_sql import VENUE_REPEATED_ENTRIES_SQL
from tablelens.sources.readers import VenueTables
from tablelens.sources.schemas import REST_INFO, REST_PRICE
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

MONDAY, SATURDAY, SUNDAY = 0, 5 * 24, 6 * 24


def hours(*spans):
    return sorted(h % 168 for first, last in spans for h in range(first, last))


READ = [
    ("ежедневно, 10:00–12:00", hours(*((d * 24 + 10, d * 24 + 12) for d in range(7)))),
    (" Ежедневно,\n КРУГЛОСУТОЧНО ", hours((0, 168))),
    ("пн 09:30–11:30", hours((10, 12))),
    ("пн,сб 10:00–11:00; вс круглосуточно", hours((10, 11), (SATURDAY + 10, SATURDAY + 11), (SUNDAY, SUNDAY + 24))),
    ("вс 22:00–02:00", hours((SUNDAY + 22, SUNDAY + 26))),
    ("пн 12:00–12:00", hours((12, 36))),
    ("пн 10:00–15:00, перерыв 12:00–13:00", hours((10, 12), (13, 15))),
    ("сб 22:00–04:00, перерыв 00:30–02:00", hours((SATURDAY + 22, SATURDAY + 25), (SATURDAY + 26, SATURDAY + 28))),
    ("пн-вт 23:00–01:00; вт 00:00–03:00", hours((23, 27), (47, 49))),
]
UNREADABLE = ["", "по записи", "вс-пн 10:00–12:00", "пн 10:00–24:00", "пн 10:00", "пн 10:00–12:00;", "10:00–12:00",
              "пн 10:00–12:00 и по записи", "пн 10:00–12:00, перерыв 13:00–14:00", "пн 10:00-12:00"]


def test_hours_of_the_week(spark):
    rows = spark.createDataFrame([(t,) for t, _ in READ] + [(t,) for t in UNREADABLE] + [(None,)], "hours string")
    found = {r.hours: r.open for r in rows.select("hours", open_hours(F.col("hours")).alias("open")).collect()}
    assert found == dict(READ) | dict.fromkeys([*UNREADABLE, None])


def test_each_part_is_taken_apart_once(spark):
    plan = spark.range(1).select(open_hours(F.col("id").cast("string")).alias("open"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 3  # days, times and break


def venue(i, district="A", category="x", hours=None, rating=4.0, seats=None):
    return i, "name", "address", district, category, hours, rating, 0, seats


def test_timetable_has_every_hour_and_sets_unreadable_venues_aside(spark):
    info = spark.createDataFrame([
        venue("1", hours="пн 10:00–12:00"), venue("2", hours="ежедневно, круглосуточно"), venue("3", hours="?"), venue("4"),
        venue("5", category="y", hours="?"),
    ], REST_INFO)
    found = {(r.category, r.weekday, r.hour): (r.open_venues, r.open_share) for r in venue_open_by_hour(info).collect()}
    assert len(found) == 2 * 168
    assert found["x", 1, 10] == (2, 100.0) and found["x", 1, 12] == (1, 50.0) and found["y", 7, 23] == (0, None)
    assert sorted(map(tuple, venues_with_unreadable_hours(info).collect())) == [("3", "?"), ("5", "?")]


def test_hours_are_read_once_for_each_text(spark):
    info = spark.createDataFrame([venue(str(i), hours=h) for i, h in enumerate(["?", "?", "", None, "пн 10:00–12:00"])], REST_INFO)
    aside = venues_with_unreadable_hours(info)
    assert "regexp" not in aside._jdf.queryExecution().optimizedPlan().toString()  # nothing is left to read for single venues
    assert sorted(map(tuple, aside.collect())) == [("0", "?"), ("1", "?"), ("2", "")]
    read = venue_hours_read(info)
    assert read.count() == 4
    assert venues_with_unreadable_hours(info, read).count() == 3 and venue_open_by_hour(info, read).count() == 168


def test_gaps_include_pairs_without_a_venue(spark):
    info = [venue("1", seats=0.0), venue("2", seats=5.0, rating=5.0), venue("3", "A", "y"), venue("4", "B", "x", seats=7.0)]
    prices = [("1", None, None, 0.0, None), ("2", None, None, 300.0, None), ("9", None, None, 900.0, None)]
    found = venue_opening_gaps(VenueTables(spark.createDataFrame(info, REST_INFO), spark.createDataFrame(prices, REST_PRICE)))
    assert {tuple(r) for r in found.collect()} == {
        ("A", "x", 2, 2.25, 2 / 2.25, 2.5, 4.5, 300.0),
        ("A", "y", 1, 0.75, 1 / 0.75, None, 4.0, None),
        ("B", "x", 1, 0.75, 1 / 0.75, 7.0, 4.0, None),
        ("B", "y", 0, 0.25, 0.0, None, None, None),
    }


def test_streets_are_compared_whatever_their_spelling(spark):
    addresses = ["City,  Long   STREET , 1", "Other, long street, 2, b", "City, long street, 3", "City, Ель, 1", "City, 5", "City, , 5", ""]
    categories = ["y", "x", "z", "x", "x", "x", "x"]
    rows = [(str(i), "name", a, "A", c, None, 3.0 + i, int(i == 0), None) for i, (a, c) in enumerate(zip(addresses, categories))]
    prices = [("0", None, None, 0.0, None), ("1", None, None, 100.0, None), ("2", None, None, 200.0, None), ("9", None, None, 9.0, None)]
    t = VenueTables(spark.createDataFrame(rows, REST_INFO), spark.createDataFrame(prices, REST_PRICE))
    assert [tuple(r) for r in venue_street_market(t).collect()] == [
        ("long street", 3, pytest.approx(100 / 3), "x", pytest.approx(100 / 3), 4.0, 150.0), ("ель", 1, 0.0, "x", 100.0, 6.0, None)
    ]
    assert {r.id for r in venues_without_street(t.rest_info).collect()} == {"4", "5", "6"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_compact_table_keeps_its_types_and_levels_when_read_back(spark, scale):
    stored = J.run_venue_compact_table(spark, data_folder(scale))
    types = dict(stored.dtypes)
    assert {c: types[c] for c in J.COMPACT_TYPES} == J.COMPACT_TYPES
    assert stored.schema["price"].metadata["ordered_levels"] == list(J.PRICE_LEVELS)
    assert stored.where("category IS NULL").count() == 0
    full = J.run_venue_table(spark, data_folder(scale))
    assert stored.count() == full.count()
    assert stored.where(F.col("category") == J.NO_CATEGORY).count() == full.where("category IS NULL").count()


def repeated(spark, rows):
    venues = [(i, name, address, "Д", category, None, 4.0, 0, None) for i, name, address, category in rows]
    return sorted(map(tuple, venue_repeated_entries(spark.createDataFrame(venues, REST_INFO)).collect()))


def test_entries_of_one_venue_under_two_ids(spark):
    rows = [("b", "Чайная Ёлка", "Улица  Мира, 1", "кафе"), ("a", " чайная  елки", "улица мира, 1 ", "бар"), ("c", "Чайная елка", "улица мира, 2", "кафе"),
            ("d", "Суши", "x", "кафе"), ("e", "Сушы", "x", "кафе"), ("f", "суши", "x", "кафе")]
    assert repeated(spark, rows) == [("a", "b", 1, False), ("d", "f", 0, True)]


def test_no_similar_names_at_a_crowded_address_are_missed(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("аб") for _ in range(rng.randint(1, 16))) for _ in range(150)}
    rows = [(f"{i:03d}", name, "one address", "кафе") for i, name in enumerate(sorted(names))]
    plain = spark.createDataFrame([(a[0], b[0], a[1], b[1]) for a in rows for b in rows if a[0] < b[0]], "id string, repeat_id string, a string, b string")
    near = plain.where("levenshtein(a, b) * 5 <= greatest(length(a), length(b))").selectExpr("id", "repeat_id", "levenshtein(a, b)", "true")
    assert repeated(spark, rows) == sorted(map(tuple, near.collect())) != []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_entries_match_sql(spark, scale):
    assert_same_rows(J.run_venue_repeated_entries(spark, data_folder(scale)), data_folder(scale), VENUE_REPEATED_ENTRIES_SQL)
