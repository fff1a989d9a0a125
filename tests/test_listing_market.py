"""Supply, demand and prices of flats on small made-up listings with answers worked out by hand."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tablelens.plans.listing_market import listing_relistings, listing_sale_drivers, listing_stock_by_month, listing_time_to_sell
from tablelens.plans.listing_prices import listing_price_estimate
from tests.test_edge_cases import listing_tables

JAN1 = dt.date(2020, 1, 1)


def day(n):
    return JAN1 + dt.timedelta(days=n)


def market(spark, rows):
    """Tables from rows of id, publication day, days listed, price, locality, area, rooms and floor."""
    ads = [(i, day(d), t, p) for i, d, t, p, *_ in rows]
    flats = [(i, c, "T", a, r, None, None, f) for i, _, _, _, c, a, r, f in rows]
    return listing_tables(spark, ads + ads[:2], flats)


def flat(i, published, days, price=1e6, city="C1", area=50.0, rooms=2, floor=3):
    return i, published, None if days is None else float(days), price, city, area, rooms, floor


def test_open_listings_count_until_the_last_date(spark):
    # Days seen: sold after 10 and 20, open for 30 (published on day 0) and 10 (published on day 20); the last date is day 30.
    rows = [flat(1, 0, 10), flat(2, 10, 20), flat(3, 0, None), flat(4, 20, None)]
    rows += [flat(5, 30, None, city="M0"), flat(6, 0, 5, rooms=None), flat(7, 0, 5, city=None), flat(8, 0, -5)]
    found = {(r.region, r.rooms): r for r in listing_time_to_sell(market(spark, rows), "M0").collect()}
    assert set(found) == {("other localities", 2), ("main city", 2)}
    other = found["other localities", 2]
    # 1 of 4 at day 10, then 1 of the 2 still seen at day 20.
    assert (other.listings, other.sold, other.median_days) == (4, 2, 20)
    assert (other.unsold_30, other.unsold_90) == (pytest.approx(0.375), pytest.approx(0.375))
    metro = found["main city", 2]
    assert (metro.listings, metro.sold, metro.median_days, metro.unsold_180) == (1, 0, None, 1.0)


def test_half_sold_is_the_median_and_half_days_round_to_even(spark):
    rows = [flat(1, 0, 2.5), flat(2, 0, 3.5), flat(3, 100, None), flat(4, 0, 200)]
    found = listing_time_to_sell(market(spark, rows), "M0").first()
    assert found.median_days == 4 and found.unsold_30 == pytest.approx(0.5)


def drivers(spark, rows):
    return {r.feature: (r.rate_ratio, r.low, r.high) for r in listing_sale_drivers(market(spark, rows), "M0").collect()}


def test_sale_drivers_have_the_greatest_likelihood(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        city, rooms, area = rng.choice(["M0", "C1"]), rng.randint(1, 4), rng.uniform(25, 90)
        published, days = rng.randint(0, 60), round(rng.expovariate((2 if city == "M0" else 1) / 40))
        rows.append(flat(i, published, days if published + days <= 90 else None, area * rng.uniform(5e4, 2e5), city, area, rooms))
    left_out = [flat(900, 0, 1, rooms=None), flat(901, 0, -1), flat(902, 0, 1, city=None), flat(903, 0, 1, 0.0), flat(904, 900, 1, area=0.0)]
    found = drivers(spark, rows + left_out)
    # No row has a balcony, so both of its features are constant.
    assert found["balcony"] == found["balcony_unknown"] == (None, None, None)

    last = max(p + (t or 0) for _, p, t, *_ in rows)
    seen = np.array([last - p if t is None else t for _, p, t, *_ in rows])
    sold = [i for i, r in enumerate(rows) if r[2] is not None]
    x = np.array([[c == "M0", math.log(a), math.log(price / a), r] for _, _, _, price, c, a, r, _ in rows], float)
    x = (x - x.mean(0)) / x.std(0)

    def likelihood(b):
        return sum(x[i] @ b - math.log(np.exp(x[seen >= seen[i]] @ b).sum()) for i in sold)

    names = ["main_city", "log_area", "log_price_per_meter", "rooms"]
    best, h, unit = np.log([found[f][0] for f in names]), 1e-3, np.eye(4)
    slope = [(likelihood(best + h * u) - likelihood(best - h * u)) / (2 * h) for u in unit]
    assert np.allclose(slope, 0, atol=1e-3)
    bend = [[(likelihood(best + h * (u + v)) - likelihood(best + h * (u - v)) - likelihood(best - h * (u - v)) + likelihood(best - h * (u + v))) / (4 * h * h) for v in unit] for u in unit]
    errors = np.sqrt(np.diag(np.linalg.inv(-np.array(bend))))
    assert np.allclose(np.log([found[f][1] for f in names]), best - 1.96 * errors, atol=1e-4)
    assert np.allclose(np.log([found[f][2] for f in names]), best + 1.96 * errors, atol=1e-4)
    assert found["main_city"][1] > 1  # flats in the main city were made to sell twice as fast


def test_sale_drivers_without_a_single_best_value_are_null(spark):
    nothing = dict.fromkeys(["main_city", "log_area", "log_price_per_meter", "rooms", "balcony", "balcony_unknown"], (None, None, None))
    assert drivers(spark, [flat(1, 0, None), flat(2, 3, None, city="M0")]) == nothing
    assert drivers(spark, [flat(1, 0, -1)]) == nothing
    # Nothing is ever sold in the main city, so its ratio could be as near to 0 as one likes; the effect of rooms still shows.
    rows = [flat(i, 0, i + 1, rooms=i % 2 + 1, price=1e6) for i in range(8)] + [flat(20, 0, None, city="M0"), flat(21, 0, None, city="M0", rooms=1)]
    found = drivers(spark, rows)
    assert found["main_city"] == (None, None, None) and found["rooms"][1] < found["rooms"][0] < found["rooms"][2]


def test_stock_runs_through_months_without_events(spark):
    # Published in January (2), April (1); sold in January (1) and May (1).
    rows = [flat(1, 0, 5), flat(2, 3, 130), flat(3, 100, None), flat(4, 95, 0, city="M0"), flat(5, 0, -1)]
    found = listing_stock_by_month(market(spark, rows), "M0").collect()
    other = [(r.month.month, r.published, r.sold, r.open_at_end, r.months_of_supply) for r in found if r.region == "other localities"]
    assert other == [(1, 2, 1, 1, 1.0), (2, 0, 0, 1, None), (3, 0, 0, 1, None), (4, 1, 0, 2, None), (5, 0, 1, 1, 1.0)]
    metro = [(r.month.month, r.published, r.sold, r.open_at_end) for r in found if r.region == "main city"]
    assert metro == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 1, 1, 0), (5, 0, 0, 0)]


def relisted(spark, rows):
    return {r.id: (r.previous_id, r.gap_days, r.price_change_pct) for r in listing_relistings(market(spark, rows)).collect()}


def test_the_last_closed_listing_of_a_flat_precedes_the_next(spark):
    rows = [
        flat(1, 0, 10, 100.0), flat(2, 5, 10, 200.0), flat(3, 1, 14, 400.0),  # closed on day 10, 15 and 15
        flat(4, 15, None, 300.0),  # on the closing day of 2 and 3: the smaller id counts
        flat(5, 45, 1, 100.0), flat(6, 47, None),  # 30 days after day 15; then one day after 5 closed
        flat(7, 77, None),  # 31 days after 5 closed
        flat(8, 20, None, floor=4), flat(9, 20, None, rooms=None), flat(10, 20, None, city="C2"),
    ]
    assert relisted(spark, rows) == {4: (2, 0, 50.0), 5: (2, 30, -50.0), 6: (5, 1, pytest.approx(999900.0))}


def test_closings_on_or_before_the_publication_day(spark):
    same_day = [flat(1, 0, 0, 0.0), flat(2, 0, None)]
    assert relisted(spark, same_day) == {}
    assert relisted(spark, [*same_day, flat(3, 1, None)]) == {3: (1, 1, None)}
    # Published on day 10 and, by its negative duration, closed on day 6: no earlier listing for one published on day 8.
    assert relisted(spark, [flat(1, 10, -4), flat(2, 8, None), flat(3, 11, None)]) == {3: (1, 5, 0.0)}


def test_many_equal_flats_have_one_predecessor_each(spark):
    rows = [flat(i, i % 40, 1) for i in range(400)]
    assert relisted(spark, rows) == {i: (i % 40 - 1, 0, 0.0) for i in range(400) if i % 40}


def test_gaps_are_found_on_every_day_of_the_year(spark):
    # Flats on floor d close on day d; the next listing comes 30 days later and counts, or 31 days later and does not.
    rows = [r for d in range(1, 366) for r in (flat(2 * d, d - 1, 1, floor=d), flat(2 * d + 1, d + 30 + d % 2, None, floor=d))]
    assert relisted(spark, rows) == {2 * d + 1: (2 * d, 30, 0.0) for d in range(2, 366, 2)}


def test_flats_with_missing_features_are_never_the_same(spark):
    missing = [{"city": None}, {"area": None}, {"rooms": None}, {"floor": None}]
    rows = [r for i, m in enumerate(missing) for r in (flat(2 * i, 0, 1, **m), flat(2 * i + 1, 2, None, **m))]
    assert relisted(spark, rows) == {}
    assert relisted(spark, [flat(1, 0, 1, None), flat(2, 2, 1, 5.0), flat(3, 4, None, None)]) == {2: (1, 1, None), 3: (2, 1, None)}


def sold_flats():
    """Localities at 100 and 200 thousand a metre, where each further room takes off a tenth."""
    rows = []
    for i in range(240):
        city, rooms, area = ("C1", "C2")[i % 2], i % 3 + 1, 30.0 + i % 50
        rows.append(flat(i, 0, 10, area * (1e5, 2e5)[i % 2] * 0.9**rooms, city, area, rooms, i % 9 + 1))
    return [*rows, flat(900, 0, 10, 70.0, "C1", 40.0, 2, 3)]  # a price entered in thousands


def test_estimates_follow_locality_and_rooms(spark):
    offers = [flat(1000, 0, None, 9e6, "C1"), flat(1001, 0, None, 1.0, "C2"), flat(1002, 0, None, 0.0, "C9"),
              flat(1003, 0, None, 5e6, None, 50.0, None), flat(1004, 0, None, 5e6, "C1", None), flat(1005, 0, None, 5e6, "C1", 0.0)]
    found = {r.id: r for r in listing_price_estimate(market(spark, sold_flats() + offers)).collect()}
    assert set(found) == {1000, 1001, 1002, 1003}
    assert found[1000].estimated_price == pytest.approx(50 * 1e5 * 0.81, rel=0.05)
    assert found[1001].estimated_price == pytest.approx(50 * 2e5 * 0.81, rel=0.05)
    assert found[1000].estimated_price < found[1002].estimated_price < found[1001].estimated_price
    assert all(r.estimated_price > 0 and math.isfinite(r.estimated_price) for r in found.values())
    assert found[1000].gap_pct == pytest.approx(100 * (9e6 / found[1000].estimated_price - 1))


def test_prices_of_open_listings_change_no_estimate(spark):
    def estimates(price):
        offers = [flat(1000 + i, 0, None, price * (i + 1), "C1", 40.0 + i) for i in range(5)]
        return {r.id: r.estimated_price for r in listing_price_estimate(market(spark, sold_flats() + offers)).collect()}

    assert estimates(1e6) == estimates(3e9)


def test_without_sales_there_is_no_estimate(spark):
    assert [r.estimated_price for r in listing_price_estimate(market(spark, [flat(1, 0, None), flat(2, 0, None)])).collect()] == [None, None]
