"""Ranking in range partitions gives the listing results that plain SQL gives."""

import pytest

from tablelens.plans import listing_jobs as J
from tablelens.plans import listing_sql as S
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (J.run_outlier_limits, S.OUTLIER_LIMITS_SQL),
    (J.run_sale_speed_tiles, S.SALE_SPEED_TILES_SQL),
    (J.run_sale_speed_segments, S.SALE_SPEED_SEGMENTS_SQL),
    (J.run_town_ranking, S.TOWN_RANKING_SQL),
    (J.run_listing_feature_profile, S.LISTING_FEATURE_PROFILE_SQL),
    (J.run_listing_unit_price_stats, S.LISTING_UNIT_PRICE_STATS_SQL),
    (J.run_listing_price_trend, S.LISTING_PRICE_TREND_SQL),
    (J.run_town_sale_speed, S.TOWN_SALE_SPEED_SQL),
    (J.run_listing_duration_stats, S.LISTING_DURATION_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_range_path_matches_sql(spark, job, sql):
    folder = data_folder("sf0.01")
    assert_same_rows(job(spark, folder), folder, sql)
