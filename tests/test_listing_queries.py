"""Listing jobs against their reference SQL, on the regular and the odd tables."""


import pytest

from tablelens.plans import listing_jobs as J
from tablelens.plans import listing_sql as S
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (J.run_outlier_limits, S.OUTLIER_LIMITS_SQL),
    (J.run_listing_outlier_trim, S.LISTING_OUTLIER_TRIM_SQL),
    (J.run_town_ranking, S.TOWN_RANKING_SQL),
    (J.run_town_ranking_by_locality, S.TOWN_RANKING_BY_LOCALITY_SQL),
    (J.run_locality_name_variants, S.LOCALITY_NAME_VARIANTS_SQL),
    (J.run_sale_speed_tiles, S.SALE_SPEED_TILES_SQL),
    (J.run_sale_speed_segments, S.SALE_SPEED_SEGMENTS_SQL),
    (J.run_monthly_seasonality, S.MONTHLY_SEASONALITY_SQL),
    (J.run_locality_listing_summary, S.LOCALITY_LISTING_SUMMARY_SQL),
    (J.run_listing_price_trend, S.LISTING_PRICE_TREND_SQL),
    (J.run_town_sale_speed, S.TOWN_SALE_SPEED_SQL),
    (J.run_listing_date_range, S.LISTING_DATE_RANGE_SQL),
    (J.run_listings_by_type, S.LISTINGS_BY_TYPE_SQL),
    (J.run_listing_duration_stats, S.LISTING_DURATION_STATS_SQL),
    (J.run_listing_sold_share, S.LISTING_SOLD_SHARE_SQL),
    (J.run_listing_metro_share, S.LISTING_METRO_SHARE_SQL),
    (J.run_listing_unit_price_stats, S.LISTING_UNIT_PRICE_STATS_SQL),
    (J.run_listing_feature_profile, S.LISTING_FEATURE_PROFILE_SQL),
    (J.run_advertisement_duplicates, S.ADVERTISEMENT_DUPLICATES_SQL),
    (J.run_locality_type_conflicts, S.LOCALITY_TYPE_CONFLICTS_SQL),
    (J.run_locality_type_resolution, S.LOCALITY_TYPE_RESOLUTION_SQL),
    (J.run_listing_area_box_stats, S.LISTING_AREA_BOX_STATS_SQL),
    (J.run_unit_price_histogram, S.UNIT_PRICE_HISTOGRAM_SQL),
    (J.run_listing_time_to_sell, S.LISTING_TIME_TO_SELL_SQL),
    (J.run_listing_stock_by_month, S.LISTING_STOCK_BY_MONTH_SQL),
    (J.run_listing_relistings, S.LISTING_RELISTINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_listing_job_matches_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)
