"""Venue jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from tablelens.plans import venue_jobs as J
from tablelens.plans import venue_sql as S
from tests.conftest import data_folder
from tests.oracle import assert_same_rows

CASES = [
    (J.run_venue_schema_profile, S.VENUE_SCHEMA_PROFILE_SQL),
    (J.run_venue_preview, S.VENUE_PREVIEW_SQL),
    (J.run_venue_null_profile, S.VENUE_NULL_PROFILE_SQL),
    (J.run_venue_duplicate_check, S.VENUE_DUPLICATE_CHECK_SQL),
    (J.run_venue_missing_cause, S.VENUE_MISSING_CAUSE_SQL),
    (J.run_venue_distinct_values, S.VENUE_DISTINCT_VALUES_SQL),
    (J.run_venue_downcast_plan, S.VENUE_DOWNCAST_PLAN_SQL),
    (J.run_venue_category_share, S.VENUE_CATEGORY_SHARE_SQL),
    (J.run_venue_district_share, S.VENUE_DISTRICT_SHARE_SQL),
    (J.run_venue_district_mix, S.VENUE_DISTRICT_MIX_SQL),
    (J.run_venue_category_by_district, S.VENUE_CATEGORY_BY_DISTRICT_SQL),
    (J.run_venue_chain_share, S.VENUE_CHAIN_SHARE_SQL),
    (J.run_venue_chain_share_by_category, S.VENUE_CHAIN_SHARE_BY_CATEGORY_SQL),
    (J.run_venue_chain_mix_by_category, S.VENUE_CHAIN_MIX_BY_CATEGORY_SQL),
    (J.run_venue_price_level_share, S.VENUE_PRICE_LEVEL_SHARE_SQL),
    (J.run_venue_price_level_by_district, S.VENUE_PRICE_LEVEL_BY_DISTRICT_SQL),
    (J.run_venue_median_seats, S.VENUE_MEDIAN_SEATS_SQL),
    (J.run_venue_mean_rating, S.VENUE_MEAN_RATING_SQL),
    (J.run_venue_always_open_count, S.VENUE_ALWAYS_OPEN_COUNT_SQL),
    (J.run_venue_name_check, S.VENUE_NAME_CHECK_SQL),
    (J.run_venue_name_variants, S.VENUE_NAME_VARIANTS_SQL),
    (J.run_venue_top_chains, S.VENUE_TOP_CHAINS_SQL),
    (J.run_venue_top_chain_categories, S.VENUE_TOP_CHAIN_CATEGORIES_SQL),
    (J.run_venue_top_chains_by_name_key, S.VENUE_TOP_CHAINS_BY_NAME_KEY_SQL),
    (J.run_venue_bill_by_district, S.VENUE_BILL_BY_DISTRICT_SQL),
    (J.run_venue_cup_price_by_district, S.VENUE_CUP_PRICE_BY_DISTRICT_SQL),
    (J.run_venue_bill_by_district_all, S.VENUE_BILL_BY_DISTRICT_ALL_SQL),
    (J.run_venue_seats_describe, S.VENUE_SEATS_DESCRIBE_SQL),
    (J.run_venue_rating_describe, S.VENUE_RATING_DESCRIBE_SQL),
    (J.run_venue_seats_histogram, S.VENUE_SEATS_HISTOGRAM_SQL),
    (J.run_venue_rating_histogram, S.VENUE_RATING_HISTOGRAM_SQL),
    (J.run_venue_seats_box_stats, S.VENUE_SEATS_BOX_STATS_SQL),
    (J.run_venue_rating_box_stats, S.VENUE_RATING_BOX_STATS_SQL),
    (J.run_venue_rating_histogram_by_price, S.VENUE_RATING_HISTOGRAM_BY_PRICE_SQL),
    (J.run_venue_rating_density_by_price, S.VENUE_RATING_DENSITY_BY_PRICE_SQL),
    (J.run_venue_pairwise_chi2, S.VENUE_PAIRWISE_CHI2_SQL),
    (J.run_venue_opening_gaps, S.VENUE_OPENING_GAPS_SQL),
    (J.run_venue_compact_table, S.VENUE_COMPACT_TABLE_SQL),
    (J.run_venue_street_market, S.VENUE_STREET_MARKET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_venue_job_matches_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql, rel=1e-7)
