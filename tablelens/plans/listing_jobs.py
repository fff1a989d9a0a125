"""Listing jobs: read a folder of listing tables and run one analysis.

Each ``run_*`` function takes ``(spark, folder)`` where ``folder`` holds
``advertisement``, ``flats``, ``city`` and ``settlement_type`` as Parquet, and
returns the result DataFrame. The defaults below are the codes of this
listing export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans import listing_market, listing_offers, listing_prices
from tablelens.plans import listings as L
from tablelens.sources.readers import read_listing_tables, read_table, table_path

# Codes of the listing export: the main city, and the 'город' (town) settlement type.
METRO_ID = "R4WN"
TOWN_TYPE_ID = "G7QK"
# Publication years of the seasonality report, inclusive.
FIRST_YEAR, LAST_YEAR = 2015, 2018
# A town needs more than this many listings to be ranked.
MIN_LISTINGS = 100


def run_listing_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_date_range(read_table(spark, folder, "advertisement"))


def run_listings_by_type(spark: SparkSession, folder: str) -> DataFrame:
    t = read_listing_tables(spark, folder)
    return L.listings_by_type(t.flats, t.settlement_type)


def run_listing_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_duration_stats(L.unique_publications(read_table(spark, folder, "advertisement")))


def run_listing_sold_share(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_sold_share(L.unique_publications(read_table(spark, folder, "advertisement")))


def run_listing_metro_share(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_metro_share(read_table(spark, folder, "flats"), METRO_ID)


def run_listing_unit_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_unit_price_stats(read_listing_tables(spark, folder))


def run_listing_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_feature_profile(read_table(spark, folder, "flats"))


def run_advertisement_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return L.advertisement_duplicates(read_table(spark, folder, "advertisement"))


def run_outlier_limits(spark: SparkSession, folder: str) -> DataFrame:
    return L.outlier_limits(read_table(spark, folder, "flats"))


def run_listing_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_outlier_trim(read_table(spark, folder, "flats"))


def run_locality_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return L.locality_type_conflicts(read_table(spark, folder, "flats"), TOWN_TYPE_ID)


def run_locality_type_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return L.locality_type_resolution(read_table(spark, folder, "flats"), TOWN_TYPE_ID)


def run_listing_area_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_area_box_stats(read_table(spark, folder, "flats"))


def run_unit_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return L.unit_price_quantiles_approx(read_listing_tables(spark, folder))


def run_unit_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return L.unit_price_histogram(read_listing_tables(spark, folder))


def run_locality_listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.locality_listing_summary(read_listing_tables(spark, folder))


def run_sale_speed_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.sale_speed_tiles(read_listing_tables(spark, folder))


def run_sale_speed_segments(spark: SparkSession, folder: str) -> DataFrame:
    return L.sale_speed_segments(read_listing_tables(spark, folder), METRO_ID, TOWN_TYPE_ID)


def run_monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return L.monthly_seasonality(read_listing_tables(spark, folder), TOWN_TYPE_ID, FIRST_YEAR, LAST_YEAR)


def run_town_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return L.town_ranking(read_listing_tables(spark, folder), METRO_ID, TOWN_TYPE_ID, MIN_LISTINGS)


def run_town_ranking_by_locality(spark: SparkSession, folder: str) -> DataFrame:
    return L.town_ranking_by_locality(read_listing_tables(spark, folder), METRO_ID, TOWN_TYPE_ID, MIN_LISTINGS)


def run_locality_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = read_listing_tables(spark, folder)
    return L.locality_name_variants(t.flats, t.city)


def run_listing_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_price_trend(read_listing_tables(spark, folder), METRO_ID)


def run_town_sale_speed(spark: SparkSession, folder: str) -> DataFrame:
    return L.town_sale_speed(read_listing_tables(spark, folder), TOWN_TYPE_ID, MIN_LISTINGS)


def run_listing_time_to_sell(spark: SparkSession, folder: str) -> DataFrame:
    return listing_market.listing_time_to_sell(read_listing_tables(spark, folder), METRO_ID)


def run_listing_sale_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return listing_market.listing_sale_drivers(read_listing_tables(spark, folder), METRO_ID)


def run_listing_stock_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return listing_market.listing_stock_by_month(read_listing_tables(spark, folder), METRO_ID)


def run_listing_relistings(spark: SparkSession, folder: str) -> DataFrame:
    return listing_market.listing_relistings(read_listing_tables(spark, folder))


def run_listing_price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return listing_prices.listing_price_estimate(read_listing_tables(spark, folder))


def run_listing_comparables(spark: SparkSession, folder: str) -> DataFrame:
    return listing_offers.listing_comparables(read_listing_tables(spark, folder))


def run_listing_dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard extract, write it and return the written copy."""
    from tablelens.sources.writers import output_folder, write_parquet

    extract = listing_offers.listing_dashboard_extract(read_listing_tables(spark, folder))
    return write_parquet(extract, output_folder(spark, "listing_dashboard_extract"))


def run_listing_limits_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each publication month and form the limits from the stored ones."""
    from tablelens.sources.writers import output_folder, write_parquet

    summaries = listing_offers.month_summaries(L.listings(read_listing_tables(spark, folder)))
    return listing_offers.limits_by_month(write_parquet(summaries, output_folder(spark, "month_summaries")))


def run_listing_feed_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Take in all publications of the folder as deliveries, into new tables."""
    from tablelens.sources.writers import output_folder
    from tablelens.streaming.listing_feed import take_in_listings

    deliveries = table_path(folder, "{advertisement}")  # a pattern: a stream takes a single file only by one
    return take_in_listings(spark, deliveries, read_table(spark, folder, "flats"), output_folder(spark, "listing_feed"))


def run_listing_joined_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean listing table, write it and return the written copy."""
    from tablelens.sources.writers import output_folder, write_parquet

    table = L.listing_joined_table(read_listing_tables(spark, folder))
    return write_parquet(table, output_folder(spark, "listing_joined_table"))


def run_listing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    from tablelens.plans.reports import listing_quality_report

    return listing_quality_report(read_listing_tables(spark, folder), METRO_ID)


def run_listing_market_report(spark: SparkSession, folder: str) -> DataFrame:
    from tablelens.plans.reports import listing_market_report
    from tablelens.sources.writers import output_folder

    return listing_market_report(
        spark, read_listing_tables(spark, folder), output_folder(spark, "listing_market_report"),
        METRO_ID, TOWN_TYPE_ID, FIRST_YEAR, LAST_YEAR, MIN_LISTINGS,
    )
