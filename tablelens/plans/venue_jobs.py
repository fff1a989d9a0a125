"""Venue jobs: read a folder with ``rest_info`` and ``rest_price`` and run one analysis.

Each ``run_*`` function takes ``(spark, folder)`` and returns a DataFrame.
The constants are the values of this venue catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans import venue_market
from tablelens.plans import venues as V
from tablelens.sources.readers import read_table, read_venue_tables

# Price levels of the catalogue, from low to high.
PRICE_LEVELS = ("низкие", "средние", "выше среднего", "высокие")
# Opening-hours text of venues open all day, every day.
ALWAYS_OPEN = "ежедневно, круглосуточно"
# District studied on its own, and the generic venue name that is not a chain.
FOCUS_DISTRICT = "Центральный округ"
GENERIC_NAME = "Кафе"
TOP_K = 15
# Narrow storage types of the compact venue table, and what stands for a missing category there.
COMPACT_TYPES = {"chain": "tinyint", "rating": "float", "seats": "float", "middle_avg_bill": "float", "middle_coffee_cup": "float"}
NO_CATEGORY = "нет данных"


def _venues(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_table(read_venue_tables(spark, folder), PRICE_LEVELS, ALWAYS_OPEN)


def _info(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rest_info")


def run_venue_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_schema_profile(_info(spark, folder))


def run_venue_preview(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_preview(_info(spark, folder))


def run_venue_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_null_profile(_venues(spark, folder))


def run_venue_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    t = read_venue_tables(spark, folder)
    return V.venue_duplicate_check(t, V.venue_table(t, PRICE_LEVELS, ALWAYS_OPEN))


def run_venue_missing_cause(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_missing_cause(read_table(spark, folder, "rest_price"))


def run_venue_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_distinct_values(_venues(spark, folder))


def run_venue_downcast_plan(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_downcast_plan(read_venue_tables(spark, folder))


def run_venue_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_category_share(_info(spark, folder))


def run_venue_district_share(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_district_share(_info(spark, folder))


def run_venue_district_mix(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_district_mix(_info(spark, folder), FOCUS_DISTRICT)


def run_venue_chain_share(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_chain_share(_info(spark, folder))


def run_venue_chain_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_chain_share_by_category(_info(spark, folder))


def run_venue_chain_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_chain_mix_by_category(_info(spark, folder))


def run_venue_price_level_share(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_price_level_share(_venues(spark, folder), PRICE_LEVELS)


def run_venue_price_level_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_price_level_by_district(read_venue_tables(spark, folder), PRICE_LEVELS)


def run_venue_category_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_category_by_district(_info(spark, folder))


def run_venue_median_seats(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_median_seats(_info(spark, folder))


def run_venue_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_mean_rating(_info(spark, folder))


def run_venue_always_open_count(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_always_open_count(_info(spark, folder), ALWAYS_OPEN)


def run_venue_name_check(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_name_check(_info(spark, folder), GENERIC_NAME)


def run_venue_top_chains(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_top_chains(_info(spark, folder), GENERIC_NAME, TOP_K)


def run_venue_top_chains_by_name_key(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_top_chains_by_name_key(_info(spark, folder), GENERIC_NAME, TOP_K)


def run_venue_top_chain_categories(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_top_chain_categories(_info(spark, folder), GENERIC_NAME, TOP_K)


def run_venue_bill_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_bill_by_district(read_venue_tables(spark, folder), positive_only=True)


def run_venue_bill_by_district_all(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_bill_by_district(read_venue_tables(spark, folder), positive_only=False)


def run_venue_cup_price_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_cup_price_by_district(read_venue_tables(spark, folder))


def run_venue_seats_describe(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_seats_describe(_info(spark, folder))


def run_venue_rating_describe(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_rating_describe(_info(spark, folder))


def run_venue_seats_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_seats_histogram(_info(spark, folder))


def run_venue_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_rating_histogram(_info(spark, folder))


def run_venue_seats_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_seats_box_stats(_info(spark, folder))


def run_venue_rating_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_rating_box_stats(_info(spark, folder))


def run_venue_rating_histogram_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_rating_histogram_by_price(read_venue_tables(spark, folder), PRICE_LEVELS)


def run_venue_rating_density_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_rating_density_by_price(read_venue_tables(spark, folder), PRICE_LEVELS)


def run_venue_pairwise_chi2(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_pairwise_chi2(_venues(spark, folder))


def run_venue_phik_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_phik_matrix(_venues(spark, folder))


def run_venue_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_name_variants(read_table(spark, folder, "rest_info"))


def run_venue_rating_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_rating_drivers(_venues(spark, folder))


def run_venue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the combined venue table, write it and return the written copy."""
    from tablelens.sources.writers import output_folder, write_parquet

    return write_parquet(_venues(spark, folder), output_folder(spark, "venue_table"))


def load_venue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a venue catalogue exported as CSV, with the declared ``rest_info`` schema."""
    from tablelens.sources.readers import read_csv
    from tablelens.sources.schemas import REST_INFO

    return read_csv(spark, path, REST_INFO)


def run_venue_market_report(spark: SparkSession, folder: str) -> DataFrame:
    from tablelens.plans.reports import venue_market_report
    from tablelens.sources.writers import output_folder

    return venue_market_report(
        spark, read_venue_tables(spark, folder), output_folder(spark, "venue_market_report"),
        PRICE_LEVELS, ALWAYS_OPEN, FOCUS_DISTRICT, GENERIC_NAME, TOP_K,
    )


def run_venue_opening_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return venue_market.venue_opening_gaps(read_venue_tables(spark, folder))


def run_venue_open_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly timetable; venues with unreadable hours are written to a table of their own."""
    from tablelens.sources.writers import output_folder, write_parquet

    info = _info(spark, folder)
    read = venue_market.venue_hours_read(info)
    write_parquet(venue_market.venues_with_unreadable_hours(info, read), output_folder(spark, "unreadable_hours"))
    return venue_market.venue_open_by_hour(info, read)


def run_venue_compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the compact venue table, write it and return the written copy."""
    from tablelens.sources.writers import output_folder, write_parquet

    table = venue_market.venue_compact_table(_venues(spark, folder), COMPACT_TYPES, NO_CATEGORY)
    return write_parquet(table, output_folder(spark, "venue_compact_table"))


def run_venue_street_market(spark: SparkSession, folder: str) -> DataFrame:
    """The streets compared; venues whose address names no street are written to a table of their own."""
    from tablelens.sources.writers import output_folder, write_parquet

    t = read_venue_tables(spark, folder)
    write_parquet(venue_market.venues_without_street(t.rest_info), output_folder(spark, "venues_without_street"))
    return venue_market.venue_street_market(t)


def run_venue_repeated_entries(spark: SparkSession, folder: str) -> DataFrame:
    return venue_market.venue_repeated_entries(_info(spark, folder))
