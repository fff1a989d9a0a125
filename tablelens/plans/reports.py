"""End-to-end reports: the listing data check and the two market studies.

The market studies write every result table as Parquet under one output
folder and return a manifest with one row per written table. The data check
returns all its checks in one long table, one value per row.

The parts of a report are independent Spark jobs, mostly small aggregates
whose stages use a fraction of the cluster. They are submitted from a few
driver threads at once, so Spark's scheduler runs their tasks side by side
instead of leaving executors idle between one small job and the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.partitioning import materialize
from tablelens.plans import listings as L
from tablelens.plans import venues as V
from tablelens.sources.readers import ListingTables, VenueTables
from tablelens.sources.writers import output_folder, write_parquet

T = TypeVar("T")

# Driver threads submitting the parts of one report at the same time.
REPORT_THREADS = 8


def run_concurrently(builders: Sequence[Callable[[], T]], threads: int = REPORT_THREADS) -> list[T]:
    """Call each builder from a pool of driver threads; results keep the builders' order.

    Each builder plans (and may run) its own Spark jobs. Spark sessions accept
    jobs from several threads, and the scheduler interleaves their tasks.
    """
    if len(builders) <= 1:
        return [b() for b in builders]
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(builders)))) as pool:
        return list(pool.map(lambda build: build(), builders))


def as_long(df: DataFrame, check: str, item: str | None = None) -> DataFrame:
    """One row per (row, column) of ``df``: check, item, metric and value as text."""
    metrics = [c for c in df.columns if c != item]
    return df.select(
        F.lit(check).alias("check"),
        (F.col(item).cast("string") if item else F.lit(None).cast("string")).alias("item"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value")) for c in metrics
        ])),
    )


def listing_quality_report(t: ListingTables, metro_id: str) -> DataFrame:
    """Date range, counts by type, durations, sold share, main-city share, unit price and feature profile."""
    publications = materialize(L.unique_publications(t.advertisement), "unique-publications")
    parts = run_concurrently([
        lambda: as_long(L.listing_date_range(t.advertisement), "date_range"),
        lambda: as_long(L.listings_by_type(t.flats, t.settlement_type), "listings_by_type", "type"),
        lambda: as_long(L.listing_duration_stats(publications), "duration"),
        lambda: as_long(L.listing_sold_share(publications), "sold_share"),
        lambda: as_long(L.listing_metro_share(t.flats, metro_id), "metro_share"),
        lambda: as_long(L.listing_unit_price_stats(t, publications), "unit_price"),
        lambda: as_long(L.listing_feature_profile(t.flats), "feature_profile", "parameter"),
        lambda: as_long(L.advertisement_duplicates(t.advertisement), "duplicates"),
    ])
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_reports(spark: SparkSession, reports: Sequence[tuple[str, Callable[[], DataFrame]]],
                  folder: str) -> DataFrame:
    """Build and write each report under ``folder/<name>``; return (report, path, rows).

    Reports are small aggregates written as one file each, built and written
    concurrently. The manifest has one row per report, in the given order.
    """
    def build_and_write(name: str, build: Callable[[], DataFrame]):
        path = f"{folder}/{name}"
        written = write_parquet(build().coalesce(1), path)
        return name, path, written.count()

    manifest = run_concurrently([
        (lambda name=name, build=build: build_and_write(name, build)) for name, build in reports
    ])
    return spark.createDataFrame(manifest, "report string, path string, rows long")


# Columns of the trimmed listings that the three listing market reports read.
MARKET_COLUMNS = (
    "id", "city_id", "type_id", "first_day_exposition", "days_exposition", "last_price",
    "total_area", "rooms", "balcony",
)


def listing_market_report(spark: SparkSession, t: ListingTables, folder: str, metro_id: str,
                          town_type_id: str, first_year: int, last_year: int, min_listings: int) -> DataFrame:
    """Sale speed segments, monthly seasonality and town ranking, written under ``folder``.

    The outlier limits are computed once, and the trimmed listings (the join
    of publications and flats, projected to the columns the reports read) are
    written once to the checkpoint folder and shared, so the two large tables
    are joined once rather than once per report.
    """
    limits = L.listing_trim_limits(t.flats)
    trimmed = write_parquet(
        L.trimmed_listings(t, limits=limits).select(*MARKET_COLUMNS),
        output_folder(spark, "trimmed-listings"),
    )
    return write_reports(spark, [
        ("sale_speed_segments",
         lambda: L.sale_speed_segments(t, metro_id, town_type_id, limits, trimmed=trimmed)),
        ("monthly_seasonality",
         lambda: L.monthly_seasonality(t, town_type_id, first_year, last_year, limits, trimmed=trimmed)),
        ("town_ranking",
         lambda: L.town_ranking(t, metro_id, town_type_id, min_listings, limits, trimmed=trimmed)),
    ], folder)


def venue_market_report(spark: SparkSession, t: VenueTables, folder: str, price_levels: Sequence[str],
                        always_open: str, district: str, generic_name: str, k: int) -> DataFrame:
    """The venue market study: shares, chains, seats, ratings, all-day venues,
    top chains, bills by district and rating drivers, written under ``folder``."""
    venues = materialize(V.venue_table(t, price_levels, always_open), "venues")
    info = t.rest_info
    return write_reports(spark, [
        ("category_share", lambda: V.venue_category_share(info)),
        ("district_share", lambda: V.venue_district_share(info)),
        ("district_mix", lambda: V.venue_district_mix(info, district)),
        ("chain_share", lambda: V.venue_chain_share(info)),
        ("chain_share_by_category", lambda: V.venue_chain_share_by_category(info)),
        ("median_seats", lambda: V.venue_median_seats(info)),
        ("seats_describe", lambda: V.venue_seats_describe(info)),
        ("rating_describe", lambda: V.venue_rating_describe(info)),
        ("mean_rating", lambda: V.venue_mean_rating(info)),
        ("always_open_count", lambda: V.venue_always_open_count(info, always_open)),
        ("name_check", lambda: V.venue_name_check(info, generic_name)),
        ("top_chains", lambda: V.venue_top_chains(info, generic_name, k)),
        ("top_chain_categories", lambda: V.venue_top_chain_categories(info, generic_name, k)),
        ("bill_by_district", lambda: V.venue_bill_by_district(t, positive_only=True)),
        ("price_level_share", lambda: V.venue_price_level_share(venues, price_levels)),
        ("rating_drivers", lambda: V.venue_rating_drivers(venues)),
    ], folder)
