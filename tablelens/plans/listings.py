"""Property-listing analyses: data checks and market reports.

Terms shared by the reports:

* **listing** - an id present in both ``advertisement`` and ``flats``;
  repeated publication rows of one id are copies and count once.
* **trimmed** - a flat passing the outlier filter: limits are discrete
  percentiles over all flats; keep ``total_area < p99`` (NULL fails),
  ``rooms < p99``, ``balcony < p99`` and ``p1 < ceiling_height < p99``
  (NULL passes these three).
* **town locality** - a ``city_id`` with at least one flat of the town
  settlement type, judged on the untrimmed flats.
* **sold** - ``days_exposition`` is set.

Unit price is always the mean of per-listing ratios ``last_price /
total_area``, never a ratio of sums. Report rounding is half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import add_days, name_key, ratio, round_half_up
from tablelens.operators.cleaning import (
    TrimRule,
    attribute_conflicts,
    entities_with,
    percentile_trim,
    resolve_attribute,
    trim_limits,
)
from tablelens.operators.distributions import box_stats, equal_width_histogram
from tablelens.operators.parameters import exactly_one_row, one_row
from tablelens.operators.partitioning import materialize
from tablelens.operators.quantiles import Quantile, keyed_summary
from tablelens.operators.ranking import global_ntile
from tablelens.sources.readers import ListingTables

# Outlier rules of the listing reports: (column, lower p, upper p, keep NULL).
LISTING_TRIM_RULES = (
    TrimRule("total_area", None, 0.99, keep_null=False),
    TrimRule("rooms", None, 0.99, keep_null=True),
    TrimRule("balcony", None, 0.99, keep_null=True),
    TrimRule("ceiling_height", 0.01, 0.99, keep_null=True),
)

# Features profiled by the data check, in report order.
PROFILED_FEATURES = ("total_area", "rooms", "balcony", "ceiling_height", "floor")

SPEED_LABELS = ("fast", "medium", "slow")


# ---------------------------------------------------------------- building blocks

def unique_publications(advertisement: DataFrame) -> DataFrame:
    """One publication row per listing id.

    Rows sharing an id are copies, so keeping any one is exact. The
    de-duplication shuffles on ``id``, which the following join on ``id``
    reuses instead of shuffling the publications again.
    """
    return advertisement.dropDuplicates(["id"])


def listings(t: ListingTables, flats: DataFrame | None = None, publications: DataFrame | None = None) -> DataFrame:
    """Listings: ids in both tables, one row each, with all their columns.

    ``publications`` are :func:`unique_publications` that several reports share.
    """
    flats = t.flats if flats is None else flats
    return (unique_publications(t.advertisement) if publications is None else publications).join(flats, "id")


def outlier_limits(flats: DataFrame) -> DataFrame:
    """One row of the discrete percentile limits of the listing outlier filter."""
    limits = trim_limits(flats, LISTING_TRIM_RULES)
    return limits.select(
        F.col("total_area_p99").cast("double"),
        F.col("rooms_p99").cast("int"),
        F.col("balcony_p99").cast("double"),
        F.col("ceiling_height_p99").cast("double"),
        F.col("ceiling_height_p1").cast("double"),
    )


def listing_trim_limits(flats: DataFrame, rules: Sequence[TrimRule] = LISTING_TRIM_RULES):
    """The collected one-row limits, for reports that share one trimming."""
    return one_row(trim_limits(flats, rules))


def trimmed_flats(flats: DataFrame, rules: Sequence[TrimRule] = LISTING_TRIM_RULES, limits=None) -> DataFrame:
    """Flats passing the outlier filter, limits computed on all ``flats`` unless given."""
    return percentile_trim(flats, rules, limits)


def town_localities(flats: DataFrame, town_type_id: str) -> DataFrame:
    """Distinct non-null ``city_id`` having a flat of ``town_type_id``.

    The set is written first: Spark then knows its size and broadcasts a small
    one, so that listings are not shuffled by locality, where the main city
    would be one hot key.
    """
    return materialize(entities_with(flats, "city_id", "type_id", town_type_id), "town-localities")


def trimmed_listings(t: ListingTables, rules: Sequence[TrimRule] = LISTING_TRIM_RULES, limits=None) -> DataFrame:
    return listings(t, trimmed_flats(t.flats, rules, limits))


def price_per_meter() -> "F.Column":
    return ratio("last_price", "total_area")


# ---------------------------------------------------------------- data checks

def listing_date_range(advertisement: DataFrame) -> DataFrame:
    """Earliest and latest publication date over every publication row."""
    return advertisement.agg(
        F.min("first_day_exposition").alias("first_day"),
        F.max("first_day_exposition").alias("last_day"),
    )


def listings_by_type(flats: DataFrame, settlement_type: DataFrame) -> DataFrame:
    """Flats, each a row with its own id, per settlement type name; unmatched or missing types form one NULL group."""
    return (
        flats.groupBy("type_id").agg(F.count("id").alias("n"))
        .join(settlement_type, "type_id", "left")
        .groupBy("type")
        .agg(F.sum("n").alias("count_adv"))
        .orderBy(F.col("count_adv").desc(), F.col("type").asc_nulls_last())
    )


def listing_duration_stats(publications: DataFrame) -> DataFrame:
    """Min, max, rounded mean and discrete median of days listed, over closed listings of unique ``publications``."""
    closed = publications.where(F.col("days_exposition").isNotNull())
    summary = keyed_summary(closed, [], "days_exposition", [Quantile("med", 0.5, False)])
    return exactly_one_row(summary.select(
        F.col("min").alias("min_de"),
        F.col("max").alias("max_de"),
        round_half_up("mean", 2).alias("avg_de"),
        F.col("med").alias("med_de"),
    ))


def listing_sold_share(publications: DataFrame) -> DataFrame:
    """Unrounded percentage of unique ``publications`` that closed."""
    return publications.agg(
        F.try_divide(100.0 * F.count_if(F.col("days_exposition").isNotNull()), F.count(F.lit(1))).alias("sold_share")
    )


def listing_metro_share(flats: DataFrame, metro_id: str) -> DataFrame:
    """Unrounded percentage of flats rows in the main city."""
    return flats.agg(
        F.try_divide(100.0 * F.count_if(F.col("city_id") == F.lit(metro_id)), F.count(F.lit(1))).alias("metro_share")
    )


def listing_unit_price_stats(t: ListingTables, publications: DataFrame | None = None) -> DataFrame:
    """Min, max, rounded mean and interpolated median of price per square metre."""
    ppm = listings(t, publications=publications).select(price_per_meter().alias("ppm")).where(F.col("ppm").isNotNull())
    summary = keyed_summary(ppm, [], "ppm", [Quantile("med", 0.5, True)])
    return exactly_one_row(summary.select(
        F.col("min").alias("min_ppm"),
        F.col("max").alias("max_ppm"),
        round_half_up("mean", 2).alias("avg_ppm"),
        F.col("med").alias("med_ppm"),
    ))


def listing_feature_profile(flats: DataFrame, features: Sequence[str] = PROFILED_FEATURES) -> DataFrame:
    """One row per feature: min, max, rounded mean, interpolated median and p99.

    All features are unpivoted once and counted per (feature, value), so the
    extremes, means and quantiles of every feature come from one scan of the
    flats instead of one scan per feature and statistic.
    """
    long = flats.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("parameter"), F.col(c).cast("double").alias("value")) for c in features
        ]))
    )
    summary = keyed_summary(long, ["parameter"], "value", [Quantile("med", 0.5, True), Quantile("p99", 0.99, True)])
    order = F.array_position(F.array(*[F.lit(c) for c in features]), F.col("parameter"))
    names = flats.sparkSession.createDataFrame([(c,) for c in features], "parameter string")
    return (
        names.join(summary, "parameter", "left")
        .select("parameter", "min", "max", round_half_up("mean", 2).alias("avg"), "med", "p99")
        .orderBy(order)
    )


def advertisement_duplicates(advertisement: DataFrame) -> DataFrame:
    """Row count, repeated whole rows, repeated ids and ids occurring more than once.

    Whole-row comparison treats NULL as equal to NULL (grouping semantics).
    The publications are grouped once by all columns, counting copies; the
    per-id figures come from that smaller grouped table (one row per distinct
    publication), each step combining map-side before its shuffle.
    """
    per_row = advertisement.groupBy(*advertisement.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_row.groupBy("id").agg(F.sum("_c").alias("_copies"), F.count(F.lit(1)).alias("_variants"))
    totals = per_id.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_copies") > 1).alias("ids_with_repeats"),
    )
    return totals.select(
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        (F.col("rows") - F.col("distinct_ids")).cast("long").alias("repeated_ids"),
        F.col("ids_with_repeats").cast("long").alias("ids_with_repeats"),
    )


def listing_joined_table(t: ListingTables) -> DataFrame:
    """One clean row per listing with locality and settlement type names.

    ``closing_date`` is the publication date plus the days listed (rounded
    half to even), only for sold listings.
    """
    return (
        listings(t)
        .join(t.city, "city_id", "left")
        .join(t.settlement_type, "type_id", "left")
        .select(
            "id", "first_day_exposition", "days_exposition", "last_price",
            "city_id", "city", "type_id", "type",
            "total_area", "rooms", "balcony", "ceiling_height", "floor",
            price_per_meter().alias("price_per_meter"),
            F.col("days_exposition").isNotNull().alias("is_sold"),
            add_days("first_day_exposition", "days_exposition").alias("closing_date"),
        )
    )


def listing_outlier_trim(flats: DataFrame) -> DataFrame:
    """Ids of flats that pass the outlier filter."""
    return trimmed_flats(flats).select("id")


def locality_type_conflicts(flats: DataFrame, town_type_id: str) -> DataFrame:
    """Localities whose flats carry more than one distinct non-null type code."""
    return attribute_conflicts(flats, "city_id", "type_id", town_type_id).select(
        "city_id", F.col("type_count").cast("long"), F.col("has_marker").alias("has_town")
    )


def locality_type_resolution(flats: DataFrame, town_type_id: str) -> DataFrame:
    """Every flat of a town locality gets the town type; others keep their own."""
    return resolve_attribute(
        flats.select("id", "city_id", "type_id"), "city_id", "type_id", town_type_id, "resolved_type_id"
    ).select("id", "city_id", "type_id", "resolved_type_id")


def listing_area_box_stats(flats: DataFrame) -> DataFrame:
    return box_stats(flats, "total_area")


def unit_price_values(t: ListingTables) -> DataFrame:
    return listings(t).select(price_per_meter().alias("price_per_meter")).where(F.col("price_per_meter").isNotNull())


def unit_price_quantiles_approx(t: ListingTables, accuracy: int = 10000) -> DataFrame:
    """1st, 50th and 99th percentiles of unit price with rank error <= n/accuracy.

    One scan with a bounded-size quantile sketch per task: the cheap
    alternative to the exact operator when a bounded rank error is enough.
    """
    q = F.percentile_approx("price_per_meter", [0.01, 0.5, 0.99], accuracy)
    return unit_price_values(t).agg(q.alias("q")).select(
        F.col("q")[0].alias("p1"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")
    )


def unit_price_histogram(t: ListingTables, bins: int = 25) -> DataFrame:
    return equal_width_histogram(unit_price_values(t), "price_per_meter", bins)


def locality_listing_summary(t: ListingTables) -> DataFrame:
    """Per locality: listings, sales, unrounded sold share and mean unit price."""
    sold = F.col("days_exposition").isNotNull()
    per_city = (
        listings(t)
        .where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(sold).alias("sold"),
            F.avg(price_per_meter()).alias("ppm"),
        )
    )
    return per_city.join(t.city, "city_id", "left").select(
        "city_id", "city",
        F.col("listings").cast("long"),
        F.col("sold").cast("long"),
        (100.0 * F.col("sold") / F.col("listings")).alias("sold_share"),
        round_half_up("ppm", 2).alias("price_per_meter"),
    ).orderBy("city_id")


# ---------------------------------------------------------------- market reports

def sale_speed_tiles(t: ListingTables, tiles: int = 3) -> DataFrame:
    """Trimmed sold listings cut into ``tiles`` equal-count thirds by days listed.

    Ties on days are broken by id, so the cut is deterministic.
    """
    sold = trimmed_listings(t).where(F.col("days_exposition").isNotNull()).select("id", "days_exposition")
    return global_ntile(sold, ["days_exposition", "id"], tiles).select(
        "id", "days_exposition", F.col("tile").cast("int")
    )


def sale_speed_segments(t: ListingTables, metro_id: str, town_type_id: str, limits=None,
                        trimmed: DataFrame | None = None) -> DataFrame:
    """Fast, medium and slow sellers in the main city and in other towns.

    Tiles are cut over all trimmed sold listings first, then listings outside
    town localities are dropped, so tile boundaries do not depend on the town
    filter. ``trimmed`` is a precomputed :func:`trimmed_listings` table that
    several reports share.
    """
    base = trimmed_listings(t, limits=limits) if trimmed is None else trimmed
    sold = base.where(F.col("days_exposition").isNotNull()).select(
        "id", "city_id", "days_exposition", "last_price", "total_area", "rooms", "balcony"
    )
    tiled = global_ntile(sold, ["days_exposition", "id"], 3, write_input=trimmed is None)
    towns = town_localities(t.flats, town_type_id)
    region = F.when(F.col("city_id") == F.lit(metro_id), F.lit("main city")).otherwise(F.lit("other towns"))
    speed = F.element_at(F.array(*[F.lit(s) for s in SPEED_LABELS]), F.col("tile"))
    return (
        tiled.join(towns, "city_id", "left_semi")
        .groupBy(region.alias("region"), F.col("tile").cast("int").alias("tile"))
        .agg(
            F.avg(price_per_meter()).alias("price_per_meter"),
            F.avg("total_area").alias("total_area"),
            F.avg("rooms").alias("rooms"),
            F.avg("balcony").alias("balcony"),
        )
        .select(
            "region", "tile", speed.alias("speed"),
            *[round_half_up(c, 2).alias(c) for c in ("price_per_meter", "total_area", "rooms", "balcony")],
        )
        .orderBy("region", "tile")
    )


def monthly_seasonality(t: ListingTables, town_type_id: str, first_year: int, last_year: int,
                        limits=None, trimmed: DataFrame | None = None) -> DataFrame:
    """Per calendar month: town listings published, and sold with mean area and unit price.

    ``published`` counts base listings whose own type is the town type, by
    publication month; ``sold`` counts base listings in town localities by
    closing month (publication date plus days). Both sides are tallied in a
    single pass: each listing emits up to two (month, side) records before one
    grouped aggregate over at most 12 keys. Months missing on either side are
    dropped.
    """
    start = F.make_date(F.lit(first_year), F.lit(1), F.lit(1))
    stop = F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1))
    in_years = (F.col("first_day_exposition") >= start) & (F.col("first_day_exposition") < stop)
    if trimmed is None:
        # Repeated publications are copies, so those of other years can go before the rest is made unique.
        trimmed = trimmed_listings(replace(t, advertisement=t.advertisement.where(in_years)), limits=limits)
    base = trimmed.where(in_years).join(town_localities(t.flats, town_type_id), "city_id", "left_semi")
    published = F.struct(
        F.month("first_day_exposition").alias("month"), F.lit(True).alias("is_pub"),
        F.lit(None).cast("double").alias("area"), F.lit(None).cast("double").alias("ppm"),
    )
    sold = F.struct(
        F.month(add_days("first_day_exposition", "days_exposition")).alias("month"), F.lit(False).alias("is_pub"),
        F.col("total_area").alias("area"), price_per_meter().alias("ppm"),
    )
    events = base.select(
        F.inline(F.filter(
            F.array(
                F.when(F.col("type_id") == F.lit(town_type_id), published),
                F.when(F.col("days_exposition").isNotNull(), sold),
            ),
            lambda e: e.isNotNull(),
        ))
    )
    return (
        events.groupBy("month")
        .agg(
            F.count_if("is_pub").alias("published"),
            F.count_if(~F.col("is_pub")).alias("sold"),
            F.avg("area").alias("total_area"),
            F.avg("ppm").alias("price_per_meter"),
        )
        .where((F.col("published") > 0) & (F.col("sold") > 0))
        .select(
            F.col("month").cast("int"),
            F.col("published").cast("long"),
            F.col("sold").cast("long"),
            round_half_up("total_area", 2).alias("total_area"),
            round_half_up("price_per_meter", 2).alias("price_per_meter"),
        )
        .orderBy("month")
    )


def town_ranking(t: ListingTables, metro_id: str, town_type_id: str, min_listings: int = 100,
                 limits=None, trimmed: DataFrame | None = None) -> DataFrame:
    """Towns outside the main city ranked by listing activity.

    Towns are grouped by name as stored, so namesakes merge; a town needs more
    than ``min_listings`` listings and at least one sale. No rows when the
    town type is not a known settlement type.
    """
    # Whether the town type is a known settlement type: a one-row check.
    known_town = t.settlement_type.where(F.col("type_id") == F.lit(town_type_id)).limit(1).count() > 0
    sold = F.col("days_exposition").isNotNull()
    base = (
        (trimmed_listings(t, limits=limits) if trimmed is None else trimmed)
        .where((F.col("city_id") != F.lit(metro_id)) & F.lit(known_town))
        .join(town_localities(t.flats, town_type_id), "city_id", "left_semi")
        .join(t.city, "city_id")
    )
    return (
        base.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("advs_count"),
            F.count_if(sold).alias("sold"),
            F.avg(F.when(sold, F.col("days_exposition"))).alias("days"),
            F.avg(F.when(sold, price_per_meter())).alias("ppm"),
            F.avg(F.when(sold, F.col("total_area"))).alias("area"),
        )
        .where((F.col("advs_count") > min_listings) & (F.col("sold") > 0))
        .select(
            "city",
            F.col("advs_count").cast("long"),
            round_half_up(100.0 * F.col("sold") / F.col("advs_count"), 2).alias("sales_share"),
            round_half_up("days", 2).alias("days_exposition"),
            round_half_up("ppm", 0).alias("price_per_meter"),
            round_half_up("area", 2).alias("total_area"),
        )
        .orderBy(F.col("advs_count").desc(), "city")
    )


def town_ranking_by_locality(t: ListingTables, metro_id: str, town_type_id: str, min_listings: int = 100,
                             limits=None, trimmed: DataFrame | None = None) -> DataFrame:
    """Towns outside the main city ranked by listing activity, one row per locality code.

    The same figures as :func:`town_ranking`, but namesake towns (different
    codes, one name) stay apart. Listings are aggregated per code first, so
    the join to the locality names is on one small row per town.
    """
    known_town = t.settlement_type.where(F.col("type_id") == F.lit(town_type_id)).limit(1).count() > 0
    sold = F.col("days_exposition").isNotNull()
    per_code = (
        (trimmed_listings(t, limits=limits) if trimmed is None else trimmed)
        .where((F.col("city_id") != F.lit(metro_id)) & F.lit(known_town))
        .join(town_localities(t.flats, town_type_id), "city_id", "left_semi")
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("advs_count"),
            F.count_if(sold).alias("sold"),
            F.avg(F.when(sold, F.col("days_exposition"))).alias("days"),
            F.avg(F.when(sold, price_per_meter())).alias("ppm"),
            F.avg(F.when(sold, F.col("total_area"))).alias("area"),
        )
        .where((F.col("advs_count") > min_listings) & (F.col("sold") > 0))
    )
    return (
        per_code.join(t.city, "city_id", "left")
        .select(
            "city_id", "city",
            F.col("advs_count").cast("long"),
            round_half_up(100.0 * F.col("sold") / F.col("advs_count"), 2).alias("sales_share"),
            round_half_up("days", 2).alias("days_exposition"),
            round_half_up("ppm", 0).alias("price_per_meter"),
            round_half_up("area", 2).alias("total_area"),
        )
        .orderBy(F.col("advs_count").desc(), "city_id")
    )


def locality_name_variants(flats: DataFrame, city: DataFrame) -> DataFrame:
    """Groups of localities whose names share one spelling-insensitive key.

    A group lists the differing spellings, the locality codes and their
    listings; only groups of more than one locality are returned - namesakes
    (one spelling, several codes) and variants (a trailing space, capitals,
    'е' for 'ё'). Ranking towns by name merges each such group. Flats are
    counted per code first (a map-side combined aggregate), so only one row
    per locality meets the small locality table.
    """
    per_code = flats.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("listings")
    )
    named = (
        city.where(F.col("city").isNotNull())
        .select("city_id", "city", name_key("city").alias("name_key"))
        .join(per_code, "city_id", "left")
    )
    return (
        named.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("localities"),
            F.count_distinct("city").alias("spellings"),
            F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"),
            F.sort_array(F.collect_set("city")).alias("names"),
            F.sort_array(F.collect_list("city_id")).alias("city_ids"),
        )
        .where(F.col("localities") > 1)
        .select(
            "name_key",
            F.col("localities").cast("long"),
            F.col("spellings").cast("long"),
            F.col("listings").cast("long"),
            "names", "city_ids",
        )
        .orderBy(F.col("listings").desc(), "name_key")
    )


def listing_price_trend(t: ListingTables, metro_id: str, limits=None) -> DataFrame:
    """Per publication month and region: trimmed listings, exact median and mean unit price.

    Regions are the main city and all other localities (listings without a
    locality included). The median is exact and interpolated, computed per
    (month, region) by the distributed quantile operator: a region holding
    most listings is spread over many range partitions, not one task. Mean
    and median come from one count table, so the listings join runs once.
    """
    region = F.when(F.col("city_id") == F.lit(metro_id), F.lit("main city")).otherwise(F.lit("other localities"))
    values = trimmed_listings(t, limits=limits).select(
        F.trunc("first_day_exposition", "month").alias("month"),
        region.alias("region"),
        price_per_meter().alias("price_per_meter"),
    )
    summary = keyed_summary(values, ["month", "region"], "price_per_meter", [Quantile("median", 0.5, True)])
    return summary.select(
        "month", "region",
        F.col("n").cast("long").alias("listings"),
        F.col("median").alias("median_price_per_meter"),
        round_half_up("mean", 2).alias("mean_price_per_meter"),
    ).orderBy("month", "region")


def town_sale_speed(t: ListingTables, town_type_id: str, min_sold: int = 100, limits=None) -> DataFrame:
    """Days to sell per town locality: exact quartiles and mean over trimmed sold listings.

    Towns are localities with a flat of the town type (the main city is one
    of them); a town needs more than ``min_sold`` sales. Quartiles are
    interpolated and exact, computed per locality by the distributed quantile
    operator, whose range partitions split a locality holding a third of all
    sales across many tasks. Ordered by median days, fastest first.
    """
    sold = (
        trimmed_listings(t, limits=limits)
        .where(F.col("days_exposition").isNotNull())
        .join(town_localities(t.flats, town_type_id), "city_id", "left_semi")
        .select("city_id", "days_exposition")
    )
    summary = keyed_summary(
        sold, ["city_id"], "days_exposition",
        [Quantile("q1", 0.25, True), Quantile("median", 0.5, True), Quantile("q3", 0.75, True)],
    ).where(F.col("n") > min_sold)
    return (
        summary.join(t.city, "city_id", "left")
        .select(
            "city_id", "city",
            F.col("n").cast("long").alias("sold"),
            F.col("q1").alias("q1_days"),
            F.col("median").alias("median_days"),
            F.col("q3").alias("q3_days"),
            round_half_up("mean", 2).alias("mean_days"),
        )
        .orderBy("median_days", "city_id")
    )
