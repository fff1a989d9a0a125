"""Food-venue analyses: the combined venue table, its checks and the market study.

The venue table outer-joins the venue facts (``rest_info``) with the price
data (``rest_price``) on ``id``; price keeps only the four known levels and
``is_24h`` flags venues open all day, every day. Shares in percent are
rounded to 2 places with halves to even; fractions are left unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import contains_flag, level_order, name_key, ordered_level, round_half_even
from tablelens.operators.association import (
    association_ranking,
    equal_width_levels,
    pairwise_chi2,
    phik_matrix,
    variable_pairs,
)
from tablelens.operators.distributions import bin_index, box_stats, describe, equal_width_histogram
from tablelens.operators.parameters import literal, one_row
from tablelens.operators.partitioning import materialize
from tablelens.operators.profiling import (
    distinct_values,
    downcast_plan,
    duplicate_counts,
    missing_cause,
    null_profile,
    schema_profile,
)
from tablelens.operators.quantiles import (
    Quantile,
    counted_moments,
    counted_quantiles,
    keyed_quantiles,
    value_counts,
)
from tablelens.operators.summaries import crosstab_fractions, flag_share, value_share
from tablelens.sources.readers import VenueTables

# Variables whose association with ratings is studied, in matrix order; the
# numeric ones are cut into equal-width bins first.
RATING_DRIVERS = ("category", "district", "chain", "seats", "price", "is_24h", "rating")
BINNED_DRIVERS = ("chain", "seats", "rating")
DRIVER_BINS = 10

VENUE_COLUMNS = (
    "id", "name", "address", "district", "category", "hours", "rating", "chain", "seats",
    "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup", "is_24h",
)


def venue_table(t: VenueTables, price_levels: Sequence[str], always_open: str) -> DataFrame:
    """One row per id found in either export; nothing is filled in.

    ``price`` keeps a value only when it is one of ``price_levels`` exactly;
    the ordered levels are recorded in the column's metadata, which Parquet
    keeps. ``is_24h`` is an exact, case-sensitive substring test on hours.
    """
    joined = t.rest_info.join(t.rest_price, "id", "full")
    price = ordered_level("price", price_levels).alias(
        "price", metadata={"ordered_levels": list(price_levels)}
    )
    return joined.select(
        "id", "name", "address", "district", "category", "hours", "rating", "chain", "seats",
        price, "avg_bill", "middle_avg_bill", "middle_coffee_cup",
        contains_flag("hours", always_open).alias("is_24h"),
    )


# ---------------------------------------------------------------- checks

def venue_schema_profile(info: DataFrame) -> DataFrame:
    return schema_profile(info)


def venue_preview(info: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` venues with the smallest ids (binary string order)."""
    return info.orderBy("id").limit(n)


def venue_null_profile(venues: DataFrame) -> DataFrame:
    return null_profile(venues.select(*VENUE_COLUMNS))


def venue_duplicate_check(t: VenueTables, venues: DataFrame) -> DataFrame:
    """Repeated rows and ids in both exports and in the combined table."""
    return (
        duplicate_counts(t.rest_info, "rest_info")
        .unionByName(duplicate_counts(t.rest_price, "rest_price"))
        .unionByName(duplicate_counts(materialize(venues, "venues"), "venues"))
    )


def venue_missing_cause(price: DataFrame) -> DataFrame:
    return missing_cause(price, ["middle_avg_bill", "middle_coffee_cup"], "avg_bill")


def venue_distinct_values(venues: DataFrame) -> DataFrame:
    return distinct_values(venues, ["district", "category", "chain", "price"])


def venue_downcast_plan(t: VenueTables) -> DataFrame:
    return downcast_plan(t.rest_info, ["chain"], ["rating", "seats"]).unionByName(
        downcast_plan(t.rest_price, [], ["middle_avg_bill", "middle_coffee_cup"])
    )


# ---------------------------------------------------------------- shares

def venue_category_share(info: DataFrame) -> DataFrame:
    return value_share(info, "category", 100.0).select("category", round_half_even("share", 2).alias("share"))


def venue_district_share(info: DataFrame) -> DataFrame:
    return value_share(info, "district")


def venue_district_mix(info: DataFrame, district: str) -> DataFrame:
    return value_share(info.where(F.col("district") == F.lit(district)), "category", 100.0).select(
        "category", round_half_even("share", 2).alias("share")
    )


def venue_category_by_district(info: DataFrame) -> DataFrame:
    """Percentage of each venue category within every district (2 places, halves to even).

    The single-district mix for all districts at once. The district totals
    are a window over the grouped (district, category) counts, partitioned
    by district, so each total only sees that district's few categories.
    """
    counts = (
        info.where(F.col("district").isNotNull() & F.col("category").isNotNull())
        .groupBy("district", "category")
        .agg(F.count(F.lit(1)).alias("venues"))
    )
    total = F.sum("venues").over(Window.partitionBy("district"))
    return counts.select(
        "district", "category", F.col("venues").cast("long"),
        round_half_even(100.0 * F.col("venues") / total, 2).alias("share"),
    ).orderBy("district", F.col("venues").desc(), "category")


def venue_chain_share(info: DataFrame) -> DataFrame:
    return value_share(info, "chain").select(F.col("chain").cast("tinyint"), "share")


def venue_chain_share_by_category(info: DataFrame) -> DataFrame:
    """Per category: percentage of chain venues and its complement from the rounded value."""
    pct = round_half_even(F.col("pct"), 2)
    return (
        flag_share(info, "category", "chain")
        .select("category", pct.alias("is_chain"), (F.lit(100.0) - pct).alias("not_chain"))
        .orderBy(F.col("is_chain").desc(), "category")
    )


def venue_chain_mix_by_category(info: DataFrame) -> DataFrame:
    return crosstab_fractions(info, "category", "chain", {"independent": 0, "chain_share": 1})


def venue_price_level_share(venues: DataFrame, price_levels: Sequence[str]) -> DataFrame:
    return value_share(venues, "price", 100.0).select(
        "price",
        level_order("price", price_levels).alias("level_order"),
        round_half_even("share", 2).alias("share"),
    ).orderBy("level_order")


def venue_price_level_by_district(t: VenueTables, price_levels: Sequence[str]) -> DataFrame:
    """Per district, venues and percentage at each price level, among venues with a known level.

    Every district gets a row for every level, 0 where the level is absent:
    the gaps show where a price level is underserved. Venues are counted per
    (district, level) with a map-side combine; the levels are spread per
    district by a generator over the literal level list, not by a join.
    """
    priced = (
        t.rest_info.select("id", "district").where(F.col("district").isNotNull())
        .join(t.rest_price.select("id", "price").where(F.col("price").isin(list(price_levels))), "id")
    )
    counts = priced.groupBy("district", "price").agg(F.count(F.lit(1)).alias("venues"))
    levels = F.array(*[
        F.struct(F.lit(level).alias("price"), F.lit(i + 1).alias("level_order"))
        for i, level in enumerate(price_levels)
    ])
    grid = (
        counts.groupBy("district").agg(F.sum("venues").alias("_total"))
        .select("district", "_total", F.inline(levels))
    )
    venues = F.coalesce(F.col("venues"), F.lit(0)).cast("long")
    return (
        grid.join(counts, ["district", "price"], "left")
        .select(
            "district", "price", F.col("level_order").cast("int"),
            venues.alias("venues"),
            round_half_even(100.0 * venues / F.col("_total"), 2).alias("share"),
        )
        .orderBy("district", "level_order")
    )


# ---------------------------------------------------------------- grouped summaries

def venue_median_seats(info: DataFrame) -> DataFrame:
    """Interpolated median seats per category (exact, distributed), largest first."""
    categories = info.where(F.col("category").isNotNull()).select("category").distinct()
    medians = keyed_quantiles(info.where(F.col("category").isNotNull()), ["category"], "seats",
                              [Quantile("median_seats", 0.5, True)])
    return (
        categories.join(medians.select("category", "median_seats"), "category", "left")
        .orderBy(F.col("median_seats").desc_nulls_last(), "category")
    )


def venue_mean_rating(info: DataFrame) -> DataFrame:
    return (
        info.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(round_half_even(F.avg("rating"), 2).alias("mean_rating"))
        .orderBy(F.col("mean_rating").desc_nulls_last(), "category")
    )


def venue_always_open_count(info: DataFrame, always_open: str) -> DataFrame:
    return info.agg(F.count_if(contains_flag("hours", always_open)).cast("long").alias("always_open_venues"))


def venue_name_check(info: DataFrame, name: str) -> DataFrame:
    """How many venues carry ``name`` exactly and how many of them are flagged as chains."""
    named = info.where(F.col("name") == F.lit(name))
    return named.agg(
        F.count(F.lit(1)).cast("long").alias("venues"),
        F.coalesce(F.sum(F.col("chain").cast("long")), F.lit(0)).cast("long").alias("chain_venues"),
    ).select(F.lit(name).alias("name"), "venues", "chain_venues")


def venue_top_chains(info: DataFrame, exclude: str, k: int = 15) -> DataFrame:
    """Top ``k`` (name, category) groups by number of rated outlets, with their mean rating.

    Venues named ``exclude`` go before the cut (NULL names stay). The top-k
    is a per-task top-k and a merge of ``k`` rows per task; the ranking
    window then sees only those ``k`` rows.
    """
    groups = (
        info.where(~F.col("name").eqNullSafe(F.lit(exclude)))
        .where(F.col("name").isNotNull() & F.col("category").isNotNull())
        .groupBy("name", "category")
        .agg(F.count("rating").alias("outlets"), F.avg("rating").alias("mean_rating"))
        .where(F.col("outlets") > 0)
    )
    top = groups.orderBy(F.col("outlets").desc(), "name", "category").limit(k)
    order = Window.orderBy(F.col("outlets").desc(), "name", "category")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "name", "category", F.col("outlets").cast("long"), "mean_rating",
    ).orderBy("rank")


def venue_name_variants(info: DataFrame) -> DataFrame:
    """Venue names that differ only by case, surrounding spaces or 'е' for 'ё', grouped.

    Per spelling-insensitive key with more than one spelling: the spellings,
    venues and chain-flagged venues under them. Chain counts by exact name
    split across these spellings. Venues are first counted per exact name
    (a map-side combined aggregate), so a chain holding a third of all rows
    becomes one row before the names are grouped by key.
    """
    per_name = info.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("venues"),
        F.sum(F.coalesce(F.col("chain").cast("long"), F.lit(0))).alias("chain_venues"),
    )
    return (
        per_name.groupBy(name_key("name").alias("name_key"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("venues").alias("venues"),
            F.sum("chain_venues").alias("chain_venues"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
        .where(F.col("spellings") > 1)
        .select(
            "name_key",
            F.col("spellings").cast("long"),
            F.col("venues").cast("long"),
            F.col("chain_venues").cast("long"),
            "names",
        )
        .orderBy(F.col("venues").desc(), "name_key")
    )


def venue_top_chains_by_name_key(info: DataFrame, exclude: str, k: int = 15) -> DataFrame:
    """Top ``k`` (name key, category) groups by rated outlets, spelling variants merged.

    Like :func:`venue_top_chains`, but names are grouped by their
    spelling-insensitive key, so a chain written with capitals or a trailing
    space counts once; ``spellings`` tells how many exact names were merged.
    Every spelling of ``exclude`` goes before the cut. Outlets are first
    counted per exact name (a map-side combined aggregate), then merged per
    key; the cut is a per-task top-k.
    """
    excluded = name_key(F.lit(exclude))
    per_name = (
        info.where(F.col("name").isNotNull() & F.col("category").isNotNull())
        .select(name_key("name").alias("name_key"), "name", "category", "rating")
        .where(F.col("name_key") != excluded)
        .groupBy("name_key", "category", "name")
        .agg(F.count("rating").alias("_n"), F.sum("rating").alias("_sum"))
    )
    groups = (
        per_name.groupBy("name_key", "category")
        .agg(
            F.sum("_n").alias("outlets"),
            (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
            F.count(F.lit(1)).alias("spellings"),
        )
        .where(F.col("outlets") > 0)
    )
    top = groups.orderBy(F.col("outlets").desc(), "name_key", "category").limit(k)
    order = Window.orderBy(F.col("outlets").desc(), "name_key", "category")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "name_key", "category", F.col("outlets").cast("long"), "mean_rating", F.col("spellings").cast("long"),
    ).orderBy("rank")


def venue_top_chain_categories(info: DataFrame, exclude: str, k: int = 15) -> DataFrame:
    return (
        venue_top_chains(info, exclude, k)
        .groupBy("category")
        .agg(F.count(F.lit(1)).cast("long").alias("chains"))
        .orderBy(F.col("chains").desc(), "category")
    )


def venue_cup_price_by_district(t: VenueTables) -> DataFrame:
    """Lowest, mean and highest price of a cup of coffee per district, over venues with a price above 0.

    For choosing where to open a coffee shop; ordered by mean price descending.
    """
    cup = F.col("middle_coffee_cup")
    return (
        t.rest_info.select("id", "district")
        .join(t.rest_price.select("id", "middle_coffee_cup").where(cup > 0), "id")
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("venues"), F.min(cup).alias("min_cup"), F.avg(cup).alias("mean_cup"), F.max(cup).alias("max_cup"))
        .orderBy(F.col("mean_cup").desc(), "district")
    )


def venue_bill_by_district(t: VenueTables, positive_only: bool = True) -> DataFrame:
    """Lowest, mean and highest mid bill per district.

    With ``positive_only`` zero bills (entry errors) are left out and the
    result is ordered by mean bill descending.
    """
    bill = F.col("middle_avg_bill")
    keep = bill > 0 if positive_only else bill.isNotNull()
    result = (
        t.rest_info.select("id", "district")
        .join(t.rest_price.select("id", "middle_avg_bill"), "id")
        .where(keep & F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.min(bill).alias("min_bill"), F.avg(bill).alias("mean_bill"), F.max(bill).alias("max_bill"))
    )
    return result.orderBy(F.col("mean_bill").desc(), "district") if positive_only else result.orderBy("district")


# ---------------------------------------------------------------- distributions

def non_negative_seats(info: DataFrame) -> DataFrame:
    return info.where(F.col("seats") >= 0)


def venue_seats_describe(info: DataFrame) -> DataFrame:
    return describe(non_negative_seats(info), "seats")


def venue_rating_describe(info: DataFrame) -> DataFrame:
    return describe(info, "rating")


def venue_seats_histogram(info: DataFrame, bins: int = 25) -> DataFrame:
    return equal_width_histogram(non_negative_seats(info), "seats", bins)


def venue_rating_histogram(info: DataFrame, bins: int = 25) -> DataFrame:
    return equal_width_histogram(info, "rating", bins)


def venue_seats_box_stats(info: DataFrame) -> DataFrame:
    return box_stats(non_negative_seats(info), "seats")


def venue_rating_box_stats(info: DataFrame) -> DataFrame:
    return box_stats(info, "rating")


def rated_price_levels(t: VenueTables, price_levels: Sequence[str]) -> DataFrame:
    """(price, rating) of venues with a known price level and a rating."""
    return (
        t.rest_info.select("id", "rating")
        .join(t.rest_price.select("id", "price"), "id")
        .where(F.col("price").isin(list(price_levels)) & F.col("rating").isNotNull())
        .select("price", "rating")
    )


def auto_bin_edges(counted: DataFrame, column: str):
    """Automatic equal-width bins over all values: a Row (lo, width, bins, hi, mn, mx) or None.

    ``counted`` is a :func:`value_counts` table of ``column``, possibly per
    key; the bins are shared by all keys, so counts are first merged by value.
    The width is the smaller of the Freedman-Diaconis width
    ``2 * IQR * n^(-1/3)`` and the Sturges width ``range / (log2(n) + 1)``,
    or Sturges alone when the IQR is 0; ``bins = ceil(range / width)``. A
    constant column gets one bin from min - 0.5 to max + 0.5. Computed on
    Spark as one-row aggregates and fixed as literals for the counting pass.
    """
    overall = counted.groupBy(column).agg(F.sum("_cnt").alias("_cnt")).withColumn("_all", F.lit(0))
    quarts = counted_quantiles(overall, ["_all"], column, [Quantile("q1", 0.25, True), Quantile("q3", 0.75, True)])
    stats = counted_moments(overall, ["_all"], column).join(quarts.drop("n"), "_all").select(
        "n", F.col("min").alias("mn"), F.col("max").alias("mx"), (F.col("q3") - F.col("q1")).alias("iqr")
    )
    iqr = F.col("iqr")
    rng = F.col("mx") - F.col("mn")
    fd = 2.0 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    sturges = rng / (F.log2(F.col("n").cast("double")) + 1.0)
    width = F.when(iqr > 0, F.least(fd, sturges)).otherwise(sturges)
    constant = rng == 0
    return one_row(stats.select(
        F.when(constant, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(constant, F.lit(1.0)).otherwise(width).alias("width"),
        F.when(constant, F.lit(1)).otherwise(F.greatest(F.ceil(rng / width), F.lit(1))).cast("int").alias("bins"),
        F.when(constant, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        "mn", "mx",
    ))


def rated_price_counts(t: VenueTables, price_levels: Sequence[str]) -> DataFrame:
    """Venues per (price level, rating), written once: every later pass reads this table, not the join."""
    counted, _ = value_counts(rated_price_levels(t, price_levels), ["price"], "rating")
    return counted


def venue_rating_histogram_by_price(t: VenueTables, price_levels: Sequence[str]) -> DataFrame:
    """Rating counts per price level on automatically sized bins shared by all levels."""
    counted = rated_price_counts(t, price_levels)
    edges = auto_bin_edges(counted, "rating")
    if edges is None:
        return counted.select(
            "price", F.lit(1).alias("bin"), literal(None).alias("lower"), literal(None).alias("upper"),
            F.lit(0).cast("long").alias("count"),
        ).where(F.lit(False))
    lo, width, hi = literal(edges["lo"]), literal(edges["width"]), literal(edges["hi"])
    bins = edges["bins"]
    counts = counted.groupBy("price", bin_index(F.col("rating"), lo, width, F.lit(bins)).alias("bin")).agg(
        F.sum("_cnt").alias("count")
    )
    grid = counted.select("price").distinct().select(
        "price", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return (
        grid.join(counts, ["price", "bin"], "left")
        .select(
            "price", F.col("bin").cast("int"),
            (lo + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy(level_order("price", price_levels), "bin")
    )


def venue_rating_density_by_price(t: VenueTables, price_levels: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian density of ratings per price level on a shared grid, scaled to histogram counts.

    Bandwidth per level is Scott's ``s * n^(-1/5)``. Ratings are first
    counted per (level, value), so the work is distinct values times grid
    points, not rows times grid points. Levels with fewer than two values or
    no spread are left out.
    """
    counted = rated_price_counts(t, price_levels)
    edges = auto_bin_edges(counted, "rating")
    if edges is None:
        return counted.select(
            "price", F.lit(0).alias("point"), literal(None).alias("x"), literal(None).alias("density"),
            literal(None).alias("scaled"),
        ).where(F.lit(False))
    width, mn, mx = literal(edges["width"]), literal(edges["mn"]), literal(edges["mx"])
    levels = (
        counted_moments(counted, ["price"], "rating", with_std=True)
        .where((F.col("n") >= 2) & (F.col("std") > 0))
        .select("price", F.col("n").alias("n_g"), (F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    )
    step = (mx - mn) / F.lit(float(points - 1))
    contributions = (
        counted.withColumnRenamed("_cnt", "cnt").join(levels, "price")
        .select("price", "cnt", "rating", "n_g", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("x", mn + F.col("point") * step)
        .withColumn("z", (F.col("x") - F.col("rating")) / F.col("h"))
        .withColumn("kernel", F.col("cnt") * F.exp(-0.5 * F.col("z") * F.col("z")))
    )
    density = (
        contributions.groupBy("price", "point", "x", "n_g", "h")
        .agg(F.sum("kernel").alias("_k"))
        .withColumn("density", F.col("_k") / (F.col("n_g") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)))
    )
    return density.select(
        "price", F.col("point").cast("int"), "x", "density",
        (F.col("density") * F.col("n_g") * width).alias("scaled"),
    ).orderBy(level_order("price", price_levels), "point")


# ---------------------------------------------------------------- rating drivers

def driver_levels(venues: DataFrame) -> DataFrame:
    """One string level column per rating driver; numeric drivers cut into 10 equal-width bins.

    The drivers are written first, as their ranges and their levels both need
    them and ``venues`` is a join.
    """
    venues = materialize(venues.select(*RATING_DRIVERS), "rating-drivers")
    binned = equal_width_levels(venues, BINNED_DRIVERS, DRIVER_BINS)
    return venues.select(*[
        (binned[name] if name in binned else F.col(name).cast("string")).alias(name) for name in RATING_DRIVERS
    ])


def venue_pairwise_chi2(venues: DataFrame) -> DataFrame:
    return pairwise_chi2(driver_levels(venues), RATING_DRIVERS)


def venue_phik_matrix(venues: DataFrame) -> DataFrame:
    return phik_matrix(venue_pairwise_chi2(venues))


def venue_rating_drivers(venues: DataFrame) -> DataFrame:
    """Venue traits ranked by their association with rating; only pairs with rating are counted."""
    pairs = [pair for pair in variable_pairs(RATING_DRIVERS) if "rating" in pair]
    return association_ranking(phik_matrix(pairwise_chi2(driver_levels(venues), RATING_DRIVERS, pairs)), "rating")
