"""Figures for people who sell flats: a dashboard extract, similar sold flats and current outlier limits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import round_half_up
from tablelens.operators.cleaning import limit_name
from tablelens.operators.partitioning import materialize
from tablelens.operators.quantiles import Quantile, counted_quantiles
from tablelens.plans.listing_market import closing_date
from tablelens.plans.listings import LISTING_TRIM_RULES, listings, price_per_meter
from tablelens.sources.readers import ListingTables

#: Accuracy of the stored summaries: ranks are mostly off by less than 0.07% of the rows.
SKETCH_SIZE = 8_192
#: Merged summaries keep so many values, the most a sketch can, and so are exact for fewer listings.
MERGED_SKETCH_SIZE = 65_535
#: Values are first counted in steps of about one part in so many.
STEPS = 64


def with_totals(rows: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Each row once for every choice of ``dimensions`` that are totalled instead of kept.

    ``dimensions`` maps a column to the name of its flag, true where the column
    is totalled and so null. ``cell`` holds the combination; it is never null,
    unlike the columns in it, so tables can be joined by it.
    """
    level = F.col("_level")
    flags = {flag: F.getbit(level, F.lit(i)) == 1 for i, flag in enumerate(dimensions.values())}
    leveled = rows.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))).withColumns(flags)
    kept = leveled.withColumns({c: F.when(~F.col(flag), F.col(c)) for c, flag in dimensions.items()})
    return kept.withColumn("cell", F.struct("_level", *dimensions)).drop("_level")


def _around_medians(values: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Counted values (cell, measure, value, _cnt) with the same medians as ``values`` for all totals of ``dimensions``.

    ``values`` have a count and a ``step`` that never falls as the value grows.
    Totals of these steps show in which one or two of them each median lies.
    Only values there are repeated for the totals; a single row stands for all
    smaller ones and another for all larger.
    """
    smallest = F.struct(*dimensions).alias("smallest")
    in_steps = values.groupBy(*dimensions, "measure", "step").agg(F.sum("_cnt").alias("_cnt"), F.min("value").alias("value"))
    totalled = with_totals(in_steps.select("*", smallest), dimensions)
    steps = totalled.groupBy("cell", "measure", "step").agg(F.sum("_cnt").alias("_cnt"), F.min("value").alias("value"))
    group = Window.partitionBy("cell", "measure")
    ranked = steps.withColumns({
        "_n": F.sum("_cnt").over(group),
        "_end": F.sum("_cnt").over(group.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    side = F.expr("CASE WHEN _end < (_n + 1) div 2 THEN -1 WHEN _end - _cnt > _n div 2 THEN 1 ELSE 0 END")
    sided = materialize(ranked.select("cell", "measure", "step", "_cnt", "value", side.alias("side")), "dashboard-steps")
    outside = sided.where("side != 0").groupBy("cell", "measure", "side").agg(F.min("value").alias("value"), F.sum("_cnt").alias("_cnt"))
    wanted = totalled.join(sided.where("side = 0").select("cell", "measure", "step"), ["cell", "measure", "step"]).select("smallest", "measure", "step", "cell")
    wanted = wanted.hint("shuffle_hash")  # small beside the values, which then need no sorting
    inside = values.select(smallest, "measure", "step", "value", "_cnt").join(wanted, ["smallest", "measure", "step"])
    columns = ["cell", "measure", "value"]
    return inside.groupBy(*columns).agg(F.sum("_cnt").alias("_cnt")).unionByName(outside.select(*columns, "_cnt"))


def listing_dashboard_extract(t: ListingTables) -> DataFrame:
    """Listings, sales, days to sell and unit price for every locality, number of rooms and publication year.

    Each dimension is either one value or the total, so the grand total and all
    partial totals are included; the flags ``all_localities``, ``all_rooms`` and
    ``all_years`` tell a total from a missing value. ``median_days`` is a
    duration that occurs, ``median_unit_price`` is interpolated.

    Totals are formed from counts of the smallest cells, and only values near a
    median are repeated for them. Exact medians come from range partitions, so
    the grand total is no single task.
    """
    dimensions = {"city_id": "all_localities", "rooms": "all_rooms", "year": "all_years"}
    unit_price = F.when(F.col("total_area") > 0, price_per_meter()).alias("unit_price")
    year, days = F.year("first_day_exposition").alias("year"), F.col("days_exposition").alias("days")
    facts = materialize(listings(t).select("city_id", "rooms", year, days, unit_price), "dashboard-listings")
    smallest = facts.groupBy(*dimensions).agg(F.count("*").alias("listings"), F.count("days").alias("sold"))
    measures = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("days", "unit_price"))))
    step = F.signum("value") * F.floor(F.log1p(F.abs("value")) * STEPS)
    values = facts.select(*dimensions, measures).where("value IS NOT NULL").withColumns({"step": step, "_cnt": F.lit(1)})
    flags = list(dimensions.values())
    counts = with_totals(smallest, dimensions).groupBy("cell", *dimensions, *flags).agg(F.sum("listings").alias("listings"), F.sum("sold").alias("sold"))
    is_days = F.col("measure") == "days"
    wanted = [Quantile("discrete", 0.5), Quantile("interpolated", 0.5, interpolate=True)]
    medians = counted_quantiles(_around_medians(values, dimensions), ["cell", "measure"], "value", wanted).groupBy("cell").agg(
        F.max(F.when(is_days, F.col("discrete"))).alias("median_days"),
        F.max(F.when(~is_days, F.col("interpolated"))).alias("median_unit_price"),
    )
    return counts.join(medians, "cell", "left").select(*dimensions, *flags, "listings", "sold", "median_days", "median_unit_price")


def listing_comparables(t: ListingTables, wanted: int = 5) -> DataFrame:
    """For each flat on offer the ``wanted`` most similar flats already sold, as evidence for a price.

    They have the same locality and number of rooms and the nearest area; of
    equally near ones those sold last come first, then the smallest id. Prices
    play no part in the choice. ``area_gap`` is rounded to two places, and areas
    are taken to have no more. Flats without locality, rooms or area are left out.

    Flats on offer never meet all sold ones of their kind. Of the flats sold
    with one area only the last ``wanted`` matter, and areas are few: each area
    on offer only looks at the ``wanted`` areas next to it on both sides. It
    picks from their flats in place, as all these together would be many rows.
    """
    kind = ["city_id", "rooms"]
    usable = materialize(
        listings(t).where(F.col("city_id").isNotNull() & F.col("rooms").isNotNull() & (F.col("total_area") > 0)).select(
            "id", *kind, "total_area", "days_exposition", "last_price", closing_date().alias("closing_date")
        ),
        "comparable-listings",
    )
    latest = Window.partitionBy(*kind, "total_area").orderBy(F.desc("closing_date"), "id")
    flat = F.struct("closing_date", (-F.col("id")).alias("minus_id"), "last_price")
    sold = (
        usable.where("days_exposition >= 0").withColumn("place", F.row_number().over(latest)).where(F.col("place") <= wanted)
        .withColumn("flats", F.collect_list(flat).over(latest.rowsBetween(Window.currentRow, wanted - 1))).where("place = 1")
        .select(*kind, "total_area", F.struct("total_area", "flats").alias("sold"))
    )
    offers = usable.where("days_exposition IS NULL").select("id", *kind, "total_area")
    areas = sold.unionByName(offers.select(*kind, "total_area").distinct(), allowMissingColumns=True)
    # Numbers the areas sold; an area on offer gets the number of the last one that isn't larger.
    upward = Window.partitionBy(*kind).orderBy("total_area", F.col("sold").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = Window.partitionBy(*kind).orderBy("number").rangeBetween(1 - wanted, wanted)
    offered = areas.withColumn("number", F.count("sold").over(upward)).withColumn("near", F.collect_list("sold").over(around)).where("sold IS NULL")

    # The most similar flat is the greatest: its gap is smallest, then its closing latest, then its id smallest.
    def with_gap(sold: Column) -> Column:
        gap = round_half_up(F.abs(F.col("total_area") - sold["total_area"]))
        return F.struct(F.coalesce(-gap, F.lit(math.inf)).alias("minus_gap"), sold["flats"].alias("flats"))  # two infinite areas have no gap

    def each_flat(sold: Column) -> Column:
        return F.transform(sold["flats"], lambda flat: F.struct(sold["minus_gap"].alias("minus_gap"), flat.alias("flat")))

    similar = F.flatten(F.transform(F.transform("near", with_gap), each_flat))
    chosen = offered.select(*kind, "total_area", F.slice(F.sort_array(similar, asc=False), 1, wanted).alias("chosen"))
    minus_gap = F.col("similar.minus_gap")
    return offers.join(chosen, [*kind, "total_area"]).select("id", F.posexplode("chosen").alias("place", "similar")).select(
        "id",
        (F.col("place") + 1).alias("rank"),
        (-F.col("similar.flat.minus_id")).alias("comparable_id"),
        F.when(minus_gap <= 0, -minus_gap).alias("area_gap"),
        "similar.flat.last_price",
        "similar.flat.closing_date",
    )


def month_summaries(rows: DataFrame) -> DataFrame:
    """For each publication month of the listings ``rows``: month, listings and a mergeable summary of each trimmed column.

    A summary's size is bounded whatever the number of listings. Summaries of
    several deliveries for one month can stand side by side in one table.
    """
    return rows.groupBy(F.trunc("first_day_exposition", "month").alias("month")).agg(
        F.count("*").alias("listings"),
        *(F.when(F.count(r.column) > 0, F.kll_sketch_agg_double(F.col(r.column).cast("double"), SKETCH_SIZE)).alias(r.column) for r in LISTING_TRIM_RULES),
    )


def limits_by_month(summaries: DataFrame) -> DataFrame:
    """The outlier limits after each month, over all listings published until then, from :func:`month_summaries` alone.

    Each limit is a value that occurs; its rank is off by less than 0.2% of
    the rows. A column without values so far gives null.
    """
    months = [r.month for r in summaries.select("month").distinct().collect()]  # a calendar has few
    if not months:
        later = F.lit(None).cast("array<date>")
    else:
        later = F.filter(F.lit(sorted(months)), lambda m: m >= F.col("first_month"))
    merged = (
        summaries.withColumnRenamed("month", "first_month").withColumn("month", F.explode(later)).groupBy("month")
        .agg(F.sum("listings").alias("listings"), *(F.when(F.count(r.column) > 0, F.kll_merge_agg_double(r.column, MERGED_SKETCH_SIZE)).alias(r.column) for r in LISTING_TRIM_RULES))
    )

    def limit(column: str, p: float, kind: str) -> Column:
        return F.kll_sketch_get_quantile_double(column, F.lit(p)).cast(kind).alias(limit_name(column, p))

    limits = [limit(r.column, p, "int" if r.column == "rooms" else "double") for r in LISTING_TRIM_RULES for p in (r.upper_p, r.lower_p) if p is not None]
    return merged.select("month", "listings", *limits)
