"""Supply and demand for flats: time to sell and what shortens it, stock on offer and flats listed again.

A listing is an id present in both listing tables, as in
:mod:`tablelens.plans.listings`. No outliers are trimmed here. A listing closes
``days_exposition`` days (rounded half to even) after its publication; it is
still open when that is not set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import add_days
from tablelens.operators.parameters import one_row
from tablelens.operators.partitioning import materialize
from tablelens.operators.survival import rate_ratios, survival_curve
from tablelens.plans.listings import listings, price_per_meter
from tablelens.sources.readers import ListingTables

#: What has to be equal for two listings to show the same flat.
SAME_FLAT = ("city_id", "total_area", "rooms", "floor")
#: Days in which equal flats are put in order together. More days repeat fewer closings, fewer days spread common flats over more tasks.
PERIOD_DAYS = 120


def region(metro_id: str) -> Column:
    return F.when(F.col("city_id") == metro_id, "main city").otherwise("other localities")


def closing_date() -> Column:
    return add_days("first_day_exposition", "days_exposition")


def plausible_duration() -> Column:
    return F.col("days_exposition").isNull() | (F.col("days_exposition") >= 0)


def listing_time_to_sell(t: ListingTables, metro_id: str) -> DataFrame:
    """How fast flats sell, per region and number of rooms, with open listings counted.

    Looking at sold flats alone makes slow markets look fast, as flats that
    don't sell are missing. Here an open listing counts as unsold for the days
    from its publication to the last date in the data. ``median_days`` is the
    first day by which half of the flats are sold, null if that never happens;
    ``unsold_30``, ``unsold_90`` and ``unsold_180`` are the shares unsold after
    so many days. Listings without a locality or rooms, or with a negative
    duration, are left out.

    Listings are counted per day first, so all that follows runs on a few
    thousand rows for each group.
    """
    sold = F.col("days_exposition").isNotNull()
    counts = materialize(
        listings(t)
        .where(F.col("city_id").isNotNull() & F.col("rooms").isNotNull() & plausible_duration())
        .groupBy(
            region(metro_id).alias("region"), "rooms",
            F.bround("days_exposition").cast("int").alias("days"),
            F.when(~sold, F.col("first_day_exposition")).alias("open_since"),
        )
        .agg(F.count("*").alias("n"), F.max(F.greatest("first_day_exposition", closing_date())).alias("last_date")),
        "days-listed",
    )
    last_date = counts.agg(F.max("last_date")).first()[0]
    observed = counts.select(
        "region", "rooms", "n",
        F.coalesce("days", F.date_diff(F.lit(last_date), "open_since")).alias("days"),
        F.when(F.col("days").isNotNull(), F.col("n")).otherwise(0).alias("sold"),
    )
    remaining = F.col("remaining")

    def unsold(days: int) -> Column:
        return F.coalesce(F.min(F.when(F.col("days") <= days, remaining)), F.lit(1.0)).alias(f"unsold_{days}")

    return (
        survival_curve(observed, ["region", "rooms"], "days", "n", "sold")
        .groupBy("region", "rooms")
        .agg(
            F.sum("n").alias("listings"),
            F.sum("sold").alias("sold"),
            F.min(F.when(remaining <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
            unsold(30), unsold(90), unsold(180),
        )
        .orderBy("region", "rooms")
    )


def listing_sale_drivers(t: ListingTables, metro_id: str) -> DataFrame:
    """What makes flats sell faster, all else being equal, with open listings counted.

    One row for each feature: ``rate_ratio`` is how many times as fast flats
    sell where the feature is one standard deviation higher and the others are
    the same; ``low`` and ``high`` are its 95% limits. Above 1, the feature
    speeds sales up. An open listing counts as unsold until the last date in
    the data. Listings without a locality, rooms, area or price are left out,
    as are negative durations. The figures are null for a feature that all
    listings share or whose effect the data cannot tell.
    """
    kept = materialize(
        listings(t)
        .where(F.col("city_id").isNotNull() & F.col("rooms").isNotNull() & (F.col("total_area") > 0) & (F.col("last_price") > 0) & plausible_duration())
        .select(
            "first_day_exposition", F.bround("days_exposition").cast("int").alias("days"), closing_date().alias("closed_on"),
            (F.col("city_id") == metro_id).cast("int").alias("main_city"),
            F.ln("total_area").alias("log_area"),
            F.ln(price_per_meter()).alias("log_price_per_meter"),
            "rooms",
            F.coalesce("balcony", F.lit(0)).alias("balcony"),
            F.col("balcony").isNull().cast("int").alias("balcony_unknown"),
        ),
        "sale-drivers",
    )
    last_date = one_row(kept.agg(F.max(F.greatest("first_day_exposition", "closed_on"))))[0]
    observed = kept.withColumn("sold", F.col("days").isNotNull()).withColumn(
        "days", F.coalesce("days", F.date_diff(F.lit(last_date).cast("date"), "first_day_exposition"))
    )
    features = ("main_city", "log_area", "log_price_per_meter", "rooms", "balcony", "balcony_unknown")
    ratios = rate_ratios(observed, {f: F.col(f) for f in features}, "days", "sold")
    return t.flats.sparkSession.createDataFrame(
        [(f, *((r.ratio, r.low, r.high) if r else (None, None, None))) for f, r in ratios.items()],
        "feature string, rate_ratio double, low double, high double",
    )


def listing_stock_by_month(t: ListingTables, metro_id: str) -> DataFrame:
    """Flats newly listed, sold and still on offer, per region and calendar month.

    Every month from the first publication to the last event has a row, also
    without events. ``months_of_supply`` tells how long the stock would last at
    the month's pace of sales: few months mean a seller's market. Listings
    without a locality or with a negative duration are left out.
    """
    def event(date: Column, published: int, sold: int) -> Column:
        return F.struct(F.trunc(date, "month").alias("month"), F.lit(published).alias("published"), F.lit(sold).alias("sold"))

    events = listings(t).where(F.col("city_id").isNotNull() & plausible_duration()).select(
        region(metro_id).alias("region"), F.inline(F.array(event(F.col("first_day_exposition"), 1, 0), event(closing_date(), 0, 1)))
    )
    counts = materialize(
        events.where(F.col("month").isNotNull()).groupBy("region", "month").agg(F.sum("published").alias("published"), F.sum("sold").alias("sold")),
        "listings-by-month",
    )
    ends = one_row(counts.agg(F.min("month").alias("first"), F.max("month").alias("last")))
    months = F.sequence(F.lit(ends.first).cast("date"), F.lit(ends.last).cast("date"), F.make_ym_interval(F.lit(0), F.lit(1)))
    calendar = counts.select("region").distinct().select("region", F.explode(months).alias("month"))
    by_month = calendar.join(counts, ["region", "month"], "left").select(
        "region", "month", F.coalesce("published", F.lit(0)).alias("published"), F.coalesce("sold", F.lit(0)).alias("sold")
    )
    so_far = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_month.withColumn("open_at_end", F.sum(F.col("published") - F.col("sold")).over(so_far))
        .withColumn("months_of_supply", F.try_divide(F.col("open_at_end").cast("double"), F.col("sold")))
        .orderBy("region", "month")
    )


def listing_relistings(t: ListingTables, max_gap: int = 30) -> DataFrame:
    """Listings that show a flat again at most ``max_gap`` days after an earlier listing of it closed.

    Such a flat was taken down, not sold, so the earlier listing is no sale.
    Two listings show the same flat if they agree in all of ``SAME_FLAT``; the
    earlier one was published on an earlier day. Of several earlier listings
    the one that closed last counts (of those the smallest id), and its price
    is compared with the new one.

    Equal flats are not joined with each other, as the commonest kind of flat
    would meet itself in every pair. Their publications and closings are put in
    order of time instead, and a running maximum gives the last closing before
    each publication. This is done for periods of ``PERIOD_DAYS``, so a common
    kind of flat is spread over many tasks; a closing near the end of a period
    is repeated in the next.
    """
    usable = listings(t).where(" AND ".join(f"{c} IS NOT NULL" for c in SAME_FLAT)).select(
        "id", "first_day_exposition", "last_price", *SAME_FLAT, closing_date().alias("closed_on")
    )
    published = F.col("first_day_exposition")

    def event(day: Column, last_day: Column, closed_on: Column) -> Column:
        # Listings compare by closing, then by smallest id; one that stands for its publication has none and is less than all closed ones.
        listing = F.struct(closed_on.alias("closed_on"), (-F.col("id")).alias("minus_id"), "last_price")
        return F.struct(day.alias("day"), last_day.alias("last_day"), listing.alias("listing"))

    def period(day: str) -> Column:
        return F.floor(F.unix_date(day) / PERIOD_DAYS)

    events = usable.select(*SAME_FLAT, F.inline(F.array(
        event(published, published, F.lit(None).cast("date")),
        # A closing counts from the day after the publication at the earliest, also with a duration of 0 or less.
        event(F.greatest("closed_on", F.date_add(published, 1)), F.date_add("closed_on", max_gap), F.col("closed_on")),
    ))).where("day <= last_day")
    by_period = events.select(*SAME_FLAT, F.explode(F.sequence(period("day"), period("last_day"))).alias("period"), "day", "listing")
    until_day = Window.partitionBy(*SAME_FLAT, "period").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gap_days = F.date_diff("day", "before.closed_on")
    return (
        by_period.withColumn("before", F.max("listing").over(until_day))
        .where(F.col("listing.closed_on").isNull() & (gap_days <= max_gap))
        .select(
            (-F.col("listing.minus_id")).alias("id"),
            (-F.col("before.minus_id")).alias("previous_id"),
            gap_days.alias("gap_days"),
            F.try_divide(100.0 * (F.col("listing.last_price") - F.col("before.last_price")), "before.last_price").alias("price_change_pct"),
        )
    )
