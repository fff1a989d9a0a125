"""What a flat is worth: prices of open listings compared with those of sold ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.regression import grouped_regression
from tablelens.plans.listings import listings, price_per_meter
from tablelens.sources.readers import ListingTables

#: Sold listings whose unit price is this many times the median or more, or that part of it or less, teach nothing:
#: such prices are mostly entered in thousands or for a share of a flat.
UNUSUAL_PRICE = 6.0


def _features() -> dict[str, Column]:
    """What changes the price of a square metre within a locality."""
    area = F.ln("total_area")
    rooms = F.coalesce("rooms", F.lit(0))
    return {
        "log_area": area,
        "log_area_squared": area * area,
        "rooms": rooms,
        "studio": (rooms == 0).cast("int"),
        "rooms_unknown": F.col("rooms").isNull().cast("int"),
        "log_floor": F.ln(F.greatest("floor", F.lit(1))),
        "first_floor": (F.col("floor") <= 1).cast("int"),
    }


def listing_price_estimate(t: ListingTables) -> DataFrame:
    """A fair price for every flat still on offer, learned from flats already sold.

    The price of a square metre depends on the locality, the area, the rooms
    and the floor. Localities without a sale, or unknown ones, take the common
    level. Asking prices of open listings are never learned from, so an
    overpriced offer cannot hide itself. ``gap_pct`` is how far the asking
    price lies above the estimate, in percent of it. Open listings without an
    area have no row; the estimate is null only if nothing was sold at all.
    """
    both = listings(t).where(F.col("total_area") > 0)
    sold = both.where(F.col("days_exposition").isNotNull() & (F.col("last_price") > 0))
    median = sold.agg(F.percentile_approx(price_per_meter(), 0.5)).first()[0]
    usual = sold.where(price_per_meter().between((median or 0.0) / UNUSUAL_PRICE, (median or 0.0) * UNUSUAL_PRICE))
    model = grouped_regression(usual, "city_id", _features(), F.ln(price_per_meter()))
    offers = both.where(F.col("days_exposition").isNull())
    if model is None:
        estimated = offers.withColumn("estimated_price", F.lit(None).cast("double"))
    else:
        estimated = model.predict(offers, _features(), "log_price").withColumn("estimated_price", F.col("total_area") * F.exp("log_price"))
    gap = 100 * (F.col("last_price") - F.col("estimated_price")) / F.col("estimated_price")
    return estimated.select("id", "last_price", "estimated_price", gap.alias("gap_pct"))
