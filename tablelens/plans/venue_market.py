"""Where and when to open a venue: opening hours over the week, gaps in the offer, and a compact venue table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.opening_hours import HOURS_OF_WEEK, open_hours
from tablelens.operators.partitioning import materialize
from tablelens.operators.profiling import narrowed
from tablelens.operators.quantiles import Quantile, keyed_quantiles
from tablelens.sources.readers import VenueTables


def venue_hours_read(info: DataFrame) -> DataFrame:
    """venues per category and hours text, with the hours of the week that the text means.

    A text stands for many venues, so each is read once for a category. The
    table is written, as Spark would otherwise look for unreadable texts before
    it groups the venues, and so read the text of each venue.
    """
    texts = info.groupBy("category", "hours").agg(F.count("*").alias("venues"))
    return materialize(texts.withColumn("open", open_hours(F.col("hours"))), "venue-hours")


def venues_with_unreadable_hours(info: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """id and hours of the venues whose hours are given but can't be read.

    ``read`` is :func:`venue_hours_read` of ``info``, if there already.
    """
    read = venue_hours_read(info) if read is None else read
    texts = read.where("hours IS NOT NULL AND open IS NULL").select("hours").distinct()
    return info.select("id", "hours").join(texts, "hours", "left_semi").select("id", "hours")


def venue_open_by_hour(info: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """How many venues of each category are open at each full hour of the week, and their share.

    Every category has a row for each of the 168 hours (weekday 1 is Monday).
    The share is in percent of the category's venues with readable hours, null
    if there are none. Venues without readable hours count nowhere;
    :func:`venues_with_unreadable_hours` lists those with a text. ``read`` is
    :func:`venue_hours_read` of ``info``, if there already.
    """
    read = venue_hours_read(info) if read is None else read
    categories = read.groupBy("category").agg(F.sum(F.when(F.col("open").isNotNull(), F.col("venues"))).alias("readable"))
    week = categories.select("category", "readable", F.explode(F.sequence(F.lit(0), F.lit(HOURS_OF_WEEK - 1))).alias("slot"))
    counts = read.select("category", "venues", F.explode("open").alias("slot")).groupBy("category", "slot").agg(F.sum("venues").alias("open_venues"))
    open_venues = F.coalesce("open_venues", F.lit(0))
    return (
        week.join(counts, ["category", "slot"], "left")
        .select(
            "category",
            (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
            (F.col("slot") % 24).alias("hour"),
            open_venues.alias("open_venues"),
            (100.0 * open_venues / F.col("readable")).alias("open_share"),
        )
        .orderBy("category", "weekday", "hour")
    )


def venue_opening_gaps(t: VenueTables) -> DataFrame:
    """How under-represented each category is in each district, with the usual size, rating and bill there.

    ``expected`` is how many venues the pair would have if every district had
    the same mix of categories; ``presence`` below 1 marks a gap. Pairs without
    a venue have a row too: these are the widest gaps. Bills of 0 are entry
    errors and don't count.
    """
    pair = ["district", "category"]
    bill = F.col("middle_avg_bill")
    prices = t.rest_price.select("id", F.when(bill > 0, bill).alias("bill"))
    counts = materialize(
        t.rest_info.select("id", *pair, "rating").join(prices, "id", "left").groupBy(*pair).agg(
            F.count("*").alias("venues"), F.avg("rating").alias("mean_rating"), F.avg("bill").alias("mean_bill")
        ),
        "venues-by-pair",
    )
    of_district = counts.groupBy("district").agg(F.sum("venues").alias("in_district"))
    of_category = counts.groupBy("category").agg(F.sum("venues").alias("in_category"))
    total = counts.agg(F.sum("venues")).first()[0]
    categories = of_category.agg(F.collect_list(F.struct("category", "in_category")).alias("categories")).scalar()
    pairs = of_district.withColumn("categories", categories).select("district", "in_district", F.inline("categories"))
    seats = keyed_quantiles(t.rest_info, pair, "seats", [Quantile("median_seats", 0.5, True)]).select(*pair, "median_seats")
    venues = F.coalesce("venues", F.lit(0))
    expected = F.col("in_district") * F.col("in_category") / F.lit(total)
    return (
        pairs.join(counts, pair, "left")
        .join(seats, pair, "left")
        .select(*pair, venues.alias("venues"), expected.alias("expected"), (venues / expected).alias("presence"), "median_seats", "mean_rating", "mean_bill")
        .orderBy("presence", *pair)
    )


def venue_compact_table(venues: DataFrame, types: Mapping[str, str], no_category: str) -> DataFrame:
    """The combined venue table in narrow types, with ``no_category`` where the category is missing.

    Other missing values stay null. The price column keeps its ordered levels.
    """
    return narrowed(venues, types).withColumn("category", F.coalesce("category", F.lit(no_category)))


def street(address: Column) -> Column:
    """The street in an address of the form 'city, street, rest', in lower case with single spaces; null if it names none."""
    parts = F.split(address, ",")
    name = F.lower(F.regexp_replace(F.regexp_replace(F.get(parts, F.lit(1)), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    return F.when((F.size(parts) >= 3) & (name != ""), name)


def venues_without_street(info: DataFrame) -> DataFrame:
    """id and address of the venues whose address names no street."""
    return info.where(street(F.col("address")).isNull()).select("id", "address")


def venue_street_market(t: VenueTables) -> DataFrame:
    """Competitors on each street: how many, of what kind, how well rated and how expensive.

    ``main_category`` is the street's commonest category, of equals the first
    in code-point order. Shares are in percent. ``median_bill`` leaves out
    bills of 0, which are entry errors. :func:`venues_without_street` lists
    the venues that count nowhere.

    Venues are counted per street and category first, so a long street is a
    few rows when its figures are put together.
    """
    placed = t.rest_info.select("id", street(F.col("address")).alias("street"), "category", "chain", "rating").where(F.col("street").isNotNull())
    kinds = placed.groupBy("street", "category").agg(
        F.count("*").alias("n"), F.count_if(F.col("chain") == 1).alias("chains"), F.sum("rating").alias("ratings"), F.count("rating").alias("rated")
    )
    figures = kinds.groupBy("street").agg(
        F.sum("n").alias("venues"), F.sum("chains").alias("chains"), F.try_divide(F.sum("ratings"), F.sum("rated")).alias("mean_rating"),
        F.min(F.struct((-F.col("n")).alias("minus_n"), "category")).alias("main"),
    )
    bills = placed.select("id", "street").join(t.rest_price.where("middle_avg_bill > 0").select("id", "middle_avg_bill"), "id")
    medians = keyed_quantiles(bills, ["street"], "middle_avg_bill", [Quantile("median_bill", 0.5, True)]).select("street", "median_bill")
    return (
        figures.join(medians, "street", "left")
        .select(
            "street", "venues",
            (100.0 * F.col("chains") / F.col("venues")).alias("chain_share"),
            F.col("main.category").alias("main_category"),
            (-100.0 * F.col("main.minus_n") / F.col("venues")).alias("main_category_share"),
            "mean_rating", "median_bill",
        )
        .orderBy(F.col("venues").desc(), "street")
    )


def venue_repeated_entries(info: DataFrame) -> DataFrame:
    """Pairs of venues that the catalogue probably lists twice under different ids.

    Their addresses are equal and their names differ in at most a fifth of the
    longer name's characters (inserted, deleted or replaced ones), where case,
    'ё' for 'е' and the amount of white space don't count. Two branches of one
    chain at one address are a pair, too.

    Names at one address are not all compared with each other. A name of n
    characters is cut into one piece more than it may have differences; one piece
    then stands unchanged in each similar name, at most that many places away.
    Names that share such a piece are joined and their distance computed.
    """
    def plain(c: str) -> Column:
        return F.trim(F.regexp_replace(F.translate(F.lower(c), "ё", "е"), r"(?U)\s+", " "))

    venues = info.select("id", "category", plain("name").alias("name"), plain("address").alias("address"))
    names = materialize(venues.groupBy("address", "name").agg(F.count("*").alias("venues")), "names-by-address")
    several = names.groupBy("address").agg(F.count("*").alias("names")).where("names > 1")
    pieces = names.join(several, "address").selectExpr("address", "name", "length(name) AS n").where("n > 0")
    longer = pieces.selectExpr("address", "name", "n AS longest", "explode(sequence(0, n div 5)) AS piece").selectExpr(
        "address", "name AS a", "longest", "piece",
        "substring(name, 1 + int(piece * longest div (longest div 5 + 1)), int((piece + 1) * longest div (longest div 5 + 1) - piece * longest div (longest div 5 + 1))) AS text",
    )
    shorter = (
        pieces.selectExpr("*", "explode(sequence(n, n + n div 4)) AS longest").where("longest - n <= longest div 5")
        .selectExpr("*", "longest div 5 AS most", "explode(sequence(0, longest div 5)) AS piece")
        .selectExpr("*", "piece * longest div (most + 1) AS start", "(piece + 1) * longest div (most + 1) - piece * longest div (most + 1) AS size")
        .selectExpr("*", "explode(sequence(-most, most)) AS shift").where("start + shift BETWEEN 0 AND n - size")
        .selectExpr("address", "name AS b", "longest", "piece", "substring(name, int(1 + start + shift), int(size)) AS text")
    )
    similar = (
        longer.join(shorter, ["address", "longest", "piece", "text"]).where("a != b")
        .select("address", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .withColumn("name_distance", F.levenshtein("a", "b"))
        .where("name_distance <= greatest(length(a), length(b)) div 5")
    )
    equal = names.where("venues > 1").select("address", F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("name_distance"))
    first, second = (venues.select("address", F.col("name").alias(x), F.struct("id", "category").alias(f"venue_{x}")) for x in "ab")
    pairs = similar.unionByName(equal).join(first, ["address", "a"]).join(second, ["address", "b"])
    return pairs.where("a != b OR venue_a.id < venue_b.id").select(
        F.least("venue_a.id", "venue_b.id").alias("id"),
        F.greatest("venue_a.id", "venue_b.id").alias("repeat_id"),
        "name_distance",
        (F.col("venue_a.category") == F.col("venue_b.category")).alias("same_category"),
    )
