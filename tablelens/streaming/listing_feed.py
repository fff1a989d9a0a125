"""Intake of listing publications: each is read once, and unusable ones are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablelens.sources.schemas import ADVERTISEMENT

TAKEN_IN = StructType([*ADVERTISEMENT.fields, StructField("problem", StringType())])


def _problem() -> Column:
    """The first thing that makes a publication unusable, else null. Missing numbers can be NaN."""
    price, days = F.nanvl("last_price", F.lit(None)), F.nanvl("days_exposition", F.lit(None))
    return (
        F.when(F.col("_flat").isNull(), "no flat")
        .when(days < 0, "bad duration")
        .when(~F.coalesce(price > 0, F.lit(False)), "bad price")
    )


def with_problems(publications: DataFrame, flats: DataFrame) -> DataFrame:
    """``publications`` with their ``problem``; missing numbers, also NaN, are null.

    ``flats`` can have as many rows as there are listings. Their ids take
    little space in files but much in memory, so both sides are sorted and
    merged: no process ever holds all ids for the join.
    """
    known = flats.select("id", F.lit(True).alias("_flat")).hint("merge")
    columns = (F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else f.name for f in ADVERTISEMENT)
    return publications.join(known, "id", "left").select(*columns, _problem().alias("problem"))


def take_in_listings(spark: SparkSession, deliveries: str, flats: DataFrame, folder: str) -> DataFrame:
    """Read all new deliveries of publications and add them to the tables under ``folder``.

    ``deliveries`` is a folder to which Parquet files are added, or a pattern
    of files and folders. Usable publications go to ``folder/accepted``, the others with
    their ``problem`` to ``folder/set_aside``: 'no flat' if ``flats`` lacks the
    id, 'bad duration' if it is negative, 'bad price' if it is not above 0. An id
    that was delivered before is not added again.

    Call it again with the same ``folder`` after each delivery. It goes on
    where the last run stopped, also after a failure: Spark notes there which
    files were read, which ids are known and which output files are complete.
    The known ids grow with the listings; for more than executors hold in
    memory, set ``spark.sql.streaming.stateStore.providerClass`` to RocksDB's.

    Returns both tables together.
    """
    tables = {"accepted": F.col("problem").isNull(), "set_aside": F.col("problem").isNotNull()}
    running = [
        with_problems(spark.readStream.schema(ADVERTISEMENT).parquet(deliveries), flats)
        .where(belongs)
        .dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/progress/{table}")
        .trigger(availableNow=True)
        .start(f"{folder}/{table}")
        for table, belongs in tables.items()
    ]
    for query in running:
        query.awaitTermination()
    accepted, set_aside = (spark.read.schema(TAKEN_IN).parquet(f"{folder}/{table}") for table in tables)
    return accepted.unionByName(set_aside)
