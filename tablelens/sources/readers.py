"""Readers for the raw listing and venue tables.

Each table lives as ``<folder>/<name>.parquet``. Readers always apply the
declared schema, so Catalyst prunes columns and pushes filters into the
Parquet scan for every downstream query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tablelens.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _nan_to_null(df: DataFrame) -> DataFrame:
    """Missing numbers are NULL only: a NaN in a float column becomes NULL.

    Spark treats NaN as a value that sorts above every number and spoils
    averages, while the analyses treat it as missing.
    """
    exprs = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.col(field.name)
            exprs.append(F.when(~F.isnan(c), c).alias(field.name))
            changed = True
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs) if changed else df


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema (or ``schema``)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return _nan_to_null(reader.parquet(table_path(folder, name)))


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header line, commas, double-quoted fields and a declared schema.

    Empty unquoted fields become NULL; quoted fields keep embedded commas,
    and quotes. ``multi_line`` also allows line breaks in quoted fields; each file
    is then read by one task.
    """
    return _nan_to_null(
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )


@dataclass(frozen=True)
class ListingTables:
    """The four property-listing tables."""

    advertisement: DataFrame
    flats: DataFrame
    city: DataFrame
    settlement_type: DataFrame


@dataclass(frozen=True)
class VenueTables:
    """The two food-venue catalogue exports."""

    rest_info: DataFrame
    rest_price: DataFrame


def read_listing_tables(spark: SparkSession, folder: str) -> ListingTables:
    return ListingTables(
        advertisement=read_table(spark, folder, "advertisement"),
        flats=read_table(spark, folder, "flats"),
        city=read_table(spark, folder, "city"),
        settlement_type=read_table(spark, folder, "settlement_type"),
    )


def read_venue_tables(spark: SparkSession, folder: str) -> VenueTables:
    return VenueTables(
        rest_info=read_table(spark, folder, "rest_info"),
        rest_price=read_table(spark, folder, "rest_price"),
    )
