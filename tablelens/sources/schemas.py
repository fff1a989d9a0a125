"""Declared schemas of the raw tables.

Reading with a declared schema, rather than trusting whatever a file says,
makes type drift in an export fail loudly at the scan instead of silently
changing arithmetic downstream (an integer ``rooms`` read as double, a
``chain`` flag read as string).
"""

from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


ADVERTISEMENT = _schema(
    ("id", LongType()),
    ("first_day_exposition", DateType()),
    ("days_exposition", DoubleType()),
    ("last_price", DoubleType()),
)

FLATS = _schema(
    ("id", LongType()),
    ("city_id", StringType()),
    ("type_id", StringType()),
    ("total_area", DoubleType()),
    ("rooms", IntegerType()),
    ("balcony", DoubleType()),
    ("ceiling_height", DoubleType()),
    ("floor", IntegerType()),
)

CITY = _schema(("city_id", StringType()), ("city", StringType()))

SETTLEMENT_TYPE = _schema(("type_id", StringType()), ("type", StringType()))

REST_INFO = _schema(
    ("id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("district", StringType()),
    ("category", StringType()),
    ("hours", StringType()),
    ("rating", DoubleType()),
    ("chain", ByteType()),
    ("seats", DoubleType()),
)

REST_PRICE = _schema(
    ("id", StringType()),
    ("price", StringType()),
    ("avg_bill", StringType()),
    ("middle_avg_bill", DoubleType()),
    ("middle_coffee_cup", DoubleType()),
)

SCHEMAS = {
    "advertisement": ADVERTISEMENT,
    "flats": FLATS,
    "city": CITY,
    "settlement_type": SETTLEMENT_TYPE,
    "rest_info": REST_INFO,
    "rest_price": REST_PRICE,
}
