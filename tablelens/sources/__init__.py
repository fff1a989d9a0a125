"""Readers and writers for the listing and venue tables."""

from tablelens.sources.schemas import SCHEMAS
from tablelens.sources.readers import (
    ListingTables,
    VenueTables,
    read_csv,
    read_listing_tables,
    read_table,
    read_venue_tables,
)
from tablelens.sources.writers import output_folder, write_csv, write_parquet

__all__ = [
    "SCHEMAS",
    "ListingTables",
    "VenueTables",
    "read_csv",
    "read_listing_tables",
    "read_table",
    "read_venue_tables",
    "output_folder",
    "write_csv",
    "write_parquet",
]
