"""Readers and writers for the rental tables."""

from staylens.sources.tables import (
    CALENDAR_SCHEMA,
    LABEL_SCHEMA,
    LISTING_SCHEMA,
    MAP_SCHEMA,
    NEIGHBOURHOOD_SCHEMA,
    REVIEW_SCHEMA,
    RentalTables,
    bind_columns,
    read_calendar,
    read_listing_neighbourhoods,
    read_listings,
    read_membership,
    read_neighbourhood_features,
    read_neighbourhoods,
    read_neighbourhood_labels,
    read_reviews,
)
from staylens.sources.sinks import (
    write_csv,
    write_delimited,
    write_pairs_text,
    write_table,
    write_tsv,
)

__all__ = [
    "CALENDAR_SCHEMA", "LABEL_SCHEMA", "LISTING_SCHEMA", "MAP_SCHEMA",
    "NEIGHBOURHOOD_SCHEMA", "REVIEW_SCHEMA", "RentalTables", "bind_columns",
    "read_calendar", "read_listing_neighbourhoods", "read_listings", "read_membership",
    "read_neighbourhood_features", "read_neighbourhood_labels", "read_neighbourhoods",
    "read_reviews", "write_csv", "write_delimited", "write_pairs_text", "write_table",
    "write_tsv",
]
