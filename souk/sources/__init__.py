"""Readers and writers: raw sources in, versioned Parquet layers out."""

from souk.sources.raw import read_csv_table, read_raw, read_table
from souk.sources.layers import current_version, publish_layer, read_layer, register_views

__all__ = [
    "read_table",
    "read_raw",
    "read_csv_table",
    "publish_layer",
    "read_layer",
    "current_version",
    "register_views",
]
