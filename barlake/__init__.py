"""Spark jobs that load five-minute item-price snapshots into Parquet buckets and query them."""

from barlake.schema import FIELDS, KEY

__all__ = ["FIELDS", "KEY"]
