"""Readers and writers."""

from plotwise.sources.tables import read_table, work_root, new_run_dir, write_snapshot
from plotwise.sources.schemas import RAW_LISTING_SCHEMA, LISTINGS_COLUMNS

__all__ = [
    "read_table",
    "work_root",
    "new_run_dir",
    "write_snapshot",
    "RAW_LISTING_SCHEMA",
    "LISTINGS_COLUMNS",
]
