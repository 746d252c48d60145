"""Readers and writers."""

from rosterkit.sources.csv import (
    read_csv,
    read_csv_by_header,
    read_csv_headerless,
    read_partition,
    write_csv,
    write_partitioned_csv,
)
from rosterkit.sources.tables import read_table, shared_folder

__all__ = [
    "read_csv",
    "read_csv_by_header",
    "read_csv_headerless",
    "read_partition",
    "read_table",
    "shared_folder",
    "write_csv",
    "write_partitioned_csv",
]
