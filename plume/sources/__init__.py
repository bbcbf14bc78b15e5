"""Readers for the raw inputs and writers for the job outputs."""

from plume.sources.readers import (
    read_table,
    read_flights_csv,
    read_lines,
    read_edges_csv,
    read_membership_csv,
    read_tsv,
    read_collection,
)
from plume.sources.writers import (
    write_tsv,
    write_lines,
    write_membership_csv,
    write_json_lines,
    write_csv,
)

__all__ = [
    "read_table", "read_flights_csv", "read_lines", "read_edges_csv", "read_membership_csv",
    "read_tsv", "read_collection", "write_tsv", "write_lines", "write_membership_csv", "write_json_lines", "write_csv",
]
