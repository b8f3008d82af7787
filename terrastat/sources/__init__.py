"""Readers and writers of the delivered tables and derived files."""

from terrastat.sources.tables import (
    SCHEMAS,
    read_boundaries,
    read_communes,
    read_label_aliases,
    read_observations,
    read_table,
    read_territories,
    read_territories_csv,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "read_boundaries",
    "read_communes",
    "read_label_aliases",
    "read_observations",
    "read_table",
    "read_territories",
    "read_territories_csv",
    "table_path",
]
