"""Data lake storage: partitioned Parquet tables with keyed, idempotent writes."""

from barloom.storage.lake import Lake
from barloom.storage.layout import TableSpec
from barloom.storage.table import Table

__all__ = ["Lake", "Table", "TableSpec"]
