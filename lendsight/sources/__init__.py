"""Schemas, readers, validated ingestion and sinks for the source tables."""

from lendsight.sources.schemas import SCHEMAS, TIME_COLUMNS
from lendsight.sources.tables import Tables, load_tables, read_table, stream_table

__all__ = ["SCHEMAS", "TIME_COLUMNS", "Tables", "load_tables", "read_table", "stream_table"]
