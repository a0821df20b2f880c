"""Readers and writers: project tables, text formats, catalog, JDBC and Kafka."""

from tessera.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
