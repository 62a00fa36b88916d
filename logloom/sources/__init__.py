"""Readers: Parquet tables, topics (Kafka or a Parquet mirror of one), JDBC
databases, warehouse partitions and file trees."""

from logloom.sources.tables import SCHEMAS, read_table, read_table_stream

__all__ = ["SCHEMAS", "read_table", "read_table_stream"]
