"""Discover tables, load each and register it under its bare name, so that
rule SQL written as ``FROM goods_label`` runs against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import hadoop_path
from logloom.sources.tables import SCHEMAS, read_table


def bare_name(qualified: str) -> str:
    """'db.schema.table' -> 'table'."""
    return qualified.rsplit(".", 1)[-1]


def discover_folder_tables(root: str) -> list[str]:
    """Tables stored as ``<name>.parquet`` in a folder (a metadata listing)."""
    folder, files = hadoop_path(root)
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


def discover_jdbc_tables(spark: SparkSession, url: str, schema: str, properties: dict | None = None) -> list[str]:
    """Table names of one database schema, read from information_schema."""
    q = ("(SELECT table_name FROM information_schema.tables "
         f"WHERE table_schema = '{schema}') AS t")
    return [r[0] for r in spark.read.jdbc(url, q, properties=properties or {}).collect()]


def register_folder_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Register every (or each named) table of ``root`` as a temp view under
    its bare name; returns one row per table with its columns and row count."""
    names = names or discover_folder_tables(root)
    summaries = []
    for name in names:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(bare_name(name))
        summaries.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(bare_name(name)).alias("view"),
            F.array(*[F.lit(f"{f.name} {f.dataType.simpleString()}") for f in df.schema.fields]).alias("columns"),
            "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def register_jdbc_tables(spark: SparkSession, url: str, schema: str, properties: dict | None = None) -> list[str]:
    """Load each table of a database schema over JDBC (types from the
    database metadata) and register it under its bare name."""
    names = discover_jdbc_tables(spark, url, schema, properties)
    for name in names:
        spark.read.jdbc(url, f"{schema}.{name}", properties=properties or {}).createOrReplaceTempView(bare_name(name))
    return names


RULE_TABLES = ["goods_label", "compute_rule", "tags_info"]
__all__ = ["SCHEMAS", "RULE_TABLES", "register_folder_tables", "register_jdbc_tables", "discover_folder_tables"]
