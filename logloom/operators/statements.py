"""SQL statements over any named frames, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, frames: dict[str, DataFrame], statement: str) -> DataFrame:
    """The result of ``statement``, in which every key of ``frames`` names its frame.

    The result is a stream if it reads one. Temporary views that the session
    had under these names are in place again afterwards.
    """
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    earlier = {name: spark.table(name) for name in frames if name.lower() in views or name in views}
    try:
        for name, frame in frames.items():
            frame.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in frames:
            if name in earlier:
                earlier[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
