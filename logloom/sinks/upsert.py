"""Keyed rows upserted into a database table from ``foreachBatch``.

Rows carry totals, not increments, and the table remembers in ``batch_id``
which micro-batch wrote a row last. A batch that runs again after a failure
finds its own number there and changes nothing, and an older batch never
overwrites a newer one. The table belongs to one checkpoint: a query that starts
over with a new checkpoint counts its batches from 0 and needs an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_statement(table: str, keys: list[str], values: list[str]) -> str:
    """MySQL's insert-or-update with one placeholder per column.

    ``version`` starts at 1 and grows with every batch that changes the row.
    MySQL assigns from left to right, so ``batch_id`` has to come last.
    """
    columns = [*keys, *values, "batch_id"]
    newer = "VALUES(`batch_id`) > `batch_id`"
    changes = [f"`version` = IF({newer}, `version` + 1, `version`)"]
    changes += [f"`{c}` = IF({newer}, VALUES(`{c}`), `{c}`)" for c in [*values, "batch_id"]]
    names = ", ".join(f"`{c}`" for c in columns)
    return (f"INSERT INTO `{table}` ({names}, `version`) VALUES ({', '.join(['%s'] * len(columns))}, 1) "
            f"ON DUPLICATE KEY UPDATE {', '.join(changes)}")


def upsert_sink(
    connect: Callable[[], object], table: str, keys: list[str], values: list[str], batch_size: int = 1000
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts every partition over a
    connection of its own. ``connect`` returns a DB-API connection; each
    partition is one transaction."""
    statement = upsert_statement(table, keys, values)

    def write(rows) -> None:
        connection = connect()
        try:
            cursor, held = connection.cursor(), []
            for row in rows:
                held.append(tuple(row))
                if len(held) == batch_size:
                    cursor.executemany(statement, held)
                    held = []
            if held:
                cursor.executemany(statement, held)
            connection.commit()
        finally:
            connection.close()

    return lambda batch, batch_id: batch.select(*keys, *values, F.lit(batch_id).alias("batch_id")).foreachPartition(write)


def merge_statement(table: str, stage: str, keys: list[str], values: list[str]) -> str:
    """One statement that merges the rows of ``stage`` into ``table``, under
    the same conditions as ``upsert_statement``."""
    columns = [*keys, *values, "batch_id"]
    names = ", ".join(f"`{c}`" for c in columns)
    update = upsert_statement(table, keys, values).split(" ON DUPLICATE KEY ")[1]
    return f"INSERT INTO `{table}` ({names}, `version`) SELECT {names}, 1 FROM `{stage}` ON DUPLICATE KEY {update}"


def write_stage(url: str, properties: dict | None = None) -> Callable[[DataFrame, str], None]:
    """Write a frame as a database table over parallel connections, in place
    of what an interrupted attempt left there."""
    return lambda rows, stage: rows.write.jdbc(url, stage, mode="overwrite", properties=properties or {})


def staged_upsert_sink(
    connect: Callable[[], object], stage_writer: Callable[[DataFrame, str], None], table: str, keys: list[str], values: list[str]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes a micro-batch to a staging table
    in parallel and merges it in one transaction.

    Readers see all of a micro-batch or nothing. A batch that runs again
    writes its staging table anew, and the merge finds nothing newer in it.
    """
    stage = f"{table}_stage"

    def write(batch: DataFrame, batch_id: int) -> None:
        stage_writer(batch.select(*keys, *values, F.lit(batch_id).alias("batch_id")), stage)
        connection = connect()
        try:
            connection.cursor().execute(merge_statement(table, stage, keys, values))
            connection.commit()
        finally:
            connection.close()

    return write
