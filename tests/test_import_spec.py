"""Column specs type, replace and reject staged text."""

import datetime as dt

from pyspark.sql import functions as F

from logloom.functions.text import replace_once
from logloom.operators.ingest import ColumnSpec, Replacement, standardize_table, typed_and_staged
from logloom.plans import jobs
from logloom.session import run_dir

UTC = dt.timezone.utc


def test_one_occurrence_is_replaced(spark):
    row = spark.createDataFrame([("a--b--c", "x", "", None, "--")], "a STRING, b STRING, c STRING, d STRING, e STRING")
    for last, first_text, only in ((False, "a😀b--c", "😀"), (True, "a--b😀c", "😀")):
        got = row.select(*[replace_once(F.col(c), "--", "😀", last).alias(c) for c in row.columns]).first()
        assert tuple(got) == (first_text, "x", "", None, only)


def test_spec_with_every_kind_of_column(spark):
    rows = spark.createDataFrame([
        (1, "2026-02-28", "1.5", "-0.25", "7"), (2, "2026-02-30", "1e5", "9" * 60, "x"), (3, "2026-2-3", "1" * 400, "1.", None)],
        "n INT, day STRING, a STRING, b STRING, c STRING")
    spec = [ColumnSpec("n", "LONG", index=0), ColumnSpec("d", "DATE", index=1, format="yyyy-MM-dd"), ColumnSpec("a", "DOUBLE"),
            ColumnSpec("b", "FLOAT"), ColumnSpec("c", "TIMESTAMP"), ColumnSpec("k", "STRING", constant="a-b-c", replace=Replacement("-", "+"))]
    good, bad, worse = typed_and_staged(rows, spec).orderBy("typed.n").collect()
    assert good.bad_columns == [] and good.typed.a == 1.5 and good.typed.b == -0.25 and good.typed.k == "a+b-c"
    assert good.typed.d.astimezone(UTC) == dt.datetime(2026, 2, 28, tzinfo=UTC)
    assert good.typed.c.astimezone(UTC) == dt.datetime(1970, 1, 1, 0, 0, 0, 7000, tzinfo=UTC)
    assert bad.bad_columns == ["d", "a", "b", "c"] and worse.bad_columns == ["d", "a", "b", "c"]
    assert bad.staged.day == "2026-02-30"


def test_load_writes_typed_rows_and_rejects(spark, sf01):
    out = run_dir(spark, "test_load")
    loaded, staged = jobs.import_spec_load(spark, sf01, out_dir=out), spark.read.parquet(f"{sf01}/import_rows.parquet")
    rejects = spark.read.parquet(f"{out}/rejects")
    assert loaded.count() > 0 and rejects.count() > 0
    assert loaded.select("row_no").unionByName(rejects.select("row_no")).exceptAll(staged.select("row_no")).count() == 0
    assert loaded.count() + rejects.count() == staged.count()


def test_any_table_is_standardized_by_its_spec(spark):
    rows = spark.createDataFrame([(1, " a-b-c\t", None, 2.5), (2, None, "7", None)], "row_no INT, some_name STRING, code STRING, size_cm DOUBLE")
    got = standardize_table(rows, {"code": 3}, {"some_name": Replacement("-", "/", last=True)})
    assert got.columns == ["rowNo", "someName", "code", "sizeCm"]
    assert [tuple(r) for r in got.orderBy("rowNo").collect()] == [(1, "a-b/c", "", 2.5), (2, "", "007", None)]
