import datetime as dt

from logloom.functions.macros import resolve_predicate
from logloom.operators import ingest, messages
from logloom.plans import jobs


def test_macros():
    assert resolve_predicate("d = '#{now(),yyyy-MM-dd,+,1}'", dt.date(2019, 8, 20)) == "d = '2019-08-21'"
    assert resolve_predicate("x > #{20,#0.00,/,3}", dt.date(2026, 4, 1)) == "x > 6.67"
    assert resolve_predicate("the_date_cd = #{now(),yyyyMMdd,-,1}", dt.date(2026, 4, 1)) == "the_date_cd = '20260331'"
    assert resolve_predicate("label_value > 3", dt.date(2026, 4, 1)) == "label_value > 3"


def test_durations_and_paths(spark):
    rows = spark.createDataFrame(
        [(1, "b", "14:22:23", "1000"), (2, "b", "25:61:70", "x"), (3, "b", "1:2", "86400000"), (4, "b", "1:2:3:4", None)],
        "row_no BIGINT, batch_name STRING, stock_age STRING, handle_ms STRING")
    r = ingest.duration_totals(rows).first()
    assert r.age_seconds == 51743 + 93730 + 3720
    assert (r.age_bad, r.ms_bad) == (1, 2)
    assert r.handle_seconds == 86401
    assert r.handle_text == "1天1秒"
    dashed = spark.createDataFrame([(1, "b", "14-22-23", "0")], "row_no BIGINT, batch_name STRING, stock_age STRING, handle_ms STRING")
    assert ingest.duration_totals(dashed, "-").first().age_seconds == 51743
    paths = spark.createDataFrame([(1, "(#59:0).out[0](#61:0).out[1](#64:0)"), (2, "(#59:0.out[0](#62:0)"), (3, None)],
                                  "path_id BIGINT, path STRING")
    got = {r.vertex: r.paths for r in ingest.path_vertices(paths).collect()}
    assert got == {"#59:0": 1, "#61:0": 1, "#64:0": 1, "#62:0": 1}


def test_conform_and_standardize(spark):
    rows = spark.createDataFrame(
        [(1, "b", " 42 ", "cup\t", "1.50", "7", "YES", "2026-3-5", "1:0:0", "10"),
         (2, "b", "9999999999999999999", None, "1e3", "x", "maybe", "2026-02-30", "", "-1")],
        "row_no BIGINT, batch_name STRING, goods_code STRING, goods_name STRING, unit_price STRING, qty STRING, "
        "in_stock STRING, listed_at STRING, stock_age STRING, handle_ms STRING")
    got = {r.row_no: r for r in ingest.conform(rows).collect()}
    assert got[1].bad_columns == ["goods_code"]
    assert (got[1].qty, got[1].in_stock, str(got[1].listed_at)[:10]) == (7, True, "2026-03-05")
    assert got[2].bad_columns == ["goods_code", "goods_name", "unit_price", "qty", "in_stock", "listed_at"]
    std = {r.rowNo: r for r in ingest.standardize(rows).collect()}
    assert (std[1].goodsCode, std[1].goodsName) == ("00000042", "cup")
    assert (std[2].goodsCode, std[2].goodsName) == ("9999999999999999999", "")


def test_async_parse_equals_unpack(spark, sf001):
    parsed = jobs.log_messages_async_parse(spark, sf001, capacity=4)
    unpacked = messages.unpack_log_messages(spark.read.parquet(f"{sf001}/log_messages.parquet"))
    ok = parsed.where("error IS NULL").drop("error")
    assert ok.exceptAll(unpacked).count() == 0 and unpacked.exceptAll(ok).count() == 0
