"""Text files that land in a folder are indexed once each."""

import tempfile
from pathlib import Path

from logloom.streaming.token_index import token_file_index


def test_files_are_indexed_once_with_their_first_lines(spark):
    folder = Path(tempfile.mkdtemp(prefix="texts-", dir="/tmp"))
    landing, out = folder / "in", str(folder / "out")
    (landing / "day=1").mkdir(parents=True)
    (landing / "day=1" / "a b+é%41.txt").write_text("x：y\n\n：x：：z \nx", encoding="utf-8")
    (landing / "empty.txt").write_text("")
    rows = lambda: sorted(map(tuple, token_file_index(spark, str(landing), out).collect()))
    first = [("x", "day=1/a b+é%41.txt", 3, 1), ("y", "day=1/a b+é%41.txt", 1, 1), ("z ", "day=1/a b+é%41.txt", 1, 3)]
    assert rows() == first
    assert rows() == first
    (landing / "later.txt").write_text("\n\nx\n" * 2)
    assert rows() == sorted([*first, ("x", "later.txt", 2, 3)])


def test_blocks_of_a_large_file_are_numbered_on(spark):
    folder = Path(tempfile.mkdtemp(prefix="texts-", dir="/tmp"))
    (folder / "in").mkdir()
    (folder / "in" / "large.txt").write_text("".join(f"w{i}\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = token_file_index(spark, str(folder / "in"), str(folder / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.token: r.first_line for r in found} == {f"w{i}": i + 1 for i in range(3000)}
