"""Comparisons of two capture days read every snapshot file, wherever it is stored."""

from pyspark.sql import functions as F

from staytables.queries import snapshots
from staytables.schema import SNAPSHOT_ROWS_SCHEMA


def test_pair_is_one_search_on_its_two_earliest_days(spark, tmp_path):
    def store(name, rows):
        """Made-up snapshot lines: (file name, line, link, title)."""
        full = [(file, line, a, b, *[None] * 8) for file, line, a, b in rows]
        spark.createDataFrame(full, SNAPSHOT_ROWS_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")

    store("snapshot_rows", [("ash_2023-07-01.csv", 1, "u1", "t"), ("birch_2023-07-01.csv", 1, "u1", "t"), ("elm_2023-05-01.csv", 1, "u1", "t")])
    store("daily_snapshots", [
        ("elm_2023-05-03.csv", 1, "u9", "t"),
        ("elm_2023-05-02.csv", 1, "u1", "new"), ("elm_2023-05-02.csv", 2, "u2", "t"), ("elm_2023-05-02.csv", 2, "u2", "t"),
    ])
    root, counts = str(tmp_path), f"{tmp_path}/counts"
    assert snapshots.default_file_pair(spark, root) == ("elm_2023-05-01.csv", "elm_2023-05-02.csv")
    found = {r.column: (r.matches, r.rows_1, r.rows_2) for r in snapshots.match_counts(spark, root).collect()}
    assert found["a"] == (1, 1, 2) and found["b"] == (0, 1, 2)
    cells = snapshots.compare_capture_days(spark, root, counts_path=counts)
    assert cells.count() == 16 and [tuple(r) for r in cells.where(F.col("equal")).collect()] == [(1, "a", True)]
    assert {r.column: (r.matches, r.rows_1, r.rows_2) for r in spark.read.parquet(counts).collect()} == found
