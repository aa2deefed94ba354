"""The size-checked and skew-safe join helpers."""

from pyspark.sql import functions as F

from shelfmark.operators import joins


def test_lookup_splits_hot_keys(spark):
    # One made-up probe key holds most rows; another probe key has no member; a null key too.
    probe = spark.range(0, 3000).select(
        F.col("id"),
        F.when(F.col("id") < 2000, F.lit("HOT"))
        .when(F.col("id") < 2010, F.lit(None))
        .when(F.col("id") < 2020, F.lit("missing"))
        .otherwise(F.format_string("S%d", F.col("id") % 50))
        .alias("sid"),
    )
    dim = spark.createDataFrame([("HOT", 1)] + [(f"S{i}", 100 + i) for i in range(50)], "student_id string, k long")
    assert joins.hot_keys(probe, "sid", min_rows=100) == ["HOT"]
    split = joins.lookup(probe, dim, "sid", "student_id", ["k"], max_broadcast_rows=0, hot_min_rows=100)
    plain = joins.lookup(probe, dim, "sid", "student_id", ["k"])
    got = sorted((r.id, r.sid, r.k) for r in split.collect())
    assert got == sorted((r.id, r.sid, r.k) for r in plain.collect())
    assert len(got) == 3000
    assert {r[2] for r in got if r[1] == "HOT"} == {1}
    assert all(r[2] is None for r in got if r[1] in (None, "missing"))


def test_small_side_checks_size(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert joins.row_count_at_most(small, 5) and not joins.row_count_at_most(big, 5)
    assert joins.small_side(big, 5) is big


def test_records_survive_a_dominant_file(spark, monkeypatch):
    import shelfmark.operators.joins as J
    from shelfmark.operators import exports

    # Made-up export files; one of them holds nearly all records.
    head = '"Date;""DownloadCount"""'
    rows = [("big.csv", 1, head)] + [("big.csv", i, f'"2024-01-02;""{i}"""') for i in range(2, 400)]
    rows += [(f"f{j}.csv", 1, head) for j in range(5)] + [(f"f{j}.csv", 2, '"2024-01-03;""1"""') for j in range(5)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    expected = sorted((r.file_name, r.line_no, r.download_text) for r in exports.records(lines).collect())
    monkeypatch.setattr(J, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(J, "HOT_MIN_ROWS", 10)
    assert J.hot_keys(exports.split_lines(lines), "file_name", J.HOT_MIN_ROWS) == ["big.csv"]
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        exports.records(lines).explain()
    assert "Union" in buf.getvalue()  # the busiest file took its own join
    got = sorted((r.file_name, r.line_no, r.download_text) for r in exports.records(lines).collect())
    assert got == expected and len(got) == 403
