"""Parsing of the wrapped export files: records, headers, layouts, staging."""

from pyspark.sql import functions as F

from shelfmark.operators import exports
from shelfmark.operators.staging import stage_digital

# Made-up export files in the wrapped-record format.
CANONICAL = '"Date;""UserType"";""ResourceType"";""Faculty"";""DownloadCount"";""Duration_Minutes"""\r'
LINES = [
    ("a.csv", 1, CANONICAL),
    ("a.csv", 2, '"2024-03-01;""Student"";""E-book"";""Biology"";""3"";NULL"\r'),
    ("a.csv", 3, "   \r"),
    ("a.csv", 4, '"03/04/2024;""Staff"";""journal"";""Arts; Humanities"";""2"";""30"""\r'),
    ("a.csv", 5, '"Jul 09, 2023;""Faculty"";""Article""'),
    ("a.csv", 6, '"2024-03-01;""Student"";""E-book"";""Biology"";""3"";NULL"\r'),
    ("b.csv", 1, '"access_date;""user_type"";""resource"";""faculty"";""downloads"""'),
    ("b.csv", 2, '"2024-05-06;""Student"";""Video"";""Econ"";""7.9"""'),
    ("c.csv", 1, '"Date;""ResourceType"";""UserType"";""ResourceType"";""Country"""'),
    ("c.csv", 2, '"2024-05-06;""DIG"";""Student"";""Journal"";""4"""'),
    ("d.csv", 1, CANONICAL),
    ("d.csv", 2, ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_split_lines(spark):
    rows = {(r.file_name, r.line_no): (r.fields, r.n_fields) for r in exports.split_lines(_lines(spark)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("b.csv", 2), ("c.csv", 2)}
    assert rows[("a.csv", 2)] == (["2024-03-01", "Student", "E-book", "Biology", "3", "NULL"], 6)
    assert rows[("a.csv", 4)][1] == 7  # the ';' inside a value splits it
    assert rows[("a.csv", 5)] == (["Jul 09, 2023", "Faculty", "Article"], 3)


def test_header_columns_and_defaults(spark):
    conf = exports.header_conformance(_lines(spark))
    got = {(r.file_name, r.position, r.source_name, r.column_name, r.default_value) for r in conf.collect()}
    assert ("b.csv", 1, "access_date", "Date", None) in got
    assert ("b.csv", 3, "resource", "ResourceType", None) in got
    assert ("b.csv", 5, "downloads", "DownloadCount", None) in got
    assert ("b.csv", None, None, "Duration_Minutes", "30") in got
    # A repeated name gets a suffix and both copies become ResourceType; Country over-matches.
    assert ("c.csv", 2, "ResourceType", "ResourceType", None) in got
    assert ("c.csv", 4, "ResourceType_1", "ResourceType", None) in got
    assert ("c.csv", 5, "Country", "DownloadCount", None) in got
    assert ("c.csv", None, None, "Duration_Minutes", "30") in got
    assert not any(r[0] == "a.csv" and r[1] is None for r in got)


def test_staging_and_quarantine(spark):
    staged, quarantined = stage_digital(_lines(spark))
    rows = {(r.file_name, r.line_no): (r.date_key, r.resource_id, r.download_count, r.duration_minutes) for r in staged.collect()}
    assert rows[("a.csv", 2)] == (20240301, "RES-E-BOOK", 3, 0)
    assert rows[("a.csv", 5)] == (20240101, "RES-ARTICLE", 0, 0)  # short record: missing values
    assert rows[("b.csv", 2)] == (20240506, "RES-E-BOOK", 7, 30)  # absent minutes column: 30
    assert rows[("c.csv", 2)] == (20240506, "RES-JOURNAL", 4, 30)  # the later ResourceType wins
    assert rows[("d.csv", None)] == (20240101, "RES-E-BOOK", 0, 0)  # placeholder of an empty file
    assert ("a.csv", 6) in rows  # a repeated line is its own record
    assert [(r.file_name, r.line_no, r.n_fields, r.n_columns) for r in quarantined.collect()] == [("a.csv", 4, 7, 6)]
    assert staged.count() == 6


def test_a_column_named_for_a_measure_comes_before_similar_names(spark):
    # Made-up headers in which two columns could be the count.
    lines = [("a.csv", 1, '"Date;""DownloadCount"";""Country"""'), ("a.csv", 2, '"2024-03-01;""7"";""Peru"""'), ("b.csv", 1, '"downloads;""count"""'), ("b.csv", 2, '"5;""6"""')]
    staged, _ = stage_digital(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert {r.file_name: r.download_count for r in staged.collect()} == {"a.csv": 7, "b.csv": 6}
