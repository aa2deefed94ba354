"""The day-key rule, checked on hand-made texts and against a plain-Python statement of
the same rule on generated texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_key, restated, with_parsed_date

FORMATS = [
    ("yyyy-M-d", r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
    ("d/M/yyyy", r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
    ("M/d/yyyy", r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"),
    ("yyyy/M/d", r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"),
    ("d-M-yyyy", r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"),
]


def python_rule(text):
    """The rule as stated, in plain Python: (format, key, outcome)."""
    if text is None or text.upper() in ("", "NULL", "UNKNOWN", "NAN"):
        return "none", 20240101, "defaulted"
    s = text.strip()
    for name, shape, order in FORMATS:
        m = re.fullmatch(shape, s, flags=re.ASCII)
        if not m:
            continue
        parts = dict(zip(order, (int(g) for g in m.groups())))
        try:
            day = dt.date(parts["y"], parts["m"], parts["d"])
        except ValueError:
            continue
        raw = day.year * 10000 + day.month * 100 + day.day
        key = min(max(raw, 20100101), 20351231)
        return name, key, "parsed" if key == raw else "clamped"
    return "none", 20240101, "defaulted"


CASES = {
    "2023-7-4": 20230704,
    "2023/07/04": 20230704,
    "04-07-2023": 20230704,
    "07/02/2023": 20230207,
    "7/19/2023": 20230719,
    "1999-01-01": 20100101,
    "2040-06-01": 20351231,
    None: 20240101,
    "unknown": 20240101,
    "31/02/2023": 20240101,
    "4/7/23": 20240101,
    "Jul 09, 2023": 20240101,
    "2023-07-04 10:00:00": 20240101,
    " 2024-02-29\r": 20240229,
    "2023-02-29": 20240101,
    "0000-01-01": 20240101,
    "03/04/2024": 20240403,
}


def test_documented_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "s string")
    got = {r["s"]: r["k"] for r in df.select("s", date_key(F.col("s")).alias("k")).collect()}
    assert got == CASES


def test_parse_profile_columns(spark):
    df = spark.createDataFrame([("1999-01-01",), ("2024-01-01",), ("Jul 09, 2023",), ("13/05/2024",)], "s string")
    rows = {r["s"]: (r["matched_format"], r["date_key"], r["outcome"]) for r in with_parsed_date(df, "s").collect()}
    assert rows == {
        "1999-01-01": ("yyyy-M-d", 20100101, "clamped"),
        "2024-01-01": ("yyyy-M-d", 20240101, "parsed"),
        "Jul 09, 2023": ("none", 20240101, "defaulted"),
        "13/05/2024": ("d/M/yyyy", 20240513, "parsed"),
    }


digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
date_like = st.builds(
    lambda a, sep1, b, sep2, c, pad: f"{pad}{a}{sep1}{b}{sep2}{c}{pad}",
    digits,
    st.sampled_from(["-", "/", ".", " "]),
    digits,
    st.sampled_from(["-", "/"]),
    digits,
    st.sampled_from(["", " ", "\t", "\r"]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(date_like, st.text(max_size=12), st.none()), min_size=1, max_size=60))
def test_matches_python_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r["matched_format"], r["date_key"], r["outcome"]) for r in with_parsed_date(df, "s").collect()]
    assert got == [python_rule(t) for t in texts]
    keys = [r[0] for r in df.select(date_key(F.col("s"))).collect()]
    assert keys == [python_rule(t)[1] for t in texts]


def test_restating_a_text_works_it_out_once(spark, capsys):
    spark.range(1).select(F.col("id").cast("string").alias("t")).select(restated(F.col("t"))).explain()
    # Spelled out for every format, the removal of white space stood in the plan over two hundred times.
    assert 0 < capsys.readouterr().out.count("IsWhite_Space") < 50
