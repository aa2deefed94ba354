"""Number and label rules on hand-made values, and numbers against a plain-Python
statement of the rule on generated texts."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.functions.labels import resource_id, room_key, student_reject_reason
from shelfmark.functions.numbers import hours_to_minutes, whole_number

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def python_value(text):
    if text is None:
        return None
    s = text.strip()
    if not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def python_whole(text):
    v = python_value(text)
    if v is None or not (-(2**63) <= math.trunc(v) < 2**63):
        return 0
    return math.trunc(v)


def python_minutes(text):
    v = python_value(text)
    if v is None:
        return 0
    m = v * 60.0
    if not math.isfinite(m) or not (-(2**63) <= math.trunc(m) < 2**63):
        return 0
    return math.trunc(m)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_whole_numbers(spark):
    values = ["3.9", "-3.9", "1e2", "nan", "inf", "5d", "", None, "n/a", "90 min", "1,5", "1_000", " 7 ", "3.0", "-2"]
    assert _apply(spark, values, whole_number) == [3, -3, 100, 0, 0, 0, 0, 0, 0, 0, 0, 0, 7, 3, -2]


def test_hours_to_minutes(spark):
    values = ["0.75", "4.1", None, "inf", "-1.0", "two", "1,5", "2", "1e400"]
    assert _apply(spark, values, hours_to_minutes) == [45, 245, 0, 0, -60, 0, 0, 120, 0]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.from_regex(r"\A\s?[+-]?\d{0,4}(\.\d{0,3})?([eE][+-]?\d{1,3})?\s?\Z"),
            st.text(alphabet="0123456789.eE+- naifd,_", max_size=8),
            st.none(),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_numbers_match_python_statement(spark, texts):
    assert _apply(spark, texts, whole_number) == [python_whole(t) for t in texts]
    assert _apply(spark, texts, hours_to_minutes) == [python_minutes(t) for t in texts]


def test_room_keys(spark):
    values = ["Room 7", "B2-014", "Lobby", None, "R-101", "room 101", "", "null", "Unknown", "101"]
    assert _apply(spark, values, room_key) == [
        "R7", "R2014", "R-UNKNOWN", "R-UNKNOWN", "R101", "R101", "R-UNKNOWN", "R-UNKNOWN", "R-UNKNOWN", "R101",
    ]


def test_resource_ids(spark):
    # The third label uses a non-ASCII hyphen, a made-up look-alike of "e-Book".
    values = ["journal", "JOURNAL", "Video", " E-book ", None, "e‑Book", "Article", "ebook"]
    assert _apply(spark, values, resource_id) == [
        "RES-JOURNAL", "RES-E-BOOK", "RES-E-BOOK", "RES-E-BOOK", "RES-E-BOOK", "RES-E-BOOK", "RES-ARTICLE", "RES-E-BOOK",
    ]


def test_student_screen(spark):
    values = ["STU-9", "staff-2", "FERNANDO", "", "NULL", "GUEST-NANDI", " stu-1 ", "faculty-visitor", "digital-x"]
    assert _apply(spark, values, student_reject_reason) == [
        None, "STAFF", "NAN", "empty", "NULL", "NAN", None, "FACULTY", "DIGITAL",
    ]
