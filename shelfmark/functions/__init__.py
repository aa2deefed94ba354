"""Column expressions for the per-value cleansing rules.

Each rule is a function from a raw ``Column`` to a cleaned ``Column`` built only from
Spark's built-in functions, so it is evaluated on executors inside generated code.
"""

from shelfmark.functions.dates import date_key, with_parsed_date
from shelfmark.functions.labels import resource_id, room_key, student_reject_reason
from shelfmark.functions.numbers import hours_to_minutes, whole_number
from shelfmark.functions.text import strip_ws

__all__ = [
    "date_key",
    "hours_to_minutes",
    "resource_id",
    "room_key",
    "strip_ws",
    "student_reject_reason",
    "whole_number",
    "with_parsed_date",
]
