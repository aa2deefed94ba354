"""Label rules: room keys, resource ids and the student-id screen."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import WS_CLASS, strip_ws

UNKNOWN_ROOM = "R-UNKNOWN"
# Upper-cased room texts that mean "no room".
MISSING_ROOM_TOKENS = ("", "NULL", "UNKNOWN")
# A canonical room key: exactly R-UNKNOWN, or an upper-case R and ASCII digits.
CANONICAL_ROOM = r"\AR[0-9]+\z"


def room_key(col: Column) -> Column:
    """Canonical room key: ``R`` followed by every decimal digit of the text in order
    (``Room 101`` -> ``R101``, ``B2-014`` -> ``R2014``); a missing text or one without
    digits (``Lobby``) gives ``R-UNKNOWN``."""
    missing = col.isNull() | F.upper(col).isin(*MISSING_ROOM_TOKENS)
    digits = F.regexp_replace(col, r"\P{Nd}", "")
    return F.when(missing | (digits == ""), F.lit(UNKNOWN_ROOM)).otherwise(F.concat(F.lit("R"), digits))


def is_canonical_room(col: Column) -> Column:
    """True for keys a room dimension may hold: ``R-UNKNOWN`` or ``R`` plus digits."""
    return (col == UNKNOWN_ROOM) | col.rlike(CANONICAL_ROOM)


# Resource-type labels and the resource id each maps to, matched exactly after
# stripping white space.  Every other label, missing ones included, is an e-book.
RESOURCE_LABELS = {
    "E-Book": "RES-E-BOOK",
    "E-book": "RES-E-BOOK",
    "e-Book": "RES-E-BOOK",
    "ebook": "RES-E-BOOK",
    "Journal": "RES-JOURNAL",
    "journal": "RES-JOURNAL",
    "Article": "RES-ARTICLE",
    "article": "RES-ARTICLE",
}
DEFAULT_RESOURCE_ID = "RES-E-BOOK"


def resource_id(
    col: Column,
    labels: Mapping[str, str] = RESOURCE_LABELS,
    default: str = DEFAULT_RESOURCE_ID,
) -> Column:
    """Resource id of a raw resource-type label (case-sensitive, after stripping)."""
    pairs = [F.lit(x) for kv in labels.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), strip_ws(col)), F.lit(default))


# Words that disqualify a student id wherever they occur in its upper case, in the
# order a rejection reason is chosen.
STUDENT_ID_STOPWORDS = ("NULL", "UNKNOWN", "STAFF", "FACULTY", "DIGITAL", "NAN")
EMPTY_REASON = "empty"
MISSING_ID_TEXT = "NULL"


def student_id_text(col: Column) -> Column:
    """A raw student id as staged: null becomes the marker text ``NULL``."""
    return F.coalesce(col, F.lit(MISSING_ID_TEXT))


def same_student(col: Column) -> Column:
    """What the spellings of one student id have in common: neither case nor white space matters."""
    return F.upper(F.regexp_replace(col, WS_CLASS, ""))


def student_reject_reason(col: Column, stopwords: Sequence[str] = STUDENT_ID_STOPWORDS) -> Column:
    """Null when the staged id may become a student member, else why not: ``empty``
    (length 0) or the first stop word, in list order, found in its upper case."""
    upper = F.upper(col)
    reason = F.when(F.length(col) == 0, F.lit(EMPTY_REASON))
    for word in stopwords:
        reason = reason.when(upper.contains(word), F.lit(word))
    return reason
