"""Dimension maintenance: insert-if-absent merges, seed members and the room purge.

Existing members are never updated or renumbered.  New members are found with a left
anti join on the natural key (case-sensitive) and numbered after the largest existing
surrogate key, so merging the same feeds twice adds nothing the second time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.labels import UNKNOWN_ROOM, is_canonical_room
from shelfmark.operators.keys import number_in_order
from shelfmark.session import materialize
from shelfmark.schema import DEPARTMENT_SCHEMA, RESOURCE_SCHEMA, ROOM_SCHEMA, STUDENT_SCHEMA

UNKNOWN_STUDENT = "UNKNOWN"
UNKNOWN_DEPARTMENT = "Unknown"

# The member every unmatched student falls back to: id, type, enrollment date, active.
UNKNOWN_STUDENT_ROW = (UNKNOWN_STUDENT, "Unknown", dt.date(2020, 1, 1), 1)
# Type, enrollment date and active flag given to students first seen in a feed.
NEW_STUDENT_VALUES = ("Student", dt.date(2024, 1, 1), 1)

# The resource members the load needs: id, name, type, category (author and publisher
# are "Various", publication year unknown), added in this order when absent.
REQUIRED_RESOURCES = (
    ("RES-BOOK", "Physical Book", "Book", "Physical"),
    ("RES-E-BOOK", "E-Book", "E-Book", "Digital"),
    ("RES-JOURNAL", "Journal", "Journal", "Digital"),
    ("RES-ARTICLE", "Article", "Article", "Digital"),
)
RESOURCE_AUTHOR = "Various"
RESOURCE_PUBLISHER = "Various"

# The fallback room row, and the description of rooms first seen in bookings.
UNKNOWN_ROOM_ROW = (UNKNOWN_ROOM, "UNKNOWN", "Unknown", None, 1)
NEW_ROOM_DESCRIPTION = "Study Room"


@dataclass(frozen=True)
class Merged:
    """A dimension after a merge, with how many members it gained and lost."""

    table: DataFrame
    added: int
    removed: int = 0
    new: DataFrame | None = None  # the members gained, if all others are unchanged

    @property
    def changed(self) -> bool:
        return self.added > 0 or self.removed > 0


def _max_key(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def _has(df: DataFrame, col: str, value: str) -> bool:
    return df.filter(F.col(col) == value).limit(1).count() > 0


def merge_students(dim_student: DataFrame, kept_ids: DataFrame) -> Merged:
    """The student dimension after adding unseen ids.

    ``kept_ids`` has a ``student_id`` column of ids that passed the screen.  The
    ``UNKNOWN`` member is added first when absent; then each unseen id, once, with keys
    continuing from the largest existing key in ascending code-point order of the id.
    """
    spark = dim_student.sparkSession
    existing = dim_student.select(*STUDENT_SCHEMA.fieldNames())
    base = _max_key(existing, "student_key")
    added = []
    if not _has(existing, "student_id", UNKNOWN_STUDENT):
        base += 1
        added.append(spark.createDataFrame([(base, *UNKNOWN_STUDENT_ROW)], STUDENT_SCHEMA))
    new_ids = (
        kept_ids.select("student_id")
        .filter(F.col("student_id") != UNKNOWN_STUDENT)
        .distinct()
        .join(existing.select("student_id"), "student_id", "left_anti")
    )
    numbered, new_count = number_in_order(new_ids, "student_id", "student_key", base)
    student_type, enrolled, active = NEW_STUDENT_VALUES
    added.append(
        numbered.select(
            "student_key",
            "student_id",
            F.lit(student_type).alias("student_type"),
            F.lit(enrolled).alias("enrollment_date"),
            F.lit(active).alias("is_active"),
        )
    )
    new = reduce(DataFrame.unionByName, added)
    return Merged(existing.unionByName(new), new_count + (len(added) - 1), new=new)


def purge_rooms(dim_room: DataFrame) -> DataFrame:
    """Room members whose key is ``R-UNKNOWN`` or ``R`` plus ASCII digits, unchanged."""
    return dim_room.select(*ROOM_SCHEMA.fieldNames()).filter(is_canonical_room(F.col("room_key")))


def merge_rooms(dim_room: DataFrame, room_keys: DataFrame) -> Merged:
    """Purge junk keys, add the fallback room when absent, then add each canonical key
    of ``room_keys`` (column ``room_key``) that is absent as a study room."""
    spark = dim_room.sparkSession
    purged = purge_rooms(dim_room)
    removed = dim_room.count() - purged.count()
    out = purged
    added = 0
    if not _has(purged, "room_key", UNKNOWN_ROOM):
        out = out.unionByName(spark.createDataFrame([UNKNOWN_ROOM_ROW], ROOM_SCHEMA))
        added += 1
    new_keys = (
        room_keys.select("room_key")
        .filter((F.col("room_key") != UNKNOWN_ROOM) & is_canonical_room(F.col("room_key")))
        .distinct()
        .join(purged.select("room_key"), "room_key", "left_anti")
    )
    # Written once: counted here, then read again by whoever writes the merged table.
    new_keys = materialize(new_keys, "new_rooms")
    added += new_keys.count()
    new_rows = new_keys.select(
        "room_key",
        F.col("room_key").alias("room_number"),
        F.lit(NEW_ROOM_DESCRIPTION).alias("room_description"),
        F.lit(None).cast("int").alias("capacity"),
        F.lit(1).alias("is_active"),
    )
    return Merged(out.unionByName(new_rows), added, removed)


def seed_resources(dim_resource: DataFrame) -> Merged:
    """The resource dimension plus each required member whose ``resource_id`` is absent,
    in list order, with keys continuing from the largest existing key."""
    spark = dim_resource.sparkSession
    existing = dim_resource.select(*RESOURCE_SCHEMA.fieldNames())
    present = {
        r["resource_id"]
        for r in existing.filter(F.col("resource_id").isin([m[0] for m in REQUIRED_RESOURCES]))
        .select("resource_id")
        .collect()
    }
    absent = [m for m in REQUIRED_RESOURCES if m[0] not in present]
    if not absent:
        return Merged(existing, 0)
    base = _max_key(existing, "resource_key")
    rows = [
        (base + i, rid, name, rtype, cat, RESOURCE_AUTHOR, RESOURCE_PUBLISHER, None)
        for i, (rid, name, rtype, cat) in enumerate(absent, start=1)
    ]
    return Merged(existing.unionByName(spark.createDataFrame(rows, RESOURCE_SCHEMA)), len(rows))


def seed_department(dim_department: DataFrame) -> Merged:
    """The department dimension plus ``(largest id + 1, Unknown)`` when absent."""
    spark = dim_department.sparkSession
    existing = dim_department.select(*DEPARTMENT_SCHEMA.fieldNames())
    if _has(existing, "department_name", UNKNOWN_DEPARTMENT):
        return Merged(existing, 0)
    row = (_max_key(existing, "department_id") + 1, UNKNOWN_DEPARTMENT)
    return Merged(existing.unionByName(spark.createDataFrame([row], DEPARTMENT_SCHEMA)), 1)


class MissingMemberError(RuntimeError):
    """A member the load must point fact rows at is absent; nothing is written."""


def student_keys(dim_student: DataFrame) -> DataFrame:
    """``student_id`` and its ``member_key``: the highest key, should an id repeat."""
    return dim_student.groupBy("student_id").agg(F.max("student_key").alias("member_key"))


def unknown_student_key(dim_student: DataFrame) -> int | None:
    """Key of the ``UNKNOWN`` student, by the rule of :func:`student_keys`; None if there is none."""
    row = student_keys(dim_student.where(F.col("student_id") == UNKNOWN_STUDENT)).first()
    return row["member_key"] if row else None


def unknown_department_id(dim_department: DataFrame) -> int:
    """Id of the ``Unknown`` department (the smallest, should it repeat); the load stops when it cannot be found."""
    key = dim_department.where(F.col("department_name") == UNKNOWN_DEPARTMENT).agg(F.min("department_id")).first()[0]
    if key is None:
        raise MissingMemberError(f"no department_name = {UNKNOWN_DEPARTMENT!r} member found")
    return key
