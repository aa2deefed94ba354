"""Booking time slots as typed, read as minutes of the day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import WS_CLASS

# Words for a slot and the hours they stand for.
NAMED_SLOTS = {
    "morning": "8-10",
    "am": "8-10",
    "afternoon": "14-16",
    "pm": "14-16",
    "evening": "18-20",
    "night": "18-20",
}
_TIME = r"([01]?[0-9]|2[0-3])(?::([0-5][0-9]))?([ap]m)?"
_RANGE = rf"^{_TIME}-{_TIME}$"
DAY_MINUTES = 24 * 60


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def slot_minutes(col: Column) -> tuple[Column, Column]:
    """Start and end of a slot, both null if the text names none.

    Case and white space do not matter.  An hour without AM or PM, or above 12, is on the 24-hour
    clock; but if only the other time has AM or PM, it takes whichever makes the slot shorter.
    """
    typed = F.lower(F.regexp_replace(col, WS_CLASS, ""))
    names = F.create_map(*[F.lit(x) for pair in NAMED_SLOTS.items() for x in pair])

    def parts(text: Column) -> Column:
        found = [F.nullif(F.regexp_extract(text, _RANGE, n), F.lit("")) for n in range(1, 7)]
        return F.struct(*(x.alias(f"p{n}") for n, x in enumerate(found, 1)))

    def clocks(p: Column) -> Column:
        """Both times as typed, before noon and after noon."""
        out = []
        for name, first in (("start", 1), ("end", 4)):
            hour, minute, half = p[f"p{first}"].cast("int"), F.coalesce(p[f"p{first + 1}"].cast("int"), F.lit(0)), p[f"p{first + 2}"]
            am, pm = (F.when(hour.between(1, 12), hour % 12 + noon).otherwise(hour) * 60 + minute for noon in (0, 12))
            out += [F.when(half == "am", am).when(half == "pm", pm).otherwise(hour * 60 + minute).alias(name), am.alias(f"{name}_am"), pm.alias(f"{name}_pm"), half.isNotNull().alias(f"{name}_half")]
        return F.struct(*out)

    def settled(c: Column) -> Column:
        def shorter(name: str, length) -> Column:
            am, pm = (F.pmod(length(c[f"{name}_{half}"]), F.lit(DAY_MINUTES)) for half in ("am", "pm"))
            return F.when(pm < am, c[f"{name}_pm"]).otherwise(c[f"{name}_am"])

        start = F.when(~c["start_half"] & c["end_half"], shorter("start", lambda x: c["end"] - x)).otherwise(c["start"])
        end = F.when(~c["end_half"] & c["start_half"], shorter("end", lambda x: x - c["start"])).otherwise(c["end"])
        return F.struct(start.alias("start"), end.alias("end"))

    slot = F.coalesce(F.try_element_at(names, typed), typed)
    for step in (parts, clocks, settled):
        slot = _let(slot, step)
    return slot["start"], slot["end"]


def clock_text(minutes: Column) -> Column:
    """``HH:mm`` on the 24-hour clock."""
    return F.when(minutes.isNotNull(), F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60))


def slot_key(start: Column, end: Column) -> Column:
    """The key of a slot: its start and end as ``hhmmhhmm``, so it needs no numbering and stays the same."""
    hhmm = lambda m: F.floor(m / 60) * 100 + m % 60
    return (hhmm(start) * 10_000 + hhmm(end)).cast("long")
