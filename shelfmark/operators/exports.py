"""Parsing the digital-usage export files.

Each export file carries its own header on line 1; every other line is one record,
wrapped as a single quoted CSV field with ``;`` between values, e.g.
``"2024-03-01;""Student"";""E-book"";""Biology"";""3"";NULL"``.

Parsing rules (they reproduce the source system's exporter conventions):

* records: strip white space, collapse every run of two or more double quotes to one,
  split on every ``;`` (quotes do not protect it), then strip white space and double
  quotes from each piece.  Blank lines are skipped.
* headers: strip white space, delete every run of two or more double quotes, split on
  ``;``, strip white space and quotes from each name.  A repeated name gets a suffix
  (the second ``x`` is ``x_1``, the third ``x_2``).  Names are then mapped to the
  canonical columns by :data:`CANONICAL_RULES`.

Everything runs on executors: the header of each file becomes a handful of rows, and
records meet their file's header through a join on ``file_name`` (broadcast when the
number of files is provably small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import DEFAULT_DATE_KEY, date_key
from shelfmark.functions.labels import DEFAULT_RESOURCE_ID, resource_id
from shelfmark.functions.numbers import whole_number
from shelfmark.functions.text import WS_CLASS, strip_ws
from shelfmark.operators.joins import lookup, small_side
from shelfmark.operators.parallel import spread

DATE, RESOURCE_TYPE, DOWNLOAD_COUNT, DURATION = "Date", "ResourceType", "DownloadCount", "Duration_Minutes"
CANONICAL_COLUMNS = (DATE, RESOURCE_TYPE, DOWNLOAD_COUNT, DURATION)

# Value of a canonical column that a file's header lacks.
ABSENT_DEFAULTS = {DATE: "2024-01-01", RESOURCE_TYPE: "E-Book", DOWNLOAD_COUNT: "1", DURATION: "30"}

# Renaming rules, tried in order on the lower-cased header name (first match wins):
#   contains "date", and no earlier column became Date          -> Date
#   contains "resourcetype_1"                                   -> ResourceType
#   contains "resource", and no earlier column became ResourceType -> ResourceType
#   contains "download" or "count"                              -> DownloadCount
#   contains "duration" or "minute"                             -> Duration_Minutes
CANONICAL_RULES = {
    "date": "date",
    "second_resource": "resourcetype_1",
    "resource": "resource",
    "download": ("download", "count"),
    "duration": ("duration", "minute"),
}

# Values of a placeholder record for a file with no data records.
PLACEHOLDER = {"date_key": DEFAULT_DATE_KEY, "resource_id": "E-Book", "download_count": 0, "duration_minutes": 0}

_QUOTE_RUN = r'"{2,}'
# Stripping white space and then quotes from every piece of a ';' split removes, at the
# start of a piece, white space followed by quotes, and at its end, quotes followed by
# white space.  So the edges on both sides of every ';' go with it (white space inside quotes stays).
_SEPARATOR = rf'"*+{WS_CLASS}*+;{WS_CLASS}*+"*+'


def _trim_pieces(text: Column) -> Column:
    """``text`` with every piece between ``;`` stripped of white space and then of quotes."""
    # With a ';' at both ends for the time being, the line's outer edges are like any other.
    trimmed = F.regexp_replace(F.concat(F.lit(";"), text, F.lit(";")), _SEPARATOR, ";")
    return F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)


def _pieces(trimmed: Column) -> Column:
    # Splitting at a single character is many times faster than at a pattern, which is compiled for every row.
    return F.split(trimmed, ";", -1)


def split_line(line: Column) -> Column:
    """Field values of one wrapped record line, in order."""
    trimmed = _trim_pieces(line)
    # Most runs of quotes stand at the edge of a value and are gone by now.
    return _pieces(F.when(trimmed.contains('""'), F.regexp_replace(trimmed, _QUOTE_RUN, '"')).otherwise(trimmed))


def header_names(line: Column) -> Column:
    """Column names of a header line, before suffixing repeats."""
    return _pieces(_trim_pieces(F.regexp_replace(strip_ws(line), _QUOTE_RUN, "")))


def split_lines(lines: DataFrame) -> DataFrame:
    """One row per data record: ``file_name, line_no, fields, n_fields``.

    Data records are lines after line 1 that are not empty after stripping white space.
    Equal lines at different places stay separate records.
    """
    data = lines.filter((F.col("line_no") > 1) & ~F.col("line").rlike(rf"^{WS_CLASS}*$"))
    # A line is never null; saying so keeps the optimizer from inferring a not-null test
    # on the parsed fields and running the parse below the spread.
    data = spread(data.select("file_name", "line_no", F.coalesce(F.col("line"), F.lit("")).alias("line")))
    return data.select(
        "file_name",
        "line_no",
        split_line(F.col("line")).alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per header column of every file, with its canonical name.

    Columns: ``file_name, position`` (1-based), ``raw_name, source_name`` (after
    suffixing repeats), ``column_name`` (canonical, or ``source_name`` unchanged).
    """
    headers = lines.filter(F.col("line_no") == 1).select("file_name", header_names(F.col("line")).alias("names"))
    cols = headers.select("file_name", F.posexplode("names").alias("pos0", "raw_name")).select(
        "file_name", (F.col("pos0") + 1).cast("int").alias("position"), "raw_name"
    )
    by_name = Window.partitionBy("file_name", "raw_name").orderBy("position")
    repeat = F.row_number().over(by_name) - 1
    cols = cols.withColumn(
        "source_name",
        F.when(repeat == 0, F.col("raw_name")).otherwise(F.concat_ws("_", F.col("raw_name"), repeat.cast("string"))),
    )
    low = F.lower(F.col("source_name"))
    earlier = Window.partitionBy("file_name").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)

    def seen_before(flag: str) -> Column:
        return F.coalesce(F.max(F.col(flag)).over(earlier), F.lit(False))

    cols = cols.withColumn("_date_hit", low.contains(CANONICAL_RULES["date"]))
    cols = cols.withColumn("_is_date", F.col("_date_hit") & ~seen_before("_date_hit"))
    cols = cols.withColumn("_res_hit", ~F.col("_is_date") & low.contains(CANONICAL_RULES["resource"]))
    cols = cols.withColumn(
        "_is_res",
        F.col("_res_hit") & (low.contains(CANONICAL_RULES["second_resource"]) | ~seen_before("_res_hit")),
    )
    download = F.lit(False)
    for word in CANONICAL_RULES["download"]:
        download = download | low.contains(word)
    duration = F.lit(False)
    for word in CANONICAL_RULES["duration"]:
        duration = duration | low.contains(word)
    canonical = (
        F.when(F.col("_is_date"), F.lit(DATE))
        .when(F.col("_is_res"), F.lit(RESOURCE_TYPE))
        .when(download, F.lit(DOWNLOAD_COUNT))
        .when(duration, F.lit(DURATION))
        .otherwise(F.col("source_name"))
    )
    return cols.select("file_name", "position", "raw_name", "source_name", canonical.alias("column_name"))


def header_conformance(lines: DataFrame) -> DataFrame:
    """Header columns of every file plus one row per absent canonical column with its
    default: ``file_name, position, source_name, column_name, default_value``."""
    cols = header_columns(lines)
    present = cols.select(
        "file_name",
        "position",
        "source_name",
        "column_name",
        F.lit(None).cast("string").alias("default_value"),
    )
    defaults = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(ABSENT_DEFAULTS[c]).alias("default_value")) for c in CANONICAL_COLUMNS]
    )
    files = cols.select("file_name").distinct()
    wanted = files.select("file_name", F.explode(defaults).alias("d")).select("file_name", "d.column_name", "d.default_value")
    absent = wanted.join(cols.select("file_name", "column_name"), ["file_name", "column_name"], "left_anti").select(
        "file_name",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("source_name"),
        "column_name",
        "default_value",
    )
    return present.unionByName(absent)


def file_heads(lines: DataFrame) -> DataFrame:
    """One row per file, from one pass over its lines: line 1 (null if it is missing) and whether the
    file has data records."""
    is_record = (F.col("line_no") > 1) & ~F.col("line").rlike(rf"^{WS_CLASS}*$")
    header = F.when(F.col("line_no") == 1, F.col("line"))
    # The largest text of a group needs sorted rows, so it is taken from one or two rows a file.
    found = lines.groupBy("file_name", header.alias("line")).agg(F.bool_or(is_record).alias("has_records"))
    return found.groupBy("file_name").agg(F.lit(1).alias("line_no"), F.max("line").alias("line"), F.bool_or("has_records").alias("has_records"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: header width and the position of each canonical column, null when absent.

    When a name maps twice, the later column counts.  For downloads and minutes, a column that has the
    canonical name itself comes first: beside a ``DownloadCount``, a ``Country`` is no count.
    """
    cols = header_columns(lines)
    pos = F.col("position")
    name = F.col("column_name")

    def measure(canonical: str) -> Column:
        exact = F.col("source_name") == canonical
        return F.max(F.when(name == canonical, F.struct(exact.alias("exact"), pos.alias("position"))))["position"]

    return cols.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.max(F.when(name == DATE, pos)).alias("date_pos"),
        F.max(F.when(name == RESOURCE_TYPE, pos)).alias("resource_pos"),
        measure(DOWNLOAD_COUNT).alias("download_pos"),
        measure(DURATION).alias("duration_pos"),
        F.min(F.when(F.lower("raw_name") == "faculty", pos)).alias("faculty_pos"),
    )


def _field(pos: str) -> Column:
    return F.when(F.col(pos).isNotNull(), F.get(F.col("fields"), F.col(pos) - 1))


def records(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Data records with their raw canonical values placed by the file's header.

    Columns: ``file_name, line_no, n_fields, n_columns, too_long`` and the raw texts
    ``date_text, resource_text, download_text, duration_text`` (null when the field is
    missing), the ``faculty``, plus the ``*_pos`` columns (null when the header lacks the column).
    """
    layouts = file_layouts(lines) if layouts is None else layouts
    # One file may hold a large share of all lines: the lookup broadcasts the layouts when
    # they are few, and otherwise joins the busiest files against a broadcast of just
    # their layouts.  A file without a header row has no columns, so its records are all too long.
    layout_cols = ["n_columns", "date_pos", "resource_pos", "download_pos", "duration_pos", "faculty_pos"]
    recs = lookup(split_lines(lines), layouts, "file_name", "file_name", layout_cols)
    recs = recs.withColumn("n_columns", F.coalesce("n_columns", F.lit(0)))
    return recs.select(
        "file_name",
        "line_no",
        "n_fields",
        "n_columns",
        (F.col("n_fields") > F.col("n_columns")).alias("too_long"),
        "date_pos",
        "resource_pos",
        "download_pos",
        "duration_pos",
        _field("date_pos").alias("date_text"),
        _field("resource_pos").alias("resource_text"),
        _field("download_pos").alias("download_text"),
        _field("duration_pos").alias("duration_text"),
        _field("faculty_pos").alias("faculty"),
    )


def staged_values(recs: DataFrame) -> DataFrame:
    """Typed staging values of records: day key, resource id, downloads and minutes.

    An absent column takes its default (20240101, RES-E-BOOK, 1 download, 30 minutes);
    a missing field gives 20240101, RES-E-BOOK or 0.
    """
    return recs.select(
        "file_name",
        "line_no",
        "too_long",
        "n_fields",
        "n_columns",
        F.when(F.col("date_pos").isNull(), F.lit(DEFAULT_DATE_KEY))
        .otherwise(date_key(F.col("date_text")))
        .cast("int")
        .alias("date_key"),
        F.when(F.col("resource_pos").isNull(), F.lit(DEFAULT_RESOURCE_ID))
        .otherwise(resource_id(F.col("resource_text")))
        .alias("resource_id"),
        F.when(F.col("download_pos").isNull(), F.lit(int(ABSENT_DEFAULTS[DOWNLOAD_COUNT])).cast("long"))
        .otherwise(whole_number(F.col("download_text")))
        .alias("download_count"),
        F.when(F.col("duration_pos").isNull(), F.lit(int(ABSENT_DEFAULTS[DURATION])).cast("long"))
        .otherwise(whole_number(F.col("duration_text")))
        .alias("duration_minutes"),
        "faculty",
    )


def placeholder_records(empty: DataFrame) -> DataFrame:
    """A placeholder record for each of these files (``file_name``)."""
    return empty.select(
        "file_name",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(False).alias("too_long"),
        F.lit(DEFAULT_DATE_KEY).cast("int").alias("date_key"),
        resource_id(F.lit(PLACEHOLDER["resource_id"])).alias("resource_id"),
        F.lit(0).cast("long").alias("download_count"),
        F.lit(0).cast("long").alias("duration_minutes"),
        F.lit(None).cast("string").alias("faculty"),
    )
