"""Verdicts on web pages by their address: by rules, and where none fits by what rules say of similar addresses.

Addresses of a host are gathered in a tree of path templates.  A path segment stays as it is if many of
the pages below its parent have it, else it becomes `*`: `/de/4711` and `/de/4712` are `/de/*`.  Branches
side by side are merged if the pages that rules decide give no reason to tell them apart.  The share of
blocked ones among these pages is the template's purity.  It is smoothed by that of the same path on
all hosts, which is smoothed by the overall share, so a few pages decide little.

All of it is Spark SQL functions.  Pages are counted before they are shuffled, and never meet by host.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

#: Host with its subdomains, beginning of the path, and the verdict.  The longest rule that fits counts.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: A segment is kept if this share of the pages below its parent has it, and this many at least.
KEPT_SHARE, KEPT_PAGES = 1 / 32, 8
#: Branches are told apart if their shares of blocked pages differ by more than chance would explain this often.
BY_CHANCE = 0.05
#: How many decided pages count as much as the same path on all hosts, or as the overall share.
SMOOTHING = 8
BLOCKED_FROM = 0.5
#: Levels of the tree; all further segments together are the last one.
LEVELS = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """`pages` with the `host` and `path` of their `url`; both are empty without a `://`."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def longest_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits `host` and `path`, as `rule` and `verdict`; null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    if not longest_first:
        return F.lit(None).cast("struct<host:string,path:string,verdict:string>")
    table = F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(("host", "path", "verdict"), r, strict=True))) for r in longest_first))
    fits = lambda r: F.endswith(F.concat(F.lit("."), F.col("host")), F.concat(F.lit("."), r["host"])) & F.startswith(F.col("path"), r["path"])
    return F.get(F.filter(table, fits), F.lit(0))


def _segments(path: Column) -> Column:
    """The parts of a path, of which those beyond the last level are one; characters that templates use are encoded."""
    parts = F.array_remove(F.split(F.replace(F.replace(path, F.lit("*"), F.lit("%2A")), F.lit("|"), F.lit("%7C")), "/"), "")
    beyond = F.slice(parts, LEVELS, F.greatest(F.size(parts), F.lit(1)))
    return F.when(F.size(parts) > LEVELS, F.concat(F.slice(parts, 1, LEVELS - 1), F.array(F.array_join(beyond, "/")))).otherwise(parts)


def _branches(pages: DataFrame) -> DataFrame:
    """The segments that are kept below each node (`node`, `segment`, `blocked` of decided pages), as `key` and the `branch` they are merged to."""
    counts = pages.groupBy("node", "segment").agg(F.count("*").alias("n"), F.count("blocked").alias("decided"), F.avg("blocked").alias("share")).where(F.col("n") >= KEPT_PAGES)
    below = pages.groupBy(F.col("node").alias("_node")).agg(F.count("*").alias("_all"))
    kept = counts.join(below, F.col("node") == F.col("_node")).where(F.col("n") >= KEPT_SHARE * F.col("_all"))
    # A node has 1 / KEPT_SHARE such segments at most, so these windows are small.
    by_share = Window.partitionBy("node").orderBy("share", "segment")
    by_chance = F.sqrt(F.lit(math.log(2 / BY_CHANCE) / 2) / F.nullif("decided", F.lit(0)))
    apart = F.col("share") - F.lag("share").over(by_share) > by_chance + F.lag(by_chance).over(by_share)
    apart = apart | (F.col("share").isNotNull() & F.lag("share").over(by_share).isNull())
    kept = kept.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("group", F.sum("apart").over(by_share))
    names = F.array_join(F.array_sort(F.collect_list("segment").over(Window.partitionBy("node", "group"))), "|")
    return kept.select(F.concat("node", F.lit("/"), "segment").alias("key"), names.alias("branch"))


def _with_purity(pages: DataFrame, scope: Column, prior: Column, name: str) -> DataFrame:
    """`pages` (`segments`, `blocked`) with their template in the tree of their scope, so far the root, and its smoothed purity."""
    purity = f"{name}_purity"
    pages = pages.withColumn(purity, prior)
    for level in range(pages.agg(F.max(F.size("segments"))).first()[0] or 0):
        segment = F.get("segments", F.lit(level))
        node = F.concat(scope, name)
        branches = materialize(_branches(pages.where(segment.isNotNull()).select(node.alias("node"), segment.alias("segment"), "blocked")), "url_branches")
        found = lookup(pages.withColumn("_key", F.concat(node, F.lit("/"), segment)), branches, "_key", "key", ["branch"])
        longer = F.concat(name, F.lit("/"), F.coalesce("branch", F.lit("*")))
        pages = materialize(found.withColumn(name, F.when(F.col("_key").isNull(), F.col(name)).otherwise(longer)).drop("_key", "branch"), "url_templates")
    decided = pages.where("blocked is not null").groupBy(F.concat(scope, name).alias("template")).agg(F.sum("blocked").alias("_blocked"), F.count("*").alias("_decided"))
    pages = lookup(pages.withColumn("_key", F.concat(scope, name)), materialize(decided, "url_purity"), "_key", "template", ["_blocked", "_decided"])
    smoothed = (F.coalesce("_blocked", F.lit(0)) + SMOOTHING * F.col(purity)) / (F.coalesce("_decided", F.lit(0)) + SMOOTHING)
    return pages.withColumn(purity, smoothed).drop("_key", "_blocked", "_decided")


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """A `verdict`, allow or block, on each row of `pages` (`page_id`, `url`).

    Also `host`, `path`, the `rule` that decided (null if none fits), the path `template` of the page on its
    host and the smoothed `purity`, the share of blocked pages, which decides without a rule.  A
    url that is null or has no `://` has an empty host and path.  Rows that are equal get the same result
    each.  Other columns are ignored.
    """
    pages = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", longest_rule(rules))
    blocked = F.when(F.col("rule").isNotNull(), (F.col("rule.verdict") == "block").cast("int"))
    pages = pages.select("page_id", "host", "path", F.concat("rule.host", "rule.path").alias("rule"), blocked.alias("blocked"), _segments(F.col("path")).alias("segments"), F.lit("").alias("shared"), F.lit("").alias("template"))
    pages = materialize(pages, "urls")
    overall = pages.agg(F.avg("blocked")).first()[0]
    pages = _with_purity(pages, F.lit(""), F.lit(0.0 if overall is None else overall), "shared")
    pages = _with_purity(pages, F.col("host"), F.col("shared_purity"), "template")
    verdict = F.when(F.coalesce(F.col("blocked") == 1, F.col("template_purity") >= BLOCKED_FROM), "block").otherwise("allow")
    return pages.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", F.col("template_purity").alias("purity"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page by its address."""
    return judge(read_table(spark, root, "pages", ["page_id", "url"]))
