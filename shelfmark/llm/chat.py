"""Chat transcripts as training text with marked turns, placeholders and a loss mask.

A message is a list of typed parts.  Each kind of part has its own rule for the text it leaves:
text is escaped, and an image, audio clip or document leaves a numbered placeholder, while its
reference and the tokens it will expand to are recorded.  Control strings inside texts are
escaped reversibly, so a reader splits the output at markers and gets every text back.

All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK = "<|br|>"
#: Tokens that one unit of a part takes in a model's input: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PARTS = "array<struct<kind:string,text:string,reference:string,units:long>>"


def escape(text: Column) -> Column:
    """Put one more backslash between every `<` and `|` that only backslashes separate; no marker is left then."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def flatten(parts: Column) -> Column:
    """The text that parts leave, visited in order.  Texts side by side are escaped as one, so that
    no marker can be put together from several; every other part, of a known kind or not, is a placeholder."""

    def visit(seen: Column, part: Column) -> Column:
        kind = F.coalesce(part["kind"], F.lit("text"))
        text = F.struct(seen["closed"].alias("closed"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
        placeholder = F.concat(seen["closed"], escape(seen["open"]), F.lit("<|"), escape(kind), F.lit("|>"))
        return F.when(kind == "text", text).otherwise(F.struct(placeholder.alias("closed"), F.lit("").alias("open")))

    nothing = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["closed"], escape(seen["open"])))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation of `messages` (`conv_id`, `turn`, `role`, `parts`; see PARTS).

    `text` holds the turns in order, `n_turns` their number, `loss_spans` for each
    turn of the assistant the start and length, in characters of `text`, of what it says (null for other turns), `attachments` the turn, kind, reference
    and expanded token count of each placeholder in order, and `attachment_tokens` their sum.
    Turns with the same number follow by role and content; repeated rows are kept.  A null
    role is empty, null parts say nothing, and a null `conv_id` is a conversation of its own.
    Other columns are ignored.  A conversation is one row, so a task needs memory for the longest one.
    """
    parts = F.coalesce("parts", F.expr(f"cast(array() as {PARTS})"))
    rate = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    attached = F.transform(F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"), lambda p: F.struct(F.col("turn").cast("long").alias("turn"), p["kind"].alias("kind"), p["reference"].alias("reference"), (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.try_element_at(rate, p["kind"]), F.lit(1))).alias("tokens")))
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    turns = messages.select("conv_id", "turn", "role", head.alias("head"), flatten(parts).alias("body"), attached.alias("attached"))
    segment = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(segment.cast("long")).over(before), F.lit(0).cast("long")) + F.length("head"))
    span = F.struct("start", F.length("body").cast("long").alias("length"))
    rows = F.sort_array(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(END)).alias("text"), F.when(F.col("role") == "assistant", span).alias("loss"), "attached")))
    chats = turns.groupBy("conv_id").agg(rows.alias("rows"))
    return chats.select(
        "conv_id", F.size("rows").cast("long").alias("n_turns"), F.array_join("rows.text", "").alias("text"),
        F.col("rows.loss").alias("loss_spans"), F.flatten("rows.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, x: n + x["tokens"]))


def read_back(chats: DataFrame) -> DataFrame:
    """`chats` with `turns`: role, text and the text under the loss mask (null outside it), all taken from the formatted text."""
    body = lambda x: F.substr(x, F.instr(x, F.lit("\n")) + 1, F.length(x) - F.instr(x, F.lit("\n")) - len(END))
    role = lambda x: unescape(F.replace(F.substring_index(x, "\n", 1), F.lit(LINE_BREAK), F.lit("\n")))
    pieces = F.transform(F.slice(F.split("text", r"<\|im_start\|>"), 2, F.col("n_turns").cast("int")), lambda x: F.struct(role(x).alias("role"), body(x).alias("body")))
    return chats.withColumn("turns", F.zip_with(pieces, "loss_spans", lambda x, span: F.struct(x["role"].alias("role"), unescape(x["body"]).alias("text"), unescape(F.left(x["body"], span["length"])).alias("loss"))))


def digests(chats: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, and of what the loss covers, read back from their text."""
    loss = F.array_join(F.transform("turns", lambda x: F.coalesce(x["loss"], F.lit(""))), "")
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read_back(chats).select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))


def text_parts(text: Column) -> Column:
    """A message that is only text, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("long").alias("units")))
