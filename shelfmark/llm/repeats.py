"""Finding windows of text that occur more than once in a corpus, without moving all windows.

Of the short grams in a window, the one with the smallest hash is its anchor.  Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so a text is a short list of runs
of windows.  Only runs whose anchor occurs again are looked at further:

1. count anchors, and keep the runs of those that repeat;
2. copies of a whole run are repeats without a look at the text, and stand for each other from here on;
3. of each remaining run one copy is cut from its document and sent to the task of its anchor,
   where a `resolve` function compares runs exactly.

Each count is summed before it is shuffled.  The runs of an anchor that has very many different ones never
meet: they are cut into single windows, of which only hashes, counts and smallest ids are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.text import Hasher, blocks, within
from shelfmark.session import materialize

#: Bytes of runs that one call compares at once, and different runs of one anchor that are compared at most.
RESOLVE_BYTES = 1 << 19
HOT_RUNS = 50_000
_LONGEST = 50_000
_START_BITS, _SIZE_BITS = 40, 16
NO_ID = -(1 << 63)


class Pieces(NamedTuple):
    """Runs to compare: their bytes one after the other with bounds, windows in each, copies, and the smallest id that has it."""

    data: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    copies: np.ndarray
    first: np.ndarray


#: From pieces to repeated windows: piece, first window, end, and the smallest id that has them.
Resolve = Callable[[Pieces], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: From bytes and text bounds to units: a code, start and end byte for each, and the first unit of each text.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def runs(codes: np.ndarray, first: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, anchor, content hash, and whether the anchor comes again inside, of each run."""
    inside = within(first, width)
    if not inside.any():
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.bool_))
    hashes = Hasher(codes)
    h, span = hashes.rolling(gram), width - gram + 1
    rows = np.append(h, np.full(-len(h) % span, np.iinfo(np.uint64).max)).reshape(-1, span)
    forward, backward = np.minimum.accumulate(rows, 1).ravel(), np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    anchor = np.minimum(backward[: len(inside)], forward[span - 1 :][: len(inside)])
    same = np.append(False, (anchor[1:] == anchor[:-1]) & inside[1:] & inside[:-1])
    same[::_LONGEST] = False
    start = np.flatnonzero(inside & ~same)
    size = np.flatnonzero(inside & ~np.append(same[1:], False)) + 1 - start
    left = np.append(0, np.cumsum((h[: len(inside)] == anchor) & np.append(same[1:], False)))
    return start, size, anchor[start], hashes(start, start + size + width - 1), left[start + size] > left[start]


def repeated_spans(docs: DataFrame, width: int, gram: int, units: Units, resolve: Resolve, earlier_only: bool) -> DataFrame:
    """`docs` (`doc`, `text`) with `spans`: stretches of units that repeated windows cover (may overlap; null if none).

    A window is repeated if it also starts anywhere else or, with `earlier_only`, in a document with a smaller `doc`.
    """
    docs = docs.withColumn("tag", F.pmod(F.xxhash64("text"), F.lit(1 << 20)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                codes, _, _, first = units(data, bounds)
                start, size, anchor, content, again = runs(codes, first, width, gram)
                text = np.searchsorted(first, start, "right") - 1
                tag = part.column("tag").to_numpy(zero_copy_only=False)[text]
                place = tag << _START_BITS | start - first[text]
                run = (content >> np.uint64(_SIZE_BITS + 1) << np.uint64(_SIZE_BITS)).astype(np.int64) | size | again.astype(np.int64) << 63
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part.column("doc").to_numpy(zero_copy_only=False)[text], place, anchor.view(np.int64), run)], ["doc", "place", "anchor", "run"])

    found = docs.mapInArrow(find, "doc long, place long, anchor long, run long")
    again = (F.col("run") < 0).cast("int")
    repeats = F.min("doc") < F.max("doc") if earlier_only else F.sum(1 + again) > 1
    anchors = found.groupBy("anchor").agg(repeats.alias("repeats")).where("repeats").select("anchor")
    found = materialize(found.join(anchors, "anchor"), "runs")

    contents = found.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "place")).alias("at"))
    counted = contents.groupBy("anchor").agg(F.count("*").alias("kinds"))
    contents = materialize(contents.join(counted, "anchor").select("anchor", "run", "copies", "kinds", "at.*"), "contents")
    alone = (F.col("kinds") == 1) & (F.col("run") >= 0)
    windows = F.col("run").bitwiseAND(F.lit((1 << _SIZE_BITS) - 1)).cast("int")
    whole = contents.where(alone & (F.col("copies") > 1)).select("anchor", "run", F.lit(0).alias("low"), windows.alias("high"), F.col("doc").alias("first"))

    def wanted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple]]]:
        """Each block of texts with the runs wanted from it, each with its first unit, number of windows and document."""
        for batch in batches:
            for part, data, bounds in blocks(batch, "text"):
                codes, begin, end, first = units(data, bounds)
                ids = part.column("doc").to_pylist()
                yield data, codes, begin, end, [
                    (x, first[text] + (x["place"] & (1 << _START_BITS) - 1), x["run"] & (1 << _SIZE_BITS) - 1, ids[text])
                    for text, wanted in enumerate(part.column("wanted").to_pylist()) for x in wanted
                ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "run", "windows", "copies", "first", "piece"]
        for data, _, begin, end, wanted in wanted_runs(batches):
            rows = [(x["anchor"], x["run"], size, x["copies"], doc, data[begin[start] : end[start + size + width - 2]].tobytes()) for x, start, size, doc in wanted]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    def windows_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, _, _, wanted in wanted_runs(batches):
            for x, start, size, doc in wanted:
                # Of codes, not bytes: windows of equal units may differ in what sets the units apart.
                keys = Hasher(codes[start : start + size + width - 1]).rolling(width).view(np.int64)
                same = (np.full(size, v, np.int64) for v in (x["anchor"], x["run"], x["copies"], doc))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, np.arange(size, dtype=np.int32), keys)], ["anchor", "run", "copies", "first", "low", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table: pa.Table) -> pa.RecordBatch:
            column = lambda x: table.column(x).to_numpy()
            pieces = table.column("piece").to_pylist()
            bounds = np.append(0, np.cumsum([len(x) for x in pieces]))
            which, low, high, first = resolve(Pieces(np.frombuffer(b"".join(pieces), np.uint8), bounds, column("windows"), column("copies"), column("first")))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (column("anchor")[which], column("run")[which], low.astype(np.int32), high.astype(np.int32), first)], ["anchor", "run", "low", "high", "first"])

        held: list[pa.RecordBatch] = []
        for batch in (x.slice(at, 1000) for x in batches for at in range(0, x.num_rows, 1000)):
            anchor = batch.column("anchor").to_numpy()
            if sum(x.nbytes for x in held) > RESOLVE_BYTES:
                new = np.flatnonzero(np.diff(anchor, prepend=held[-1].column("anchor")[-1].as_py()))
                if len(new):  # the runs of an anchor are always compared as a whole
                    yield done(pa.Table.from_batches([*held, batch.slice(0, new[0])]))
                    held, batch = [], batch.slice(new[0])
            held.append(batch)
        if held:
            yield done(pa.Table.from_batches(held))

    def texts_with(chosen: DataFrame) -> DataFrame:
        wanted = chosen.select("doc", F.shiftright("place", _START_BITS).alias("tag"), F.struct("place", "anchor", "run", "copies").alias("x"))
        return docs.join(wanted.groupBy("doc", "tag").agg(F.collect_list("x").alias("wanted")), ["doc", "tag"])

    hot = F.col("kinds") > HOT_RUNS
    pieces = texts_with(contents.where(~alone & ~hot)).mapInArrow(cut, "anchor long, run long, windows long, copies long, first long, piece binary")
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "anchor long, run long, low int, high int, first long")
    if contents.where(~alone & hot).limit(1).count():
        apart = texts_with(contents.where(~alone & hot)).mapInArrow(windows_apart, "anchor long, run long, copies long, first long, low int, key long")
        apart = materialize(apart, "windows")
        again = apart.groupBy("anchor", "key").agg(F.sum("copies").alias("copies"), F.min("first").alias("first")).where("copies > 1")
        again = apart.select("anchor", "run", "low", "key").join(again, ["anchor", "key"])
        compared = compared.unionByName(again.select("anchor", "run", "low", (F.col("low") + 1).alias("high"), "first"))

    ranges = found.join(whole.unionByName(compared), ["anchor", "run"])
    if earlier_only:
        ranges = ranges.where("first < doc")
    start = F.col("place").bitwiseAND(F.lit((1 << _START_BITS) - 1))
    spans = ranges.select("doc", F.shiftright("place", _START_BITS).alias("tag"), F.struct((start + F.col("low")).alias("start"), (start + F.col("high") + width - 1).alias("end")).alias("span"))
    spans = spans.groupBy("doc", "tag").agg(F.collect_list("span").alias("spans"))
    return docs.join(spans, ["doc", "tag"], "left").drop("tag")


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Start and end of the longest stretches that the spans cover."""
    if not spans:
        return np.zeros((0, 2), np.int64)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, [x["start"] for x in spans], 1)
    np.add.at(change, [x["end"] for x in spans], -1)
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def document_key(doc_id: str = "doc_id") -> Column:
    """The id to compare documents by; a null id comes before all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
