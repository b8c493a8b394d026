"""Remove passages that stand anywhere else in the corpus, byte for byte.

Every string of 200 bytes is assigned to one anchor inside it, chosen by content,
so equal strings have equal anchors. Neighbouring strings of one anchor form a
segment. Whole segments are compared first; only where different segments share
an anchor are their single strings compared, inside the task that gets the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import add_columns, content_key, free_names, stored
from faregrid.llm.text_arrays import BASE, UNBASE, mix, powers
from faregrid.session import ship_package

PASSAGE = 200
ANCHOR = 64
PLACE = np.uint64(0xFFFFFFFF)
#: With more different segments an anchor's strings are dealt out one by one, to many tasks.
CROWDED = 2000


class Hashes:
    """Hashes of any part of a byte string, from sums over its beginnings."""

    def __init__(self, body: bytes):
        values = mix(np.frombuffer(body, np.uint8).astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(body)), out=self.sums[1:])
        self.back = powers(UNBASE, len(body) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def segments(body: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, and first and last start of each segment's strings."""
    if len(body) < length:
        return (np.zeros(0, np.int64),) * 4
    size = min(ANCHOR, length)
    hashes = Hashes(body)
    at = np.arange(len(body) - size + 1)
    values = hashes.of(at, at + size)
    lowest = (values & ~PLACE) | at.astype(np.uint64)
    width, reach = length - size + 1, 1
    while reach < width:  # the minimum of ``reach`` successive values, then of more
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    anchor = (lowest & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(anchor)) - 1
    return (values[anchor[first]].view(np.int64), hashes.of(first, last + length).view(np.int64),
            first, last)


def _segment_columns(length: int):
    def compute(texts: pa.Array) -> list:
        return list(zip(*(segments(t.encode(), length) for t in texts.to_pylist())))
    return compute


def _strings(length: int):
    """Hashes and starts of all strings in the listed segments of some texts."""
    def run(batches):
        for batch in batches:
            a, b, texts, wanted = (batch.column(c).to_pylist() for c in ("a", "b", "text", "wanted"))
            for i, text in enumerate(texts):
                hashes = Hashes(text.encode())
                at = np.concatenate([np.arange(w["first"], w["last"] + 1) for w in wanted[i]])
                many = np.concatenate([np.full(w["last"] - w["first"] + 1, w["many"]) for w in wanted[i]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), a[i])), pa.array(np.full(len(at), b[i])),
                     pa.array(at.astype(np.int64)), pa.array(hashes.of(at, at + length).view(np.int64)),
                     pa.array(many)], names=["a", "b", "start", "string", "many"])
    return run


def _pieces(length: int):
    """The bytes of the listed segments of some texts, each with its anchor."""
    def run(batches):
        for batch in batches:
            rows = []
            for a, b, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text", "wanted"))):
                body = text.encode()
                rows += [(w["anchor"], a, b, w["first"], w["many"], body[w["first"]:w["last"] + length]) for w in wanted]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["anchor", "a", "b", "first", "many", "piece"])
    return run


def _again_in(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of starts whose strings stand more than once in some pieces that hold all their anchors' strings."""
    body = b"".join(pieces["piece"].to_pylist())
    sizes = np.array([len(p) for p in pieces["piece"].to_pylist()])
    count = sizes - length + 1
    opens = np.cumsum(count) - count
    piece = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(count.sum()) - opens[piece]
    at = (np.cumsum(sizes) - sizes)[piece] + step
    many = pieces["many"].to_numpy()
    _, which = np.unique(Hashes(body).of(at, at + length), return_inverse=True)
    again = (np.bincount(which, weights=many[piece])[which] > 1) & (many[piece] == 1)
    first = again.copy()
    first[1:] &= ~again[:-1] | (piece[1:] != piece[:-1])
    last = again.copy()
    last[:-1] &= ~again[1:] | (piece[1:] != piece[:-1])
    source, origin = piece[first], pieces["first"].to_numpy()
    text = pa.array(source)
    return pa.RecordBatch.from_arrays(
        [pieces["a"].combine_chunks().take(text), pieces["b"].combine_chunks().take(text),
         pa.array((origin[source] + step[first]).astype(np.int32)),
         pa.array((origin[source] + step[last]).astype(np.int32))], names=["a", "b", "first", "last"])


def _compare_pieces(length: int):
    """Compare the strings of pieces that come sorted by anchor; an anchor is never cut in two."""
    def run(batches):
        waiting = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if waiting and (cut or waiting[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield _again_in(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), length)
                waiting = []
            elif cut:
                yield _again_in(pa.Table.from_batches([batch.slice(0, cut)]), length)
            waiting.append(batch.slice(cut))
        if waiting:
            yield _again_in(pa.Table.from_batches(waiting), length)
    return run


def drop_repeated_passages(df: DataFrame, text: str = "text", identity: str = "doc_id",
                           length: int = PASSAGE) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts elsewhere.

    Texts are taken as UTF-8; null counts as empty. Strings never cross rows, may overlap,
    and are judged on the input. Returns the columns of ``df`` but its text, then ``kept``
    (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``. Equal rows count as
    two places. Columns with the new names give way.
    """
    first, second, hits = free_names(df, "row_first", "row_second", "repeated_starts")
    body = F.coalesce(F.col(text), F.lit(""))
    keys = content_key(body, F.col(identity))
    texts = df.select(keys[0].alias("a"), keys[1].alias("b"), body.alias("text"))
    cut = add_columns(texts, "text", "anchors array<bigint>, segments array<bigint>,"
                      " firsts array<int>, lasts array<int>", _segment_columns(length))
    parts = stored(cut.select("a", "b", F.explode(
        F.arrays_zip("anchors", "segments", "firsts", "lasts")).alias("s")).select(
        "a", "b", F.col("s.anchors").alias("anchor"), F.col("s.segments").alias("segment"),
        F.col("s.firsts").alias("first"), F.col("s.lasts").alias("last")), "segments")
    shared = (parts.groupBy("anchor").agg(F.min("segment").alias("x"), F.max("segment").alias("y"),
                                          F.count(F.lit(1)).alias("n")).filter("n > 1"))
    # Few segments share their anchor; only these go on.
    parts = stored(parts.join(shared.select("anchor", (F.col("x") != F.col("y")).alias("mixed")), "anchor"),
                   "shared_segments")
    distinct = (parts.groupBy("anchor", "segment", "mixed")
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("a", "b", "first", "last")).alias("one")))
    distinct = stored(distinct, "distinct_segments")
    whole = (parts.join(distinct.filter("n > 1").select("anchor", "segment"), ["anchor", "segment"])
             .select("a", "b", "first", "last"))
    mixed = distinct.filter("mixed").select("anchor", "one.*", F.when(F.col("n") > 1, 2).otherwise(1)
                                            .cast("long").alias("many"))
    crowded = mixed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED).select("anchor")

    def wanted(some: DataFrame) -> DataFrame:
        return texts.join(some.groupBy("a", "b").agg(F.collect_list(F.struct("anchor", "first", "last", "many"))
                                                     .alias("wanted")), ["a", "b"])

    ship_package(df.sparkSession)
    pieces = wanted(mixed.join(crowded, "anchor", "left_anti")).mapInArrow(
        _pieces(length), "anchor long, a long, b long, first long, many long, piece binary")
    near = (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare_pieces(length), "a long, b long, first int, last int"))
    strings = stored(wanted(mixed.join(crowded, "anchor", "left_semi")).mapInArrow(
        _strings(length), "a bigint, b bigint, start bigint, string bigint, many bigint"), "strings")
    again = strings.groupBy("string").agg(F.sum("many").alias("n")).filter("n > 1").select("string")
    start = F.col("start").cast("int")
    single = near.union(strings.filter("many = 1").join(again, "string")
                        .select("a", "b", start.alias("first"), start.alias("last")))
    ranges = (whole.union(single).groupBy("a", "b")
              .agg(F.collect_set(F.struct("first", "last")).alias(hits))
              .withColumnsRenamed({"a": first, "b": second}))
    new = {"kept", "n_bytes", "n_removed", "n_spans"}
    kept = [c for c in df.columns if c != text and c.lower() not in new]
    joined = (df.select(*[F.col(f"`{c}`") for c in kept], body.alias("text"),
                        keys[0].alias(first), keys[1].alias(second))
              .join(ranges, [first, second], "left"))
    return _cut(joined, kept, hits, length)


def _cut(joined: DataFrame, kept: list[str], hits: str, length: int) -> DataFrame:
    names = joined.columns

    def run(batches):
        for batch in batches:
            rows = []
            found = batch.column(names.index(hits)).to_pylist()
            for text, ranges in zip(batch.column("text").to_pylist(), found):
                body = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(body) + 1, np.int64)
                for r in ranges or ():
                    edges[r["first"]] += 1
                    edges[r["last"] + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                opens = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((body[~gone].tobytes(), len(body), int(gone.sum()), opens))
            cells = [pa.array(x, k) for x, k in zip(zip(*rows), [pa.binary()] + [pa.int64()] * 3)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(names.index(c)) for c in kept] + cells,
                    names=kept + ["kept", "n_bytes", "n_removed", "n_spans"])

    long = F.lit(0).cast("long")
    schema = joined.select(*[F.col(f"`{c}`") for c in kept], F.lit(b"").alias("kept"),
                           long.alias("n_bytes"), long.alias("n_removed"), long.alias("n_spans")).schema
    return joined.mapInArrow(run, schema)
