"""Group near-duplicate documents by ProbMinHash sketches of their word runs.

Each distinct run of five words arrives as a Poisson process whose rate is its
count in the text. A register keeps the run that reaches it first, so two texts
agree on a register with the probability Jaccard similarity of their runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import add_columns, free_names, slices, stored
from faregrid.llm.text_arrays import mix, runs, words

SHINGLE_WORDS = 5
REGISTERS = 512
BANDS, BAND_ROWS = 32, 8
#: Larger band buckets are cut into parts of about so many nodes; each two parts meet in a tile.
PART_NODES = 256
#: Standard errors of a sketch's estimate; beyond five, one pair in millions is lost.
SLACK = 5
TAG = np.uint64(0xFFFF)
STEP = np.uint64(0x9E3779B97F4A7C15)


def counted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word runs of some texts in order, how often each stands there, and its text."""
    shingles, at = runs(*words(texts), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    places = np.flatnonzero(new)
    return shingles[places], np.diff(np.append(places, len(text))), text[places]


def likeness(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """The probability Jaccard similarity of two texts' distinct runs and counts.

    A shared run i adds 1 / sum over all runs j of max(x[j] / x[i], y[j] / y[i]).
    Without repeated runs this is the share of common runs.
    """
    (a, x), (b, y) = one, two
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    if not both.any():
        return 0.0
    all_x, all_y = x.sum(), y.sum()
    x, y = x[both], y[at[both]]
    if x.max() == y.max() == 1:
        return len(x) / (all_x + all_y - len(x))
    order = np.argsort(-(x / y), kind="stable")
    x, y = x[order], y[order]
    # Runs up to i in this order have the larger ratio in x, later ones in y.
    left = (all_x - x.sum() + np.cumsum(x)) / x
    right = (all_y - np.cumsum(y)) / y
    return float((1 / (left + right)).sum())


def sketches(shingles: np.ndarray, weight: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """One row of REGISTERS 16-bit tags for each of ``size`` texts; one without words has zeros.

    A register holds arrival time and tag in one number, so the minimum keeps both.
    A run stops as soon as its next arrival is later than all registers of its text.
    """
    some = np.bincount(text, minlength=size) > 0
    weight = weight.astype(np.float64)
    registers = np.full(size * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    clock, arrival = np.zeros(len(text)), np.uint64(0)
    while len(text):
        ahead = int(np.clip(20_000 // len(text), 1, 256))
        number = arrival + np.arange(1, ahead + 1, dtype=np.uint64)
        drawn = mix(shingles[:, None] + number * STEP)
        waits = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        times = clock[:, None] + np.cumsum(waits / weight[:, None], axis=1)
        slot = text[:, None] * REGISTERS + (mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        packed = (times.view(np.uint64) & ~TAG) | (shingles & TAG)[:, None]
        np.minimum.at(registers, slot.ravel(), packed.ravel())
        latest = registers.reshape(-1, REGISTERS).max(axis=1)
        open_ = (times[:, -1].view(np.uint64) & ~TAG) <= latest[text]
        shingles, text, weight = shingles[open_], text[open_], weight[open_]
        clock, arrival = times[open_, -1], number[-1]
    tags = (registers & TAG).astype(np.uint16).reshape(-1, REGISTERS)
    tags[~some] = 0
    return tags


def _sketch_columns(texts: pa.Array) -> list:
    """The sketch of each text, a hash for each of its bands, and one of all its runs; null without words.

    Short texts have few runs and often equal sketches, so only all runs and counts
    tell whether two texts are the same.
    """
    shingles, count, text = counted_runs(texts)
    rows = sketches(shingles, count, text, len(texts))
    some = np.bincount(text, minlength=len(texts)) > 0
    whole = np.zeros(len(texts), np.uint64)
    np.add.at(whole, text, mix(shingles + mix(count.astype(np.uint64))))
    value = np.zeros((len(rows), BANDS), np.uint64)
    value += np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        value = mix(value * STEP + rows[:, k:BANDS * BAND_ROWS:BAND_ROWS].astype(np.uint64) + np.uint64(1))
    return [[row.tobytes() if ok else None for row, ok in zip(rows, some)],
            [row if ok else None for row, ok in zip(value.view(np.int64), some)],
            pa.array(mix(whole).view(np.int64), mask=~some)]


def _runs_of(texts: pa.Array, order: np.ndarray, wanted: np.ndarray) -> dict:
    """The distinct runs and counts of the wanted texts, by their place in ``order``."""
    out = {}
    chosen = texts.take(pa.array(order[wanted]))
    for part, some in slices(pa.record_batch([pa.array(wanted)], ["place"]), chosen):
        shingles, count, text = counted_runs(some)
        ends = np.searchsorted(text, np.arange(len(some) + 1))
        for k, place in enumerate(part["place"].to_pylist()):
            out[place] = shingles[ends[k]:ends[k + 1]], count[ends[k]:ends[k + 1]]
    return out


def _links_of_tile(similarity: float):
    """Compare the nodes of one tile of a band bucket.

    The sketches only sort out pairs that lie SLACK standard errors below the limit;
    the word runs of the others decide.
    A pair counts only in the first band that it shares, so once in all tiles.
    Every node with a similar one gets the lowest node that it reaches inside the
    tile and its number of similar nodes; the rows never outgrow the tile.
    """
    least = similarity - SLACK * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def run(tile: pa.Table) -> pa.Table:
        node, part = tile["node"].to_numpy(), tile["part"].to_numpy()
        tags = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        order = np.lexsort((node, part))
        node, part, tags = node[order], part[order], tags[order]
        across = tile["low"][0].as_py() != tile["high"][0].as_py()
        split = np.searchsorted(part, tile["high"][0].as_py())
        pairs = [np.zeros((0, 2), np.int64)]
        for i in range(split if across else len(node)):
            first = split if across else i + 1
            equal = tags[first:] == tags[i]
            near = np.flatnonzero(equal.mean(axis=1) >= least)
            shared = equal[near, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).all(axis=2)
            near = near[shared.argmax(axis=1) == tile["number"][0].as_py()] + first
            pairs.append(np.column_stack([np.full(len(near), i), near]))
        pairs = np.concatenate(pairs)
        bodies = _runs_of(tile["body"].combine_chunks(), order, np.unique(pairs))
        alike = [likeness(bodies[i], bodies[j]) >= similarity for i, j in pairs.tolist()]
        pairs = pairs[np.array(alike, bool)]
        root = list(range(len(node)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in pairs.tolist():
            i, j = top(i), top(j)
            low, high = (i, j) if node[i] < node[j] else (j, i)
            root[high] = low
        count = np.bincount(pairs.ravel(), minlength=len(node))
        some = np.flatnonzero(count)
        return pa.table({"a": node[some], "b": node[[top(i) for i in some.tolist()]].astype(np.int64),
                         "n": count[some].astype(np.int64)})

    return run


def components(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node (``a``, ``b``) can reach: ``node``, ``root``.

    Every round links each node's neighbours to the lowest of them, first the
    higher neighbours and then the lower ones, until nothing changes. Rounds grow
    with the logarithm of the longest chain; each is written to the shared folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.join(lowest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", "low")).filter("a != b").distinct())
        links = stored(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicate_classes(df: DataFrame, text: str = "text", identity: str = "doc_id",
                           similarity: float = 0.8, keep_text: bool = False) -> DataFrame:
    """Give every row ``class_id``, the lowest identity among its near-duplicates.

    Returns the columns of ``df``, its text only on demand, then ``class_id``, ``n_links`` (similar
    texts that share a band with this one) and ``first_of_class``, true for one row of each
    class. Texts of equal word runs are one node. All nodes of a band bucket are compared
    with each other, because texts can be similar while both are unlike the others;
    two are similar if their word runs have at least the given ``likeness``.
    Texts without words are similar only to equal ones; null counts as empty.
    """
    sketch, node, row = free_names(df, "row_sketch", "row_node", "row_number")
    gone = {"class_id", "n_links", "first_of_class"} | (set() if keep_text else {text.lower()})
    kept = [c for c in df.columns if c.lower() not in gone]
    own_id, body, bands = free_names(df, "row_identity", "row_body", "row_bands")
    drawn = add_columns(df.select(*[F.col(f"`{c}`") for c in df.columns],
                                  F.col(identity).alias(own_id)),
                        text, f"{sketch} binary, {bands} array<bigint>, {node} bigint", _sketch_columns)
    rows = stored(drawn.select(*[F.col(f"`{c}`") for c in kept], own_id, sketch, bands,
                               *([] if keep_text else [F.col(text).alias(body)]),
                               F.coalesce(node, F.xxhash64(F.lit("no words"), F.coalesce(text, F.lit(""))))
                               .alias(node),
                               F.monotonically_increasing_id().alias(row)), "sketches")
    nodes = (rows.filter(F.col(sketch).isNotNull())
             .groupBy(F.col(node).alias("node")).agg(F.first(bands).alias("bands")))
    banded = stored(nodes.select("node", F.posexplode("bands").alias("number", "band")), "bands")
    parts = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("band", F.ceil(F.col("n") / PART_NODES).alias("parts")))
    shared = stored(banded.join(parts, "band"), "shared-bands")
    # Written first, so that its size is known and a small table doesn't move all texts.
    wanted = stored(shared.select("node").distinct(), "compared")
    bodies = (rows.select(F.col(node).alias("node"), F.col(sketch).alias("sketch"),
                          F.col(text if keep_text else body).alias("body")).join(wanted, "node")
              .groupBy("node").agg(F.min(F.struct("sketch", "body")).alias("one"))
              .select("node", "one.*"))
    members = (shared
               .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .select("node", "number", "band", "part", F.least("part", "other").alias("low"),
                       F.greatest("part", "other").alias("high")))
    links = stored(members.join(bodies, "node").groupBy("band", "low", "high")
                   .applyInArrow(_links_of_tile(similarity), "a bigint, b bigint, n bigint"), "similar")
    roots = components(links)
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    placed = (rows.select(own_id, row, F.col(node).alias("node"))
              .join(roots, "node", "left").join(degree, "node", "left")
              .select(own_id, row, F.coalesce("n", F.lit(0)).alias("n_links"),
                      F.coalesce("root", "node").alias("root")))
    firsts = (placed.groupBy("root")
              .agg(F.min(F.struct(F.col(own_id).isNull(), own_id, row)).alias("first")))
    classed = placed.join(firsts, "root").select(
        row, "n_links", F.col("first")[own_id].alias("class_id"),
        (F.col("first")[row] == F.col(row)).alias("first_of_class"))
    return (rows.drop(sketch, bands, node, own_id, body).join(classed, row)
            .select(*[F.col(f"`{c}`") for c in kept], "class_id", "n_links", "first_of_class"))
