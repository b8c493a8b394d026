"""Find benchmark passages inside documents by greedy string tiling.

Passages may be reordered: the longest shared runs of words are marked one
after another, none overlapping, and the marked share of the item decides.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import add_columns
from faregrid.llm.text_arrays import runs, words

SEED_WORDS = 5
BLOCK_CHARS = 32 << 20


class Items:
    """Some benchmark items: their ids, lengths and the places of all their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, starts = words(pa.array(texts, pa.string()))
        self.ids, self.lengths = ids, np.diff(starts)
        seeds, at = runs(hashes, starts, SEED_WORDS)
        item = np.repeat(np.arange(len(ids)), np.diff(at))
        place = np.arange(len(seeds)) - at[item]
        long = self.lengths[item] >= SEED_WORDS
        order = np.argsort(seeds[long], kind="stable")
        self.seeds, self.item, self.place = (x[long][order] for x in (seeds, item, place))


def tile(pairs: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many words of an item the tiles cover.

    ``pairs`` lists the places (document, item) of each shared seed. Successive
    pairs on a diagonal make one match. The longest match is marked first; one
    that meets marked words is cut to its free parts and waits again.
    """
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0] - pairs[:, 1]))]
    steps = np.diff(pairs, axis=0)
    cuts = np.flatnonzero((steps != 1).any(axis=1)) + 1
    opens = np.concatenate([[0], cuts])
    sizes = np.diff(np.concatenate([opens, [len(pairs)]])) + least - 1
    heap = [(-int(n), int(i), int(j)) for n, (i, j) in zip(sizes, pairs[opens])]
    heapq.heapify(heap)
    in_doc, in_item = set(), set()
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [i + k not in in_doc and j + k not in in_item for k in range(-n)]
        if all(free):
            in_doc.update(range(i, i - n))
            in_item.update(range(j, j - n))
            continue
        begin = None
        for k, ok in enumerate(free + [False]):
            if ok and begin is None:
                begin = k
            elif not ok and begin is not None:
                if k - begin >= least:
                    heapq.heappush(heap, (begin - k, i + begin, j + begin))
                begin = None
    return len(in_item)


def leaks_of(texts: pa.Array, items: Items, coverage: float) -> list[list[tuple[int, float]]]:
    """For each text, the items that it covers enough, with the covered share."""
    out = [[] for _ in range(len(texts))]
    hashes, starts = words(texts)
    seeds, at = runs(hashes, starts, SEED_WORDS)
    low = np.searchsorted(items.seeds, seeds, "left")
    many = np.searchsorted(items.seeds, seeds, "right") - low
    hits = np.flatnonzero(many)
    if not len(hits):
        return out
    many = many[hits]
    source = np.repeat(hits, many)
    entry = np.repeat(low[hits], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    doc = np.searchsorted(at, source, "right") - 1
    item = items.item[entry]
    places = np.stack([source - at[doc], items.place[entry]], axis=1)
    order = np.lexsort((item, doc))
    doc, item, places = doc[order], item[order], places[order]
    cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc)]):
        length = items.lengths[item[a]]
        reach = np.unique(places[a:b, 1][:, None] + np.arange(SEED_WORDS))
        if len(reach) >= coverage * length:
            share = tile(places[a:b]) / length
            if share >= coverage:
                out[doc[a]].append((items.ids[item[a]], float(share)))
    return out


def _blocks(benchmark: DataFrame, item: str, text: str):
    """The benchmark in blocks of bounded size, so that any number of items fits."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(item).alias("i"), F.coalesce(text, F.lit("")).alias("t"))
    for row in rows.toLocalIterator():
        if ids and size + len(row.t) > BLOCK_CHARS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.i)
        texts.append(row.t)
        size += len(row.t)
    if ids:
        yield Items(ids, texts)


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", coverage: float = 0.6) -> DataFrame:
    """Add ``leaked_items``: the benchmark items whose passages stand in each text.

    An item leaks if tiles of five words or more cover at least ``coverage`` of its
    words. Items of fewer than five words are too common to tell and never leak; a
    null or empty text holds none. Each document is read once for each block of
    the benchmark and never shuffled.
    """
    name = "leaked_items"
    kind = "array<struct<item_id:bigint,coverage:double>>"
    shared = [df.sparkSession.sparkContext.broadcast(b) for b in _blocks(benchmark, item, item_text)]

    def compute(texts: pa.Array) -> list:
        found = [[] for _ in range(len(texts))]
        for block in shared:
            for mine, more in zip(found, leaks_of(texts, block.value, coverage)):
                mine.extend({"item_id": i, "coverage": c} for i, c in more)
        return [found]

    return add_columns(df, text, f"{name} {kind}", compute)


def drop_leaks(df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` that hold no benchmark item, with their own columns."""
    return (find_leaks(df, benchmark, **options)
            .filter(F.size("leaked_items") == 0).drop("leaked_items"))
