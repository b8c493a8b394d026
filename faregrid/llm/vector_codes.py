"""Compress vectors to short codes: a byte for each part names the nearest codebook entry.

Everything is exact in whole numbers. Distances from every part to a few fixed
pivots are computed once; whenever the codebooks change, only the pivots' distances to the
entries are new. By the triangle inequality their difference is a lower bound for the
distance of part and entry, so few entries need to be measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import free_names, stored
from faregrid.session import ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
PIVOTS = 4
SCALE = 256
#: Components beyond this bound are cut to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
ROWS = 4096


def whole_parts(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors in rows as whole numbers, cut into equal parts, the last ones filled up with zeros."""
    whole = np.floor(values.astype(np.float64) * SCALE)
    whole = np.clip(whole, -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))).reshape(-1, parts, width)


def choose_pivots(books: np.ndarray, count: int) -> np.ndarray:
    """For each part some codebook entries that lie far from each other."""
    out = []
    for entries in books:
        chosen, away = [0], np.full(len(entries), np.inf)
        while len(chosen) < count:
            away = np.minimum(away, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(away.argmax()))
        out.append(entries[chosen])
    return np.stack(out)


def to_pivots(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each part to each pivot of its position."""
    return np.sqrt(((parts[:, :, None] - pivots[None]) ** 2).sum(axis=3)).astype(np.float32)


def nearest(parts: np.ndarray, known: np.ndarray, books: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and its squared distance.

    ``known`` holds the distances to the pivots. The entry of the lowest bound is
    measured first; then those whose bound doesn't exceed its distance.
    """
    codes, errors = np.zeros(parts.shape[:2], np.int64), np.zeros(parts.shape[:2], np.int64)
    for p, entries in enumerate(books):
        x, near = parts[:, p], known[:, p]
        reach = np.sqrt(((pivots[p][:, None] - entries) ** 2).sum(axis=2)).astype(np.float32)
        bound = np.abs(near[:, :1] - reach[0])
        for k in range(1, len(reach)):
            np.maximum(bound, np.abs(near[:, k:k + 1] - reach[k]), out=bound)
        first = ((x - entries[bound.argmin(axis=1)]) ** 2).sum(axis=1)
        # Distances are rounded to 24 bits; the slack is many times larger than that.
        limit = np.sqrt(first) + 1e-5 * (near.max(axis=1) + reach.max()) + 1e-3
        row, entry = np.nonzero(bound <= limit[:, None])
        measured = ((x[row] - entries[entry]) ** 2).sum(axis=1)
        opens = np.searchsorted(row, np.arange(len(x)))
        least = np.minimum.reduceat(measured, opens)
        hit = np.flatnonzero(measured == least[row])
        codes[:, p] = entry[hit[np.searchsorted(row[hit], np.arange(len(x)))]]
        errors[:, p] = least
    return codes, errors


def _arrays(batch: pa.RecordBatch, parts: int, pivots: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The stored parts and pivot distances of a batch, some rows at a time."""
    for start in range(0, batch.num_rows, ROWS):
        some = batch.slice(start, ROWS)
        whole = some.column("parts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        near = some.column("near").flatten().to_numpy(zero_copy_only=False)
        yield start, whole.reshape(some.num_rows, parts, -1), near.reshape(some.num_rows, parts, pivots)


def _lists(values: np.ndarray) -> pa.ListArray:
    rows = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                                    pa.array(rows.ravel()))


def _new_books(rows: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Replace each entry by the floor of the mean of its parts; unused ones stay.

    Tasks add up their own rows, so a fixed number of sums reaches the driver.
    """
    n_parts, n_entries, width = books.shape

    def run(batches):
        sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            for _, parts, near in _arrays(batch, n_parts, pivots.shape[1]):
                codes, _ = nearest(parts, near, books, pivots)
                slot = (codes + np.arange(n_parts) * n_entries).ravel()
                np.add.at(sums, slot, np.pad(parts.reshape(-1, width), ((0, 0), (0, 1)), constant_values=1))
        slot, at = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(at), pa.array(sums[slot, at])],
                                         names=["slot", "at", "value"])

    sums = (rows.select("parts", "near").mapInArrow(run, "slot long, at long, value long")
            .groupBy("slot", "at").agg(F.sum("value").alias("value")).toArrow())
    table = np.zeros((n_parts * n_entries, width + 1), np.int64)
    table[sums["slot"].to_numpy(), sums["at"].to_numpy()] = sums["value"].to_numpy()
    used = table[:, -1] > 0
    new = books.reshape(-1, width).copy()
    new[used] = table[used, :-1] // table[used, -1:]
    return new.reshape(books.shape)


def compress(df: DataFrame, vector: str = "embedding", identity: str = "vec_id", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Replace vectors by codes; returns the coded rows and the codebooks.

    The rows have the columns of ``df`` but the vector, then ``code``, the index of an entry
    for each part, and ``error``, the squared distance between the scaled vector and its entries.
    Columns with these names give way. The codebooks have the axes part, entry and position.

    Each component x counts as floor(256 x). The codebooks start as the parts of the rows of
    lowest identity, null last, and equal ones ordered by their vectors. Every round
    moves each entry to the mean of its parts. Rows whose vector is null, holds null
    or non-finite components or has another length than the first one are left out.
    """
    kept = [c for c in df.columns if c.lower() not in {"code", "error", vector.lower()}]
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    order, = free_names(df, "vector_order")
    rows = df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(sound, F.lit(False)))
    by = [F.col(identity).asc_nulls_last(), F.col(vector)]
    head = rows.orderBy(*by).limit(1).select(F.size(vector).alias("n")).first()
    size = head.n if head else parts
    rows = rows.filter(F.size(vector) == size)
    first = [r.v for r in rows.orderBy(*by).limit(entries).select(F.col(vector).alias("v")).collect()]
    books = whole_parts(np.array(first or [[0.0] * size]), parts).transpose(1, 0, 2)
    pivots = choose_pivots(books, PIVOTS)
    plain = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(vector).alias(order))

    def prepare(batches):
        for batch in batches:
            values = batch.column(order).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            whole = whole_parts(values, parts)
            near = [to_pivots(whole[i:i + ROWS], pivots) for i in range(0, len(whole), ROWS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))]
                + [_lists(whole.astype(np.int32)),
                   _lists(np.concatenate(near) if near else np.zeros((0, parts, PIVOTS), np.float32))],
                names=[f"c{i}" for i in range(len(kept))] + ["parts", "near"])

    ship_package(df.sparkSession)
    named = plain.drop(order).toDF(*[f"c{i}" for i in range(len(kept))])
    schema = named.select("*", F.array().cast("array<int>").alias("parts"),
                          F.array().cast("array<float>").alias("near")).schema
    ready = stored(plain.mapInArrow(prepare, schema), "vector_parts")
    for _ in range(rounds):
        books = _new_books(ready, books, pivots)

    def assign(batches):
        for batch in batches:
            for start, whole, near in _arrays(batch, parts, PIVOTS):
                codes, errors = nearest(whole, near, books, pivots)
                some = batch.slice(start, len(whole))
                yield pa.RecordBatch.from_arrays(
                    [some.column(i) for i in range(len(kept))]
                    + [_lists(codes.astype(np.int32)), pa.array(errors.sum(axis=1))],
                    names=[f"c{i}" for i in range(len(kept))] + ["code", "error"])

    schema = named.select("*", F.array().cast("array<int>").alias("code"),
                          F.lit(0).cast("long").alias("error")).schema
    return ready.mapInArrow(assign, schema).toDF(*kept, "code", "error"), books
