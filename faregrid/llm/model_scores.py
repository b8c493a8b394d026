"""Score documents with an n-gram language model of the whole corpus.

Stupid backoff: a word scores count(run) / count(run without its last word) for
the longest run of words that the corpus repeats; each shorter run costs a factor.

Texts are gathered into blocks. Each block lists its different runs once, dealt out by
hash; the tables of counts add them up over all blocks and answer each block with the
counts of its own runs. Lists travel packed, so they stay smaller than one row for each run.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import free_names, slices, stored
from faregrid.llm.text_arrays import BASE, mix, words
from faregrid.session import ship_package

BACKOFF = 0.4
#: Bytes of text in a block, and behind each table of counts.
BLOCK = 8 << 20
#: Hashes have so many bits more than it takes to number all runs: of 16 million
#: different runs, about one shares its hash with another.
SPARE_BITS = 24


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, with the bytes of equal rank side by side."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(packed, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, size).T).view(kind).ravel()


def _gather(place: int):
    """Whole rows in blocks of about ``BLOCK`` bytes of text; a longer text is a block of its own."""
    def packed(rows: list[pa.RecordBatch], number: int, size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, rows[0].schema, options=options) as out:
            for part in rows:
                out.write_batch(part)
        block = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()])],
            names=["block", "bytes", "rows"])

    def run(batches):
        rows, size, number = [], 0, 0
        for batch in batches:
            for part, texts in slices(batch, batch.column(place)):
                more = pc.sum(pc.binary_length(texts)).as_py() or 0
                if rows and size + more > BLOCK:
                    yield packed(rows, number, size)
                    rows, size, number = [], 0, number + 1
                rows.append(part)
                size += more
        if rows:
            yield packed(rows, number, size)
    return run


def _runs(rows: pa.Table, text: str, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All runs of 1 to ``order`` words in some texts.

    Returns where each text's words start, the hashes of all runs, shortest first, and for
    each length the words that end a run of it.
    """
    parts = [words(texts) for batch in rows.to_batches()
             for _, texts in slices(batch, batch.column(text).fill_null(""))]
    hashes = np.concatenate([np.zeros(0, np.uint64)] + [h for h, _ in parts])
    counts = np.concatenate([np.zeros(1, np.int64)] + [np.diff(starts) for _, starts in parts])
    starts = np.cumsum(counts)
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], np.diff(starts))
    grams, ends = [], []
    for n in range(1, order + 1):
        end = np.flatnonzero(place >= n - 1)
        value = np.full(len(end), n, np.uint64)
        for k in range(n - 1, -1, -1):
            value = mix(value * BASE + hashes[end - k])
        grams.append(value >> np.uint64(64 - bits))
        ends.append(end)
    return starts, np.concatenate(grams), ends


def _list_runs(text: str, order: int, bits: int, tables: int):
    """Each block's different runs and how often it has them, one row for each table of counts."""
    width = np.uint64(-(-(1 << bits) // tables))

    def run(batches):
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows").to_pylist()):
                starts, grams, _ = _runs(pa.ipc.open_stream(rows).read_all(), text, order, bits)
                if not len(grams):
                    continue
                grams, times = np.unique(grams, return_counts=True)
                dealt = grams // width
                cuts = np.flatnonzero(np.diff(dealt)) + 1
                out = [(int(dealt[a]), block, int(starts[-1]) if a == 0 else 0, b - a,
                        _pack(np.diff(grams[a:b], prepend=np.uint64(0))), _pack(times[a:b]))
                       for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(grams)])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                 names=["part", "block", "words", "size", "runs", "times"])
    return run


def _count(lists: pa.Table) -> pa.Table:
    """Add up one table of counts and answer each block in the order of its list."""
    sizes = lists["size"].to_pylist()
    grams = np.concatenate([np.cumsum(_unpack(r, n, np.uint64), dtype=np.uint64)
                            for r, n in zip(lists["runs"].to_pylist(), sizes)])
    times = np.concatenate([_unpack(t, n, np.int64) for t, n in zip(lists["times"].to_pylist(), sizes)])
    _, which = np.unique(grams, return_inverse=True)
    total = np.zeros(which.max() + 1, np.int64)
    np.add.at(total, which, times)
    answers = [_pack(a) for a in np.split(total[which], np.cumsum(sizes)[:-1])]
    return lists.select(["part", "block", "words", "size"]).append_column("counts", pa.array(answers, pa.binary()))


def _score(text: str, kept: list[str], order: int, bits: int, min_count: int, corpus: int):
    """The mean log score of each text's words, from a block and the counts of its runs."""
    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(block["rows"][0].as_py()).read_all()
        starts, grams, ends = _runs(rows, text, order, bits)
        n_words = np.diff(starts)
        sums = np.zeros(starts[-1] + 1)
        if len(grams):
            answers = sorted(zip(*(counts[c].to_pylist() for c in ("part", "size", "counts"))))
            known = np.concatenate([_unpack(c, n, np.int64) for _, n, c in answers])
            found = known[np.unique(grams, return_inverse=True)[1]]
            levels = np.split(found, np.cumsum([len(e) for e in ends])[:-1])
            score = np.log(levels[0] / corpus) + (order - 1) * math.log(BACKOFF)
            shorter = levels[0]
            for n, (end, count) in enumerate(zip(ends[1:], levels[1:]), 2):
                often = count >= min_count
                score[end[often]] = (np.log(count[often] / shorter[end[often] - 1])
                                     + (order - n) * math.log(BACKOFF))
                shorter = np.zeros(len(score), np.int64)
                shorter[end] = count
            np.cumsum(score, out=sums[1:])
        totals = sums[starts[1:]] - sums[starts[:-1]]
        means = np.divide(totals, n_words, out=np.zeros(len(n_words)), where=n_words > 0)
        return (rows.select(kept).append_column("n_words", pa.array(n_words, pa.int64()))
                .append_column("lm_score", pa.array(means, pa.float64(), mask=n_words == 0)))
    return run


def score_documents(df: DataFrame, text: str = "text", order: int = 3,
                    min_count: int = 2) -> DataFrame:
    """Add ``n_words`` and ``lm_score``, the mean log score of a word, in place of the text.

    Runs that occur fewer than ``min_count`` times in all rows tell nothing about a text,
    as it may hold the only one; they back off. The last resort is the word's share
    of all words. A text without words, or null, has no score. Repeated rows each count and
    each get their score. Columns with the new names give way.
    """
    body, = free_names(df, "scored_text")
    kept = [c for c in df.columns if c.lower() not in {"n_words", "lm_score", text.lower()}]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(body))
    ship_package(df.sparkSession)
    blocks = stored(rows.mapInArrow(_gather(len(kept)), "block long, bytes long, rows binary"), "text_blocks")
    size = blocks.agg(F.sum("bytes")).first()[0] or 1
    bits = min(64, size.bit_length() + SPARE_BITS)
    lists = blocks.mapInArrow(_list_runs(body, order, bits, size // BLOCK + 1),
                              "part long, block long, words long, size long, runs binary, times binary")
    counts = stored(lists.groupBy("part").applyInArrow(
        _count, "part long, block long, words long, size long, counts binary"), "run_counts")
    corpus = counts.agg(F.sum("words")).first()[0] or 1
    schema = rows.drop(body).withColumns({"n_words": F.lit(0).cast("long"),
                                          "lm_score": F.lit(None).cast("double")}).schema
    return (blocks.groupBy("block").cogroup(counts.groupBy("block"))
            .applyInArrow(_score(body, kept, order, bits, min_count, corpus), schema))
