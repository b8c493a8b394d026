"""Find personal data, and the words that give it away, and take both out of texts.

Patterns find addresses and numbers. Other words can reveal them too: one that
hardly ever stands anywhere but near one person's address tells whose text it is.
The corpus itself measures this. A word's pointwise mutual information with a
protected value, as a share of the value's own information, says how much of the
value it discloses; much of it gets the word generalised, nearly all removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import add_columns, content_key, free_names, slices, stored
from faregrid.llm.text_arrays import code_points, word_places, words
from faregrid.session import ship_package

#: The kinds of spans in the order in which spans of one start are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words on each side of a protected value that count as near it.
NEAR = 10
#: Different texts in which a word must stand near a value; fewer may be chance.
LEAST_TEXTS = 5
GENERALISE, REMOVE = 0.8, 0.95
FILTER_BITS = 24


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _emails(text: str):
    at, done = text.find("@"), 0
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def find_personal(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in KINDS) and end of all personal data of a text, in order.

    Every search reads the text once, whatever it holds: runs of characters are
    taken whole and not tried again from their middle.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _value(text: str, start: int, kind: int, end: int) -> int:
    """A hash of a protected value, the same however it is written."""
    written = text[start:end]
    plain = written.lower() if kind == 0 else written if kind == 1 else _digits(written)
    return xxhash.xxh3_64_intdigest(f"{KINDS[kind]}:{plain}")


def _near_values(a: pa.Array, b: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The words near each protected value of some texts, outside all such values.

    ``first`` marks one row for each value and word of a text.
    """
    found = [(i, *span) for i, t in enumerate(texts.to_pylist()) for span in find_personal(t)]
    rows = np.zeros((0, 2), np.int64)
    hashes, opens, closes, at = word_places(texts)
    if found:
        text, start, _, end = np.array(found).T
        bodies = texts.take(pa.array(np.unique(text)))
        body = dict(zip(np.unique(text).tolist(), bodies.to_pylist()))
        value = np.array([_value(body[i], s, k, e) for i, s, k, e in found], np.uint64)
        lengths = code_points(texts)[1]
        low = np.searchsorted(closes, start + lengths[text], "right")
        high = np.searchsorted(opens, end + lengths[text], "left")
        edges = np.bincount(low, minlength=len(hashes) + 1) - np.bincount(high, minlength=len(hashes) + 1)
        hidden = np.cumsum(edges) > 0
        step = np.arange(NEAR)
        place = np.concatenate([low[:, None] - 1 - step, high[:, None] + step], axis=1)
        inside = (place >= at[text][:, None]) & (place < at[text + 1][:, None])
        inside &= ~hidden[np.where(inside, place, 0)]
        which, column = np.nonzero(inside)
        rows = np.stack([which, place[which, column]], axis=1)
    if not len(rows):
        text = value = lengths = np.zeros(0, np.int64)
    which, word = rows.T
    order = np.lexsort((word, hashes[word], value[which], text[which]))
    which, word = which[order], word[order]
    key = np.stack([text[which], value[which].view(np.int64), hashes[word].view(np.int64)])
    first = np.ones(len(which), bool)
    first[1:] = (key[:, 1:] != key[:, :-1]).any(axis=0)
    origin = lengths[text[which]] if len(which) else np.zeros(0, np.int64)
    source = pa.array(text[which])
    return pa.RecordBatch.from_arrays(
        [a.take(source), b.take(source), pa.array(key[1]), pa.array(key[2]), pa.array(first),
         pa.array((opens[word] - origin).astype(np.int32)), pa.array((closes[word] - origin).astype(np.int32))],
        names=["a", "b", "value", "term", "first", "start", "end"])


def _word_filter(terms: DataFrame) -> np.ndarray:
    """Bits that are set for the hashes of some terms, at most 2 MB for any number of them.

    Words with an unset bit are none of the terms. With very many terms most bits are
    set; then more words pass and the join with the terms sorts them out.
    """
    bit = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    rows = (terms.select(F.shiftright(bit, 6).alias("cell"),
                         F.expr(f"shiftleft(1L, cast(shiftrightunsigned(term, {64 - FILTER_BITS}) & 63 as int))")
                         .alias("bits")).groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    cells = np.zeros(1 << FILTER_BITS - 6, np.int64)
    cells[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
    return cells.view(np.uint64)


def _texts_with(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many rows each of the terms stands: ``term``, ``n_term``."""
    shared = texts.sparkSession.sparkContext.broadcast(_word_filter(terms))

    def run(batches):
        for batch in batches:
            for _, part in slices(batch, batch.column("text")):
                hashes, at = words(part)
                bit = hashes >> np.uint64(64 - FILTER_BITS)
                known = shared.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
                kept = np.flatnonzero(known)
                text = np.searchsorted(at, kept, "right") - 1
                order = np.lexsort((text, hashes[kept]))
                word, text = hashes[kept][order], text[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                term, count = np.unique(word[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count)],
                                                 names=["term", "n"])

    return (texts.select("text").mapInArrow(run, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n_term")).join(terms, "term"))


def revealing_terms(texts: DataFrame, near: DataFrame, least_texts: int, generalise: float) -> DataFrame:
    """The pairs of ``value`` and ``term`` whose ``disclosure`` reaches a threshold.

    A value in n(v) of N rows carries log(N / n(v)) of information, of which a term in
    n(t) rows, n(v, t) of them near the value, discloses log(N n(v, t) / (n(v) n(t))).
    """
    by_text = near.filter("first").groupBy("value", "term", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(by_text.groupBy("value", "term")
                   .agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("n_texts"))
                   .filter(F.col("n_texts") >= least_texts), "pairs")
    values = (near.filter("first").groupBy("value", "a", "b", "term").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value", "a", "b").agg(F.max("n").alias("n"))
              .groupBy("value").agg(F.sum("n").alias("n_value")))
    counts = _texts_with(texts, pairs.select("term").distinct())
    total = F.lit(float(max(texts.count(), 1)))
    own = F.log(total / F.col("n_value"))
    told = F.log(total * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    return (pairs.join(counts, "term").join(values, "value").filter(own > 0)
            .select("value", "term", (told / own).alias("disclosure"))
            .filter(F.col("disclosure") >= generalise))


def _shape(word: str) -> str:
    return "[number]" if word.isnumeric() else "[name]" if word[:1].isupper() else "[word]"


def sanitise(df: DataFrame, text: str = "text", least_texts: int = LEAST_TEXTS,
             generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Add ``personal``, the spans of personal data, and take them out of the text.

    Each span has ``start`` and ``end`` (code points, end exclusive) and a ``kind``:
    email, ip, card, phone, or term for a word that discloses one of the others. In
    the text a kind in brackets stands for each value. A term that discloses at least ``generalise``
    of a value becomes [name], [number] or [word]; from ``remove`` on nothing stays.

    Only words near a value are judged, and only values and words that
    ``least_texts`` different texts hold together; equal texts count once there. A
    null text counts as empty, rows that are repeated stay, and a column
    that is named ``personal`` gives way.
    """
    first, second, found = free_names(df, "text_first", "text_second", "text_terms")
    body = F.coalesce(F.col(text), F.lit(""))
    keys = content_key(body)
    texts = df.select(keys[0].alias("a"), keys[1].alias("b"), body.alias("text"))

    def look(batches):
        for batch in batches:
            for part, some in slices(batch, batch.column("text")):
                yield _near_values(part.column("a"), part.column("b"), some)

    ship_package(df.sparkSession)
    near = stored(texts.mapInArrow(look, "a long, b long, value long, term long, first boolean,"
                                         " start int, end int"), "near_values")
    telling = revealing_terms(texts, near, least_texts, generalise)
    # Written first, so that its size is known and a small table doesn't move all texts.
    terms = stored(near.join(telling, ["value", "term"]).groupBy("a", "b", "start", "end")
                   .agg(F.max("disclosure").alias("disclosure")).groupBy("a", "b")
                   .agg(F.collect_list(F.struct("start", "end", "disclosure")).alias("terms")), "terms")
    joined = (df.withColumns({first: keys[0], second: keys[1]})
              .join(terms.select(F.col("a").alias(first), F.col("b").alias(second),
                                 F.col("terms").alias(found)), [first, second], "left"))
    return _cut(joined.drop(first, second), text, found, remove)


def _cut(joined: DataFrame, text: str, found: str, remove: float) -> DataFrame:
    whole, = free_names(joined, "text_and_terms")
    paired = joined.withColumn(whole, F.array(F.struct(F.coalesce(F.col(text), F.lit("")).alias("text"),
                                                       F.col(found).alias("terms")))).drop(text, found)

    def compute(rows: pa.Array) -> list:
        spans, texts = [], []
        for row, in rows.to_pylist():
            body = row["text"]
            terms = {t["start"]: t["disclosure"] for t in row["terms"] or ()}
            all_ = sorted(find_personal(body) + [(t["start"], 4, t["end"]) for t in row["terms"] or ()])
            out, done = [], 0
            for start, kind, end in all_:
                if start >= done:
                    out.append(body[done:start])
                    if kind < 4:
                        out.append(f"[{KINDS[kind]}]")
                    elif terms[start] < remove:
                        out.append(_shape(body[start:end]))
                done = max(done, end)
            texts.append("".join(out) + body[done:])
            spans.append([{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in all_])
        return [spans, texts]

    added = add_columns(paired, whole, f"personal array<struct<start:int,end:int,kind:string>>,"
                        f" `{text}` string", compute)
    return added.drop(whole)
