"""Drop lines that many documents share, such as licences and menus."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import add_columns, content_key, free_names
from faregrid.session import ship_package

BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What two lines must have in common to be the same line.

    Blanks at both ends and the case of A-Z don't count.
    """
    return line.strip(BLANKS).lower()


def _hashed_lines(texts: pa.Array) -> list:
    """For each text: two halves of each keyed line's hash; blank lines have none."""
    firsts, seconds, places = [], [], []
    for text in texts.to_pylist():
        seen = {}
        for place, line in enumerate(text.encode().split(b"\n")):
            key = line_key(line)
            if key:
                seen.setdefault(xxhash.xxh3_128_intdigest(key), []).append(place)
        firsts.append([(h >> 64) - (1 << 63) for h in seen])
        seconds.append([(h & (1 << 64) - 1) - (1 << 63) for h in seen])
        places.append(list(seen.values()))
    return [firsts, seconds, places]


def drop_common_lines(df: DataFrame, text: str = "text", identity: str = "doc_id",
                      min_documents: int = 10) -> DataFrame:
    """Remove every line whose key stands in ``min_documents`` rows or more.

    Lines are cut at newlines; blank lines never count as common. Returns the
    columns of ``df`` with the remaining lines as its text, then ``n_lines``
    (before) and ``n_dropped``; columns that had these names give way. Each row is
    a document, so a line that two equal rows hold counts twice; a null text is
    one empty line and comes back as an empty text.

    Only hashes of lines are shuffled for counting, one for each distinct line
    of a document. The lines to drop then meet their documents by a key
    of identity and text, so null or repeated identities do no harm.
    """
    first, second, hits = free_names(df, "row_first", "row_second", "dropped_places")
    body = F.coalesce(F.col(text), F.lit(""))
    keys = content_key(body, F.col(identity))
    keyed = df.withColumns({text: body, first: keys[0], second: keys[1]})
    lines = (add_columns(keyed.select(F.col(first).alias("a"), F.col(second).alias("b"),
                                      F.col(text).alias("text")), "text",
                         "h1 array<bigint>, h2 array<bigint>, places array<array<int>>",
                         _hashed_lines)
             .select("a", "b", F.explode(F.arrays_zip("h1", "h2", "places")).alias("line"))
             .select("a", "b", "line.*"))
    common = (lines.groupBy("h1", "h2").count()
              .filter(F.col("count") >= min_documents).drop("count"))
    drops = (lines.join(common, ["h1", "h2"]).groupBy("a", "b")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias(hits)))
    joined = (keyed.join(drops.withColumnsRenamed({"a": first, "b": second}),
                         [first, second], "left").drop(first, second))
    return _without(joined, text, hits)


def _without(df: DataFrame, text: str, hits: str) -> DataFrame:
    """Cut the lines at the places in column ``hits`` out of each text."""
    names = df.columns
    at, places = names.index(text), names.index(hits)
    rest = [i for i, c in enumerate(names)
            if c != hits and c.lower() not in ("n_lines", "n_dropped")]

    def run(batches):
        for batch in batches:
            texts, counts, dropped = [], [], []
            for body, gone in zip(batch.column(at).to_pylist(),
                                  batch.column(places).to_pylist()):
                lines = body.split("\n")
                counts.append(len(lines))
                gone = set(gone or ())
                dropped.append(len(gone))
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone)
                             if gone else body)
            columns = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in rest]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                names=[names[i] for i in rest] + ["n_lines", "n_dropped"])

    ship_package(df.sparkSession)
    schema = df.select(*[F.col(f"`{names[i]}`") for i in rest],
                       F.lit(0).cast("long").alias("n_lines"),
                       F.lit(0).cast("long").alias("n_dropped")).schema
    return df.mapInArrow(run, schema)
