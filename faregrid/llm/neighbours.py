"""Walk a table in the order of a key with each row's successor at hand."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.session import ship_package


def map_with_next(df: DataFrame, key: str, text: str, compute: Callable, schema: str,
                  partitions: int | None = None) -> DataFrame:
    """Call ``compute(key, text, next_text, kept)`` for each row, by descending key.

    ``kept`` is what the call for the row before returned beside its output, so
    work on a text can be used twice. After the last row comes the first. Null keys come
    last, null texts are empty, and rows of equal keys are ordered by text.

    Keys are cut into ranges at sampled bounds. The first row of each range is also
    sent to the range before it, so every text is shuffled once and no task sees
    more than its range.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = df.select(F.col(key).cast("long").alias("k"), F.coalesce(text, F.lit("")).alias("t"))
    cuts = sorted(set(rows.select("k").approxQuantile(["k"], [i / n for i in range(1, n)], 0.2 / n)[0]
                      if n > 1 else []))
    bounds = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    # Ranges count from the highest keys; null keys form the last one.
    part = (F.when(F.col("k").isNull(), len(cuts) + 1)
            .otherwise(F.size(F.filter(bounds, lambda c: c > F.col("k")))))
    placed = rows.select("k", "t", part.cast("int").alias("part"))
    heads = {r.part: r.k for r in placed.groupBy("part").agg(F.max("k").alias("k")).collect()}
    order = sorted(heads)
    before = {p: order[i - 1] for i, p in enumerate(order)}
    copies = F.array(F.struct(F.col("part").alias("part"), F.lit(0).alias("extra")))
    if order:
        to = F.create_map(*[F.lit(x) for p in order for x in (p, before[p])])
        top = F.create_map(*[F.lit(x) for p in order
                             for x in (p, heads[p] if heads[p] is not None else 0)])
        is_top = F.col("k").eqNullSafe(F.when(F.col("k").isNotNull(), top[F.col("part")]))
        copies = F.when(is_top, F.array(
            F.struct(F.col("part").alias("part"), F.lit(0).alias("extra")),
            F.struct(to[F.col("part")].alias("part"), F.lit(1).alias("extra")))).otherwise(copies)
    dealt = (placed.select("k", "t", F.explode(copies).alias("c")).select("k", "t", "c.*")
             .repartition(n, "part").sortWithinPartitions("part", "extra", F.desc_nulls_last("k"), "t"))
    names = df.sparkSession.createDataFrame([], schema).columns
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches):
        last, kept, closed = None, None, None
        for batch in batches:
            out = []
            for k, t, p, extra in zip(*(batch.column(c).to_pylist() for c in ("k", "t", "part", "extra"))):
                if closed == p:
                    continue
                if last is not None:
                    row, kept = compute(last[0], last[1], t, kept)
                    out.append(row)
                last = None if extra else (k, t)
                if extra:
                    kept, closed = None, p
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(zip(*out), arrow)], names=names)

    ship_package(spark)
    return dealt.mapInArrow(run, schema)
