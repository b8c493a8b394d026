"""Ingest the raw tables: declared types, one row per logged request, orphan
rows quarantined, clean tables written.

Each clean table is written to its own folder under the output location and
committed by Spark's file commit protocol; a rerun after a stop skips tables
already committed and writes the rest afresh beside any partial folder
(``write_once``), so no row is written twice and nothing is deleted.
``ingested_table`` finds the committed copy of a table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.session import run_folder
from faregrid.sources.request_log import distinct_requests
from faregrid.sources.sinks import committed_copy, write_once
from faregrid.sources.schemas import REFERENCES, TABLE_NAMES
from faregrid.sources.tables import load_table, table_path

def flag_orphans(raw: dict, name: str):
    """(rows with a ``_reason`` that is null for clean rows, deduplicated rows)."""
    df = raw[name]
    deduped = distinct_requests(df) if name == "api_requests" else df
    flagged = deduped.withColumn("_reason", F.lit(None).cast("string"))
    for table, column, parent, key in REFERENCES:
        if table != name:
            continue
        keys = raw[parent].select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        flagged = (flagged.join(keys, F.col(column) == F.col("_k"), "left")
                   .withColumn("_reason", F.coalesce(
                       F.col("_reason"),
                       F.when(F.col(column).isNotNull() & F.col("_hit").isNull(),
                              F.lit(f"{column} not in {parent}"))))
                   .drop("_k", "_hit"))
    return flagged, deduped


def ingest_table(spark: SparkSession, raw: dict, name: str, out: str) -> tuple:
    """Write one clean table and its quarantine; return its row accounting."""
    flagged, deduped = flag_orphans(raw, name)
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_once(spark, flagged.filter(F.col("_reason").isNull()).drop("_reason"),
                   table_path(out, name))
        write_once(spark, flagged.filter(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*deduped.columns)).alias("row")),
            os.path.join(out, "quarantine", name))
        kept = flagged.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col("_reason").isNotNull()).alias("q")).first()
    finally:
        flagged.unpersist()
    read = raw[name].count()
    return (name, read, read - kept.n, kept.q, kept.n - kept.q)


def ingest_tables(spark: SparkSession, location: str, out: str | None = None,
                  parallel: int = 4) -> DataFrame:
    """Write clean tables (and a quarantine per table) under ``out``; return
    one summary row per table. Tables are ingested by concurrent Spark jobs."""
    out = out or run_folder(spark, "ingest_tables")
    raw = {name: load_table(spark, location, name) for name in TABLE_NAMES}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(lambda n: ingest_table(spark, raw, n, out), TABLE_NAMES))
    return spark.createDataFrame(rows, "table_name string, rows_read long, "
                                 "duplicates_dropped long, rows_quarantined long, "
                                 "rows_written long")


def ingested_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read the committed clean copy of ``name`` written under ``out``."""
    return spark.read.parquet(committed_copy(spark, table_path(out, name)))
