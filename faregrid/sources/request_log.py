"""The raw API request log as a source of requests.

Each row of ``api_requests`` is one HTTP request. The log may deliver a row
twice (identical copies share ``request_id``), so every reader keeps one row
per ``request_id``. Request parameters live in ``body`` as JSON text; a field
that is absent, null, blank or unparseable is missing (null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import blank_to_null, col

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id. Copies are identical, so any copy is right.

    The deduplication aggregates partially before the shuffle, so a burst of
    copies costs one shuffled row per map task.
    """
    return log.dropDuplicates(["request_id"])


def requests_at(log: DataFrame, path: str | None = None, *, method: str | None = None,
                prefix: str | None = None, pattern: str | None = None,
                dedupe: bool = True) -> DataFrame:
    """Requests to one endpoint, one row per request_id.

    ``path`` matches exactly, ``prefix`` and ``pattern`` (a full-path regular
    expression) select endpoints with ids in the path. Equality and prefix
    filters reach the Parquet scan; the filter runs before deduplication so
    only matching rows are shuffled. A stream that was already deduplicated
    within its watermark passes ``dedupe=False``.
    """
    cond = F.lit(True)
    if method is not None:
        cond = cond & (F.col("method") == method)
    if path is not None:
        cond = cond & (F.col("path") == path)
    if prefix is not None:
        cond = cond & F.col("path").startswith(prefix)
    if pattern is not None:
        cond = cond & F.col("path").rlike(pattern)
    selected = log.filter(cond)
    return distinct_requests(selected) if dedupe else selected


def with_body_fields(df: DataFrame, *names: str) -> DataFrame:
    """Add one string column per body field (parsed once per row)."""
    if not names:
        return df
    parsed = [f"__f{i}" for i in range(len(names))]
    out = df.select("*", F.json_tuple(F.col("body"), *names).alias(*parsed))
    return out.select(*df.columns, *[blank_to_null(F.col(p)).alias(n)
                                     for p, n in zip(parsed, names)])


def as_long(c) -> Column:
    """A whole-number field, null when it does not parse."""
    s = F.trim(col(c))
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("long"))


def as_money(c) -> Column:
    return F.trim(col(c)).try_cast("decimal(12,2)")


def as_date(c) -> Column:
    """A ``YYYY-MM-DD`` field, null when it does not parse."""
    s = F.trim(col(c))
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def path_id(pattern: str) -> Column:
    """The id captured by group 1 of ``pattern`` in the path, as a long."""
    return as_long(F.regexp_extract(F.col("path"), pattern, 1))
