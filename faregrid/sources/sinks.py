"""Writing results: Parquet snapshots, appended rows with new keys, JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table. Snapshots go to a new folder, so a
    failed run never leaves a half-replaced table behind."""
    df.write.mode(mode).parquet(path)


def append_with_keys(base: DataFrame, new: DataFrame, key: str, order: list) -> DataFrame:
    """Give ``new`` rows increasing surrogate keys above ``max(base.key)``.

    Keys follow ``order`` (which must be unique per row). Numbering uses a
    range-partitioned sort (``sequence_rows``), not a single-task window. The
    current maximum is a scalar subquery.
    Returns only the new rows with the key filled in.
    """
    from faregrid.plans.sequencing import sequence_rows

    top = base.agg(F.coalesce(F.max(key), F.lit(-1))).scalar()
    ranked = sequence_rows(new, order, name="_rank")
    return ranked.withColumn(key, (top + F.col("_rank")).cast("long")).drop("_rank")


def export_json(df: DataFrame, keys: list, path: str, rows_name: str = "rows",
                order: list | None = None, every: DataFrame | None = None) -> None:
    """Write one JSON document per key with its row count and sorted rows.

    ``every`` lists all keys that get a document, also those without rows.
    """
    payload = [c for c in df.columns if c not in keys]
    order = order or payload
    docs = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(F.struct(*order, *[c for c in payload if c not in order])))
        .alias(rows_name))
    if every is not None:
        docs = every.join(docs, keys, "left").withColumns({
            "count": F.coalesce("count", F.lit(0)),
            rows_name: F.coalesce(rows_name, F.array().cast(docs.schema[rows_name].dataType))})
    docs.write.mode("errorifexists").json(path)


def _fs_and_path(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark, path: str) -> bool:
    """A single file, or a folder that Spark wrote completely (it has a ``_SUCCESS`` marker)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    marker = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")[1]
    return not fs.getFileStatus(p).isDirectory() or fs.exists(marker)


def claim_folder(spark, folder: str, job: str) -> None:
    """Take a folder for the results of one job.

    A job that finds another one's tables there would keep them as its own, so it stops.
    An earlier, interrupted run of the same job goes on.
    """
    fs, path = _fs_and_path(spark, folder.rstrip("/"))
    claims = fs.globStatus(_fs_and_path(spark, f"{folder.rstrip('/')}/_written_by_*")[1]) or []
    owners = {claim.getPath().getName().removeprefix("_written_by_") for claim in claims}
    if owners - {job}:
        raise FileExistsError(f"{folder} holds the tables of {sorted(owners - {job})}; {job} needs a folder of its own")
    if not owners:
        fs.mkdirs(path)
        fs.createNewFile(_fs_and_path(spark, f"{folder.rstrip('/')}/_written_by_{job}")[1])


def committed_copy(spark, target: str) -> str | None:
    """The folder holding the committed copy of ``target``: the target
    itself, or a retry folder written beside it; None if there is none."""
    if is_committed(spark, target):
        return target
    fs, pattern = _fs_and_path(spark, target.rstrip("/") + "-retry-*/_SUCCESS")
    found = fs.globStatus(pattern)
    if found:
        base = target.rstrip("/").rsplit("/", 1)[0]
        return sorted(f"{base}/{s.getPath().getParent().getName()}" for s in found)[0]
    return None


def write_once(spark, df: DataFrame, target: str) -> str:
    """Write ``df`` to ``target`` unless a committed copy exists; return the
    folder holding the committed copy.

    Nothing is ever deleted: if an earlier run stopped while writing to
    ``target``, its files are left alone and a fresh copy goes to a new
    ``<target>-retry-<id>`` folder beside it, so readers of the committed copy
    never see a row twice.
    """
    import uuid

    done = committed_copy(spark, target)
    if done is not None:
        return done
    fs, p = _fs_and_path(spark, target)
    path = target if not fs.exists(p) else f"{target.rstrip('/')}-retry-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path
