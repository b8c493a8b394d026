"""Prepare a document corpus for training, stage by stage.

Each stage reads what the one before it wrote under the folder that
spark.checkpoint.dir names, so a lost executor never undoes a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import benchmark_leaks, byte_tokens, language, line_dedup, near_duplicates
from faregrid.llm.frames import stored, table
from faregrid.llm.queries import held_out, rank_file


def _aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The text and needed columns, with all others put aside in one, so that no new name meets theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("aside"), "text", *needed)


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, each in its place."""
    return rows.select(*[F.col("text") if c == "text" else F.col("aside")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the known languages.

    Null and empty texts go. Repeated rows and all columns stay as they are.
    """
    models = language.learn(docs.filter(~held_out()))
    return _back(language.identify(_aside(docs), models).filter("accepted"), docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share.

    Every document stays, though its text may become empty; a null text becomes empty too.
    """
    return _back(line_dedup.drop_common_lines(_aside(docs, "doc_id")), docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the lowest id.

    Of repeated rows one stays. Texts without words are alike only if they are equal.
    """
    classed = near_duplicates.near_duplicate_classes(_aside(docs, "doc_id"), keep_text=True)
    return _back(classed.filter("first_of_class"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items; null and empty texts contain none."""
    return _back(benchmark_leaks.drop_leaks(_aside(docs), table(spark, sf_dir, "benchmark")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document as ``ids``, in place of a column of that name."""
    return byte_tokens.encode(docs, rank_file())


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_common_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
