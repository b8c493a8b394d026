"""Jobs that apply the text operators to the stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import (benchmark_leaks, byte_tokens, language, line_dedup, model_scores,
                          near_duplicates, personal_data, repeated_passages, secrets, vector_codes)
from faregrid.llm.frames import stored, table

RANKS = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> bytes:
    """The token ranks from a folder, by default the one that TOKENIZER_DIR names."""
    return byte_tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document, with live and widely copied ones counted apart."""
    found = secrets.scan_secrets(table(spark, location, "documents").select("doc_id", "source", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_digest(F.col("secrets")), 256).alias("base_sha256"),
                        _digest(F.col("secrets")).alias("spans"), "n_live", "n_copied")


def encode_documents(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = rank_file()
    ids = byte_tokens.encode(table(spark, location, "documents").select("doc_id", "text"), ranks)
    both = byte_tokens.decode(ids.drop("text"), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = table(spark, location, "documents")
    models = language.learn(docs.filter(~held_out()))
    return (language.identify(docs.select("doc_id", "text"), models)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"))


def near_duplicates_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(
        table(spark, location, "documents").select("doc_id", "text"))


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """How usual each document's word runs are in the corpus."""
    return model_scores.score_documents(table(spark, location, "documents").select("doc_id", "text"))


def drop_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    cut = repeated_passages.drop_repeated_passages(
        table(spark, location, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def drop_lines(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without lines that ten documents share."""
    cut = line_dedup.drop_common_lines(table(spark, location, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """The benchmark items that each document contains."""
    found = benchmark_leaks.find_leaks(table(spark, location, "documents").select("doc_id", "text"),
                                       table(spark, location, "benchmark"))
    return found.select("doc_id", (F.size("leaked_items") > 0).alias("leaked"), "leaked_items")


def find_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data of every document, and the words near it that give it away."""
    found = personal_data.sanitise(table(spark, location, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(_digest(plain), 256).alias("base_sha256"),
                        _digest(F.col("personal")).alias("spans"))


def compress_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """A short code for every embedding, with its error and that of its whole label."""
    coded, books = vector_codes.compress(table(spark, location, "embeddings")
                                         .select("vec_id", "label", "embedding"))
    coded = stored(coded, "codes")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    told = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", digits.alias("code"), "error", "label_error",
                    F.lit(told).alias("codebooks_sha256")))
