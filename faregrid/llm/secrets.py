"""Find credentials in texts and tell live ones from widely copied examples.

A key that many owners hold is a sample from some manual; one that a single
owner holds looks live. Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import free_names, stored

#: The kinds of secrets in the order in which they are listed, and their patterns.
ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6
SPANS = "array<struct<start:int,kind_order:int,kind:string,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: str, order: int) -> Column:
    """All matches as structs; a match starts after the gaps and matches before it."""
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("match"))
    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        value = (F.regexp_extract(piece["match"], pattern, 2) if kind == "assign"
                 else piece["match"])
        match = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"),
                         F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(piece["match"].isNull(), state["out"])
                        .otherwise(F.array_append(state["out"], match)).alias("out"))

    spans = F.aggregate(pieces, start, step, lambda state: state["out"])
    if kind == "assign":
        spans = F.filter(spans, lambda m: F.length(m["value"]) >= MIN_ASSIGNED)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def find_secrets(text: Column) -> Column:
    """The secrets of a text, by start and kind; a null text has none.

    Each has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (assign, access or hex), ``kind_order`` and the secret ``value``.
    """
    body = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(_matches(body, ASSIGN, "assign", 0),
                                 _matches(body, ACCESS, "access", 1),
                                 _matches(body, HEX, "hex", 2)))


def ownership(found: DataFrame, secrets: str, repository: str, owner: str) -> DataFrame:
    """For each hash of a secret value: in how many repositories and owners it stands.

    A repository belongs to one owner; null names count as one name.
    """
    each = found.select(F.explode(secrets).alias("s"), F.col(owner).alias("o"),
                        F.col(repository).alias("r"))
    return (each.select("s.value_hash", "o", "r").distinct()
            .groupBy("value_hash", "o").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value_hash").agg(F.sum("n").alias("n_repositories"),
                                       F.count(F.lit(1)).alias("n_owners")))


def scan_secrets(df: DataFrame, text: str = "text", repository: str = "doc_id",
                 owner: str = "source", max_owners: int = 1) -> DataFrame:
    """Add ``secrets``, ``n_live`` and ``n_copied`` to every row, in place of its text.

    A secret whose value at most ``max_owners`` owners hold counts as live, the
    others as copied examples. Secrets carry no plain value, only its hash. Rows
    without secrets stay, with an empty list. Columns with the new names give way.
    """
    row, = free_names(df, "secret_row")
    kept = [c for c in df.columns if c.lower() not in
            {"secrets", "n_live", "n_copied", text.lower()}]
    helper_owner, helper_repository = free_names(df, "secret_owner", "secret_repository")
    # Only hashes of the values leave the task that finds them.
    hashed = F.transform(find_secrets(F.col(text)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("value_hash")))
    found = stored(df.select(
        *[F.col(f"`{c}`") for c in kept], F.col(owner).alias(helper_owner),
        F.col(repository).alias(helper_repository), hashed.alias("secrets"),
        F.monotonically_increasing_id().alias(row)), "secrets")
    owners = ownership(found, "secrets", helper_repository, helper_owner)
    judged = (found.select(row, F.explode("secrets").alias("s"))
              .select(row, "s.value_hash")
              .join(owners, "value_hash").groupBy(row)
              .agg(F.count_if(F.col("n_owners") <= max_owners).alias("n_live"),
                   F.count_if(F.col("n_owners") > max_owners).alias("n_copied")))
    return (found.join(judged, row, "left")
            .select(*[F.col(f"`{c}`") for c in kept], "secrets",
                    F.coalesce("n_live", F.lit(0)).alias("n_live"),
                    F.coalesce("n_copied", F.lit(0)).alias("n_copied")))
