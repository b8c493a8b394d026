"""Format conversations for training: one example for every assistant reply.

An example holds all turns before the reply as context, and only the reply is
trainable. Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows < or [ in the control strings of common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    """Put one more backslash inside each control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def reply_examples(df: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row for each assistant turn: its context and the reply to learn.

    Returns ``conv_id``, ``example`` (1, 2, ...), ``context``, ``reply`` (escaped,
    under the loss mask) and ``ending``. The reply's end mark is in ``ending``. In the
    last example of a conversation ``ending`` also holds the turns after the reply,
    so no turn is lost; a conversation without a reply has one row with a null reply.
    Turns are ordered by turn, role and text, null first; repeated rows stay,
    null roles and texts are empty, and null conversations are one conversation.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    turns = df.groupBy(F.col(conversation).alias("conv_id")).agg(
        F.sort_array(F.collect_list(one)).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))
    # Each piece ends where a reply starts or ends, so examples are joined pieces.
    pieces = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("learn"), head(t).alias("head"),
        escape(t["text"]).alias("body")))
    laid = turns.select("conv_id", pieces.alias("p")).select(
        "conv_id", "p", F.filter(F.transform("p", lambda t, i: F.when(t["learn"], i)),
                                 lambda i: i.isNotNull()).alias("replies"))
    each = laid.select("conv_id", "p", F.size("replies").alias("n"),
                       F.posexplode_outer("replies").alias("k", "at"))
    whole = lambda part: F.array_join(F.transform(
        part, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    here = F.element_at("p", F.col("at") + 1)
    after = F.slice("p", F.col("at") + 2, F.size("p"))
    return each.select(
        "conv_id", (F.coalesce("k", F.lit(0)) + 1).alias("example"),
        F.when(F.col("at").isNull(), whole(F.col("p")))
        .otherwise(F.concat(whole(F.slice("p", F.lit(1), F.col("at"))), here["head"]))
        .alias("context"),
        F.when(F.col("at").isNotNull(), here["body"]).alias("reply"),
        F.when(F.col("at").isNull(), F.lit(""))
        .when(F.col("k") == F.col("n") - 1, F.concat(F.lit(END), whole(after)))
        .otherwise(F.lit(END)).alias("ending"),
        (F.coalesce("k", F.lit(0)) + 1 >= F.col("n")).alias("last"))


def read_back(examples: DataFrame) -> DataFrame:
    """The turns and the learnt replies that the examples of a conversation hold.

    Returns ``conv_id``, ``turns`` (array of role and text), ``replies`` (array of
    texts in order) and ``formatted_chars``, the size of all its examples.
    """
    full = F.concat("context", F.coalesce("reply", F.lit("")), "ending")
    grouped = examples.groupBy("conv_id").agg(
        F.array_join(F.collect_list(F.when(F.col("last"), full)), "").alias("full"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(),
                                           F.struct("example", "reply")))).alias("replies"),
        F.sum(F.length(full)).alias("formatted_chars"))
    marked = F.slice(F.split("full", r"<\|turn\|>", -1), F.lit(2), F.length("full") + 1)

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|says\|>|<\|end\|>", -1)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return grouped.select("conv_id", F.transform(marked, turn).alias("turns"),
                          F.transform("replies", lambda r: unescape(r["reply"])).alias("replies"),
                          "formatted_chars")
