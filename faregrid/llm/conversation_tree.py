"""The tree of shared beginnings of many conversations, and what sharing them saves.

Equal conversations collapse into one weighted sequence with a list of those that end
there. Every beginning of a sequence is a node, known by a hash, so the tree is a few
joins and groupings of narrow rows; texts take no part in them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import content_key, stored

#: Conversation ids are listed in blocks of so many successive numbers.
BLOCK = 4096
#: Tasks among which the children of one node are dealt when they look up their parent.
SALTS = 16
NODE = ["depth", "x", "y"]
PARENT = ["up_depth", "up_x", "up_y"]


def _beginnings(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each beginning of each conversation: its node, its parent and its last text's size.

    A node's hash joins those of its turns, each taken with its position.
    """
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    marks = content_key(*said)
    rows = df.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
        marks[0].alias("one"), marks[1].alias("two"), F.length(said[1]).cast("long").alias("size"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    hashed = (placed.withColumn("x", F.bit_xor(F.xxhash64("depth", "one", "two")).over(so_far))
              .withColumn("y", F.bit_xor(F.xxhash64("two", "depth", "one")).over(so_far)))
    before = lambda c: F.coalesce(F.lag(c).over(order), F.lit(0).cast("long"))
    return hashed.select("conv", *NODE, (F.col("depth") - 1).alias("up_depth"), before("x").alias("up_x"),
                         before("y").alias("up_y"), "size")


def _end_lists(ends: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node, in order.

    Ids arrive in sorted blocks, so a node where very many end needs little memory.
    """
    blocks = (ends.groupBy(*NODE, F.floor(F.col("conv") / BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        node, state = None, None
        names = [*NODE, "ends_sha256"]
        for batch in batches:
            out = []
            for depth, x, y, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, x, y) != node:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (depth, x, y), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=names)

    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(digest, "depth long, x long, y long, ends_sha256 string"))


def prefix_tree(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    A beginning is the first ``depth`` turns, each a role and a text. Members are the
    conversations that start with it. ``conv_id`` is the smallest member and
    ``parent_conv_id`` that of the beginning one turn shorter; ``n_convs`` counts the members,
    ``n_children`` the beginnings one turn longer and ``n_leaves`` those below that none continues.
    ``saved_tokens`` is the text, in code points, that need not be read again if each
    beginning from here on is read once. ``ends_sha256`` is a digest of the ids of the
    members that end here, comma-joined in order.

    ``conversations`` may list all ids, so that those without turns are members too. Turns are
    ordered by ``turn``, null first, and equal ones by a hash of what they say; repeated rows
    are turns of their own. Null roles and texts are empty; rows without a
    conversation belong to none and are left out. Without conversations there is no row.
    """
    all_ = stored(_beginnings(df, conversation, turn, role, text), "beginnings")
    zero = F.lit(0).cast("long")
    last = all_.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv")).dropna().distinct()
        last = (ids.join(last, "conv", "full")
                .select("conv", *[F.coalesce(c, zero).alias(c) for c in NODE]))
    ends = stored(last, "conversation_ends")
    sequences = stored(ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv").alias("conv")),
                       "sequences")
    # One conversation stands for all that are equal; the empty beginning is part of each.
    begun = all_.join(sequences.select("conv", "weight", F.col("depth").alias("full_depth")), "conv")
    begun = begun.unionByName(sequences.select(
        "conv", *[zero.alias(c) for c in NODE], F.lit(-1).cast("long").alias("up_depth"), zero.alias("up_x"),
        zero.alias("up_y"), zero.alias("size"), "weight", F.col("depth").alias("full_depth")))
    begun = stored(begun, "weighted_beginnings")
    continued = begun.filter("depth < full_depth").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv", F.lit(1).alias("leaf"))
    nodes = stored(begun.join(leaves, "conv", "left").groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), *[F.first(c).alias(c) for c in PARENT]), "nodes")
    # A text is read by all members and needed by one; its first member's sequence pays for it.
    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    paid = nodes.select(*NODE, F.col("conv_id").alias("conv"), F.lit(1).alias("paid"))
    saved = (begun.join(paid, [*NODE, "conv"], "left")
             .withColumn("saved", F.sum(F.col("size") * (F.col("weight") - F.coalesce("paid", F.lit(0)))).over(below))
             .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.filter("depth > 0").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
    inner = nodes.join(children.toDF(*NODE, "n_children"), NODE).select(*NODE, "conv_id", "n_children")
    parents = inner.select(*[F.col(c).alias(p) for c, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"),
                           F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (nodes.withColumn("salt", F.pmod(F.xxhash64(*NODE), F.lit(SALTS)).cast("int"))
            .join(parents, [*PARENT, "salt"], "left")
            .join(inner.select(*NODE, "n_children"), NODE, "left")
            .join(saved, NODE).join(_end_lists(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
