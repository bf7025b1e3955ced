"""Chat transcripts from reply trees.

Messages name the message they answer. Self-joins follow these links, twice as
far each time, until every leaf knows its whole path from the root; the paths of
a conversation are ranked by score and each chosen one is written as one text,
with the positions of what the assistant says as the loss mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.session import ensure_checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text):
    """No control string is left in the result: each "<", backslashes, "|" gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text):
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_links(turns: DataFrame) -> DataFrame:
    """Plain conversations as trees: each row answers the one before it, by turn.

    ``turns`` has conv_id, turn, role and text. Null texts and roles are empty,
    a null turn comes first, and rows with the same turn go by role and text.
    Returns conv_id, message, parent, role, text and score (0).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    message = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = rows.select("conv_id", message.alias("message"), "role", "text")
    return rows.select("conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def paths(messages: DataFrame) -> DataFrame:
    """A row for each leaf: conv_id, leaf, and ``path``, its messages from the root on.

    A message whose parent is missing is a root. Links in a circle, and
    replies to them, have no root and no path.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    links = messages.select("conv_id", "message", "parent")
    known = links.select("conv_id", F.col("message").alias("parent"), F.lit(True).alias("known"))
    # ``path`` ends at the message; ``next`` is the message before its first one.
    jumps = links.join(known, ["conv_id", "parent"], "left").select("conv_id", "message", F.when(F.col("known"), F.col("parent")).alias("next"), F.array("message").alias("path")).checkpoint()
    answered = links.select("conv_id", F.col("parent").alias("message")).distinct()
    leaves = jumps.join(answered, ["conv_id", "message"], "left_anti").withColumnRenamed("message", "leaf").checkpoint()
    done = leaves.where("next is null")
    leaves = leaves.where("next is not null")
    nothing = F.array().cast("array<bigint>")
    while leaves.limit(1).count():
        # Only conversations with unfinished paths go on.
        jumps = jumps.join(leaves.select("conv_id").distinct(), "conv_id", "left_semi")
        further = jumps.select("conv_id", F.col("message").alias("next"), F.col("next").alias("beyond"), F.col("path").alias("before"))
        whole = F.concat(F.coalesce("before", nothing), "path").alias("path")
        longer = leaves.join(further, ["conv_id", "next"]).select("conv_id", "leaf", F.col("beyond").alias("next"), whole).checkpoint()
        jumps = jumps.join(further, ["conv_id", "next"], "left").select("conv_id", "message", F.col("beyond").alias("next"), whole).checkpoint()
        done = done.unionByName(longer.where("next is null"))
        leaves = longer.where("next is not null and size(array_distinct(path)) = size(path)")
    return done.select("conv_id", "leaf", "path")


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Writes each path from a root to a leaf as one conversation.

    ``messages`` has conv_id, message (unique in its conversation), parent, role,
    text and score. Paths rank by the sum of their scores, ties by leaf; ``best``
    keeps so many of each conversation, None all. Returns conv_id, leaf, rank,
    ``formatted`` and ``loss``: position (from 1) and length of each assistant text.
    """
    steps = paths(messages).select("conv_id", "leaf", F.posexplode("path").alias("at", "message"))
    own = steps.join(messages.select("conv_id", "message", "role", "text", "score"), ["conv_id", "message"])
    role = F.regexp_replace(F.regexp_replace(escaped("role"), r"\\", r"\\\\"), "\n", r"\\n")
    turn = F.struct("at", role.alias("role"), escaped("text").alias("text"))
    whole = own.groupBy("conv_id", "leaf").agg(F.sum("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    whole = whole.withColumn("rank", rank)
    if best is not None:
        whole = whole.where(F.col("rank") <= best)

    def head(t):
        return F.concat(F.lit(START), t["role"], F.lit("\n"))

    def add(so_far, t):
        begin = so_far["length"] + F.length(head(t))
        mask = F.struct((begin + 1).alias("start"), F.length(t["text"]).alias("length"))
        loss = F.when(t["role"] == "assistant", F.array_append(so_far["loss"], mask)).otherwise(so_far["loss"])
        return F.struct((begin + F.length(t["text"]) + len(END) + 1).alias("length"), loss.alias("loss"))

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END + "\n"))), "")
    return whole.select("conv_id", "leaf", "rank", written.alias("formatted"), F.aggregate("turns", nothing, add)["loss"].alias("loss"))


def read_turns(formatted):
    """The turns (role, text) of a formatted conversation, as they were before."""
    # Texts hold no control string, so each of these ends a turn or begins one.
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")

    def turn(p):
        role = F.regexp_replace(F.substring_index(p, "\n", 1), r"^<\|im_start\|>", "")
        text = F.substr(p, F.length(F.substring_index(p, "\n", 1)) + F.lit(2))
        plain = F.array_join(F.transform(F.split(role, r"\\\\", -1), lambda r: F.replace(r, F.lit(r"\n"), F.lit("\n"))), "\\")
        return F.struct(unescaped(plain).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def read_back(chats: DataFrame) -> DataFrame:
    """What a reader gets from formatted conversations: digests of the turns and of the text under the loss mask."""
    turns = F.array_join(F.transform(read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda m: unescaped(F.substr("formatted", m["start"], m["length"]))), "")
    return chats.select(
        "conv_id", F.size(read_turns("formatted")).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
