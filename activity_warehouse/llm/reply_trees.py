"""Conversations formatted from reply trees.

Messages point to the one they answer.  Self-joins over ever longer jumps towards the
root (1, 2, 4, ... messages) list every path from a root to a leaf in few rounds, even
for very long threads.  Paths of a conversation are ranked by their mean score, and each
chosen path becomes one formatted conversation.

The format marks each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A backslash
put into every ``<|`` of roles and texts keeps them from forging marks, and comes out
again when the conversation is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_turns(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each answers the one before.

    Rows are ordered by turn (null first), then role and text, so rows that repeat a turn all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("msg_id"), "role", "text",
                        F.lit(0.0).alias("score")).withColumn(
        "parent_id", F.when(F.col("msg_id") > 1, F.col("msg_id") - 1))


def _jumps(links: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """For k = 0, 1, ...: each message with its ancestor 2**k steps up, where there is one;
    and the messages whose replies run in a circle, if any."""
    steps, size = [links], links.count()
    while size:
        last = steps[-1]
        further = last.join(last.select("conv_id", F.col("msg_id").alias("up"), F.col("up").alias("top")),
                            ["conv_id", "up"]).select("conv_id", "msg_id", F.col("top").alias("up")).checkpoint()
        before, size = size, further.count()
        if size == before:
            return steps, further.select("conv_id", "msg_id")
        steps.append(further)
    return steps[:-1] if len(steps) > 1 else steps, None


def branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best paths of each conversation: conv_id, branch (1: the best) and, for
    each message on them, position, role and text.

    ``messages`` has conv_id, msg_id, parent_id, role, text and score.  Of messages that
    repeat an id, the first by role and text stays; one whose parent is missing is a root;
    those without an id, or that answer each other in a circle, are left out.  A null score
    counts as 0.  Ties go to the longer path, then to the smaller id of its last message.
    """
    spark = messages.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    first = F.min(F.struct("role", "text", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    nodes = messages.where("msg_id is not null").groupBy("conv_id", "msg_id").agg(first.alias("m")).select(
        "conv_id", "msg_id", "m.*")
    ids = nodes.select("conv_id", "msg_id")
    links = nodes.select("conv_id", "msg_id", F.col("parent_id").alias("up")).join(
        ids.withColumnRenamed("msg_id", "up"), ["conv_id", "up"]).select("conv_id", "msg_id", "up").checkpoint()
    steps, circles = _jumps(links)
    leaves = ids.join(links.select("conv_id", F.col("up").alias("msg_id")), ["conv_id", "msg_id"], "left_anti")
    if circles is not None:
        leaves = leaves.join(circles, ["conv_id", "msg_id"], "left_anti")

    on_path = leaves.select("conv_id", F.col("msg_id").alias("leaf"), "msg_id", F.lit(0).cast("long").alias("above"))
    for k, step in enumerate(steps):
        higher = on_path.join(step, ["conv_id", "msg_id"]).select(
            "conv_id", "leaf", F.col("up").alias("msg_id"), (F.col("above") + 2**k).alias("above"))
        on_path = on_path.unionByName(higher).checkpoint()

    told = on_path.join(nodes.select("conv_id", "msg_id", "score"), ["conv_id", "msg_id"])
    rank = Window.partitionBy("conv_id").orderBy(F.desc("mean"), F.desc("length"), "leaf")
    best = told.groupBy("conv_id", "leaf").agg(F.avg("score").alias("mean"), F.count("*").alias("length")).select(
        "conv_id", "leaf", "length", F.row_number().over(rank).alias("branch")).where(F.col("branch") <= keep)
    return on_path.join(best, ["conv_id", "leaf"]).join(
        nodes.select("conv_id", "msg_id", "role", "text"), ["conv_id", "msg_id"]).select(
        "conv_id", "branch", (F.col("length") - F.col("above")).alias("position"), "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation and branch: formatted, and loss_spans, the places (start, length,
    from 0) of the texts to train on.  Null roles and texts count as empty."""
    part = F.struct("position", F.coalesce("role", F.lit("")).alias("role"),
                    escape(F.coalesce("role", F.lit(""))).alias("name"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    rows = turns.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(part)).alias("turns"))
    head = len(START) + len(SEPARATOR)

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + head + F.length(turn["name"])
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        return F.struct((start + F.length(turn["text"]) + len(END)).alias("at"),
                        F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    text = F.transform("turns", lambda t: F.concat(F.lit(START), t["name"], F.lit(SEPARATOR), t["text"], F.lit(END)))
    return rows.select("conv_id", "branch", F.array_join(text, "").alias("formatted"),
                       F.aggregate("turns", empty, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(t, SEPARATOR, -1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The texts to train on, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the format."""
    turns = formatted.withColumns({"turns": read_turns(F.col("formatted")),
                                   "loss": loss_text(F.col("formatted"), F.col("loss_spans"))})
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(joined, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
