"""Formatting reply trees as training conversations.

Messages that answer one another form trees.  Self-joins that double their
reach find every message's way to its root and the score of that way; the best
branches of a tree are chosen, and the messages on each chosen way from root to
leaf become one text, with the parts to learn from marked.

Template: ``<turn>role<says>text</turn>`` and a line end per message.  Where a
role or text itself holds a control string, a backslash is put behind its
``<`` (one more, if there are some already), so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcadastre.session import staged

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*(?:/?turn|says)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*(?:/?turn|says)>)", "<$1")


def _climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and score of the way from every message to its root, and the jumps used.

    Jump k leads 2**k messages up.  Messages whose way never ends (replies in a
    circle) are left out.
    """
    links = messages.select("tree", "message", F.col("parent").alias("up"),
                            F.col("score").alias("total"), F.lit(1).alias("depth"))
    known = messages.select("tree", F.col("message").alias("up"), F.lit(True).alias("known"))
    # roots have nothing to look up and stay out of all joins
    answers = (links.where("up is not null").join(known, ["tree", "up"], "left")
               .withColumn("up", F.when(F.col("known"), F.col("up"))).drop("known"))
    state = staged(links.where("up is null").unionByName(answers), "reply-jumps")
    jumps, open_before = [], None
    while True:
        still_open = state.where("up is not null").count()
        if still_open == 0 or still_open == open_before:
            return state.where("up is null").select("tree", "message", "total", "depth"), jumps
        jumps.append(state.where("up is not null").select("tree", "message", "up"))
        open_before = still_open
        above = state.select("tree", F.col("message").alias("up"), F.col("up").alias("next_up"),
                             F.col("total").alias("more"), F.col("depth").alias("further"))
        jumped = state.where("up is not null").join(above, ["tree", "up"]).select(
            "tree", "message", F.col("next_up").alias("up"),
            (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("further")).alias("depth"))
        state = staged(state.where("up is null").unionByName(jumped), "reply-jumps")


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the best ways from root to leaf.

    ``messages`` has tree, message (unique in its tree), parent (null or
    unknown: a root) and score.  A branch is ranked by the mean score of its
    messages, then by the smaller leaf.  Returns tree, leaf, message and
    position (from 1, the root).
    """
    ways, jumps = _climb(messages)
    answered = messages.select("tree", F.col("parent").alias("message")).where("message is not null")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(
        (F.col("total") / F.col("depth")).desc_nulls_last(), "message"))
    leaves = (ways.join(answered, ["tree", "message"], "left_anti")
              .withColumn("rank", rank).where(F.col("rank") <= per_tree))
    path = leaves.select("tree", F.col("message").alias("leaf"), "message")
    for jump in jumps:
        higher = path.join(jump, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"))
        path = staged(path.unionByName(higher), "reply-paths")
    return (path.join(ways, ["tree", "message"])
            .select("tree", "leaf", "message", F.col("depth").alias("position")))


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One formatted text for every chosen branch.

    ``messages`` also has role and text.  Returns tree, leaf, formatted and
    loss_spans, an array of (start, length) in characters that covers what the
    assistant says, without the control strings.  Null roles and texts count as
    empty.
    """
    turns = (best_branches(messages, per_tree).join(messages, ["tree", "message"])
             .withColumn("head", F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(SAYS)))
             .withColumn("said", escape(F.col("text")))
             .withColumn("piece", F.concat("head", "said", F.lit(CLOSE + "\n"))))
    in_order = Window.partitionBy("tree", "leaf").orderBy("position")
    start = F.sum(F.length("piece")).over(in_order) - F.length("piece") + F.length("head")
    turns = turns.select("tree", "leaf", F.struct(
        "position", "piece", start.alias("start"), F.length("said").cast("long").alias("length"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned")).alias("turn"))
    ordered = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "tree", "leaf", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
        .alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, CLOSE + "\n", -1), lambda piece: piece != "")
    halves = F.transform(pieces, lambda piece: F.split(
        F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece)), SAYS, -1))
    return F.transform(halves, lambda half: F.struct(unescape(half[0]).alias("role"),
                                                     unescape(half[1]).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, without anything between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def as_messages(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: every turn answers the one before."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(by_turn).alias("message"),
        "role", "text", F.lit(0.0).alias("score")).withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and summarise what is read back from the formatted text.

    Turns without conv_id form one conversation.
    """
    # joins find a null again only inside a struct
    messages = staged(as_messages(conversations).withColumn("tree", F.struct(F.col("tree").alias("conv_id"))),
                      "chat-messages")
    texts = (format_branches(messages)
             .withColumn("turns", read_back(F.col("formatted")))
             .withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans"))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        "tree.conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
