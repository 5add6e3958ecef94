"""Training conversations from reply trees.

Messages form trees by their parent. Every root-to-leaf path is a possible conversation; paths
are found by self-joins whose reach doubles each time, ranked by the mean score of their
messages, and the best ones of each tree are formatted. A formatted conversation is a list of
segments, each marked as trained on or not; their texts in a row are the whole string.

The template marks a turn as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed. A backslash goes into every ``<|`` inside a text, so no text can end its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.columns import let, stored

START = "<|im_start|>"
END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add one backslash inside each ``<|``, also where backslashes already stand between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_chain(
    turns: DataFrame, thread: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Messages of linear conversations: each turn answers the one before it.

    Turns sort by ``order``, nulls first, then role and text. Null roles and texts are empty.
    """
    rows = turns.select(
        F.col(thread).alias("thread"),
        F.col(order).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("thread").orderBy("turn", "role", "text"))
    return rows.select(
        "thread",
        place.alias("message"),
        F.when(place > 1, place - 1).alias("parent"),
        "role",
        "text",
        F.lit(1.0).alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """``thread, leaf, message, above`` for every message on the path from a leaf to its root.

    ``above`` counts the steps up from the leaf. A message whose parent is null or unknown is
    a root. Parents that form a circle raise an error.
    """
    # Structs compare equal where their nulls agree, so null threads are joined like others.
    here = F.struct("thread", "message")
    nodes = messages.select(here.alias("node"), F.when(F.col("parent").isNotNull(), F.struct("thread", F.col("parent").alias("message"))).alias("up"))
    up = nodes.filter("up is not null").join(nodes.select(F.col("node").alias("up")), "up", "left_semi")
    jump = stored(up.select("node", "up").distinct(), "replies")
    leaves = nodes.join(jump.select(F.col("up").alias("node")), "node", "left_anti").select("node").distinct()
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("above"))
    paths = stored(paths, "paths")
    reach, size = 1, jump.count()
    most = size
    while size:
        if reach > most:
            raise ValueError("replies form a circle")
        higher = paths.join(jump, "node").select("leaf", F.col("up").alias("node"), (F.col("above") + reach).alias("above"))
        paths = stored(paths.union(higher), "paths")
        further = jump.select(F.col("node").alias("from"), F.col("up").alias("node")).join(jump, "node")
        jump = stored(further.select(F.col("from").alias("node"), "up"), "replies")
        reach, size = 2 * reach, jump.count()
    return paths.select("leaf.thread", F.col("leaf.message").alias("leaf"), "node.message", "above")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``thread, leaf, rank, segments`` for the best ``branches`` paths of each thread.

    ``messages`` has ``thread, message, parent, role, text, score``; other columns are ignored.
    Paths rank by mean score, then length, then leaf. ``segments`` holds ``text`` and ``loss``;
    loss is true for exactly the (escaped) texts of assistant turns. Null roles and texts are
    empty; a null score counts as 0.
    """
    key = ["thread", "message"]
    rows = messages.select(*key, "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = reply_paths(rows)
    scores = paths.join(rows.select(F.struct(*key).alias("at"), "score"), F.struct(*key) == F.col("at"))
    best = Window.partitionBy("thread").orderBy(F.desc("mean"), F.desc("n"), "leaf")
    ranked = (
        scores.groupBy("thread", "leaf")
        .agg(F.avg("score").alias("mean"), F.count("*").alias("n"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= branches)
        .select(F.struct("thread", "leaf").alias("path"), "rank")
    )
    chosen = paths.join(ranked, F.struct("thread", "leaf") == F.col("path")).select(
        F.struct(*key).alias("at"), "path", "rank", "above"
    )
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.array(
        F.struct(F.concat(F.lit(START), _escape_role(role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(text).alias("text"), (role == TRAINED_ROLE).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = rows.select(F.struct(*key).alias("at"), turn.alias("turn"))
    return (
        chosen.join(turns, "at")
        .groupBy("path", "rank")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("place"), "turn"))).alias("turns"))
        .select("path.thread", "path.leaf", "rank", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, END.replace("|", r"\|"))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape_role(F.substr(head, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(part, F.length(head) + 2)).alias("text"),
        )

    return let(parts, lambda p: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), turn))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and digest what is read back from the result.

    One row per conversation: its number of turns, hashes of all turns and of the text that is
    trained on, and lengths in characters.
    """
    made = format_conversations(reply_chain(conversations))
    read = made.select(
        F.col("thread").alias("conv_id"), formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained")
    ).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
