"""Turn reply trees into conversations for training.

Every message knows its parent.  Joining the table of ancestors with itself
doubles the distance it spans, so a tree of depth d takes log2(d) joins to give
each leaf its root and the score of its path.  The best branches of each tree
are then expanded with the same tables and formatted, one conversation each.

Only built-in column expressions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.sources.tables import scratch_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# what follows the opening character of a control string, in this template and in other common ones
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash behind the opening character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _ancestors(messages: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... steps up, and its whole path's top, score and length."""
    spark = messages.sparkSession
    most = messages.count()
    spans = messages.select(
        "message", F.col("parent").alias("up"), F.col("message").alias("top"), "score", F.lit(1).alias("steps")
    )
    tables = []
    while True:
        path = f"{folder}/up-{len(tables)}"
        spans.write.parquet(path)
        spans = spark.read.parquet(path)
        going = spans.where(F.col("up").isNotNull())
        if 2 ** len(tables) > most or going.isEmpty():
            # what still has something above after that many steps answers itself in a circle
            return tables, spans.where(F.col("up").isNull())
        tables.append(going.select("message", "up"))
        above = spans.select(
            F.col("message").alias("up"),
            F.col("up").alias("next"),
            F.col("top").alias("next_top"),
            F.col("score").alias("next_score"),
            F.col("steps").alias("next_steps"),
        )
        longer = going.join(above, "up").select(
            "message",
            F.col("next").alias("up"),
            F.col("next_top").alias("top"),
            (F.col("score") + F.col("next_score")).alias("score"),
            (F.col("steps") + F.col("next_steps")).alias("steps"),
        )
        spans = longer.unionByName(spans.where(F.col("up").isNull()))


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted conversation for each chosen root-to-leaf path.

    ``messages`` has message, parent (null at the root), role, text and score.
    ``branches`` is the number of paths to keep per tree, best mean score
    first, equal ones by the leaf's id; None keeps all.

    Returns root, leaf, score, n_turns, text and ``loss``, the (start, length)
    in characters of each assistant text.  Null role or text is empty and a
    null score 0.  Rows without a message id are left out; of rows that repeat
    one, the smallest counts.  A message whose parent is missing is a root;
    messages that answer each other in a circle have no root and no path.
    """
    spark = messages.sparkSession
    folder = scratch_path(spark, "reply-trees")
    fields = F.struct(
        "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    unique = messages.where("message IS NOT NULL").groupBy("message").agg(F.min(fields).alias("m"))
    unique.select("message", "m.*").write.parquet(f"{folder}/messages")
    messages = spark.read.parquet(f"{folder}/messages")
    present = messages.select(F.col("message").alias("parent"), F.lit(True).alias("present"))
    replies = messages.where("parent IS NOT NULL").select("message", "parent", "score").join(present, "parent", "left")
    replies = replies.withColumn("parent", F.when(F.col("present"), F.col("parent"))).drop("present")
    roots = messages.where("parent IS NULL").select("message", "parent", "score")
    tables, paths = _ancestors(roots.unionByName(replies), folder)

    answered = messages.select(F.col("parent").alias("message"))
    leaves = paths.join(answered, "message", "left_anti").withColumn("score", F.col("score") / F.col("steps"))
    if branches is not None:
        best = Window.partitionBy("top").orderBy(F.desc("score"), "message")
        leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("rank")
    on_path = leaves.select(
        F.col("top").alias("root"), F.col("message").alias("leaf"), "score", "message", F.col("steps").alias("place")
    )
    for k, table in enumerate(tables):
        here = F.struct("message", "place")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("place") - 2**k).alias("place")))
        both = on_path.join(table, "message", "left").select("root", "leaf", "score", F.explode(F.array(here, above)).alias("m"))
        on_path = both.where("m IS NOT NULL").select("root", "leaf", "score", "m.*")

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    turns = on_path.join(messages.select("message", "role", "text"), "message").withColumns({"head": head, "body": body})
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END)))
    earlier = Window.partitionBy("root", "leaf", "score").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").alias("length")))
    turns = turns.withColumn("span", span)
    formatted = turns.groupBy("root", "leaf", "score").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("turns")
    )
    return formatted.select(
        "root",
        "leaf",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("text"),
        F.filter("turns.span", lambda x: x.isNotNull()).alias("loss"),
    )


def parse_turns(text: Column) -> Column:
    """Turns (role, text) of a formatted conversation, as they were before formatting."""
    pieces = F.slice(F.split(text, r"<\|turn\|>", -1), F.lit(2), F.length(text))
    parts = F.transform(pieces, lambda x: F.split(x, r"<\|(?:text|end)\|>", -1))
    return F.transform(parts, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def masked_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, end to end, as it was before formatting."""
    spans = F.transform(loss, lambda x: unescape(F.substr(text, (x["start"] + 1).cast("int"), x["length"])))
    return F.array_join(spans, "")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees with one branch: each turn answers the one before.

    Turns with equal numbers follow each other by role and text, repeated rows
    included.  A null conv_id is a conversation too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    placed = conversations.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order))
    return placed.select(
        F.concat_ws("/", name, "place").alias("message"),
        F.when(F.col("place") > 1, F.concat_ws("/", name, F.col("place") - 1)).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, write them, and digest what is read back."""
    spark = conversations.sparkSession
    folder = scratch_path(spark, "conversations")
    format_trees(conversation_messages(conversations)).write.parquet(folder)
    written = spark.read.parquet(folder).withColumns(
        {"turns": parse_turns(F.col("text")), "learned": masked_text(F.col("text"), F.col("loss"))}
    )
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return written.select(
        F.expr("try_cast(substring_index(root, '/', 1) AS bigint)").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
