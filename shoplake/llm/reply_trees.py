"""Reply trees to chat transcripts: pick the best branches and format each as one conversation.

Messages name the message that they reply to, so each root-to-leaf path of a
tree is a conversation.  Paths are found by self-joins whose reach doubles each
time: after k joins every message knows its ancestor 2**k steps up, and the
length and score of the branch in between.  A path of a thousand messages takes
ten joins.  Only ids take part; texts are joined to the chosen paths at the end.

A transcript marks each turn as ``<|im_start|>role``, a newline, the text,
``<|im_end|>`` and a newline.  Control strings inside a text get a backslash
after their first character, and those that have backslashes there get one
more, so that no text can forge a turn and reading restores every text.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import new_run_dir, shared_work_dir

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character, < or [, of a control string of common chat templates.
CONTROL_TAIL = r"(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """A text without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def as_messages(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: each row replies to the one before it, by turn.

    Rows with equal turns stand in the order of their role and text.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").alias("tree"), number.alias("message"), "role", "text")
    return rows.withColumns({"parent": F.nullif(F.col("message") - 1, F.lit(0)), "score": F.lit(0.0)})


def _reach_roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Length and score of every message's path from its root, and tables of the ancestor 1, 2, 4 ... steps up.

    ``nodes`` has node, up (null for a root) and score.  Messages that reply to each other in a circle
    have no root; they and the replies to them are left out.
    """
    reach = nodes.select("node", "up", F.lit(1).cast("long").alias("length"), "score").checkpoint()
    total, steps = reach.count(), []
    finished, open_ = reach.filter("up is null"), reach.filter("up is not null")
    while not open_.isEmpty() and 1 << len(steps) <= total:
        steps.append(open_.select("node", "up"))
        above = finished.unionByName(open_).select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("length").alias("_length"), F.col("score").alias("_score"))
        moved = open_.join(above, "up").select(
            "node", F.col("_up").alias("up"), (F.col("length") + F.col("_length")).alias("length"),
            (F.col("score") + F.col("_score")).alias("score")).checkpoint()
        finished, open_ = finished.unionByName(moved.filter("up is null")), moved.filter("up is not null")
    return finished, steps


def _number_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages under numbers of their own (node), stored; and the links between these numbers with their scores."""
    spark = messages.sparkSession
    path = new_run_dir(spark, "reply-trees")
    (messages.select("tree", "message", "parent", "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    first = (stored.filter("message is not null").groupBy(F.col("tree").alias("_tree"), F.col("message").alias("parent"))
             .agg(F.min("node").alias("up")))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (stored["parent"] == first["parent"])
    return stored, stored.join(first, same, "left").select("node", "up", "score", "tree", "message")


def best_branches(links: DataFrame, branches: int) -> DataFrame:
    """The messages of each tree's best branches: leaf, node, and back, the steps from the leaf up to the node.

    A branch scores the mean of its messages' scores; of equal ones, the longer comes first, then the
    one whose last message has the smaller id.
    """
    roots, steps = _reach_roots(links)
    leaves = (links.select("node", "tree", "message")
              .join(links.select(F.col("up").alias("node")).filter("node is not null").distinct(), "node", "left_anti")
              .join(roots, "node"))
    order = Window.partitionBy("tree").orderBy((F.col("score") / F.col("length")).desc(), F.col("length").desc(), "message", "node")
    path = (leaves.withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches)
            .select(F.col("node").alias("leaf"), "branch", "node", F.lit(0).cast("long").alias("back")))
    # The widest steps come first: they find few messages of each branch, and only the last one finds half of them.
    for k, step in reversed(list(enumerate(steps))):
        both = F.array(F.struct("node", "back"), F.struct(F.col("up").alias("node"), (F.col("back") + (1 << k)).alias("back")))
        path = path.join(step, "node", "left").select(
            "leaf", "branch", F.inline(F.filter(both, lambda m: m.node.isNotNull())))
    return path


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` conversations of each reply tree: tree, branch, n_turns, text and loss_spans.

    ``messages`` needs tree, message (its id), parent (the id that it replies to), role, text and score;
    other columns are ignored.  ``loss_spans`` lists the code points (start, end) of ``text`` that the
    assistant says, from which a model is to learn.  A null role or text is empty, a null score 0.  A
    reply to an unknown message starts a tree's path of its own.  Where messages share an id, all stay and
    replies go to the first one stored.  No messages give no rows.
    """
    shared_work_dir(messages.sparkSession)
    stored, links = _number_messages(messages)
    said = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = (best_branches(links, branches).join(stored.select("node", "tree", "role", "text"), "node")
             .select("tree", "leaf", "branch", "back", F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"),
                     F.length(head).alias("before"), F.length(said).alias("length"), F.concat(head, said, F.lit(END)).alias("turn")))
    from_root = Window.partitionBy("leaf").orderBy(F.col("back").desc())
    start = F.sum(F.length("turn")).over(from_root) - F.length("turn") + F.col("before")
    placed = turns.withColumn("start", start).withColumn(
        "span", F.when(F.col("learn"), F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    return (placed.groupBy("leaf").agg(
                F.any_value("tree").alias("tree"), F.any_value("branch").alias("branch"), F.count("*").alias("n_turns"),
                F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("at"), "turn"))).alias("turns"),
                F.array_sort(F.collect_list("span")).alias("loss_spans"))
            .select("tree", "branch", "n_turns", F.array_join("turns.turn", "").alias("text"), "loss_spans"))


def read_transcripts(transcripts: DataFrame) -> DataFrame:
    """Add to transcripts what they say: turns (role and text) and learned, the texts under ``loss_spans``."""
    marked = F.slice(F.split("text", r"<\|im_start\|>"), 2, 1 << 30)
    role = lambda turn: F.substring_index(turn, "\n", 1)
    turns = F.transform(marked, lambda turn: F.struct(
        F.url_decode(role(turn)).alias("role"),
        unescape(F.substring(turn, F.length(role(turn)) + 2, F.length(turn) - F.length(role(turn)) - 1 - len(END))).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("text"), (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    return transcripts.withColumns({"turns": turns, "learned": learned})
