"""Converts reply trees into formatted conversations using only built-in Spark functions.

A message has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Each self-join doubles the distance from
a message to its known ancestor (pointer doubling), so a tree of depth d takes log2(d) joins. These yield the length and
score of every root-to-leaf path. The selected paths are then expanded from the same ancestor tables, longest jump
first. The joins carry ids rather than text, and each is materialized. They are keyed by message, so a tree of any size
is distributed across the cluster. Long conversations are distributed too, by numbering and formatting them in parts of
`MAX_TURNS_PER_PART` turns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import chat_template
from hazecast.llm.frames import hint_shuffle_hash, materialize

MESSAGE_KEY = ["tree_id", "message_id"]
BRANCH_COLUMNS = ["tree_id", "leaf_id", "branch_rank", "branch_score"]
MAX_TURNS_PER_PART = 1 << 10


def format_reply_trees(
    messages: DataFrame, max_branches: int | None = 1, unique_ids: bool = False
) -> DataFrame:
    """Format the top `max_branches` branches of each tree as conversations, or all branches if it is None.

    Returns one row per branch with `BRANCH_COLUMNS`, `text` and `loss_spans`. The spans cover the assistant's messages,
    as character offsets with an exclusive end. A branch's score is the mean of its message scores, ignoring null and
    NaN. Unscored branches rank last, and ties go to the smaller leaf id.

    A null role or text is treated as empty. A message whose parent is null or missing is a root. Messages with a null
    tree or message id, or whose ancestors form a cycle, are dropped. Duplicate ids are resolved by keeping the first
    message by parent, role, text and score; set `unique_ids` if there are none, to save a shuffle. Other columns are
    ignored, and an empty input returns no rows. The formatted parts are concatenated without truncation, so each
    conversation must fit in one string. `format_parts` has no such limit.
    """
    parts = materialize(format_parts(messages, max_branches, unique_ids))
    concatenated = _concat_with_loss_spans(
        parts.where("parts > 1"), BRANCH_COLUMNS, order="part"
    )
    return parts.where("parts = 1").select(*concatenated.columns).union(concatenated)


def format_parts(
    messages: DataFrame, max_branches: int | None = 1, unique_ids: bool = False
) -> DataFrame:
    """Format conversations like `format_reply_trees`, but in rows of at most `MAX_TURNS_PER_PART` turns.

    `part` is the zero-based index and `parts` the total count. `loss_spans` are relative to the part's own `text`.
    """
    messages = materialize(
        _clean_messages(messages)
        if unique_ids
        else _deduplicate_messages(_clean_messages(messages))
    )
    turns = select_best_paths(messages, max_branches).join(
        messages.select(*MESSAGE_KEY, "role", "text"), MESSAGE_KEY
    )
    role = F.col("role")
    bos = F.when(F.col("position") == 0, chat_template.BOS_TOKEN).otherwise("")
    prefix = F.concat(bos, chat_template.turn_prefix(role))
    body = chat_template.escape(F.col("text"))
    start = F.length("opener").cast("long")
    loss_span = F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    formatted_turns = turns.withColumns({"opener": prefix, "body": body}).select(
        *BRANCH_COLUMNS,
        "position",
        F.expr(f"position DIV {MAX_TURNS_PER_PART} AS part"),
        F.expr(f"(steps - 1) DIV {MAX_TURNS_PER_PART} + 1 AS parts"),
        F.concat("opener", "body", chat_template.turn_suffix(role)).alias("text"),
        F.when(role == chat_template.ASSISTANT, F.array(loss_span))
        .otherwise(F.array())
        .alias("loss_spans"),
    )
    return _concat_with_loss_spans(
        formatted_turns, [*BRANCH_COLUMNS, "part", "parts"], order="position"
    )


def threads_as_trees(conversations: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear trees of unscored messages with unique ids.

    No rows are dropped. Null turns sort last, and ties are broken by role and text. Rows are sorted within ranges of
    `MAX_TURNS_PER_PART` turn numbers, so the window over a whole conversation only sums the ranges' row counts.
    """
    part = F.expr(f"coalesce(turn DIV {MAX_TURNS_PER_PART}, {2**63 - 1}) AS part")
    turns = conversations.select("conv_id", part, "turn", "role", "text")
    part_key = ["conv_id", "part"]
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        turns.groupBy(part_key)
        .count()
        .select(*part_key, F.sum("count").over(preceding_parts).alias("before"))
        .where("before > 0")
    )
    by_turn = Window.partitionBy(part_key).orderBy(
        "turn", _null_to_empty("role"), _null_to_empty("text")
    )
    message_id = F.coalesce("before", F.lit(0)) + F.row_number().over(by_turn)
    return turns.join(hint_shuffle_hash(offsets), part_key, "left").select(
        F.col("conv_id").alias("tree_id"),
        message_id.alias("message_id"),
        (message_id - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def select_best_paths(messages: DataFrame, max_branches: int | None) -> DataFrame:
    """Return one row per message on each top-ranked path. `messages` must already be deduplicated.

    Rows contain `BRANCH_COLUMNS`, the path length as `steps`, `position` and `message_id`.
    """
    *ancestor_tables, path_totals = _build_ancestor_tables(messages)
    parents = messages.select(
        "tree_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = path_totals.where("target IS NULL").join(parents, MESSAGE_KEY, "left_anti")
    leaves = leaves.withColumns(
        {
            "leaf_id": F.col("message_id"),
            "branch_score": F.try_divide("total", "scored"),
        }
    )
    # Spark also applies the rank limit before the shuffle, so a tree with many leaves does not overload one task.
    by_score = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("branch_score"), "leaf_id"
    )
    ranked = leaves.withColumn("branch_rank", F.row_number().over(by_score))
    top_leaves = (
        ranked
        if max_branches is None
        else ranked.where(F.col("branch_rank") <= max_branches)
    )

    paths = top_leaves.select(
        *BRANCH_COLUMNS, "steps", (F.col("steps") - 1).alias("position"), "message_id"
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        current = F.struct("position", "message_id")
        ancestor = F.struct(
            (F.col("position") - 2**level).alias("position"),
            F.col("target").alias("message_id"),
        )
        paths = paths.join(
            hint_shuffle_hash(ancestor_table.select(*MESSAGE_KEY, "target")),
            MESSAGE_KEY,
        )
        paths = paths.select(
            *BRANCH_COLUMNS, "steps", F.inline(F.array(current, ancestor))
        ).where("position >= 0")
    return paths


def _concat_with_loss_spans(
    df: DataFrame, group_columns: list[str], order: str
) -> DataFrame:
    """Concatenate each group's `text` in order and shift its `loss_spans` to offsets in the result."""
    preceding_rows = (
        Window.partitionBy(group_columns)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = df.withColumn(
        "before", F.coalesce(F.sum(F.length("text")).over(preceding_rows), F.lit(0))
    )
    shifted_spans_sql = "transform(loss_spans, span -> named_struct('start', before + span.start, 'end', before + span.end))"
    return with_offsets.groupBy(group_columns).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct(order, "text")))["text"], ""
        ).alias("text"),
        F.sort_array(F.flatten(F.collect_list(F.expr(shifted_spans_sql)))).alias(
            "loss_spans"
        ),
    )


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def _clean_messages(messages: DataFrame) -> DataFrame:
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    role, text = (_null_to_empty(name).alias(name) for name in ("role", "text"))
    valid_messages = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    return valid_messages.select(
        *MESSAGE_KEY, "parent_id", role, text, score.alias("score")
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    first_content = F.min(F.struct("parent_id", "role", "text", "score")).alias(
        "content"
    )
    return (
        messages.groupBy(MESSAGE_KEY)
        .agg(first_content)
        .select(*MESSAGE_KEY, "content.*")
    )


def _build_ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Build pointer-doubling tables. In table k, `target` is the ancestor 2^k steps up, or null beyond the root.

    `steps`, `total` and `scored` are the message count, score sum and scored-message count along the path from each
    message up to, but not including, its target.
    """
    tables = [
        messages.select(
            *MESSAGE_KEY,
            F.col("parent_id").alias("target"),
            F.lit(1).cast("long").alias("steps"),
            F.coalesce("score", F.lit(0.0)).alias("total"),
            F.col("score").isNotNull().cast("long").alias("scored"),
        )
    ]
    sum_columns = ("steps", "total", "scored")
    prev_unresolved = None
    # Each doubling resolves at least one message while any can still reach a root. The rest lead into cycles.
    while (
        num_unresolved := tables[-1].where("target IS NOT NULL").count()
    ) and num_unresolved != prev_unresolved:
        lower = tables[-1].where("target IS NOT NULL").alias("lower")
        upper = hint_shuffle_hash(tables[-1].alias("upper"))
        joined = lower.join(
            upper,
            F.expr("lower.tree_id = upper.tree_id AND lower.target = upper.message_id"),
            "left",
        )
        doubled = joined.selectExpr(
            "lower.tree_id",
            "lower.message_id",
            "upper.target",
            *(
                f"lower.{name} + coalesce(upper.{name}, 0) AS {name}"
                for name in sum_columns
            ),
        )
        tables.append(materialize(doubled.union(tables[-1].where("target IS NULL"))))
        prev_unresolved = num_unresolved
    return tables
