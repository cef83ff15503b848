"""Convert conversations to prefix-target fine-tuning examples using only built-in DataFrame functions.

Each turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. To prevent special token injection, every `<|` in the
text is escaped with an extra backslash between its two characters; all other text is unchanged. Roles are URL-encoded
for the same reason.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHARACTERS_PER_TASK = 1 << 22
_MIN_TURNS_PER_SPLIT = 128


def escape(text: ColumnOrName) -> Column:
    """Escape any sequence that could be parsed as a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_examples(
    conversations: DataFrame,
    trained_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
    characters_per_task: int = CHARACTERS_PER_TASK,
) -> DataFrame:
    """Build one example per reply, with conv_id, n_turns, `text` (all turns through the reply), loss_start and loss_end.

    The loss mask covers only the reply, plus its end token if `train_turn_end` is set. It spans the zero-based code
    point range [loss_start, loss_end). With `keep_unanswered`, a conversation that does not end in a reply gets an
    extra example with all its turns and an empty loss mask, so no turn is dropped. `is_whole` flags examples that
    contain the full conversation.

    The input columns are conv_id, turn, role and text. Every row is a turn, including duplicates. Turns are ordered by
    turn (nulls last), role and text. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Each conversation must fit in a single column value, because its last example contains all of it.
    Output size is quadratic in conversation length, so conversations whose examples exceed `characters_per_task` are
    salted across tasks, with the salt in `share`.
    """
    turns = _salt_long_conversations(conversations, characters_per_task)
    rendered = _render_conversations(
        turns, trained_role, train_turn_end, keep_unanswered
    )
    return rendered.select("conv_id", "share", "text", F.inline("cuts")).selectExpr(
        "conv_id",
        "n_turns",
        "left(text, turn_end) AS text",
        "loss_start",
        "loss_end",
        "is_whole",
        "share",
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a rendered conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END) + r"\n"), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Parse the examples and compute checksums per conv_id, for auditing a formatted dataset against its source.

    n_turns and turns_sha256 cover the role and text lines of the full-conversation example. loss_chars and loss_sha256
    cover the trainable text of all examples in order. formatted_chars is the total length of the examples.
    """
    turns = with_column_evaluated_once(
        examples, "turns", F.when(F.col("is_whole"), parse_turns("text"))
    )
    lines = F.expr(
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    )
    summary = F.struct(
        F.array_size("turns").cast("long").alias("turns"),
        F.sha2(lines, 256).alias("digest"),
        F.struct("n_turns", extract_trainable_text().alias("trained")).alias("reply"),
        F.length("text").alias("characters"),
    )
    # Summarize each example first to keep its full text out of the aggregation.
    summaries = with_column_evaluated_once(turns, "summary", summary).select(
        "conv_id", "share", "summary.*"
    )
    aggs = [
        F.expr(expr)
        for expr in (
            "max(turns) turns",
            "max(digest) digest",
            "sum(characters) characters",
        )
    ]
    per_salt = summaries.groupBy("conv_id", "share").agg(
        *aggs, F.collect_list("reply").alias("replies")
    )
    # Only replies from salted conversations need a second shuffle.
    unsalted_loss = F.max(F.when(F.isnull("share"), _loss_digest(F.col("replies"))))
    salted_loss = _loss_digest(
        F.flatten(F.collect_list(F.when(F.isnotnull("share"), F.col("replies"))))
    )
    return (
        per_salt.groupBy("conv_id")
        .agg(*aggs, F.coalesce(unsalted_loss, salted_loss).alias("loss"))
        .selectExpr(
            "conv_id",
            "turns AS n_turns",
            "digest AS turns_sha256",
            "loss.*",
            "characters AS formatted_chars",
        )
    )


def _loss_digest(replies: Column) -> Column:
    text = F.array_join(F.sort_array(replies)["trained"], "")
    return F.struct(
        F.length(text).cast("long").alias("loss_chars"),
        F.sha2(text, 256).alias("loss_sha256"),
    )


def _salt_long_conversations(
    conversations: DataFrame, characters_per_task: int
) -> DataFrame:
    """Replicate long conversations once per salt (`share`, from 1 to `shares`). Both columns are null if unsalted."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = conversations.select("conv_id", "turn", role, text)
    # Size estimate: every other turn is a reply, and its example contains half the conversation on average.
    salts_by_size = F.count("*") * F.sum(F.length("text")) / (4 * characters_per_task)
    num_salts = F.ceil(
        F.least(salts_by_size, F.count("*") / _MIN_TURNS_PER_SPLIT)
    ).alias("shares")
    long_convs = broadcast_if_small(
        turns.groupBy("conv_id").agg(num_salts).filter("shares > 1")
    )
    return join_null_safe(turns, long_convs, ["conv_id"], "left").selectExpr(
        "*", "explode_outer(sequence(1, shares)) share"
    )


def _render_conversations(
    turns: DataFrame, trained_role: str, train_turn_end: bool, keep_unanswered: bool
) -> DataFrame:
    """Return the full rendered `text` and the example boundaries (`cuts`) for each conversation and salt."""
    turn_window = Window.partitionBy("conv_id", "share").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    numbered = turns.withColumns(
        {
            "n_turns": F.row_number().over(turn_window).cast("long"),
            "is_whole": F.isnull(F.lead("role").over(turn_window)),
        }
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    footer = TURN_END + "\n"
    turns = numbered.withColumn(
        "formatted", F.concat(header, escape("text"), F.lit(footer))
    ).withColumn(
        "turn_end",
        F.sum(F.length("formatted")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    is_reply = F.col("role") == trained_role
    loss_end = F.col("turn_end") - len("\n" if train_turn_end else footer)
    loss_start = F.when(
        is_reply, F.col("turn_end") - F.length("formatted") + F.length(header)
    ).otherwise(loss_end)
    boundary = F.struct(
        "n_turns",
        "turn_end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    ends_example = is_reply | F.col("is_whole") & F.lit(keep_unanswered)
    matches_salt = F.expr("share IS NULL OR n_turns DIV 2 % shares + 1 = share")
    return turns.groupBy("conv_id", "share").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))["formatted"],
            "",
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(ends_example & matches_salt, boundary))
        ).alias("cuts"),
    )
