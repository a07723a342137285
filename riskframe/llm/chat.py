"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special-token injection, a backslash is
inserted between ``<`` and ``|`` wherever they are separated by zero or more backslashes, and roles are URL-encoded.
Both encodings are reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.documents import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EXAMPLES_PER_BLOCK = 16


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def build_prefix_target_examples(
    turns_df: DataFrame, trainable_role: str = "assistant", keep_tail: bool = False
) -> DataFrame:
    """Build one training example per reply from ``(conv_id, turn, role, text)`` rows, with all prior turns as context.

    Returns ``conv_id``, ``n_turns`` (in the example), ``is_whole`` (no turn follows), ``text``, and the loss mask
    ``[loss_start, loss_end)``: the zero-based code point range of the last reply's text. Turns after the final reply
    contribute no loss; with ``keep_tail`` they are included in one extra example with an empty mask.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as separate turns. A null
    text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input produces no
    examples. Nothing is truncated, so each conversation, like its last example, must fit in one row. Total output size
    is quadratic in conversation length, so examples of long conversations are generated in blocks across tasks.
    """
    transcripts_df = _build_transcripts(turns_df, trainable_role, keep_tail)
    is_long = F.size("targets") > EXAMPLES_PER_BLOCK
    blocks_df = (
        transcripts_df.filter(is_long)
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), F.size("targets"), F.lit(EXAMPLES_PER_BLOCK))
            ),
        )
        .withColumn("targets", F.slice("targets", "first", EXAMPLES_PER_BLOCK))
        .withColumn(
            "transcript", F.left("transcript", F.element_at("targets", -1)["end"])
        )
        .repartition("conv_id", "first")
        .drop("first")
    )
    examples_df = (
        transcripts_df.filter(~is_long)
        .unionByName(blocks_df)
        .select("conv_id", "transcript", F.inline("targets"))
    )
    text = F.left("transcript", "end").alias("text")
    return examples_df.select(
        "conv_id", "n_turns", "is_whole", text, "loss_start", "loss_end"
    )


def _build_transcripts(
    turns_df: DataFrame, trainable_role: str, keep_tail: bool
) -> DataFrame:
    """Build one transcript per conversation, with each example's end offset and loss mask in ``targets``."""
    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    formatted_turn = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "body", F.lit(TURN_END)
    )
    formatted_df = (
        turns_df.select("conv_id", "turn", role, text)
        .withColumn("n_turns", F.row_number().over(turn_window))
        .withColumn("is_whole", F.lead("role").over(turn_window).isNull())
        .withColumn("body", escape(F.col("text")))
        .withColumn("written", formatted_turn)
        .withColumn(
            "end",
            F.sum(F.length("written")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    is_reply = F.col("role") == trainable_role
    loss_end = F.col("end") - len(TURN_END)
    loss_start = loss_end - F.when(is_reply, F.length("body")).otherwise(0)
    target = F.struct(
        "n_turns",
        "is_whole",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    ends_example = is_reply | (F.col("is_whole") & F.lit(keep_tail))
    return formatted_df.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, target))).alias("targets"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into the original ``(role, text)`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_START)), ""), parse_turn
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Summarise examples built with ``keep_tail`` per conversation, to verify that no text is lost or trained on twice.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each role and text, newline-terminated), ``loss_chars``
    and ``loss_sha256`` (over all target text in order), ``formatted_chars`` and ``n_examples``.
    """
    parsed_df = examples_df.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", extract_target_text().alias("text")).alias("trained"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    target_text = F.array_join(F.sort_array(F.collect_list("trained"))["text"], "")
    return parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("trained.text")).alias("loss_chars"),
        F.sha2(target_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
