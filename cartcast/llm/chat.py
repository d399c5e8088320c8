"""Prefix-target expansion: one training example per assistant turn, with all earlier turns as its context."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.session import get_parallelism

ASSISTANT = "assistant"

# A conversation's examples are split into chunks of about this many characters.
CHARS_PER_CHUNK = 2**26


@dataclass(frozen=True)
class ChatTemplate:
    """Template that serializes a turn as ``begin``, role, ``body``, text, ``end``.

    These markers and the ``reserved`` strings of other templates are escaped inside a role or text by inserting a
    backslash after their first character. An occurrence that already has backslashes there gets one more, so escaping
    is reversible. All other text is left unchanged.
    """

    begin: str = "<|role|>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        suffixes = "".join(control[1:] for control in self._controls)
        if any(
            len(control) < 2 or "\\" in control or control[0] in suffixes
            for control in self._controls
        ):
            raise ValueError(
                "A control string has no backslash, and a first character that none of them has later"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._openings(r"(?=\\*{rest})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(
            text, "(" + self._openings(r"(?=\\+{rest})") + r")\\", "$1"
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into its original turns, as an array of ``(role, text)`` structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = F.split(
                F.replace(formatted_turn, F.lit(self.end)), re.escape(self.body), 2
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.begin)), ""), parse_turn
        )

    def _openings(self, lookahead: str) -> str:
        return "|".join(
            re.escape(token[0]) + lookahead.format(rest=re.escape(token[1:]))
            for token in self._controls
        )


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    chars_per_share: int = CHARS_PER_CHUNK,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into ``(conv_id, n_turns, text, loss_start, loss_end)`` examples.

    Each example contains the first ``n_turns`` turns and ends with an assistant reply. The loss mask covers only that
    reply's text: the code points in ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that ends with
    another role also yields its full text with an empty mask, so that no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input yields no examples.

    The last example contains the whole conversation, so each conversation must fit in one row. Total output size is
    quadratic in conversation length, so the examples of a long conversation are distributed across many tasks.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    escaped_df = turns_df.select("conv_id", "turn", role, text).withColumn(
        "body", template.escape(F.col("text"))
    )
    parts = (
        F.lit(template.begin),
        template.escape(F.col("role")),
        F.lit(template.body),
        "body",
        F.lit(template.end),
    )

    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_struct = F.struct(
        F.row_number().over(window).alias("n_turns"),
        F.sum(F.length("written"))
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        F.when(F.col("role") == ASSISTANT, F.length("body")).alias("trained"),
        "written",
    )
    indexed_df = escaped_df.withColumn("written", F.concat(*parts)).select(
        "conv_id", turn_struct.alias("place")
    )
    grouped_df = indexed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )

    def is_example_end(turn: Column) -> Column:
        return turn["trained"].isNotNull() | (
            F.lit(keep_unanswered) & (turn["n_turns"] == F.size("places"))
        )

    boundaries = F.transform(
        F.filter("places", is_example_end), lambda turn: turn.dropFields("written")
    ).alias("cuts")
    formatted_df = grouped_df.select(
        "conv_id", F.array_join(F.col("places.written"), "").alias("whole"), boundaries
    )
    loss_end = F.col("end") - len(template.end)
    return (
        _split_long_conversations(formatted_df, chars_per_share)
        .select("conv_id", "whole", F.inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            F.left("whole", "end").alias("text"),
            (loss_end - F.zeroifnull("trained")).alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def _split_long_conversations(
    formatted_df: DataFrame, chars_per_share: int
) -> DataFrame:
    """Distribute each long conversation's ``cuts`` round-robin across rows and tasks. Short ones are not shuffled."""
    total_chars = F.aggregate(
        "cuts", F.lit(0).cast("bigint"), lambda acc, boundary: acc + boundary["end"]
    )
    sized_df = formatted_df.withColumn(
        "shares", F.least(F.ceil(total_chars / chars_per_share), F.size("cuts"))
    )
    chunked_df = (
        sized_df.filter("shares > 1")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumn(
            "cuts", F.filter("cuts", lambda _, i: i % F.col("shares") == F.col("share"))
        )
        .repartition(get_parallelism(formatted_df.sparkSession), "conv_id", "share")
    )
    return sized_df.filter("shares = 1").unionByName(chunked_df.drop("share"))


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Rebuild each conversation from its examples and return counts and SHA-256 digests to reconcile with the source.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline. ``loss_sha256`` hashes all text
    covered by the loss masks, unescaped and in order. ``formatted_chars`` is the total length of its examples.
    """
    target = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed_df = examples_df.groupBy("conv_id").agg(
        template.parse(F.max_by("text", "n_turns")).alias("turns"),
        F.sort_array(
            F.collect_list(F.struct("n_turns", template.unescape(target).alias("text")))
        ).alias("targets"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(F.col("targets.text"), "")
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
