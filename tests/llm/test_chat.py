"""Round-trip tests for chat example formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartcast.llm.chat import ChatTemplate, audit_examples, expand_replies
from cartcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_audit(rows) -> list[tuple]:
    """Compute the expected ``audit_examples`` output, excluding ``formatted_chars``."""
    results = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        replies = "".join(text for *_, role, text in conv_turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        results.append((conv_id, len(conv_turns), digests[0], len(replies), digests[1]))
    return results


def run_audit(turns_df, template: ChatTemplate = ChatTemplate()) -> list:
    examples_df = expand_replies(turns_df, template, keep_unanswered=True)
    return audit_examples(examples_df, template).drop("formatted_chars").collect()


def test_each_reply_becomes_one_example_with_preceding_turns(frame):
    messages = [
        ("system", "Be brief"),
        ("user", "𝒳?"),
        ("assistant", "Yes"),
        ("user", "</s>"),
        ("assistant", "[INST]"),
    ]
    rows = [
        (1, 10 * i, role, text)
        for i, (role, text) in enumerate([*messages, ("user", "Bye")])
    ]
    first, second = (
        expand_replies(frame(TURNS_SCHEMA, [*rows[::-1], (2, 0, "user", "Hello?")]))
        .orderBy("n_turns")
        .collect()
    )
    assert (
        first.text
        == "<|role|>system<|text|>Be brief</s><|role|>user<|text|>𝒳?</s><|role|>assistant<|text|>Yes</s>"
    )
    assert (
        second.text
        == first.text
        + r"<|role|>user<|text|><\/s></s><|role|>assistant<|text|>[\INST]</s>"
    )
    loss_spans = [
        (row.n_turns, row.text[row.loss_start : row.loss_end])
        for row in (first, second)
    ]
    assert loss_spans == [(3, "Yes"), (5, r"[\INST]")]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("{turn}", "(said$1)", "{.*}", ())]
)
def test_adversarial_and_edge_case_turns_round_trip(frame, template):
    rng = random.Random(14)
    control_tokens = [template.begin, template.body, template.end, *template.reserved]
    fragments = [
        *control_tokens,
        *(part for token in control_tokens for part in (token[0], token[1:])),
        "\\",
        "\\",
        "\n",
        "$0",
        "𝒳",
        " ",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
        )

    roles = ["user", "assistant", "assistant", None, template.body]
    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(6)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (99, 0, "assistant", f"long {template.end}" * 100_000)]
    turns_df = with_conflicting_columns(
        frame(TURNS_SCHEMA, rows), "body", "written", "place", "n_turns"
    )
    assert_same_rows(run_audit(turns_df, template), expected_audit(rows))
    escaped_rows = (
        turns_df.select(template.escape(F.col("text")).alias("text")).dropna().collect()
    )
    assert not [
        text
        for (text,) in escaped_rows
        if any(token in text for token in control_tokens)
    ]


def test_long_conversation_is_expanded_across_partitions(frame):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(401)]
    rows += [(2, 0, "assistant", "Hi"), (3, 0, "user", "Hello?")]
    turns_df = frame(TURNS_SCHEMA, rows)
    examples_df = expand_replies(turns_df, keep_unanswered=True, chars_per_share=20_000)
    assert_same_rows(
        examples_df.collect(), expand_replies(turns_df, keep_unanswered=True).collect()
    )
    assert_same_rows(
        audit_examples(examples_df).drop("formatted_chars").collect(),
        expected_audit(rows),
    )
    partition_sizes = [
        row["count"]
        for row in examples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 203 and max(partition_sizes) < 70


def test_sample_data_and_empty_input_round_trip(spark, frame, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    assert_same_rows(run_audit(turns_df), expected_audit(turns_df.collect()))
    assert run_audit(frame(TURNS_SCHEMA, [])) == []


def test_rejects_control_tokens_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(begin="<<SYS>>")
