"""Tests for mixing and sharding, using invariants and a row-by-row replay of the queue. All texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from cartcast.llm.mixing import TokenBudget, WeightedMixture, assign_round_robin_weights
from cartcast.llm.sharding import interleave_into_shards
from cartcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(16)
    doc_counts = {"Web": 600, "books": 200, "tiny": 3, "é": 40, None: 158}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * rng.randint(1, 30), None, source)
        for doc_id, source in enumerate(sources)
    ]


def expected_token_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate tokens by weight, capping each source at three times its size and recursively redistributing the excess."""
    targets = {
        source: budget * weights[source] / sum(weights[name] for name in sizes)
        for source in sizes
    }
    capped_targets = {
        source: 3.0 * sizes[source]
        for source in sizes
        if targets[source] > 3 * sizes[source]
    }
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return (
        capped_targets
        | expected_token_targets(
            uncapped_sizes, weights, budget - sum(capped_targets.values())
        )
        if capped_targets
        else targets
    )


def assert_balanced_shards(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots_by_shard[shard]) for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        len(rows) // num_shards + 1,
    }


def test_sharding_preserves_source_proportions_in_every_window(spark, configure):
    rows = make_skewed_corpus()
    result = interleave_into_shards(documents(spark, rows), 8).collect()
    assert_balanced_shards(result, 8)
    assert sorted(row[:4] for row in result) == rows and result == sorted(
        result, key=lambda row: (row.shard, row.slot)
    )
    for start in range(0, 900, 25):
        window_counts = Counter(row.source for row in result[start : start + 100])
        assert all(
            abs(window_counts[source] - count / 10) <= 2
            for source, count in Counter(row[3] for row in rows).items()
        )

    configure(NO_COALESCE_CONF)
    assert (
        interleave_into_shards(documents(spark, rows[::-1], partitions=5), 8).collect()
        == result
    )
    reseeded = interleave_into_shards(documents(spark, rows), 8, seed=1).collect()
    assert (
        sum(left.doc_id == right.doc_id for left, right in zip(reseeded, result)) < 30
    )


def test_sharding_handles_edge_case_rows(spark):
    rows = [(None, None)] * 9000
    rows += [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, None, "a"),
        (2, "long " * 400_000),
    ]
    result = interleave_into_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "Slot"), 7
    ).collect()
    assert_balanced_shards(result, 7)
    assert conflicting_columns_preserved(result) and Counter(
        row[:3] for row in result
    ) == Counter((*row, None)[:3] for row in rows)
    assert_balanced_shards(
        interleave_into_shards(documents(spark, rows[-3:]), 8).collect(), 8
    )
    assert interleave_into_shards(documents(spark, []), 8).collect() == []


def test_mixture_follows_weighted_fair_queuing_up_to_token_budget(
    spark, frame, configure
):
    rows = make_skewed_corpus()
    weights = {"Web": 1.0, "books": 2.5, "tiny": 3.0, "é": 0.6, None: 1.0}
    mixture = WeightedMixture(
        documents(spark, rows), frame(WEIGHTS_SCHEMA, weights.items())
    )
    sizes = Counter()
    emitted_tokens = Counter()
    virtual_time = 0
    for row in rows:
        sizes[row[3]] += len(words(row[1]))
    queue = mixture.documents(with_order=True).orderBy("offset").collect()
    for row in queue:
        assert (row.offset, row.epoch) == (
            emitted_tokens.total(),
            emitted_tokens[row.source] // sizes[row.source],
        )
        emitted_tokens[row.source] += len(words(row.text))
        assert emitted_tokens[row.source] / weights[row.source] >= virtual_time
        virtual_time = emitted_tokens[row.source] / weights[row.source]
    assert (
        len({(row.doc_id, row.epoch) for row in queue}) == len(queue)
        and 0 <= sizes.total() - emitted_tokens.total() < 30
    )

    targets = expected_token_targets(sizes, weights, sizes.total())
    sample_counts = Counter(row.doc_id for row in queue)
    assert emitted_tokens["tiny"] == 3 * sizes["tiny"] and all(
        abs(emitted_tokens[source] - targets[source]) < 60 for source in sizes
    )
    expected = [
        (
            doc_id,
            len(words(text)),
            sizes[source],
            targets[source],
            sample_counts[doc_id] * len(words(text)),
        )
        for doc_id, text, _, source in rows
    ]
    configure(NO_COALESCE_CONF)
    repartitioned_mixture = WeightedMixture(
        documents(spark, rows[::-1], partitions=5),
        frame(WEIGHTS_SCHEMA, weights.items()),
    )
    assert_same_rows(
        repartitioned_mixture.report()
        .select("doc_id", "size", "source_size", "target", "taken")
        .collect(),
        expected,
    )


def test_mixing_handles_edge_case_rows_when_budget_exceeds_available_tokens(
    spark, frame
):
    rows = [(1, "a b", None, "x"), (1, "a b", None, "x"), (None, "w " * 300_000)]
    rows += [(2, None, None, "x"), (3, " ", None, "y")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, "c", None, "zero"), (5, "d", None, "absent")]),
        "size",
        "taken",
    )
    weights_df = frame(
        WEIGHTS_SCHEMA,
        [
            ("x", 1.0),
            ("x", 1.0),
            (None, 1.0),
            ("y", 1.0),
            ("zero", 0.0),
            ("unused", None),
        ],
    )
    mixture = WeightedMixture(docs_df, weights_df, TokenBudget(share=5, epochs=2))
    report = mixture.report().collect()
    expected = [(1, 8.0, 4), (1, 8.0, 4), (None, 600_000.0, 600_000), (2, 8.0, 0)]
    expected += [(3, 0.0, 0), (4, 0.0, 0), (5, 0.0, 0)]
    assert_same_rows([(row.doc_id, row.target, row.taken) for row in report], expected)
    assert (
        conflicting_columns_preserved(report)
        and mixture.documents().columns == docs_df.columns
    )
    assert Counter(row.doc_id for row in mixture.documents().collect()) == {
        1: 4,
        None: 2,
    }


def test_round_robin_weights_follow_code_point_order_and_handle_empty_input(spark):
    weights_df = assign_round_robin_weights(
        documents(spark, make_skewed_corpus()), (1, 2, 3)
    )
    assert dict(weights_df.collect()) == {
        "Web": 1,
        "books": 2,
        "tiny": 3,
        "é": 1,
        None: 2,
    }
    empty_df = documents(spark, [])
    assert (
        WeightedMixture(empty_df, assign_round_robin_weights(empty_df, (1, 2, 3)))
        .report()
        .collect()
        == []
    )
