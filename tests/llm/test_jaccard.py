"""Tests for the Jaccard similarity join and connected components against an all-pairs baseline. All texts are synthetic."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.components import connected_components
from cartcast.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from cartcast.llm.shingles import JaccardSimilarity
from cartcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    apply_random_edits,
    conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def all_links(rows, similarity: JaccardSimilarity) -> dict[tuple[int, int], float]:
    shingle_sets = sorted(
        (doc_id, shingles(text, similarity.words))
        for doc_id, text in rows
        if words(text)
    )
    scores = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(similarity.threshold))
    }


def least_reachable(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = (
            {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
            if min_root != max_root
            else roots
        )
    return roots


def expected_clusters(rows, similarity: JaccardSimilarity) -> list[tuple]:
    component_ids = least_reachable(
        [doc_id for doc_id, _ in rows], all_links(rows, similarity)
    )
    return [
        (doc_id, len(shingles(text, similarity.words)), component_ids[doc_id])
        for doc_id, text in rows
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with near-duplicates above and below any threshold, a chain, a large cluster, a shared passage and edge cases."""
    rng, texts = random.Random(1), []
    for length in (1, 2, 3, 7, 12, 30, 33, 64, 66, 70, 130, 260):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(6)
        ]
    chain_base = random_words(rng, 220)
    cluster_base = random_words(rng, 130)
    passage = random_words(rng, 60)
    texts += [chain_base[start : start + 100] for start in range(0, 120, 4)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.choice([0, 1, 1, 2, 3, 5]))
        for _ in range(90)
    ]
    texts += [passage + random_words(rng, rng.randint(1, 40)) for _ in range(40)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        " \n",
        "A b\tC",
        "a\x0bB  c ",
        "É x y",
        "é x y",
        "a\xa0b c",
        "x " * 500,
        "x " * 9,
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    return list(zip(rng.sample(range(-200, 2000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, block",
    [
        (JaccardSimilarity(3, 0.9), 7),
        (JaccardSimilarity(), 2048),
        (JaccardSimilarity(1, 0.4), 20),
    ],
)
def test_clusters_match_all_pairs_baseline(spark, similarity, block):
    rows = make_edge_case_corpus()
    result = cluster_near_duplicates(
        documents(spark, rows), similarity, block
    ).collect()
    clusters = [(row.doc_id, row.n_shingles, row.component_id) for row in result]
    assert_same_rows(clusters, expected_clusters(rows, similarity))
    assert all(
        row.is_representative == (row.doc_id == row.component_id) for row in result
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = sorted(make_edge_case_corpus())
    similarity = JaccardSimilarity(3, 0.9)
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected_pairs = all_links(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()], similarity
    )
    expected_pairs |= {
        (min_id_by_text[text], doc_id): 1.0
        for doc_id, text in rows
        if words(text) and min_id_by_text[text] != doc_id
    }
    result = find_similar_pairs(
        documents(spark, rows), similarity, texts_per_block=16
    ).collect()
    assert_same_rows(result, [(*pair, score) for pair, score in expected_pairs.items()])


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["0.3", "0.8", "0.9", "1"]),
    st.integers(0, 99),
)
def test_candidate_pruning_keeps_pairs_at_threshold(n_shared, split, threshold, seed):
    n_differing = int(n_shared / Fraction(threshold)) - n_shared
    similarity = JaccardSimilarity(threshold=float(threshold))
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_differing, np.uint64
    )
    n_left_only = int(split * n_differing)
    hash_sets = sorted(
        (np.sort(hashes[: n_left_only + n_shared]), np.sort(hashes[n_left_only:])),
        key=len,
    )
    left_keys, right_keys = (
        {
            (band, key)
            for band, keys in similarity.keys(hash_set)
            for key in keys.tolist()
        }
        for hash_set in hash_sets
    )
    assert left_keys & right_keys
    assert list(similarity.candidates(hash_sets, np.arange(2))) == [(0, 1)]


def test_bitmap_filter_prunes_unrelated_sets_of_equal_size():
    hash_sets = list(
        np.sort(np.random.default_rng(0).integers(0, 2**64, (50, 200), np.uint64))
    )
    assert not list(JaccardSimilarity().candidates(hash_sets, np.arange(50)))


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    long_text = " ".join(random_words(random.Random(2), 200_000))
    rows = [
        (4, "a b"),
        (4, "a b"),
        (None, "A B"),
        (4, "other"),
        (None, "alone"),
        (None, None),
    ]
    rows += [(9, long_text), (8, long_text[9:])]
    docs_df = with_conflicting_columns(documents(spark, rows), "Component_ID")
    result = cluster_near_duplicates(docs_df).collect()
    assert conflicting_columns_preserved(result)
    assert_same_rows(
        [(row.doc_id, row.component_id, row.is_representative) for row in result],
        [
            (4, 4, True),
            (4, 4, False),
            (None, 4, False),
            (4, 4, True),
            (None, None, True),
            (None, None, True),
        ]
        + [(9, 8, False), (8, 8, True)],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df).select("doc_id").collect(),
        [[4], [4], [None], [None], [8]],
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_long_chain_and_star_graph(frame):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1100))]
    result = connected_components(
        frame("root long, row_no long", map(sorted, edges))
    ).collect()
    assert dict(result) == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert len(result) == 399
