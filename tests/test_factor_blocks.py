"""Tests for block partitioning of the matrix factorization model."""

from cartcast.plans.recommenders.factors import choose_block_counts


def test_block_counts_limit_customer_factor_fanout_and_product_block_size():
    link_counts = (1, 200_000, 2_500_000, 40_000_000, 1_000_000_000)
    assert [choose_block_counts(num_links) for num_links in link_counts] == [
        (1, 1),
        (3, 3),
        (10, 4),
        (40, 4),
        (200, 50),
    ]
