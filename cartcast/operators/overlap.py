"""Exact product co-occurrence counts: the number of groups (customers, baskets) containing both products of a pair.

A self-join would emit every pair in every group, millions of rows for one large account. Instead, each group is
stored as one array of product slots per catalogue block. Each task accumulates its arrays into a fixed-size count
matrix, and only those partial sums are shuffled, as one sparse row per product. Group sizes are not capped.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.arrays import flatten_lists, parent_indices, to_lists
from cartcast.operators.product_index import ProductIndex
from cartcast.session import checkpoint, get_parallelism

# Maximum number of rows and columns in a task's count matrix (64 MB).
PRODUCTS_PER_BLOCK = 4096

# Number of group members expanded into pairs at a time, which bounds the size of temporary arrays.
_MEMBERS_PER_STEP = 1024

_ROW_SCHEMA = "slot int, others array<int>, shared array<bigint>"


def cooccurrence_rows(
    members: DataFrame,
    group_cols: Sequence[str],
    index: ProductIndex,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return each product ``slot`` with its co-occurring slots (``others``, itself included) and counts (``shared``).

    ``members`` must have ``product_id`` and non-null ``group_cols``. Duplicates count once, and products
    not in ``index`` are ignored.
    """
    num_slots = max(index.size, 1)
    width = min(block_size, num_slots)
    num_blocks = math.ceil(num_slots / block_size)
    item_sets = (
        members.join(index.table.select("product_id", "slot"), "product_id")
        .groupBy(*group_cols, F.floor(F.col("slot") / width).alias("block"))
        .agg(F.collect_set(F.col("slot") % width).alias("items"))
    )

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch], block: int = 0, other_block: int = 0
    ) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_rows(
            _count_pairs(batches, width), block * width, other_block * width
        )

    def count_block_pair(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return count_cooccurrences(batches, key[0].as_py(), key[1].as_py())

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots, np.int64)
        for batch in batches:
            np.add.at(
                totals, flatten_lists(batch["others"]), flatten_lists(batch["shared"])
            )
        yield _to_sparse_rows(totals[np.newaxis], key[0].as_py(), 0)

    if num_blocks == 1:
        partial_sums = item_sets.select(
            "items", F.col("items").alias("other_items")
        ).mapInArrow(count_cooccurrences, _ROW_SCHEMA)
    else:
        other_item_sets = item_sets.withColumnsRenamed(
            {"block": "other_block", "items": "other_items"}
        )
        num_shards = math.ceil(
            4 * get_parallelism(members.sparkSession) / num_blocks**2
        )
        partial_sums = (
            item_sets.join(other_item_sets, [*group_cols])
            .withColumn("shard", F.pmod(F.xxhash64(*group_cols), F.lit(num_shards)))
            .groupBy("block", "other_block", "shard")
            .applyInArrow(count_block_pair, _ROW_SCHEMA)
        )
    return partial_sums.groupBy("slot").applyInArrow(merge_partial_sums, _ROW_SCHEMA)


def cooccurring_product_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    index: ProductIndex,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per ordered pair of distinct co-occurring products, with the co-occurrence count as ``shared``.

    Each row has the first product's index columns and its group count (``groups``), plus the same columns
    prefixed with ``other_`` for the second product.
    """
    cooccurrences = checkpoint(
        cooccurrence_rows(members, group_cols, index, block_size)
    )
    diagonal_count = F.element_at(
        "shared", F.array_position("others", F.col("slot")).cast("int")
    )
    products = index.extended(
        cooccurrences.select("slot", diagonal_count.alias("groups"))
    ).table
    return (
        cooccurrences.select(
            "slot",
            F.inline(F.arrays_zip("others", "shared")).alias("other_slot", "shared"),
        )
        .filter(F.col("slot") != F.col("other_slot"))
        .join(products, "slot")
        .join(
            products.toDF(*(f"other_{name}" for name in products.columns)), "other_slot"
        )
        .drop("slot", "other_slot")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    counts = np.zeros(width * width, np.uint32)
    for batch in batches:
        row_starts = flatten_lists(batch["items"]).astype(np.int64) * width
        group_indices = parent_indices(batch["items"])
        for start in range(0, len(group_indices), _MEMBERS_PER_STEP):
            other_items = batch["other_items"].take(
                group_indices[start : start + _MEMBERS_PER_STEP]
            )
            np.add.at(
                counts,
                row_starts[start + parent_indices(other_items)]
                + flatten_lists(other_items),
                np.uint32(1),
            )
    return counts.reshape(width, width)


def _to_sparse_rows(
    counts: np.ndarray, row_offset: int, column_offset: int
) -> pa.RecordBatch:
    lengths = np.count_nonzero(counts, axis=1)
    nonempty_rows = np.flatnonzero(lengths)
    rows, columns = np.nonzero(counts)
    return pa.record_batch(
        {
            "slot": (row_offset + nonempty_rows).astype(np.int32),
            "others": to_lists(
                (column_offset + columns).astype(np.int32), lengths[nonempty_rows]
            ),
            "shared": to_lists(
                counts[rows, columns].astype(np.int64), lengths[nonempty_rows]
            ),
        }
    )
