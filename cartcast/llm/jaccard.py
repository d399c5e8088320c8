"""Exact Jaccard self-join on word shingles, using size-banded tiles, bitmap bounds and sorted intersections.

1. Within each size band, texts that share a key (see ``JaccardSimilarity.keys``) form a *candidate group*, identified
   by its first text, the ``pivot``. Similar texts always share a group, and most other texts are in none.
2. Only the first of a set of exact duplicates stays in its groups; the rest are linked to it without a comparison.
3. Candidate groups are split into blocks of bounded size. A *tile* of one or two blocks is compared in one task.

The cost is superlinear only for texts that fall just below the similarity threshold with many others.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.hashing import (
    WORD_PATTERN,
    iter_text_bytes,
    split_batches,
    run_starts,
    mix64,
)
from cartcast.llm.rows import with_row_numbers, restore_columns
from cartcast.llm.shingles import JaccardSimilarity, intersection_size
from cartcast.operators.arrays import flatten_lists, to_lists
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.session import checkpoint, get_parallelism

# Target number of texts per block, reduced if the block would exceed ``_SHINGLES_PER_BLOCK`` shingles.
TEXTS_PER_BLOCK = 2048
_SHINGLES_PER_BLOCK = 2**21

# Target number of keys per bucket, and the estimated bytes of text per shingle.
_KEYS_PER_BUCKET, _BYTES_PER_SHINGLE = 400_000, 6

# A key is hot if more than this many texts in one chunk share it. The first text is then emitted as a delegate
# under the original key, and the texts are emitted as its followers under a salted key.
_LARGE_BUCKET_THRESHOLD = 8
_ALONE, _DELEGATE, _FOLLOWER = range(3)

_CANDIDATE_GROUP_KEYS = ("band", "pivot")
_PACKED_KEYS_SCHEMA = "bucket bigint, key array<bigint>, row_no array<bigint>, band array<tinyint>, role array<tinyint>"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_representative`` to every document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and exactly one row with that id is its
    representative. Null ids sort last. A text that is null or has no words forms a singleton. Duplicate rows are
    linked like any exact duplicates; rows that only share an id are not. Pairs that are already transitively
    connected are not compared, so a large cluster of near-duplicates takes linear time.
    """
    rows = with_row_numbers(docs)
    join = _TiledJoin(rows, similarity, texts_per_block)
    roots = connected_components(join.spanning_links().unionByName(join.copies))
    root_ids = rows.select(
        F.col("row_no").alias("root"), F.col("doc_id").alias("root_id")
    )

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(similarity.shingles(text)) for text in iter_text_bytes(texts)],
            pa.int64(),
        )

    clustered = rows.withColumn("n_shingles", count_shingles("text")).join(
        lookup_join(roots, root_ids, "root"), "row_no", "left"
    )
    is_root = F.col("root").isNull()
    return restore_columns(
        clustered,
        docs,
        "n_shingles",
        component_id=F.coalesce("root_id", "doc_id"),
        is_representative=is_root,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the representative rows chosen by ``cluster_near_duplicates``, with only the input columns."""
    rows = with_row_numbers(docs)
    join = _TiledJoin(rows, similarity, TEXTS_PER_BLOCK)
    duplicates = connected_components(
        join.spanning_links().unionByName(join.copies)
    ).select("row_no")
    return restore_columns(
        rows.join(broadcast_if_small(duplicates), "row_no", "left_anti"), docs
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``(doc_id, other_id, jaccard)``, with the smaller id first.

    Only the first of a set of exact duplicates is compared; each of the rest appears once, paired with that first.
    """
    rows = with_row_numbers(docs)
    join = _TiledJoin(rows, similarity, texts_per_block)
    edges = join.all_links().unionByName(join.copies.withColumn("jaccard", F.lit(1.0)))
    ids = rows.select("row_no", "doc_id")
    pairs = lookup_join(
        lookup_join(edges, ids.toDF("root", "doc_id"), "root"),
        ids.toDF("row_no", "other_id"),
        "row_no",
    )
    return pairs.select("doc_id", "other_id", "jaccard")


class _TiledJoin:
    """Similarity self-join over numbered rows. Each edge points from a ``row_no`` to a smaller ``root``."""

    def __init__(
        self, rows: DataFrame, similarity: JaccardSimilarity, texts_per_block: int
    ):
        non_blank = rows.select("row_no", "text").filter(
            F.col("text").rlike(WORD_PATTERN)
        )
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        size = F.octet_length("text").alias("size")
        digests = checkpoint(non_blank.select("row_no", digest, size))
        digest_groups = digests.groupBy("digest").agg(
            F.min("row_no").alias("root"), F.count("*").alias("copies")
        )
        duplicates = lookup_join(
            digests, digest_groups.filter("copies > 1"), "digest"
        ).filter(F.col("row_no") != F.col("root"))
        self.copies = checkpoint(duplicates.select("row_no", "root"))

        members = _candidate_groups(
            non_blank, similarity, digests.agg(F.sum("size")).first()[0] or 0
        )
        non_pivots = members.filter("row_no != pivot").join(
            self.copies, "row_no", "left_anti"
        )
        with_pivots = non_pivots.withColumn(
            "row_no", F.explode(F.array("row_no", "pivot"))
        ).distinct()
        self._members = checkpoint(with_pivots).withColumn("root", F.col("row_no"))
        # Join the full corpus to the candidates only once. All tiles then read from this smaller table.
        candidate_rows = broadcast_if_small(self._members.select("row_no").distinct())
        self._texts = checkpoint(
            rows.select("row_no", "text").join(candidate_rows, "row_no", "left_semi")
        )
        self._similarity = similarity
        self._block_size = F.least(
            F.lit(texts_per_block),
            F.ceil(_SHINGLES_PER_BLOCK / F.pow(F.lit(2), "band")),
        )

    def spanning_links(self) -> DataFrame:
        """Return enough edges to span every connected component.

        Each block is first compared only with itself and the pivot. Texts that this connects to the pivot need not
        be compared with each other, so only the remaining texts are compared across blocks.
        """
        block_counts = self._members.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
            self._blocks(F.count("*") - 1).alias("blocks")
        )
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        tiles = F.when(F.col("row_no") == F.col("pivot"), all_blocks).otherwise(
            F.array(_assign_block(F.col("blocks")))
        )
        intra_block = checkpoint(
            self._connect(
                lookup_join(
                    self._members, block_counts, *_CANDIDATE_GROUP_KEYS
                ).withColumn("tiles", tiles)
            )
        )

        multi_block = (
            lookup_join(intra_block, block_counts, *_CANDIDATE_GROUP_KEYS)
            .filter("blocks > 1 AND row_no != pivot")
            .drop("blocks")
        )
        cross_block = self._connect(self._across_blocks(multi_block))
        return (
            intra_block.unionByName(cross_block)
            .filter(F.col("row_no") != F.col("root"))
            .select("row_no", "root")
        )

    def all_links(self) -> DataFrame:
        """Return every edge with its ``jaccard`` index."""
        edges = self._in_tiles(
            self._across_blocks(self._members),
            _tile_similar_pairs,
            "root long, row_no long, jaccard double",
        )
        return edges.distinct()

    def _connect(self, tiled_members: DataFrame) -> DataFrame:
        return self._in_tiles(
            tiled_members,
            _tile_components,
            "band tinyint, pivot bigint, row_no bigint, root bigint",
        )

    def _blocks(self, n_texts: Column) -> Column:
        return F.ceil(n_texts / self._block_size)

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Add ``tiles`` covering every pair of members, except pairs where both are already connected to the pivot."""
        is_unconnected = F.col("root") != F.col("pivot")
        block_counts = members.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
            self._blocks(F.count_if(is_unconnected)).alias("loose"),
            self._blocks(F.count_if(~is_unconnected)).alias("tied"),
        )
        n_blocks = F.col("loose") + F.col("tied")
        block = F.when(is_unconnected, _assign_block(F.col("loose"))).otherwise(
            F.col("loose") + _assign_block(F.col("tied"))
        )
        other_blocks = F.sequence(
            F.lit(0), F.when(is_unconnected, n_blocks).otherwise(F.col("loose")) - 1
        )
        tiles = F.transform(
            other_blocks,
            lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
        )
        return (
            lookup_join(members, block_counts, *_CANDIDATE_GROUP_KEYS)
            .filter("loose > 0")
            .withColumn("tiles", tiles)
        )

    def _in_tiles(
        self,
        tiled_members: DataFrame,
        compare: Callable[[pa.Table, JaccardSimilarity], pa.Table],
        schema: str,
    ):
        similarity = self._similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            return compare(tile, similarity)

        assignments = broadcast_if_small(
            tiled_members.select(*_CANDIDATE_GROUP_KEYS, "row_no", "root", "tiles")
        )
        tiled_texts = (
            self._texts.join(assignments, "row_no")
            .withColumn("tile", F.explode("tiles"))
            .drop("tiles")
        )
        return tiled_texts.groupBy(*_CANDIDATE_GROUP_KEYS, "tile").applyInArrow(
            compare_tile, schema
        )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("row_no"), n_blocks)


def _candidate_groups(
    texts: DataFrame, similarity: JaccardSimilarity, total_bytes: int
) -> DataFrame:
    """Return ``(band, pivot, row_no)`` for each member of each candidate group, including the pivot."""
    estimated_keys = (
        total_bytes / _BYTES_PER_SHINGLE * max(1 / similarity.threshold - 1, 0.1)
    )
    n_buckets = max(
        2 * get_parallelism(texts.sparkSession), int(estimated_keys / _KEYS_PER_BUCKET)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_keys(chunk, similarity, n_buckets) for chunk in split_batches(batches)
        )

    # Sort so that a retried task detects the same hot keys regardless of input row order.
    matched = checkpoint(
        texts.sortWithinPartitions("row_no")
        .mapInArrow(pack_batches, _PACKED_KEYS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            _match_keys,
            "band tinyint, pivot bigint, role tinyint, crowd bigint, row_nos array<bigint>",
        )
    )
    role = F.col("role")
    hot_key_members = (
        matched.filter(role == _FOLLOWER)
        .select("crowd", F.col("pivot").alias("delegate"), "row_nos")
        .join(
            matched.filter(role == _DELEGATE).select("crowd", *_CANDIDATE_GROUP_KEYS),
            "crowd",
        )
        .groupBy(*_CANDIDATE_GROUP_KEYS, "delegate")
        .agg(F.array_distinct(F.flatten(F.collect_list("row_nos"))).alias("row_nos"))
    )
    members = matched.filter(role == _ALONE).unionByName(
        hot_key_members, allowMissingColumns=True
    )
    return members.select(
        *_CANDIDATE_GROUP_KEYS, F.explode("row_nos").alias("row_no")
    ).distinct()


def _pack_keys(
    texts: pa.RecordBatch, similarity: JaccardSimilarity, n_buckets: int
) -> pa.RecordBatch:
    """Pack the keys of a batch of texts into one row per bucket. Followers get a salted key to avoid bucket skew."""
    band_keys = [
        (row_no, band, keys)
        for row_no, text in zip(
            texts["row_no"].to_pylist(), iter_text_bytes(texts["text"])
        )
        for band, keys in similarity.keys(similarity.shingles(text))
    ]
    row_nos, bands, keys = zip(*band_keys)
    counts, keys = [len(row_keys) for row_keys in keys], np.concatenate(keys).view(
        np.int64
    )
    order = np.argsort(keys)
    keys, row_nos, bands = (
        keys[order],
        np.repeat(row_nos, counts)[order],
        np.repeat(np.int8(bands), counts)[order],
    )

    min_row_nos, key_counts = _min_row_and_count_per_key(keys, row_nos)
    is_hot = key_counts > _LARGE_BUCKET_THRESHOLD
    delegates = np.flatnonzero(is_hot & (row_nos == min_row_nos))
    entries = {
        "key": np.append(
            np.where(is_hot, _salt_hot_keys(keys, min_row_nos), keys), keys[delegates]
        ),
        "row_no": np.append(row_nos, row_nos[delegates]),
        "band": np.append(bands, bands[delegates]),
        "role": np.int8(
            np.append(
                np.where(is_hot, _FOLLOWER, _ALONE), np.full(len(delegates), _DELEGATE)
            )
        ),
    }
    bucket = entries["key"] % n_buckets
    order = np.lexsort((entries["row_no"], bucket))
    bucket_ids, lengths = np.unique(bucket, return_counts=True)
    return pa.record_batch(
        {"bucket": bucket_ids}
        | {name: to_lists(values[order], lengths) for name, values in entries.items()}
    )


def _match_keys(bucket: pa.Table) -> pa.Table:
    order = np.argsort(flatten_lists(bucket["key"]))
    keys, row_nos, bands, roles = (
        flatten_lists(bucket[name])[order] for name in ("key", "row_no", "band", "role")
    )
    pivots, key_counts = _min_row_and_count_per_key(keys, row_nos)
    salted_keys = np.select(
        [roles == _DELEGATE, roles == _FOLLOWER], [_salt_hot_keys(keys, row_nos), keys]
    )
    group_columns = {
        "band": bands,
        "pivot": pivots,
        "role": roles,
        "crowd": salted_keys,
    }
    matches = pa.table(group_columns | {"row_no": row_nos}).filter(
        (key_counts > 1) | (roles == _DELEGATE)
    )
    grouped = matches.group_by(list(group_columns), use_threads=False).aggregate(
        [("row_no", "distinct")]
    )
    return grouped.rename_columns({"row_no_distinct": "row_nos"})


def _salt_hot_keys(keys: np.ndarray, delegates: np.ndarray) -> np.ndarray:
    return mix64((keys + delegates).view(np.uint64)).view(np.int64)


def _min_row_and_count_per_key(
    keys: np.ndarray, row_nos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the sorted ``keys``, return the minimum row number and the row count of that key."""
    starts = run_starts(keys)
    lengths = np.diff(starts, append=len(keys))
    return np.repeat(np.minimum.reduceat(row_nos, starts), lengths), np.repeat(
        lengths, lengths
    )


def _sort_by_shingle_count(
    tile: pa.Table, similarity: JaccardSimilarity
) -> tuple[pa.Table, list[np.ndarray]]:
    shingle_sets = [similarity.shingles(text) for text in iter_text_bytes(tile["text"])]
    order = np.argsort([len(shingles) for shingles in shingle_sets])
    return tile.select([*_CANDIDATE_GROUP_KEYS, "row_no", "root"]).take(order), [
        shingle_sets[i] for i in order
    ]


def _tile_components(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return the tile's members, each with the smallest root reachable through edges within the tile."""
    members, shingle_sets = _sort_by_shingle_count(tile, similarity)
    roots = members["root"].to_numpy().copy()
    for i, j in similarity.candidates(shingle_sets, roots):
        if similarity.reached(
            intersection_size(shingle_sets[i], shingle_sets[j]),
            len(shingle_sets[i]) + len(shingle_sets[j]),
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots[roots == max_root] = min_root
    return members.drop_columns("root").append_column("root", pa.array(roots))


def _tile_similar_pairs(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    members, shingle_sets = _sort_by_shingle_count(tile, similarity)
    row_nos = np.asarray(members["row_no"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    pairs = np.fromiter(
        similarity.candidates(shingle_sets, row_nos), np.dtype((np.int64, 2))
    )
    overlaps = np.fromiter(
        (intersection_size(shingle_sets[i], shingle_sets[j]) for i, j in pairs),
        np.int64,
    )
    endpoints = row_nos[pairs]
    size_sums = sizes[pairs].sum(axis=1)
    edges = pa.table(
        {
            "root": endpoints.min(axis=1),
            "row_no": endpoints.max(axis=1),
            "jaccard": overlaps / (size_sums - overlaps),
        }
    )
    return edges.filter(similarity.reached(overlaps, size_sums))
