"""Word shingle sets and exact filters for pruning candidate pairs in a Jaccard similarity join."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from cartcast.llm.hashing import mix64, window_hashes, word_hashes

# Bitmap bits per shingle, enough that collisions rarely cancel out the differences between two similar sets.
_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of ``words``-word shingles have a Jaccard index of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z are lowercased. A text with fewer than ``words`` words forms a single
    shingle; a text with no words has no shingles and never matches. Shingles are represented as 64-bit hashes.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes as a sorted array."""
        words = word_hashes(text.lower())
        hashes = np.sort(window_hashes(words, min(self.words, len(words))))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size band in which the set can match, with its blocking keys. Matching sets share at least one.

        Band ``b`` holds the pairs whose smaller set has a size of bit length ``b``. Matching sets differ in at most
        ``d`` shingles, so if the hash range is split into more than ``d`` buckets, some buckets are identical. With
        buckets ordered by descending size, the first identical one is among the first ``d + 1`` of both sets.
        """
        size, (numer, denom) = len(shingles), self._ratio
        if not size:
            return
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        for band in range(
            math.ceil(Fraction(size * numer, denom)).bit_length(), size.bit_length() + 1
        ):
            max_diff, band_max_diff = (
                n * (denom - numer) // numer
                for n in (min(size, 2**band - 1), 2**band - 1)
            )
            num_buckets = 1 + band_max_diff + band_max_diff // 4
            lower_bounds = np.arange(num_buckets, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // num_buckets
            )
            offsets = np.append(np.searchsorted(shingles, lower_bounds), size)
            top_buckets = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
                : max_diff + 1
            ]
            bucket_sums = (
                prefix_sums[offsets[top_buckets + 1]]
                - prefix_sums[offsets[top_buckets]]
            )
            yield band, mix64(bucket_sums + lower_bounds[top_buckets] + np.uint64(band))

    def candidates(
        self, shingle_sets: Sequence[np.ndarray], cluster_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of sets that are in different clusters and pass the size and bitmap filters.

        ``shingle_sets`` must be sorted by ascending size. Each shingle toggles one bit of its set's bitmap, so every
        differing bit implies a shingle found in only one set, and the Hamming distance gives an upper bound on the
        overlap. The caller may merge clusters during iteration.
        """
        sizes, (numer, denom) = (
            np.array([len(shingles) for shingles in shingle_sets]),
            self._ratio,
        )
        num_bits = max(64, 2 ** int(_BITS_PER_SHINGLE * sizes[-1]).bit_length())
        bitmaps = np.array(
            [_build_bitmap(shingles, num_bits) for shingles in shingle_sets]
        )
        for i, end in enumerate(
            np.searchsorted(sizes * numer, sizes * denom, side="right").tolist()
        ):
            candidate_indices = (
                i + 1 + np.flatnonzero(cluster_ids[i + 1 : end] != cluster_ids[i])
            )
            if len(candidate_indices):
                total_sizes = sizes[i] + sizes[candidate_indices]
                distances = np.bitwise_count(
                    bitmaps[candidate_indices] ^ bitmaps[i]
                ).sum(axis=1, dtype=np.int64)
                for j in candidate_indices[
                    self.reached((total_sizes - distances) // 2, total_sizes)
                ].tolist():
                    if cluster_ids[j] != cluster_ids[i]:
                        yield i, j

    def reached(self, overlap, total_size):
        """Return whether two sets with this intersection size and sum of sizes meet the Jaccard threshold."""
        numer, denom = self._ratio
        return overlap * denom >= (total_size - overlap) * numer


def intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return int(
        np.count_nonzero(
            larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
        )
    )


def _build_bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    toggle_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(toggle_counts.astype(np.uint8) & 1).view(np.uint64)
