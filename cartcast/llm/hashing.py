"""Word tokenization and 64-bit sliding-window hashes for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word of a UTF-8 text."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray, variant: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses small input differences across all bits."""
    values = values * np.uint64(_GOLDEN_RATIO_64 * (2 * variant + 1) % 2**64)
    values ^= values >> np.uint64(32)
    return values


def window_hashes(values: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given input values that each cover ``span`` consecutive items.

    Each iteration doubles the span, so the cost is logarithmic in the width.
    """
    while span < width:
        step = min(span, width - span)
        values = mix64(values[:-step], span) + values[step:]
        span += step
    return mix64(values)


def sliding_int_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view of ``data`` with one ``dtype`` integer starting at each byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def byte_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes."""
    span = 8 if width >= 8 else 1
    return window_hashes(
        mix64(sliding_int_view(data, f"<u{span}").astype(np.uint64)), width, span
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def iter_text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, or empty bytes for a null."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**23
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each, to bound the size of derived data."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        starts = run_starts(np.cumsum(lengths) // target_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
