"""An incremental index of long repeated substrings: sparse suffix arrays with Bentley-Saxe (1980) logarithmic merging.

Each window of ``length`` bytes selects one of the suffixes starting in it, its minimizer, based only on content. Equal
windows therefore select suffixes with the same prefix, and adjacent windows usually share a minimizer, so only about
two suffixes per ``length`` bytes are indexed and no repeat is missed.

A *level* stores the selected suffixes of 1, 2, 4, ... batches as a bucketed Parquet table, with each bucket sorted by
the first ``depth`` bytes. All levels use the same bucketing, so Spark can sort-merge join them without a shuffle.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.llm.hashing import (
    byte_window_hashes,
    iter_text_bytes,
    split_batches,
    run_starts,
)
from cartcast.session import get_parallelism
from cartcast.sources import files
from cartcast.sources.stored import VersionedFolder

# Minimum repeat length, and length of the prefix that suffixes are sorted by, both in bytes.
REPEAT_BYTES, SORT_DEPTH = 400, 48

# Long texts are processed in chunks of this many windows.
_STRINGS_PER_CHUNK = 2**16

# ``start`` and ``end`` delimit the span of all windows that selected the suffix, and ``content`` is the span's hash.
# A suffix with the same prefix as an earlier one in its task gets a nonzero ``salt`` to reduce skew from common text.
_SUFFIX_SCHEMA = "prefix binary, salt bigint, seen_twice boolean, row_no bigint, start int, end int, content bigint"
_MATCH_SCHEMA = "seed bigint, row_no bigint, start int, end int, content bigint"
_SORT_KEYS = ["prefix", "salt"]


class SuffixIndex:
    """A suffix index stored at ``path``. Opens the existing index, or starts a new one with the given settings.

    Each batch is committed atomically, so an interrupted ``add`` leaves the index unchanged and is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = REPEAT_BYTES,
        depth: int = SORT_DEPTH,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._state = {
            "length": length,
            "depth": min(depth, length),
            "buckets": buckets or get_parallelism(spark),
        }
        self._state |= {"levels": [], "matches": []}
        if self._versions.versions():
            self._state = json.loads(
                files.read_text(spark, f"{self._versions.latest()}/index.json")
            )

    @property
    def length(self) -> int:
        """The minimum length, in bytes, of the repeats that the index detects."""
        return self._state["length"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, largest first: the binary decomposition of the total batch count."""
        return [level["batches"] for level in self._state["levels"]]

    def add(self, texts: DataFrame) -> None:
        """Index a batch of ``(row_no, text)`` rows and record its matches. Each ``row_no`` must be new and unique.

        The batch is written as a new sorted level and joined against the existing ones. Levels of equal size are then
        compacted, so each suffix is rewritten once each time the index doubles.
        """
        length = self.length
        depth = self._state["depth"]
        levels = list(self._state["levels"])

        def sort_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_suffix_array(chunk, length, depth)
                for chunk in split_batches(batches)
            )

        # Sort within partitions so that a retried task produces the same salts regardless of input order.
        texts = (
            texts.select("row_no", "text")
            .filter(F.octet_length("text") >= length)
            .sortWithinPartitions("row_no")
        )
        with self._versions.publish() as folder:
            new_level = {"batches": 1, "path": f"{folder}/batch"}
            self._write(
                texts.mapInArrow(sort_suffixes, _SUFFIX_SCHEMA), new_level["path"]
            )
            batch_df, *level_dfs = (
                self._read(level["path"]) for level in (new_level, *levels)
            )
            _merge_scan(batch_df, level_dfs).write.parquet(f"{folder}/matches")

            paths_to_merge = [new_level["path"]]
            while levels and levels[-1]["batches"] == new_level["batches"]:
                paths_to_merge.append(levels.pop()["path"])
                new_level = {
                    "batches": 2 * new_level["batches"],
                    "path": f"{folder}/merged",
                }
            if len(paths_to_merge) > 1:
                self._write(
                    self._spark.read.schema(_SUFFIX_SCHEMA).parquet(*paths_to_merge),
                    new_level["path"],
                )

            match_paths = [*self._state["matches"], f"{folder}/matches"]
            state = self._state | {
                "levels": [*levels, new_level],
                "matches": match_paths,
            }
            files.write_text(
                self._spark, f"{folder}/index.json", json.dumps(state, indent=1)
            )
        self._state = state

    def matches(self) -> DataFrame:
        """Return candidate repeat spans, possibly with duplicates. Equal windows lie in spans that share a ``seed``."""
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(*self._state["matches"])

    def _write(self, suffixes: DataFrame, path: str) -> None:
        """Write suffixes as a bucketed, sorted level, setting ``seen_twice`` on those with a duplicate sort key."""
        buckets = self._state["buckets"]
        suffixes = suffixes.repartition(buckets, *_SORT_KEYS)
        seen_twice = F.col("seen_twice") | (
            F.count("*").over(Window.partitionBy(*_SORT_KEYS)) > 1
        )
        writer = (
            suffixes.withColumn("seen_twice", seen_twice)
            .write.bucketBy(buckets, *_SORT_KEYS)
            .sortBy(*_SORT_KEYS)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=path, compression="zstd")

    def _read(self, path: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (prefix, salt) SORTED BY (prefix, salt) INTO {self._state['buckets']} BUCKETS"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_SUFFIX_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog table. It is external, so DROP keeps the files."""
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_scan(batch: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return batch suffixes that share a prefix with any other, plus their matches in ``levels`` not ``seen_twice``."""
    entry = F.struct(
        F.xxhash64("prefix").alias("seed"), "row_no", "start", "end", "content"
    )
    singleton = F.when(~F.col("seen_twice"), entry)
    match_dfs = [batch.filter("seen_twice").select(entry.alias("entry"))]
    probe = (
        batch.filter("salt = 0")
        .dropDuplicates(_SORT_KEYS)
        .select(*_SORT_KEYS, singleton.alias("new"))
        .hint("merge")
    )
    for level in levels:
        joined_df = level.select(*_SORT_KEYS, singleton.alias("old")).join(
            probe, _SORT_KEYS
        )
        match_dfs.append(
            joined_df.select(F.explode(F.array("new", "old")).alias("entry")).dropna()
        )
    return reduce(DataFrame.union, match_dfs).select("entry.*")


def _build_suffix_array(
    texts: pa.RecordBatch, length: int, depth: int
) -> pa.RecordBatch:
    """Build the sparse suffix array for a batch of texts, each of which must be at least ``length`` bytes long."""
    entries = [
        (
            text[position : position + depth],
            row_no,
            start,
            end,
            xxhash.xxh3_64_intdigest(text[start:end]),
        )
        for row_no, text in zip(
            texts["row_no"].to_pylist(), iter_text_bytes(texts["text"])
        )
        for position, start, end in _select_minimizer_suffixes(text, length, depth)
    ]
    prefixes, row_nos, starts, ends, hashes = zip(*entries)
    span_cols = {
        "row_no": np.int64(row_nos),
        "start": np.int32(starts),
        "end": np.int32(ends),
    }
    columns = {
        "prefix": pa.array(prefixes, pa.binary()),
        **span_cols,
        "content": np.uint64(hashes).view(np.int64),
    }
    suffixes = pa.record_batch(columns).sort_by("prefix")
    same_prefix = np.asarray(pc.equal(suffixes["prefix"][1:], suffixes["prefix"][:-1]))
    equals_prev = np.append(False, same_prefix)
    equals_next = np.append(same_prefix, False)
    salts = np.where(equals_prev, np.asarray(suffixes["row_no"]) | 1, 0)
    return suffixes.add_column(1, "salt", pa.array(salts)).add_column(
        2, "seen_twice", pa.array(equals_prev | equals_next)
    )


def _select_minimizer_suffixes(
    text: bytes, length: int, depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(position, start, end)``, where all windows in ``text[start:end]`` select the prefix at ``position``.

    Each window selects the leftmost suffix with the smallest prefix hash, among those whose ``depth``-byte prefix lies
    entirely inside the window.
    """
    num_candidates = length - depth + 1
    position_mask = np.uint64(2**32 - 1)
    for offset in range(0, len(text) - length + 1, _STRINGS_PER_CHUNK):
        hashes = byte_window_hashes(
            text[offset : offset + _STRINGS_PER_CHUNK + length - 1], depth
        )
        minima, width = (hashes & ~position_mask) | np.arange(
            len(hashes), dtype=np.uint64
        ), 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima, width = np.minimum(minima[:-step], minima[step:]), width + step
        starts = run_starts(minima)
        positions = (minima[starts] & position_mask).view(np.int64)
        # Periodic text selects the same prefix in every period. Keep two entries per run so that they match each other.
        selected = hashes[positions]
        keep_mask = np.ones(len(positions), bool)
        keep_mask[2:] = (selected[2:] != selected[1:-1]) | (
            selected[2:] != selected[:-2]
        )
        positions, starts = (offset + positions[keep_mask]).tolist(), (
            offset + starts[keep_mask]
        ).tolist()
        yield from zip(
            positions,
            starts,
            (start + length - 1 for start in (*starts[1:], offset + len(minima))),
        )
