"""Tests for exact substring deduplication against a brute-force baseline. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartcast.llm import suffix_index
from cartcast.llm.repeats import remove_duplicate_substrings, repeated_spans
from cartcast.llm.suffix_index import SuffixIndex
from cartcast.sources.tables import read_table
from tests.faults import SimulatedCrash, stop_before_publishing
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)


def find_repeats_brute_force(texts, min_length: int) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def make_edge_case_texts(min_length: int) -> list[str | None]:
    """Build texts with repeats just below, at and above ``min_length``, within and across texts, plus periodic texts and a shared passage."""
    rng = random.Random(min_length)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdefgh ijklmnop", k=size))

    texts = [
        None,
        "",
        "short",
        "short",
        "z" * min_length,
        "y" * (min_length + 1),
        "ab" * min_length,
        "€é" * min_length + random_text(50),
    ]
    for size in (min_length - 1, min_length, min_length + 1, 3 * min_length):
        cross_doc_repeat = random_text(size)
        in_doc_repeat = random_text(size)
        texts += [
            f"{cross_doc_repeat}1{random_text(99)}",
            f"{random_text(77)}2{cross_doc_repeat}",
            f"é{in_doc_repeat}è{random_text(30)}©{in_doc_repeat}é",
        ]
    text_to_split = random_text(min_length + 20)
    passage = random_text(2 * min_length)
    original = random_words(rng, min_length)
    texts += [
        text_to_split[: min_length // 2],
        text_to_split[min_length // 2 :],
        text_to_split,
    ]
    excerpts = [
        passage[rng.randrange(min_length) :][
            : rng.randint(min_length - 9, min_length + 9)
        ]
        for _ in range(60)
    ]
    texts += [random_text(min_length) + excerpt for excerpt in excerpts]
    texts += [" ".join(apply_random_edits(rng, original, 6)) for _ in range(4)]
    texts += [
        "".join(
            f"{word} " * rng.randint(1, min_length // 4 + 1)
            for word in random_words(rng, 9)
        )
        for _ in range(4)
    ]
    texts += ["".join(rng.choices("01", k=900)) for _ in range(4)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("length, batches", [(400, 3), (20, 2), (5, 1)])
def test_substring_deduplication_matches_brute_force(spark, length, batches):
    texts = make_edge_case_texts(max(length, 20))
    result = sorted(
        remove_duplicate_substrings(
            documents(spark, enumerate(texts)), length, batches
        ).collect()
    )
    assert [
        (row.repeated_spans, row.kept) for row in result
    ] == find_repeats_brute_force(texts, length)


def test_index_merges_equal_sized_levels_and_recovers_from_crash(spark, frame, output):
    texts, level_sizes = make_edge_case_texts(100), []
    texts_df = frame("row_no long, text string", enumerate(texts))
    for batch in range(5):
        index = (
            SuffixIndex(spark, output)
            if batch
            else SuffixIndex(spark, output, length=100, depth=16, buckets=3)
        )
        if batch == 1:
            with stop_before_publishing(), pytest.raises(SimulatedCrash):
                index.add(texts_df)
        index.add(texts_df.filter(f"row_no % 5 = {batch}"))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]

    expected = {
        row_no: spans
        for row_no, (spans, _) in enumerate(find_repeats_brute_force(texts, 100))
        if spans
    }
    assert dict(repeated_spans(index, texts_df).collect()) == expected
    assert (
        dict(repeated_spans(index, texts_df, bytes_per_group=200).collect()) == expected
    )

    bucket_files = list(max(Path(output).glob("*/merged")).glob("part-*"))
    prefixes_per_bucket = [
        pq.read_table(bucket_file)["prefix"].to_pylist() for bucket_file in bucket_files
    ]
    assert len(bucket_files) == 3 and all(
        prefixes == sorted(prefixes) for prefixes in prefixes_per_bucket
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("suffix")
    ]


def test_merge_scan_avoids_shuffle(spark, frame, output, monkeypatch):
    scans = []
    original_merge_scan = suffix_index._merge_scan
    monkeypatch.setattr(
        suffix_index,
        "_merge_scan",
        lambda *tables: scans.append(original_merge_scan(*tables)) or scans[-1],
    )
    index = SuffixIndex(spark, output, length=20, buckets=2)
    for row_no in range(2):
        index.add(
            frame(
                "row_no long, text string",
                [(row_no, "a made-up sentence that comes twice")],
            )
        )
    plan = scans[-1]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    rng = random.Random(4)
    long_text, duplicate_text, unique_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (1_000_000, 500, 500)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, long_text),
        (None, long_text[65_300:65_800]),
    ]
    rows += [(None, None), (2, "x" * 300_000)]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "kept"), batches=2
    ).collect()
    remaining_bytes = (long_text[:65_300] + long_text[65_800:]).encode()
    expected = [
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
        (None, remaining_bytes),
        (None, b""),
        (None, b""),
        (2, b""),
    ]
    assert conflicting_columns_preserved(result) and Counter(
        (row.doc_id, bytes(row.kept)) for row in result
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
