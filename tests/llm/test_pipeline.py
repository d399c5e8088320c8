"""End-to-end tests for the corpus pipeline, using synthetic documents with injected defects."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cartcast.sources.stored import StoredTable
from tests.faults import SimulatedCrash, stop_before_publishing
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)


def write_inputs(docs_df, benchmark_df, data_dir) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_stages_remove_injected_defects_and_run_resumes_after_crash(
    spark, frame, tmp_path, output
):
    rng = random.Random(17)
    texts = [random_words(rng, 200, "abcdefg") for _ in range(90)]
    benchmark_item = random_words(rng, 30, "abcdefg")
    clean = [
        (doc_id, " ".join(text), "en", "abc"[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    clean += [(None, " ".join(random_words(rng, 200, "abcdefg")), None, "a")]
    unknown_language = [
        (100, None, "en"),
        (101, "", "en"),
        (102, "12 34", "en"),
        (103, " ".join(random_words(rng, 99, "абвгд"))),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1].upper(), "en"),
        (201, " ".join(apply_random_edits(rng, texts[2], 2)), "en"),
    ]
    contaminated = [
        (
            300,
            " ".join(random_words(rng, 100_000, "abcdefg") + benchmark_item[3:13]),
            "en",
        )
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean + unknown_language + duplicates + contaminated),
        "lang_pred",
        "size",
        "epoch",
    )
    data_dir = write_inputs(
        docs_df,
        frame("item_id long, text string", [(1, " ".join(benchmark_item))]),
        tmp_path,
    )

    with stop_before_publishing("/mixing/"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, output)
    result = corpus_pipeline.run(spark, data_dir, output).collect()

    tables = [
        StoredTable(spark, f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(len(table.versions()) == 1 for table in tables)
    assert all(
        table.read().dtypes == docs_df.dtypes for table in tables[:-1]
    ) and conflicting_columns_preserved(result)
    *filtered, mixed, sharded = (
        Counter(row.doc_id for row in table.read().collect()) for table in tables
    )
    assert filtered == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert (
        sharded == mixed and set(mixed) < set(filtered[-1]) and max(mixed.values()) == 2
    )
    assert Counter(row.source for row in result) == {"a": 15, "b": 30, "c": 46}
    assert set(Counter(row.shard for row in result if row.source == "c").values()) <= {
        5,
        6,
        7,
    }


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [1, 1, 2, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("decontamination", [1, 1, None, 3, 4, None]),
        ("mixing", [1, 1, 2, None]),
        ("sharding", [1, 1, 2, None, 3, 4, None]),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, frame, tmp_path, stage, kept):
    rows = [
        (1, "plain old words", "en"),
        (1, "plain old words", "en"),
        (None, "Plain old words"),
    ]
    rows += [
        (2, "a short question", "en"),
        (3, None, "en"),
        (4, "", "en"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    data_dir = write_inputs(
        docs_df,
        frame("item_id long, text string", [(None, "Short question?"), (1, None)]),
        tmp_path,
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        kept
    ) and conflicting_columns_preserved(result)


def test_handles_empty_input(spark, frame, tmp_path):
    data_dir = write_inputs(
        documents(spark, []), frame("item_id long, text string", []), tmp_path
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "shard",
        "slot",
    ]
