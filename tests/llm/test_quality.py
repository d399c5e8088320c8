"""Tests for the quality rules and the quality classifier. All texts, labels and sites are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartcast.llm.quality_rules import (
    STRICTNESS_STEPS,
    RiskGuarantee,
    QualityRule,
    apply_rules,
    binomial_upper_bound,
    calibrate_cutoffs,
)
from cartcast.llm.site_quality import TextQualityModel, score_by_site
from cartcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def binomial_tail(events: int, trials: int, rate: float) -> float:
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )


def make_text_with_symbols(rng: random.Random, n_symbols: int) -> str:
    return " ".join(random_words(rng, 100)) + "#" * n_symbols


def test_base_metrics_of_edge_case_texts(spark, frame):
    rng = random.Random(8)
    passage = " ".join(random_words(rng, 9))
    texts = [None, "", " \n\n \n", "a\xa0b\x1cc\x85 𝒳\x0b<d>", "a\na\r\na\n\n \n \na"]
    texts += ["w " * count for count in (8, 9, 400_000)]
    texts += [
        " ".join([passage, *random_words(rng, n_filler_words), passage])
        for n_filler_words in (0, 41, 42, 300_000)
    ]
    rows = [*enumerate(texts), (None, passage), (3, texts[3])]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "N_WORDS")
    result = apply_rules(
        docs_df,
        calibrate_cutoffs(
            docs_df, frame(LABELS_SCHEMA, [(None, 1), (3, None), (10, 1), (10, 1)])
        ),
    ).collect()
    expected = [(doc_id, *expected_base_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        [[row[name] for name in ("doc_id", *BASE_METRIC_COLUMNS)] for row in result],
        expected,
    )
    assert conflicting_columns_preserved(result) and all(
        row.kept != row.base_failed and row.step == 0 for row in result
    )


@pytest.mark.parametrize(
    "events, trials", [(0, 1), (0, 100), (3, 50), (40, 900), (9, 10)]
)
def test_binomial_upper_bound_is_exact(events, trials):
    assert binomial_tail(
        events, trials, binomial_upper_bound(events, trials, 0.01)
    ) == pytest.approx(0.01)
    assert binomial_upper_bound(trials, trials, 0.01) == 1


def test_calibration_selects_strictest_step_within_risk_bound_per_stratum(spark, frame):
    rng = random.Random(9)
    rule = QualityRule("symbols_per_word", 1.0, 0.05)
    guarantee = RiskGuarantee(risk=0.1, confidence=0.9)
    symbol_counts = {
        "prose": [0] * 300,
        "code": [rng.randrange(60) for _ in range(300)],
        None: [9] * 300,
        "rare": [0] * 30,
    }
    cases = [
        (lang, count) for lang, counts in symbol_counts.items() for count in counts
    ]
    rows = [
        (doc_id, make_text_with_symbols(rng, count), lang)
        for doc_id, (lang, count) in enumerate(cases)
    ]
    low_quality_rows = [
        (-i, make_text_with_symbols(rng, 90), "prose") for i in range(1, 100)
    ]
    labels = [(row[0], 1) for row in rows + rows + low_quality_rows[:50]] + [
        (row[0], 0) for row in low_quality_rows
    ]
    steps_df = calibrate_cutoffs(
        documents(spark, rows + low_quality_rows),
        frame(LABELS_SCHEMA, labels),
        "lang",
        [rule],
        guarantee,
    )

    def count_safe_steps(counts) -> int:
        rejection_counts = (
            sum(count / 100 > cutoff for count in counts) for cutoff in rule.cutoffs()
        )
        return sum(
            binomial_tail(events, len(counts), 0.1) <= 0.1 / len(symbol_counts)
            for events in rejection_counts
        )

    expected = {
        lang: count_safe_steps(counts)
        for lang, counts in symbol_counts.items()
        if count_safe_steps(counts)
    }
    assert {row.stratum: row.step for row in steps_df.collect()} == expected
    # Thirty labels are enough for a single stratum, but not after the Bonferroni correction across four strata.
    assert binomial_tail(0, 30, 0.1) < 0.1 and "rare" not in expected
    assert 0 < expected["code"] < expected[None] < expected["prose"] == STRICTNESS_STEPS

    holdout_rows = [
        (doc_id, make_text_with_symbols(rng, rng.randrange(60)), "code")
        for doc_id in range(1000)
    ]
    result = apply_rules(
        documents(spark, holdout_rows + low_quality_rows), steps_df, "lang", [rule]
    ).collect()
    assert 0.9 <= np.mean([row.kept for row in result if row.doc_id >= 0])
    assert not any(row.kept for row in result if row.doc_id < 0)


def test_site_prior_shifts_borderline_score_with_shrinkage_for_small_sites(spark):
    rng = random.Random(10)
    # The log-odds are 4 without symbols, -4 with one symbol per word, and about 0 for the borderline text.
    model = TextQualityModel((4.0, 0, 0, -8 / math.log(2)), 0.5)
    borderline_text = make_text_with_symbols(rng, 41)
    sites = [
        ("good", "a", 80, 0),
        ("good", "b", 80, 0),
        ("spam", "a", 0, 80),
        ("spam", "b", 0, 80),
    ]
    sites += [
        ("mixed", "blog", 60, 10),
        ("mixed", "ads", 10, 60),
        ("new", "a", 0, 0),
        ("spam", "new", 0, 0),
    ]
    sites += [(None, None, 0, 0), ("good", None, 0, 0), ("small", "a", 0, 1)]
    rows = [(1, borderline_text, path, host) for host, path, *_ in sites]
    rows += [
        (0, make_text_with_symbols(rng, n), path, host)
        for host, path, n_good, n_bad in sites
        for n in [0] * n_good + [100] * n_bad
    ]
    scored = (
        score_by_site(documents(spark, rows), model, F.col("source"), F.col("lang"))
        .filter("doc_id = 1")
        .collect()
    )
    quality = {(row.source, row.lang): row.quality for row in scored}
    assert (
        quality["new", "a"]
        == pytest.approx(quality[None, None])
        == pytest.approx(0.5, abs=0.02)
    )
    assert quality["spam", "a"] < quality["small", "a"] < quality["new", "a"]
    assert quality["new", "a"] < quality["good", None] < quality["good", "a"]
    assert (
        quality["spam", "new"] < 0.1
        and quality["mixed", "ads"] < 0.25
        and quality["mixed", "blog"] > 0.75
    )


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rng = random.Random(11)
    model = TextQualityModel((4.0, 0, 0, -8 / math.log(2)), 0.5)
    rows = [
        (
            n,
            make_text_with_symbols(rng, rng.choice([0, 100])),
            str(n % 2),
            f"host {n % 101}",
        )
        for n in range(800)
    ]
    scored = score_by_site(
        documents(spark, rows), model, F.col("source"), F.col("lang")
    ).collect()
    assert np.std([row.path_quality for row in scored]) < 0.06


def test_classifier_handles_edge_case_rows(spark, frame):
    rows = [
        (None, None),
        (1, " "),
        (2, "word " * 300_000, "en"),
        *[(3, "some text", None, "host")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "quality")
    for labels in ([], [(3, 1), (3, 1), (None, 0), (2, None), (77, 0)]):
        model = TextQualityModel.fit(docs_df, frame(LABELS_SCHEMA, labels))
        result = score_by_site(docs_df, model, F.col("source"), F.col("lang")).collect()
        assert len(result) == 5 and conflicting_columns_preserved(result)
        assert all(
            row.kept == bool(words(row.text)) == (0 < row.quality < 1) for row in result
        )


def test_handles_empty_input(spark, frame):
    docs_df = documents(spark, [])
    labels_df = frame(LABELS_SCHEMA, [])
    assert apply_rules(docs_df, calibrate_cutoffs(docs_df, labels_df)).collect() == []
    assert (
        score_by_site(
            docs_df,
            TextQualityModel.fit(docs_df, labels_df),
            F.col("source"),
            F.col("lang"),
        ).collect()
        == []
    )
