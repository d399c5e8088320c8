"""Tests that compare column expressions with hand-computed values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartcast.functions import cells, dates, id_lists, measures


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(request, frame, configure):
    """Return a function that evaluates an expression on each value, with ANSI mode both on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(expression, values, data_type="string"):
        df = frame(f"value {data_type}", [[value] for value in values]).select(
            expression(F.col("value"))
        )
        return dict(zip(values, (row[0] for row in df.collect())))

    return evaluate


@pytest.mark.parametrize(
    "parse, fitting, unfit",
    [
        (
            cells.to_integer,
            {"25": 25, " -007 ": -7, "25.000": 25, "9" * 18: 10**18 - 1},
            ["34.5", "25.", "+1", "1e3", "9" * 19, "２５", "25\n", "\t25"],
        ),
        (
            cells.to_number,
            {"0.5": 0.5, " -2 ": -2.0, "3.1e-01": 0.31, "1E+2": 100.0},
            ["0,5", "1 kg", ".5", "inf", "1d", "0x10"],
        ),
        (
            cells.to_boolean,
            {"TRUE": True, " 1": True, "fAlse": False, "0": False},
            ["yes", "t", "10", "true0"],
        ),
        (
            cells.to_timestamp,
            {
                "2020-02-29": datetime(2020, 2, 29),
                "2020-09-06T00:30:00 ": datetime(2020, 9, 6, 0, 30),
            },
            [
                "2019-02-29",
                "2020-9-6",
                "2020-09-06 24:00:00",
                "2020-09-06 10:00",
                "2020-09-06 10:00:00Z",
            ],
        ),
        (
            dates.cutoff_of,
            {"2020-08-31": date(2020, 8, 31), "2020-08-31 anything": date(2020, 8, 31)},
            ["NaT", " 2020-08-31", "2020-08-32", "2020-8-3"],
        ),
        (
            id_lists.parse_id_list,
            {
                "[10 20]": [10, 20],
                " [ 010,\n -2 ,10 ] ": [10, -2, 10],
                "[]": [],
                "[ , ]": [],
            },
            ["[1 ... 9]", "[1.0]", "[1 2", "[1-2]", "[1] [2]", f"[{'1' * 19}]"],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    apply, parse, fitting, unfit
):
    expected = fitting | dict.fromkeys([*unfit, *cells.MISSING_MARKERS, None])
    assert apply(parse, list(expected)) == expected


def test_long_id_lists_are_parsed_without_truncation(apply):
    ids = list(range(200_000))
    complete, truncated = str(ids), str(ids)[:-1]
    assert apply(id_lists.parse_id_list, [complete, truncated]) == {
        complete: ids,
        truncated: None,
    }


def test_weeks_run_from_tuesday_to_monday(apply):
    monday = date(2020, 9, 7)
    tuesday = date(2020, 9, 8)
    assert apply(dates.week_end, [monday, tuesday], "date") == {
        monday: monday,
        tuesday: date(2020, 9, 14),
    }
    assert apply(dates.week_cutoff, [monday, tuesday], "date") == {
        monday: date(2020, 8, 31),
        tuesday: monday,
    }


ID_STRATEGY = st.integers(-(10**18) + 1, 10**18 - 1)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(ID_STRATEGY, st.lists(ID_STRATEGY, max_size=15)),
        min_size=20,
        max_size=40,
    )
)
def test_format_and_parse_round_trip(frame, rows):
    line = id_lists.format_prediction_line(F.col("customer"), F.col("ids"))
    parsed_df = frame("customer long, ids array<long>", rows).select(
        id_lists.parse_line_customer_id(line),
        id_lists.parse_id_list(id_lists.extract_line_list_text(line)),
        id_lists.parse_id_list(id_lists.format_id_list(F.col("ids"))),
        id_lists.is_prediction_line(line),
    )
    assert parsed_df.collect() == [(customer, ids, ids, True) for customer, ids in rows]


@pytest.mark.parametrize(
    "threshold, expected",
    [
        (0.5, (2, 1, 2, 3, 0.625, 2 / 3, 0.5, 7 / 12)),
        (0.95, (0, 0, 4, 4, 0.5, 0, 0, 0.5)),
    ],
)
def test_confusion_matrix_metrics(frame, threshold, expected):
    rows = [
        (1, 0.9),
        (1, 0.5),
        (0, 0.7),
        (1, 0.2),
        (0, 0.1),
        (0, 0.4),
        (1, 0.3),
        (0, 0.05),
    ]
    counts = measures.confusion_counts(
        F.col("label") == 1, measures.is_predicted_positive(F.col("score"), threshold)
    )
    metrics_df = (
        frame("label int, score double", rows)
        .agg(*counts)
        .withColumns(measures.metrics_from_confusion_counts())
    )
    metric_columns = (
        *measures.CONFUSION_COUNTS,
        "accuracy",
        "precision",
        "recall",
        "average_precision",
    )
    assert tuple(metrics_df.select(*metric_columns).first()) == pytest.approx(expected)


def test_ranking_metrics_at_k(frame):
    hits = frame("position int", [[2], [3], [7], [0], [None]]).agg(
        measures.hit_mask(F.col("position")).alias("mask")
    )
    metrics = (
        hits.withColumns(measures.list_metrics_at_k(F.col("mask"), F.lit(5), 4))
        .drop("mask")
        .first()
    )
    gains = [1 / math.log2(position + 1) for position in range(1, 5)]
    assert metrics.asDict() == pytest.approx(
        {
            "mean_ap": (1 / 2 + 2 / 3) / 4,
            "precision": 2 / 4,
            "recall": 2 / 5,
            "hit_rate": 1,
            "ndcg": (gains[1] + gains[2]) / sum(gains),
        }
    )
