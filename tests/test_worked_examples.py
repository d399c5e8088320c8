"""Small test cases with hand-computed results. The data is synthetic and includes deliberately invalid rows."""

from datetime import date

from cartcast.plans import evaluation, features, quality, recommenders
from tests.comparison import assert_same_rows
from tests.shops import NAN, make_purchase


def test_label_leakage(spark, shop):
    data_dir = shop(
        train_links=[
            ("2020-08-31", 1, "[10 10 20]"),
            ("2020-08-31 00:00:00", 1, "[20]"),
            ("2020-08-31", 2, "[10]"),
            ("2020-08-31", 3, "[30]"),
            *[
                ("2020-08-24", 1, "[]"),
                ("2020-08-24", None, "[10]"),
                ("NaT", 2, "[10]"),
                ("2020-08-24", 1, "[1.0]"),
            ],
        ],
        validation_links=[("2020-09-07", 1, "[20 30]"), (None, 2, "[10]")],
        purchases=[
            make_purchase("2020-08-31 23:59:59", 1, 10),
            make_purchase("2020-09-01", 1, 10),
            make_purchase("2020-09-07", 1, 20),
            make_purchase("2020-09-02", 2, None),
            make_purchase(None, 3, 30),
        ],
    )
    expected = [
        ("train", date(2020, 8, 31), 4, 2, 1, 1, 3, 2),
        ("val", date(2020, 9, 7), 2, 0, 1, 1, 1, 0),
    ]
    assert_same_rows(quality.audit_label_leakage(spark, data_dir).collect(), expected)


def test_prediction_checks(spark, shop):
    lines = [
        " customer_id, list_product_id\r",
        "1,[10, 20]",
        "",
        "1,[10, 10]",
        "2,[99]",
    ]
    lines += [f"9,{[10] * 13}", "3,[10", None]
    data_dir = shop(
        prediction_lines=[(10 * index, line) for index, line in enumerate(lines)],
        to_predict=[(5, 1), (6, 2), (7, 2), (8, 3), (9, None)],
        products=[[10], [20]],
    )
    assert {
        row[0]: row[1:] for row in quality.check_predictions(spark, data_dir).collect()
    } == {
        "malformed": (3, 20),
        "too_long": (1, 50),
        "repeated_product": (2, 30),
        "unknown_product": (1, 40),
        "unrequested": (1, 50),
        "surplus": (1, 30),
        "unanswered": (3, 7),
    }


def test_baseline_backtest(spark, shop):
    first_week = [
        ("2020-08-25", 1, 10),
        ("2020-08-25", 1, 10),
        ("2020-08-31 20:00", 1, 20),
        ("2020-08-26", 2, 30),
    ]
    second_week = [
        ("2020-09-01", 1, 10),
        ("2020-09-07", 1, 40),
        ("2020-09-02", 3, 30),
        ("2020-09-02", 3, 20),
    ]
    invalid_rows = [(None, 1, 30), *[("2020-08-25", None, 30)] * 3]
    data_dir = shop(
        purchases=[
            make_purchase(*row) for row in first_week + second_week + invalid_rows
        ]
    )
    # Going into the second week, the bestsellers are 10, 20, 30, and customer 1's most recent products are 20, 10.
    assert_same_rows(
        evaluation.backtest_baselines(spark, data_dir).collect(),
        [
            ("bestsellers", date(2020, 8, 24), 2, 0.0, 0.0),
            ("repurchase", date(2020, 8, 24), 2, 0.0, 0.0),
            (
                "bestsellers",
                date(2020, 8, 31),
                2,
                1.0,
                (1 / 2 + (1 / 2 + 2 / 3) / 2) / 2,
            ),
            ("repurchase", date(2020, 8, 31), 2, 0.5, (1 / 2 / 2 + 0) / 2),
        ],
    )


def test_blended_scores(spark, shop):
    incumbent = [(10, 0.25), (10, 1.0), (20, 0.75), (30, 0.5), (50, 0.75), (60, 1.5)]
    challenger = [
        (10, 0.0),
        (20, 0.75),
        (30, NAN),
        (40, 0.75),
        (50, 0.125),
        (None, 1.0),
    ]
    scores_by_model = {
        "incumbent": incumbent,
        "challenger": challenger,
        "third": [(70, 1.0)],
    }
    data_dir = shop(
        scored_pairs=[
            (1, product_id, model, score)
            for model, rows in scores_by_model.items()
            for product_id, score in rows
        ]
    )
    assert sorted(recommenders.blend_model_scores(spark, data_dir).collect()) == [
        (1, 1, 20, 0.75, 2, 1),
        (1, 2, 40, 0.75, None, 2),
        (1, 3, 10, 0.5, 1, 4),
        (1, 4, 30, 0.5, 4, None),
    ]


def test_customer_rfm_scores(spark, shop):
    rows = [
        ("2020-09-01", 1, 0.1),
        ("2020-09-03 12:00", 1, 0.2),
        ("2020-09-03", 2, 0.3),
        ("2020-09-01", 3, NAN),
    ]
    rows += [*[("2020-09-05", 4, 2.0)] * 3, (None, 3, 50.0), ("2020-09-09", None, 1.0)]
    data_dir = shop(
        purchases=[
            make_purchase(timestamp, customer_id, 10, price)
            for timestamp, customer_id, price in rows
        ]
    )
    assert sorted(features.customer_rfm_scores(spark, data_dir).collect()) == [
        (1, date(2020, 9, 3), 2, 0.3, 2, 3, 2),
        (2, date(2020, 9, 3), 1, 0.3, 2, 1, 2),
        (3, date(2020, 9, 1), 1, 0.0, 1, 1, 1),
        (4, date(2020, 9, 5), 3, 6.0, 4, 4, 4),
    ]


def test_threshold_sweep(spark, shop):
    rows = [(0.29, 1), (0.29, 1), (0.1, 0), (0.57, 0), (1.0, 1), (NAN, 1), (0.9, None)]
    data_dir = shop(scored_pairs=[(None, 10, "model", *row) for row in rows])
    # Inclusive upper bound of each threshold range, mapped to its TP, FP, FN, precision, recall and F1.
    metrics_by_range = {
        10: (3, 2, 0, 3 / 5, 1.0, 6 / 8),
        29: (3, 1, 0, 3 / 4, 1.0, 6 / 7),
        57: (1, 1, 2, 1 / 2, 1 / 3, 2 / 5),
        100: (1, 0, 2, 1.0, 1 / 3, 2 / 4),
    }
    expected = [
        (
            "model",
            pct,
            *metrics_by_range[min(end for end in metrics_by_range if end >= pct)],
            pct == 11,
        )
        for pct in range(101)
    ]
    assert_same_rows(evaluation.threshold_sweep(spark, data_dir).collect(), expected)


def test_candidate_recall(spark, shop):
    data_dir = shop(
        scored_pairs=[
            *((1, product_id, "wide", 0.1) for product_id in range(1, 31)),
            (1, 30, "wide", 0.9),
            (7, 1, "off", 0.5),
        ],
        validation_links=[
            (None, 1, "[11 12 12 30]"),
            (None, 1, "[25 99]"),
            (None, 2, "[1]"),
            (None, None, "[1]"),
        ],
    )
    # Product 30 ranks first and ties are broken by product ID, so 11 ranks 12th, 12 ranks 13th and 25 ranks 26th.
    wide_counts = [(12, 12, 2), (25, 25, 3), (50, 30, 4), (100, 30, 4)]
    expected = [
        ("wide", k, num_candidates, 5, hits, hits / 5, hits / 6)
        for k, num_candidates, hits in wide_counts
    ]
    expected += [("off", k, 1, 0, 0, None, 0.0) for k, *_ in wide_counts]
    assert_same_rows(evaluation.candidate_recall(spark, data_dir).collect(), expected)
