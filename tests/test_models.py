"""Test that the models beat their baselines on holdout data without data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support.compare import connect
from tests.support.frames import row_counts, create_df
from tests.support.messy import build_messy_source
from tests.support.source import Source, format_timestamp
from tillhouse.definitions import build_sql_statement
from tillhouse.models.forecast import branch_sales_forecast, forecast_holdout
from tillhouse.models.segments import SHARE_FEATURES, branch_segments
from tillhouse.models.service_type import service_type_classifier
from tillhouse.sources.feed_layouts import HEADERS, LINES, SERVICE_TYPES

START = date(2020, 1, 1)


def header(number, day_offset, **overrides):
    return {
        "transaction_number": f"R{number}",
        "st_transaction_date": format_timestamp(START + timedelta(day_offset)),
        **overrides,
    }


@pytest.mark.parametrize(
    "model", [branch_sales_forecast, service_type_classifier, branch_segments]
)
def test_empty_input_returns_no_rows(spark, source, model):
    assert model(spark, source.path).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, scale):
    daily_totals = (
        connect(data_dir / scale)
        .sql(build_sql_statement("daily_branch_totals"))
        .fetchall()
    )
    sales = {
        (branch, day): float(net_sales)
        for branch, day, _, net_sales, *_ in daily_totals
        if branch
    }
    cutoff = max(day for _, day in sales) - timedelta(14)
    rows = branch_sales_forecast(spark, str(data_dir / scale)).collect()

    train_branches = {branch for branch, day in sales if day <= cutoff}
    expected_keys = {
        (branch, cutoff + timedelta(horizon))
        for branch in train_branches
        for horizon in range(1, 15)
    }
    assert Counter(row[:3] for row in rows) == {
        (*key, sales.get(key, 0.0)): 1 for key in expected_keys
    }
    assert all(row.predicted_sales >= 0 for row in rows)

    def predict_seasonal_naive(row):
        return sales.get(
            (row.st_branch_id, cutoff - timedelta((cutoff - row.sales_date).days % 7)),
            0.0,
        )

    model_sse = sum((row.predicted_sales - row.actual_sales) ** 2 for row in rows)
    assert model_sse < 0.8 * sum(
        (predict_seasonal_naive(row) - row.actual_sales) ** 2 for row in rows
    )
    if scale != "sf0.001":
        actual_total = sum(row.actual_sales for row in rows)
        assert sum(row.predicted_sales for row in rows) == pytest.approx(
            actual_total, rel=0.15
        )


def test_forecast_beats_baseline_on_low_noise_sales_with_trend(spark):
    rng = random.Random(0)
    sales = {
        (f"B{branch}", day): 1e6
        * (1 + day / 600)
        * (1 + (day + branch) % 7 / 10)
        * rng.gauss(1, 0.005)
        for branch in range(20)
        for day in range(91)
    }
    rows = [
        (branch, START + timedelta(day), amount, 50_000)
        for (branch, day), amount in sales.items()
    ]
    daily_df = create_df(
        spark,
        "st_branch_id string, sales_date date, sales double, receipts bigint",
        rows,
    )
    model_sse = sum(
        (row.predicted_sales - row.actual_sales) ** 2
        for row in forecast_holdout(daily_df, 14).collect()
    )
    baseline_sse = sum(
        (amount - sales[branch, 70 + day % 7]) ** 2
        for (branch, day), amount in sales.items()
        if day >= 77
    )
    assert model_sse < 0.3 * baseline_sse


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark, source):
    def get_sales(day):
        return 999 if day >= 42 else 10 * (day % 7)

    source.add(
        HEADERS,
        *[header(day, day, st_net_price=str(get_sales(day))) for day in range(56)],
    )
    source.add(
        HEADERS,
        header(100, 50, st_branch_id="opened later"),
        header(101, 90, st_branch_id=""),
    )
    assert row_counts(branch_sales_forecast(spark, source.path)) == {
        ("001", START + timedelta(day), 999, 10 * (day % 7)): 1 for day in range(42, 56)
    }


def test_forecast_is_zero_for_refund_only_history(spark, source):
    source.add(HEADERS, header(1, 0, st_net_price="-5"), header(2, 14))
    assert row_counts(branch_sales_forecast(spark, source.path), "predicted_sales") == {
        (0.0,): 14
    }


def test_classifier_beats_majority_class_baseline(spark, data_dir):
    rows = service_type_classifier(spark, str(data_dir / "sf0.01")).collect()
    train_label_counts = Counter(
        row.known_dtype for row in rows if row.split == "train"
    )
    test_rows = [row for row in rows if row.split == "test"]
    assert (
        len(test_rows) >= 500
        and {row.predicted_dtype for row in rows} <= train_label_counts.keys()
    )
    baseline_correct = sum(
        row.known_dtype == train_label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert sum(
        row.known_dtype == row.predicted_dtype for row in test_rows
    ) > baseline_correct + 0.25 * len(test_rows)


def test_classifier_assigns_split_and_prediction_to_every_current_header(
    spark, tmp_path
):
    source_path = build_messy_source(tmp_path, seed=4).path
    expected = connect(source_path).sql(
        f"""WITH types AS (
            SELECT transaction_number, min(dtype) AS known FROM ({build_sql_statement("valid_service_types")})
            WHERE dtype <> '' GROUP BY ALL HAVING count(DISTINCT dtype) = 1)
        SELECT transaction_number, known, CASE WHEN known IS NULL THEN 'unlabelled'
            WHEN max(st_transaction_date) OVER () - st_transaction_date < 14 THEN 'test' ELSE 'train' END
        FROM ({build_sql_statement("current_headers")}) LEFT JOIN types USING (transaction_number)"""
    )
    result_df = service_type_classifier(spark, source_path)
    assert row_counts(
        result_df, "transaction_number", "known_dtype", "split"
    ) == Counter(expected.fetchall())
    assert (
        row_counts(result_df, "predicted_dtype").keys()
        <= row_counts(result_df.where("split = 'train'"), "known_dtype").keys()
    )


def test_holdout_labels_do_not_affect_predictions(spark, tmp_path):
    for holdout_label in ("IN", "NEW"):
        source = Source(tmp_path / holdout_label)
        expected = {f"R{day}": ["IN", "OUT"][day % 2] for day in range(40)}
        source.add(HEADERS, *[header(day, day) for day in range(40)])
        source.add(
            LINES,
            *[
                {"transaction_number": receipt, "plu": f"for {label}"}
                for receipt, label in expected.items()
            ],
        )
        labels = expected | {f"R{day}": holdout_label for day in range(26, 40)}
        source.add(
            SERVICE_TYPES,
            *[
                {"transaction_number": receipt, "dtype": label}
                for receipt, label in labels.items()
            ],
        )
        predictions_df = service_type_classifier(spark, source.path)
        assert set(
            row_counts(predictions_df, "transaction_number", "predicted_dtype")
        ) == set(expected.items())


def test_predictions_require_at_least_one_training_receipt(spark, source):
    source.add(HEADERS, header(1, 0), header(2, 13))
    source.add(SERVICE_TYPES, {})
    result_df = service_type_classifier(spark, source.path)
    assert set(row_counts(result_df, "split", "predicted_dtype")) == {
        ("test", None),
        ("unlabelled", None),
    }
    source.add(HEADERS, header(3, 14))
    assert row_counts(
        service_type_classifier(spark, source.path), "predicted_dtype"
    ) == {("IN",): 3}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_lower_inertia_than_morning_share_quartiles(
    spark, data_dir, scale
):
    branches = branch_segments(spark, str(data_dir / scale)).toPandas()
    branches = branches.sort_values(
        ["morning_share", "st_branch_id"], ignore_index=True
    )
    features = branches[list(SHARE_FEATURES)]

    def compute_inertia(segments):
        return (
            ((features - features.groupby(segments).transform("mean")) ** 2).sum().sum()
        )

    assert set(branches.segment) == {0, 1, 2, 3}
    assert compute_inertia(branches.segment) < 0.9 * compute_inertia(
        4 * branches.index // len(branches)
    )


def test_no_segment_is_empty_when_most_branches_are_identical(spark, source):
    timestamps = [format_timestamp(6, hour=10)] * 20 + [
        format_timestamp(6, hour=11),
        format_timestamp(6, hour=17),
        format_timestamp(5, hour=16),
    ]
    source.add(
        HEADERS,
        *[
            header(i, 0, st_branch_id=f"{i}", st_transaction_date=ts)
            for i, ts in enumerate(timestamps)
        ],
    )
    result_df = branch_segments(spark, source.path)
    assert row_counts(result_df, *SHARE_FEATURES) == {
        (1, 0, 0): 20,
        (0, 0, 0): 1,
        (0, 1, 0): 1,
        (0, 0, 1): 1,
    }
    assert sorted(row_counts(result_df, "segment").values()) == [1, 1, 1, 20]


def test_handles_fewer_distinct_feature_vectors_than_segments(spark, source):
    source.add(
        HEADERS,
        *[
            header(i, 0, st_branch_id=branch)
            for i, branch in enumerate(["1", "2", "", None])
        ],
    )
    result_df = branch_segments(spark, source.path)
    assert set(row_counts(result_df, "st_branch_id", "receipts", "segment")) == {
        ("1", 1, 0),
        ("2", 1, 0),
    }
