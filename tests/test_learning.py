"""Tests for model accuracy on held-out data, data leakage and edge-case input."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlight import learning
from ledgerlight.learning.anomalies import SURPRISAL_COLUMNS
from ledgerlight.learning.forecast import (
    HISTORY_END,
    compute_daily_volumes,
    forecast_volumes,
)
from ledgerlight.learning.risk import (
    RISK_MODEL,
    fit_risk_model,
    score_customers,
    score_with_stored_model,
    with_labels,
)
from ledgerlight.queries import get_package_queries
from ledgerlight.sources.folder import BankTables
from tests.banks import NOON, make_transaction
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    connect,
    collect_row_counts,
)

USAGE_SQL = """
SELECT customer_id, count(*) AS transactions,
       sum(greatest(amount, 0))::DECIMAL(28, 2) AS credit_amount,
       sum(greatest(-amount, 0))::DECIMAL(28, 2) AS debit_amount,
       sum(if(upper(trim(transaction_type, ' ')) = 'CASH', abs(amount), 0))::DECIMAL(28, 2)
           AS cash_amount
FROM (SELECT DISTINCT * FROM bank_transaction)
JOIN (SELECT DISTINCT account_id, customer_id FROM bank_account) USING (account_id)
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY customer_id
"""
DAILY_VOLUMES_SQL = """
SELECT branch_id, posted_at::DATE, count(DISTINCT transaction_id)
FROM bank_transaction
JOIN bank_account USING (account_id)
WHERE branch_id IS NOT NULL
GROUP BY ALL
"""


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores_pdf: pd.DataFrame) -> float:
    is_positive = scores_pdf.label == 1
    u_statistic = (
        scores_pdf.score.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


@pytest.mark.parametrize("query", get_package_queries("learning").values())
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert_rows(query(spark, empty_folder), [])


def test_risk_model_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, large_folder, tmp_path
):
    scores_pdf = as_pandas(
        learning.customer_risk_model(spark, large_folder, str(tmp_path))
    )
    assert scores_pdf.customer_id.is_unique
    assert scores_pdf.score.between(0, 1).all()
    assert area_under_roc(scores_pdf[scores_pdf.subset == "test"]) > 0.85

    incomplete_model_dir = tmp_path / RISK_MODEL / "2"
    incomplete_model_dir.mkdir()
    rescored_pdf = as_pandas(
        score_with_stored_model(BankTables(spark, large_folder), str(tmp_path))
    )
    ordered_scores = [
        pdf.sort_values("customer_id").score.tolist()
        for pdf in (scores_pdf, rescored_pdf)
    ]
    assert ordered_scores[0] == pytest.approx(ordered_scores[1])


def test_label_uses_latest_valid_review_outcome(make_bank):
    february = date(2025, 2, 28)
    march = date(2025, 3, 1)
    bank = make_bank(
        bank_customer=[(customer_id, None, None) for customer_id in (1, 2, 3)],
        customer_reviews=[
            (1, 1, february, "CLEARED"),
            (2, 1, february, "REPORTED"),
            (3, 1, march, None),
            (5, 2, february, "REPORTED"),
            (4, 2, march, "CLEARED"),
            (6, 3, february, "reported"),
            (7, 4, february, "REPORTED"),
        ],
    )
    labelled_df = with_labels(
        bank.customers.select("customer_id"), bank.customer_reviews
    )
    assert_rows(labelled_df, [(1, 1, "train"), (2, 0, "test"), (3, None, "unlabelled")])


def test_holdout_labels_do_not_leak_into_risk_model(spark):
    def fit_and_score(train_labels: tuple[int, int], test_label: int) -> list[float]:
        label_subset_pairs = zip(
            (*train_labels, test_label), ("train", "train", "test"), strict=True
        )
        rows = [
            (customer_id, float(customer_id), *pair)
            for customer_id, pair in enumerate(label_subset_pairs)
        ]
        labelled_df = spark.createDataFrame(
            rows, ["customer_id", "feature", "label", "subset"]
        )
        return [
            row.score
            for row in score_customers(
                fit_risk_model(labelled_df), labelled_df
            ).collect()
        ]

    assert fit_and_score((0, 1), test_label=0) == pytest.approx(
        fit_and_score((0, 1), test_label=1)
    )
    assert fit_and_score((0, 0), test_label=1) == pytest.approx([0.5] * 3)


@pytest.mark.parametrize("bank", ["large_folder", "odd_folder"])
def test_segments_have_low_within_cluster_variance(spark, request, bank):
    folder = request.getfixturevalue(bank)
    result = learning.customer_segments(spark, folder)
    assert_matches_sql(result.drop("segment"), USAGE_SQL, folder)

    segments_pdf = as_pandas(result)
    features = np.log1p(
        segments_pdf.drop(columns=["customer_id", "segment"]).astype(float)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(segments_pdf.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((features - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    inertia = (
        ((features - centroids.loc[segments_pdf.segment].to_numpy()) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf.segment) <= set(range(6))
    assert (distances.idxmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert inertia <= 0.4 * (features**2).to_numpy().sum()


def test_customers_with_identical_features_share_segment(spark, make_bank):
    bank = make_bank(
        bank_transaction=[make_transaction(1, 1, 5)],
        bank_account=[(1, 1, 1), (1, 2, 1)],
    )
    assert collect_row_counts(
        learning.customer_segments(spark, bank.folder), "segment"
    ) == {(0,): 2}


def test_forecast_outperforms_branch_daily_mean_baseline(spark, large_folder):
    daily_counts = connect(large_folder).sql(DAILY_VOLUMES_SQL).fetchall()
    volumes = Counter({(branch, day): n for branch, day, n in daily_counts})
    history_totals = Counter()
    for (branch, day), count in volumes.items():
        history_totals[branch] += count * (day <= HISTORY_END)
    history_days = (HISTORY_END - min(day for _, day in volumes)).days + 1

    rows = learning.branch_volume_forecast(spark, large_folder).collect()
    forecast_dates = [
        HISTORY_END + timedelta(day_offset) for day_offset in range(1, 29)
    ]
    expected = [
        (branch, day, volumes[branch, day])
        for branch in +history_totals
        for day in forecast_dates
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    forecast_sse = sum((row.actual - row.forecast) ** 2 for row in rows)
    baseline_sse = sum(
        (row.actual - history_totals[row.branch_id] / history_days) ** 2 for row in rows
    )
    assert forecast_sse < 0.5 * baseline_sse


def test_future_data_does_not_leak_into_forecast(spark, odd_folder):
    bank = BankTables(spark, odd_folder)
    volumes = compute_daily_volumes(bank.transactions, bank.accounts)
    full_data_forecasts, history_only_forecasts = (
        [
            row.forecast
            for row in sorted(forecast_volumes(input_df, HISTORY_END).collect())
        ]
        for input_df in (volumes, volumes.where(col("day") <= HISTORY_END))
    )
    assert full_data_forecasts == pytest.approx(history_only_forecasts)
    assert all(0 <= forecast < math.inf for forecast in full_data_forecasts)


def test_forecast_handles_single_day_of_history(spark):
    volumes = spark.createDataFrame(
        [(1, HISTORY_END, 4)], ["branch_id", "day", "actual"]
    )
    forecasts = [
        row.forecast for row in forecast_volumes(volumes, HISTORY_END, days=3).collect()
    ]
    assert forecasts == pytest.approx([4] * 3, rel=0.01)


def test_predicted_types_match_holdout_labels(spark, sample_folder):
    predictions_pdf = as_pandas(learning.transaction_type_repair(spark, sample_folder))
    holdout_pdf = predictions_pdf.dropna(subset="known_type")
    assert predictions_pdf.transaction_id.is_unique
    assert predictions_pdf.predicted_type.notna().all()
    assert (holdout_pdf.known_type == holdout_pdf.predicted_type).mean() > 0.9


def test_type_classifier_trains_on_earlier_rows_and_reads_end_of_long_memo(
    spark, make_bank
):
    october = NOON.replace(month=10, hour=0)
    training_rows = [
        make_transaction(n, 1, -5, kind=" cash", memo="ATM") for n in range(5)
    ]
    training_rows += [
        make_transaction(n, 1, -5, kind="FEE", memo="Gebühr") for n in range(5, 10)
    ]
    inference_rows = [
        make_transaction(10, 1, -5, october, "CARD", memo="atm"),
        make_transaction(11, None, None, kind="MISC", memo="see " * 5000 + "GEBÜHR"),
    ]
    bank = make_bank(bank_transaction=training_rows + inference_rows * 2)
    predictions = learning.transaction_type_repair(spark, bank.folder)
    assert_rows(predictions, [(10, "CARD", "CASH"), (11, None, "FEE")])


def test_anomaly_scores_use_per_customer_baseline(spark, make_bank):
    night = NOON.replace(hour=3)
    small_day_debits = [make_transaction(n, 1, -20 - n % 9, other=7) for n in range(60)]
    large_night_debits = [
        make_transaction(n, 2, -90_000 - n, night, other=n) for n in range(60, 120)
    ]
    anomalies = [
        make_transaction(200, 1, -90_000, other=7),
        make_transaction(201, 1, -25, night, other=7),
        make_transaction(202, 1, -25, other=8),
    ]
    bank = make_bank(
        bank_transaction=small_day_debits + large_night_debits + anomalies,
        bank_account=[(1, 1, 1), (2, 2, 1)],
    )
    scores_pdf = as_pandas(learning.transaction_anomaly_scores(spark, bank.folder))
    scores_pdf = scores_pdf.set_index("transaction_id")
    assert set(scores_pdf.score.nlargest(3).index) == {200, 201, 202}
    assert [scores_pdf[column].idxmax() for column in SURPRISAL_COLUMNS] == [
        200,
        201,
        202,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_each_edge_case_transaction_gets_one_finite_score(spark, odd_folder):
    scores_pdf = as_pandas(learning.transaction_anomaly_scores(spark, odd_folder))
    transactions_pdf = as_pandas(BankTables(spark, odd_folder).transactions)
    assert sorted(scores_pdf.transaction_id) == sorted(
        set(transactions_pdf.transaction_id)
    )
    assert np.isfinite(scores_pdf.score).all()
    assert (scores_pdf[list(SURPRISAL_COLUMNS)] >= 0).all(axis=None)
