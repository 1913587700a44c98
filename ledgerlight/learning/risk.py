"""Predict which customers analysts are likely to report, based on past case outcomes."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, hour, lit, log1p, when

from ledgerlight.functions.text import canonical_type
from ledgerlight.monitoring.cash import NEAR_LIMIT, REPORTING_LIMIT
from ledgerlight.operators.ledger import (
    get_account_holders,
    join_distinct_transactions,
    get_latest_review_outcomes,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.models import load_model, save_model
from ledgerlight.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

RISK_MODEL = "customer_risk"

# Cases decided on or after this day are held out to test the model.
TEST_START_DATE = date(2025, 3, 1)

_LARGE_TRANSFER_THRESHOLD = 5_000
_LABEL_COLUMNS = ("customer_id", "label", "subset")


def _behaviour_conditions() -> dict[str, Column]:
    """Return a named predicate for each transaction category that is counted per customer."""
    amount = col("amount")
    transaction_type = col("kind")
    is_cash = transaction_type.eqNullSafe("CASH")
    return {
        "cash": is_cash,
        "cash_near_limit": is_cash & amount.between(NEAR_LIMIT, REPORTING_LIMIT),
        "cash_over_limit": is_cash & (F.abs(amount) > REPORTING_LIMIT),
        "large_in": ~is_cash & (amount >= _LARGE_TRANSFER_THRESHOLD),
        "large_out": ~is_cash & (amount <= -_LARGE_TRANSFER_THRESHOLD),
        "large_internal": col("internal")
        & (F.abs(amount) >= _LARGE_TRANSFER_THRESHOLD),
        "whole_hundreds": (amount != 0) & (amount % 100 == 0),
        "at_night": col("at_night") & transaction_type.isin("CASH", "CARD", "TRANSFER"),
    }


def build_customer_features(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one row of account activity features per customer; all 0 if there is no activity."""
    behaviours = _behaviour_conditions()
    amount = col("amount")
    metrics = {
        "largest": F.max(F.abs(amount)),
        "transactions": count("*"),
        "credits": F.sum(when(amount > 0, amount)),
        "debits": F.sum(when(amount < 0, -amount)),
        "cash_in": F.sum(when(behaviours["cash"] & (amount > 0), amount)),
        "cash_out": F.sum(when(behaviours["cash"] & (amount < 0), -amount)),
        **{name: count_if(condition) for name, condition in behaviours.items()},
    }
    entries = select_ledger_entries(
        transactions,
        amount=amount.cast("double"),
        kind=canonical_type(),
        internal=col("counterparty_account_id").isNotNull(),
        at_night=hour("posted_at") < 6,
    )
    activity = (
        join_distinct_transactions(entries, get_account_holders(accounts))
        .groupBy("customer_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )

    def col_or_zero(name: str) -> Column:
        return coalesce(col(name).cast("double"), lit(0.0))

    log_features = [log1p(col_or_zero(name)).alias(f"log_{name}") for name in metrics]
    # Add 5 to the denominator to avoid extreme shares for customers with few transactions.
    shares = [
        (col_or_zero(n) / (col_or_zero("transactions") + 5)).alias(f"{n}_share")
        for n in behaviours
    ]
    cash_income_share = (col_or_zero("cash_in") / (col_or_zero("credits") + 1)).alias(
        "cash_income_share"
    )
    all_customers = (
        customers.select("customer_id").distinct().join(activity, "customer_id", "left")
    )
    return all_customers.select(
        "customer_id", *log_features, *shares, cash_income_share
    )


def with_labels(
    features: DataFrame, reviews: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Add each customer's latest decided outcome as ``label`` and its data split as ``subset``."""
    labels = get_latest_review_outcomes(reviews).select(
        "customer_id",
        col("is_reported").cast("int").alias("label"),
        when(col("review_date") < test_from, "train").otherwise("test").alias("subset"),
    )
    return features.join(labels, "customer_id", "left").fillna({"subset": "unlabelled"})


def fit_risk_model(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training set, regularised for a few dozen positives."""
    feature_cols = [name for name in labelled.columns if name not in _LABEL_COLUMNS]
    training = labelled.filter(col("subset") == "train")
    if tuple(training.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        log.warning(
            "Training needs both reported and cleared customers; all scores will be 0.5"
        )
        zero_features = [lit(0.0).alias(name) for name in feature_cols]
        training = labelled.sparkSession.range(2).select(
            col("id").alias("label"), *zero_features
        )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.1, tol=1e-4)]).fit(
        training
    )


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that the customer is reported."""
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(features).select(*features.columns, score)


def score_with_stored_model(bank: BankTables, output: str) -> DataFrame:
    """Score every customer with the model that ``customer_risk_model`` last saved to ``output``."""
    model = load_model(bank.spark, f"{output}/{RISK_MODEL}")
    features = build_customer_features(bank.customers, bank.accounts, bank.transactions)
    return score_customers(model, features).select("customer_id", "score")


def customer_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train a risk model on analyst review outcomes, save it and score every customer."""
    bank = BankTables(spark, folder)
    features = build_customer_features(bank.customers, bank.accounts, bank.transactions)
    labelled = materialize(with_labels(features, bank.customer_reviews, test_from))
    model = fit_risk_model(labelled)
    save_model(
        spark, model, f"{output or new_scratch_path(spark, 'models')}/{RISK_MODEL}"
    )
    return score_customers(model, labelled).select(*_LABEL_COLUMNS, "score")
