"""Cluster customers into peer groups by account usage."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log1p, when

from ledgerlight.functions.money import credit_total, debit_total, total_or_zero
from ledgerlight.functions.text import is_cash
from ledgerlight.operators.ledger import (
    get_account_holders,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize

log = logging.getLogger(__name__)

USAGE_FEATURES = ("transactions", "credit_amount", "debit_amount", "cash_amount")


def compute_customer_usage(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count transactions and sum credits, debits and cash per customer, skipping null amounts."""
    entries = select_ledger_entries(
        transactions.dropna(subset="amount"), "amount", is_cash=is_cash()
    )
    return (
        join_distinct_transactions(entries, get_account_holders(accounts))
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            credit_total().alias("credit_amount"),
            debit_total().alias("debit_amount"),
            total_or_zero(when(col("is_cash"), F.abs("amount"))).alias("cash_amount"),
        )
    )


def assign_segments(
    usage: DataFrame, num_segments: int = 6, seed: int = 1, max_iter: int = 50
) -> DataFrame:
    """Assign a ``segment`` using k-means on log-transformed, standardised usage features."""
    usage = materialize(usage)
    log_features = array(*map(log1p, USAGE_FEATURES))
    min_point, max_point = usage.agg(F.min(log_features), F.max(log_features)).first()
    if min_point == max_point:
        # MLlib's k-means fails with fewer than two distinct points.
        return usage.withColumn("segment", lit(0))
    points = usage.withColumn("point", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=max_iter, tol=0.02, seed=seed
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(points)
    if model.stages[-1].summary.numIter >= max_iter:
        log.warning(
            "k-means took all of its %d steps, and may not have settled", max_iter
        )
    return model.transform(points).select(*usage.columns, "segment")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six behavioural segments to use as peer groups for monitoring."""
    bank = BankTables(spark, folder)
    return assign_segments(compute_customer_usage(bank.transactions, bank.accounts))
