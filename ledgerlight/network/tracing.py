"""Trace the possible destinations of funds from reported customers' accounts."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerlight.operators.joins import prefilter_by_key, skew_join
from ledgerlight.operators.ledger import is_payment, payments
from ledgerlight.operators.rows import union_all
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import Scratch, materialize

_HOPS_PER_PASS = 4


def get_reported_accounts(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the accounts of customers who have ever been reported."""
    reported_customers = (
        reviews.filter(col("outcome") == "REPORTED").select("customer_id").distinct()
    )
    reported_accounts = skew_join(
        accounts, reported_customers, ["customer_id"], "left_semi"
    )
    return reported_accounts.select("account_id").distinct()


def trace_funds(
    transactions: DataFrame, sources: DataFrame, min_amount: int = 5_000
) -> DataFrame:
    """Return all other accounts reachable from ``sources`` via strictly time-ordered large payments.

    An earlier arrival at an account allows every outgoing payment that a later one does, so only the
    earliest is kept, and each hop expands from the accounts whose arrival time just improved.
    Each pass runs several hops and writes only the arrivals it improved.
    """
    spark = transactions.sparkSession
    with Scratch(spark) as payment_scratch, Scratch(spark) as arrival_scratch:
        candidate_payments = payment_scratch.save(
            _flag_source_payments(transactions, sources, min_amount)
        )
        heavy_payers = HeavyKeys(candidate_payments, ["payer"])
        known_arrivals = [
            arrival_scratch.keep(
                _aggregate_arrivals(candidate_payments.filter("from_source"), 1)
            )
        ]
        for pass_number in count(1):
            hop_arrivals = [known_arrivals[-1].filter("improved")]
            if hop_arrivals[0].isEmpty():
                return materialize(
                    _get_earliest_arrivals(union_all(known_arrivals)).drop("improved")
                )
            for hop in range(_HOPS_PER_PASS):
                frontier = (
                    hop_arrivals[-1]
                    .select("account_id", "first_reached_at")
                    .toDF("payer", "since")
                )
                outgoing_payments = skew_join(
                    candidate_payments, frontier, ["payer"], heavy=heavy_payers
                )
                traversed_payments = outgoing_payments.filter(
                    col("posted_at") > col("since")
                )
                hop_arrivals.append(
                    _aggregate_arrivals(
                        traversed_payments, (pass_number - 1) * _HOPS_PER_PASS + hop + 2
                    )
                )
            new_arrivals = _get_earliest_arrivals(
                _union_with_frontier(hop_arrivals[1:])
            )
            known_arrivals.append(
                arrival_scratch.keep(
                    _filter_earlier_arrivals(
                        new_arrivals, "account_id", "first_reached_at", known_arrivals
                    )
                )
            )

            # Compact arrivals and prune payments after 2, 4, 8, ... passes to amortise the cost.
            if pass_number > 1 and pass_number.bit_count() == 1:
                stale_batches, known_arrivals = known_arrivals, [
                    arrival_scratch.keep(
                        _get_earliest_arrivals(_union_with_frontier(known_arrivals))
                    )
                ]
                arrival_scratch.free(*stale_batches)
                candidate_payments = payment_scratch.save(
                    _filter_earlier_arrivals(
                        candidate_payments, "payee", "posted_at", known_arrivals
                    )
                )
                heavy_payers = HeavyKeys(candidate_payments, ["payer"])


def _aggregate_arrivals(traversed_payments: DataFrame, hops: int) -> DataFrame:
    return traversed_payments.groupBy(col("payee").alias("account_id")).agg(
        lit(hops).alias("hops"),
        F.min("posted_at").alias("first_reached_at"),
        lit(True).alias("improved"),
    )


def _union_with_frontier(arrivals: list[DataFrame]) -> DataFrame:
    """Union the arrivals, clearing ``improved`` on all but the last, not yet expanded, batch."""
    expanded = [batch.withColumn("improved", lit(False)) for batch in arrivals[:-1]]
    return union_all([*expanded, arrivals[-1]])


def _filter_earlier_arrivals(
    df: DataFrame, account_col: str, time_col: str, known_arrivals: list[DataFrame]
) -> DataFrame:
    """Keep the rows that precede every known arrival at their account."""
    arrivals = union_all(known_arrivals).withColumnRenamed("account_id", account_col)
    by_account = prefilter_by_key(arrivals, df, account_col).groupBy(account_col)
    joined = skew_join(
        df,
        by_account.agg(F.min("first_reached_at").alias("best")),
        [account_col],
        "left",
    )
    return joined.filter(col("best").isNull() | (col(time_col) < col("best"))).drop(
        "best"
    )


def _flag_source_payments(
    transactions: DataFrame, sources: DataFrame, min_amount: int
) -> DataFrame:
    """Flag large payments from a source, and drop those to a source, which reach no new accounts."""
    sources = sources.select("account_id").distinct()
    debits = transactions.filter(is_payment(min_amount))
    candidate_payments = skew_join(
        payments(transactions, min_amount).select("payer", "payee", "posted_at"),
        sources.toDF("payee"),
        ["payee"],
        "left_anti",
        HeavyKeys(debits, ["counterparty_account_id"]),
    )
    source_flags = sources.toDF("payer").withColumn("from_source", lit(True))
    return skew_join(
        candidate_payments,
        source_flags,
        ["payer"],
        "left",
        HeavyKeys(debits, ["account_id"]),
    )


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return each account's earliest arrival, marked ``improved`` if it precedes all known before."""
    arrival_time = col("first_reached_at")
    previous_earliest = F.min(when(~col("improved"), arrival_time))
    return arrivals.groupBy("account_id").agg(
        F.min("hops").alias("hops"),
        F.min(arrival_time).alias("first_reached_at"),
        (~F.min(arrival_time).eqNullSafe(previous_earliest)).alias("improved"),
    )


def funds_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace large payments forward in time from the accounts of reported customers."""
    bank = BankTables(spark, folder)
    sources = materialize(get_reported_accounts(bank.accounts, bank.customer_reviews))
    return trace_funds(bank.transactions, sources)
