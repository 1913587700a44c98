"""Unsupervised anomaly scoring of transactions against each customer's behavioural profile.

A profile covers credit and debit amounts, time of day, and the rate of one-off counterparties.
Scoring is leave-one-out: each transaction is compared with the customer's *other* transactions,
so that an outlier can't mask itself. Profiles with little history are smoothed towards a
bank-wide prior.

The score is the sum of three surprisals (negative log-likelihoods); 0 means entirely typical.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import (
    ACCOUNT_KEY,
    get_account_holders,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.operators.rows import get_latest_rows
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize

SURPRISAL_COLUMNS = ("amount_surprise", "time_surprise", "counterparty_surprise")

# Weight of the bank-wide prior in each customer's profile, as a pseudo-count of transactions.
_PRIOR_ROWS = 5
# Log amounts are assumed to follow a Student's t distribution with these degrees of freedom.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01
_TIME_OF_DAY_BUCKETS = 6

# Profiles are keyed by account holder, falling back to the account if the holder is unknown.
_PARTY_KEY = ("party", "is_customer")
_PAIR_KEY = (*_PARTY_KEY, "counterparty")


def score_anomalies(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per transaction with its ``score`` and the three component surprisals.

    For joint accounts, ``customer_id`` is the holder with the highest anomaly score.
    """
    entries = materialize(_build_party_transactions(transactions, accounts))
    prior = entries.agg(*_profile_aggregates()).first()
    surprisals = (
        _amount_surprisal(prior),
        _time_surprisal(prior),
        _counterparty_surprisal(),
    )

    is_transfer = col("counterparty").isNotNull()
    transfers = entries.filter(is_transfer)
    pair_counts = materialize(
        transfers.groupBy(*_PAIR_KEY).agg(count("*").alias("dealings"))
    )
    counterparty_stats = pair_counts.groupBy(*_PARTY_KEY).agg(
        F.sum("dealings").alias("transfers"),
        count_if(col("dealings") == 1).alias("one_offs"),
    )
    profiles = entries.groupBy(*_PARTY_KEY).agg(*_profile_aggregates())
    profiles = materialize(profiles.join(counterparty_stats, list(_PARTY_KEY), "left"))
    heavy_pairs = HeavyKeys(transfers, _PAIR_KEY)
    heavy_parties = HeavyKeys(entries, _PARTY_KEY)

    def score_entries(df: DataFrame) -> DataFrame:
        with_counts = skew_join(
            df.filter(is_transfer), pair_counts, _PAIR_KEY, heavy=heavy_pairs
        )
        with_counts = with_counts.unionByName(
            df.filter(~is_transfer), allowMissingColumns=True
        )
        scored = skew_join(
            with_counts, profiles, _PARTY_KEY, heavy=heavy_parties
        ).select(
            "transaction_id",
            "account_id",
            when(col("is_customer"), col("party")).alias("customer_id"),
            *[
                value.alias(name)
                for name, value in zip(SURPRISAL_COLUMNS, surprisals, strict=True)
            ],
        )
        return scored.withColumn("score", sum(map(col, SURPRISAL_COLUMNS)))

    # Only the few joint-account transactions have multiple rows and need deduplicating.
    joint_scores = score_entries(entries.filter("is_joint"))
    top_joint_scores = get_latest_rows(
        joint_scores, ["transaction_id"], ["score", "customer_id"]
    )
    return score_entries(entries.filter(~col("is_joint"))).unionByName(top_joint_scores)


def _build_party_transactions(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per transaction and party, with only the columns needed for scoring."""
    entries = select_ledger_entries(
        transactions,
        "amount",
        day_part=(hour("posted_at") * _TIME_OF_DAY_BUCKETS / 24).cast("int"),
        counterparty=col("counterparty_account_id"),
    )
    is_joint = (F.min("customer_id") != F.max("customer_id")).alias("is_joint")
    joint_flags = accounts.groupBy("account_id").agg(is_joint)
    holders = skew_join(get_account_holders(accounts), joint_flags, ACCOUNT_KEY)
    return join_distinct_transactions(entries, holders, "left").select(
        *entries.columns,
        coalesce("customer_id", "account_id", lit(0)).alias("party"),
        col("customer_id").isNotNull().alias("is_customer"),
        col("is_joint").eqNullSafe(True).alias("is_joint"),
    )


def _log_amount() -> Column:
    return log1p(F.abs(col("amount").cast("double")))


def _side() -> Column:
    """Return 1 for a credit and 0 otherwise."""
    return when(col("amount") > 0, 1).otherwise(0)


def _profile_aggregates() -> list[Column]:
    """Aggregate log amounts per side (count, sum, sum of squares) and row counts per day part."""
    log_amounts = [when(_side() == side, _log_amount()) for side in (0, 1)]
    bucket_counts = [
        count_if(col("day_part") == i) for i in range(_TIME_OF_DAY_BUCKETS)
    ]
    return [
        count("*").alias("rows"),
        array(*[count(x) for x in log_amounts]).alias("size_counts"),
        array(*[zeroifnull(F.sum(x)) for x in log_amounts]).alias("size_sums"),
        array(*[zeroifnull(F.sum(x * x)) for x in log_amounts]).alias("size_squares"),
        array(*bucket_counts).alias("day_parts"),
    ]


def _amount_surprisal(prior: Row) -> Column:
    side, log_amount = _side(), _log_amount()
    other_count = col("size_counts")[side] - 1

    def smoothed_mean(sums_col: str, held_out: Column) -> Column:
        prior_mean = try_divide(
            lit(prior[sums_col])[side], lit(prior["size_counts"])[side]
        )
        return (col(sums_col)[side] - held_out + prior_mean * _PRIOR_ROWS) / (
            other_count + _PRIOR_ROWS
        )

    mean = smoothed_mean("size_sums", log_amount)
    variance = greatest(
        smoothed_mean("size_squares", log_amount * log_amount) - mean * mean,
        lit(_MIN_VARIANCE),
    )
    z_squared = (log_amount - mean) * (log_amount - mean) / variance
    return zeroifnull(
        log1p(z_squared / _DEGREES_OF_FREEDOM) * ((_DEGREES_OF_FREEDOM + 1) / 2)
    )


def _time_surprisal(prior: Row) -> Column:
    bucket = col("day_part")
    prior_share = lit(prior["day_parts"])[bucket] / max(prior["rows"], 1)
    smoothed_count = col("day_parts")[bucket] - 1 + prior_share * _PRIOR_ROWS
    return log((col("rows") - 1 + _PRIOR_ROWS) / smoothed_count)


def _counterparty_surprisal() -> Column:
    """Return the surprisal of a one-off counterparty given the party's other transfers, else 0."""
    surprisal = log((col("transfers") + 1) / col("one_offs"))
    return when(col("dealings") == 1, surprisal).otherwise(0.0)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every transaction by how unusual its amount, time and counterparty are."""
    bank = BankTables(spark, folder)
    return score_anomalies(bank.transactions, bank.accounts)
