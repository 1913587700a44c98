"""Find accounts where payments converge, using PageRank weighted by payment value.

An account's score is the sum of its payers' contributions plus a uniform base score, modelled as a
virtual teleport node. Each iteration is then one join and aggregation, with nothing collected to the
driver in between, so several iterations run as one Spark query and reuse a shuffle of the edges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import payments
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import Scratch, materialize

_ITERATIONS_PER_WRITE = 5
_MIN_ID = -(2**63)


def rank_accounts(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``score`` and number of ``payers`` for each account in the payment graph."""
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    pair_totals = materialize(
        payments(transactions)
        .groupBy("payer", "payee")
        .agg(F.sum("value").alias("value"))
    )
    accounts = materialize(
        pair_totals.select(col("payer").alias("account_id"), col("value").alias("paid"))
        .unionByName(
            pair_totals.select(col("payee").alias("account_id")),
            allowMissingColumns=True,
        )
        .groupBy("account_id")
        .agg(
            F.sum("paid").alias("paid"), count_if(col("paid").isNull()).alias("payers")
        )
    )
    uniform_weight = 1 / max(accounts.count(), 1)
    teleport_id = _get_unused_id(accounts)
    edges = materialize(
        _build_weighted_edges(
            pair_totals, accounts, teleport_id, damping, uniform_weight
        )
    )
    heavy_keys = HeavyKeys(edges, ["source"])
    scratch = Scratch(transactions.sparkSession)

    # Every account starts with only the base score.
    contributions = edges.filter(col("source") == teleport_id).withColumn(
        "held", lit(uniform_weight)
    )
    for iteration in range(1, iterations + 1):
        ranks = contributions.groupBy("target").agg(
            F.sum(col("held") * col("weight")).alias("held")
        )
        if iteration == iterations or iteration % _ITERATIONS_PER_WRITE == 0:
            ranks = scratch.save(ranks)
        contributions = skew_join(
            edges, ranks.toDF("source", "held"), ["source"], heavy=heavy_keys
        )

    base_score = ranks.filter(col("target") == teleport_id).select("held").scalar()
    incoming_scores = ranks.toDF("account_id", "handed")
    score = (zeroifnull("handed") + base_score).alias("score")
    return accounts.join(incoming_scores, "account_id", "left").select(
        "account_id", score, "payers"
    )


def _get_unused_id(accounts: DataFrame) -> Column:
    """Return an id for the teleport node that no account uses."""
    candidate_id = _MIN_ID
    while not accounts.filter(col("account_id") == candidate_id).isEmpty():
        candidate_id += 1
    return lit(candidate_id)


def _build_weighted_edges(
    pair_totals: DataFrame,
    accounts: DataFrame,
    teleport_id: Column,
    damping: float,
    uniform_weight: float,
) -> DataFrame:
    """Build edges whose ``weight`` scales the rank sent from ``source`` to ``target`` per iteration."""
    payer_totals = accounts.select(col("account_id").alias("payer"), "paid")
    share = col("value").cast("double") / col("paid").cast("double")
    payment_edges = skew_join(pair_totals, payer_totals, ["payer"]).select(
        "payer", "payee", share * damping
    )
    teleport_probability = when(col("paid").isNull(), 1.0).otherwise(1 - damping)
    teleport_in_edges = payer_totals.select(
        "payer", teleport_id, teleport_probability * uniform_weight
    )
    account_edges = payment_edges.union(teleport_in_edges).toDF(
        "source", "target", "weight"
    )
    # Every account's score includes the base score, so the teleport node inherits all their edges.
    teleport_out_edges = account_edges.groupBy("target").agg(
        F.sum("weight").alias("weight")
    )
    return account_edges.unionByName(
        teleport_out_edges.withColumn("source", teleport_id)
    )


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score accounts by how strongly payments converge on them, directly and indirectly."""
    return rank_accounts(BankTables(spark, folder).transactions)
