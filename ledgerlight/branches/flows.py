"""Payment flows between branches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, col, count, when

from ledgerlight.functions.money import coalesce_zero, total
from ledgerlight.operators.ledger import (
    join_distinct_transactions,
    is_payment,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables


def net_branch_flows(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate payments by source and target branch, both gross and net of the reverse flow.

    An account linked to several branches is assigned to the lowest branch id to avoid double
    counting. Accounts without a branch are grouped under a null branch id.
    """
    home_branches = accounts.groupBy("account_id").agg(F.min("branch_id"))
    debits = transactions.filter(is_payment())
    entries = select_ledger_entries(
        debits, payee=col("counterparty_account_id"), value=-col("amount")
    )
    outgoing_payments = join_distinct_transactions(
        entries, home_branches.toDF("account_id", "from_branch_id"), "left"
    )
    # Pre-aggregate to one row per payee and source branch so popular payees don't skew the join.
    flows = (
        outgoing_payments.groupBy("from_branch_id", "payee")
        .agg(count("*").alias("payments"), total("value").alias("value"))
        .join(home_branches.toDF("payee", "to_branch_id"), "payee", "left")
        .groupBy("from_branch_id", "to_branch_id")
        .agg(F.sum("payments").alias("payments"), total("value").alias("gross_amount"))
    )

    gross = col("gross_amount")
    source = col("from_branch_id")
    target = col("to_branch_id")
    branch_pair_window = Window.partitionBy(array_sort(array(source, target)))
    reverse_gross = F.sum(gross).over(branch_pair_window) - gross
    net = when(~source.eqNullSafe(target), gross - reverse_gross)
    return flows.withColumn("net_amount", coalesce_zero(net))


def inter_branch_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross and net payment flows for each pair of branches."""
    bank = BankTables(spark, folder)
    return net_branch_flows(bank.transactions, bank.accounts)
