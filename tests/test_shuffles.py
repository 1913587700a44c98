"""Tests that jobs shuffle the transactions only once, even when tables are too large to broadcast."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from ledgerlight import branches, monitoring, plans, quality, sketches
from ledgerlight.jobs.quarantine import validate_transactions
from ledgerlight.operators.skew import DEFAULT_MIN_ROWS, MIN_ROWS_SETTING
from ledgerlight.plans.aml import build_aml_report
from ledgerlight.sources.folder import BankTables


@pytest.fixture(autouse=True)
def planned_in_advance(as_if_large, configure) -> None:
    configure({"spark.sql.adaptive.enabled": "false"})


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_row_counts(plan_node) -> Iterator[int]:
        if plan_node.nodeName() == "Exchange":
            yield plan_node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(plan_node.children().size()):
            yield from iter_shuffle_row_counts(plan_node.children().apply(index))

    df.toArrow()
    return list(iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))


def aml_rows(spark, folder: str) -> DataFrame:
    bank = BankTables(spark, folder)
    return build_aml_report(bank.customers, bank.accounts, bank.transactions)


def checked_transactions(spark, folder: str) -> DataFrame:
    bank = BankTables(spark, folder)
    return validate_transactions(bank.transactions, bank.accounts)


@pytest.mark.parametrize(
    "query",
    [
        aml_rows,
        checked_transactions,
        plans.transaction_account_branch_join,
        quality.branch_overcount,
        quality.suspected_double_postings,
        branches.late_posting_profile,
        branches.region_rollup,
        monitoring.pass_through_accounts,
        monitoring.dormant_account_reactivation,
        sketches.amount_quantiles_approx,
    ],
)
def test_total_shuffled_rows_stay_close_to_transaction_count(
    spark, sample_folder, query
):
    transaction_count = BankTables(spark, sample_folder).transactions.count()
    assert (
        0.9
        < sum(measure_shuffle_rows(query(spark, sample_folder))) / transaction_count
        < 1.5
    )


@pytest.mark.parametrize(
    "query", [monitoring.customer_alert_cases, monitoring.alert_rule_backtest]
)
def test_monitoring_rules_share_one_transaction_shuffle(
    spark, configure, sample_folder, query
):
    configure({MIN_ROWS_SETTING: str(DEFAULT_MIN_ROWS)})
    transaction_count = BankTables(spark, sample_folder).transactions.count()
    *smaller_shuffles, largest_shuffle = sorted(
        measure_shuffle_rows(query(spark, sample_folder))
    )
    assert 0.9 < largest_shuffle / transaction_count <= 1
    assert max(smaller_shuffles) < 0.4 * transaction_count


def test_debit_funding_sources_uses_one_shuffle_for_both_passes(
    spark, configure, sample_folder
):
    configure({MIN_ROWS_SETTING: str(DEFAULT_MIN_ROWS)})
    assert (
        len(
            measure_shuffle_rows(monitoring.debit_funding_sources(spark, sample_folder))
        )
        == 1
    )
