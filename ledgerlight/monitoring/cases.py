"""Aggregate the alerts from all monitoring rules into analyst cases, and backtest the rules."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ledgerlight.functions.dates import to_calendar_date, month_start
from ledgerlight.functions.money import total
from ledgerlight.functions.text import is_cash
from ledgerlight.monitoring.accounts import (
    is_by_customer,
    detect_pass_through,
    detect_reactivations,
)
from ledgerlight.monitoring.cash import (
    NEAR_LIMIT,
    REPORTING_LIMIT,
    detect_large_cash,
    detect_structuring,
)
from ledgerlight.monitoring.customers import detect_spikes
from ledgerlight.operators.ledger import (
    ACCOUNT_KEY,
    get_account_holders,
    get_customer_names,
    get_latest_review_outcomes,
    select_ledger_entries,
)
from ledgerlight.operators.rows import union_all
from ledgerlight.operators.skew import Groups, materialize_in_small_tasks, is_large
from ledgerlight.sources.folder import BankTables

RULES = ("large_cash", "structuring", "activity_spike", "pass_through", "reactivation")


def aggregate_daily_movements(transactions: DataFrame) -> Groups:
    """Deduplicate each account's transactions and sum them at the coarsest grain all rules can use."""
    dimensions = {
        "day": to_calendar_date("posted_at"),
        "is_credit": col("amount") > 0,
        "is_cash": is_cash(),
        "is_near_limit": col("amount").between(NEAR_LIMIT, REPORTING_LIMIT),
        "is_by_customer": is_by_customer(),
    }

    def aggregate_by_day(entries: DataFrame) -> DataFrame:
        return entries.groupBy("account_id", "transaction_date", *dimensions).agg(
            total("amount").alias("amount"), F.count("*").alias("entries")
        )

    ledger_entries = select_ledger_entries(
        transactions, "amount", "transaction_date", **dimensions
    )
    accounts = Groups.of(
        ledger_entries.filter(col("account_id").isNotNull()), ACCOUNT_KEY
    )
    return accounts.distinct().transform(aggregate_by_day)


def generate_alerts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Run every rule and return one row per alert with ``customer_id``, ``rule`` and ``alert_date``.

    An account-level alert is assigned to each account holder. If no holder is known, the row has
    ``account_id`` set instead; that column is null for all other alerts.
    """

    def to_alerts(
        findings: DataFrame, id_col: str, rule: str, date_col: str
    ) -> DataFrame:
        alerts = findings.select(
            id_col, lit(rule).alias("rule"), col(date_col).alias("alert_date")
        )
        # Materialize each rule separately so no task holds aggregation and sort state for several.
        return materialize_in_small_tasks(alerts)

    def aggregate_by_month(daily_totals: DataFrame) -> DataFrame:
        by_month = daily_totals.groupBy(
            "account_id", month_start("day").alias("month_start"), "is_credit"
        )
        return by_month.agg(total("amount").alias("amount"))

    def join_holders(movements: Groups) -> DataFrame:
        return movements.transform(lambda df: df.join(holders, "account_id")).rows()

    holders = get_account_holders(accounts)
    with _share_across_monitors(
        aggregate_daily_movements(transactions)
    ) as daily_movements:
        cash = join_holders(daily_movements).filter("is_cash")
        customer_activity = daily_movements.transform(
            lambda df: df.filter("is_by_customer")
        )
        customer_findings = [
            (detect_large_cash(cash), "large_cash", "transaction_date"),
            (
                detect_structuring(cash.filter("is_near_limit")),
                "structuring",
                "window_end",
            ),
            (
                detect_spikes(
                    join_holders(daily_movements.transform(aggregate_by_month))
                ),
                "activity_spike",
                "month_start",
            ),
        ]
        account_findings = [
            (detect_pass_through(daily_movements), "pass_through", "transaction_date"),
            (detect_reactivations(customer_activity), "reactivation", "wake_date"),
        ]
        customer_alerts = union_all(
            to_alerts(df, "customer_id", *args) for df, *args in customer_findings
        )
        account_alerts = union_all(
            to_alerts(df, "account_id", *args) for df, *args in account_findings
        )
    unmatched_account_id = when(col("customer_id").isNull(), col("account_id"))
    holder_alerts = account_alerts.join(holders, "account_id", "left").withColumn(
        "account_id", unmatched_account_id
    )
    return materialize_in_small_tasks(
        customer_alerts.unionByName(holder_alerts, allowMissingColumns=True)
    )


def build_cases(alerts: DataFrame) -> DataFrame:
    """Count alerts by rule, with one row per alerted customer or account without a holder.

    ``rules_fired`` is a better priority than the alert count, which one repeated behaviour can inflate.
    """
    counts = {f"{rule}_alerts": count_if(col("rule") == rule) for rule in RULES}
    return alerts.groupBy("customer_id", "account_id").agg(
        sum((count > 0).cast("int") for count in counts.values()).alias("rules_fired"),
        F.min("alert_date").alias("first_alert_date"),
        F.max("alert_date").alias("last_alert_date"),
        *[count.alias(name) for name, count in counts.items()],
    )


def evaluate_rules(cases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute metrics against decided cases, with one row per rule and one for ``any_rule``.

    ``precision`` is the fraction of the rule's decided customers who were reported. ``recall`` is
    the fraction of all reported customers that the rule flags, and ``only_rule`` counts those that
    no other rule flags. A ratio is null when its denominator is zero.
    """
    is_reported = col("is_reported")
    rules_fired = col("rules_fired")

    def build_metrics(rule: str, fired: Column) -> Column:
        decided_count = count_if(fired & is_reported.isNotNull())
        reported_count = count_if(fired & is_reported)
        return struct(
            lit(rule).alias("rule"),
            count_if(fired).alias("alerted"),
            decided_count.alias("decided"),
            reported_count.alias("reported"),
            count_if(fired & is_reported & (rules_fired == 1)).alias("only_rule"),
            try_divide(reported_count, decided_count).alias("precision"),
            try_divide(reported_count, count_if(is_reported)).alias("recall"),
        )

    rule_metrics = [build_metrics(rule, col(f"{rule}_alerts") > 0) for rule in RULES]
    return (
        cases.dropna(subset="customer_id")
        .join(get_latest_review_outcomes(reviews), "customer_id", "full")
        .agg(
            array(*rule_metrics, build_metrics("any_rule", rules_fired > 0)).alias(
                "figures"
            )
        )
        .select(inline("figures"))
    )


def customer_alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the alerts from five rules into one case per customer, as a queue for analysts."""
    bank = BankTables(spark, folder)
    cases = build_cases(generate_alerts(bank.transactions, bank.accounts))
    return materialize_in_small_tasks(
        get_customer_names(bank.customers).join(cases, "customer_id", "right")
    )


def alert_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each rule against the cases that analysts have decided."""
    bank = BankTables(spark, folder)
    cases = build_cases(generate_alerts(bank.transactions, bank.accounts))
    return materialize_in_small_tasks(evaluate_rules(cases, bank.customer_reviews))


def _share_across_monitors(daily_movements: Groups) -> AbstractContextManager[Groups]:
    """Provide the daily movements in a context where all rules reuse one shuffle of the ledger."""

    def block_predicate_pushdown(df: DataFrame) -> DataFrame:
        # Spark can't push a rule's filter through collect_list, so all rules plan the same ledger
        # shuffle and it runs only once. The date range bounds the size of the list.
        movement_list = collect_list(struct(*df.columns[1:])).alias("days")
        return (
            df.groupBy("account_id")
            .agg(movement_list)
            .select("account_id", inline("days"))
        )

    if is_large(daily_movements.light):
        return daily_movements.computed_once()
    return nullcontext(daily_movements.transform(block_predicate_pushdown))
