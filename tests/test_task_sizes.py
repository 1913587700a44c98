"""Task count, not task size, scales with the ledger, regardless of session partition settings."""

import math
import os
import random
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from ledgerlight import monitoring
from ledgerlight.operators.joins import deduplicate_and_join
from ledgerlight.operators.ordered import (
    forward_fill,
    previous_values,
    add_running_sums,
)
from ledgerlight.operators.skew import (
    MIN_ROWS_SETTING,
    TASK_BYTES_SETTING,
    Groups,
    HeavyKeys,
    materialize_in_small_tasks,
    is_large,
)
from ledgerlight.queries import get_all_queries, get_sql_definition
from ledgerlight.schemas import TRANSACTIONS
from ledgerlight.sources.folder import table_path
from ledgerlight.storage.scratch import materialize
from tests.banks import NOON, make_transaction
from tests.comparison import assert_matches_sql, assert_rows, collect_row_counts

LEDGER_QUERIES = [
    "amount_quantiles_approx",
    "branch_type_breakdown",
    "audit_monetary_unit_sample",
    "pass_through_accounts",
    "overdue_branch_audits",
    "customer_activity_spikes",
    "branch_first_digits",
    "customer_monthly_activity",
    "late_posting_profile",
    "customer_segments",
    "branch_overcount",
    "customer_risk_model",
    "alert_rule_backtest",
    "customer_alert_cases",
    "branch_volume_forecast",
    "branch_top_customers",
    "region_rollup",
    "dormant_account_reactivation",
    "debit_funding_sources",
]


@pytest.fixture
def tasks_by_stage(spark, request) -> Iterator[Callable[[], list[int]]]:
    """Yield a function that returns the task count of each stage the test has run so far."""
    sc = spark.sparkContext
    job_group = request.node.nodeid
    tracker = sc.statusTracker()

    def get_task_counts() -> list[int]:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


def materialize_facts(spark, num_rows: int, key: str = "id div 10") -> DataFrame:
    range_df = spark.range(num_rows, numPartitions=1)
    return materialize(range_df.selectExpr(f"{key} AS key", "xxhash64(id) AS id"))


def joined(facts: DataFrame) -> DataFrame:
    return deduplicate_and_join(
        facts, facts.sparkSession.range(4_000).toDF("key"), ["key"], "id"
    )


def grouped(facts: DataFrame) -> DataFrame:
    return Groups.of(facts, ["key"]).distinct().rows()


@pytest.mark.parametrize(
    ("step", "broadcast"), [(joined, "10m"), (joined, "-1"), (grouped, "-1")]
)
def test_max_task_size_does_not_grow_with_table_size(spark, configure, step, broadcast):
    configure(
        {TASK_BYTES_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": broadcast}
    )
    for num_rows in (10_000, 40_000):
        partition_sizes = collect_row_counts(
            step(materialize_facts(spark, num_rows)).select(spark_partition_id())
        )
        assert partition_sizes.total() == num_rows
        assert max(partition_sizes.values()) < 1_600


@pytest.mark.usefixtures("as_if_large")
def test_skew_threshold_depends_on_target_task_size(spark, configure):
    facts = materialize_facts(spark, 10_000, key="if(id < 400, 0, id)")
    assert not HeavyKeys(facts, ["key"]).exist()
    configure({TASK_BYTES_SETTING: "2000"})
    assert HeavyKeys(facts, ["key"]).exist()


@pytest.fixture(params=[10_000, 40_000])
def heavy_group(spark, configure, request) -> Groups:
    """A skewed group with all rows under one key, to be split into slices of 500 rows."""
    configure({TASK_BYTES_SETTING: "10000"})
    facts = materialize_facts(spark, request.param, key="0")
    return Groups(["key"], facts.filter(lit(False)), facts, request.param // 500)


def assert_in_small_tasks(result_df: DataFrame, groups: Groups) -> None:
    partition_sizes = collect_row_counts(
        materialize(result_df.withColumn("task", spark_partition_id())).select("task")
    )
    assert partition_sizes.total() == groups.heavy.count()
    assert max(partition_sizes.values()) < 4_000


def test_running_sums_on_skewed_group_use_small_tasks(heavy_group):
    assert_in_small_tasks(
        add_running_sums(heavy_group, ["id"], {"place": lit(1)}), heavy_group
    )


def test_previous_values_on_skewed_group_use_small_tasks(heavy_group):
    assert_in_small_tasks(
        previous_values(heavy_group, ["id"], {"before": "id"}), heavy_group
    )


def test_forward_fill_on_skewed_group_uses_small_tasks(heavy_group):
    even_id = when(col("id") % 2 == 0, col("id"))
    assert_in_small_tasks(
        forward_fill(heavy_group, ["id"], {"even": even_id}), heavy_group
    )


def test_highly_compressible_slices_use_small_tasks(spark, configure):
    configure({TASK_BYTES_SETTING: "100000"})
    range_df = spark.range(80_000, numPartitions=1)
    facts = materialize(
        range_df.selectExpr("0 AS key", "id", "md5(string(id)) AS memo")
    )
    group = Groups(["key"], facts.filter(lit(False)), facts, 200)
    projected_group = group.transform(lambda df: df.drop("memo"))
    assert_in_small_tasks(
        add_running_sums(projected_group, ["id"], {"place": lit(1)}), projected_group
    )


def test_dataframe_of_unknown_size_is_not_treated_as_large(spark):
    assert not is_large(spark.sparkContext.parallelize([(1,)]).toDF("key long"))


@pytest.mark.parametrize("name", LEDGER_QUERIES)
def test_query_task_count_scales_with_ledger_size(
    spark, configure, tasks_by_stage, odd_folder, name
):
    stored_bytes = os.path.getsize(table_path(odd_folder, TRANSACTIONS))
    configure({TASK_BYTES_SETTING: str(math.ceil(stored_bytes / 20))})
    query = get_all_queries()[name]
    result_df = query(spark, odd_folder)
    sql = get_sql_definition(query)
    assert (
        assert_matches_sql(result_df, sql, odd_folder) if sql else result_df.count()
    ) > 0
    assert max(tasks_by_stage()) >= 20


def test_monthly_totals_by_party_use_small_tasks(
    spark, configure, tasks_by_stage, sample_folder
):
    configure({TASK_BYTES_SETTING: "20000"})
    query = get_all_queries()["customer_monthly_activity"]
    assert_matches_sql(
        query(spark, sample_folder), get_sql_definition(query), sample_folder
    )
    assert sum(num_tasks > 16 for num_tasks in tasks_by_stage()) >= 2


@pytest.fixture
def stages_run(spark, request, tasks_by_stage) -> Callable[[], list]:
    """Return a function that fetches Spark's metrics for every stage the test has run so far."""
    tracker = spark.sparkContext.statusTracker()
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_stage_metrics() -> list:
        jvm_sc.listenerBus().waitUntilEmpty()
        store, stages = jvm_sc.statusStore(), []
        job_ids = tracker.getJobIdsForGroup(request.node.nodeid)
        for stage_id in {
            n for job_id in job_ids for n in tracker.getJobInfo(job_id).stageIds
        }:
            # Long sessions evict skipped stages first. All completed stages must still be present.
            with suppress(Py4JJavaError):
                stages.append(store.lastStageAttempt(stage_id))
        num_completed = sum(
            store.job(job_id).numCompletedStages() for job_id in job_ids
        )
        assert (
            sum(stage.status().name() == "COMPLETE" for stage in stages)
            == num_completed
        )
        return stages

    return get_stage_metrics


@pytest.fixture
def most_rows_shuffled_to_a_task(stages_run) -> Callable[[], float]:
    """Return a function that finds the highest per-stage mean of shuffle records read per task."""

    def get_max_mean_shuffle_records() -> float:
        return max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            for stage in stages_run()
        )

    return get_max_mean_shuffle_records


def generate_random_ids(count: int) -> list[int]:
    return random.Random(0).sample(range(2**60), count)


@pytest.mark.parametrize("pairs", [8_000, 24_000])
def test_funding_sources_of_skewed_account_are_matched_in_small_tasks(
    spark, configure, make_bank, most_rows_shuffled_to_a_task, pairs
):
    ids = sorted(generate_random_ids(2 * pairs))
    credit_ids, debit_ids = ids[:pairs], ids[pairs:]
    ledger = [
        *(make_transaction(n, 1, 5) for n in credit_ids),
        *(make_transaction(n, 1, -5) for n in debit_ids),
    ]
    bank = make_bank(bank_transaction=ledger + ledger[::100])
    configure({TASK_BYTES_SETTING: "16000", MIN_ROWS_SETTING: "1000"})
    initial_conf = spark.conf.getAll
    assert_rows(
        monitoring.debit_funding_sources(spark, bank.folder),
        [
            (1, debit_id, credit_id, 5, 0)
            for debit_id, credit_id in zip(debit_ids, credit_ids, strict=True)
        ],
    )
    assert most_rows_shuffled_to_a_task() < 5_000
    assert spark.conf.getAll == initial_conf


@pytest.mark.parametrize("customers", [2_000, 6_000])
def test_alert_rules_aggregate_customers_in_small_tasks(
    spark, configure, make_bank, most_rows_shuffled_to_a_task, customers
):
    monthly_amounts = [
        (NOON + timedelta(31 * n), amount)
        for n, amount in enumerate([1] * 6 + [20_000])
    ]
    ids = iter(generate_random_ids(customers * len(monthly_amounts)))
    ledger = [
        make_transaction(next(ids), n, amount, ts)
        for n in range(customers)
        for ts, amount in monthly_amounts
    ]
    bank = make_bank(
        bank_transaction=ledger, bank_account=[(n, -n, 1) for n in range(customers)]
    )
    configure({TASK_BYTES_SETTING: "16000"})
    backtest_df = monitoring.alert_rule_backtest(spark, bank.folder)
    assert_rows(
        backtest_df.filter("alerted > 0").select("rule", "alerted"),
        [("activity_spike", customers), ("any_rule", customers)],
    )
    assert most_rows_shuffled_to_a_task() < 8_000


@pytest.mark.parametrize("customers", [15_000, 45_000])
def test_alert_cases_join_customer_names_in_small_tasks(
    spark, configure, make_bank, most_rows_shuffled_to_a_task, customers
):
    ids = generate_random_ids(customers)
    bank = make_bank(
        bank_transaction=[make_transaction(1, 1, 20_000, kind="CASH")],
        bank_account=[(1, ids[0], 1)],
        bank_customer=[(n, f"Customer {n}", None) for n in ids],
    )
    configure({TASK_BYTES_SETTING: "40000"})
    cases_df = monitoring.customer_alert_cases(spark, bank.folder)
    assert_rows(
        cases_df.select("name", "large_cash_alerts"), [(f"Customer {ids[0]}", 1)]
    )
    assert most_rows_shuffled_to_a_task() < 5_000


def test_alert_rules_aggregate_large_ledger_only_once(
    spark, configure, make_bank, stages_run
):
    ledger = [
        make_transaction(n, n % 100, 500, kind="CASH")
        for n in generate_random_ids(20_000)
    ]
    bank = make_bank(
        bank_transaction=ledger, bank_account=[(n, -n, 1) for n in range(100)]
    )
    configure({TASK_BYTES_SETTING: "16000"})
    jvm_sc = spark.sparkContext._jsc.sc()
    initial_conf = spark.conf.getAll
    initial_cached_count = jvm_sc.getPersistentRDDs().size()
    assert_rows(
        monitoring.alert_rule_backtest(spark, bank.folder)
        .select("rule")
        .filter("alerted = 100"),
        [("large_cash",), ("any_rule",)],
    )
    assert (
        1
        <= sum(stage.shuffleReadRecords() for stage in stages_run()) / len(ledger)
        < 1.5
    )
    assert spark.conf.getAll == initial_conf
    assert jvm_sc.getPersistentRDDs().size() <= initial_cached_count


@pytest.mark.parametrize("files", [20, 80])
def test_scan_task_count_scales_with_table_size(spark, configure, files):
    facts = materialize(
        spark.range(files * 1_000, numPartitions=files).select(xxhash64("id"))
    )
    configure({TASK_BYTES_SETTING: "4000"})
    partition_sizes = collect_row_counts(
        materialize_in_small_tasks(facts.select(spark_partition_id().alias("task")))
    )
    assert partition_sizes.total() == files * 1_000
    assert max(partition_sizes.values()) <= 2_000
