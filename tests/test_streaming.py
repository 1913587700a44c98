"""Streaming feed results are independent of batching, arrival order and restarts."""

import os
import shutil
from collections.abc import Callable
from datetime import timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from ledgerlight import streaming
from ledgerlight.queries import get_sql_definition
from ledgerlight.schemas import DETAIL_CHANGES, TRANSACTIONS
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage import files
from ledgerlight.streaming.bursts import BurstFeed
from ledgerlight.streaming.state import Span, TimeIndexedLog
from tests.banks import (
    MICROSECOND,
    NOON,
    make_transaction,
    generate_edge_case_tables,
    make_payment,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_rows

# Each entry is (feed, source table, last table written in each batch).
FEEDS = [
    (streaming.stream_aml_transactions, TRANSACTIONS, "aml_customer_transactions"),
    (streaming.stream_branch_summary, TRANSACTIONS, "branch_summary_report"),
    (streaming.stream_report_refresh, DETAIL_CHANGES, "branch_summary_report"),
    (streaming.stream_daily_control_totals, TRANSACTIONS, "daily_totals"),
    (streaming.stream_cash_alerts, TRANSACTIONS, "alerts"),
    (streaming.stream_account_bursts, TRANSACTIONS, "bursts"),
    (streaming.stream_unmatched_transfers, TRANSACTIONS, "unmatched_payments"),
]


def set_up_stream_source(
    static_folder: str, folder: Path, table: str
) -> Callable[[list], None]:
    """Copy the bank tables, leaving `table` empty, and return a function that adds a file to it."""
    shutil.copytree(
        static_folder, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    source_dir = folder / f"{table}.parquet"
    file_numbers = count()
    source_dir.mkdir()
    return lambda rows: write_table(
        source_dir / f"{next(file_numbers)}.parquet", table, rows
    )


@pytest.mark.parametrize(
    "feed",
    [
        streaming.stream_cash_alerts,
        streaming.stream_account_bursts,
        streaming.stream_unmatched_transfers,
    ],
)
def test_handles_overlapping_out_of_order_batches(spark, odd_folder, tmp_path, feed):
    folder = str(tmp_path / "bank")
    output = str(tmp_path / "feed")
    write_batch = set_up_stream_source(odd_folder, Path(folder), TRANSACTIONS)
    rows = sorted(
        generate_edge_case_tables(seed=3)[TRANSACTIONS], key=lambda row: row.posted_at
    )
    batch_size = len(rows) // 5 + 1
    for batch_index in (3, 1, 4, 0, 2):
        write_batch(
            rows[batch_index * batch_size : (batch_index + 1) * batch_size + 10]
        )
        result_df = feed(spark, folder, output)
    assert assert_matches_sql(result_df, get_sql_definition(feed), folder) > 0


def test_feed_without_source_files_returns_empty_result(spark, empty_folder, tmp_path):
    set_up_stream_source(empty_folder, tmp_path / "bank", TRANSACTIONS)
    assert_rows(
        streaming.stream_daily_control_totals(spark, str(tmp_path / "bank")), []
    )


def test_feed_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=TRANSACTIONS):
        streaming.stream_daily_control_totals(spark, str(tmp_path))


def test_ingests_file_with_old_modification_time(spark, empty_folder, tmp_path):
    folder = tmp_path / "bank"
    output = str(tmp_path / "feed")
    set_up_stream_source(empty_folder, folder, TRANSACTIONS)(
        [make_transaction(1, 1, 5)]
    )
    streaming.stream_daily_control_totals(spark, str(folder), output)

    restored_file = folder / f"{TRANSACTIONS}.parquet" / "restored.parquet"
    write_table(restored_file, TRANSACTIONS, [make_transaction(2, 1, 5)])
    os.utime(restored_file, (NOON.timestamp(), NOON.timestamp()))
    totals_df = streaming.stream_daily_control_totals(spark, str(folder), output)
    assert totals_df.first().transactions == 2


def test_log_time_range_read_prunes_other_days(spark, make_bank, tmp_path):
    ledger = [
        make_transaction(n, 1, 5, NOON + timedelta(hours=n)) for n in range(-2, 48)
    ]
    transactions_df = make_bank(bank_transaction=ledger).transactions
    log = TimeIndexedLog(spark, str(tmp_path / "log"))
    for day in (1, 2, 3):
        log.append(transactions_df.filter(f"day(posted_at) = {day}"), f"day-{day}")

    around_noon_df = log.read(
        Span.of(transactions_df.filter("transaction_id IN (-1, 1)"))
    )
    assert sorted(row.transaction_id for row in around_noon_df.collect()) == [-1, 0, 1]
    scan = around_noon_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == log.batch("day-1").count()


def test_batch_with_late_data_reads_only_files_for_affected_days(
    spark, make_bank, tmp_path
):
    ledger = [
        make_transaction(n, 1, -5, NOON + timedelta(days=9 * n)) for n in range(8)
    ]
    late_rows = [
        make_transaction(n + 100, 1, -5, ledger[n].posted_at + MICROSECOND)
        for n in (0, 7)
    ]
    transactions_df = make_bank(bank_transaction=ledger + late_rows).transactions
    feed = BurstFeed(spark, str(tmp_path), min_debits=2)
    files_by_batch = []
    for n in range(8):
        feed.apply(
            feed.prepare(transactions_df.filter(f"transaction_id = {n}")), f"batch-{n}"
        )
        files_by_batch.append(
            set(map(str, tmp_path.glob(f"*/batches/batch-{n}/*/*.parquet")))
        )

    restarted_feed = BurstFeed(spark, str(tmp_path), min_debits=2)
    read_parquet = DataFrameReader.parquet
    with (
        patch.object(
            DataFrameReader, "parquet", autospec=True, side_effect=read_parquet
        ) as read_spy,
        patch.object(files, "names_in", wraps=files.names_in) as list_spy,
    ):
        restarted_feed.apply(
            feed.prepare(transactions_df.filter("transaction_id >= 100")), "late"
        )
    opened_files = {
        path for read_call in read_spy.call_args_list for path in read_call.args[1:]
    }
    assert [
        n for n, batch_files in enumerate(files_by_batch) if batch_files & opened_files
    ] == [0, 7]
    assert not any(
        c.args[1].endswith(("/batches", "batch-5")) for c in list_spy.call_args_list
    )
    assert restarted_feed.read().count() == 2


def test_log_finds_multi_day_row_from_within_its_interval(spark, make_bank, tmp_path):
    event_df = make_bank(bank_transaction=[make_transaction(1, 1, 5)]).transactions
    interval_df = event_df.selectExpr(
        "posted_at - INTERVAL 3 DAY a", "posted_at + INTERVAL 40 DAY z"
    )
    log = TimeIndexedLog(spark, str(tmp_path / "log"), time="z", since="a")
    log.append(interval_df, "only")
    assert log.read(Span.of(event_df)).count() == 1


def test_log_rejects_folder_with_unrecognized_contents(spark, tmp_path):
    (tmp_path / "000001-part-batch-0").mkdir()
    with pytest.raises(ValueError, match="new folder"):
        TimeIndexedLog(spark, str(tmp_path))


def test_late_debit_merges_two_sessions_in_running_feed(spark, empty_folder, tmp_path):
    times = [NOON + timedelta(minutes=30 * step) for step in range(8)]
    debits = [
        make_transaction(n, 1, -1, ts)
        for n, ts in enumerate([*times[:7], times[7] + MICROSECOND])
    ]
    write_batch = set_up_stream_source(empty_folder, tmp_path / "bank", TRANSACTIONS)
    write_batch(debits[:5] + debits[6:])
    feed = BurstFeed(spark, str(tmp_path / "feed"))
    stream = BankTables(spark, str(tmp_path / "bank")).stream(
        TRANSACTIONS, files_per_batch=1
    )
    assert_rows(feed.catch_up(stream), [(1, times[0], times[4], 5, 5)])

    write_batch([debits[5]])
    write_batch([debits[5]])
    query = feed.start(stream, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(feed.read(), [(1, times[0], times[6], 7, 7)])


def test_credit_matches_payments_up_to_one_hour_earlier(spark, empty_folder, tmp_path):
    folder = str(tmp_path / "bank")
    output = str(tmp_path / "feed")
    hour = timedelta(hours=1)
    write_batch = set_up_stream_source(empty_folder, Path(folder), TRANSACTIONS)

    def ingest_and_get_unmatched_ids(*rows) -> set[int]:
        write_batch(list(rows))
        unmatched_df = streaming.stream_unmatched_transfers(spark, folder, output)
        return {row.transaction_id for row in unmatched_df.collect()}

    early_payments = make_payment(1, 1, 2, 50, NOON - hour - MICROSECOND), make_payment(
        2, 1, 2, 50, NOON - hour
    )
    assert ingest_and_get_unmatched_ids(*early_payments) == {1, 2}
    assert ingest_and_get_unmatched_ids(make_transaction(3, 2, 50, NOON, other=1)) == {
        1
    }
    late_payments = make_payment(4, 1, 2, 50, NOON), make_payment(
        5, 1, 2, 50, NOON + MICROSECOND
    )
    assert ingest_and_get_unmatched_ids(*late_payments) == {1, 5}
