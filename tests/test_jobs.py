"""Tests for the batch jobs' stored output and failure handling."""

import logging
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest

from ledgerlight import session
from ledgerlight.config import JobConfig
from ledgerlight.jobs import (
    branch_summary_refresh,
    branch_summary_reload,
    transaction_quarantine,
    validated_branch_summary,
    validated_summary,
)
from ledgerlight.jobs.quarantine import ACCEPTED_TABLE, QUARANTINE_TABLE
from ledgerlight.jobs.refresh import refresh_published_summary, refresh_report
from ledgerlight.jobs.reload import REJECTS_TABLE, reload_published_summary
from ledgerlight.jobs.report_run import run_reports
from ledgerlight.jobs.takeover import run_and_collect_metrics
from ledgerlight.jobs.validated_summary import (
    VALIDATED_TABLE,
    ReconciliationError,
    ValidatedMasterData,
)
from ledgerlight.plans.aml import AML_TABLE
from ledgerlight.plans.branch_summary import SUMMARY_TABLE, TOTALS_COLUMNS
from ledgerlight.schemas import BRANCH_SUMMARY_TARGET, TRANSACTIONS, columns
from ledgerlight.sources.folder import BankTables, FolderSource, table_path
from ledgerlight.storage import files
from ledgerlight.storage.catalog import Target, publish
from ledgerlight.storage.plain import PlainFolder
from ledgerlight.storage.tables import StoredTable
from tests.banks import DAY, make_transaction, write_table
from tests.comparison import assert_rows, collect_row_counts
from tests.failures import stopped_while_writing

AML_ROWS = [(1, "Ann", 2, 4, 5, "TRANSFER", DAY)]
SUMMARY_ROWS = [(3, "A", 1, 5.0, "East", DAY)]
STORED_ROWS = [(9, "Old", 1, 1.0, None, None)]


@pytest.fixture
def bank(make_bank) -> BankTables:
    return make_bank(
        bank_customer=[(1, "Ann", None)],
        bank_account=[(2, 1, 3)],
        bank_transaction=[make_transaction(4, 2, 5)],
        bank_branch=[(3, "A")],
        branch_operational_details=[(3, "East", "Kim", DAY, "Y")],
        stored_branch_report=STORED_ROWS,
    )


@pytest.fixture
def config(bank, tmp_path) -> JobConfig:
    return JobConfig(
        FolderSource(bank.folder), Target(f"{tmp_path}/out"), f"{tmp_path}/work"
    )


@pytest.fixture
def deployed(spark, config, request) -> JobConfig:
    """Return a job config whose database has both reports as managed tables with legacy schemas."""
    database = request.node.name
    spark.sql(f"CREATE DATABASE {database}")
    legacy_df = spark.createDataFrame([(3, "A", 1, 5.0)], TOTALS_COLUMNS)
    legacy_df.write.saveAsTable(f"{database}.{SUMMARY_TABLE}")
    spark.range(1).write.saveAsTable(f"{database}.{AML_TABLE}")
    return replace(config, target=replace(config.target, database=database))


def test_run_migrates_managed_tables(spark, deployed):
    database = deployed.target.database
    with stopped_while_writing(AML_TABLE):
        run_reports(deployed, spark)
    assert_rows(spark.table(f"{database}.{AML_TABLE}"), [(0,)])

    run_reports(deployed, spark)
    assert_rows(spark.table(f"{database}.{AML_TABLE}"), AML_ROWS)
    assert_rows(spark.table(f"{database}.{SUMMARY_TABLE}"), SUMMARY_ROWS)
    (backup_table,) = spark.catalog.listTables(database, f"{AML_TABLE}_replaced_*")
    assert_rows(spark.table(f"{database}.{backup_table.name}"), [(0,)])


def test_reload_migrates_managed_table_and_later_runs_preserve_schema(spark, deployed):
    table_name = f"{deployed.target.database}.{SUMMARY_TABLE}"
    with stopped_while_writing(SUMMARY_TABLE):
        reload_published_summary(deployed, spark)
    assert spark.table(table_name).columns == list(TOTALS_COLUMNS)

    for job in (reload_published_summary, run_reports):
        job(replace(deployed, declared_types=True), spark)
        assert spark.table(table_name).schema == BRANCH_SUMMARY_TARGET
        assert_rows(spark.table(table_name), SUMMARY_ROWS)


def test_refresh_updates_managed_table_by_name(spark, deployed):
    refresh_published_summary(deployed, spark)
    assert_rows(
        spark.table(f"{deployed.target.database}.{SUMMARY_TABLE}"), SUMMARY_ROWS
    )


def test_refresh_is_visible_through_catalog(spark, bank, tmp_path):
    publish(
        spark.createDataFrame([(3, "A", 1, 5.0)], TOTALS_COLUMNS),
        SUMMARY_TABLE,
        str(tmp_path),
    )
    branch_summary_refresh(spark, bank.folder, str(tmp_path))
    assert_rows(spark.table(SUMMARY_TABLE), SUMMARY_ROWS)


def test_refresh_updates_plain_parquet_report_at_custom_path(spark, config, tmp_path):
    path = tmp_path / "elsewhere"
    spark.createDataFrame([(3, "A", 1, 5.0)], TOTALS_COLUMNS).write.parquet(str(path))
    original_files = set(map(str, path.glob("*.parquet")))
    target = replace(config.target, paths={SUMMARY_TABLE: str(path)})
    refresh_published_summary(replace(config, target=target), spark)
    assert_rows(spark.table(SUMMARY_TABLE), SUMMARY_ROWS)
    assert_rows(StoredTable(spark, str(path)).read(), SUMMARY_ROWS)
    assert set(StoredTable(spark, str(path)).obsolete_files()) == original_files


def test_nightly_run_overwrites_custom_named_tables_and_plain_folder(
    spark, deployed, tmp_path
):
    path = f"{tmp_path}/finance"
    database = deployed.target.database
    legacy_df = spark.table(f"{database}.{SUMMARY_TABLE}")
    legacy_df.write.parquet(path)
    legacy_df.write.saveAsTable(f"{database}.per_branch")
    target = replace(deployed.target, names={SUMMARY_TABLE: "per_branch"})
    config = replace(deployed, target=target, declared_types=True, report_folder=path)
    assert_rows(
        run_and_collect_metrics(config, spark),
        [
            (AML_TABLE, 1, 5.0, None, None, 0),
            (SUMMARY_TABLE, 1, 5.0, 1, "int", 0),
            ("report_folder", 1, 5.0, 1, "bigint", 0),
        ],
    )
    assert_rows(spark.table(f"{database}.per_branch"), SUMMARY_ROWS)
    assert_rows(spark.read.parquet(path), SUMMARY_ROWS)


def test_plain_folder_preserves_data_on_write_or_rename_failure(spark, tmp_path):
    folder = PlainFolder(spark, f"{tmp_path}/report")
    original_rename = files.rename
    folder.replace(spark.range(1))
    with stopped_while_writing("report_versions"):
        folder.replace(spark.range(2))
    assert_rows(spark.read.parquet(folder.path), [(0,)])

    def replace_with_rename_failure(*failing_suffixes: str) -> None:
        def failing_rename(session, path: str, new_path: str) -> None:
            if path.endswith(failing_suffixes):
                raise OSError(path)
            original_rename(session, path, new_path)

        with patch.object(files, "rename", failing_rename), pytest.raises(OSError):
            folder.replace(spark.range(3))

    replace_with_rename_failure("/new")
    assert_rows(spark.read.parquet(folder.path), [(0,)])
    replace_with_rename_failure("/new", "/replaced")
    folder.replace(folder.read().selectExpr("id + 7 AS id"))
    assert_rows(spark.read.parquet(folder.path), [(7,)])


def test_run_is_idempotent_and_logs_each_step(spark, config, caplog):
    run_reports(config, spark)
    caplog.clear()
    with caplog.at_level(logging.INFO, "ledgerlight"):
        run_reports(config)
    assert_rows(spark.table(AML_TABLE), AML_ROWS)
    assert_rows(spark.table(SUMMARY_TABLE), SUMMARY_ROWS)
    assert caplog.text.count("Finished: read ") == 5
    assert caplog.text.index(f"table {AML_TABLE}") < caplog.text.index(
        f"table {SUMMARY_TABLE}"
    )


def test_source_read_error_is_logged_and_raised(spark, tmp_path, caplog):
    config = JobConfig(FolderSource(f"{tmp_path}/missing"), Target(f"{tmp_path}/out"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_reports(config, spark)
    assert "Failed: read bank_customer" in caplog.text
    assert not (tmp_path / "out").exists()


def test_interrupted_run_resumes_from_snapshot(spark, bank, config, caplog):
    publish(bank.stored_report, SUMMARY_TABLE, config.target.folder)
    with stopped_while_writing(SUMMARY_TABLE):
        run_reports(config, spark, "march")
    assert f"Failed: replace table {SUMMARY_TABLE}" in caplog.text
    assert_rows(spark.table(SUMMARY_TABLE), STORED_ROWS)
    aml_files = spark.table(AML_TABLE).inputFiles()

    write_table(
        Path(table_path(bank.folder, TRANSACTIONS)),
        TRANSACTIONS,
        [make_transaction(8, 2, 999)],
    )
    run_reports(config, spark, "march")
    assert_rows(spark.table(SUMMARY_TABLE), SUMMARY_ROWS)
    assert spark.table(AML_TABLE).inputFiles() == aml_files


def test_session_scope_stops_only_sessions_it_created():
    existing_session = MagicMock()
    with session.session_scope(existing_session):
        pass
    existing_session.stop.assert_not_called()

    with patch.object(session, "SparkSession") as mock_session_cls:
        mock_session_cls.getActiveSession.return_value = None
        with pytest.raises(KeyError), session.session_scope(
            hive_support=True
        ) as new_session:
            raise KeyError
    assert (
        new_session
        is mock_session_cls.builder.appName().enableHiveSupport().getOrCreate()
    )
    new_session.stop.assert_called_once()


def test_refresh_is_idempotent_and_preserves_data_on_failure(
    spark, odd_folder, tmp_path
):
    bank = BankTables(spark, odd_folder)
    report = StoredTable(spark, f"{tmp_path}/report")
    report.replace(bank.stored_report)
    with stopped_while_writing("report"):
        refresh_report(report, bank.branch_details)
    assert collect_row_counts(report.read()) == collect_row_counts(bank.stored_report)

    refresh_report(report, bank.branch_details)
    first_result = collect_row_counts(report.read())
    refresh_report(report, bank.branch_details)
    assert (
        collect_row_counts(report.read())
        == first_result
        != collect_row_counts(bank.stored_report)
    )


def test_refresh_accepts_report_without_detail_columns(spark, bank, tmp_path):
    report = StoredTable(spark, f"{tmp_path}/report")
    report.replace(
        spark.createDataFrame([(3, "A", 1, 5.0), (9, "Old", 1, 1.0)], TOTALS_COLUMNS)
    )
    refresh_report(report, bank.branch_details)
    assert_rows(report.read(), SUMMARY_ROWS + STORED_ROWS)


def test_reload_overwrites_schema_and_rejects_overflowing_ids(
    spark, make_bank, tmp_path
):
    max_int_id, overflow_id = 2**31 - 1, 2**31
    bank = make_bank(
        bank_transaction=[make_transaction(1, 1, 5), make_transaction(2, 2, 6)],
        bank_account=[(1, 1, max_int_id), (2, 1, overflow_id)],
        bank_branch=[(max_int_id, "A"), (overflow_id, "B")],
        stored_branch_report=STORED_ROWS,
    )
    publish(bank.stored_report.select(*TOTALS_COLUMNS), SUMMARY_TABLE, str(tmp_path))
    branch_summary_reload(spark, bank.folder, str(tmp_path))
    assert spark.table(SUMMARY_TABLE).schema == BRANCH_SUMMARY_TARGET
    assert_rows(spark.table(SUMMARY_TABLE), [(max_int_id, "A", 1, 5.0, None, None)])
    rejected_df = StoredTable(spark, f"{tmp_path}/{REJECTS_TABLE}").read()
    assert_rows(rejected_df, [(overflow_id, "B", 1, 6.0, None, None, "branch_id")])


def test_accepted_and_quarantined_rows_reconcile_with_input(
    spark, odd_folder, tmp_path
):
    transaction_quarantine(spark, odd_folder, str(tmp_path))
    accepted = collect_row_counts(
        StoredTable(spark, f"{tmp_path}/{ACCEPTED_TABLE}").read().drop("copies")
    )
    quarantined = collect_row_counts(
        StoredTable(spark, f"{tmp_path}/{QUARANTINE_TABLE}").read().drop("reasons")
    )
    assert accepted + quarantined == collect_row_counts(
        BankTables(spark, odd_folder).transactions
    )
    assert set(accepted.values()) == {1}


def test_conflicting_master_data_is_quarantined(spark, make_bank, tmp_path):
    conflicts = {
        "bank_account": [(2, 1, 1), (2, 1, 2)],
        "bank_branch": [(2, "B"), (2, None)],
        "branch_operational_details": [
            (1, "East", "Kim", DAY, "Y"),
            (1, "East", "Lee", DAY, "Y"),
        ],
    }
    bank = make_bank(
        bank_transaction=[
            make_transaction(1, 1, 5),
            make_transaction(1, 1, 5),
            make_transaction(2, 2, 6),
            make_transaction(3, 3, 7),
        ],
        bank_account=[
            (1, 1, 1),
            (1, 2, 1),
            (1, 3, None),
            (3, 1, 2),
            *conflicts["bank_account"],
        ],
        bank_branch=[(1, "A"), (1, "A"), *conflicts["bank_branch"]],
        branch_operational_details=conflicts["branch_operational_details"],
    )
    summary = validated_branch_summary(spark, bank.folder, str(tmp_path))
    assert_rows(summary, [(1, "A", 1, 5.0, None, None)])
    for table, rows in conflicts.items():
        assert_rows(StoredTable(spark, f"{tmp_path}/conflicts/{table}").read(), rows)


def test_reconciliation_failure_prevents_publishing_summary(spark, bank, tmp_path):
    def validate_with_duplicates(df, key, *value_columns):
        return ValidatedMasterData(df.union(df).select(key, *value_columns), df)

    publish(bank.stored_report, VALIDATED_TABLE, str(tmp_path))
    with patch.object(
        validated_summary, "vet", validate_with_duplicates
    ), pytest.raises(ReconciliationError):
        validated_branch_summary(spark, bank.folder, str(tmp_path))
    assert_rows(spark.table(VALIDATED_TABLE), STORED_ROWS)
