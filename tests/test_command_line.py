"""Tests for configuration loading and the CLI."""

from pathlib import Path

import pytest

from ledgerlight.cli import main
from ledgerlight.config import load_config
from ledgerlight.plans.branch_summary import SUMMARY_TABLE, branch_summary_wide
from ledgerlight.queries import get_all_queries, get_sql_definition
from ledgerlight.schemas import BRANCH_SUMMARY_TARGET
from ledgerlight.sources.folder import BankTables
from tests.banks import DAY, make_transaction, write_bank
from tests.comparison import assert_matches_sql, assert_rows

ROOT = Path(__file__).parents[1]
EXAMPLE_CONFIG = str(ROOT / "examples" / "reports.toml")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("source.folder = 'in'", "target"),
        ("source.folder = 'in'\ntarget.folder = 'out'\nwdie = true", "wdie"),
        ("source.folder = 'in'\ntarget.folder = 'out'\ndetails_join = 'full'", "full"),
        (
            "source.url = 'jdbc:x'\nsource.tables.loans.name = 'L'\ntarget.folder = 'out'",
            "loans",
        ),
    ],
)
def test_config_error_identifies_invalid_setting(tmp_path, text, complaint):
    path = tmp_path / "job.toml"
    path.write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_config(str(path))


def test_runs_reports_from_config_file(spark, odd_folder, tmp_path):
    path = tmp_path / "job.toml"
    path.write_text(
        f"wide = true\nsource.folder = '{odd_folder}'\ntarget.folder = '{tmp_path}'"
    )
    main(["run", str(path)])
    assert_matches_sql(
        spark.table(SUMMARY_TABLE), get_sql_definition(branch_summary_wide), odd_folder
    )


def test_refreshes_reloaded_summary_without_transactions(
    spark, make_bank, tmp_path, capsys
):
    bank = make_bank(
        bank_transaction=[make_transaction(1, 2, 5)],
        bank_account=[(2, 1, 3)],
        bank_branch=[(3, "A")],
    )
    path = tmp_path / "job.toml"
    path.write_text(f"source.folder = '{bank.folder}'\ntarget.folder = '{tmp_path}'")
    main(["reload", str(path)])
    assert_rows(spark.table(SUMMARY_TABLE), [(3, "A", 1, 5.0, None, None)])
    reloaded_files = {
        Path(file).name for file in spark.table(SUMMARY_TABLE).inputFiles()
    }

    write_bank(
        Path(bank.folder), branch_operational_details=[(3, "East", "Kim", DAY, "Y")]
    )
    main(["refresh", str(path)])
    assert_rows(spark.table(SUMMARY_TABLE), [(3, "A", 1, 5.0, "East", DAY)])
    assert spark.table(SUMMARY_TABLE).schema == BRANCH_SUMMARY_TARGET

    main(["obsolete", f"{tmp_path}/{SUMMARY_TABLE}"])
    assert {
        Path(file).name for file in capsys.readouterr().out.split()
    } == reloaded_files


def test_snapshot_prints_queryable_folder(spark, make_bank, tmp_path, capsys):
    folder = make_bank(bank_branch=[(3, "A")]).folder
    path = tmp_path / "job.toml"
    path.write_text(f"source.folder = '{folder}'\ntarget.folder = '{tmp_path}'")
    main(["snapshot", str(path), f"{tmp_path}/copy"])
    assert_rows(BankTables(spark, capsys.readouterr().out.strip()).branches, [(3, "A")])


def test_query_accepts_options_and_saves_result(spark, make_bank, tmp_path):
    bank = make_bank(branch_operational_details=[(1, "East", "Kim", DAY, "Y")])
    output_path = str(tmp_path / "overdue")
    options = ["--report-day=2025-03-02", "--save", output_path]
    main(["query", "overdue_branch_audits", bank.folder, *options])
    assert_rows(spark.read.parquet(output_path), [(1, DAY, 366, 0, 0, 1)])


def test_publishing_query_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["query", "branch_summary_report", "tables"])
    assert "--output" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert get_all_queries().keys() <= set(capsys.readouterr().out.split())


def test_docs_include_every_query_docstring():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in get_all_queries().items()
        if query.__doc__ not in query_docs
    ] == []
