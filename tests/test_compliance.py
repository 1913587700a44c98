"""Tests for AML filing, retention, deposit insurance and masking, with hand-computed results."""

import csv
import hashlib
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from ledgerlight.compliance import (
    aml_filing_export,
    aml_purge_expired,
    depositor_coverage_report,
    depositors,
    filing,
    masked_source_copy,
    masking,
)
from ledgerlight.incremental import aml_load_new_postings, aml_restate_changed_months
from ledgerlight.plans.aml import (
    AML_COLUMNS,
    AML_TABLE,
    aml_customer_transactions,
    build_aml_report,
)
from ledgerlight.quality.controls import ReconciliationError
from ledgerlight.sources.folder import BankTables, FolderSource
from ledgerlight.storage.tables import open_table
from tests.banks import DAY, make_transaction
from tests.comparison import assert_rows, collect_row_counts
from tests.failures import stopped_while_writing

# Dummy secret for tests only.
SECRET = "not a real secret"
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " Ann ",
    '"',
    '""',
    'a,"b"',
    "a\nb",
    "a\rb",
    "a\r\nb",
    "\\",
    '\\"',
]
EDGE_CASE_NAMES += ["\t", "\n", "#", "null", "\\N", "﻿A", "𠮷田", "x" * 5000]


@pytest.fixture
def awkward_bank(make_bank) -> BankTables:
    return make_bank(
        bank_customer=[(1, name, None) for name in EDGE_CASE_NAMES],
        bank_account=[(2, 1, 3)],
        bank_transaction=[
            make_transaction(5, 2, None, kind=""),
            *[make_transaction(4, 2, "-0.10", kind=None)] * 2,
        ],
    )


def test_filing_round_trips_through_csv_reader_in_order(spark, awkward_bank, tmp_path):
    manifest = aml_filing_export(
        spark, awkward_bank.folder, str(tmp_path), rows_per_file=25
    )
    assert_rows(
        manifest.select("file_no", "row_count", "last_transaction_id", "null_names"),
        [(1, 25, 4, 2), (2, 25, 5, 1), (3, 10, 5, 0)],
    )
    folder, records = tmp_path / "filing-000001", []
    assert {path.name for path in folder.iterdir()} == {"files", "manifest"}
    for file_no in (1, 2, 3):
        with open(
            folder / f"files/aml-{file_no:06d}.csv", encoding="utf-8", newline=""
        ) as file:
            header, *rows = csv.reader(file, quoting=csv.QUOTE_NOTNULL)
        assert tuple(header) == AML_COLUMNS
        records += rows
    names = [None, *sorted(EDGE_CASE_NAMES[1:])]
    assert records == [
        *[
            ["1", name, "2", "4", "-0.10", None, str(DAY)]
            for name in names
            for _ in range(2)
        ],
        *[["1", name, "2", "5", None, "", str(DAY)] for name in names],
    ]


# Intentionally corrupt the file: drop a record, change a value, or swap two records.
@pytest.mark.parametrize(
    "spoil",
    [
        lambda lines: lines[:-1],
        lambda lines: [line.replace("TRANSFER", "CARD") for line in lines],
        lambda lines: [*lines[:2], lines[3], lines[2], *lines[4:]],
    ],
)
def test_corrupted_filing_fails_without_writing_manifest(
    spark, make_bank, tmp_path, spoil
):
    bank = make_bank(
        bank_customer=[(1, "Ann", None)],
        bank_account=[(2, 1, 3)],
        bank_transaction=[make_transaction(txn_id, 2, 5) for txn_id in range(4)],
    )
    read_filing = filing.read_filing

    def read_corrupted(session, folder, schema):
        lines = (
            Path(folder, "files/aml-000001.csv").read_text().splitlines(keepends=True)
        )
        (tmp_path / "spoiled/files").mkdir(parents=True)
        (tmp_path / "spoiled/files/aml-000001.csv").write_text("".join(spoil(lines)))
        return read_filing(session, f"{tmp_path}/spoiled", schema)

    with patch.object(filing, "read_filing", read_corrupted), pytest.raises(
        ReconciliationError
    ):
        aml_filing_export(spark, bank.folder, str(tmp_path))
    assert not (tmp_path / "filing-000001/manifest").exists()


@pytest.fixture
def aged_bank(make_bank) -> BankTables:
    """Build a bank where customer 1's open case puts account 10 on legal hold for both holders."""
    days = [
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
    ]
    return make_bank(
        bank_customer=[(1, "Ann", None), (2, "Bo", None)],
        bank_account=[(10, 1, 3), (10, 2, 3), (20, 2, 3)],
        bank_transaction=[
            *[
                make_transaction(txn_id, 20, 5, transaction_date=day)
                for txn_id, day in enumerate(days)
            ],
            make_transaction(5, 10, 7),
            make_transaction(6, 20, 9, transaction_date=date(2024, 2, 1)),
        ],
        customer_reviews=[
            (1, 1, DAY, None),
            (2, 1, DAY, "CLEARED"),
            (3, 2, DAY, "reported"),
        ],
    )


@pytest.mark.parametrize(
    "build", [aml_customer_transactions, aml_restate_changed_months]
)
def test_purge_retains_held_and_undated_rows_and_is_idempotent(
    spark, aged_bank, tmp_path, build
):
    args = spark, aged_bank.folder, str(tmp_path)
    build(*args)
    table = open_table(spark, f"{tmp_path}/{AML_TABLE}")
    before_df = table.read()
    with stopped_while_writing(AML_TABLE):
        aml_purge_expired(*args)
    assert collect_row_counts(table.read()) == collect_row_counts(before_df)

    first_run_df = aml_purge_expired(*args)
    second_run_df = aml_purge_expired(*args)
    assert_rows(
        first_run_df,
        [
            (None, 1, 0, 0, 1, 5),
            (date(1970, 1, 1), 2, 1, 0, 1, 5),
            (date(2024, 2, 1), 1, 1, 0, 0, 0),
            (date(2024, 3, 1), 3, 1, 2, 2, 14),
            (date(2024, 4, 1), 1, 0, 0, 1, 5),
        ],
    )
    assert_rows(second_run_df.select("purged_rows"), [(0,)] * 4)
    assert collect_row_counts(table.read()) == collect_row_counts(
        before_df.filter("transaction_id NOT IN (0, 3, 6)")
    )
    if build is aml_restate_changed_months:
        assert len(list(tmp_path.glob(f"{AML_TABLE}/*/month_start=2024-04-01"))) == 1


def test_incremental_load_does_not_reload_purged_rows(spark, aged_bank, tmp_path):
    args = spark, aged_bank.folder, str(tmp_path)
    aml_load_new_postings(*args)
    aml_purge_expired(*args)
    assert aml_load_new_postings(*args).count() == 5


def test_deposits_are_allocated_to_the_cent_and_published_only_if_reconciled(
    spark, make_bank, tmp_path
):
    bank = make_bank(
        bank_account=[
            *[(1, holder, 0) for holder in (9, 7, 8, 7, None)],
            (2, 7, 0),
            (3, 7, 0),
        ],
        bank_transaction=[
            *[make_transaction(1, 1, "0.02")] * 2,
            make_transaction(2, 2, 100_000),
            make_transaction(3, 3, -50),
            make_transaction(4, 4, 100_001),
            make_transaction(5, None, 6),
        ],
    )
    cent = Decimal("0.01")
    expected = [
        (7, None, 2, 100_000 + cent, 100_000, cent),
        (8, None, 1, cent, cent, 0),
        (9, None, 1, 0, 0, 0),
        (None, 4, 1, 100_001, 100_000, 1),
    ]
    assert_rows(depositor_coverage_report(spark, bank.folder, str(tmp_path)), expected)

    share_deposits = depositors.share_deposits
    drop_shares_patch = patch.object(
        depositors,
        "share_deposits",
        lambda *args: share_deposits(*args).filter("share > 1"),
    )
    with drop_shares_patch, pytest.raises(ReconciliationError, match="200001.02"):
        depositor_coverage_report(spark, bank.folder, str(tmp_path))
    assert_rows(spark.table(depositors.COVERAGE_TABLE), expected)


def decode_pseudonym(pseudonym: int | None, id_type: str) -> int | None:
    """Recover the original ID by reversing the Feistel rounds."""
    if pseudonym is None:
        return None
    key, (high, low) = hashlib.sha256(SECRET.encode()).digest(), divmod(
        pseudonym % 2**64, 2**32
    )
    for round_index in reversed(range(8)):
        round_hash = hashlib.sha256(
            key + f"{id_type}:{round_index}:{high}".encode()
        ).digest()[:4]
        high, low = low ^ int.from_bytes(round_hash), high
    return int.from_bytes((high << 32 | low).to_bytes(8), signed=True)


def test_masked_copy_maps_back_to_source_tables(spark, configure, odd_folder, tmp_path):
    configure({masking.SECRET_SETTING: SECRET})
    bank = BankTables(spark, odd_folder)
    masked_df = masked_source_copy(spark, odd_folder, str(tmp_path))
    original_df = build_aml_report(
        bank.customers, bank.accounts, bank.transactions
    ).drop("name")
    assert masked_df.dtypes == original_df.dtypes
    assert_rows(
        original_df,
        [
            (decode_pseudonym(c, "customer"), decode_pseudonym(a, "account"), *rest)
            for c, a, *rest in masked_df.collect()
        ],
    )
    for table, id_types in masking.ID_COLUMNS.items():
        copy_df = FolderSource(f"{tmp_path}/copy-000001").read(spark, table)
        assert copy_df.dtypes == bank.read(table).dtypes
        redacted_fields = {
            name: None
            for name in ("name", "birth_date", "memo")
            if name in copy_df.columns
        }
        restored = [
            row.asDict()
            | {
                column: decode_pseudonym(row[column], id_type)
                for column, id_type in id_types.items()
            }
            for row in copy_df.collect()
        ]
        assert Counter(tuple(row.values()) for row in restored) == Counter(
            tuple((row.asDict() | redacted_fields).values())
            for row in bank.read(table).collect()
        )


def test_pseudonyms_hide_id_order_and_query_plans_do_not_leak_key(spark, capsys):
    ids = spark.createDataFrame(
        [(n,) * 3 for n in (-(2**63), *range(500), 2**63 - 1)], list("nca")
    )
    masked_df, other_secret_df = (
        masking.pseudonymize(ids, {"c": "customer", "a": "account"}, secret)
        for secret in (SECRET, SECRET + "!")
    )
    rows = sorted(masked_df.collect())
    assert (
        len({value for row in rows + other_secret_df.collect() for value in row})
        == 5 * 502
    )
    assert 200 < sum(a.c < b.c for a, b in zip(rows, rows[1:])) < 300
    masked_df.explain(extended=True)
    plans = capsys.readouterr().out.lower()
    assert (
        SECRET not in plans
        and hashlib.sha256(SECRET.encode()).hexdigest()[:16] not in plans
    )


def test_masked_copy_requires_secret_and_reconciled_totals(spark, odd_folder, tmp_path):
    with pytest.raises(ValueError, match=masking.SECRET_SETTING):
        masked_source_copy(spark, odd_folder)
    collision_patch = patch.object(
        masking, "_feistel_round", lambda column, _: col(column) % 5
    )
    with collision_patch, pytest.raises(ReconciliationError):
        masking.copy_masked(BankTables(spark, odd_folder), str(tmp_path), SECRET)
    assert not (tmp_path / masking.VALIDATION_MARKER_FILE).exists()
