"""Small bank datasets for tests. All people, accounts and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlight.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 3, 1, 12)
DAY = NOON.date()
MICROSECOND = timedelta(microseconds=1)


class Transaction(NamedTuple):
    transaction_id: int
    account_id: int | None
    amount: Decimal | None
    transaction_type: str | None
    transaction_date: date | None
    posted_at: datetime
    counterparty_account_id: int | None
    memo: str | None


def make_transaction(
    txn_id: int,
    account: int | None,
    amount: int | str | None,
    timestamp: datetime = NOON,
    kind: str | None = "TRANSFER",
    other: int | None = None,
    **overrides,
) -> Transaction:
    """Build a transaction. Its date is the posting date unless set in ``overrides``."""
    decimal_amount = None if amount is None else Decimal(amount)
    return Transaction(
        txn_id, account, decimal_amount, kind, timestamp.date(), timestamp, other, None
    )._replace(**overrides)


def make_payment(
    txn_id: int, payer: int, payee: int, amount: int | str, timestamp: datetime = NOON
) -> Transaction:
    """Build the debit leg of an internal transfer."""
    return make_transaction(txn_id, payer, f"-{amount}", timestamp, other=payee)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the table's declared schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_bank(folder: Path, **tables: list[tuple]) -> str:
    """Write every bank table and return the folder path. Omitted tables are written empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


_ACCOUNTS = [0, -7, 2**40, *range(1, 28)]
_CUSTOMERS = [0, -3, 2**41, *range(1, 20)]
_BRANCHES = [0, 1, 2, 3, -4, 2**31 - 1, 2**31]
_NAMES = [
    None,
    "",
    " ",
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "Zoë",
    "Zoë",
    "Юлия",
    "𠮷田",
    "ｱｲ",
]
_REGIONS = [None, "", "North", "NORTH", "North ", "𠮷" * 50, "r" * 51]
_MANAGERS = [None, "", "Kim", "é" * 100, "m" * 101]
_FLAGS = ["Y", "Y", "Y", "Y", "N", "y", "Y ", "1", "", None]
_AUDITS = [
    None,
    date(1970, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2099, 12, 31),
]
_TYPES = [
    "CASH",
    "CASH",
    " Cash ",
    "TRANSFER",
    "CARD",
    "fee",
    "INTEREST ",
    "MISC",
    "",
    " ",
    None,
]
_AMOUNTS = [
    "0",
    "0.01",
    "12.50",
    "4049.99",
    "4050",
    "4500",
    "4999.99",
    "5000",
    "7999.99",
    "8000",
]
_AMOUNTS += [
    "8100",
    "9000",
    "9000",
    "9999.99",
    "10000",
    "10000",
    "10000.01",
    "11000",
    "250000",
]
# Daylight saving time starts on the second of these days in New York, and ends on the sixth.
_START_TIMES = [
    (1, 1, 0),
    (3, 10, 2),
    (6, 29, 0),
    (6, 30, 23),
    (9, 30, 23),
    (11, 3, 1),
    (12, 3, 0),
]
_DELAYS = [
    timedelta(minutes=m) for m in (0, 0, 1, 30, 60, 90, 360, 1440, 2880, 8640, 10080)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables in which ties, boundary values and conflicts are common.

    The data is skewed: one account has a third of the transactions, and one branch and one
    customer each have a third of the accounts.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed(values: list) -> int | None:
        return values[0] if rng.random() < 1 / 3 else choice([*values, None, 999])

    def sample_timestamp() -> datetime:
        return (
            datetime(2024, *choice(_START_TIMES))
            + choice(_DELAYS)
            + choice([0, 0, 0, 1]) * MICROSECOND
        )

    def sample_branch_details() -> tuple:
        return choice(_REGIONS), choice(_MANAGERS), choice(_AUDITS), choice(_FLAGS)

    def sample_account_customer() -> tuple:
        return choice(_ACCOUNTS[:9]), choice(_CUSTOMERS[:5])

    branch_states = [sample_branch_details() for _ in range(4)]
    tables = {
        "bank_customer": [
            (
                choice(_CUSTOMERS),
                choice(_NAMES),
                choice([None, date(1970, 1, 1), date(1970, 1, 1), DAY]),
            )
            for _ in range(30)
        ],
        "bank_account": [
            *[
                (choice(_ACCOUNTS), sample_skewed(_CUSTOMERS), sample_skewed(_BRANCHES))
                for _ in range(36)
            ],
            *[(0, 1, 0), (0, 2, 1)],
            *[(account, account, 3) for account in range(100, 112)],
        ],
        "bank_transaction": _generate_edge_case_ledger(
            rng, lambda: sample_skewed(_ACCOUNTS), sample_timestamp
        ),
        "bank_branch": [
            (branch, choice([None, "Main", "MAIN", "Main "]))
            for branch in [*_BRANCHES, 1, 1, 50]
        ],
        "branch_operational_details": [
            *[
                (choice([*_BRANCHES[1:], None, 60]), *sample_branch_details())
                for _ in range(9)
            ],
            (61, "South", "Kim", None, "Y"),
        ],
        "stored_branch_report": [
            (
                branch,
                choice([None, "Main"]),
                choice([1, 2]),
                choice([None, 0.5, -8.25]),
                "Old",
                DAY,
            )
            for branch in [*_BRANCHES[1:], 1, 1, 2, 70]
        ],
        "branch_detail_changes": [
            (
                change_id,
                sample_skewed(_BRANCHES) or 0,
                *choice(branch_states),
                choice("IUUUDd"),
                sample_timestamp(),
            )
            for change_id in range(90)
        ],
        "account_changes": [
            (
                change_id,
                *sample_account_customer(),
                choice([1, 2, None]),
                choice("IUDd"),
                sample_timestamp(),
            )
            for change_id in range(40)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    outcomes = ["REPORTED", "CLEARED", "CLEARED", "reported", None]
    tables["customer_reviews"] = [
        (review_id, choice(_CUSTOMERS[1:]), date(2025, choice([2, 3]), 1), outcome)
        for review_id, outcome in enumerate(outcomes * 3)
    ]
    return tables


def _generate_edge_case_ledger(
    rng: random.Random, sample_account, sample_timestamp
) -> list[Transaction]:
    choice, rows = rng.choice, []
    txn_ids = iter([*rng.sample(range(-200, 1400), 1400), 2**62, -(2**61)][::-1])
    for _ in range(700):
        timestamp = sample_timestamp()
        amount = choice(
            [None, *[sign + magnitude for magnitude in _AMOUNTS for sign in "+-"]]
        )
        txn_date = choice(
            [timestamp.date()] * 6 + [None, timestamp.date() - timedelta(40), *_AUDITS]
        )
        counterparty = choice([None, sample_account(), sample_account()])
        memo = choice([None, "", " ", 'Rent "May"\n\t🙂'])
        row = make_transaction(
            next(txn_ids),
            sample_account(),
            amount,
            timestamp,
            choice(_TYPES),
            counterparty,
            memo=memo,
        )
        rows.append(row._replace(transaction_date=txn_date))
    for row in rng.sample([row for row in rows if row.amount], 240):
        shifted_timestamp = (
            row.posted_at + choice(_DELAYS[:5]) + choice([-1, 0, 0, 1]) * MICROSECOND
        )
        duplicate = row._replace(
            transaction_id=next(txn_ids), posted_at=shifted_timestamp
        )
        opposite_leg = duplicate._replace(
            account_id=row.counterparty_account_id,
            counterparty_account_id=row.account_id,
            amount=-row.amount,
        )
        rows.append(choice([duplicate, opposite_leg]))
    for low_activity_account in range(100, 112):
        amounts = ["250000"] if low_activity_account == 100 else _AMOUNTS[:8]
        for _ in range(2):
            rows.append(
                make_transaction(
                    next(txn_ids),
                    low_activity_account,
                    choice(amounts),
                    sample_timestamp(),
                    "CASH",
                )
            )
    return rows
