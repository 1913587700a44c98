"""Test source-of-funds matching against a hand-computed example and a FIFO reference."""

import random
from collections import deque
from datetime import timedelta

import pytest

from ledgerlight.monitoring.funding import match_funding
from tests.banks import NOON, Transaction, make_transaction
from tests.comparison import assert_rows


def reference_fifo_matches(transactions: list[Transaction]) -> list[tuple]:
    """Match one account's debits to its credits in FIFO order, including unfunded remainders."""
    transactions = sorted(
        transactions, key=lambda row: (row.posted_at, row.transaction_id)
    )
    credits = deque(row for row in transactions if row.amount > 0)
    matches = []
    for debit in (row for row in transactions if row.amount < 0):
        remaining = -debit.amount
        debit_key = (debit.account_id, debit.transaction_id)
        while remaining and credits:
            credit = credits.popleft()
            allocated = min(remaining, credit.amount)
            holding_period = debit.posted_at.date() - credit.posted_at.date()
            matches.append(
                (*debit_key, credit.transaction_id, allocated, holding_period.days)
            )
            remaining -= allocated
            if credit.amount > allocated:
                credits.appendleft(credit._replace(amount=credit.amount - allocated))
        if remaining:
            matches.append((*debit_key, None, remaining, None))
    return matches


def test_later_credits_cover_overdraft_and_remainder_stays_unfunded(make_bank):
    amounts = [10, -4, -6, -5, 3, 0, None, 4, -9, -1]
    ledger = [
        make_transaction(n, 1, amount, NOON + timedelta(n))
        for n, amount in enumerate(amounts)
    ]
    bank = make_bank(
        bank_transaction=[
            *ledger,
            ledger[0],
            make_transaction(20, 2, 8),
            make_transaction(21, None, -1),
        ]
    )
    assert_rows(
        match_funding(bank.transactions),
        [
            (1, 1, 0, 4, 1),
            (1, 2, 0, 6, 2),
            (1, 3, 4, 3, -1),
            (1, 3, 7, 2, -4),
            (1, 8, 7, 2, 1),
            (1, 8, None, 7, None),
            (1, 9, None, 1, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_credit_or_debit_can_span_multiple_buckets_of_skewed_account(make_bank):
    rng = random.Random(0)
    amounts = [
        900,
        *rng.choices([-3, -2, -1], k=400),
        -900,
        *rng.choices([-1, 1, 2, 3], k=600),
    ]
    ledger = [
        make_transaction(-n, 1, amount, NOON + timedelta(n // 7))
        for n, amount in enumerate(amounts)
    ]
    bank = make_bank(
        bank_transaction=rng.sample(ledger + ledger[:50], len(ledger) + 50)
    )
    assert_rows(match_funding(bank.transactions), reference_fifo_matches(ledger))
