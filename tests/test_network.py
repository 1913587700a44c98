"""Tests for the graph jobs on long chains, high-degree nodes and random graphs."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from unittest.mock import patch

import pytest

from ledgerlight import network
from ledgerlight.network.flow_rank import rank_accounts
from ledgerlight.network.round_trips import find_round_trips
from ledgerlight.network.tracing import trace_funds
from ledgerlight.operators.boxes import box_join
from ledgerlight.operators.ledger import payments
from ledgerlight.queries import get_sql_definition
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import Scratch
from tests.banks import DAY, MICROSECOND, NOON, make_payment
from tests.comparison import assert_matches_sql, assert_rows, collect_row_counts

HOUR = timedelta(hours=1)


def make_payments(edges, amount: int = 10_000) -> list:
    return [
        make_payment(transaction_id, payer, payee, amount)
        for transaction_id, (payer, payee) in enumerate(edges)
    ]


def test_long_chain_and_hub_account_each_form_one_connected_component(spark, make_bank):
    chain = [
        (account, account + offset, 1) for account in range(500) for offset in (0, 1)
    ]
    hub_holders = [(9000, customer, 1) for customer in range(1000, 3000)]
    bank = make_bank(
        bank_account=[*chain, *hub_holders, (9001, 5000, None), (9001, None, 1)]
    )
    groups = network.joint_holder_groups(spark, bank.folder).drop("customer_id")
    assert collect_row_counts(groups) == {
        (0, 501, 500): 501,
        (1000, 2000, 1): 2000,
        (5000, 1, 1): 1,
    }


def test_transfer_rings_include_cycles_of_any_length_and_exclude_acyclic_paths(
    spark, make_bank
):
    cycle_edges = pairwise([*range(120), 0])
    bidirectional_edges = [
        edge for a, b in pairwise(range(200, 240)) for edge in ((a, b), (b, a))
    ]
    acyclic_edges = pairwise([5, *range(300, 310), 200])
    bank = make_bank(
        bank_transaction=make_payments(
            [*cycle_edges, *bidirectional_edges, *acyclic_edges]
        )
    )
    rings = network.transfer_rings(spark, bank.folder).drop("account_id")
    assert collect_row_counts(rings) == {
        (0, 120, 1_200_000): 120,
        (200, 40, 780_000): 40,
    }


def test_transfer_rings_match_sql_on_sparse_random_graph(spark, make_bank):
    rng = random.Random(5)
    edges = [
        (payer, payer + rng.randint(-3, 5)) for payer in rng.choices(range(150), k=330)
    ]
    folder = make_bank(bank_transaction=make_payments(edges)).folder
    query = network.transfer_rings
    assert (
        assert_matches_sql(query(spark, folder), get_sql_definition(query), folder) > 20
    )


def test_round_trip_amount_bounds_and_deadline_are_inclusive(spark, make_bank):
    deadline = NOON + 168 * HOUR
    transactions = [
        make_payment(1, 1, 2, 5000),
        make_payment(2, 2, 3, 4500, NOON + MICROSECOND),
        make_payment(3, 3, 1, 4050, deadline),
        make_payment(4, 3, 1, "4049.99", deadline),
        make_payment(5, 3, 1, 4050, deadline + MICROSECOND),
        make_payment(6, 2, 1, 5000, NOON + HOUR),
        make_payment(7, 2, 1, "5000.01", NOON + HOUR),
        make_payment(8, 2, 1, 5000),
    ]
    round_trips = network.round_trip_transfers(
        spark, make_bank(bank_transaction=transactions).folder
    )
    assert_rows(round_trips, [(1, 2, 3, 1, 5000, 4050), (1, 6, None, 1, 5000, 5000)])


@pytest.mark.usefixtures("as_if_large")
def test_round_trips_match_sql_on_skewed_accounts(spark, make_bank):
    rng = random.Random(6)
    accounts = [0, 0, 0, 1, 1, 2, 3, 4, 5]
    transactions = [
        make_payment(
            n, *rng.sample(accounts, 2), rng.randint(4000, 7000), NOON + n * HOUR
        )
        for n in range(600)
    ]
    folder = make_bank(bank_transaction=transactions).folder
    query = network.round_trip_transfers
    assert (
        assert_matches_sql(query(spark, folder), get_sql_definition(query), folder)
        > 500
    )


def test_round_trips_avoid_join_explosion_on_simultaneous_payments(spark):
    transactions = spark.range(400_000).selectExpr(
        "id AS transaction_id",
        "id % 2 AS account_id",
        "1 - id % 2 AS counterparty_account_id",
        "-9000.00 AS amount",
        "TIMESTAMP_NTZ '2024-03-01 02:00:00' AS posted_at",
    )
    assert_rows(find_round_trips(transactions), [])


def test_round_trips_avoid_join_explosion_on_amounts_just_out_of_range(spark):
    transactions = spark.range(400_001).selectExpr(
        "id AS transaction_id",
        "if(id < 200000, 1, 2) AS account_id",
        "if(id < 200000, 2, 1) AS counterparty_account_id",
        "-CASE WHEN id < 200000 THEN 9000.00 WHEN id = 400000 THEN 8500"
        " WHEN id % 2 = 0 THEN 9001 ELSE 8050 END AS amount",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(if(id < 200000, 0, 1), 0, 0, id / 100)"
        " AS posted_at",
    )
    assert_rows(
        find_round_trips(transactions).groupBy("second_id").count(),
        [(400_000, 200_000)],
    )


def test_box_join_matches_nested_loop_join_on_skewed_key(spark):
    rng = random.Random(7)
    points = [
        (n % 3 // 2, n, rng.randint(-50, 50), rng.randint(0, 6) ** 9)
        for n in range(1500)
    ]
    corners = [(rng.randint(-60, 50), rng.randint(0, 6)) for _ in range(150)]
    boxes = [
        (n % 3, n, x, x + n % 40, y**9, (y + n % 4) ** 9)
        for n, (x, y) in enumerate(corners)
    ]
    expected = [
        (box_id, point_id)
        for box_key, box_id, x_from, x_to, y_from, y_to in boxes
        for point_key, point_id, x, y in points
        if box_key == point_key and x_from <= x <= x_to and y_from <= y <= y_to
    ]
    tables = (
        spark.createDataFrame(
            boxes, ["key", "box", "x_from", "x_to", "y_from", "y_to"]
        ),
        spark.createDataFrame(points, ["key", "point", "x", "y"]),
    )
    with Scratch(spark) as scratch:
        joined_df = box_join(*map(scratch.keep, tables), ["key"], ["x", "y"], scratch)
        assert_rows(joined_df.select("box", "point"), expected)


def test_funds_trace_writes_only_updated_rows_per_iteration(spark, make_bank):
    chain = [make_payment(n, n, n + 1, 5000, NOON + n * HOUR) for n in range(14)]
    fan_out = [make_payment(n, 0, n, 5000) for n in range(100, 400)]
    bank = make_bank(bank_transaction=chain + fan_out)
    written_counts = []
    original_keep = Scratch.keep

    def materialize_and_count(scratch, df):
        materialized_df = original_keep(scratch, df)
        written_counts.extend([materialized_df.count()] if "hops" in df.columns else [])
        return materialized_df

    with patch.object(Scratch, "keep", materialize_and_count):
        reachable_df = trace_funds(bank.transactions, spark.range(1).toDF("account_id"))
    expected = [(n + 1, n + 1, NOON + n * HOUR) for n in range(14)]
    assert_rows(reachable_df, expected + [(n, 1, NOON) for n in range(100, 400)])
    assert [count for count in written_counts if count < 300] == [4, 4, 4, 1]


def test_funds_trace_tracks_shortest_path_and_earliest_arrival_independently(
    spark, make_bank
):
    edges = [
        (1, 4, 9),
        (1, 2, 1),
        (2, 3, 2),
        (3, 4, 3),
        (4, 5, 4),
        (5, 6, 4),
        (4, 1, 5),
    ]
    bank = make_bank(
        bank_transaction=[
            make_payment(transaction_id, payer, payee, 5000, NOON + hours * HOUR)
            for transaction_id, (payer, payee, hours) in enumerate(edges)
        ],
        bank_account=[(1, 1, 1)],
        customer_reviews=[(1, 1, DAY, "REPORTED")],
    )
    arrivals = [(2, 1, 1), (3, 2, 2), (4, 1, 3), (5, 4, 4)]
    expected = [
        (account, hops, NOON + hours * HOUR) for account, hops, hours in arrivals
    ]
    assert_rows(network.funds_trace(spark, bank.folder), expected)


def reference_scores(rows: list) -> dict[int, float]:
    accounts = {row.payer for row in rows} | {row.payee for row in rows}
    outflows = Counter()
    for row in rows:
        outflows[row.payer] += row.value
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if account not in outflows
        )
        contributions = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for row in rows:
            contributions[row.payee] += scores[row.payer] * float(
                row.value / outflows[row.payer]
            )
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }
    return scores


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bank", ["sample_folder", "odd_folder"])
def test_flow_rank_matches_reference_power_iteration(spark, request, bank):
    folder = request.getfixturevalue(bank)
    rows = payments(BankTables(spark, folder).transactions).collect()
    ranked_rows = network.account_flow_rank(spark, folder).collect()
    assert {row.account_id: row.score for row in ranked_rows} == pytest.approx(
        reference_scores(rows), rel=1e-11, abs=0
    )
    payer_counts = Counter(
        payee for _, payee in {(row.payer, row.payee) for row in rows}
    )
    assert Counter({row.account_id: row.payers for row in ranked_rows}) == payer_counts


def test_flow_rank_does_not_reserve_sentinel_account_id(make_bank):
    min_long = -(2**63)
    bank = make_bank(bank_transaction=make_payments([(min_long, min_long + 1)]))
    ranked_rows = sorted(rank_accounts(bank.transactions, iterations=1).collect())
    assert [row.score for row in ranked_rows] == pytest.approx([0.2875, 0.7125])


@pytest.mark.parametrize("query", [network.account_flow_rank])
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert_rows(query(spark, empty_folder), [])
