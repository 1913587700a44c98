"""Detect large payments that return to their sender almost in full through one or two accounts.

Self-joining payments on account would produce the Cartesian product of a hub's inflows and outflows.
Instead, time and value are bucketed into grid cells wide enough that every leg of a trip falls in
the first leg's cell or an adjacent one. Account cycles are found per cell, and individual payments
are then matched only along edges known to close a cycle. Each next leg is found by a range join on
time and value, so few non-matching payments are compared even on a high-volume edge.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, floor, inline, lit, log, struct

from ledgerlight.functions.dates import epoch_micros, epoch_seconds
from ledgerlight.operators.boxes import box_join
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.ledger import payments
from ledgerlight.operators.triangles import find_directed_triangles
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import Scratch, materialize

_CELL_KEY = ("period", "band")
_EDGE_KEY = (*_CELL_KEY, "source", "target")
_AXES = ("time", "cents")


def find_round_trips(
    transactions: DataFrame,
    min_amount: int = 5_000,
    max_duration: timedelta = timedelta(hours=168),
    min_forwarded_percent: int = 90,
) -> DataFrame:
    """Return one row per two- or three-leg trip that sends at least ``min_amount`` and fits ``max_duration``.

    Each leg is strictly later than the previous one, with ``min_forwarded_percent`` to 100% of its value.
    """
    min_return_ratio = (min_forwarded_percent / 100) ** 2
    large_payments = payments(transactions, math.floor(min_amount * min_return_ratio))
    with Scratch(transactions.sparkSession) as scratch:
        legs = scratch.keep(
            _assign_grid_cells(large_payments, max_duration, min_return_ratio)
        )

        def extend_trips(trips: DataFrame, target_col: str, id_col: str) -> DataFrame:
            """Extend each trip with every eligible next payment to the account in ``target_col``."""
            previous_value = col("value")
            next_leg_criteria = {
                "source": col("target"),
                "target": col(target_col),
                "time_from": col("time") + 1,
                "cents_from": ceil(previous_value * min_forwarded_percent).cast("long"),
                "cents_to": col("cents"),
            }
            boxes = trips.withColumns(next_leg_criteria).drop("value", *_AXES)
            joined = box_join(
                boxes, legs.drop("is_own_cell"), _EDGE_KEY, _AXES, scratch
            )
            return joined.withColumnRenamed("transaction_id", id_col)

        first_legs = legs.filter(
            col("is_own_cell") & (col("value") >= min_amount)
        ).select(
            *_EDGE_KEY,
            *_AXES,
            "value",
            col("transaction_id").alias("first_id"),
            col("source").alias("account_id"),
            col("value").alias("sent_amount"),
            (col("time") + max_duration // timedelta(microseconds=1)).alias("time_to"),
        )
        two_leg_trips = extend_trips(first_legs, "account_id", "second_id")
        triangle_starts = skew_join(
            first_legs,
            find_directed_triangles(legs, _CELL_KEY).toDF(*_EDGE_KEY, "via"),
            _EDGE_KEY,
        )
        partial_trips = scratch.keep(
            extend_trips(scratch.keep(triangle_starts), "via", "second_id")
        )
        three_leg_trips = extend_trips(partial_trips, "account_id", "third_id")
        return materialize(
            two_leg_trips.unionByName(three_leg_trips, allowMissingColumns=True)
            .select(
                "first_id",
                "second_id",
                "third_id",
                "account_id",
                "sent_amount",
                "value",
            )
            .withColumnRenamed("value", "returned_amount")
        )


def _assign_grid_cells(
    large_payments: DataFrame, max_duration: timedelta, min_return_ratio: float
) -> DataFrame:
    """Replicate each payment to the four grid cells in which a trip containing it could start."""
    # The margin keeps floating-point error from pushing a value two bands away.
    band_width = -math.log(min_return_ratio) + 0.001
    period = floor(
        epoch_seconds(col("posted_at")) / math.ceil(max_duration.total_seconds())
    )
    band = floor(log("value") / band_width)
    cells = [
        struct(
            (period - period_offset).alias("period"),
            (band + band_offset).alias("band"),
            lit(not period_offset and not band_offset).alias("is_own_cell"),
        )
        for period_offset in (0, 1)
        for band_offset in (0, 1)
    ]
    edges = large_payments.withColumnsRenamed({"payer": "source", "payee": "target"})
    points = edges.withColumns(
        {
            "time": epoch_micros(col("posted_at")),
            "cents": (col("value") * 100).cast("long"),
        }
    )
    return points.select("*", inline(array(*cells))).drop("posted_at")


def round_trip_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find large payments that return to their sender within a week through other accounts."""
    return find_round_trips(BankTables(spark, folder).transactions)
