"""Skew-aware window operations: running sums, forward fill, row numbers, lag and lead.

A window sends each group to one task. Here, heavy groups are first range-partitioned into slices
of equal size. Each slice is windowed separately, and one summary row per slice carries the running
sum or last row over to the next. Light groups use a plain window.

The sort order must be a total order within each group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ledgerlight.operators.skew import (
    Groups,
    is_large,
    estimate_partitions,
    repartition_by_keys,
    get_shuffle_partitions,
)
from ledgerlight.storage.scratch import Scratch, materialize

# Constant column that gives the window over slices a partition key even without group keys.
_SLICED = "_sliced"
_SLICE = "_slice"
_CARRY = "_carry"
_NEIGHBOUR = "_neighbour"


def add_running_sums(
    groups: Groups, order: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum, including the current row, for each named expression in ``sums``.

    Nulls count as zero. A running sum of 1 gives row numbers.
    """
    summed = with_running_sums(groups, order, sums)
    return summed.rows() if summed.pieces else summed.light


def with_running_sums(
    groups: Groups, order: Sequence[Column | str], sums: Mapping[str, Column]
) -> Groups:
    """Like ``add_running_sums``, but return groups so later windows don't reshuffle light ones."""
    exprs = {name: coalesce(expr, lit(0)) for name, expr in sums.items()}

    def running_sum(name: str, *partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return F.sum(exprs[name]).over(window.rowsBetween(Window.unboundedPreceding, 0))

    light = groups.light.withColumns(
        {name: running_sum(name, *groups.keys) for name in exprs}
    )
    if not groups.pieces:
        return replace(groups, light=light, heavy=light.filter(lit(False)))

    prior_slices = _slice_window(groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        F.sum(F.sum(expr)).over(prior_slices).alias(name)
        for name, expr in exprs.items()
    ]
    totals = {
        name: running_sum(name, _SLICE, *groups.keys)
        + coalesce(col(_CARRY)[name], lit(0))
        for name in exprs
    }
    heavy = _slices_with_carry(groups, order, struct(*offsets)).withColumns(
        {
            name: total.cast(light.schema[name].dataType)
            for name, total in totals.items()
        }
    )
    return replace(groups, light=light, heavy=heavy.select(light.columns))


def forward_fill(
    groups: Groups, order: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the last non-null value up to the current row for each named expression in ``values``."""

    def last_non_null(value: Column, *partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return last(value, True).over(window.rowsBetween(Window.unboundedPreceding, 0))

    light = groups.light.withColumns(
        {n: last_non_null(v, *groups.keys) for n, v in values.items()}
    )
    if not groups.pieces:
        return light

    prior_slices = _slice_window(groups).rowsBetween(Window.unboundedPreceding, -1)
    carry_values, filled = [], {}
    for name, value in values.items():
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*order)))
        carry_values.append(last(last_in_slice, True).over(prior_slices).alias(name))
        filled[name] = coalesce(
            last_non_null(value, _SLICE, *groups.keys), col(_CARRY)[name]
        )
    heavy = _slices_with_carry(groups, order, struct(*carry_values)).withColumns(filled)
    return light.unionByName(heavy.select(light.columns))


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, scratch: Scratch
) -> DataFrame:
    """Add zero-based global row numbers in one shuffle, breaking ties arbitrarily.

    The result is backed by a table in ``scratch``.
    """
    # The input partition id is a tiebreaker, so range partitioning can split large runs of ties.
    partitioned = df.withColumn(_SLICE, spark_partition_id()).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order, _SLICE
    )
    positions = {
        _SLICE: spark_partition_id(),
        _SLICED: lit(True),
        name: row_index_in_partition(),
    }
    sliced = scratch.keep(
        partitioned.sortWithinPartitions(*order).withColumns(positions)
    )
    running_count = F.sum(count("*")).over(Window.partitionBy(_SLICED).orderBy(_SLICE))
    offsets = sliced.groupBy(_SLICED, _SLICE).agg(
        (running_count - count("*")).alias(_CARRY)
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    joined = sliced.join(broadcast(offsets), _SLICE)
    return joined.select(*df.columns, (col(_CARRY) + col(name)).alias(name))


def row_index_in_partition() -> Column:
    """Return the zero-based index of the row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def previous_values(
    groups: Groups, order: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Add lag columns for ``values`` (output name to source column); null in a group's first row."""
    return _add_neighbour_values(groups, order, values, backwards=False)


def next_values(
    groups: Groups, order: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Add lead columns for ``values`` (output name to source column); null in a group's last row."""
    return _add_neighbour_values(groups, order, values, backwards=True)


def _add_neighbour_values(
    groups: Groups, order: Sequence[str], values: Mapping[str, str], backwards: bool
) -> DataFrame:
    direction, last_by = (desc, min_by) if backwards else (asc, max_by)
    sort_order = [direction(column) for column in order]
    value_struct = struct(*[col(column).alias(name) for name, column in values.items()])

    def lag_values(*partition_keys: str) -> Column:
        return lag(value_struct).over(
            Window.partitionBy(*partition_keys).orderBy(*sort_order)
        )

    lagged = groups.light.withColumn(_NEIGHBOUR, lag_values(*groups.keys))
    if groups.pieces:
        carry = lag(last_by(value_struct, struct(*order))).over(_slice_window(groups))
        heavy = _slices_with_carry(groups, sort_order, carry).withColumn(
            _NEIGHBOUR, coalesce(lag_values(_SLICE, *groups.keys), _CARRY)
        )
        lagged = lagged.unionByName(heavy.select(lagged.columns))
    return lagged.select(*groups.light.columns, f"{_NEIGHBOUR}.*")


def _slice_window(groups: Groups) -> WindowSpec:
    return Window.partitionBy(_SLICED, *groups.keys).orderBy(_SLICE)


def _slices_with_carry(
    groups: Groups, order: Sequence[Column | str], carry: Column
) -> DataFrame:
    """Return the heavy rows with their slice id and the ``carry`` computed from prior slices."""
    partitioned = groups.heavy.repartitionByRange(groups.pieces, *groups.keys, *order)
    # Materialize the slices, because Spark resamples range boundaries each time it runs a plan.
    sliced = materialize(
        partitioned.withColumns({_SLICED: lit(True), _SLICE: spark_partition_id()})
    )

    slice_key = [*groups.keys, _SLICE]
    carries = sliced.groupBy(_SLICED, *slice_key).agg(carry.alias(_CARRY))
    same_slice = [
        col(f"row.{key}").eqNullSafe(col(f"slice.{key}")) for key in slice_key
    ]
    # Safe to broadcast: one row per slice and heavy key, so at most ten per shuffle partition.
    joined = sliced.alias("row").join(
        broadcast(carries.alias("slice")), same_slice, "left"
    )
    with_carry = joined.select("row.*", _CARRY)
    # By default, a window would pack any number of slices into the session's shuffle partitions.
    if not is_large(groups.light):
        return repartition_by_keys(with_carry, *slice_key)
    # Sorted rows compress well, so on-disk size alone would underestimate the partition count.
    return with_carry.repartition(
        max(groups.pieces, estimate_partitions(sliced)), *slice_key
    )
