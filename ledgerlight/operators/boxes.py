"""Multidimensional range join of boxes to points that avoids a per-key Cartesian product.

Points with the same key start as one block. A box is joined to a block's points only if it overlaps
the block's bounds and the block is small or fully contained in it. Any other overlapping block is
split along every axis and retried. Blocks shrink to a single coordinate in a bounded number of
iterations, and the cost scales with the matches and box boundaries rather than the rows per key.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, count, lit

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.rows import union_all
from ledgerlight.storage.scratch import Scratch

_SMALL_BLOCK_SIZE = 32
_SPLITS_PER_AXIS = 4


def box_join(
    boxes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Join each box to the points that share its ``keys`` and lie within its inclusive bounds.

    For each axis ``x``, points have an integer column ``x``, and boxes have ``x_from`` and ``x_to``.
    The result reads from tables in ``scratch``.
    """
    output_cols = list(dict.fromkeys([*boxes.columns, *points.columns]))
    block_key = [*keys, "_block"]
    bounds = [
        agg_fn(x).alias(f"_{x}_{agg_fn.__name__}")
        for x in axes
        for agg_fn in (F.min, F.max)
    ]

    overlaps_block = _all_of(_covers_range(x, f"_{x}_max", f"_{x}_min") for x in axes)
    contains_block = _all_of(_covers_range(x, f"_{x}_min", f"_{x}_max") for x in axes)
    contains_point = _all_of(_covers_range(x, x, x) for x in axes)
    can_join_directly = (col("_points") <= _SMALL_BLOCK_SIZE) | contains_block
    boxes, points = (df.withColumn("_block", lit("")) for df in (boxes, points))
    matches = []
    while True:
        block_stats = points.groupBy(*block_key).agg(
            count("*").alias("_points"), *bounds
        )
        candidates = scratch.keep(
            skew_join(boxes, block_stats, block_key).filter(overlaps_block)
        )
        matches.append(
            skew_join(candidates.filter(can_join_directly), points, block_key).filter(
                contains_point
            )
        )
        unresolved = candidates.filter(~can_join_directly)
        if unresolved.isEmpty():
            return union_all(df.select(output_cols) for df in matches)

        points_to_split = skew_join(
            points, unresolved.select(block_stats.columns).distinct(), block_key
        )
        sub_block_id = concat("_block", *map(_part_along, axes)).alias("_part")
        split_points = scratch.keep(
            points_to_split.select(*points.columns, sub_block_id)
        )
        sub_blocks = split_points.select(*block_key, "_part").distinct()
        boxes, points = (
            df.withColumn("_block", col("_part")).drop("_part")
            for df in (
                skew_join(unresolved.select(boxes.columns), sub_blocks, block_key),
                split_points,
            )
        )


def _covers_range(axis: str, lower_col: str, upper_col: str) -> Column:
    return (col(f"{axis}_from") <= col(lower_col)) & (
        col(f"{axis}_to") >= col(upper_col)
    )


def _part_along(axis: str) -> Column:
    """Return a point's equal-width bucket index within its block, as a one-digit string."""
    axis_min = col(f"_{axis}_min")
    axis_max = col(f"_{axis}_max")
    bucket_width = call_function("div", axis_max - axis_min, lit(_SPLITS_PER_AXIS)) + 1
    return call_function("div", col(axis) - axis_min, bucket_width).cast("string")


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
