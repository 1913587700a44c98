"""Integer sets encoded as 64-bit masks, which allow partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    getbit,
    lit,
    sequence,
    transform,
)


def block_start(value: Column) -> Column:
    """Round down to a multiple of 64. Values with the same block start share a bitmask."""
    return value.bitwiseAND(-64)


def bitmask_agg(value: Column) -> Column:
    """Aggregate non-null values into a bitmask. All values must be in the same block."""
    bit = call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    return coalesce(bit_or(bit), lit(0))


def count_distinct_in_block(value: Column) -> Column:
    """Return the exact distinct count of non-null values, which must all be in the same block."""
    return bit_count(bitmask_agg(value)).cast("long")


def bitmask_to_array(mask: Column, start: Column) -> Column:
    """Decode a bitmask into an ascending array of integers, offset by ``start``."""
    offsets = F.filter(sequence(lit(0), lit(63)), lambda pos: getbit(mask, pos) == 1)
    return transform(offsets, lambda offset: start + offset)
