"""Skew-aware joins of a large fact table to a lookup table, spreading heavy keys across tasks.

A lookup within Spark's broadcast threshold needs no skew handling. Above it, only heavy keys are
salted, and only their lookup rows are replicated. This module never forces a broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ledgerlight.operators.rows import count_copies
from ledgerlight.operators.skew import Groups, HeavyKeys, is_large, repartition_by_keys

_SALT = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes <= sql_conf.autoBroadcastJoinThreshold()


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Return the same rows as ``facts.join(lookup, keys, how)``, salting heavy keys if needed.

    Pass ``heavy`` to reuse one skew estimate across joins, or to compute it on a cheaper DataFrame
    upstream of ``facts``.
    """
    _validate_join_type(how)
    heavy = heavy or HeavyKeys(facts, keys)
    if fits_broadcast(lookup) or not heavy.exist():
        return facts.join(lookup, list(keys), how)

    # The partition id spreads exact duplicates. Unlike rand(), it is stable across task retries.
    salt_hash = xxhash64(spark_partition_id(), *facts.columns)
    facts, lookup = _add_salt(facts, lookup, keys, heavy, salt_hash)
    return facts.join(lookup, [*keys, _SALT], how).drop(_SALT)


def deduplicate_and_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_column: str,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate and join facts, adding a ``copies`` count. Duplicates share an ``id_column``.

    Deduplicating and joining would each shuffle the facts. Duplicates have the same join key and
    salt, so the join's shuffle co-locates them and serves both steps. A large fact table is
    shuffled even when the lookup is small, since that bounds the rows each task holds in memory.

    Two cases still need both shuffles. If one fact's duplicates would fill a task, they must be
    counted before the shuffle. If one key's lookup rows would, Spark has to split the skewed
    partition, which it does only for a join that directly follows its shuffle.
    """
    _validate_join_type(how)
    if fits_broadcast(lookup) and not is_large(facts):
        return count_copies(facts).join(lookup, list(keys), how)
    heavy_keys = HeavyKeys(facts, keys)
    heavy_ids = HeavyKeys(facts, [id_column])
    if (heavy_keys.exist() and heavy_ids.exist()) or HeavyKeys(lookup, keys).exist():
        deduplicated = (
            Groups.of(facts, [id_column], heavy_ids).transform(count_copies).rows()
        )
        return skew_join(deduplicated, lookup, keys, how, heavy_keys)
    if not heavy_keys.exist():
        return count_copies(repartition_by_keys(facts, *keys)).join(
            lookup, list(keys), how
        )

    facts, lookup = _add_salt(facts, lookup, keys, heavy_keys, xxhash64(id_column))
    deduplicated = count_copies(repartition_by_keys(facts, *keys, _SALT))
    return deduplicated.join(lookup, [*keys, _SALT], how).drop(_SALT)


def prefilter_by_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to the keys in ``other`` as an optimization; unmatched rows may remain.

    If only ``other`` is small enough to broadcast, they are dropped on read and never shuffled.
    """
    other_keys = other.select(key)
    if fits_broadcast(df) or not fits_broadcast(other_keys):
        return df
    return df.join(other_keys, key, "left_semi")


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )


def _add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    heavy: HeavyKeys,
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt each fact using ``salt_hash``, and replicate lookup rows for every salt of their key."""
    salt = pmod(salt_hash, heavy.pieces(keys)).cast("int")
    lookup_keys = [
        col(key.name).try_cast(key.dataType) for key in facts.select(*keys).schema
    ]
    all_salts = explode(sequence(lit(0), heavy.pieces(lookup_keys) - 1))
    return facts.withColumn(_SALT, salt), lookup.withColumn(_SALT, all_salts)
