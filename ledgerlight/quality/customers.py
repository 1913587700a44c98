"""Detect duplicate customers, whose activity is split across two ids in the AML report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from ledgerlight.functions.text import normalize_name
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.similarity import find_similar_texts
from ledgerlight.operators.skew import get_shuffle_partitions
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize

_CHUNK_SIZE = 256


def find_duplicate_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find id pairs with the same birth date and normalized names within ``max_edits`` edits.

    Any number of customers can share a placeholder birth date, so the date alone isn't used as
    the blocking key for candidate pairs.
    """
    normalized = materialize(
        customers.dropna(subset=["birth_date", "name"])
        .select(
            "customer_id",
            col("birth_date").alias("block"),
            normalize_name("name").alias("text"),
        )
        .filter(col("text") != "")
        .distinct()
    )
    return (
        expand_to_customer_pairs(find_similar_texts(normalized, max_edits), normalized)
        .groupBy(
            least("customer_id", "other_id").alias("customer_id"),
            greatest("customer_id", "other_id").alias("other_customer_id"),
        )
        .agg(F.min("edits").alias("edits"))
    )


def expand_to_customer_pairs(name_pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Expand each name pair into all unordered pairs of distinct customers with those names.

    Customers with a frequent name are hashed into chunks, and chunk pairs are repartitioned across
    all tasks, so parallelism scales with the number of customer pairs.
    """
    name_key = ["block", "text"]
    chunk_counts = customers.groupBy(*name_key).agg(
        ceil(count("*") / _CHUNK_SIZE).alias("bundles")
    )
    with_chunk_counts = skew_join(
        customers, chunk_counts.filter(col("bundles") > 1), name_key, "left"
    )
    chunk_id = pmod(xxhash64("customer_id"), coalesce("bundles", lit(1))).alias(
        "bundle"
    )
    chunks = with_chunk_counts.groupBy(*name_key, chunk_id).agg(
        collect_list("customer_id").alias("ids")
    )
    other_chunks = chunks.toDF("block", "other_text", "other_bundle", "other_ids")

    is_same_name = col("text") == col("other_text")
    is_same_chunk = is_same_name & (col("bundle") == col("other_bundle"))
    customer_id = col("customer_id")
    other_id = col("other_id")
    partition_cols = [*name_key, "bundle", "other_text", "other_bundle"]
    return (
        name_pairs.join(chunks, name_key)
        .join(other_chunks, ["block", "other_text"])
        .filter(~is_same_name | (col("bundle") <= col("other_bundle")))
        .repartition(get_shuffle_partitions(customers.sparkSession), *partition_cols)
        .withColumn("customer_id", explode("ids"))
        .withColumn("other_id", explode("other_ids"))
        .filter(
            when(is_same_chunk, customer_id < other_id).otherwise(
                customer_id != other_id
            )
        )
        .select("customer_id", "other_id", "edits")
    )


def duplicate_customer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers who are probably registered under two ids."""
    return find_duplicate_customers(BankTables(spark, folder).customers)
