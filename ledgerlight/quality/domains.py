"""Column profiling and domain validation for the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, trim, zeroifnull
from pyspark.sql.types import StringType, StructField

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.text import matching_condition_names
from ledgerlight.operators.rows import count_copies, union_all
from ledgerlight.schemas import SOURCE_TABLES
from ledgerlight.session import run_concurrently
from ledgerlight.sources.folder import BankTables, FolderSource

# Domain constraints declared for the operational details.
REGION_LENGTH = 50
MANAGER_NAME_LENGTH = 100
ACTIVE_FLAGS = ("Y", "N")


def find_domain_violations(details: DataFrame) -> DataFrame:
    """Return details rows that violate a domain constraint, with the names of all violations."""
    violations = matching_condition_names(
        {
            "null_branch_id": col("branch_id").isNull(),
            "long_region": length("region") > REGION_LENGTH,
            "long_manager_name": length("manager_name") > MANAGER_NAME_LENGTH,
            "bad_is_active": col("is_active").isNull()
            | ~col("is_active").isin(*ACTIVE_FLAGS),
        }
    )
    return details.withColumn("violations", violations).filter(col("violations") != "")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column. Each column of a columnar source is read once."""
    return union_all(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    is_string = isinstance(field.dataType, StringType)
    blank_count = count_where(trim(value) == "", "copies") if is_string else lit(None)
    max_length = F.max(length(value)) if is_string else lit(None)
    return count_copies(df.select(col(f"`{field.name}`").alias("value"))).agg(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum("copies")).alias("row_count"),
        count_where(value.isNull(), "copies").alias("null_count"),
        count(value).alias("distinct_count"),
        blank_count.cast("long").alias("blank_count"),
        max_length.cast("int").alias("max_length"),
    )


def details_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find operational details rows that violate their domain or length constraints."""
    return find_domain_violations(BankTables(spark, folder).branch_details)


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every source column for nulls, blanks, distinct values and length."""

    def profile_table(table: str) -> DataFrame:
        profile = profile_columns(FolderSource(folder).read(spark, table))
        return profile.select(lit(table).alias("source_table"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(profile_table, name) for name in SOURCE_TABLES]
        )
    )
