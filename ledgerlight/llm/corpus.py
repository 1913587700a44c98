"""Helpers for reading corpus tables and building document keys.

A document is a row with an integer ``doc_id`` and a ``text``. Ids may be null or duplicated, so
results are joined back on a composite key of the id and a hash of the text. Rows with the same key
are duplicates of one document and always get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from ledgerlight.sources.folder import table_path

# Document key columns. They also define the sort order used to pick the "first" document.
DOC_KEY = ("id_key", "text_key")

_NULL_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, table))


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def doc_key() -> list[Column]:
    """Build the non-null ``DOC_KEY`` columns. Documents with a null id sort last."""
    key_cols = [coalesce(col("doc_id").cast("long"), lit(_NULL_ID)), xxhash64("text")]
    return [column.alias(name) for column, name in zip(key_cols, DOC_KEY, strict=True)]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, nesting the input in a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key(), struct("*").alias("row"))
