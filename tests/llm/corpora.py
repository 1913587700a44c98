"""Small test corpora. All texts, pages and credentials in this folder are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "text_key",
    "count",
    "rank",
    "first",
    "node",
    "kind",
    "host",
    "a.b",
)

_SYLLABLES = "ba ko mi ne ru sa te vo lin dor ék ñu ß".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, multi-script and very long texts, plus duplicate rows and ids."""
    return [
        (9001, None, None),
        (9002, "", "a"),
        (9003, " \t\r\n\x0b\x0c ", "a"),
        (None, generate_text(9004, 120), "b"),
        (None, None, None),
        *[(9005, generate_text(9005, 150), "b")] * 3,
        (9006, generate_text(9006, 90), None),
        (9006, "Word", "c"),
        (-(2**63), "ÀÉ İstanbul ΟΔΟΣ 東京タワー 😀 é\x00\x1c end", "c"),
        (2**62, generate_text(9007, 60_000), "c"),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Load (id, text[, source]) rows into at most three partitions, adding conflicting columns."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each set to "extra", and coalesce to three partitions."""
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).coalesce(3)


def collect_and_check_passthrough(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` and assert that the conflicting columns passed through unchanged."""
    table = df.toArrow()
    assert all(
        set(table[name].to_pylist()) <= {"extra"} for name in CONFLICTING_COLUMNS
    )
    return list(zip(*(table[name].to_pylist() for name in columns)))


def stored(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
