"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return documents. Each result is checkpointed to Parquet, so losing an
executor only requires recomputing the current stage.

Every stage processes the full text, treats null text as empty, and allows nulls in any other
column. Empty input produces empty output. Extra columns pass through all stages except the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlight.llm.corpus import read_table
from ledgerlight.llm.decontamination import drop_contaminated
from ledgerlight.llm.near_duplicates import drop_near_duplicates
from ledgerlight.llm.packing import PACKING_VOCABULARY, build_packing_manifest
from ledgerlight.llm.quality import drop_low_quality, fit_on_training_folds
from ledgerlight.llm.secret_scan import redact_secrets
from ledgerlight.llm.token_counts import load_encoder
from ledgerlight.storage.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. A score equal to the threshold passes.
    """
    return drop_low_quality(docs, fit_on_training_folds(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null ids sort last, identical rows collapse to one, and all empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark table in ``sf_dir``.

    Empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents.

    Null text stays null and gets a null ``n_chars``. Duplicate rows are redacted identically.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest mapping each document chunk to its position in the 1024-token sequences.

    Empty text produces a single one-token chunk. Duplicate rows are packed separately.
    """
    return build_packing_manifest(docs, load_encoder(PACKING_VOCABULARY))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
