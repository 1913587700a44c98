"""Predict missing or unknown transaction types so that reporting doesn't miss those rows."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    hour,
    lit,
    log2,
    lower,
    minute,
    regexp_extract_all,
    second,
    signum,
)

from ledgerlight.functions.dates import timestamp_ntz_literal
from ledgerlight.functions.text import TRANSACTION_TYPES, known_type
from ledgerlight.operators.rows import count_copies
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize

# Transactions posted on or after this day are held out to test the model.
TEST_START_DATE = date(2024, 10, 1)

# Hashing tokens into a fixed number of buckets keeps model size independent of the vocabulary.
_NUM_HASH_FEATURES = 2**14
# Source columns for the features, plus the transaction id for deduplication.
_INPUT_COLUMNS = (
    "transaction_id",
    "amount",
    "posted_at",
    "counterparty_account_id",
    "memo",
)


def _feature_tokens() -> Column:
    """Build tokens from all memo words and from bucketed amount, time and counterparty features."""
    amount = col("amount").cast("double")
    on_the_hour = (minute("posted_at") == 0) & (second("posted_at") == 0)
    categorical_features = {
        "size": (signum(amount).cast("int"), floor(log2(F.abs(amount) + 1))),
        "tens": (amount % 10 == 0,),
        "time": (hour("posted_at"), on_the_hour),
        "internal": (col("counterparty_account_id").isNotNull(),),
    }
    tags = [
        concat_ws(":", lit(name), *parts)
        for name, parts in categorical_features.items()
    ]
    words = regexp_extract_all(lower(coalesce("memo", lit(""))), lit(r"\p{L}+"), 0)
    return concat(array(*tags), words)


def fit_type_model(transactions: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier in one pass over the transactions with a known type.

    Naive Bayes only needs token frequencies per type, so it is fitted on pre-aggregated counts.
    """
    labelled = transactions.filter(known_type().isNotNull())
    label = array_position(lit(list(TRANSACTION_TYPES)), known_type()) - 1
    examples = labelled.select(*_INPUT_COLUMNS, label.alias("label")).distinct()
    tokens = examples.select(
        "label", explode(array_distinct(_feature_tokens())).alias("clue")
    )
    counts = materialize(count_copies(tokens)).select("label", array("clue"), "copies")
    # Add an empty example per type so the model has all six classes, even those unseen in training.
    placeholders = transactions.sparkSession.range(
        len(TRANSACTION_TYPES), numPartitions=1
    )
    counts = counts.union(placeholders.select("id", array(), lit(1)))

    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    classifier = NaiveBayes(
        smoothing=0.1, weightCol="copies", probabilityCol="", rawPredictionCol=""
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(
        counts.toDF("label", "clues", "copies")
    )


def propose_types(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """Return deduplicated transactions with their ``known_type`` (if any) and ``predicted_type``."""
    entries = transactions.select(
        *_INPUT_COLUMNS, known_type().alias("known_type")
    ).distinct()
    predicted_type = lit(list(TRANSACTION_TYPES))[col("prediction").cast("int")]
    return model.transform(entries.withColumn("clues", _feature_tokens())).select(
        "transaction_id", "known_type", predicted_type.alias("predicted_type")
    )


def transaction_type_repair(
    spark: SparkSession, folder: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict types for transactions without a known type and for a recent holdout set."""
    transactions = BankTables(spark, folder).transactions
    is_training = known_type().isNotNull() & (
        col("posted_at") < timestamp_ntz_literal(test_from)
    )
    model = fit_type_model(transactions.filter(is_training))
    return propose_types(model, transactions.filter(~is_training))
