"""Document quality classification using attention-based multiple instance learning.

Each document is a bag of passages. The model is trained on a bounded sample of labelled bags.
Inference covers every passage of every document and is map-only, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    length,
    lit,
    struct,
    xxhash64,
)

from ledgerlight.llm.corpus import read_table, text_bytes
from ledgerlight.llm.kernels.arrays import (
    unflatten_bytes,
    flatten_bytes,
    iter_text_blocks,
)
from ledgerlight.llm.kernels.attention import (
    NUM_FEATURES,
    AttentionModel,
    encode_passages,
)
from ledgerlight.storage.scratch import Scratch

THRESHOLD = 0.7
HELD_OUT_FOLD = 2

_BLOCK_BYTES = 1 << 18


def is_held_out(fold: int = HELD_OUT_FOLD) -> Column:
    """Return whether ``doc_id`` hashes to the test fold, one of four. False for null ids."""
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return doc_fold.eqNullSafe(fold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 6000,
    total_passages: int = 384_000,
    steps: int = 400,
    seed: int = 0,
) -> AttentionModel:
    """Train a model to predict the 0/1 column ``label`` from the text of the labelled documents.

    Documents are sampled in hash order until the sample reaches ``max_documents`` documents or
    ``total_passages`` passages. No document is truncated, including the last. Null ids and labels
    are ignored, and multiple labels for one id are averaged. With no labels, the model accepts
    every text.
    """

    @arrow_udf("binary")
    def encode_bags_udf(texts: pa.Array) -> pa.Array:
        bags = [_encode_bags(block) for block in iter_text_blocks(texts, _BLOCK_BYTES)]
        return pa.concat_arrays(bags).cast(pa.binary())

    sample_key = xxhash64(col("doc_id").cast("long"), lit(seed))
    sampled_labels = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    # Ids may not be unique. Keep one text per id so that the sample size limit still holds.
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        encoded = scratch.keep(
            texts.select("doc_id", "label", encode_bags_udf(text_bytes()).alias("bag"))
        )
        sample = (
            _sample_bags(encoded, sample_key, total_passages)
            .toArrow()
            .sort_by("doc_id")
        )

    features, offsets = flatten_bytes(sample["bag"].combine_chunks())
    bags = features.reshape(-1, NUM_FEATURES), offsets // NUM_FEATURES
    return AttentionModel.fit(*bags, sample["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and per-passage ``attention`` weights to each row.

    Both depend only on the full ``text``, so duplicate texts get the same score. Null text is
    scored as empty. Existing columns with those names are replaced; others pass through.
    """

    @arrow_udf("score double, attention array<float>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_texts(model, b) for b in iter_text_blocks(texts, _BLOCK_BYTES)]
        )

    prediction = predict_udf(text_bytes())
    return docs.withColumns({name: prediction[name] for name in ("score", "attention")})


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with only their original columns."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") >= threshold).select("row.*")


def fit_on_training_folds(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train a model on the documents and labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_on_training_folds(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _encode_bags(texts: pa.Array) -> pa.Array:
    features, offsets = encode_passages(*flatten_bytes(texts))
    return unflatten_bytes(features.ravel(), offsets * NUM_FEATURES)


def _sample_bags(bags: DataFrame, sample_key: Column, total_passages: int) -> DataFrame:
    """Select bags in ``sample_key`` order until they hold at least ``total_passages`` passages."""
    for key_value, n_bytes in sorted(bags.select(sample_key, length("bag")).collect()):
        total_passages -= n_bytes // NUM_FEATURES
        if total_passages <= 0:
            return bags.filter(sample_key <= key_value)
    return bags


def _score_texts(model: AttentionModel, texts: pa.Array) -> pa.Array:
    features, offsets = encode_passages(*flatten_bytes(texts))
    activations = model.forward(model.inputs(features), offsets)
    attention = pa.ListArray.from_arrays(
        offsets.astype(np.int32), activations["share"].astype(np.float32)
    )
    # Round because floating-point error in a matrix product depends on the other rows in the batch.
    scores = pa.array(activations["score"].round(10))
    return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])
