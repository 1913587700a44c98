"""Tests for the quality classifier: multiple-instance training, attention and held-out accuracy."""

import zlib
from unittest.mock import patch

import numpy as np
import pytest

from ledgerlight.llm.kernels.attention import (
    NUM_FEATURES,
    PASSAGE_BYTES,
    AttentionModel,
)
from ledgerlight.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    quality_scores,
    score_quality,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    stored,
)

LABEL_COLUMNS = "doc_id long, quality int"


def make_noisy_text(seed: int, num_clean_words: int) -> str:
    # Clean text followed by one passage of synthetic spam.
    return f"{generate_text(seed, num_clean_words)} {generate_text(-seed, 50).upper().replace(' ', '!!! ')}"


@pytest.fixture(scope="module")
def model(spark) -> AttentionModel:
    rows = [
        (n, generate_text(n, 20 + 3 * n) if n % 2 else make_noisy_text(n, 3 * n))
        for n in range(160)
    ]
    labels = [(n, n % 2) for n in range(160)] + [
        (None, 1),
        (3, None),
        (3, 1),
        (9001, 1),
        (-5, 0),
    ]
    docs = documents(spark, rows + make_edge_case_documents())
    return fit_quality_model(docs, spark.createDataFrame(labels, LABEL_COLUMNS))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(256, size=(7, NUM_FEATURES), dtype=np.uint8)
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])
    network = AttentionModel.fit(features, offsets, labels, steps=3, seed=0)
    inputs = network.inputs(features)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = AttentionModel(
            network.weights | {name: network.weights[name] + delta}
        )
        return -np.log(
            np.abs(1 - labels - perturbed.forward(inputs, offsets)["score"])
        ).mean()

    for name, gradient in network.gradients(inputs, offsets, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            finite_difference, rel=1e-4, abs=1e-15
        )


def test_attention_detects_trailing_spam_in_long_document(spark, model):
    docs = documents(
        spark, [(1, make_noisy_text(500, 1500)), (2, generate_text(500, 1550))]
    )
    noisy, clean = sorted(
        collect_and_check_passthrough(
            score_quality(docs, model), "doc_id", "score", "attention"
        )
    )
    assert noisy[1] < 0.7 < clean[1]
    assert sum(noisy[2][-2:]) > 0.3 and len(noisy[2]) > 20
    assert collect_and_check_passthrough(drop_low_quality(docs, model), "doc_id") == [
        (2,)
    ]


def get_bag_sizes(spark, passage_counts: list[int], **limits: int) -> list[int]:
    """Return the training bag sizes for documents with the given passage counts."""
    docs = documents(
        spark,
        [(n, "a" * PASSAGE_BYTES * size) for n, size in enumerate(passage_counts)],
    )
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(len(passage_counts))], LABEL_COLUMNS
    )
    with patch.object(AttentionModel, "fit") as mock_fit:
        fit_quality_model(docs, labels, **limits)
    return np.diff(mock_fit.call_args.args[1]).tolist()


def test_training_uses_all_passages_of_long_documents(spark):
    assert get_bag_sizes(spark, [1, 65, 500]) == [1, 65, 500]


@pytest.mark.parametrize("total, bags", [(1, 1), (300, 3), (301, 4)])
def test_sampling_stops_at_passage_limit_without_truncating_last_bag(
    spark, total, bags
):
    assert get_bag_sizes(spark, [100] * 10, total_passages=total) == [100] * bags


def test_blockwise_training_matches_single_block_training():
    features = np.random.default_rng(0).integers(
        256, size=(30, NUM_FEATURES), dtype=np.uint8
    )
    bags = features, np.array([0, 1, 4, 30]), np.array([1.0, 0.0, 1.0])
    single_block_model = AttentionModel.fit(*bags, steps=5, seed=0)
    with patch("ledgerlight.llm.kernels.attention._BLOCK_PASSAGES", 10):
        blockwise_model = AttentionModel.fit(*bags, steps=5, seed=0)
    for name, weights in single_block_model.weights.items():
        assert blockwise_model.weights[name] == pytest.approx(weights)


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    scored_df = score_quality(documents(spark, make_edge_case_documents()), model)
    results = collect_and_check_passthrough(scored_df, "text", "score", "attention")
    assert len(results) == len(make_edge_case_documents())
    scores = {}
    for text, score, attention in results:
        assert 0 <= score <= 1 and scores.setdefault(text or "", score) == score
        assert len(attention) * PASSAGE_BYTES >= len((text or "").encode())
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("judge(") == 1
    )


def test_model_without_labels_accepts_all_documents(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_COLUMNS)
    )
    assert (
        drop_low_quality(
            documents(spark, [(1, None), (2, "$$$")]), untrained_model
        ).count()
        == 2
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    results = {
        row.doc_id: row for row in quality_scores(spark, sample_folder).collect()
    }
    for doc_id, row in results.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    labels = stored(sample_folder, "labels", "doc_id", "quality")
    for expected in (0, 1):
        test_ids = [
            doc_id
            for doc_id, label in labels
            if label == expected and results[doc_id].held_out
        ]
        assert (
            np.mean([results[doc_id].predicted == expected for doc_id in test_ids])
            >= 0.95
        )

    flipped = [(doc_id, label ^ results[doc_id].held_out) for doc_id, label in labels]
    spark.createDataFrame(flipped, LABEL_COLUMNS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == results
