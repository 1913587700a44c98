"""Passage feature extraction, and a gated-attention network that scores a bag of passages.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
"""

import string
from collections import defaultdict

import numpy as np

from ledgerlight.llm.kernels.arrays import (
    lengths_to_offsets,
    range_hashes,
    concat_ranges,
    iter_row_blocks,
    lengths_to_row_indices,
    find_true_runs,
)

PASSAGE_BYTES = 512

# Character classes whose relative frequencies are features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".,",
    "!?",
    "\"'():;-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
NUM_FEATURES = 256 + len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 4

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
# Each step accumulates gradients over blocks of whole bags, to limit memory use for long bags.
_BLOCK_PASSAGES = 4096
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_INPUT_NOISE = 0.1


def encode_passages(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into equal-sized passages and return their features and per-text offsets.

    Features are square roots of relative frequencies, quantized to bytes. They cover byte values,
    character classes, word lengths, word hash buckets and three kinds of repetition. An empty text
    produces one passage.
    """
    text_lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    text_ids = lengths_to_row_indices(passage_counts)
    relative_starts = (
        concat_ranges(0, passage_counts)
        * text_lengths[text_ids]
        // passage_counts[text_ids]
    )
    boundaries = np.append(offsets[text_ids] + relative_starts, len(data))
    num_passages = len(text_ids)
    lengths = np.diff(boundaries)

    def count_values(
        passages: np.ndarray, values: np.ndarray | int, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * num_bins + values, minlength=num_passages * num_bins
        )
        return counts.reshape(num_passages, num_bins).astype(np.float32)

    byte_counts = count_values(lengths_to_row_indices(lengths), data, 256)
    class_counts = np.column_stack(
        [byte_counts[:, list(chars.encode())].sum(1) for chars in _BYTE_CLASSES]
    )
    byte_features = np.column_stack(
        [byte_counts, class_counts, byte_counts.sum(1) - class_counts.sum(1)]
    )

    starts, ends = find_true_runs(data > ord(" "), offsets)
    word_hashes = range_hashes(data, starts, ends)
    passage_ids = lengths_to_row_indices(
        word_counts := np.diff(np.searchsorted(starts, boundaries))
    )
    word_text_ids = text_ids[passage_ids]
    prev_hashes = np.where(
        np.diff(word_text_ids, prepend=-1) == 0, np.roll(word_hashes, 1), np.uint64(0)
    )
    word_features = np.column_stack(
        [
            count_values(
                passage_ids, np.minimum(ends - starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            count_values(
                passage_ids,
                (word_hashes >> 32).astype(np.int64) % _WORD_BUCKETS,
                _WORD_BUCKETS,
            ),
            count_values(passage_ids[word_hashes == prev_hashes], 0, 1),
            count_values(
                passage_ids[_find_duplicate_indices(passage_ids, word_hashes)], 0, 1
            ),
            count_values(
                passage_ids[
                    _find_duplicate_indices(
                        word_text_ids, word_hashes + 3 * prev_hashes
                    )
                ],
                0,
                1,
            ),
        ]
    )
    byte_features /= np.maximum(lengths, 1)[:, None]
    word_features /= np.maximum(word_counts, 1)[:, None]
    features = np.column_stack(
        [byte_features, word_features, (lengths / PASSAGE_BYTES).astype(np.float32)]
    )
    return np.rint(np.sqrt(features) * 255).astype(np.uint8), lengths_to_offsets(
        passage_counts
    )


class AttentionModel:
    """Encodes passages, weights them with gated attention, and scores their weighted sum."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "AttentionModel":
        """Train with Adam on one label per bag. With no training bags, every text scores 0.88."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        model = cls(
            {
                "centre": features.sum(axis=0) / max(len(features), 1),
                "encoder": init_weights(NUM_FEATURES, _HIDDEN) / 4,
                "encoder_bias": np.zeros(_HIDDEN),
                "value": init_weights(_HIDDEN, _ATTENTION),
                "gate": init_weights(_HIDDEN, _ATTENTION),
                "attention": init_weights(_ATTENTION),
                "output": np.zeros(_HIDDEN),
                "output_bias": np.full(1, 2.0),
            }
        )
        first_moment = dict.fromkeys(model.weights, 0.0)
        second_moment = dict.fromkeys(model.weights, 0.0)
        for step in range(1, steps + 1 if len(labels) else 0):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bag_sizes = offsets[bags + 1] - offsets[bags]
            accumulated_grads = defaultdict(float)
            for start, end in iter_row_blocks(
                lengths_to_offsets(bag_sizes), _BLOCK_PASSAGES
            ):
                block = bags[start:end]
                lengths = bag_sizes[start:end]
                inputs = model.inputs(features[concat_ranges(offsets[block], lengths)])
                # Add input noise to avoid overfitting a small training set.
                inputs += (rng.random(inputs.shape, np.float32) - 0.5) * (
                    _INPUT_NOISE * 12**0.5
                )
                block_grads = model.gradients(
                    inputs, lengths_to_offsets(lengths), labels[block]
                )
                for name, grad in block_grads.items():
                    accumulated_grads[name] += grad * (len(block) / len(bags))
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, grad in accumulated_grads.items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
                denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
                update = first_moment[name] / (1 - 0.9**step) / denominator
                model.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * model.weights[name]
                )
        return model

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Centre and scale quantized features for input to the network."""
        return (features - self.weights["centre"]) / 255

    def forward(self, inputs: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Run the forward pass and return the activations by name.

        These include each passage's attention weight (``share``) and each bag's ``score``.
        """
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_ids = lengths_to_row_indices(np.diff(offsets))
        hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        value = np.tanh(hidden @ weights["value"])
        gate = _sigmoid(hidden @ weights["gate"])
        attn_logits = (value * gate) @ weights["attention"]
        attn_weights = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
        )
        attn_weights /= np.add.reduceat(attn_weights, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attn_weights[:, None] * hidden, bag_starts)
        score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return dict(
            hidden=hidden,
            value=value,
            gate=gate,
            share=attn_weights,
            pooled=pooled,
            score=score,
        )

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self.weights
        bag_ids = lengths_to_row_indices(np.diff(offsets))
        hidden, value, gate, attn_weights, pooled, score = self.forward(
            inputs, offsets
        ).values()
        grad_logits = (score - labels) / len(labels)
        weighted_grad = grad_logits[bag_ids] * attn_weights
        grad_attn_logits = weighted_grad * (
            (hidden - pooled[bag_ids]) @ weights["output"]
        )
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_value = grad_gated * gate * (1 - value**2)
        grad_gate = grad_gated * value * gate * (1 - gate)
        grad_hidden = np.outer(weighted_grad, weights["output"])
        grad_hidden += grad_value @ weights["value"].T + grad_gate @ weights["gate"].T
        grad_hidden *= 1 - hidden**2
        return {
            "encoder": inputs.T @ grad_hidden,
            "encoder_bias": grad_hidden.sum(axis=0),
            "value": hidden.T @ grad_value,
            "gate": hidden.T @ grad_gate,
            "attention": grad_attn_logits @ (value * gate),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _find_duplicate_indices(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that already occurred earlier in the same group."""
    keys = hashes + groups.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    return order[1:][np.diff(keys[order]) == 0]
