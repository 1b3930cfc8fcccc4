"""Text quality classification with pooled random-indexing word vectors and a two-layer network.

Every word has a fixed sparse index vector with a few +1 and -1 entries. A word's vector is the sum
of its neighbours' index vectors across the corpus (Sahlgren, 2005), so words used in similar
contexts get similar vectors. Runs of digits, punctuation or line breaks count as words, and case is
preserved, because these help distinguish low-quality text from prose. Words are hashed into
buckets, so none is out of vocabulary and the model size is independent of the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from flawdex.llm.calibration import fit_temperature, calibration_mask, log_softmax
from flawdex.llm.documents import unique_column_name, text_bytes
from flawdex.llm.tasks import iter_sections, aggregate_counters, with_computed_columns

MAX_EXAMPLES = 20_000
QUALITY_THRESHOLD = 0.7

WORD_BUCKETS = 1 << 15
DIMENSIONS = 32
HIDDEN_UNITS = 32

_WORD_DISTANCES = (1, 2, 3, 4)
_POOLED_DIMENSIONS = DIMENSIONS + len(_WORD_DISTANCES) + 2
# Pseudocount added to the word count, so that very short texts do not get extreme feature values.
_PRIOR_WORDS = 8
_STEPS = 2_000
_BATCH = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3
_INPUT_NOISE = 0.5

_BLANK, _LETTER, _DIGIT, _MARK, _BREAK = range(5)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isspace():
        return _BREAK if character == b"\n" else _BLANK
    if character.isalpha() or not character.isascii():
        return _LETTER
    return _DIGIT if character.isdigit() else _MARK


# The legacy generator is reproducible across NumPy versions, and therefore across machines.
_RNG = np.random.RandomState(0)
_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_BYTE_HASHES = _RNG.randint(WORD_BUCKETS, size=16 * 256)
# Positions of the +1 and -1 entries in each bucket's index vector, as a left and a right neighbour.
_LEFT_UP, _LEFT_DOWN, _RIGHT_UP, _RIGHT_DOWN = _RNG.randint(
    DIMENSIONS, size=(4, 2, WORD_BUCKETS)
)


@dataclass
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and one output logit per label."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Train by SGD with momentum and input noise, then calibrate on a holdout set."""
        rng = np.random.RandomState(0)
        is_holdout = calibration_mask(labels)
        params = [
            rng.normal(0, _POOLED_DIMENSIONS**-0.5, (_POOLED_DIMENSIONS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            rng.normal(0, HIDDEN_UNITS**-0.5, (HIDDEN_UNITS, 2)),
            np.zeros(2),
        ]
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, params)
        scaled_inputs = (inputs[~is_holdout] - network.centre) / network.scale
        targets = np.eye(2)[labels[~is_holdout]]
        velocities = [np.zeros_like(param) for param in params]
        for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS):
            batch = rng.randint(len(scaled_inputs), size=_BATCH)
            noisy_inputs = scaled_inputs[batch] + rng.normal(
                0, _INPUT_NOISE, (_BATCH, _POOLED_DIMENSIONS)
            )
            for param, velocity, grad in zip(
                params, velocities, network._slopes(noisy_inputs, targets[batch])
            ):
                velocity += grad + _WEIGHT_DECAY * param - 0.1 * velocity
                param -= learning_rate * velocity
        network.temperature = fit_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        )
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits for labels 0 and 1."""
        return self._forward((inputs - self.centre) / self.scale)[1]

    def probability(self, inputs: np.ndarray) -> float:
        """Return the calibrated probability of label 1."""
        return float(np.exp(log_softmax(self.logits(inputs) / self.temperature)[1]))

    def _forward(self, scaled_inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(scaled_inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _slopes(
        self, scaled_inputs: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        hidden, logits = self._forward(scaled_inputs)
        logit_grad = (np.exp(log_softmax(logits)) - targets) / len(targets)
        hidden_grad = (logit_grad @ self.layers[2].T) * (hidden > 0)
        return [
            scaled_inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from 0 to 1, based on the text alone.

    Null, empty and whitespace-only texts score 0. If the training set was empty, there is no basis
    for rejecting any other text, so all others score 1.
    """

    word_vectors: np.ndarray
    network: Network | None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Train word vectors on all ``docs`` and the network on at most ``max_examples`` rows.

        ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Other values, null ids and ids with
        conflicting labels are ignored, and duplicate labels count once. Examples are sampled by a
        hash of their ids, so the model is independent of row order and partitioning.
        """
        vectors = _train_word_vectors(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
        examples = with_computed_columns(
            _labelled_texts(docs, labels, max_examples),
            "pooled binary",
            lambda text: (_pool_features(text, broadcast_vectors.value).tobytes(),),
            text_bytes(),
        ).drop("text")
        # Reapply the limit, since an id may have multiple rows.
        table = (
            examples.orderBy(xxhash64("doc_id"), "pooled").limit(max_examples).toArrow()
        )
        if not len(table):
            return cls(vectors, None)
        inputs = np.frombuffer(b"".join(table["pooled"].to_pylist())).reshape(
            -1, _POOLED_DIMENSIONS
        )
        return cls(vectors, Network.fit(inputs, table["quality"].to_numpy()))

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add a quality score for each full text. Rows are scored independently, with no shuffle."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            f"{column} double",
            lambda text: (broadcast_model.value._score(text),),
            text_bytes(),
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) >= threshold)
            .drop(score_col)
        )

    def _score(self, text: bytes) -> float:
        if not text or text.isspace():
            return 0.0
        return (
            self.network.probability(_pool_features(text, self.word_vectors))
            if self.network
            else 1.0
        )


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", col("quality").cast("int"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_ids)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def _train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute a unit vector per bucket, removing the common component caused by frequent words."""
    sums = aggregate_counters(
        docs, text_bytes(), WORD_BUCKETS * DIMENSIONS, _add_contexts
    )
    contexts = sums.reshape(WORD_BUCKETS, DIMENSIONS).astype(float)
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    return _l2_normalize(
        contexts - np.outer(contexts @ mean_direction, mean_direction)
    ).astype(np.float32)


def _add_contexts(sums: np.ndarray, text: bytes) -> None:
    for words in map(_word_buckets, iter_sections(text)):
        left, right = words[:-1], words[1:]
        for row_offsets, neighbours, positive_dims, negative_dims in (
            (right * DIMENSIONS, left, _LEFT_UP, _LEFT_DOWN),
            (left * DIMENSIONS, right, _RIGHT_UP, _RIGHT_DOWN),
        ):
            np.add.at(
                sums, (row_offsets + positive_dims.take(neighbours, axis=1)).ravel(), 1
            )
            np.add.at(
                sums, (row_offsets + negative_dims.take(neighbours, axis=1)).ravel(), -1
            )


def _pool_features(text: bytes, word_vectors: np.ndarray) -> np.ndarray:
    """Return a text's normalised mean word vector, followed by features that measure repetition.

    These are the mean cosine similarity at each word distance, the dispersion of the word vectors,
    and lexical diversity.
    """
    vector_sum = np.zeros(DIMENSIONS)
    similarities = np.zeros(len(_WORD_DISTANCES))
    num_words = 0
    seen = np.zeros(WORD_BUCKETS, bool)
    for words in map(_word_buckets, iter_sections(text)):
        vectors = word_vectors.take(words, axis=0)
        vector_sum += np.einsum("ij->j", vectors)
        similarities += [
            np.einsum("ij,ij->", vectors[:-lag], vectors[lag:])
            for lag in _WORD_DISTANCES
        ]
        num_words += len(words)
        seen[words] = True
    mean = vector_sum / (num_words + _PRIOR_WORDS)
    similarities = similarities / (num_words + _PRIOR_WORDS)
    lexical_diversity = np.log(np.count_nonzero(seen) + _PRIOR_WORDS) / np.log(
        num_words + _PRIOR_WORDS
    )
    return np.concatenate(
        [_l2_normalize(mean), similarities, [1 - mean @ mean, lexical_diversity]]
    )


def _word_buckets(text: bytes) -> np.ndarray:
    """Map each run of same-class bytes to a bucket by tabulation hashing on byte and position."""
    padded = b" " + text + b" "
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1, [len(padded)]]
    )
    starts = boundaries[:-1]
    positions = np.arange(len(padded)) - starts.repeat(boundaries[1:] - starts)
    hashes = _BYTE_HASHES.take((positions & 15) << 8 | np.frombuffer(padded, np.uint8))
    return (
        np.add.reduceat(hashes, starts)[byte_classes[starts] != _BLANK] % WORD_BUCKETS
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
