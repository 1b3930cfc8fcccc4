"""Language identification: sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of its lowercased 1- to 3-grams, hashed into a fixed
number of features. The model is trained with FTRL-Proximal (McMahan et al., 2013), whose
elastic-net penalty leaves most weights at exactly zero, and calibrated by temperature scaling.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnotnull, xxhash64

from flawdex.llm.calibration import fit_temperature, calibration_mask, log_softmax
from flawdex.llm.documents import text_bytes, text_or_empty
from flawdex.llm.tasks import iter_sections, aggregate_counters, with_computed_columns
from flawdex.sources.workspace import checkpoint

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1_000
MAX_EXAMPLES = 20_000

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

_NUM_FEATURES = 1 << FEATURE_BITS
_MIXER = np.uint32(0x9E3779B1)


class SparseFeatures(NamedTuple):
    """A sparse vector of unique feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: learning rate, L1 and L2 penalties, and number of epochs."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 2

    def fit(
        self, examples: list[SparseFeatures], labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Train with one update per example and return the (feature, label) weight matrix."""
        z = np.zeros(shape, np.float32)
        squared_grad_sums = np.zeros(shape, np.float32)
        for _ in range(self.passes):
            for (features, values), label in zip(examples, labels):
                old_z = z.take(features, axis=0)
                old_sums = squared_grad_sums.take(features, axis=0)
                weights = self._weights(old_z, old_sums)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                grads = np.outer(values, errors)
                squared_grad_sums[features] = new_sums = old_sums + grads**2
                sigma = (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha
                z[features] = old_z + grads - sigma * weights
        return self._weights(z, squared_grad_sums)

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the language of a document from its text alone.

    Texts that are null or contain no letters are `UNDETERMINED` with a score of 0, as are all texts
    if the training set was empty. Ties are broken by language name, in ascending order.
    ``weights`` has a row for each feature with a nonzero weight and a shared zero row for the rest.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    row_of_feature: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        max_examples: int = MAX_EXAMPLES,
        learner: FtrlParams = FtrlParams(),
    ) -> "LanguageIdentifier":
        """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies are computed over all such rows. The weights are fitted on a hash-based
        stratified sample of distinct texts: about ``examples_per_language`` per language and at
        most ``max_examples`` in total. This balances rare and common languages.
        """
        labelled = docs.select(col("lang").cast("string"), "text").filter(
            isnotnull("lang") & text_or_empty().rlike(r"\p{L}")
        )
        counts = aggregate_counters(
            labelled, text_bytes(), _NUM_FEATURES + 1, _add_document_frequencies
        )
        idf = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)
        sample = _stratified_sample(labelled, examples_per_language, max_examples)
        if not len(sample):
            return cls(
                (), idf, np.zeros(_NUM_FEATURES, np.int32), np.zeros((1, 0), np.float32)
            )

        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        ngram_arrays = (
            np.frombuffer(ngrams.as_buffer(), np.int32) for ngrams in sample["grams"]
        )
        examples = [
            _tf_idf(SparseFeatures(*ngrams.reshape(2, -1)), idf)
            for ngrams in ngram_arrays
        ]
        is_holdout = calibration_mask(labels)
        train_examples = [examples[i] for i in np.flatnonzero(~is_holdout)]
        dense_weights = learner.fit(
            train_examples, labels[~is_holdout], (_NUM_FEATURES, len(languages))
        )

        is_nonzero = dense_weights.any(axis=1)
        row_of_feature = (is_nonzero.cumsum() * is_nonzero).astype(np.int32)
        model = cls(
            tuple(languages),
            idf,
            row_of_feature,
            np.insert(dense_weights[is_nonzero], 0, 0, axis=0),
        )
        logits = np.array(
            [model._logits(examples[i]) for i in np.flatnonzero(is_holdout)]
        )
        return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability, ``score``, to every row, without a shuffle."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs,
            schema,
            lambda text: broadcast_model.value._identify(text),
            text_bytes(),
        )

    def _identify(self, text: bytes) -> tuple[str, float]:
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        logits = self._logits(_tf_idf(_ngram_counts(text), self.idf))
        probabilities = np.exp(log_softmax(logits / self.temperature))
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def _logits(self, terms: SparseFeatures) -> np.ndarray:
        weights = self.weights.take(self.row_of_feature.take(terms.features), axis=0)
        return (terms.values @ weights).astype(float)


def _stratified_sample(
    labelled: DataFrame, examples_per_language: int, max_examples: int
) -> pa.Table:
    """Sample texts per language and return their n-gram counts, interleaved by language."""
    hashed_docs = labelled.withColumn("lot", xxhash64("text"))
    distinct_hashes = checkpoint(hashed_docs.drop("text").distinct())
    language_counts = (
        distinct_hashes.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_examples)
    )
    # Hashes are uniform, so this estimates a text's rank within its language without a sort.
    approx_rank = (col("lot") / 2.0**64 + 0.5) * col("count")
    sort_keys = ["turn", "lot", "lang"]
    ranked = distinct_hashes.join(broadcast(language_counts), "lang").withColumn(
        "turn", approx_rank
    )
    sampled = broadcast(
        ranked.filter(col("turn") < examples_per_language)
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = with_computed_columns(
        hashed_docs.join(sampled, ["lang", "lot"]).dropDuplicates(["lot", "lang"]),
        "grams binary",
        lambda text: (np.array(_ngram_counts(text), np.int32).tobytes(),),
        text_bytes(),
    )
    return (
        examples.drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
    )


def _add_document_frequencies(counts: np.ndarray, text: bytes) -> None:
    """Increment the document frequency of each feature in ``text`` and the total, ``counts[-1]``."""
    np.add.at(counts, _ngram_counts(text).features, 1)
    counts[-1] += 1


def _tf_idf(counts: SparseFeatures, idf: np.ndarray) -> SparseFeatures:
    values = (1 + np.log(counts.values.astype(np.float32))) * idf.take(counts.features)
    return SparseFeatures(counts.features, values / np.sqrt(np.square(values).sum()))


def _ngram_counts(text: bytes) -> SparseFeatures:
    section_counts = map(_section_ngram_counts, iter_sections(text))
    counts = next(section_counts)
    for partial_counts in section_counts:
        sums = np.bincount(*map(np.concatenate, zip(counts, partial_counts)))
        counts = SparseFeatures(np.flatnonzero(sums), sums[sums > 0])
    return counts


def _section_ngram_counts(text: bytes) -> SparseFeatures:
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[:-1]
        hashes = ((prefix_hashes ^ prefix_hashes >> 15) + code_points[offset:]) * _MIXER
        ngrams.append(hashes >> (32 - FEATURE_BITS))
    return SparseFeatures(*np.unique(np.concatenate(ngrams), return_counts=True))
