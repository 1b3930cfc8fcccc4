"""Predict a record's missing metrics from its description.

The models are linear over hashed word features, so no vocabulary is needed and each iteration is a
single fixed-size distributed aggregation. The train/test split is by publication date rather than
random, so the holdout metrics measure performance on records newer than the training data.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    mode,
    when,
)

from flawdex.functions.scores import nan_to_null
from flawdex.functions.times import TimestampLike, timestamp_literal
from flawdex.schemas import ATTACK_VECTORS, SEVERITIES
from flawdex.sources.stored import StoredTable
from flawdex.sources.workspace import cached

_LOG = logging.getLogger(__name__)

TRAIN_BEFORE = "2020-10-01"
NUM_FEATURES = 2**14

# Training runs until the loss converges to this tolerance. Hitting the iteration limit is logged.
TOLERANCE = 1e-3
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Target(ABC):
    """A catalog column to predict."""

    column: str

    @abstractmethod
    def actual(self) -> Column:
        """Return the ground-truth value, or null if it is missing or invalid."""

    @abstractmethod
    def learner(self) -> Estimator:
        """Return the estimator to fit."""

    @abstractmethod
    def encode(self, value: Column) -> Column:
        """Encode a target value as a numeric label."""

    @abstractmethod
    def decode(self, prediction: Column) -> Column:
        """Convert a numeric prediction to a valid target value."""

    @abstractmethod
    def blind_guess(self, value: Column) -> Column:
        """Return an aggregate for the baseline: the best prediction that ignores the description."""

    @abstractmethod
    def error(self, actual: Column, predicted: Column) -> Column:
        """Return the error of a single prediction."""


@dataclass(frozen=True)
class ClassificationTarget(Target):
    """A categorical target, evaluated by misclassification rate."""

    labels: Sequence[str]

    def actual(self) -> Column:
        return when(col(self.column).isin(*self.labels), col(self.column))

    def learner(self) -> Estimator:
        return LogisticRegression(
            family="multinomial", regParam=0.003, standardization=False
        )

    def encode(self, value: Column) -> Column:
        return (array_position(lit(list(self.labels)), value) - 1).cast("double")

    def decode(self, prediction: Column) -> Column:
        return get(lit(list(self.labels)), prediction.cast("int"))

    def blind_guess(self, value: Column) -> Column:
        return mode(value, deterministic=True)

    def error(self, actual: Column, predicted: Column) -> Column:
        return (actual != predicted).cast("double")


@dataclass(frozen=True)
class RegressionTarget(Target):
    """A score from 0 to 10, evaluated by mean absolute error."""

    def actual(self) -> Column:
        return nan_to_null(self.column)

    def learner(self) -> Estimator:
        return LinearRegression(solver="l-bfgs", regParam=0.04, elasticNetParam=0.5)

    def encode(self, value: Column) -> Column:
        return value

    def decode(self, prediction: Column) -> Column:
        return (
            when(prediction < 0, 0.0)
            .when(prediction > 10, 10.0)
            .otherwise(F.round(prediction, 1))
        )

    def blind_guess(self, value: Column) -> Column:
        return avg(value)

    def error(self, actual: Column, predicted: Column) -> Column:
        return F.abs(actual - predicted)


SEVERITY = ClassificationTarget("base_severity", SEVERITIES)
ATTACK_VECTOR = ClassificationTarget("attack_vector", ATTACK_VECTORS)
BASE_SCORE = RegressionTarget("base_score")


class Predictor:
    """A model persisted in its own directory with ``predictions`` and holdout ``quality`` tables.

    Each training run saves a new model. The active one is the one behind the current predictions.
    """

    def __init__(self, spark: SparkSession, destination: str, target: Target):
        self.predictions = StoredTable(spark, f"{destination}/predictions")
        self.quality = StoredTable(spark, f"{destination}/quality")
        self._models = f"{destination}/models"
        self._target = target

    def train(self, catalog: DataFrame, cutoff: TimestampLike = TRAIN_BEFORE) -> None:
        """Train on labeled records published before ``cutoff`` and predict for all other records.

        If the training set is empty, no model is saved and every prediction is null.
        """
        target, actual = self._target, col("actual")
        records = catalog.withColumn("actual", target.actual())
        is_before_cutoff = (
            col("published_date") < timestamp_literal(cutoff)
        ).eqNullSafe(True)
        is_train = is_before_cutoff & actual.isNotNull() & isnotnull("description")
        train_df = records.filter(is_train)
        holdout_df = records.filter(~is_train)

        baseline = train_df.agg(target.blind_guess(actual)).first()[0]
        model_id, iterations = uuid.uuid4().hex, 0
        if baseline is None:
            predictions = holdout_df.withColumn(
                "predicted", target.decode(lit(None).cast("double"))
            )
        else:
            model, iterations = self._fit(
                train_df.withColumn("label", target.encode(actual))
            )
            model.save(f"{self._models}/{model_id}")
            predictions = self._predict_with(model_id, holdout_df)
        if iterations >= MAX_ITERATIONS:
            _LOG.warning(
                "the model of %s has not settled in %d steps", target.column, iterations
            )
        self.predictions.replace(
            predictions.select("id", "actual", "predicted"), model_id
        )
        self.quality.replace(
            self.predictions.read().agg(
                count(actual).alias("held_out_records"),
                avg(target.error(actual, col("predicted"))).alias("model_error"),
                avg(target.error(actual, lit(baseline))).alias("baseline_error"),
                lit(iterations).alias("steps"),
                lit(iterations < MAX_ITERATIONS).alias("has_converged"),
            )
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add a ``predicted`` column by applying the active model to each record's description."""
        return self._predict_with(self.predictions.label(), records)

    def _predict_with(self, model_id: str, records: DataFrame) -> DataFrame:
        model = PipelineModel.load(f"{self._models}/{model_id}")
        predicted = self._target.decode(col("prediction")).alias("predicted")
        return model.transform(_with_text(records)).select(*records.columns, predicted)

    def _fit(self, train_df: DataFrame) -> tuple[PipelineModel, int]:
        feature_stages = [
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=r"\p{L}{2,}", gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
        ]
        features_df = PipelineModel(feature_stages).transform(_with_text(train_df))
        with cached(features_df.select("label", "features")) as cached_df:
            model = (
                self._target.learner()
                .setMaxIter(MAX_ITERATIONS)
                .setTol(TOLERANCE)
                .fit(cached_df)
            )
            return (
                PipelineModel([*feature_stages, model]),
                model.summary.totalIterations,
            )


def _with_text(records: DataFrame) -> DataFrame:
    return records.withColumn("text", coalesce("description", lit("")))
