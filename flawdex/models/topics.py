"""Discover recurring vulnerability topics by clustering descriptions.

Advisories are mostly boilerplate and product names, which dominate clusters of raw word counts.
Each recurring word is therefore given a data-driven weight based on its information about severity,
its inverse document frequency and how early it appears, since a vulnerability is named before its
impact. Records are then clustered by cosine distance between their weighted word vectors.

The vocabulary and weights stay in a DataFrame. Clustering uses feature hashing with a fixed number
of features, so no word is dropped regardless of vocabulary size.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    pmod,
    posexplode,
    split,
    sqrt,
    transform,
    unwrap_udt,
    when,
)

from flawdex.functions.columns import evaluate_once, full_match
from flawdex.operators.ordering import top_n_rows_per_group
from flawdex.schemas import ATTACK_VECTORS, SEVERITIES
from flawdex.sources.workspace import cached, checkpoint

_LOG = logging.getLogger(__name__)

NUM_FEATURES = 2**17
KEYWORDS_PER_TOPIC = 6

# Fallback topic for records with no recurring words.
WORDLESS_TOPIC = -1
WORDLESS_LABEL = "(no recurring words)"

_METRIC_COLUMNS = ["attack_vector", "base_severity"]
_WORD_SEPARATOR_PATTERN = r"[\s.,;:!?()]+"

# Excludes versions, paths and function names.
_WORD_PATTERN = r"\p{L}[\p{L}-]{2,}"

# A near-zero feature added to every record, since cosine distance is undefined for zero vectors.
_PLACEHOLDER_TOKEN = ""
_PLACEHOLDER_WEIGHT = 1e-9

# Evidence about severity, in nats, that an unrelated word rarely exceeds by chance.
_EVIDENCE_NOISE_FLOOR = 12.0

# Prior added to each word's information score, independent of severity.
_SEED_WORD_BONUS = 5.0
_OTHER_WORD_BONUS = 0.0005


@dataclass(frozen=True)
class TopicModel:
    """A fitted clustering model with each topic's ``keywords``, most relevant first."""

    model: PipelineModel | None
    keywords: list[list[str]]
    has_converged: bool = True

    def assign(self, records: DataFrame) -> DataFrame:
        """Return each record's ``topic_id`` (0-based or `WORDLESS_TOPIC`) and topic ``keywords``."""
        if self.model:
            assignments = _assign_topics(self.model, _with_words(records))
        else:
            assignments = records.withColumn("topic_id", lit(WORDLESS_TOPIC))
        labels = lit([WORDLESS_LABEL, *(", ".join(words) for words in self.keywords)])
        label = get(labels, col("topic_id") - WORDLESS_TOPIC)
        return assignments.select("id", "topic_id", label.alias("keywords"))


def discover_topics(
    catalog: DataFrame,
    count: int = 40,
    seed_words: Collection[str] = (),
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> TopicModel:
    """Find up to ``count`` topics, boosting any ``seed_words``, which must be lowercase.

    Training stops once no centroid moves by more than ``tolerance``. A warning is logged if it
    reaches ``max_iterations``.
    """
    tokenized = _with_words(catalog)
    weights = checkpoint(_word_weights(catalog, seed_words))
    mean_weight = F.sum(col("weight") * col("records")) / F.sum("records")
    feature_weights = dict(
        sorted(weights.groupBy(_hash_word(col("word"))).agg(mean_weight).collect())
    )
    if not feature_weights:
        return TopicModel(None, [])
    feature_weights[_PLACEHOLDER_TOKEN] = _PLACEHOLDER_WEIGHT
    scaling_vector = Vectors.dense(list(feature_weights.values()))
    feature_stages = [
        CountVectorizerModel.from_vocabulary(
            list(feature_weights), "hashed", "present"
        ),
        ElementwiseProduct(
            scalingVec=scaling_vector, inputCol="present", outputCol="features"
        ),
    ]
    kmeans = KMeans(
        k=count, maxIter=max_iterations, tol=tolerance, distanceMeasure="cosine", seed=0
    )
    with cached(
        PipelineModel(feature_stages).transform(tokenized).select("features")
    ) as features:
        kmeans_model = kmeans.fit(features.filter(_has_words()))
    has_converged = kmeans_model.summary.numIter < max_iterations
    if not has_converged:
        _LOG.warning("the topics have not settled in %d steps", max_iterations)

    model = PipelineModel([*feature_stages, kmeans_model])
    keywords = [[] for _ in range(count)]
    for topic_id, _, word in sorted(
        _top_keywords(_assign_topics(model, tokenized), weights).collect()
    ):
        keywords[topic_id].append(word)
    return TopicModel(model, keywords, has_converged)


def _with_words(records: DataFrame) -> DataFrame:
    """Add the distinct ``words`` in order of appearance and their ``hashed`` features."""
    tokens = split(lower(coalesce("description", lit(""))), _WORD_SEPARATOR_PATTERN)
    words = F.filter(
        array_distinct(tokens), lambda word: full_match(word, _WORD_PATTERN)
    )
    hashed = array_append(transform("words", _hash_word), _PLACEHOLDER_TOKEN)
    return records.withColumn("words", evaluate_once(words)).withColumn(
        "hashed", hashed
    )


def _hash_word(word: Column) -> Column:
    return pmod(F.hash(word), NUM_FEATURES).cast("string")


def _has_words() -> Column:
    return array_size(unwrap_udt("features")["values"]) > 1


def _assign_topics(model: PipelineModel, tokenized: DataFrame) -> DataFrame:
    topic_id = when(_has_words(), col("prediction")).otherwise(WORDLESS_TOPIC)
    return model.transform(tokenized).withColumn("topic_id", evaluate_once(topic_id))


def _word_weights(catalog: DataFrame, seed_words: Collection[str]) -> DataFrame:
    """Return the ``records`` count and ``weight`` of each recurring ``word``, excluding stop words.

    A word's information score measures how far its severity distribution diverges from that expected
    per attack vector. Conditioning on the vector discounts words that only locate the attacker.
    """
    record_count = col("count")
    scored_count = when(isnotnull("expected"), record_count)
    observed_share = scored_count / F.sum(scored_count).over(
        Window.partitionBy("word", "attack_vector")
    )
    information = greatest(
        (F.sum("evidence") - _EVIDENCE_NOISE_FLOOR) / F.sum(record_count), lit(0.0)
    )
    bonus = when(col("word").isin(*seed_words), _SEED_WORD_BONUS).otherwise(
        _OTHER_WORD_BONUS
    )
    idf = log1p(catalog.agg(F.count("*")).scalar() / F.sum(record_count))
    weight = sqrt(information + bonus) * idf * F.sum("earliness") / F.sum(record_count)
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return (
        _with_words(catalog)
        .select(*_METRIC_COLUMNS, posexplode("words").alias("place", "word"))
        .groupBy("word", *_METRIC_COLUMNS)
        .agg(
            F.count("*").alias("count"),
            F.sum(1 / (col("place") + 1)).alias("earliness"),
        )
        .join(broadcast(_severity_shares(catalog)), _METRIC_COLUMNS, "left")
        .withColumn("evidence", record_count * log(observed_share / col("expected")))
        .groupBy("word")
        .agg(F.sum(record_count).alias("records"), weight.alias("weight"))
        .filter((col("records") > 1) & ~col("word").isin(stop_words))
    )


def _severity_shares(catalog: DataFrame) -> DataFrame:
    """Return each valid severity's ``expected`` share per valid attack vector (at most 20 rows)."""
    vector, severity = map(col, _METRIC_COLUMNS)
    is_valid = vector.isin(*ATTACK_VECTORS) & severity.isin(*SEVERITIES)
    share = col("count") / F.sum("count").over(Window.partitionBy(vector))
    counts = catalog.filter(is_valid).groupBy(*_METRIC_COLUMNS).count()
    return counts.select(*_METRIC_COLUMNS, share.alias("expected"))


def _top_keywords(assignments: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each topic's top words, ranked by weight, in-topic frequency and exclusivity."""
    topic_frequency = col("count")
    relevance = col("weight") * topic_frequency * sqrt(topic_frequency / col("records"))
    grouped = assignments.select("topic_id", explode("words").alias("word")).groupBy(
        "topic_id", "word"
    )
    ranked = top_n_rows_per_group(
        grouped.count().join(weights, "word"),
        ["topic_id"],
        [-relevance, "word"],
        KEYWORDS_PER_TOPIC,
    )
    return ranked.select("topic_id", "row_num", "word")
