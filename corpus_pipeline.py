"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. Its output is written to Parquet and read back as the next
stage's ``docs``. All stages except the last preserve the input columns, regardless of their names.
Empty input produces empty output.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from flawdex.llm.decontamination import drop_contaminated
from flawdex.llm.documents import unique_column_name
from flawdex.llm.line_dedup import drop_repeated_lines
from flawdex.llm.packing import pack_documents
from flawdex.llm.quality import QualityClassifier
from flawdex.llm.queries import (
    PACKED_END_ID,
    read_corpus_table,
    training_labels,
    word_encoder,
)
from flawdex.llm.simhash import drop_near_duplicates
from flawdex.sources.folders import Folder
from flawdex.sources.workspace import new_temp_path, staging


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Classification depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return QualityClassifier.fit(docs, training_labels(spark, sf_dir)).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the lowest-id document (nulls last).

    All rows are retained, even if the text is null or becomes empty. ``n_chars`` is recomputed
    when the text changes.
    """
    counts_col = unique_column_name(docs, "line_counts")
    deduped_df = drop_repeated_lines(docs, column=counts_col)
    if "n_chars" in docs.columns:
        new_length = when(col(counts_col)["n_dropped"] > 0, length("text"))
        deduped_df = deduped_df.withColumn(
            "n_chars", new_length.otherwise(col("n_chars"))
        )
    return deduped_df.drop(counts_col)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the lowest-id row of each cluster (nulls last).

    Exact duplicates share a cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, returning one row per chunk with its token ids and position.

    Use `packing.assemble_sequences` to concatenate the chunks. Each input row is a separate
    document regardless of its id. Null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs, word_encoder(PACKED_END_ID)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    destination: str | None = None,
    stages_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and write the final output to a new directory.

    ``destination`` defaults to a directory under the session's checkpoint directory.

    Intermediate outputs are temporary unless ``stages_dir`` is set, in which case they are
    persisted there and an interrupted run resumes after the last completed stage. Use a separate
    ``stages_dir`` for each input, because completed stages are reused without validation.
    """
    destination = destination or new_temp_path(spark, "packed-corpus")
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with staging(spark) as stage:
        for name, transform in cleaning_stages:
            compute = partial(transform, spark, docs, sf_dir)
            docs = (
                _kept(spark, stages_dir, name, compute)
                if stages_dir
                else stage(compute())
            )
        final_stage(spark, docs, sf_dir).write.parquet(destination)
    return spark.read.parquet(destination)


def _kept(
    spark: SparkSession, path: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a stage's persisted output, computing and writing it first if needed.

    Each attempt writes to its own subdirectory. The ``<name>.done`` marker records which one
    completed.
    """
    folder = Folder(spark, path)
    marker = f"{name}.done"
    if not folder.has(marker):
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        compute().write.parquet(f"{folder.path}/{attempt_dir}")
        folder.create_text(marker, attempt_dir)
    return spark.read.parquet(f"{folder.path}/{folder.read_text(marker)}")
