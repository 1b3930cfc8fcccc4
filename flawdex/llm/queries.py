"""Queries that run each operator on a full table and report long outputs as hashes or checksums.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. The ``TOKENIZER_DIR`` environment variable points to the tokenizer files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from flawdex.llm import quality
from flawdex.llm.decontamination import with_benchmark_hits
from flawdex.llm.documents import text_bytes
from flawdex.llm.embedding_dedup import find_near_duplicate_vectors
from flawdex.llm.language import LanguageIdentifier
from flawdex.llm.line_dedup import drop_repeated_lines
from flawdex.llm.packing import pack_documents
from flawdex.llm.secret_scan import BASE_RULES, SecretLedger
from flawdex.llm.sharding import ShardLayout, record_size
from flawdex.llm.simhash import find_near_duplicate_groups
from flawdex.llm.token_files import TokenFiles
from flawdex.llm.tokenizing import TextEncoder
from flawdex.sources.workspace import new_temp_path

SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID = 1
STREAM_END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_encoder(end_id: int, tokenizer_dir: str | None = None) -> TextEncoder:
    """Return an encoder for `TOKENIZER_FILE` that appends ``end_id`` to each document."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(os.path.join(directory, TOKENIZER_FILE), end_id)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality classifier's training labels, holding out a quarter for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(_fold(4) != 2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.QualityClassifier.fit(
        docs, training_labels(spark, data_dir)
    ).score(docs)
    return scored.select(
        "doc_id",
        _fold(4).eqNullSafe(2).alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of same-label near-duplicates and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. ``slot`` is the position in the shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slot_map = ShardLayout(spark, new_temp_path(spark, "shard-layout")).rebalance(
        docs, SHARDS
    )
    summary_cols = record_size().alias("size"), crc32(text_bytes()).alias("text_crc32")
    assigned = slot_map.assign(docs).select(
        "doc_id", *summary_cols, "shard", "virtual_slot"
    )
    return slot_map.with_positions(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_benchmark_hits(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        array_size("hits.items").cast("bigint").alias("n_items"),
        sha2(array_join("hits.items", ","), 256).alias("items_sha256"),
        (col("hits.n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cross-document duplicate lines dropped per document and hash the remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    text_hash = sha2(text_bytes(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "line_counts.*", text_hash)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets with a new ledger, counting and hashing the base-rule findings."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    findings = SecretLedger(spark, new_temp_path(spark, "secret-ledger")).scan(docs)
    return findings.select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files, then read back each document's offset, token count and checksum."""
    files = TokenFiles(spark, new_temp_path(spark, "token-files"))
    files.write(
        read_corpus_table(spark, data_dir, "documents"), word_encoder(STREAM_END_ID)
    )
    return files.documents().select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece with its position."""

    def checksum_token_ids(pieces: DataFrame) -> DataFrame:
        checksum = crc32("ids").alias("ids_crc32")
        return pieces.select("doc_id", "start", "length", checksum, "doc_tokens")

    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, word_encoder(PACKED_END_ID), carry=checksum_token_ids)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(_fold(5) != 0)).identify(docs)
    held_out = _fold(5).eqNullSafe(0).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def _fold(num_folds: int) -> Column:
    """Return a document's fold. A null id gives a null fold: neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % num_folds
