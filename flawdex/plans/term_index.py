"""A persisted inverted index for looking up records by term without scanning descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, xxhash64

from flawdex.operators.ordering import top_n_rows
from flawdex.operators.words import count_terms, build_vocabulary
from flawdex.sources.stored import StoredTable


class TermIndex:
    """An inverted index of ``postings`` (one row per term and record) and ``terms`` (one per term).

    As in most search engines, each partition of records has its own sorted postings file. This
    avoids a shuffle when building the postings, and common terms cause no skew. A lookup reads
    only the few Parquet pages per file whose min/max range contains the term's hash.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.postings = StoredTable(spark, f"{destination}/postings")
        self.terms = StoredTable(spark, f"{destination}/terms")

    def build(self, catalog: DataFrame) -> None:
        """Index every description, overwriting any existing index."""
        postings = count_terms(catalog).withColumn("term_hash", xxhash64("term"))
        self.postings.replace(postings.sortWithinPartitions("term_hash"))
        self.terms.replace(
            build_vocabulary(self.postings.read()).sortWithinPartitions("term")
        )

    def records_for(self, term: str) -> DataFrame:
        """Return the id, publication date and term frequency of each record containing ``term``."""
        search_term = lit(term.lower())
        return (
            self.postings.read()
            .filter(
                (col("term_hash") == xxhash64(search_term))
                & (col("term") == search_term)
            )
            .select("id", "published_date", "occurrences")
        )

    def suggest(self, prefix: str, count: int = 10) -> DataFrame:
        """Return the top ``count`` terms starting with ``prefix``, ranked by record count."""
        completions = self.terms.read().filter(col("term").startswith(prefix.lower()))
        return top_n_rows(completions, [desc("record_count"), "term"], count)
