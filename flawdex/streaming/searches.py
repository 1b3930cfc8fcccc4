"""Streaming jobs for saved-search alerts and catalog lookup misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawdex.operators.details import hourly_outcomes
from flawdex.operators.records import loadable
from flawdex.operators.saved_searches import SavedSearches
from flawdex.sources.stored import StoredTable
from flawdex.streaming.job import KeyedTable, StreamJob, merge_aggregates


class SearchAlerts(StreamJob):
    """Emits one alert per saved search and id when the first matching flat record arrives."""

    def __init__(self, spark: SparkSession, destination: str, forms_df: DataFrame):
        super().__init__(destination)
        self.alerts = KeyedTable(spark, f"{destination}/alerts", ["id", "search_id"])
        self._forms = forms_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        matches_df = SavedSearches(self._forms).matches(loadable(batch_df))
        first_matches_df = matches_df.groupBy("search_id", "id").agg(
            F.min("row_id").alias("row_id")
        )
        self.alerts.append_unseen(first_matches_df, label)


class LookupMisses(StreamJob):
    """Counts id lookups by hour and outcome, deduplicating repeated requests."""

    def __init__(self, spark: SparkSession, destination: str, catalog_df: DataFrame):
        super().__init__(destination)
        self.counts = StoredTable(spark, f"{destination}/hourly_lookups")
        self._counted = KeyedTable(
            spark, f"{destination}/counted_lookups", ["request_id"]
        )
        self._catalog = catalog_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_requests_df = self._counted.append_unseen(batch_df.distinct(), label)
        agg_funcs = {
            "request_count": F.sum,
            "miss_count": F.sum,
            "unscored_count": F.sum,
        }
        merge_aggregates(
            self.counts,
            hourly_outcomes(new_requests_df, self._catalog),
            agg_funcs,
            label,
        )
