"""Approximate aggregations with bounded error, far cheaper than their exact equivalents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from flawdex.functions.addresses import pieces
from flawdex.functions.columns import empty_to_null, null_to_not_available
from flawdex.functions.times import minutes_between, month_of
from flawdex.operators.saved_searches import SavedSearches

QUANTILE_PERCENTS = [50, 90, 99]

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_sketches(flat_records: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of ids and URLs for each load month."""
    # Prepend a null placeholder to the URLs so that position 0 occurs once per input row.
    exploded_urls = posexplode(
        array_prepend(pieces("reference_urls"), lit(None).cast("string"))
    )
    is_placeholder = col("place") == 0
    # Hash the ids because sketches ignore empty strings.
    id_hash = when(is_placeholder & isnotnull("id"), xxhash64("id"))
    return (
        flat_records.select(
            month_of("loaded_at").alias("load_month"),
            "id",
            exploded_urls.alias("place", "url"),
        )
        .groupBy("load_month")
        .agg(
            count_if(is_placeholder).alias("row_count"),
            hll_sketch_agg(id_hash, SKETCH_BITS).alias("ids"),
            hll_sketch_agg(empty_to_null("url").cast("binary"), SKETCH_BITS).alias(
                "urls"
            ),
        )
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall ('ALL') from `monthly_sketches`."""

    def estimate_distinct(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column))

    date_str = col("load_month").cast("string")
    periods = array(
        substring_index(date_str, "-", 2), substring_index(date_str, "-", 1), lit("ALL")
    )
    return (
        sketches.withColumn("load_period", explode(periods))
        .groupBy("load_period")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("ids").alias("distinct_ids"),
            estimate_distinct("urls").alias("distinct_urls"),
        )
    )


def update_lag_quantiles(catalog: DataFrame) -> DataFrame:
    """Estimate quantiles of the minutes from publication to last modification, per severity."""
    lag = minutes_between("published_date", "lastmodified_date")
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    lag_by_percentile = map_from_arrays(lit(QUANTILE_PERCENTS), "lags")
    return (
        catalog.filter(col("lastmodified_date") >= col("published_date"))
        .select(
            null_to_not_available("base_severity").alias("severity"), lag.alias("lag")
        )
        .groupBy("severity")
        .agg(
            count("*").alias("record_count"),
            percentile_approx("lag", probabilities, QUANTILE_ACCURACY).alias("lags"),
        )
        .select(
            "*", explode(lag_by_percentile).alias("quantile_percent", "lag_minutes")
        )
        .select("severity", "quantile_percent", "record_count", "lag_minutes")
    )


def count_matches(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the records matching each search form in a single full scan.

    Sampling would read just as much data and miss rare matches. This is fast because it skips
    computing tiers and each task shuffles only one partial count per form.
    """
    searches = SavedSearches(forms)
    match_counts = searches.matches(catalog).groupBy("search_id").count()
    return searches.forms.join(match_counts, "search_id", "left").select(
        "search_id",
        catalog.agg(count("*")).scalar().alias("catalog_size"),
        zeroifnull("count").alias("estimated_records"),
    )
