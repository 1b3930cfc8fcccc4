"""Select, rank and number rows without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from flawdex.functions.columns import ColumnOrName, constant_array
from flawdex.functions.times import hour_of, month_of
from flawdex.operators.skew import HotKeys
from flawdex.sources.workspace import checkpoint

RANGE_BLOCK = 65_536


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the maximum ``order_by`` values for each key, with nulls ranked lowest.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    max_row = max_by(struct(*value_columns), struct(*order_by)).alias("_best")
    return (
        rows.groupBy(*keys).agg(max_row).select(*keys, "_best.*").select(*rows.columns)
    )


def group_by_text(rows: DataFrame, key: str) -> GroupedData:
    """Group by a string key, optimized for sort-based aggregation over strings or structs.

    Spark's sort prefix is the key's first eight bytes, which ids and URLs largely share. Leading
    with the key's ``_hash`` produces the same groups and cuts the runtime by about a third.
    """
    return rows.groupBy(xxhash64(key).alias("_hash"), key)


def top_n_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], count: int, offset: int = 0
) -> DataFrame:
    """Return the top ``count`` rows after ``offset``, with their 1-based rank as ``row_num``.

    Each task keeps only its top ``offset + count`` rows. The result is a single sorted partition,
    in which `monotonically_increasing_id` is consecutive from 0.
    """
    top_rows = (
        rows.orderBy(*order_by)
        .offset(offset)
        .limit(count)
        .coalesce(1)
        .sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (monotonically_increasing_id() + (offset + 1)).alias("row_num"), "*"
    )


def top_n_rows_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank as ``row_num``.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    row_num = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    top_rows = rows.withColumn("row_num", row_num).filter(col("row_num") <= count)
    return top_rows.withColumn("row_num", col("row_num").cast("bigint"))


def number_rows(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global, 1-based ``row_num``. The ``order_by`` columns must not produce ties.

    Rows are range-partitioned on the full sort key, which splits even a single large group, and
    numbered within each partition. Those numbers are then offset by the row counts of the preceding
    partitions. The sorted rows are checkpointed so that row numbers and counts come from the same
    partitioning even after a retry.
    """
    sorted_rows = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_rows.groupBy("_slice").agg(F.count("*"), F.min("_place")).collect()
    )
    offset_by_partition, next_row_num = {}, 1
    for partition, row_count, min_row_id in sorted(partition_stats):
        offset_by_partition[partition] = next_row_num - min_row_id
        next_row_num += row_count
    offsets = [
        offset_by_partition.get(partition, 0)
        for partition in range(max(offset_by_partition, default=0) + 1)
    ]
    offset = get(constant_array(offsets, "bigint"), col("_slice"))
    return sorted_rows.select(*rows.columns, (col("_place") + offset).alias("row_num"))


def explode_range(
    rows: DataFrame, first: Column, last: Column, output_column: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, in ``output_column``.

    Each range is split into blocks that are repartitioned across all cores before being exploded.
    The partition count is explicit, or AQE would coalesce these few rows into one partition.
    """
    block_starts = sequence(first.cast("bigint"), last.cast("bigint"), lit(RANGE_BLOCK))
    start = col("_block")
    return (
        rows.filter(first <= last)
        .withColumn("_block", explode(block_starts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, start
        )
        .withColumn(
            output_column,
            explode(sequence(start, least(start + (RANGE_BLOCK - 1), last))),
        )
        .drop("_block")
    )


def with_running_max(
    rows: DataFrame, key: str, time_column: str, value_column: str, hot: HotKeys
) -> DataFrame:
    """Replace ``value_column`` with its running maximum per key, inclusive of the row's time.

    Hot keys are split into hourly buckets that are sorted in separate tasks. Each bucket's running
    maximum is then combined with the maximum of all earlier buckets.
    """
    bucket = struct(key, when(hot.include(key), hour_of(time_column)).alias("hour"))
    bucketed = rows.withColumn("_span", bucket)
    windowed = bucketed.withColumn(
        value_column,
        F.max(value_column).over(Window.partitionBy("_span").orderBy(time_column)),
    )
    if not hot:
        return windowed.drop("_span")

    key_window = Window.partitionBy(col("_span")[key]).orderBy("_span.hour")
    preceding_max = F.max("greatest").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_boundaries = (
        bucketed.filter(hot.include(key))
        .groupBy("_span")
        .agg(F.max(value_column).alias("greatest"))
        .select("_span", preceding_max.alias("_before"))
    )
    joined = windowed.join(bucket_boundaries, "_span", "left")
    return joined.withColumn(value_column, greatest(value_column, "_before")).select(
        *rows.columns
    )


def with_adjacent_rows(
    rows: DataFrame,
    key: str,
    time_column: str,
    lag_columns: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add row number, lag and lead columns per key in time order. Times must be unique per key.

    Adds ``position`` (1-based), ``previous`` (a struct of the preceding row's ``lag_columns``) and
    ``next_time``. Hot keys are split into monthly buckets that are sorted in separate tasks, and
    values are then propagated across bucket boundaries using one summary row per bucket.
    """
    values = struct(*lag_columns)
    bucket = when(hot.include(key), unix_date(month_of(time_column))).otherwise(0)
    bucketed = rows.withColumn("_span", bucket)
    bucket_window = Window.partitionBy(key, "_span").orderBy(time_column)
    windowed = bucketed.withColumns(
        {
            "position": row_number().over(bucket_window).cast("bigint"),
            "previous": lag(values).over(bucket_window),
            "next_time": lead(time_column).over(bucket_window),
        }
    )
    if not hot:
        return windowed.drop("_span")

    key_window = Window.partitionBy(key).orderBy("_span")
    bucket_boundaries = (
        bucketed.filter(hot.include(key))
        .groupBy(key, "_span")
        .agg(
            F.count("*").alias("rows"),
            F.min(time_column).alias("first_time"),
            max_by(values, time_column).alias("last_values"),
        )
        .select(
            key,
            "_span",
            (F.sum("rows").over(key_window) - col("rows")).alias("_rows_before"),
            lag("last_values").over(key_window).alias("_values_before"),
            lead("first_time").over(key_window).alias("_time_after"),
        )
    )
    return windowed.join(bucket_boundaries, [key, "_span"], "left").select(
        *rows.columns,
        (col("position") + zeroifnull("_rows_before")).alias("position"),
        coalesce("previous", "_values_before").alias("previous"),
        coalesce("next_time", "_time_after").alias("next_time"),
    )
