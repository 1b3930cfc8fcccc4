"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed join only in some plan shapes, so hot keys are found and
salted here. Which keys count as hot decides how work is spread, never what the result is.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_ROWS = 50_000
MAX_HOT_KEYS = 2_000
MAX_WAYS = 4_096

_PROBES_PER_HOT_KEY = 100
_WAYS_PER_CORE = 4


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the heaviest keys, and how many ways to split each of them."""

    hashes: tuple[int, ...] = ()
    ways: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, *keys: str) -> Column:
        """Whether a row's key is hot. A null key can be hot like any other."""
        return xxhash64(*keys).isin(*self.hashes)

    def shares(self, *keys: str) -> Column:
        """Into how many shares a row's key is split."""
        return when(self.include(*keys), self.ways).otherwise(1)

    def salt(self, *keys: str, spread_by: str) -> Column:
        """The share of its key that a row falls in, from 0; the same whenever a task is retried."""
        return pmod(xxhash64(spread_by), self.shares(*keys)).cast("int")


def find_hot_keys(rows: DataFrame, *keys: str, row_count: int | None = None) -> HotKeys:
    """Estimate which keys have more than `HOT_ROWS` rows, from a sample of the key columns.

    At most `MAX_HOT_KEYS` hashes are collected, heaviest first, so a key that is left out holds
    less than one part in `MAX_HOT_KEYS` of the rows. A known ``row_count``, or a bound on it,
    saves the job when it is too small for any key to be hot.
    """
    if row_count is not None and row_count <= HOT_ROWS:
        return HotKeys()
    fraction = min(1.0, _PROBES_PER_HOT_KEY / HOT_ROWS)
    heaviest = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("hash"))
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") > HOT_ROWS)
        .orderBy(desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    if not heaviest:
        return HotKeys()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    wanted = max(math.ceil(heaviest[0].rows / HOT_ROWS), _WAYS_PER_CORE * cores)
    return HotKeys(tuple(key.hash for key in heaviest), min(wanted, MAX_WAYS))


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join a side with hot keys to a side that has few rows per key.

    A hot key's rows are spread by the hash of ``spread_by``, a column that varies within the key,
    and its rows in ``few`` are repeated for every share. Other keys join as they are. ``how`` is
    'inner', 'left', 'left_semi' or 'left_anti'. Pass ``hot`` to reuse an earlier estimate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated rows")
    if hot is None:
        hot = find_hot_keys(many, *keys)
    if not hot:
        return many.join(few, list(keys), how)
    spread = many.withColumn("_salt", hot.salt(*keys, spread_by=spread_by))
    repeated = few.withColumn("_salt", explode(sequence(lit(0), hot.shares(*keys) - 1)))
    return spread.join(repeated, [*keys, "_salt"], how).drop("_salt")
