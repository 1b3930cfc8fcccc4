"""Look up a batch of keys in a stored table without shuffling the table."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, octet_length, zeroifnull

MAX_BROADCAST_BYTES = 64 << 20
MAX_PUSHED_BYTES = 16 << 10

_BYTES_PER_ROW = 32
# For longer IN lists, only the min and max values are checked against Parquet statistics.
_KEYS_PER_LIST = 10

KeyFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(batch: DataFrame, *keys: str) -> KeyFilter:
    """Return a function that pre-filters a table to the batch's keys before joining the two.

    The preserved side of an outer or anti join cannot be broadcast, so even a tiny batch would
    shuffle the whole table. The filter is a no-op if the batch's keys are too large to broadcast.
    """
    return _build_broadcast_filter(batch, keys, _estimate_key_bytes(batch, keys))


def build_pushdown_key_filter(batch: DataFrame, key: str) -> KeyFilter:
    """Like `build_key_filter`, with predicate pushdown for files sorted by a string key.

    For batches of up to a few hundred rows, the keys are also pushed down to Parquet, which skips
    every file and page that cannot contain a match.
    """
    size = _estimate_key_bytes(batch, [key])
    broadcast_filter = _build_broadcast_filter(batch, [key], size)
    if size > MAX_PUSHED_BYTES:
        return broadcast_filter
    # Hex-encoded keys need no escaping, and a SQL string predicate reaches the JVM in one call.
    hex_keys = sorted(batch.agg(collect_set(F.hex(key))).first()[0])
    literal_chunks = batched(
        (f"string(X'{hex_key}')" for hex_key in hex_keys), _KEYS_PER_LIST
    )
    predicate = " OR ".join(
        f"`{key}` IN ({', '.join(chunk)})" for chunk in literal_chunks
    )
    return lambda table: broadcast_filter(table.filter(predicate or "false"))


def _estimate_key_bytes(batch: DataFrame, keys: Sequence[str]) -> int:
    key_sizes = (zeroifnull(octet_length(col(key).cast("string"))) for key in keys)
    return batch.agg(zeroifnull(F.sum(sum(key_sizes) + _BYTES_PER_ROW))).first()[0]


def _build_broadcast_filter(
    batch: DataFrame, keys: Sequence[str], size: int
) -> KeyFilter:
    if size > MAX_BROADCAST_BYTES:
        return lambda table: table
    return lambda table: table.join(
        broadcast(batch.select(*keys)), list(keys), "left_semi"
    )
