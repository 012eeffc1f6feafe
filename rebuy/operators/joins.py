"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rebuy.sources.tables import create_literal_df

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000
# A key is hot if it has at least this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001


def join_literal(
    rows: DataFrame, entries: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Inner join ``rows`` to Python tuples on their first field, broadcasting up to ``BROADCAST_ROWS`` tuples."""
    literal_df = create_literal_df(rows.sparkSession, entries, schema)
    return rows.join(
        F.broadcast(literal_df) if len(entries) <= BROADCAST_ROWS else literal_df,
        schema.names[0],
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    broadcast_rows: int = BROADCAST_ROWS,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with one row per key, using an inner, left, semi or anti join.

    A lookup of at most ``broadcast_rows`` rows is broadcast in full. Otherwise, hot keys use a broadcast join
    to avoid shuffling their rows, and the remaining, evenly distributed rows use a shuffle join.
    Pass an upper bound on the lookup's row count as ``lookup_rows`` to skip the ``count()`` action.
    """
    key = list(key)
    if (lookup.count() if lookup_rows is None else lookup_rows) <= broadcast_rows:
        return rows.join(F.broadcast(lookup), key, how)
    key_hash = F.xxhash64(*key)
    hot_hashes = (
        rows.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    joined_hot_rows = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), key, how
    )
    return joined_hot_rows.unionByName(rows.filter(~is_hot).join(lookup, key, how))
