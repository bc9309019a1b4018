"""Skew-resistant joins for data dominated by a single drug, pharmacy or claim id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 64 * 2**20

# Keys are broadcast as 8-byte hashes, which caps the size at a few hundred megabytes regardless of key length.
MAX_BROADCAST_KEYS = 5_000_000

_STREAM_SALTS = 32


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``fact_df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if its size is under the session's threshold. Otherwise adaptive query
    execution (AQE) splits the skewed partitions of ``fact_df``, but only if no upstream or downstream
    aggregation shares the partitioning of either shuffle. Adding a hash of the join key to the join
    condition prevents that sharing.

    Stateful streams do not support AQE, so when ``fact_df`` is streaming, the size of ``lookup_df`` is estimated
    eagerly: it is broadcast up to ``MAX_BROADCAST_BYTES``, and above that the join is salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not fact_df.isStreaming:
        return _join(fact_df, lookup_df, keys, how)
    if _estimate_size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return _join(fact_df, broadcast(lookup_df), keys, how)
    salted_dfs = with_one_salt(fact_df, _STREAM_SALTS), with_every_salt(
        lookup_df, _STREAM_SALTS
    )
    return _join(*salted_dfs, [*keys, "salt"], how).drop("salt")


def with_one_salt(
    rows: DataFrame, salts: Column | int, name: str = "salt"
) -> DataFrame:
    """Add a salt derived from a hash of all columns, so it is deterministic across task retries."""
    return rows.withColumn(name, pmod(F.hash(*rows.columns), salts))


def with_every_salt(
    rows: DataFrame, salts: Column | int, name: str = "salt"
) -> DataFrame:
    """Replicate each row once per salt value, so it matches any salt assigned by ``with_one_salt``."""
    return rows.withColumn(name, explode(sequence(lit(0), lit(salts - 1))))


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, key: str, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter a large table by a materialized batch's keys, so joining them does not shuffle the whole table.

    All rows with a matching key are retained. If the batch has more than ``limit`` rows, nothing is broadcast
    and ``history`` is returned unfiltered.
    """
    if batch.count() > limit:
        return history
    key_hashes = broadcast(batch.select(xxhash64(key).alias("_key_hash")))
    return history.join(key_hashes, xxhash64(key) == col("_key_hash"), "left_semi")


def _join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_detail_{key}" for key in keys}
    hash_match = xxhash64(*keys) == xxhash64(*aliases.values())
    key_matches = [col(key) == col(lookup_key) for key, lookup_key in aliases.items()]
    return fact_df.join(
        lookup_df.withColumnsRenamed(aliases), [hash_match, *key_matches], how
    ).drop(*aliases.values())


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return rows.agg(zeroifnull(F.sum(octet_length(to_json(struct("*")))))).first()[0]
