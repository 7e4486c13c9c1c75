"""Helpers for null-safe, skewed and fan-out joins."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from panelcast.workspace import Workspace, run_concurrently

KEY_BUCKETS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. Each key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that lets AQE split skewed partitions on the left side.

    AQE only splits a partition if both sides come directly from a shuffle. A side just grouped or joined on the same
    keys would reuse its partitioning and prevent that, so this joins on a new struct column built from the keys.
    """
    join_key = struct(*keys)
    lookup = right.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replicate_per_market(df: DataFrame, markets: Sequence[str]) -> DataFrame:
    """Replicate ``df`` once per market, for tables shared by all markets."""
    return df.withColumn("mkt", explode(lit(list(markets)).cast("array<string>")))


def broadcast_if_small(lookup: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is within the row limit. Triggers a count, so it should be cheap to scan."""
    return (
        broadcast(lookup)
        if lookup.count() <= workspace.limits.broadcast_rows
        else lookup
    )


def join_fan_out(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Perform a null-safe inner join on low-cardinality keys where each row has many matches.

    Spark sizes tasks by input and would send each key to one task, but here output size dominates the cost. Both
    sides, which should be cheap to scan, are therefore counted, and ``df`` is repartitioned evenly based on the
    estimated output size. A lookup too large to broadcast is instead replicated once per salt, with each row of
    ``df`` salted by a hash of its ``salt_cols``.
    """
    limits = workspace.limits
    lookup_stats = (
        lookup.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).fillna(0)
    )
    row_count, (lookup_count, max_matches) = run_concurrently(
        workspace.spark, df.count, lookup_stats.first
    )
    parallelism = workspace.spark.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count * max_matches / limits.output_rows), parallelism
    )
    if lookup_count <= limits.broadcast_rows:
        return join_null_safe(df.repartition(num_partitions), broadcast(lookup), keys)

    # Salt both sides as a grid of row salts by lookup salts; this ratio minimizes total row replication.
    num_row_salts = max(
        1,
        min(
            num_partitions, round(math.sqrt(num_partitions * row_count / lookup_count))
        ),
    )
    num_lookup_salts = math.ceil(num_partitions / num_row_salts)
    left = _with_salted_key(
        df,
        keys,
        pmod(F.hash(*salt_cols), lit(num_row_salts)),
        _explode_salts(num_lookup_salts),
    )
    right = _with_salted_key(
        lookup,
        keys,
        _explode_salts(num_row_salts),
        pmod(F.hash(*lookup.columns), lit(num_lookup_salts)),
    )
    left = left.repartition(num_partitions, "_block")
    right = right.drop(*keys).repartition(num_partitions, "_block")
    return left.join(right.hint("merge"), "_block").drop("_block")


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``build_df``, plus some false positives, without shuffling ``df``.

    Broadcasts a blocked Bloom filter with at most ``KEY_BUCKETS`` buckets, where each key sets three of its bucket's
    64 bits. The false positive rate is under 0.1% at one million keys and about 6% at ten million. The filter gets
    less selective as ``build_df`` gains keys, so correctness must not depend on which rows it removes.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bucket = pmod(key_hash, lit(KEY_BUCKETS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = build_df.groupBy(bucket.alias("_bucket")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (bucket == col("_bucket")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _explode_salts(num_salts: int) -> Column:
    return explode(sequence(lit(0), lit(num_salts - 1)))


def _with_salted_key(
    df: DataFrame, keys: Sequence[str], row_salt: Column, lookup_salt: Column
) -> DataFrame:
    """Add ``_block``, a struct of the salts and join keys. Struct equality treats null fields as equal."""
    salted = df.select(
        "*", row_salt.alias("_row_salt"), lookup_salt.alias("_lookup_salt")
    )
    return salted.select(
        *df.columns, struct("_row_salt", "_lookup_salt", *keys).alias("_block")
    )
