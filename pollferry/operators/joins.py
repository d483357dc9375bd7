"""Skew-resistant equi-joins that use salting to spread hot keys across tasks.

Each hot key is split into a grid of salt buckets with one axis per input (Afrati and Ullman, EDBT 2010). A row gets
one salt value on its own axis and is replicated along the others, so every combination of rows is joined in exactly
one bucket. Other keys have a single bucket and are not replicated.

Spark's AQE skew join optimization is not enough here. It skips joins that reuse an aggregation's partitioning, such
as a join to the latest document per key, and it measures skew by input size rather than by output after fan-out.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from pollferry.operators.selection import union_by_name
from pollferry.operators.sizing import (
    fits_broadcast,
    estimate_shuffle_partitions,
    repartition_for_fan_out,
)

# Optional input column for fan-out joins: the number of records the row will be exploded into after the join.
FAN_OUT = "_fan_out"

# Target salt buckets (tiles) per shuffle partition. Buckets are hash-partitioned, so it takes many to balance the load.
TILES_PER_PARTITION = 16

# Number of 64-bit words in the key filter bitmap. This caps its row count regardless of the number of keys.
FILTER_WORDS = 2**21

# Maps each hot key's hash to its salt factors (the number of splits for each input).
SaltGrids = dict[int, list[int]]


class KeyCountCache:
    """A reusable ``keys_like`` argument that counts each set of a DataFrame's join keys only once across joins."""

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self._grids: dict[tuple[str, ...], SaltGrids] = {}

    def grids(self, on: Sequence[str]) -> SaltGrids:
        """Return the salt factors of each hot key, for a join whose other side is not split."""
        if tuple(on) not in self._grids:
            self._grids[tuple(on)] = _hot_key_grids([self._rows], on)
        return self._grids[tuple(on)]


class BatchKeyCountCache(KeyCountCache):
    """A ``KeyCountCache`` for a cached DataFrame derived from a micro-batch.

    If a plan references such a DataFrame twice, Spark misses the cache and reruns the stream's stateful operators.
    The total work is therefore computed in a separate query instead of a subquery.
    """

    def grids(self, on: Sequence[str]) -> SaltGrids:
        """Return the salt factors of each hot key, for a join whose other side is not split."""
        if tuple(on) not in self._grids:
            weighted = build_key_weights(
                self._rows, on, {"facts": _row_weight(self._rows)}
            )
            total_work = weighted.agg(
                F.count("facts") + F.zeroifnull(F.sum("facts"))
            ).first()[0]
            work_per_key = _estimate_work_per_key([weighted], {"join": ["facts"]})
            self._grids[tuple(on)] = _plan_hot_key_splits(
                work_per_key,
                {"join": F.lit(total_work)},
                estimate_shuffle_partitions(weighted),
            )["join"]
        return self._grids[tuple(on)]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | KeyCountCache | None = None,
    unique: bool = True,
    grids: SaltGrids | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join, broadcasting ``lookup`` if it fits and using ``salted_join`` otherwise.

    The lookup is assumed to have one row per key unless ``unique`` is false.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, keys_like, unique, grids)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | KeyCountCache | None = None,
    unique: bool = False,
    grids: SaltGrids | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` shuffle join that splits each hot key into salt buckets.

    Detecting hot keys scans the join keys on both sides. Two hints make this cheaper; they affect load balance but
    never the result. ``keys_like`` has roughly the same key distribution as ``left`` and is counted instead of it.
    ``unique`` declares that ``right`` has one row per key and need not be counted. Precomputed ``grids`` skip counting.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    if isinstance(keys_like, KeyCountCache):
        grids = keys_like.grids(on)
    elif grids is None:
        inputs_to_count = [left if keys_like is None else keys_like]
        # A left join must not split the right side, or an empty bucket would make a matched row look unmatched.
        grids = _hot_key_grids(
            (
                [*inputs_to_count, right]
                if how == "inner" and not unique
                else inputs_to_count
            ),
            on,
        )
    (left, right), salt_cols = _tiled([left, right], grids, on)
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def fan_out_join(
    facts: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    grids: SaltGrids | None = None,
) -> DataFrame:
    """Inner join ``facts`` on a shared key to lookups that may each have many rows per key.

    Each input is shuffled at most once, before any fan-out, and keys missing from ``facts`` never fan out.
    A shuffle join first scans the inputs for hot keys, unless precomputed ``grids`` are provided.
    """
    inputs = [facts, *lookups]
    unweighted = [df.drop(FAN_OUT) for df in inputs]
    if all(map(fits_broadcast, lookups)):
        fact_df, lookup_dfs, salt_cols = (
            repartition_for_fan_out(unweighted[0]),
            map(F.broadcast, unweighted[1:]),
            [],
        )
    else:
        (fact_df, *lookup_dfs), salt_cols = _tiled(
            unweighted, _hot_key_grids(inputs, on) if grids is None else grids, on
        )
        # An explicit partition count stops Spark from coalescing buckets with small inputs or skipping the shuffle.
        fact_df = fact_df.repartition(
            estimate_shuffle_partitions(*inputs), *on, *salt_cols
        )
    return reduce(
        lambda joined, lookup: joined.join(lookup, [*on, *salt_cols]),
        lookup_dfs,
        fact_df,
    ).drop(*salt_cols)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, so a later join shuffles fewer wide rows.

    Uses a fixed-size bitmap of key hashes, like a Bloom filter. With very many keys it saturates and drops nothing,
    but it has no false negatives. If ``keys_df`` is small enough to broadcast, an exact semi join is used instead.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, hash(`{key}`))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def build_key_weights(
    df: DataFrame, on: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Select each row's join key hash and named ``weights`` as an input for ``plan_salt_grids``.

    A weight is the number of records the row will be exploded into after a join, or null if it is not in that join.
    """
    weight_cols = [
        weight.cast("double").alias(name) for name, weight in weights.items()
    ]
    return df.select(F.xxhash64(*on).alias("key_hash"), *weight_cols)


def plan_salt_grids(
    inputs: Sequence[DataFrame], joins: Mapping[str, Sequence[str]]
) -> dict[str, SaltGrids]:
    """Compute salt grids for several joins in a single pass over ``inputs`` from ``build_key_weights``.

    ``joins`` maps each join name to its weight columns: the fact table's first, then those of its lookups.
    """
    work_per_key = _estimate_work_per_key(inputs, joins)
    totals = work_per_key.agg(
        F.struct(*[F.sum(f"{join}_work").alias(join) for join in joins])
    ).scalar()
    return _plan_hot_key_splits(
        work_per_key,
        {join: totals[join] for join in joins},
        estimate_shuffle_partitions(*inputs),
    )


def _hot_key_grids(inputs: Sequence[DataFrame], on: Sequence[str]) -> SaltGrids:
    """Compute the salt grids for a single join of ``inputs``."""
    names = [f"input_{index}" for index in range(len(inputs))]
    matchable = [inputs[0], *[df.dropna(subset=on) for df in inputs[1:]]]
    weighted = [
        build_key_weights(df, on, {name: _row_weight(df)})
        for df, name in zip(matchable, names)
    ]
    return plan_salt_grids(weighted, {"join": names})["join"]


def _estimate_work_per_key(
    inputs: Sequence[DataFrame], joins: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute per-input row counts and estimated work (rows read plus rows produced) for each key and join."""
    aggregations = []
    for join, weights in joins.items():
        input_counts = [F.count(name) for name in weights]
        output_counts = accumulate(
            [F.zeroifnull(F.sum(name)) for name in weights], operator.mul
        )
        aggregations += [
            F.array(*input_counts).alias(f"{join}_rows"),
            (sum(input_counts) + sum(output_counts)).alias(f"{join}_work"),
        ]
    return union_by_name(inputs).groupBy("key_hash").agg(*aggregations)


def _plan_hot_key_splits(
    keys: DataFrame, total_work: Mapping[str, Column], num_partitions: int
) -> dict[str, SaltGrids]:
    """For each join, compute salt factors for the keys whose work exceeds one salt bucket.

    A join has fewer hot keys than buckets regardless of data size, so they are safe to collect and broadcast.
    """
    bucket_counts = {
        f"{join}_tiles": F.ceil(
            F.try_divide(f"{join}_work", total) * TILES_PER_PARTITION * num_partitions
        )
        for join, total in total_work.items()
    }
    hot_keys = (
        keys.withColumns(bucket_counts)
        .filter(reduce(operator.or_, [F.col(name) > 1 for name in bucket_counts]))
        .collect()
    )
    return {
        join: {
            row.key_hash: _compute_salt_factors(row[f"{join}_rows"], row[name])
            for row in hot_keys
            if (row[name] or 0) > 1
        }
        for join, name in zip(total_work, bucket_counts)
    }


def _row_weight(df: DataFrame) -> Column:
    return F.col(FAN_OUT) if FAN_OUT in df.columns else F.lit(1)


def _compute_salt_factors(row_counts: Sequence[int], num_buckets: int) -> list[int]:
    """Greedily split the input with the most rows per salt value, since balanced buckets minimize replication."""
    factors = [1] * len(row_counts)
    while math.prod(factors) < num_buckets:
        largest_axis = max(
            range(len(row_counts)), key=lambda axis: row_counts[axis] / factors[axis]
        )
        factors[largest_axis] += 1
    return factors


def _tiled(
    inputs: Sequence[DataFrame], grids: SaltGrids, on: Sequence[str]
) -> tuple[Sequence[DataFrame], list[str]]:
    """Add a salt column for each axis on which any key is split. Return the salted inputs and salt column names."""
    if not grids:
        return inputs, []
    salt_cols = {
        axis: f"_salt_{axis}"
        for axis, factors in enumerate(zip(*grids.values()))
        if max(factors) > 1
    }
    grids_df = inputs[0].sparkSession.createDataFrame(
        pa.table({"_key_hash": list(grids), "_parts": list(grids.values())})
    )

    def add_salt_columns(input_axis: int, df: DataFrame) -> DataFrame:
        salted = df.join(
            F.broadcast(grids_df), F.xxhash64(*on) == F.col("_key_hash"), "left"
        )
        for axis, salt_col in salt_cols.items():
            factor = F.coalesce(F.col("_parts")[axis].cast("int"), F.lit(1))
            hashed_salt = F.when(factor > 1, F.pmod(_salt_hash(df), factor)).otherwise(
                0
            )
            all_salts = F.explode(F.sequence(F.lit(0), factor - 1))
            salted = salted.withColumn(
                salt_col, hashed_salt if axis == input_axis else all_salts
            )
        return salted.drop(*grids_df.columns)

    return [add_salt_columns(axis, df) for axis, df in enumerate(inputs)], list(
        salt_cols.values()
    )


def _salt_hash(df: DataFrame) -> Column:
    """Return a hash that distinguishes rows within a key and is deterministic across task retries.

    It does not depend on random numbers, row order or floating-point sums. The partition ID spreads duplicate rows.
    """
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    return F.hash(F.spark_partition_id(), *hash_cols)
