"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from telemill.plans.columns import aggregate
from telemill.session import run_concurrently, materialize_as_table

TILE_ROWS = 2000
# The Bloom filter is broadcast as at most this many (word index, bitmask) rows.
BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one or a few rows per key. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle, which is not the case for a table just grouped by that key. Wrapping the join key in a
    struct forces that shuffle.
    """
    key_sql = ", ".join(on)
    value_cols = [name for name in lookup_df.columns if name not in on]
    keyed_lookup = lookup_df.selectExpr(f"struct({key_sql}) AS _key", *value_cols)
    return rows.join(keyed_lookup, expr(f"struct({key_sql}) = _key"), how).drop("_key")


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Filter `rows` to those whose `key` may be in `keys_df`, without shuffling `rows`.

    Follow this with an exact join to remove false positives. Each key sets three bits in a Bloom
    filter of `num_words` 64-bit words, so its size does not depend on the data. At eight keys per word
    the false positive rate is about 1 in 30; as the filter saturates, every row passes.
    """
    word_index_sql = f"pmod(shiftright(xxhash64({key}), 18), {num_words})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = aggregate(
        keys_df, [expr(f"{word_index_sql} AS _word")], f"bit_or({bitmask_sql}) AS _bits"
    )
    return rows.join(
        bloom_filter.hint("broadcast"),
        expr(f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0"),
        "left_semi",
    )


def crowded_keys(rows: DataFrame, by: Sequence[str], limit: int) -> DataFrame | None:
    """Return the keys with more than `limit` rows and their `key_rows` count, or None if there are none (the usual case)."""
    skewed_keys = aggregate(rows, by, "count(*) AS key_rows").where(
        f"key_rows > {limit}"
    )
    return materialize_as_table(skewed_keys) if skewed_keys.count() else None


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that can have many rows on both sides.

    The cost of a many-to-many join is in its output, which AQE cannot see. Each skewed key's matches
    are split into a grid of tiles with about `tile_rows` rows per side, each with its own join key.
    """
    spark = left.sparkSession
    left_skewed_keys, right_skewed_keys = run_concurrently(
        spark, [partial(crowded_keys, side, on, tile_rows) for side in (left, right)]
    )

    def add_salt(
        rows: DataFrame, skewed_keys: DataFrame, salt_col: str, salt_template: str
    ) -> DataFrame:
        num_buckets_sql = f"int(ceil(coalesce(key_rows, 1) / {tile_rows}))"
        return lookup_join(rows, skewed_keys, on).selectExpr(
            *rows.columns, f"{salt_template.format(num_buckets_sql)} AS {salt_col}"
        )

    # Each row is hashed to one of its own side's salt buckets and replicated to all of the other side's.
    hash_salt = "int(pmod(xxhash64(struct(*)), {}))"
    all_salts = "explode(sequence(0, {} - 1))"
    join_keys = list(on)
    if left_skewed_keys is not None:
        left, right, join_keys = (
            add_salt(left, left_skewed_keys, "_row", hash_salt),
            add_salt(right, left_skewed_keys, "_row", all_salts),
            [*join_keys, "_row"],
        )
    if right_skewed_keys is not None:
        left, right, join_keys = (
            add_salt(left, right_skewed_keys, "_col", all_salts),
            add_salt(right, right_skewed_keys, "_col", hash_salt),
            [*join_keys, "_col"],
        )
    # Fix the partition count, or AQE would coalesce tiles with small inputs into one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop("_row", "_col")
    )
