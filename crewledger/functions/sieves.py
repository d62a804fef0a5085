"""Pre-filter a large table so that rows with no possible match are not shuffled in a join.

A batch of changes may be too large to broadcast yet affect only a small part of the target table.
Its join keys are summarized in a Bloom filter of bounded size, which is broadcast instead. The
filter has no false negatives but allows false positives, so an exact join must follow. The false
positive rate grows with the number of keys: a very large batch is slower, but never loses a match.

Keys are passed as a DataFrame containing only the join key columns, named as in the filtered table.
Building the filter scans them an extra time, so they should come from files or a checkpoint.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# A filter has at most 2 ** WORD_BITS 64-bit words. The false positive rate is 6% at 10 million keys.
WORD_BITS = 20

BITS_PER_KEY = 3


def _bloom_word_and_mask(key: list[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    offsets = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    bits = [call_function("shiftleft", one, offset) for offset in offsets]
    return shiftrightunsigned(key_hash, 64 - WORD_BITS), reduce(Column.bitwiseOR, bits)


def _sieve(
    df: DataFrame, keys_df: DataFrame, prefix: str
) -> tuple[DataFrame, Column, Column]:
    """Build a Bloom filter and return it with its join condition and membership predicate."""
    # Cast the keys to the column types of df: equal numbers of different types hash differently.
    cast_keys = [
        col(column).try_cast(df.schema[column].dataType) for column in keys_df.columns
    ]
    index, mask = _bloom_word_and_mask(cast_keys)
    bloom_df = keys_df.groupBy(index.alias(f"{prefix}_word")).agg(
        bit_or(mask).alias(f"{prefix}_bits")
    )

    index, mask = _bloom_word_and_mask([col(column) for column in keys_df.columns])
    may_match = col(f"{prefix}_bits").bitwiseAND(mask).eqNullSafe(mask)
    return broadcast(bloom_df), index == col(f"{prefix}_word"), may_match


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching ``keys_df``, plus any false positives, without shuffling ``df``."""
    bloom_df, join_condition, may_match = _sieve(df, keys_df, "_sieve")
    return df.join(bloom_df, join_condition & may_match, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, *key_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match any of ``key_dfs`` and rows that definitely do not."""
    joined_df, may_match_any = df, lit(False)
    for i, keys_df in enumerate(key_dfs):
        bloom_df, join_condition, may_match = _sieve(df, keys_df, f"_sieve{i}")
        joined_df, may_match_any = (
            joined_df.join(bloom_df, join_condition, "left"),
            may_match_any | may_match,
        )
    return tuple(
        joined_df.filter(predicate).select(*df.columns)
        for predicate in (may_match_any, ~may_match_any)
    )
