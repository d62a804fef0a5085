"""Salting expressions for joining a DataFrame to its own aggregate on a skewed key.

Each row gets one of 64 salts. The aggregate records each key's salts in a bitmask and is then
replicated for only those salts::

    df = df.withColumn("salt", compute_salt("id"))
    totals = df.groupBy("key").agg(F.count("*"), aggregate_salt_mask("salt").alias("salts"))
    df.join(totals.withColumn("salt", explode_salt_mask("salts")), ["key", "salt"])

A hot key is spread over 64 tasks, which AQE may split further, while a single-row key is not
replicated at all. Hot keys don't need to be known in advance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

NUM_SALTS = 64


def compute_salt(*columns: str) -> Column:
    """Hash columns that vary within a key into a salt that is deterministic across task retries."""
    return pmod(xxhash64(lit("salt"), *columns), lit(NUM_SALTS)).cast("int")


def aggregate_salt_mask(salt_col: str) -> Column:
    """Aggregate a group's salts into a bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), col(salt_col)))


def explode_salt_mask(mask_col: str) -> Column:
    """Generate one row for each salt in a bitmask."""
    salts = sequence(lit(0), lit(NUM_SALTS - 1))
    return explode(F.filter(salts, lambda salt: bit_get(mask_col, salt) == 1))
