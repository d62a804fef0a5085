"""Ids, row numbers and running totals, computed without shuffling a table or key into one task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from crewledger.sources.versions import TablePaths, ensure_checkpoint_dir


def add_row_numbers(
    df: DataFrame, output_col: str, after: int = 0, parts: str | None = None
) -> DataFrame:
    """Add consecutive numbers as ``output_col``, starting at ``after + 1``, in current row order.

    Rows are numbered within each partition and offset by the row counts of preceding partitions;
    only per-partition statistics are collected to the driver. Rows are checkpointed with their
    positions, so task retries cannot renumber them and the result is safe to reuse. Sort first if
    the numbering must follow a key or be deterministic across runs.

    ``parts`` names a column holding each row's number of sub-items, such as crew members. These
    are numbered from 1 in the same pass, and ``first_part`` holds each row's first sub-item number.
    """
    return _add_row_numbers(df, output_col, after, parts)[0]


def assign_new_ids(df: DataFrame, ledger: TablePaths, table: str) -> DataFrame:
    """Assign ids above the table's high-water mark to all of a run's new rows, then advance it."""
    numbered, last_id = _add_row_numbers(df, "id", ledger.last_id(table))
    ledger.hand_out(table, last_id)
    return numbered


def _add_row_numbers(
    df: DataFrame, output_col: str, after: int, parts: str | None = None
) -> tuple[DataFrame, int]:
    ensure_checkpoint_dir(df.sparkSession)
    indexed = df.withColumns(
        {"_partition": spark_partition_id(), output_col: monotonically_increasing_id()}
    )
    # Maps each counter column to (increment per row, starting offset).
    counters = {output_col: (lit(1), after)}
    if parts:
        n_parts = greatest(parts, lit(1))
        counters["first_part"] = (n_parts, 0)
        indexed = (
            indexed.withColumn("_part", explode(sequence(lit(1), n_parts)))
            .withColumn("first_part", monotonically_increasing_id())
            .filter(col("_part") == 1)
            .drop("_part")
        )
    indexed = indexed.checkpoint()
    stats_exprs = [
        struct(F.min(column), F.sum(size)).alias(column)
        for column, (size, _) in counters.items()
    ]
    partitions = sorted(indexed.groupBy("_partition").agg(*stats_exprs).collect())

    last_assigned = {column: start for column, (_, start) in counters.items()}
    for column in counters:
        offsets = np.zeros(
            1 + max((row["_partition"] for row in partitions), default=0), np.int64
        )
        for row in partitions:
            first_position, size = row[column]
            offsets[row["_partition"]] = last_assigned[column] + 1 - first_position
            last_assigned[column] += size
        indexed = indexed.withColumn(
            column, col(column) + lit(offsets)[col("_partition")]
        )
    return indexed.drop("_partition"), last_assigned[output_col]


def compute_running_aggregates(
    df: DataFrame,
    key: list[str],
    order: list[str],
    aggs: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggs`` with its running aggregate per key, including the current row.

    The aggregate functions must be able to merge their own partial results, like ``F.sum``,
    ``F.min`` and ``F.max``. A plain window would send all rows of a key to one task. Instead, rows
    are evenly range-partitioned, splitting keys where necessary, and a key that continues from
    earlier partitions is seeded with an extra carry-over row holding their aggregate.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partitioned = (
        df.repartitionByRange(*key, *order)
        .withColumn("_slice", spark_partition_id())
        .checkpoint()
    )

    prior_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*key, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggs.items()])
        .withColumn("_carried", count("*").over(prior_window) > 0)
        .withColumns(
            {name: agg_fn(name).over(prior_window) for name, agg_fn in aggs.items()}
        )
        .filter(col("_carried"))
    )

    running_window = (
        Window.partitionBy(*key, "_slice")
        .orderBy(desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
        )
        .filter(col("_carried").isNull())
        .drop("_slice", "_carried")
    )
