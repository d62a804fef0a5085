"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.layout import COMPRESSION


def parallel_map(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a separate thread and return the results in input order.

    Processing tables sequentially would leave the cluster idle during each table's planning, tail
    tasks and commit. All calls finish before the first error is raised, so none outlives its run.
    """
    # Each call gets its own copy of the caller's job group and other local properties.
    calls = [(inheritable_thread_target(spark)(func), item) for item in items]
    with ThreadPoolExecutor(max(len(calls), 1)) as pool:
        futures = [pool.submit(target, item) for target, item in calls]
    return [future.result() for future in futures]


def write_tables(output_dir: str, tables: dict[str, DataFrame]) -> None:
    """Write the tables concurrently, each to ``<output_dir>/<name>.parquet``."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> None:
        tables[name].write.option("compression", COMPRESSION).parquet(
            f"{output_dir}/{name}.parquet"
        )

    parallel_map(spark, write_table, tables)
