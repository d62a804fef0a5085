"""Jobs that publish the ledger to the Spark catalog for other sessions to query; see ``catalog``."""

import hashlib
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from crewledger.functions.rules import DEFAULT_RUN_TIME
from crewledger.operators import corrections
from crewledger.plans.changes import run_chain
from crewledger.sources.catalog import VIEWS, publish_ledger
from crewledger.sources.schemas import (
    AMOUNT_COLUMNS,
    JOB_ID_COLUMNS,
    LEDGER_TABLES,
    MONEY_TOTAL,
)
from crewledger.sources.versions import (
    new_version,
    new_scratch_dir,
    resolve_table_paths,
)


def default_database_name(output_dir: str) -> str:
    """Derive a default database name from a hash of the output directory path."""
    return f"books_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"


def publish_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the nine tables and both views to ``database``, partitioned by month, bucketed by job.

    Reuse the same ``output_dir`` across runs, separate from the ledger's directory. Only changed
    month partitions are then written, and all views switch atomically. After a restart with an
    in-memory catalog, the same call registers the tables and views again without rewriting data.
    ``buckets`` is initially derived from the data size; changing it forces a full rewrite.
    Returns the number of month partitions written and reused for each table.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    database = database or default_database_name(output_dir)

    counts = publish_ledger(
        resolve_table_paths(spark, input_dir), database, output_dir, buckets
    )

    rows = [
        (database, table, written, reused)
        for table, written, reused in counts
        if written or reused
    ]
    schema = "database string, ledger_table string, months_written int, months_kept int"
    return spark.createDataFrame(rows, schema)


def compute_monthly_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute monthly row counts and amount totals for the eight ledger tables and both views."""
    month_columns = dict.fromkeys(JOB_ID_COLUMNS, col("month_start"))
    month_columns["job_overview"] = trunc("job_date", "month")
    amount_columns = AMOUNT_COLUMNS | {
        "job_overview": "job_cost",
        "monthly_wage_statement": "net_wage",
    }
    totals_dfs = [
        spark.table(f"{database}.{relation}")
        .groupBy(month_columns.get(relation, lit(None)).cast("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            F.sum(amount_columns.get(relation, lit(None)))
            .cast(MONEY_TOTAL)
            .alias("money_total"),
        )
        .select(lit(relation).alias("relation"), "*")
        for relation in [*LEDGER_TABLES, *VIEWS]
    ]
    return reduce(DataFrame.union, totals_dfs).withColumnRenamed("month", "month_start")


def serve_books_by_month(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    database: str | None = None,
) -> DataFrame:
    """Publish the ledger before and after corrections, and query each stage from another session.

    Stage 0 is the input ledger, and stage 1 follows ``correct_costs`` and ``correct_wages``.
    Returns the row counts and amount totals seen by that session, per relation and job month.
    """
    initial_books = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    database = database or default_database_name(output_dir)
    steps = [
        corrections.correct_costs,
        partial(corrections.correct_wages, run_time=run_time),
    ]
    reader_session = spark.newSession()

    with new_version(spark, f"{output_dir}/figures") as report:
        for stage, n_steps in enumerate([0, len(steps)]):
            books = run_chain(
                spark, steps[:n_steps], initial_books, f"{output_dir}/books"
            )[-1]
            publish_books(spark, books, f"{output_dir}/served", database)
            totals_df = compute_monthly_totals(reader_session, database).select(
                lit(stage).alias("stage"), "*"
            )
            totals_df.write.mode("append").parquet(f"{report}/figures.parquet")
    return spark.read.schema(totals_df.schema).parquet(f"{report}/figures.parquet")
