"""Operational views and reports: jobs, workload, pay, and missing costs and wages.

Assignments can be heavily skewed toward one worker or first name. Counts are therefore
pre-aggregated per worker and month before any join with the workers table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    get,
    lit,
    lower,
    month,
    year,
)

from crewledger.functions.rules import (
    MONTH_NAMES,
    gross_pay,
    month_number,
    total_length,
)
from crewledger.functions.sequences import add_row_numbers
from crewledger.sources import schemas
from crewledger.sources.catalog import read_served_tables
from crewledger.sources.schemas import MONEY_TOTAL
from crewledger.sources.versions import new_version, resolve_table_paths


def monthly_assignments(executants: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each worker's jobs per ``pay_year`` and ``month_no``, both null for undated jobs."""
    job_months = jobs.select(
        col("id").alias("job"),
        year("job_date").alias("pay_year"),
        month("job_date").alias("month_no"),
    )
    return (
        executants.join(job_months, "job")
        .groupBy(col("worker").alias("worker_id"), "pay_year", "month_no")
        .agg(count("*").alias("job_count"))
    )


def wage_statement(
    monthly_wage: DataFrame,
    workers: DataFrame,
    jobs: DataFrame,
    executants: DataFrame,
    merge_namesakes: bool,
) -> DataFrame:
    """Return each closed month's stored pay with the current job count for that month.

    With ``merge_namesakes``, jobs are counted by first name rather than by worker. Months with no
    matching jobs are excluded.
    """
    worker_names = workers.select(
        col("id").alias("worker_id"),
        concat_ws(" ", "first_name", "surname").alias("worker_name"),
        lower("first_name").alias("name_key"),
    )
    job_counts = monthly_assignments(executants, jobs)
    join_keys = ["worker_id", "pay_year", "month_no"]
    if merge_namesakes:
        join_keys = ["name_key", "pay_year", "month_no"]
        # The rebalance hint gives the join its own shuffle, so AQE can split a skewed name key.
        job_counts = (
            job_counts.join(worker_names, "worker_id")
            .groupBy(*join_keys)
            .agg(F.sum("job_count").alias("job_count"))
            .hint("rebalance")
        )
    return (
        monthly_wage.withColumn("month_no", month_number("pay_month"))
        .join(worker_names, "worker_id")
        .join(job_counts, join_keys)
        .select(
            col("id").alias("payroll_id"),
            "worker_id",
            concat_ws(" ", "pay_month", "pay_year").alias("month_year"),
            "worker_name",
            col("wage_month").alias("net_wage"),
            gross_pay("wage_month").alias("gross_wage"),
            "job_count",
        )
    )


def job_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the ``job_overview`` temp view: each job with its type, materials, cost and crew size.

    Jobs without materials, a costs row or a crew are excluded; ``incomplete_jobs`` lists them.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    materials = expendables.select(
        "job_id",
        total_length().cast("int").alias("total_length"),
        col("camera").cast("int").alias("camera_count"),
    )
    crew_sizes = executants.groupBy(col("job").alias("job_id")).agg(
        count("*").alias("crew_size")
    )
    # The three joins on job_id come first, so that they reuse the same partitioning.
    overview = (
        jobs.withColumnRenamed("id", "job_id")
        .join(materials, "job_id")
        .join(costs.select("job_id", "job_cost"), "job_id")
        .join(crew_sizes, "job_id")
        .join(job_types.select(col("id").alias("type_id"), "type_name"), "type_id")
        .select(
            "job_date",
            "address",
            "job_comment",
            "type_name",
            "total_length",
            "camera_count",
            "job_cost",
            "crew_size",
            "is_paid",
        )
    )
    overview.createOrReplaceTempView("job_overview")
    return spark.table("job_overview")


def monthly_wage_statement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the ``monthly_wage_statement`` view: net and gross pay per closed month and worker.

    Jobs are counted by first name; ``monthly_statement_by_worker`` counts them by worker.
    """
    paths = resolve_table_paths(spark, input_dir)
    # Read with the stored schema to preserve the decimal precision of net pay.
    monthly_wage = paths.closed_months()
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    statement = wage_statement(
        monthly_wage, workers, jobs, executants, merge_namesakes=True
    )
    statement.drop("payroll_id", "worker_id").createOrReplaceTempView(
        "monthly_wage_statement"
    )
    return spark.table("monthly_wage_statement")


def monthly_statement_by_worker(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return net and gross pay per closed month and worker, with jobs counted by worker."""
    paths = resolve_table_paths(spark, input_dir)
    # Read with the stored schema to preserve the decimal precision of net pay.
    monthly_wage = paths.closed_months()
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    statement = wage_statement(
        monthly_wage, workers, jobs, executants, merge_namesakes=False
    )
    return statement.drop("worker_id")


def payroll_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the ``payroll_labels`` temp view: each closed month's period and worker full name."""
    paths = resolve_table_paths(spark, input_dir)
    monthly_wage = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    labels = monthly_wage.join(
        workers.withColumnRenamed("id", "worker_id"), "worker_id"
    ).select(
        col("id").alias("payroll_id"),
        concat(col("pay_year").cast("string"), lit(" "), "pay_month").alias(
            "period_label"
        ),
        concat_ws(" ", "first_name", "surname").alias("worker_name"),
    )
    labels.createOrReplaceTempView("payroll_labels")
    return spark.table("payroll_labels")


def jobs_per_worker(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each worker's jobs over all time."""
    paths = resolve_table_paths(spark, input_dir)
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    return executants.groupBy(col("worker").alias("worker_id")).agg(
        count("*").alias("job_count")
    )


def jobs_per_worker_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count assignments by month name across all years, grouping workers by first name."""
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    month_name = get(lit(MONTH_NAMES), col("month_no") - 1)
    return (
        monthly_assignments(executants, jobs)
        .join(workers.select(col("id").alias("worker_id"), "first_name"), "worker_id")
        .groupBy("month_no", lower("first_name"))
        .agg(
            F.min("first_name").alias("first_name"),
            F.sum("job_count").alias("job_count"),
        )
        .select(month_name.alias("month_name"), "first_name", "job_count")
    )


def sort_by_month_name(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``jobs_per_worker_month`` as ``workload``, numbered in alphabetical order of month."""
    paths = resolve_table_paths(spark, input_dir)
    workload = jobs_per_worker_month(spark, input_dir).orderBy(
        "month_name", "first_name"
    )
    report = add_row_numbers(workload, "line_no").select("line_no", *workload.columns)

    with new_version(spark, output_dir, paths) as version:
        report.write.parquet(f"{version}/workload.parquet")
    return report


def single_worker_report(
    spark: SparkSession, input_dir: str, worker_id: int = 2
) -> DataFrame:
    """Count one worker's jobs and null wages by month name across all years."""
    paths = resolve_table_paths(spark, input_dir)
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])

    assignments = executants.select("worker", "job", lit(True).alias("is_assignment"))
    null_wages = wages.filter(col("wage").isNull()).select(
        "worker_id", "job_id", lit(False)
    )
    worker_names = workers.select(col("id").alias("worker"), "first_name")
    return (
        assignments.union(null_wages)
        .join(jobs.select(col("id").alias("job"), "job_date"), "job")
        .groupBy("worker", date_format("job_date", "MMMM").alias("month_name"))
        .agg(
            count_if("is_assignment").alias("job_count"),
            count_if(~col("is_assignment")).alias("missing_wages"),
        )
        .join(worker_names, "worker")
        .filter(col("worker") == worker_id)
        .select("month_name", "first_name", "job_count", "missing_wages")
    )


def missing_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the jobs whose costs row has a null amount that must be entered manually."""
    paths = resolve_table_paths(spark, input_dir)
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

    return (
        costs.filter(col("job_cost").isNull())
        .join(jobs.withColumnRenamed("id", "job_id"), "job_id")
        .select("job_date", "address", "job_cost")
    )


def missing_wages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the assignments whose wages row has a null amount that must be entered manually."""
    paths = resolve_table_paths(spark, input_dir)
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    worker_names = workers.select(
        col("id").alias("worker_id"),
        concat_ws(" ", "first_name", "surname").alias("worker_name"),
    )
    return (
        wages.filter(col("wage").isNull())
        .join(worker_names, "worker_id")
        .join(jobs.select(col("id").alias("job_id"), "job_date", "address"), "job_id")
        .select("job_date", "address", "worker_name", "wage")
    )


def worker_period_wage(
    spark: SparkSession,
    input_dir: str,
    worker_id: int = 1,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2021, 1, 31),
    database: str | None = None,
) -> DataFrame:
    """Sum one worker's wages over a range of job dates. Returns one row even if no wages match.

    If a ``database`` serves this ledger, only its month partitions that overlap the range are read.
    """
    wages, jobs = read_served_tables(
        resolve_table_paths(spark, input_dir), database, "wages", "jobs"
    )

    if database:
        partition_filter = col("month_start").between(
            first_day.replace(day=1), last_day
        )
        wages = wages.filter(partition_filter)
        jobs = jobs.filter(partition_filter)
    period_jobs = jobs.filter(col("job_date").between(first_day, last_day))
    return (
        wages.filter(col("worker_id") == worker_id)
        .join(period_jobs.select(col("id").alias("job_id")), "job_id")
        .agg(F.sum("wage").cast(MONEY_TOTAL).alias("total_wage"))
        .withColumn("worker_id", lit(worker_id).cast("long"))
    )


def month_wage_all_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each worker's wages by month name across all years, to show seasonal earnings."""
    paths = resolve_table_paths(spark, input_dir)
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

    job_months = jobs.filter(col("job_date").isNotNull()).select(
        col("id").alias("job_id"), month("job_date").alias("month_no")
    )
    month_name = get(lit(MONTH_NAMES), col("month_no") - 1)
    return (
        wages.join(job_months, "job_id")
        .groupBy("worker_id", "month_no")
        .agg(F.sum("wage").cast(MONEY_TOTAL).alias("total_wage"))
        .select("worker_id", month_name.alias("month_name"), "total_wage")
    )
