"""Monthly payroll close: aggregate wages into each worker's net pay and gross amount to bill.

A wage belongs to the month of its job's date, regardless of when it was recorded or whether the
customer has paid. A closed month keeps its amount until it is explicitly refreshed.
"""

from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    make_date,
    row_number,
    spark_partition_id,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from crewledger.functions import validation
from crewledger.functions.rules import DEFAULT_RUN_TIME, gross_pay, month_number
from crewledger.functions.sequences import add_row_numbers
from crewledger.functions.sieves import apply_bloom_filter
from crewledger.functions.threads import write_tables
from crewledger.functions.validation import (
    AMBIGUOUS,
    BAD_JSON,
    NO_ERROR,
    OUT_OF_RANGE,
    YEAR_RANGE,
)
from crewledger.operators.intake import resolve_names
from crewledger.sources import schemas
from crewledger.sources.catalog import read_served_tables
from crewledger.sources.layout import (
    to_storage_schema,
    read_with_file_metadata,
    merge_rows,
)
from crewledger.sources.schemas import MONEY_TOTAL
from crewledger.sources.versions import (
    ensure_checkpoint_dir,
    new_version,
    new_scratch_dir,
    resolve_table_paths,
)

# The table_name used for payroll requests in the call log.
PAYROLL_LOG_LABEL = "monthly_wage"

# Maximum number of entries for which worker ids are broadcast to pre-filter wages.
MAX_BROADCAST_ENTRIES = 1_000_000


def monthly_earnings(
    wages: DataFrame, jobs: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Sum wages into ``earned`` and count ``unset_wages`` per worker, year and ``month_no``.

    If ``filter_keys`` is given, a Bloom filter drops most rows with other keys before aggregation.
    """
    job_months = jobs.filter(col("job_date").isNotNull()).select(
        col("id").alias("job_id"),
        year("job_date").alias("pay_year"),
        F.month("job_date").alias("month_no"),
    )
    dated_wages = wages.join(job_months, "job_id")
    dated_wages = (
        dated_wages
        if filter_keys is None
        else apply_bloom_filter(dated_wages, filter_keys)
    )
    return dated_wages.groupBy("worker_id", "pay_year", "month_no").agg(
        F.sum("wage").cast(MONEY_TOTAL).alias("earned"),
        count_if(col("wage").isNull()).alias("unset_wages"),
    )


def explode_payroll_requests(requests: DataFrame) -> DataFrame:
    """Explode payroll requests into one row per name, with the request-level validation result.

    A request that is malformed or has no names produces a single row with a null ``pos``.
    """
    low, high = YEAR_RANGE
    rules = [
        (
            col("has_list") & ~col("is_array"),
            BAD_JSON,
            "worker_names is not a JSON array",
        ),
        *validation.text_length_rules("pay_month"),
        (
            ~col("pay_year").between(low, high),
            OUT_OF_RANGE,
            f"pay_year is not in {low}..{high}",
        ),
    ]
    requests = requests.withColumn("has_list", col("worker_names").isNotNull())
    is_valid = col("error_code") == NO_ERROR
    return (
        validation.explode_names(requests, "worker_names")
        .withColumns(validation.first_validation_error(rules))
        .filter(is_valid | col("pos").isNull() | (col("pos") == 0))
        .withColumns({name: when(is_valid, col(name)) for name in ("pos", "full_name")})
        .drop("has_list", "is_array")
    )


def reject_invalid_entries(entries: DataFrame, monthly_wage: DataFrame) -> DataFrame:
    """Reject resolved entries with an ambiguous name or a month already closed for the worker.

    Adds ``is_stored``. Entries are validated individually, so a rejected entry doesn't block the
    rest of its request. An unmatched name is not an error: it is stored with a null ``worker_id``.
    """
    ambiguity_rule = (
        col("match_count") > 1,
        AMBIGUOUS,
        "a name matches several workers",
    )
    entries = entries.withColumns(
        validation.first_validation_error([ambiguity_rule], judged=True)
    )
    entries = validation.reject_duplicates(
        entries.withColumn("month_key", lower("pay_month")),
        stored=monthly_wage.withColumn("month_key", lower("pay_month")),
        key=["worker_id", "pay_year", "month_key"],
        order=["request_id", "pos"],
        cause="the month is closed already for a named worker",
    )
    is_stored = col("pos").isNotNull() & (col("error_code") == NO_ERROR)
    return entries.withColumn("is_stored", is_stored).drop("month_key", "match_count")


def judge_payroll_requests(
    requests: DataFrame, workers: DataFrame, monthly_wage: DataFrame
) -> DataFrame:
    """Deduplicate requests and return their entries with ``worker_id``, error and ``is_stored``."""
    entries = resolve_names(explode_payroll_requests(requests.distinct()), workers)
    return reject_invalid_entries(entries, monthly_wage)


def assign_payroll_ids(entries: DataFrame, last_payroll_id: int) -> DataFrame:
    """Assign consecutive ``id`` values to accepted entries, ordered by request and position."""
    sorted_entries = entries.orderBy(~col("is_stored"), "request_id", "pos")
    numbered = add_row_numbers(sorted_entries, "id", after=last_payroll_id)
    return numbered.withColumn("id", when(col("is_stored"), col("id")))


def build_month_range_filter(
    months: list[int], column: str = "job_date", max_ranges: int = 16
) -> Column:
    """Build a date predicate for Parquet pushdown that covers ``months``, counted from year 0.

    The months are split into ranges at the largest gaps, so a mistyped year doesn't widen the scan.
    """
    months = sorted(months)
    gaps = [i for i in range(1, len(months)) if months[i] - months[i - 1] > 1]
    split_points = sorted(gaps, key=lambda i: months[i - 1] - months[i])[
        : max_ranges - 1
    ]

    def to_month_start(month: int) -> Column:
        return make_date(lit(month // 12), lit(month % 12 + 1), lit(1))

    date_col = col(column)
    ranges = [
        (date_col >= to_month_start(months[start]))
        & (date_col < to_month_start(months[stop - 1] + 1))
        for start, stop in pairwise(sorted({0, *split_points, len(months)}))
    ]
    return reduce(or_, ranges, lit(False))


def close_months(
    entries: DataFrame, wages: DataFrame, jobs: DataFrame, run_time: datetime
) -> DataFrame:
    """Add pay and audit timestamps to entries keyed by worker, year and month.

    Pay is null, not zero, if no wages match, as with a misspelt month. Only the jobs of the
    requested months and the wages of the requested workers are aggregated.
    """
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    # Safe to collect: the result has one row per distinct month, regardless of the entry count.
    month = (12 * col("pay_year") + month_number("pay_month") - 1).alias("month")
    month_counts = dict(
        entries.select("worker_id", month).dropna().groupBy("month").count().collect()
    )
    jobs = jobs.filter(build_month_range_filter(list(month_counts)))
    if "month_start" in wages.columns:
        partition_filter = build_month_range_filter(list(month_counts), "month_start")
        jobs = jobs.filter(partition_filter)
        wages = wages.filter(partition_filter)
    if sum(month_counts.values()) <= MAX_BROADCAST_ENTRIES:
        worker_ids = entries.select("worker_id", month).dropna().select("worker_id")
        wages = wages.join(broadcast(worker_ids), "worker_id", "left_semi")

    # Entries with a null worker_id skew the join key. The rebalance hint gives the join its own
    # shuffle, so AQE can split the skewed partitions.
    join_keys = ["worker_id", "pay_year", "month_no"]
    keyed_entries = entries.withColumn("month_no", month_number("pay_month"))
    earnings = monthly_earnings(wages, jobs, keyed_entries.select(*join_keys)).hint(
        "rebalance"
    )
    return keyed_entries.join(earnings, join_keys, "left").select(
        *entries.columns,
        col("earned").alias("wage_month"),
        gross_pay("earned").alias("wage_for_bill"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def payroll_log_lines(entries: DataFrame, run_time: datetime) -> DataFrame:
    """Build one call log row per request, with its first error or its last inserted id."""
    # Error codes within a request can differ only between 21000, 23000 and NO ERROR, which sort
    # in order of precedence.
    outcomes = entries.groupBy("request_id").agg(
        F.min(struct("error_code", "error_text")).alias("verdict"),
        F.max("id").alias("last_id"),
    )
    return outcomes.select(
        lit(PAYROLL_LOG_LABEL).alias("table_name"),
        "request_id",
        lit(run_time.isoformat()).cast("timestamp_ntz").alias("date_and_time"),
        "verdict.error_code",
        "verdict.error_text",
        when(col("verdict.error_code") == NO_ERROR, col("last_id")).alias("table_id"),
    )


def monthly_payroll(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Close the requested months, storing each named worker's net pay and the amount to bill.

    Requests that are already logged are skipped, and closed months are never overwritten.
    Appends to ``monthly_wage`` and ``logs``, writes ``refused_payroll_entries``, and returns the
    inserted entries. If a ``database`` serves this ledger, jobs and wages are read from it, with
    partitions pruned to the requested months.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    wages, jobs = read_served_tables(paths, database, "wages", "jobs")
    monthly_wage = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )

    processed = paths.read("logs").filter(col("table_name") == PAYROLL_LOG_LABEL)
    pending = requests.join(processed, "request_id", "left_anti")
    last_payroll_id = paths.last_id("monthly_wage")
    entries = assign_payroll_ids(
        judge_payroll_requests(pending, workers, monthly_wage), last_payroll_id
    )
    new_months = close_months(
        entries.filter(col("is_stored")), wages, jobs, run_time
    ).checkpoint()

    rejected = entries.filter(col("error_code") != NO_ERROR).drop("id", "is_stored")
    output_tables = {
        "added_monthly_wage": to_storage_schema(new_months, "monthly_wage"),
        "added_logs": payroll_log_lines(entries, run_time),
        "refused_payroll_entries": rejected,
    }
    with new_version(spark, output_dir, paths) as version:
        write_tables(version, output_tables)
    return new_months.select(
        "request_id",
        "pos",
        "pay_year",
        "pay_month",
        "worker_id",
        "wage_month",
        "wage_for_bill",
    )


def payroll_request_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each payroll request's status and how many rows it inserts, even if it fails."""
    paths = resolve_table_paths(spark, input_dir)
    requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    monthly_wage = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )

    return (
        judge_payroll_requests(requests, workers, monthly_wage)
        .groupBy("request_id")
        .agg(
            # 21000, 23000 and NO ERROR sort in order of precedence.
            F.min("error_code").alias("error_code"),
            count_if("is_stored").alias("stored_rows"),
            count_if(col("is_stored") & col("worker_id").isNull()).alias(
                "unresolved_names"
            ),
        )
    )


def payroll_entry_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the status of each name in each well-formed payroll request.

    The call log has one row per request, so it doesn't show which workers' entries were rejected.
    """
    paths = resolve_table_paths(spark, input_dir)
    requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    monthly_wage = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )

    return (
        judge_payroll_requests(requests, workers, monthly_wage)
        .filter(col("pos").isNotNull())
        .select("request_id", "pos", "full_name", "worker_id", "error_code")
    )


def refresh_closed_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recompute closed months that are stale because of late-arriving jobs or updated wages.

    Rewrites only the ``monthly_wage`` files that contain a stale month, and returns those months
    with the back pay owed for each.
    """
    paths = resolve_table_paths(spark, input_dir)
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")
    ensure_checkpoint_dir(spark)

    # Rows with a null worker_id skew the join key; the hint lets AQE split the skewed partitions.
    earnings = monthly_earnings(wages, jobs).drop("unset_wages").hint("rebalance")
    stale_months = (
        read_with_file_metadata(paths, "monthly_wage")
        .withColumn("month_no", month_number("pay_month"))
        .join(earnings, ["worker_id", "pay_year", "month_no"], "left")
        .filter(~col("earned").eqNullSafe(col("wage_month")))
        .checkpoint()
    )

    updates = stale_months.select(
        "id", "stored_in", col("earned").alias("wage_month"), now.alias("updated_at")
    )
    with new_version(spark, output_dir, paths) as version:
        merge_rows(version, "monthly_wage", updates)

    return stale_months.select(
        "id",
        "worker_id",
        "pay_year",
        "pay_month",
        col("wage_month").cast(paths.closed_months_type()).alias("old_net"),
        col("earned").alias("new_net"),
        gross_pay("earned").alias("new_gross"),
        (zeroifnull("earned") - zeroifnull("wage_month"))
        .cast(MONEY_TOTAL)
        .alias("back_pay"),
    )


def payslip_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build payslip lines: each wage with its line number in the month and year-to-date total.

    Writes ``payslips`` partitioned by month. Dynamic partition overwrite replaces only the months
    present in the output.

    Wages can be too skewed by worker to fit in one window partition. The lines are therefore
    range-partitioned into even slices, row numbers and running totals are computed per slice, and
    offsets for the preceding slices are added from a small table of slice totals.
    """
    paths = resolve_table_paths(spark, input_dir)
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    ensure_checkpoint_dir(spark)

    job_dates = jobs.select(col("id").alias("job_id"), "job_date").dropna()
    lines = (
        wages.select("worker_id", "job_id", "wage")
        .join(job_dates, "job_id")
        .repartitionByRange("worker_id", "job_date", "job_id")
        .withColumn("slice", spark_partition_id())
        .checkpoint()
        .withColumns({"year": year("job_date"), "month": trunc("job_date", "month")})
    )

    # Only the last worker in a slice can span into the next. Both broadcasts are therefore
    # bounded by the number of slices times the number of distinct months.
    boundary_workers = lines.groupBy("slice").agg(F.max("worker_id").alias("worker_id"))
    offset_keys = ["worker_id", "year", "month", "slice"]
    prior_slices = Window.orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    offsets = (
        lines.join(broadcast(boundary_workers), "worker_id", "left_semi")
        .groupBy(*offset_keys)
        .agg(count("*").alias("lines"), F.sum("wage").alias("pay"))
        .select(
            *offset_keys,
            F.sum("pay")
            .over(prior_slices.partitionBy("worker_id", "year"))
            .alias("pay_before"),
            F.sum("lines")
            .over(prior_slices.partitionBy("worker_id", "month"))
            .alias("lines_before"),
        )
    )

    # The two windows need the same ordering, so they share one shuffle and one sort.
    partition_cols = ["slice", "worker_id", "year"]
    month_window = Window.partitionBy(*partition_cols, "month").orderBy(
        "job_date", "job_id"
    )
    year_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("month", "job_date", "job_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pay_before = col("pay_before")
    year_to_date = coalesce(
        pay_before + col("pay_in_slice"), pay_before, "pay_in_slice"
    )
    payslips = (
        lines.withColumn("pay_in_slice", F.sum("wage").over(year_window))
        .withColumn("line_in_slice", row_number().over(month_window))
        .join(broadcast(offsets), offset_keys, "left")
        .withColumn("line_no", zeroifnull("lines_before") + col("line_in_slice"))
        .withColumn("year_to_date", year_to_date.cast(MONEY_TOTAL))
        .select(
            "worker_id",
            "job_id",
            "job_date",
            "wage",
            "line_no",
            "year_to_date",
            "month",
        )
        .hint("rebalance", "month")
        .checkpoint()
    )
    (
        payslips.write.partitionBy("month")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(f"{output_dir or new_scratch_dir(spark)}/payslips.parquet")
    )
    return payslips.drop("month")


def annual_tax_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum net pay, gross pay and tax per worker and year. Gross pay is computed per month."""
    paths = resolve_table_paths(spark, input_dir)
    monthly_wage = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )

    return (
        monthly_wage.dropna(subset=["worker_id", "pay_year"])
        .groupBy("worker_id", "pay_year")
        .agg(
            count("wage_month").alias("paid_months"),
            F.sum("wage_month").cast(MONEY_TOTAL).alias("net_total"),
            F.sum(gross_pay("wage_month")).cast(MONEY_TOTAL).alias("gross_total"),
        )
        .withColumn(
            "tax_total", (col("gross_total") - col("net_total")).cast(MONEY_TOTAL)
        )
    )
