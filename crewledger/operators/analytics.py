"""Exact and approximate management reports on revenue, receivables, materials, sites and earnings.

Most reports group by a low-cardinality key, such as month or job type. Rows are always
pre-aggregated, so window functions process one row per distinct value rather than one per job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    last,
    lit,
    lower,
    month,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from crewledger.functions.rules import CAMERA_WORK, MOUNT, RECORDER_WORK, total_length
from crewledger.sources import schemas
from crewledger.sources.schemas import LENGTH_COLUMNS, MONEY, MONEY_TOTAL
from crewledger.sources.versions import resolve_table_paths

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The rank error of an approximate quantile is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
# This many counters keep the error of an estimated count well under 0.1% of all rows.
FREQUENT_ITEM_COUNTERS = 10_000


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report booked and collected revenue by year, month and job type, with subtotals.

    ``depth`` is the number of grouping columns in use, distinguishing subtotals from undated jobs.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])

    job_costs = costs.groupBy("job_id").agg(F.sum("job_cost").alias("job_cost"))
    rollup_cols = ["job_year", "job_month", "type_id"]
    base_totals = (
        jobs.withColumnRenamed("id", "job_id")
        .join(job_costs, "job_id", "left")
        .withColumns({"job_year": year("job_date"), "job_month": month("job_date")})
        .groupBy(*rollup_cols)
        .agg(
            count("*").alias("job_count"),
            count_if(col("job_cost").isNull()).alias("unpriced_jobs"),
            F.sum("job_cost").alias("booked"),
            F.sum(when(col("is_paid"), col("job_cost"))).alias("collected"),
        )
    )
    depth = len(rollup_cols) - sum(grouping(name) for name in rollup_cols)
    return (
        base_totals.rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.sum("job_count").alias("job_count"),
            F.sum("unpriced_jobs").alias("unpriced_jobs"),
            zeroifnull(F.sum("booked")).cast(MONEY_TOTAL).alias("booked"),
            zeroifnull(F.sum("collected")).cast(MONEY_TOTAL).alias("collected"),
        )
        .select(
            "depth", *rollup_cols, "job_count", "unpriced_jobs", "booked", "collected"
        )
    )


def unpaid_jobs_aging(
    spark: SparkSession, input_dir: str, report_day: date = date(2022, 7, 1)
) -> DataFrame:
    """Report amounts due and booked wages for jobs not marked as paid, by job type and age band."""
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])

    age_days = datediff(lit(report_day), "job_date")
    age_band = (
        when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .when(age_days > 90, "over 90")
        .otherwise("undated")
    )
    job_costs = costs.groupBy("job_id").agg(F.sum("job_cost").alias("job_cost"))
    job_wages = wages.groupBy("job_id").agg(F.sum("wage").alias("job_wages"))
    return (
        jobs.filter(~col("is_paid").eqNullSafe(True))
        .select(col("id").alias("job_id"), "type_id", age_band.alias("age_band"))
        .join(job_costs, "job_id", "left")
        .join(job_wages, "job_id", "left")
        .groupBy("type_id", "age_band")
        .agg(
            count("*").alias("job_count"),
            count_if(col("job_cost").isNull()).alias("unpriced_jobs"),
            zeroifnull(F.sum("job_cost")).cast(MONEY_TOTAL).alias("amount_due"),
            zeroifnull(F.sum("job_wages")).cast(MONEY_TOTAL).alias("wages_booked"),
        )
    )


def material_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly usage of each material and the change from the previous calendar month."""
    paths = resolve_table_paths(spark, input_dir)
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

    material_cols = [*LENGTH_COLUMNS, "camera"]
    usage_aggs = [
        struct(
            zeroifnull(F.sum(name)).alias("quantity"),
            count_if(col(name) > 0).alias("jobs_using"),
            count_if(col(name).isNull()).alias("unknown_rows"),
        ).alias(name)
        for name in material_cols
    ]
    job_months = jobs.filter(col("job_date").isNotNull()).select(
        col("id").alias("job_id"), trunc("job_date", "month").alias("month_start")
    )
    month_window = Window.partitionBy("material").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    change = when(is_consecutive, col("quantity") - lag("quantity").over(month_window))
    return (
        expendables.join(job_months, "job_id")
        .groupBy("month_start")
        .agg(*usage_aggs)
        .unpivot("month_start", material_cols, "material", "usage")
        .select("month_start", "material", "usage.*")
        .withColumn("quantity_change", change)
    )


def material_outliers(
    spark: SparkSession, input_dir: str, min_peers: int = 8
) -> DataFrame:
    """Flag jobs with unusually high cable usage, which may indicate data entry errors or waste.

    Peer groups share a job type and camera count. Outliers are more than three interquartile ranges
    above the upper quartile. Exact quartiles are computed from a histogram of whole metres, which
    stays small regardless of the peer group's size.
    """
    paths = resolve_table_paths(spark, input_dir)
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

    peer_keys = ["type_id", "camera"]
    cable_usage = (
        expendables.withColumn("total_length", total_length().cast("int"))
        .filter((col("total_length") > 0) & col("camera").isNotNull())
        .join(jobs.select(col("id").alias("job_id"), "type_id"), "job_id")
        .select("job_id", "type_id", col("camera").cast("int"), "total_length")
    )
    peer_window = Window.partitionBy(*peer_keys)
    rank = col("rank")
    peer_count = col("peer_count")
    length = col("total_length")
    quartiles = (
        cable_usage.groupBy(*peer_keys, "total_length")
        .count()
        .withColumn("rank", F.sum("count").over(peer_window.orderBy("total_length")))
        .withColumn("peer_count", F.sum("count").over(peer_window))
        .filter(peer_count >= min_peers)
        .groupBy(*peer_keys, "peer_count")
        .agg(
            F.min(when(4 * rank >= peer_count, length)).alias("q1"),
            F.min(when(4 * rank >= 3 * peer_count, length)).alias("q3"),
        )
    )
    # The rebalance hint puts the quartiles in a separate stage, so AQE knows their size and can
    # either broadcast them or split skewed peer groups.
    return (
        cable_usage.join(quartiles.hint("rebalance"), peer_keys)
        .filter(length > col("q3") + 3 * (col("q3") - col("q1")))
        .select(*cable_usage.columns, "peer_count", "q1", "q3")
    )


def site_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate jobs by address. An address with multiple jobs is ambiguous for corrections."""
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])

    job_costs = costs.groupBy("job_id").agg(F.sum("job_cost").alias("job_cost"))
    latest_job = F.max(struct("job_date", "job_id", "type_id"))
    return (
        jobs.filter(col("address").isNotNull())
        .withColumnRenamed("id", "job_id")
        .join(job_costs, "job_id", "left")
        .groupBy(lower("address").alias("site"))
        .agg(
            count("*").alias("job_count"),
            F.min("job_date").alias("first_date"),
            F.max("job_date").alias("last_date"),
            latest_job["job_id"].alias("last_job_id"),
            latest_job["type_id"].alias("last_type_id"),
            F.sum("job_cost").cast(MONEY_TOTAL).alias("total_cost"),
            count_if(~col("is_paid").eqNullSafe(True)).alias("unpaid_jobs"),
        )
    )


def callbacks_after_mount(
    spark: SparkSession, input_dir: str, within_days: int = 30
) -> DataFrame:
    """Measure how often each worker's installations needed a repair within ``within_days`` days.

    A repair is attributed to the latest mount at the same address on an earlier day.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    valid_jobs = jobs.dropna(subset=["job_date", "address"])
    is_mount = col("type_id") == MOUNT
    is_repair = col("type_id").isin(CAMERA_WORK, RECORDER_WORK)

    # Pre-aggregate by site and day so window partitions are bounded by days, not by job count.
    site_days = (
        valid_jobs.filter(is_mount | is_repair)
        .groupBy(lower("address").alias("site"), "job_date")
        .agg(
            F.max(when(is_mount, col("id"))).alias("mount_id"),
            count_if(is_repair).alias("repairs"),
        )
    )
    lookback_window = (
        Window.partitionBy("site")
        .orderBy("job_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mount = when(col("mount_id").isNotNull(), struct("job_date", "mount_id"))
    callbacks = (
        site_days.withColumn(
            "mount", last(mount, ignorenulls=True).over(lookback_window)
        )
        .filter(
            (col("repairs") > 0)
            & (datediff("job_date", "mount.job_date") <= within_days)
        )
        .groupBy(col("mount.mount_id").alias("job"))
        .agg(F.sum("repairs").alias("callbacks"))
    )
    mounts = (
        valid_jobs.filter(is_mount)
        .withColumnRenamed("id", "job")
        .join(callbacks, "job", "left")
    )
    crews = executants.select("job", "worker").distinct()
    # The rebalance hint gives the join a separate shuffle, so AQE can handle skew from large crews.
    return (
        crews.join(mounts.hint("rebalance"), "job")
        .groupBy(col("worker").alias("worker_id"))
        .agg(
            count("*").alias("mounts"),
            count("callbacks").alias("mounts_called_back"),
            zeroifnull(F.sum("callbacks")).alias("callbacks"),
        )
        .withColumn("callback_rate", col("mounts_called_back") / col("mounts"))
    )


def top_earners(spark: SparkSession, input_dir: str, places: int = 10) -> DataFrame:
    """Rank the highest-paid workers in each quarter. Ties share a rank and are all included."""
    paths = resolve_table_paths(spark, input_dir)
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    job_quarters = jobs.filter(col("job_date").isNotNull()).select(
        col("id").alias("job_id"), trunc("job_date", "quarter").alias("quarter_start")
    )
    worker_names = workers.select(
        col("id").alias("worker_id"),
        concat_ws(" ", "first_name", "surname").alias("worker_name"),
    )
    earnings = (
        wages.filter(col("wage").isNotNull())
        .join(job_quarters, "job_id")
        .groupBy("quarter_start", "worker_id")
        .agg(F.sum("wage").cast(MONEY_TOTAL).alias("earned"))
        .join(worker_names, "worker_id")
    )
    totals = earnings.groupBy("quarter_start").agg(
        F.sum("earned").cast("double").alias("total")
    )

    # Spark also applies the rank filter before the shuffle, so each quarter's task receives only
    # the top-ranked rows from each partition.
    rank_window = Window.partitionBy("quarter_start").orderBy(desc("earned"))
    return (
        earnings.withColumn("pay_rank", F.rank().over(rank_window))
        .filter(col("pay_rank") <= places)
        .join(totals, "quarter_start")
        .withColumn("pay_share", try_divide(col("earned").cast("double"), "total"))
        .select(
            "quarter_start",
            "worker_id",
            "worker_name",
            "earned",
            "pay_rank",
            "pay_share",
        )
    )


def approx_sites_and_workers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of sites and active workers per month, per year and overall.

    Builds two HyperLogLog sketches per month and merges them for the yearly and overall counts,
    which avoids rescanning the tables.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    job_months = jobs.filter(col("job_date").isNotNull()).select(
        col("id").alias("job"), trunc("job_date", "month").alias("month"), "address"
    )
    site_sketches = job_months.groupBy("month").agg(
        count("*").alias("jobs"),
        hll_sketch_agg(lower("address"), HLL_LOG_REGISTERS).alias("sites"),
    )
    worker_sketches = (
        executants.join(job_months, "job")
        .groupBy("month")
        .agg(hll_sketch_agg("worker", HLL_LOG_REGISTERS).alias("staff"))
    )
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        site_sketches.unionByName(worker_sketches, allowMissingColumns=True)
        .withColumn("period_label", explode(array(*periods)))
        .groupBy("period_label")
        .agg(
            F.sum("jobs").alias("job_count"),
            hll_sketch_estimate(hll_union_agg("sites", True)).alias("site_count"),
            hll_sketch_estimate(hll_union_agg("staff", True)).alias("worker_count"),
        )
    )


def approx_wage_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th wage percentiles by job type and year."""
    paths = resolve_table_paths(spark, input_dir)
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

    job_groups = jobs.select(
        col("id").alias("job_id"), "type_id", year("job_date").alias("job_year")
    )
    quantiles = percentile_approx("wage", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        wages.filter(col("wage").isNotNull())
        .join(job_groups, "job_id")
        .groupBy("type_id", "job_year")
        .agg(
            count("*").alias("wage_count"),
            quantiles[0].cast(MONEY).alias("p50"),
            quantiles[1].cast(MONEY).alias("p90"),
            quantiles[2].cast(MONEY).alias("p99"),
        )
    )


def approx_busiest_workers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find workers with at least 1% of a year's assignments and estimate their counts.

    Uses a fixed-size frequent-items sketch instead of one counter per worker. The threshold is
    slightly below 1% so that estimation error cannot cause false negatives.
    """
    paths = resolve_table_paths(spark, input_dir)
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

    threshold = 0.009
    # Upper bound on the number of workers that can reach the threshold, allowing for sketch error.
    top_k = 125
    job_years = jobs.filter(col("job_date").isNotNull()).select(
        col("id").alias("job"), year("job_date").alias("job_year")
    )
    top_workers = call_function(
        "approx_top_k", col("worker"), lit(top_k), lit(FREQUENT_ITEM_COUNTERS)
    )
    return (
        executants.join(job_years, "job")
        .groupBy("job_year")
        .agg(top_workers.alias("busiest"), count("*").alias("year_assignments"))
        .select("job_year", inline("busiest"), "year_assignments")
        .withColumnsRenamed({"item": "worker_id", "count": "assignments"})
        .filter(col("assignments") >= threshold * col("year_assignments"))
    )
