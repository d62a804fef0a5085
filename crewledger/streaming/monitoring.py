"""Streaming jobs that maintain aggregate and alert tables for wages and job requests.

Each job reads one table in ``input_dir`` as a file stream, processes the available data, and
stops. When rerun with the same ``output_dir``, it resumes from its checkpoint there, even on a
newer ledger version. Each wage is counted once, as inserted; updates and deletes are ignored.

Late data is always accepted, so no watermark could evict rows from a state store. State is instead
kept in tables partitioned by micro-batch. Each batch recomputes only the affected aggregates and
then refreshes the small table of current results. It reads state only from earlier batches, so
retrying it after a failure is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    hour,
    lag,
    lit,
    lower,
    make_timestamp_ntz,
    month,
    trunc,
    window,
    year,
)
from pyspark.sql.types import StructType

from crewledger.functions.rules import gross_pay, month_number
from crewledger.sources import schemas
from crewledger.sources.schemas import MONEY_TOTAL
from crewledger.sources.versions import (
    get_stream_source_glob,
    ensure_checkpoint_dir,
    get_latest_version,
    new_version,
    read_accumulated_table,
    new_scratch_dir,
    resolve_table_paths,
)


def stream_open_month_pay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain running net and gross pay totals per worker for each open month.

    Each batch adds its wages to the previous batch's totals in ``totals_by_batch`` and publishes
    the result as a new version of ``open_month_pay``. Closed months are removed from that table
    even if no new wages have arrived. Returns the latest version.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    by_batch_path = f"{output_dir}/totals_by_batch.parquet"
    totals_schema = StructType.fromDDL(
        "worker_id long, month_start date, wage_rows long, "
        "net_wage decimal(18,2), gross_wage decimal(18,2)"
    )

    # To avoid join skew, filter out closed months after aggregating to one row per worker-month.
    monthly_wages = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )
    closed_months = monthly_wages.select(
        col("worker_id").alias("payee"),
        "pay_year",
        month_number("pay_month").alias("month_no"),
    ).distinct()
    is_closed = (
        (col("worker_id") == col("payee"))
        & (year("month_start") == col("pay_year"))
        & (month("month_start") == col("month_no"))
    )

    def publish_totals(batch_id: int) -> None:
        totals = read_accumulated_table(
            spark, f"{by_batch_path}/batch_id={batch_id}", totals_schema
        )
        with new_version(spark, output_dir) as version:
            open_totals = totals.join(closed_months, is_closed, "left_anti")
            open_totals.write.parquet(f"{version}/open_month_pay.parquet")

    def process_batch(wages: DataFrame, batch_id: int) -> None:
        jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
        job_months = jobs.filter(col("job_date").isNotNull()).select(
            col("id").alias("job_id"), trunc("job_date", "month").alias("month_start")
        )
        new_wages = wages.join(job_months, "job_id").select(
            "worker_id", "month_start", lit(1), "wage"
        )
        previous_totals = read_accumulated_table(
            spark, f"{by_batch_path}/batch_id={batch_id - 1}", totals_schema
        )
        (
            previous_totals.drop("gross_wage")
            .union(new_wages)
            .groupBy("worker_id", "month_start")
            .agg(
                F.sum("wage_rows").alias("wage_rows"),
                F.sum("net_wage").cast(MONEY_TOTAL).alias("net_wage"),
            )
            .join(closed_months, is_closed, "left_anti")
            .withColumn("gross_wage", gross_pay("net_wage"))
            .write.mode("overwrite")
            .parquet(f"{by_batch_path}/batch_id={batch_id}")
        )
        publish_totals(batch_id)

    query = (
        spark.readStream.schema(schemas.WAGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "wages", output_dir))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    if not any(progress.numInputRows for progress in query.recentProgress):
        batches = read_accumulated_table(
            spark, by_batch_path, StructType([*totals_schema, schemas.BATCH_ID])
        )
        publish_totals(batches.agg(F.max("batch_id")).first()[0] or 0)
    version = get_latest_version(spark, output_dir)
    return spark.read.schema(totals_schema).parquet(f"{version}/open_month_pay.parquet")


def stream_late_wages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Emit an alert for each wage recorded after its month was closed for that worker.

    Appends to ``late_wage_alerts`` using Spark's exactly-once file sink and returns all alerts.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    alerts_path = f"{output_dir}/late_wage_alerts.parquet"
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    monthly_wages = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )
    wages = (
        spark.readStream.schema(schemas.WAGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "wages", output_dir))
    )

    job_months = jobs.select(
        col("id").alias("job_id"),
        year("job_date").alias("pay_year"),
        month("job_date").alias("month_no"),
    )
    closed_months = monthly_wages.groupBy(
        "worker_id", "pay_year", month_number("pay_month").alias("month_no")
    ).agg(F.min("created_at").alias("closed_at"))
    # The rebalance hint adds a separate shuffle for the join, so AQE can split skewed worker keys.
    alerts = (
        wages.join(job_months, "job_id")
        .join(closed_months.hint("rebalance"), ["worker_id", "pay_year", "month_no"])
        .filter(col("created_at") > col("closed_at"))
        .withColumn("days_late", datediff("created_at", "closed_at"))
        .withColumnRenamed("id", "wage_id")
        .select("wage_id", "worker_id", "job_id", "wage", "closed_at", "days_late")
    )

    (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(alerts_path)
        .awaitTermination()
    )
    return read_accumulated_table(spark, alerts_path, alerts.schema)


def stream_request_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Count deliveries, distinct requests, and back-dated and undated jobs by hour received.

    Each batch appends its new request IDs to ``seen_requests`` for deduplication across batches,
    adds its counts to the totals in ``volume_by_batch``, and publishes a new version of
    ``hourly_volume``. Returns the latest version.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    by_batch_path = f"{output_dir}/volume_by_batch.parquet"
    seen_path = f"{output_dir}/seen_requests.parquet"
    volume_schema = StructType.fromDDL(
        "hour_start timestamp_ntz, deliveries long, requests long, back_dated long, undated long"
    )
    ensure_checkpoint_dir(spark)

    # Build the timestamp from its parts, because date_trunc converts via the session time zone.
    time_parts = [extract("received_at") for extract in (year, month, dayofmonth, hour)]
    hour_start = make_timestamp_ntz(*time_parts, lit(0), lit(0))
    deliveries = (
        spark.readStream.schema(schemas.JOB_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "job_requests", output_dir))
        .select(
            "request_id",
            "job_date",
            hour_start.alias("hour_start"),
            trunc(col("received_at").cast("date"), "month").alias("month"),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Semi-join the seen IDs against the batch first, so a small batch can be broadcast.
        request_ids = batch.select("request_id")
        seen_ids = read_accumulated_table(
            spark, seen_path, request_ids.schema, before_batch=batch_id
        )
        duplicate_ids = seen_ids.join(request_ids, "request_id", "left_semi")
        batch_requests = (
            batch.groupBy(*deliveries.columns)
            .agg(count("*").alias("deliveries"))
            .join(duplicate_ids.withColumn("is_known", lit(True)), "request_id", "left")
            .checkpoint()
        )
        is_new = col("is_known").isNull()
        new_ids = batch_requests.filter(is_new).select("request_id")
        new_ids.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")

        batch_counts = batch_requests.groupBy("hour_start").agg(
            F.sum("deliveries"),
            count_if(is_new),
            count_if(is_new & (col("job_date") < col("month"))),
            count_if(is_new & col("job_date").isNull()),
        )
        (
            read_accumulated_table(
                spark, f"{by_batch_path}/batch_id={batch_id - 1}", volume_schema
            )
            .union(batch_counts)
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in volume_schema.names[1:]])
            .write.mode("overwrite")
            .parquet(f"{by_batch_path}/batch_id={batch_id}")
        )
        volume = spark.read.schema(volume_schema).parquet(
            f"{by_batch_path}/batch_id={batch_id}"
        )
        with new_version(spark, output_dir) as version:
            volume.write.parquet(f"{version}/hourly_volume.parquet")

    (
        deliveries.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    version = get_latest_version(spark, output_dir) or output_dir
    return read_accumulated_table(
        spark, f"{version}/hourly_volume.parquet", volume_schema
    )


def stream_resubmissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
    gap_minutes: int = 30,
) -> DataFrame:
    """Detect bursts of repeated submissions for the same job.

    Requests are sessionized by job date, address and job type, with an inactivity gap of
    ``gap_minutes``. A late request can merge two bursts, so the bursts for each job in a batch are
    recomputed from ``seen_submissions`` and appended to ``bursts_by_batch``. Updates and returns
    the ``bursts`` table, which is partitioned by job month.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    bursts_path = f"{output_dir}/bursts.parquet"
    by_batch_path = f"{output_dir}/bursts_by_batch.parquet"
    seen_path = f"{output_dir}/seen_submissions.parquet"
    bursts_schema = StructType.fromDDL(
        "first_request_id long, job_date date, site string, type_name string, "
        "first_at timestamp_ntz, last_at timestamp_ntz, requests long"
    )

    submissions = (
        spark.readStream.schema(schemas.JOB_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "job_requests", output_dir))
        .dropna(subset=["job_date", "address", "type_name"])
        .select(
            "request_id",
            "received_at",
            trunc("job_date", "month").alias("month"),
            "job_date",
            lower("address").alias("site"),
            lower("type_name").alias("type_name"),
        )
    )

    # A job's requests in one gap-sized tumbling window always share a burst. Pre-aggregating them
    # bounds the window partition size by the time range, even for a heavily skewed job key.
    job_key = ["month", "job_date", "site", "type_name"]
    time_bucket = window("received_at", f"{gap_minutes} minutes")
    job_window = Window.partitionBy(*job_key).orderBy("first_at")
    burst_cutoff = lag("last_at").over(job_window) + lit(timedelta(minutes=gap_minutes))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        affected_jobs = batch.select(*job_key).distinct().hint("rebalance")
        bursts = (
            read_accumulated_table(
                spark, seen_path, batch.schema, before_batch=batch_id
            )
            .join(affected_jobs, job_key, "left_semi")
            .unionByName(batch)
            .distinct()
            .groupBy(*job_key, time_bucket)
            .agg(
                F.min("request_id").alias("first_request_id"),
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("*").alias("requests"),
            )
            .withColumn("starts_burst", col("first_at") > burst_cutoff)
            .withColumn("burst", count_if("starts_burst").over(job_window))
            .groupBy(*job_key, "burst")
            .agg(
                F.min("first_request_id").alias("first_request_id"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("requests").alias("requests"),
            )
            .filter(col("requests") >= 2)
            .select(*bursts_schema.names, "month")
        )
        bursts.write.mode("overwrite").parquet(f"{by_batch_path}/batch_id={batch_id}")

        # Overwrite only the month partitions with changed bursts, using the latest batch for each
        # job.
        burst_history = read_accumulated_table(
            spark, by_batch_path, StructType([*bursts.schema, schemas.BATCH_ID])
        )
        affected_months = (
            burst_history.filter(col("batch_id") == batch_id).select("month").distinct()
        )
        (
            burst_history.join(affected_months, "month", "left_semi")
            .withColumn(
                "last_batch", F.max("batch_id").over(Window.partitionBy(*job_key))
            )
            .filter(col("batch_id") == col("last_batch"))
            .select(*bursts.columns)
            .hint("rebalance", "month")
            .write.partitionBy("month")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(bursts_path)
        )

    (
        submissions.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_accumulated_table(spark, bursts_path, bursts_schema).select(
        *bursts_schema.names
    )
