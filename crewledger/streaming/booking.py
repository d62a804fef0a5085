"""Streaming ingestion of costs, wages, new jobs, monthly payroll and corrections.

Each job reads one table of ``input_dir`` as a file stream, processes the available data, and
stops. When restarted with the same ``output_dir``, it resumes from its checkpoint there. It can
resume on a newer ledger version: it then receives only newly inserted rows, never updates.

A micro-batch applies the batch jobs' rules against the current state of the other tables.
It writes to a ``batch_id=<n>`` partition of each output table and reads only earlier partitions,
so retries are idempotent: a batch overwrites its own rows without data loss or duplicates.

Stored tables are filtered by the batch on read, which keeps shuffles and writes small for small
batches. Each batch persists its last assigned ids for the next, so while a stream is in use,
no other writer may insert into the tables that it appends to.

There are no watermarks. Backdated jobs and late duplicates are normal in this business, so
deduplication relies on the output tables rather than on streaming state that would have to expire.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    lit,
    localtimestamp,
    lower,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crewledger.functions.rules import gross_pay
from crewledger.functions.sequences import add_row_numbers
from crewledger.functions.validation import (
    CONSTRAINT_VIOLATED,
    NO_ERROR,
    NO_SUCH_ROW,
    first_validation_error,
)
from crewledger.operators import corrections, costing, intake, payroll
from crewledger.sources import schemas
from crewledger.sources.layout import read_jobs_by_site
from crewledger.sources.schemas import LEDGER_TABLES, MONEY
from crewledger.sources.versions import (
    TablePaths,
    get_stream_source_glob,
    get_max_ids,
    read_accumulated_table,
    new_scratch_dir,
    resolve_table_paths,
)

# Metadata columns that ``stream_corrections`` stores with each corrected row.
CORRECTION_METADATA = StructType(
    [StructField("seq", LongType()), StructField("old_amount", MONEY)]
)


def get_last_ids_before_batch(
    batch_id: int, output_dir: str, books: TablePaths, *tables: str
) -> dict[str, int]:
    """Return each table's last id from the previous batch's ``last_ids``, or the ledger for batch 0.

    If a newer ledger version has a greater high-water mark, that is used instead.
    """
    if batch_id == 0:
        return books.last_ids(*tables)
    path = f"{output_dir}/last_ids.parquet/batch_id={batch_id - 1}"
    schema = StructType([StructField(name, LongType()) for name in tables])
    previous_ids = books.spark.read.schema(schema).parquet(path).first()
    return {name: max(previous_ids[name], books.marks.get(name, 0)) for name in tables}


def stream_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Price each incoming materials row using the rates in effect at processing time.

    Appends to a new ``costs`` table, or to ``refused_expendables`` if the job is unknown.
    Returns all costs written so far.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)

    def process_batch(materials_df: DataFrame, batch_id: int) -> None:
        jobs_df = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
        job_types_df = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])

        # A cost reuses the id of its materials row, so ids do not depend on batch boundaries.
        costs_df = costing.price_materials(materials_df, jobs_df, job_types_df).select(
            *schemas.COSTS.names
        )
        costs_path = f"{output_dir}/costs.parquet/batch_id={batch_id}"
        costs_df.write.mode("overwrite").parquet(costs_path)

        priced_df = spark.read.schema(schemas.COSTS).parquet(costs_path)
        unmatched_df = materials_df.join(priced_df, "id", "left_anti")
        rejected_df = unmatched_df.withColumn("error_code", lit(CONSTRAINT_VIOLATED))
        rejected_df.write.mode("overwrite").parquet(
            f"{output_dir}/refused_expendables.parquet/batch_id={batch_id}"
        )

    (
        spark.readStream.schema(schemas.EXPENDABLES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "expendables", output_dir))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    costs_df = read_accumulated_table(
        spark, f"{output_dir}/costs.parquet", schemas.COSTS
    )
    return costs_df.select("job_id", "job_cost")


def stream_wages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Split each incoming cost among the job's current crew, skipping jobs with stored wages.

    Appends to a ``wages`` table, continuing the existing id sequence, and returns its rows.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    wages_path = f"{output_dir}/wages.parquet"

    def process_batch(costs_df: DataFrame, batch_id: int) -> None:
        crews_df = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
        existing_wages_df = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
        last_wage_id = get_last_ids_before_batch(batch_id, output_dir, paths, "wages")[
            "wages"
        ]

        # Semi-join the large table with the batch first, so that a small batch can be broadcast.
        jobs_with_wages_df = (
            existing_wages_df.join(costs_df, "job_id", "left_semi")
            .select("job_id")
            .distinct()
        )
        pending_costs_df = costs_df.join(jobs_with_wages_df, "job_id", "left_anti")
        shares_df = costing.split_costs(pending_costs_df, crews_df).select(
            "worker_id", "job_id", "wage"
        )
        wages_df = (
            add_row_numbers(shares_df, "id", after=last_wage_id)
            .withColumns(
                {"created_at": localtimestamp(), "updated_at": localtimestamp()}
            )
            .select(*schemas.WAGES.names)
        )
        wages_df.write.mode("overwrite").parquet(f"{wages_path}/batch_id={batch_id}")
        last_ids_df = wages_df.agg((count("*") + last_wage_id).alias("wages"))
        last_ids_df.write.mode("overwrite").parquet(
            f"{output_dir}/last_ids.parquet/batch_id={batch_id}"
        )

    (
        spark.readStream.schema(schemas.COSTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "costs", output_dir))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_accumulated_table(spark, wages_path, schemas.WAGES).select(
        "job_id", "worker_id", "wage"
    )


def stream_job_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Register incoming job requests, deduplicating them regardless of how late they arrive.

    Appends to the five job tables, continuing their existing id sequences, and to
    ``refused_job_requests`` and ``logs``. Returns the number of accepted and rejected requests per
    job date and job type.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    rejected_schema = StructType(
        [
            *schemas.JOB_REQUESTS,
            StructField("type_id", LongType()),
            StructField("error_code", StringType()),
            StructField("error_text", StringType()),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job_types_df = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
        workers_df = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
        logs_df = (
            spark.read.schema(schemas.LOGS)
            .parquet(*paths["logs"])
            .filter(col("table_name") == intake.JOB_LOG_LABEL)
            .union(
                read_accumulated_table(
                    spark, f"{output_dir}/logs.parquet", schemas.LOGS, batch_id
                )
            )
        )
        ingested_jobs_df = read_accumulated_table(
            spark, f"{output_dir}/jobs.parquet", schemas.JOBS, batch_id
        )
        jobs_df = read_jobs_by_site(paths, batch_df).unionByName(ingested_jobs_df)
        last_ids = get_last_ids_before_batch(
            batch_id, output_dir, paths, *intake.JOB_TABLES
        )

        # Semi-join the large log with the batch first, so that a small batch can be broadcast.
        processed_df = logs_df.join(
            batch_df.select("request_id").distinct(), "request_id", "left_semi"
        )
        pending_df = batch_df.join(processed_df, "request_id", "left_anti")
        validated_df = intake.judge_job_requests(
            pending_df, job_types_df, workers_df, jobs_df, last_ids["jobs"]
        )
        validated_df = validated_df.checkpoint()

        now = datetime.now()
        rejected_df = validated_df.filter(col("error_code") != NO_ERROR).select(
            *rejected_schema.names
        )
        output_dfs = intake.build_new_job_rows(validated_df, last_ids, now)
        last_id_columns = [
            lit(max(last_id, last_ids[name])).cast("long").alias(name)
            for name, last_id in get_max_ids(output_dfs).items()
        ]
        output_dfs |= {
            "last_ids": spark.range(1, numPartitions=1).select(last_id_columns),
            "refused_job_requests": rejected_df,
            # Write the log last, so that a logged batch is complete in every table.
            "logs": intake.build_job_log_entries(validated_df, now),
        }
        for name, df in output_dfs.items():
            df.write.mode("overwrite").parquet(
                f"{output_dir}/{name}.parquet/batch_id={batch_id}"
            )

    (
        spark.readStream.schema(schemas.JOB_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "job_requests", output_dir))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    jobs_df = read_accumulated_table(spark, f"{output_dir}/jobs.parquet", schemas.JOBS)
    rejected_df = read_accumulated_table(
        spark, f"{output_dir}/refused_job_requests.parquet", rejected_schema
    )
    return (
        jobs_df.select("job_date", "type_id", lit(True).alias("is_accepted"))
        .union(rejected_df.select("job_date", "type_id", lit(False)))
        .groupBy("job_date", "type_id")
        .agg(
            count_if("is_accepted").alias("accepted"),
            count_if(~col("is_accepted")).alias("rejected"),
        )
    )


def stream_payroll(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Process incoming payroll requests, closing each month at most once per worker.

    Only entries with a worker, a year and a month are stored, since entries with an incomplete key
    cannot be deduplicated. Appends to a copy of ``monthly_wage`` and to ``refused_payroll_entries``,
    and returns the months closed so far.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    monthly_wage_path = f"{output_dir}/monthly_wage.parquet"
    existing_df = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )
    existing_df = existing_df.withColumn("wage_for_bill", gross_pay("wage_month"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            existing_df.write.mode("overwrite").parquet(
                f"{monthly_wage_path}/batch_id=-1"
            )
        closed_months_df = read_accumulated_table(
            spark, monthly_wage_path, schemas.MONTHLY_WAGE, before_batch=batch_id
        )
        workers_df = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
        wages_df = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
        jobs_df = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])

        is_period_missing = col("pay_year").isNull() | col("pay_month").isNull()
        null_checks = [
            (col("pos").isNull(), NO_SUCH_ROW, "the request lists nobody"),
            (
                is_period_missing,
                CONSTRAINT_VIOLATED,
                "the year or the month is missing",
            ),
            (col("worker_id").isNull(), NO_SUCH_ROW, "the name matches nobody"),
        ]
        is_valid = col("error_code") == NO_ERROR
        entries_df = (
            payroll.judge_payroll_requests(batch_df, workers_df, closed_months_df)
            .withColumns(first_validation_error(null_checks, judged=True))
            .withColumn("is_stored", is_valid)
        )
        last_id = max(
            closed_months_df.agg(F.max("id")).first()[0] or 0,
            paths.marks.get("monthly_wage", 0),
        )
        entries_df = payroll.assign_payroll_ids(entries_df, last_id)

        accepted_df = entries_df.filter(is_valid).withColumn(
            "pay_month", lower("pay_month")
        )
        monthly_wage_df = payroll.close_months(
            accepted_df, wages_df, jobs_df, datetime.now()
        ).select(*existing_df.columns)
        monthly_wage_df.write.mode("overwrite").parquet(
            f"{monthly_wage_path}/batch_id={batch_id}"
        )
        entries_df.filter(~is_valid).drop("id", "is_stored").write.mode(
            "overwrite"
        ).parquet(f"{output_dir}/refused_payroll_entries.parquet/batch_id={batch_id}")

    (
        spark.readStream.schema(schemas.PAYROLL_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "payroll_requests", output_dir))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        read_accumulated_table(
            spark,
            monthly_wage_path,
            StructType([*existing_df.schema, schemas.BATCH_ID]),
        )
        .filter(col("batch_id") >= 0)
        .select("worker_id", "pay_year", "pay_month", "wage_month", "wage_for_bill")
    )


def stream_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Apply corrections to copies of ``costs`` and ``wages``, tolerating late and duplicate events.

    The stored rows are copied once. Each batch then appends only the rows it corrects, each with its
    ``seq``, and ``read_corrected_table`` selects the version with the highest ``seq``, so a batch
    never reads earlier batches. Use a new output directory whenever the stored costs or wages change.

    Also appends to ``matched_corrections`` and ``refused_corrections``. Returns every corrected
    row with its old and new amounts.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    costs_df = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages_df = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        jobs_df = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
        workers_df = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
        if batch_id == 0:
            costs_df.write.mode("overwrite").parquet(
                f"{output_dir}/costs.parquet/batch_id=-1"
            )
            wages_df.write.mode("overwrite").parquet(
                f"{output_dir}/wages.parquet/batch_id=-1"
            )

        # Re-read the corrections from files so Spark knows their size and can broadcast a small batch.
        matched_df = corrections.match_corrections(batch_df, jobs_df, workers_df)
        matched_path = f"{output_dir}/matched_corrections.parquet/batch_id={batch_id}"
        matched_df.write.mode("overwrite").parquet(matched_path)
        matched_df = spark.read.schema(matched_df.schema).parquet(matched_path)

        wage_join_keys = ["job_id", "worker_id"]
        amount = col("amount")
        is_unchanged = col("amount").eqNullSafe(col("wage"))
        updated_at = when(is_unchanged, col("updated_at")).otherwise(localtimestamp())
        output_dfs = {
            "costs": costs_df.join(
                corrections.winning_corrections(matched_df, "cost"), "job_id"
            )
            .withColumns({"job_cost": amount, "old_amount": col("job_cost")})
            .select(*costs_df.columns, *CORRECTION_METADATA.names),
            "wages": wages_df.join(
                corrections.winning_corrections(matched_df, "wage"), wage_join_keys
            )
            .withColumns(
                {"wage": amount, "old_amount": col("wage"), "updated_at": updated_at}
            )
            .select(*wages_df.columns, *CORRECTION_METADATA.names),
            "refused_corrections": matched_df.filter(col("error_code") != NO_ERROR),
        }
        for name, df in output_dfs.items():
            df.write.mode("overwrite").parquet(
                f"{output_dir}/{name}.parquet/batch_id={batch_id}"
            )

    (
        spark.readStream.schema(schemas.PAY_CORRECTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, "pay_corrections", output_dir))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    corrected_costs_df, corrected_wages_df = (
        read_corrected_table(spark, output_dir, name)
        .filter(col("seq").isNotNull())
        .select(lit(name), "id", "old_amount", schemas.AMOUNT_COLUMNS[name], "seq")
        for name in ("costs", "wages")
    )
    return corrected_costs_df.union(corrected_wages_df).toDF(
        "ledger_table", "row_id", "old_amount", "new_amount", "last_seq"
    )


def read_corrected_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the latest version of each ``costs`` or ``wages`` row written by ``stream_corrections``."""
    schema = StructType([*LEDGER_TABLES[table], *CORRECTION_METADATA, schemas.BATCH_ID])
    row_versions_df = read_accumulated_table(
        spark, f"{output_dir}/{table}.parquet", schema
    )
    corrected_df = (
        row_versions_df.filter(col("batch_id") >= 0)
        .drop("batch_id")
        .groupBy("id")
        # For duplicate corrections, keep the row with the earlier timestamp.
        .agg(F.min(struct(bitwise_not("seq"), struct("*").alias("row"))).alias("last"))
        .select("last.row.*")
    )
    base_df = row_versions_df.filter(col("batch_id") < 0).select(
        *LEDGER_TABLES[table].names
    )
    unchanged_df = base_df.join(corrected_df, "id", "left_anti")
    return unchanged_df.unionByName(corrected_df, allowMissingColumns=True)
