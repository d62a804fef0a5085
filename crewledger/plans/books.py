"""Ledger-wide pipelines: initial load, repair, feed processing and month-end close."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from crewledger.functions.rules import (
    DEFAULT_RUN_TIME,
    MONTH_NAMES,
    gross_pay,
    month_number,
    total_length,
)
from crewledger.functions.salting import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)
from crewledger.functions.sequences import add_row_numbers
from crewledger.functions.threads import write_tables
from crewledger.functions.validation import (
    CONSTRAINT_VIOLATED,
    LENGTH_RANGE,
    MAX_CHARACTERS,
    NO_ERROR,
    TYPE_NAMES,
    YEAR_RANGE,
    first_validation_error,
    text_length_rules,
)
from crewledger.operators import corrections, costing, intake, payroll, reports
from crewledger.sources import schemas
from crewledger.sources.layout import (
    to_storage_schema,
    read_jobs_by_site,
    read_with_file_metadata,
)
from crewledger.sources.schemas import AMOUNT_COLUMNS, LEDGER_TABLES, MONEY_TOTAL
from crewledger.sources.versions import (
    ensure_checkpoint_dir,
    get_max_ids,
    get_latest_version,
    new_version,
    read_accumulated_table,
    new_scratch_dir,
    resolve_table_paths,
)

# User-entered tables, ordered parents first. The other tables are derived from them.
ENTERED_TABLES = ["job_types", "workers", "jobs", "expendables", "executants"]


def create_and_load_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Create a ledger by loading the five user-entered tables and deriving all costs and wages.

    Rows whose parent wasn't loaded are written to ``refused_<table>``. All nine tables are
    published as a single version that replaces any previous ledger. Returns the row counts and
    monetary totals of the written tables.
    """
    paths = resolve_table_paths(spark, input_dir)
    source_tables = {
        name: spark.read.schema(LEDGER_TABLES[name]).parquet(*paths[name])
        for name in ENTERED_TABLES
    }
    source_tables["expendables"] = source_tables["expendables"].withColumn(
        "total_length", total_length().cast("int")
    )
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    ledger, rejected = {}, {}
    empty_journals = {name: [] for name in schemas.JOURNALS}
    with new_version(spark, output_dir, paths | empty_journals) as version:
        for name, df in source_tables.items():
            joined, rules = df, []
            for child, column, parent in schemas.FOREIGN_KEYS:
                if child == name:
                    parents = (
                        ledger[parent]
                        .select("id", lit(True))
                        .toDF(column, f"has_{column}")
                    )
                    joined = joined.join(parents, column, "left")
                    is_orphan = col(f"has_{column}").isNull()
                    rules.append(
                        (is_orphan, CONSTRAINT_VIOLATED, f"{column} is not in {parent}")
                    )
            if rules:
                orphans = (
                    joined.withColumns(first_validation_error(rules))
                    .filter(col("error_code") != NO_ERROR)
                    .select(*df.columns, "error_code", "error_text")
                )
                path = f"{version}/refused_{name}.parquet"
                orphans.write.parquet(path)
                # There are few orphans, so the anti join needs no second shuffle.
                rejected[name] = spark.read.schema(orphans.schema).parquet(path)
                df = df.join(rejected[name], "id", "left_anti")
            df.write.parquet(f"{version}/{name}.parquet")
            ledger[name] = spark.read.schema(df.schema).parquet(
                f"{version}/{name}.parquet"
            )

        # The ledger is new, so each cost can reuse the id of its materials row, and each wage the
        # id of its crew row.
        costs = costing.price_materials(
            ledger["expendables"], ledger["jobs"], ledger["job_types"]
        )
        costs.select(*schemas.COSTS.names).write.parquet(f"{version}/costs.parquet")
        ledger["costs"] = spark.read.schema(schemas.COSTS).parquet(
            f"{version}/costs.parquet"
        )

        shares = costing.split_costs(ledger["costs"], ledger["executants"])
        wages = shares.withColumns({"created_at": now, "updated_at": now})
        wages.select(*schemas.WAGES.names).write.parquet(f"{version}/wages.parquet")
        ledger["wages"] = spark.read.schema(schemas.WAGES).parquet(
            f"{version}/wages.parquet"
        )

        empty_months = spark.createDataFrame([], schemas.MONTHLY_WAGE)
        empty_months = empty_months.withColumn("wage_for_bill", gross_pay("wage_month"))
        empty_logs = spark.createDataFrame([], schemas.LOGS)
        for name, empty_df in {
            "monthly_wage": empty_months,
            "logs": empty_logs,
        }.items():
            empty_df.limit(0).write.parquet(f"{version}/{name}.parquet")
            ledger[name] = spark.read.schema(empty_df.schema).parquet(
                f"{version}/{name}.parquet"
            )

    totals = [
        df.agg(
            lit(name).alias("ledger_table"),
            count("*").alias("row_count"),
            lit(0).alias("refused_rows"),
            (
                F.sum(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else lit(None)
            ).alias("money"),
        )
        for name, df in ledger.items()
    ]
    for name, df in rejected.items():
        totals.append(df.agg(lit(name), lit(0), count("*"), lit(None)))
    return (
        reduce(DataFrame.union, totals)
        .groupBy("ledger_table")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("refused_rows").alias("refused_rows"),
            F.sum("money").cast(MONEY_TOTAL).alias("money_total"),
        )
    )


def repair_raw_books(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enforce all ledger constraints on the unvalidated ``raw_books`` data.

    Parent tables are processed first. A row is ``invalid`` if a value is missing or violates a
    constraint, an ``orphan`` if a foreign key resolves to no retained row, and ``merged`` if a
    retained row with a lower id has the same natural key; references to it are then remapped to
    that ``kept_id``. Publishes retained rows as the ledger, and the rest with their rejection
    reason as ``refused_<table>``. Returns each row's outcome.
    """
    raw_df = spark.read.schema(schemas.RAW_BOOKS).parquet(
        f"{input_dir}/raw_books.parquet"
    )
    scratch_dir = new_scratch_dir(spark)

    value_rules = {
        "job_types": [
            (~lower("type_name").isin(TYPE_NAMES), "type_name is not a fixed name")
        ],
        "expendables": [
            (~total_length().between(*LENGTH_RANGE), "total_length is out of range")
        ],
        "monthly_wage": [
            (~col("pay_year").between(*YEAR_RANGE), "pay_year is out of range")
        ],
    }
    outcome_columns = ["outcome", "cause", "kept_id"]
    is_kept = col("outcome") == "kept"

    validated = {}
    empty_paths = {
        name: [] for name in [*LEDGER_TABLES, *schemas.JOURNALS, *schemas.FEEDS]
    }
    with new_version(spark, output_dir, empty_paths) as version:
        for name, schema in LEDGER_TABLES.items():
            df = (
                raw_df.filter(col("ledger_table") == name)
                .select(*schema.names)
                .distinct()
            )
            required_columns = [field.name for field in schema if not field.nullable]
            rules = [
                *[
                    (col(c).isNull(), "invalid", f"{c} is missing")
                    for c in required_columns
                ],
                *[
                    (too_long, "invalid", reason)
                    for too_long, _, reason in text_length_rules(*schema.names)
                ],
                *[
                    (is_invalid, "invalid", reason)
                    for is_invalid, reason in value_rules.get(name, [])
                ],
            ]

            # Both sides of these joins come directly from a shuffle, so adaptive query execution
            # can split partitions skewed by a frequent worker id.
            remapped_keys = {}
            for child, column, parent in schemas.FOREIGN_KEYS:
                if child == name:
                    canonical_id = when(is_kept, col("id")).otherwise(col("kept_id"))
                    id_map = (
                        validated[parent]
                        .select("id", canonical_id)
                        .toDF(column, f"new_{column}")
                    )
                    df = df.join(id_map, column, "left")
                    is_orphan = col(column).isNotNull() & col(f"new_{column}").isNull()
                    rules.append(
                        (is_orphan, "orphan", f"{column} names no kept row of {parent}")
                    )
                    remapped_keys[column] = coalesce(f"new_{column}", column)

            key_columns = [
                lower(column).alias(column) if column in MAX_CHARACTERS else col(column)
                for column in schemas.NATURAL_KEYS[name]
            ]
            is_dedup_candidate = col("error_code") == NO_ERROR
            for key_column in key_columns:
                is_dedup_candidate &= key_column.isNotNull()
            df = (
                df.withColumns(first_validation_error(rules) | remapped_keys)
                .select(
                    *schema.names,
                    "error_code",
                    "error_text",
                    compute_salt("id").alias("salt"),
                )
                .withColumn("key", when(is_dedup_candidate, struct(*key_columns)))
                .checkpoint()
            )
            duplicate_keys = (
                df.filter(col("key").isNotNull())
                .groupBy("key")
                .agg(
                    F.min("id").alias("first"),
                    count("*").alias("n"),
                    aggregate_salt_mask("salt").alias("salts"),
                )
                .filter(col("n") > 1)
                .select("key", "first", explode_salt_mask("salts").alias("salt"))
            )
            is_duplicate = col("id") > col("first")
            dedup_rule = (
                is_duplicate,
                "merged",
                "a row with a lower id has the same natural key",
            )
            is_valid = col("error_code") == NO_ERROR
            df = (
                df.join(duplicate_keys, ["key", "salt"], "left")
                .withColumns(first_validation_error([dedup_rule], judged=True))
                .withColumn(
                    "outcome", when(is_valid, "kept").otherwise(col("error_code"))
                )
                .withColumn("cause", when(~is_valid, col("error_text")))
                .withColumn("kept_id", when(is_duplicate, col("first")))
                .select(*schema.names, *outcome_columns)
            )
            df.write.parquet(f"{scratch_dir}/{name}")
            validated[name] = spark.read.schema(df.schema).parquet(
                f"{scratch_dir}/{name}"
            )

            valid_df = validated[name].filter(is_kept).drop(*outcome_columns)
            if name == "expendables":
                valid_df = valid_df.withColumn(
                    "total_length", total_length().cast("int")
                )
            elif name == "monthly_wage":
                valid_df = valid_df.withColumn("wage_for_bill", gross_pay("wage_month"))
            valid_df.write.parquet(f"{version}/{name}.parquet")
            validated[name].filter(~is_kept).write.parquet(
                f"{version}/refused_{name}.parquet"
            )

        unknown_table_rows = (
            raw_df.filter(~col("ledger_table").isin(*LEDGER_TABLES))
            .distinct()
            .withColumns(
                {"outcome": lit("invalid"), "cause": lit("there is no such table")}
            )
        )
        unknown_table_rows.write.parquet(f"{version}/refused_raw_books.parquet")

    outcomes = [
        validated[name].select(lit(name), "id", "outcome", "kept_id")
        for name in validated
    ]
    outcomes.append(
        unknown_table_rows.select("ledger_table", "id", "outcome", lit(None))
    )
    return reduce(DataFrame.union, outcomes).toDF(
        "ledger_table", "row_id", "outcome", "kept_id"
    )


def month_end_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill missing job costs and wages, then close all open months for every worker.

    Publishes ``costs``, ``wages`` and ``monthly_wage`` together, leaving existing rows unchanged.
    Returns the newly closed months with the number of null wages in each.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    closed_months = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )
    now = lit(run_time.isoformat()).cast("timestamp_ntz")
    audit_columns = {"created_at": now, "updated_at": now}

    unpriced = expendables.select("job_id", "camera").join(costs, "job_id", "left_anti")
    prices = costing.price_materials(unpriced, jobs, job_types).select(
        "job_id", "job_cost"
    )
    last_cost_id = paths.last_id("costs")
    new_costs = add_row_numbers(prices, "id", after=last_cost_id).select(*costs.columns)

    unsplit = costs.union(new_costs).join(
        wages.select("job_id").distinct(), "job_id", "left_anti"
    )
    shares = costing.split_costs(unsplit, executants).select(
        "job_id", "worker_id", "wage"
    )
    last_wage_id = paths.last_id("wages")
    new_wages = add_row_numbers(shares, "id", after=last_wage_id).withColumns(
        audit_columns
    )
    all_wages = wages.unionByName(new_wages)

    join_keys = ["worker_id", "pay_year", "month_no"]
    closed_keys = closed_months.withColumn(
        "month_no", month_number("pay_month")
    ).select(*join_keys)
    open_months = (
        payroll.monthly_earnings(all_wages, jobs)
        .join(closed_keys.distinct(), join_keys, "left_anti")
        .select(
            "worker_id",
            "pay_year",
            lower(get(lit(MONTH_NAMES), col("month_no") - 1)).alias("pay_month"),
            col("earned").alias("wage_month"),
            gross_pay("earned").alias("wage_for_bill"),
            "unset_wages",
        )
    )
    last_payroll_id = paths.last_id("monthly_wage")
    new_months = add_row_numbers(open_months, "id", after=last_payroll_id)

    with new_version(spark, output_dir, paths) as version:
        new_costs.write.parquet(f"{version}/added_costs.parquet")
        new_wages.select(*wages.columns).write.parquet(f"{version}/added_wages.parquet")
        added_months = to_storage_schema(
            new_months.withColumns(audit_columns), "monthly_wage"
        )
        added_months.write.parquet(f"{version}/added_monthly_wage.parquet")
    return new_months.drop("id")


def requests_to_wage_statement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Register jobs, apply corrections, close the requested months and publish the statement.

    Each stage sees the previous stage's results: a new job can be corrected, can make an address
    ambiguous and counts towards pay. Stages only persist intermediate results, under ``stages``,
    and an interrupted run reuses its completed stages. New rows are then appended, corrected files
    are rewritten, and all nine tables are published together with the ``job_overview`` and
    ``monthly_wage_statement`` views. Returns the statement, with ``is_new`` marking the months
    closed by this run.

    With the feeds in a separate ``feeds_dir``, each run can start from the previous run's output.
    Already logged requests are skipped, as are stale or duplicate corrections.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    job_requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(
        *paths["job_requests"]
    )
    pay_corrections = spark.read.schema(schemas.PAY_CORRECTIONS).parquet(
        *paths["pay_corrections"]
    )
    payroll_requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    job_types, workers, closed_months = map(
        paths.read, ["job_types", "workers", "monthly_wage"]
    )
    logs = paths.read("logs")
    journal = paths.read("set_values")
    output_dir = output_dir or new_scratch_dir(spark)
    ensure_checkpoint_dir(spark)

    # Key stage results by a fingerprint of the input files, so that a later run on different data
    # never reuses them.
    unused_feeds = {"row_edits", "request_followups", "type_inserts"}
    input_paths = [
        path
        for name, parts in paths.items()
        if name not in unused_feeds
        for path in parts
    ]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_paths)
    )
    fingerprint = files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    )
    stages_root = f"{output_dir}/stages/{fingerprint.first()[0]}"
    last_ids = paths.last_ids(*intake.JOB_TABLES, "monthly_wage")

    if get_latest_version(spark, f"{stages_root}/intake") is None:
        processed = logs.filter(col("table_name") == intake.JOB_LOG_LABEL)
        pending = job_requests.join(processed, "request_id", "left_anti")
        jobs = read_jobs_by_site(paths, pending)
        job_results = intake.judge_job_requests(
            pending, job_types, workers, jobs, last_ids["jobs"]
        )
        with new_version(spark, f"{stages_root}/intake") as stage_dir:
            job_results.write.parquet(stage_dir)
    job_results = spark.read.parquet(get_latest_version(spark, f"{stages_root}/intake"))
    new_rows = intake.build_new_job_rows(job_results, last_ids, run_time)

    if get_latest_version(spark, f"{stages_root}/corrections") is None:
        jobs = read_jobs_by_site(paths, pay_corrections).unionByName(new_rows["jobs"])
        matched = corrections.match_corrections(pay_corrections, jobs, workers)
        with new_version(spark, f"{stages_root}/corrections") as stage_dir:
            matched.write.parquet(stage_dir)
    matched = spark.read.parquet(
        get_latest_version(spark, f"{stages_root}/corrections")
    )

    # New rows are corrected before they are written, so they have no source file yet.
    corrected = {}
    for name in ("costs", "wages"):
        df = read_with_file_metadata(paths, name).unionByName(
            new_rows[name], allowMissingColumns=True
        )
        corrected[name] = corrections.corrected_rows(
            df, name, matched, journal
        ).checkpoint()
        new_rows[name] = corrections.with_amounts(
            new_rows[name], name, corrected[name], run_time
        )

    if get_latest_version(spark, f"{stages_root}/payroll") is None:
        processed = logs.filter(col("table_name") == payroll.PAYROLL_LOG_LABEL)
        pending = payroll_requests.join(processed, "request_id", "left_anti")
        entries = payroll.judge_payroll_requests(pending, workers, closed_months)
        with new_version(spark, f"{stages_root}/payroll") as stage_dir:
            payroll.assign_payroll_ids(entries, last_ids["monthly_wage"]).write.parquet(
                stage_dir
            )
    entries = spark.read.parquet(get_latest_version(spark, f"{stages_root}/payroll"))

    wages = corrections.with_amounts(
        paths.read("wages"), "wages", corrected["wages"], run_time
    )
    wages = wages.unionByName(new_rows["wages"])
    jobs = paths.read("jobs").union(new_rows["jobs"])
    new_months = payroll.close_months(
        entries.filter(col("is_stored")), wages, jobs, run_time
    )
    new_rows["monthly_wage"] = to_storage_schema(new_months, "monthly_wage")
    new_rows["set_values"] = corrections.correction_lines(corrected)
    new_rows["logs"] = intake.build_job_log_entries(job_results, run_time).unionByName(
        payroll.payroll_log_lines(entries, run_time)
    )
    is_rejected = col("error_code") != NO_ERROR
    results = {
        "refused_job_requests": job_results.select(
            *job_requests.columns, "error_code", "error_text"
        ),
        "refused_corrections": matched,
        "refused_payroll_entries": entries.drop("id", "is_stored"),
    }

    with new_version(spark, output_dir, paths) as version:
        write_tables(version, {f"added_{name}": df for name, df in new_rows.items()})
        write_tables(
            version, {name: df.filter(is_rejected) for name, df in results.items()}
        )
        for name, df in corrected.items():
            existing_rows = df.filter(col("stored_in").isNotNull())
            corrections.set_amounts(version, name, existing_rows, run_time)

    reports.job_overview(spark, version)
    reports.monthly_wage_statement(spark, version)
    published_paths = resolve_table_paths(spark, version)
    input_paths = map(
        published_paths.read, ["monthly_wage", "workers", "jobs", "executants"]
    )
    statement = reports.wage_statement(*input_paths, merge_namesakes=True)
    is_new = col("payroll_id") > last_ids["monthly_wage"]
    return statement.withColumn("is_new", is_new).drop("payroll_id")


def audit_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append one entry per job request and payroll request to the call log, and return the log.

    The log at ``<output_dir>/logs.parquet`` is append-only. Logged requests are not revalidated,
    so the next run completes an interrupted one. The ids and keys assigned to accepted requests
    are stored alongside the log. A late-arriving request therefore gets a new id, and a logged
    request for the same job or month takes precedence over it.
    """
    paths = resolve_table_paths(spark, input_dir)
    job_requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(
        *paths["job_requests"]
    )
    payroll_requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    ledger = {
        name: spark.read.schema(schema).parquet(*paths[name])
        for name, schema in LEDGER_TABLES.items()
    }
    run_time = run_time or datetime.now()
    output_dir = output_dir or new_scratch_dir(spark)
    logs = read_accumulated_table(spark, f"{output_dir}/logs.parquet", schemas.LOGS)
    job_logs = logs.filter(col("table_name") == intake.JOB_LOG_LABEL)
    payroll_logs = logs.filter(col("table_name") == payroll.PAYROLL_LOG_LABEL)

    # Accepted rows are written before their log entries, so ignore any whose request isn't logged.
    for name, log_entries in {"jobs": job_logs, "monthly_wage": payroll_logs}.items():
        schema = StructType([*LEDGER_TABLES[name], schemas.LOGS["request_id"]])
        accepted = read_accumulated_table(
            spark, f"{output_dir}/granted_{name}.parquet", schema
        )
        accepted = accepted.join(log_entries, "request_id", "left_semi").drop(
            "request_id"
        )
        ledger[name] = ledger[name].unionByName(accepted)
    last_ids = get_max_ids(ledger, "jobs", "monthly_wage")
    last_ids = {
        name: max(last_id, paths.marks.get(name, 0))
        for name, last_id in last_ids.items()
    }

    pending = job_requests.join(job_logs, "request_id", "left_anti")
    job_results = intake.judge_job_requests(
        pending,
        ledger["job_types"],
        ledger["workers"],
        ledger["jobs"],
        last_ids["jobs"],
    ).checkpoint()
    pending = payroll_requests.join(payroll_logs, "request_id", "left_anti")
    entries = payroll.judge_payroll_requests(
        pending, ledger["workers"], ledger["monthly_wage"]
    )
    entries = payroll.assign_payroll_ids(entries, last_ids["monthly_wage"])

    new_rows = {
        "granted_jobs": job_results.filter(col("error_code") == NO_ERROR).select(
            "request_id", col("job_id").alias("id"), "job_date", "address", "type_id"
        ),
        "granted_monthly_wage": entries.filter(col("is_stored")).select(
            "request_id", "id", "pay_year", "pay_month", "worker_id"
        ),
        "logs": intake.build_job_log_entries(job_results, run_time).unionByName(
            payroll.payroll_log_lines(entries, run_time)
        ),
    }
    for name, df in new_rows.items():
        df.write.mode("append").parquet(f"{output_dir}/{name}.parquet")
    return spark.read.schema(schemas.LOGS).parquet(f"{output_dir}/logs.parquet")


def daily_call_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the outcomes of job requests and payroll requests by the day they were received."""
    paths = resolve_table_paths(spark, input_dir)
    job_requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(
        *paths["job_requests"]
    )
    payroll_requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    closed_months = spark.read.schema(schemas.MONTHLY_WAGE).parquet(
        *paths["monthly_wage"]
    )

    job_calls = intake.judge_job_requests(
        job_requests, job_types, workers, jobs
    ).select(lit("job_requests").alias("feed"), "received_at", "error_code")
    payroll_calls = (
        payroll.judge_payroll_requests(payroll_requests, workers, closed_months)
        .groupBy("request_id", "received_at")
        # 21000, 23000 and NO ERROR sort in their order of precedence.
        .agg(F.min("error_code").alias("error_code"))
        .select(lit("payroll_requests").alias("feed"), "received_at", "error_code")
    )
    # The window runs after aggregation, so each partition has only one row per error code.
    daily_total = F.sum("requests").over(Window.partitionBy("feed", "call_date"))
    return (
        job_calls.unionByName(payroll_calls)
        .groupBy(
            "feed", col("received_at").cast("date").alias("call_date"), "error_code"
        )
        .agg(count("*").alias("requests"))
        .withColumn("day_share", col("requests") / daily_total)
    )
