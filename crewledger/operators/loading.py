"""Bulk-load new rows from the feeds, enforcing database-style constraints.

Each load fills in defaults, validates every row, assigns sequential ids to accepted rows in ``seq``
order, appends them to the ledger tables, and writes rejected rows to ``refused_edits``.

Loads are idempotent, even when rerun against the updated table. Materials and crews are
deduplicated by key. A job without a date or a worker without a phone has no complete key, so those
two loads also record their inserts in ``loaded_edits`` and skip any already listed there.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, when

from crewledger.functions.rules import DEFAULT_RUN_TIME, total_length
from crewledger.functions.sequences import add_row_numbers
from crewledger.functions.sieves import apply_bloom_filter
from crewledger.functions.validation import (
    BAD_DATE,
    BAD_LABEL,
    CONSTRAINT_VIOLATED,
    NO_ERROR,
    TYPE_NAMES,
    first_validation_error,
    given_value,
    material_range_rules,
    reject_duplicates,
    parse_strict_date,
    text_length_rules,
)
from crewledger.operators.costing import price_materials, split_costs
from crewledger.operators.edits import judge_type_deletes
from crewledger.sources import schemas
from crewledger.sources.layout import (
    read_jobs_by_site,
    read_with_file_metadata,
    merge_rows,
)
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import (
    ensure_checkpoint_dir,
    new_version,
    resolve_table_paths,
)


def bulk_append_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Load job rows: parse the date, validate text lengths and job type, and reject duplicates.

    Returns each insert's error code and, if it is accepted, the new job.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    jobs = paths.read("jobs")
    job_types = paths.read("job_types")
    loaded_edits = spark.read.schema(schemas.LOADED_EDITS).parquet(
        *paths["loaded_edits"]
    )
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    inserts = (
        row_edits.filter((col("edited_table") == "jobs") & (col("verb") == "insert"))
        .select(
            "seq",
            given_value("job_date").alias("typed_date"),
            given_value("address"),
            given_value("job_comment"),
            "type_id",
            given_value("is_paid", default=False),
        )
        .distinct()
        .join(loaded_edits, "seq", "left_anti")
    )
    known_types = job_types.select(
        col("id").alias("type_id"), lit(True).alias("type_found")
    )
    is_invalid_date = col("typed_date").isNotNull() & col("job_date").isNull()
    validation_rules = [
        (is_invalid_date, BAD_DATE, "job_date is not a date written as YYYY-MM-DD"),
        *text_length_rules("address", "job_comment"),
        (
            col("type_found").isNull(),
            CONSTRAINT_VIOLATED,
            "the kind of work is unknown",
        ),
    ]
    checked = (
        inserts.join(known_types, "type_id", "left")
        .withColumns(
            {"job_date": parse_strict_date("typed_date"), "site": lower("address")}
        )
        .withColumns(first_validation_error(validation_rules))
    )
    validated = reject_duplicates(
        checked,
        stored=read_jobs_by_site(paths, inserts).withColumn("site", lower("address")),
        key=["job_date", "site", "type_id"],
        order=["seq"],
        cause="a job with this date, address and kind of work exists already",
    )

    is_accepted = col("error_code") == NO_ERROR
    last_job_id = paths.last_id("jobs")
    validated = add_row_numbers(
        validated.orderBy(~is_accepted, "seq"), "id", after=last_job_id
    )
    new_jobs = validated.filter(is_accepted).withColumns(
        {"created_at": now, "updated_at": now}
    )
    rejected = validated.filter(~is_accepted).select(
        *inserts.columns, "error_code", "error_text"
    )

    with new_version(spark, output_dir, paths) as version:
        new_jobs.select(*jobs.columns).write.parquet(f"{version}/added_jobs.parquet")
        loaded_edits = new_jobs.select("seq", lit("jobs"), "id").toDF(
            *loaded_edits.columns
        )
        loaded_edits.write.parquet(f"{version}/added_loaded_edits.parquet")
        rejected.write.parquet(f"{version}/refused_edits.parquet")

    output_columns = ["job_id", "job_date", "address", "type_id", "is_paid"]
    return validated.withColumnRenamed("id", "job_id").select(
        "seq",
        "error_code",
        *[when(is_accepted, col(name)).alias(name) for name in output_columns],
    )


def bulk_append_workers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Load workers, requiring a first name and surname and rejecting duplicate phone numbers.

    Returns each insert's error code and new id. ``name_shared`` flags a full name that several
    workers now have, because requests and corrections that use it will be rejected as ambiguous.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    workers = paths.read("workers")
    loaded_edits = spark.read.schema(schemas.LOADED_EDITS).parquet(
        *paths["loaded_edits"]
    )
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    inserts = (
        row_edits.filter((col("edited_table") == "workers") & (col("verb") == "insert"))
        .select(
            "seq",
            given_value("first_name"),
            given_value("surname"),
            given_value("phone"),
        )
        .distinct()
        .join(loaded_edits, "seq", "left_anti")
    )
    is_name_missing = col("first_name").isNull() | col("surname").isNull()
    validation_rules = [
        *text_length_rules("first_name", "surname"),
        (is_name_missing, CONSTRAINT_VIOLATED, "first_name and surname are required"),
    ]
    validated = reject_duplicates(
        inserts.withColumns(first_validation_error(validation_rules)),
        stored=workers,
        key=["phone"],
        order=["seq"],
        cause="the phone number belongs to another worker",
    )

    is_accepted = col("error_code") == NO_ERROR
    last_worker_id = paths.last_id("workers")
    validated = add_row_numbers(
        validated.orderBy(~is_accepted, "seq"), "id", after=last_worker_id
    )
    new_workers = validated.filter(is_accepted).withColumns(
        {"created_at": now, "updated_at": now}
    )
    all_workers = workers.unionByName(new_workers.select(*workers.columns))
    rejected = validated.filter(~is_accepted).select(
        *inserts.columns, "error_code", "error_text"
    )

    with new_version(spark, output_dir, paths) as version:
        new_workers.select(*workers.columns).write.parquet(
            f"{version}/added_workers.parquet"
        )
        loaded_edits = new_workers.select("seq", lit("workers"), "id").toDF(
            *loaded_edits.columns
        )
        loaded_edits.write.parquet(f"{version}/added_loaded_edits.parquet")
        rejected.write.parquet(f"{version}/refused_edits.parquet")

    full_name = concat_ws(" ", "first_name", "surname").alias("full_name")
    # The hint gives the join its own shuffle, so AQE can split partitions skewed by a common name.
    name_counts = all_workers.groupBy(full_name).count().hint("rebalance")
    return (
        validated.select("seq", "error_code", "id", full_name)
        .join(name_counts, "full_name", "left")
        .select(
            "seq",
            "error_code",
            when(is_accepted, col("id")).alias("worker_id"),
            when(is_accepted, col("count") > 1).alias("name_shared"),
        )
    )


def bulk_append_materials(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Load materials rows, inserting the job cost and crew wages for each accepted row.

    A row is rejected if its job already has materials, a cost or a wage for a current crew member.
    Wages of an accepted job's former crew members are updated to the new share. Publishes
    ``expendables``, ``costs`` and ``wages`` together, and returns each insert's error code, total
    length and price.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    quantities = [given_value(name, default=0) for name in [*LENGTH_COLUMNS, "camera"]]
    inserts = (
        row_edits.filter(
            (col("edited_table") == "expendables") & (col("verb") == "insert")
        )
        .select("seq", "job_id", *quantities)
        .distinct()
    )

    # Validation and loading need the same rows, so checkpoint them to scan each table only once.
    ensure_checkpoint_dir(spark)
    inserts = inserts.checkpoint()
    job_ids = inserts.select("job_id")
    jobs = apply_bloom_filter(
        jobs.select("id", "type_id"), job_ids.toDF("id")
    ).checkpoint()
    crews = apply_bloom_filter(executants, job_ids.toDF("job")).checkpoint()
    existing_wages = read_with_file_metadata(paths, "wages").select(
        "id", "job_id", "worker_id", "wage", "stored_in"
    )
    existing_wages = (
        apply_bloom_filter(existing_wages, job_ids)
        .join(job_ids, "job_id", "left_semi")
        .checkpoint()
    )

    known_jobs = jobs.select(col("id").alias("job_id"), lit(True).alias("job_found"))
    validation_rules = [
        *material_range_rules(),
        (col("job_found").isNull(), CONSTRAINT_VIOLATED, "the job is unknown"),
    ]
    crew_members = crews.select(
        col("job").alias("job_id"), col("worker").alias("worker_id")
    )
    crew_wages = existing_wages.join(crew_members, ["job_id", "worker_id"])
    validated = reject_duplicates(
        inserts.join(known_jobs, "job_id", "left").withColumns(
            first_validation_error(validation_rules)
        ),
        stored=expendables[["job_id"]]
        .union(costs[["job_id"]])
        .union(crew_wages[["job_id"]]),
        key=["job_id"],
        order=["seq"],
        cause="the job has materials, a cost or wages for its crew already",
    )

    is_accepted = col("error_code") == NO_ERROR
    validated = add_row_numbers(validated.orderBy(~is_accepted, "seq"), "row_no")
    rejected = validated.filter(~is_accepted).select(
        *inserts.columns, "error_code", "error_text"
    )
    priced_materials = (
        price_materials(validated.filter(is_accepted), jobs, job_types)
        .withColumn("total_length", total_length().cast("int"))
        .checkpoint()
    )

    last_materials_id = paths.last_id("expendables")
    new_materials = priced_materials.select(
        (col("row_no") + last_materials_id).alias("id"),
        "job_id",
        *[col(name).cast("short") for name in LENGTH_COLUMNS],
        col("camera").cast("byte"),
        "total_length",
    )
    last_cost_id = paths.last_id("costs")
    new_costs = priced_materials.select(
        (col("row_no") + last_cost_id).alias("id"), "job_id", "job_cost"
    )
    wage_shares = split_costs(new_costs, crews).select(
        "job_id", "worker_id", "wage", now.alias("created_at"), now.alias("updated_at")
    )
    last_wage_id = paths.last_id("wages")
    new_wages = add_row_numbers(wage_shares, "id", after=last_wage_id)

    share_per_job = new_wages.groupBy("job_id").agg(F.min("wage").alias("share"))
    wage_updates = (
        existing_wages.join(
            new_costs.select("job_id").join(share_per_job, "job_id", "left"), "job_id"
        )
        .filter(~col("wage").eqNullSafe(col("share")))
        .select("id", "stored_in", col("share").alias("wage"), now.alias("updated_at"))
        .checkpoint()
    )

    with new_version(spark, output_dir, paths) as version:
        new_materials.write.parquet(f"{version}/added_expendables.parquet")
        new_costs.write.parquet(f"{version}/added_costs.parquet")
        new_wages.select(*wages.columns).write.parquet(f"{version}/added_wages.parquet")
        merge_rows(version, "wages", wage_updates)
        rejected.write.parquet(f"{version}/refused_edits.parquet")

    return priced_materials.select(
        "seq", "error_code", "job_id", "total_length", "job_cost"
    ).unionByName(
        rejected.select("seq", "error_code", "job_id"), allowMissingColumns=True
    )


def bulk_append_crews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Load crew assignments, rejecting unknown jobs, unknown workers and duplicate pairs.

    New assignments don't change wages; see ``sync_wages_with_crews``. Returns each insert's error
    code and, if it is accepted, the size of the crew after the whole load.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    inserts = (
        row_edits.filter(
            (col("edited_table") == "executants") & (col("verb") == "insert")
        )
        .select("seq", col("job_id").alias("job"), col("worker_id").alias("worker"))
        .distinct()
    )
    known_jobs = jobs.select(col("id").alias("job"), lit(True).alias("job_found"))
    known_jobs = apply_bloom_filter(known_jobs, inserts.select("job"))
    known_workers = workers.select(
        col("id").alias("worker"), lit(True).alias("worker_found")
    )
    validation_rules = [
        (col("job_found").isNull(), CONSTRAINT_VIOLATED, "the job is unknown"),
        (col("worker_found").isNull(), CONSTRAINT_VIOLATED, "the worker is unknown"),
    ]
    checked = (
        inserts.join(known_jobs, "job", "left")
        .join(known_workers, "worker", "left")
        .withColumns(first_validation_error(validation_rules))
    )
    validated = reject_duplicates(
        checked,
        stored=executants,
        key=["job", "worker"],
        order=["seq"],
        cause="the worker is in this crew already",
    )

    is_accepted = col("error_code") == NO_ERROR
    last_assignment_id = paths.last_id("executants")
    validated = add_row_numbers(
        validated.orderBy(~is_accepted, "seq"), "id", after=last_assignment_id
    )
    new_assignments = validated.filter(is_accepted).select(*executants.columns)
    rejected = validated.filter(~is_accepted).select(
        *inserts.columns, "error_code", "error_text"
    )

    with new_version(spark, output_dir, paths) as version:
        new_assignments.write.parquet(f"{version}/added_executants.parquet")
        rejected.write.parquet(f"{version}/refused_edits.parquet")

    # Re-read the new assignments so Spark knows their size and, if small, can filter crews early.
    new_assignments = spark.read.schema(new_assignments.schema).parquet(
        f"{version}/added_executants.parquet"
    )
    crews = executants.join(new_assignments, "job", "left_semi").unionByName(
        new_assignments
    )
    # The hint gives the join its own shuffle, so AQE can split partitions skewed by a hot job key.
    crew_sizes = crews.groupBy("job").count().hint("rebalance")
    return validated.join(crew_sizes, "job", "left").select(
        "seq",
        "error_code",
        col("job").alias("job_id"),
        col("worker").alias("worker_id"),
        when(is_accepted, col("count")).alias("crew_size"),
    )


def bulk_append_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Load job types, requiring each name to be unique and in ``TYPE_NAMES``, ignoring case.

    Deletes of unused types are applied first, so a deleted name can be reinserted with a new id.
    Writes ``job_types``, and returns each insert's error code and, if it is accepted, the new type.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    inserts = spark.read.schema(schemas.TYPE_INSERTS).parquet(*paths["type_inserts"])
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    deleted_types = judge_type_deletes(row_edits, job_types, jobs).filter(
        col("outcome") == "deleted"
    )
    ensure_checkpoint_dir(spark)
    remaining_types = job_types.join(
        deleted_types, col("id") == col("type_id"), "left_anti"
    ).checkpoint()

    validation_rules = [
        (
            ~col("label").isin(TYPE_NAMES),
            BAD_LABEL,
            "type_name is not one of the fixed names",
        ),
        *text_length_rules("type_comment"),
        (col("label").isNull(), CONSTRAINT_VIOLATED, "type_name is required"),
    ]
    validated = reject_duplicates(
        inserts.distinct()
        .withColumn("label", lower("type_name"))
        .withColumns(first_validation_error(validation_rules)),
        stored=remaining_types.withColumn("label", lower("type_name")),
        key=["label"],
        order=["seq"],
        cause="a kind of work has this name already",
    )

    is_accepted = col("error_code") == NO_ERROR
    last_type_id = paths.last_id("job_types")
    validated = add_row_numbers(
        validated.orderBy(~is_accepted, "seq"), "id", after=last_type_id
    )
    new_types = validated.filter(is_accepted).withColumns(
        {"type_name": col("label"), "created_at": now, "updated_at": now}
    )
    rejected = validated.filter(~is_accepted).select(
        *inserts.columns, "error_code", "error_text"
    )

    with new_version(spark, output_dir, paths) as version:
        all_types = remaining_types.unionByName(new_types.select(*job_types.columns))
        all_types.write.parquet(f"{version}/job_types.parquet")
        rejected.write.parquet(f"{version}/refused_edits.parquet")

    return new_types.select(
        "seq", "error_code", col("id").alias("type_id"), "type_name", "tariff"
    ).unionByName(rejected.select("seq", "error_code"), allowMissingColumns=True)
