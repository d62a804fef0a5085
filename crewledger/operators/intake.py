"""Ingest jobs from a feed of job requests.

A request references its job type and crew by name and includes its materials. Each request is
atomic: an accepted request adds rows to five tables, and a rejected one adds only a log entry.
The feed is validated as a batch, with the same result as processing it sequentially in id order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    btrim,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    first,
    format_string,
    get_json_object,
    json_array_length,
    json_object_keys,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from crewledger.functions import validation
from crewledger.functions.rules import DEFAULT_RUN_TIME, job_price, total_length
from crewledger.functions.sequences import add_row_numbers
from crewledger.functions.threads import write_tables
from crewledger.functions.validation import (
    AMBIGUOUS,
    BAD_JSON,
    CONSTRAINT_VIOLATED,
    NO_ERROR,
)
from crewledger.sources import schemas
from crewledger.sources.layout import read_jobs_by_site
from crewledger.sources.schemas import LENGTH_COLUMNS, MONEY
from crewledger.sources.versions import (
    ensure_checkpoint_dir,
    new_version,
    resolve_table_paths,
)

# The tables that a new job adds rows to, and the table_name of its entries in the call log.
JOB_TABLES = ["jobs", "expendables", "executants", "costs", "wages"]
JOB_LOG_LABEL = "jobs, executants, expendables, wages"


def resolve_names(names: DataFrame, workers: DataFrame) -> DataFrame:
    """Add the ``match_count`` of each exact ``full_name``, and the ``worker_id`` if it is 1."""
    worker_lookup = workers.groupBy(
        concat_ws(" ", "first_name", "surname").alias("full_name")
    ).agg(
        count("*").alias("match_count"),
        when(count("*") == 1, F.min("id")).alias("worker_id"),
    )
    # The join key is skewed towards a few names. Adaptive query execution (AQE) splits skewed
    # partitions only if both sides of the join come directly from a shuffle, which the hint ensures.
    return names.join(worker_lookup.hint("rebalance"), "full_name", "left").fillna(
        {"match_count": 0}
    )


def crew_summary_aggregates() -> list[Column]:
    """Return aggregate expressions that summarize a request's resolved crew names.

    Collecting the worker ids is safe because the crew list already fit in a single input row.
    """
    return [
        bool_and("is_array").alias("is_array"),
        F.max("match_count").alias("most_matches"),
        count("pos").alias("named"),
        count("worker_id").alias("found"),
        sort_array(collect_set("worker_id")).alias("worker_ids"),
    ]


def check_job_requests(requests: DataFrame) -> DataFrame:
    """Apply row-level validation rules, adding ``error_code`` and ``error_text``.

    Requires ``type_id`` and the columns from ``crew_summary_aggregates``.
    """
    validation_rules = [
        (
            col("crew").isNotNull() & ~col("is_array"),
            BAD_JSON,
            "crew is not a JSON array",
        ),
        *validation.text_length_rules("address", "job_comment", "type_name"),
        *validation.material_range_rules(),
        (col("most_matches") > 1, AMBIGUOUS, "a crew name matches several workers"),
        (col("type_id").isNull(), CONSTRAINT_VIOLATED, "the kind of work is unknown"),
        (
            col("found") < col("named"),
            CONSTRAINT_VIOLATED,
            "a crew name matches nobody",
        ),
        (
            size("worker_ids") < col("found"),
            CONSTRAINT_VIOLATED,
            "a crew name is repeated",
        ),
    ]
    checked = requests.withColumns(validation.first_validation_error(validation_rules))
    return checked.drop("is_array", "most_matches", "named", "found")


def judge_job_requests(
    raw_requests: DataFrame,
    job_types: DataFrame,
    workers: DataFrame,
    jobs: DataFrame,
    last_job_id: int | None = None,
) -> DataFrame:
    """Deduplicate and validate requests, adding ``type_id``, ``tariff`` and ``worker_ids``.

    A job's unique key is its date, address and job type. Uniqueness is checked last, so a rejected
    request doesn't block a later corrected one. If ``last_job_id`` is given, accepted requests also
    get sequential ``job_id`` values in ``request_id`` order, and ``first_member``, the number of
    their first crew member in a sequence that spans all crews.
    """
    ensure_checkpoint_dir(raw_requests.sparkSession)
    types_by_name = job_types.groupBy(col("type_name").alias("known_name")).agg(
        F.min("id").alias("type_id"), min_by("tariff", "id").alias("tariff")
    )

    # Keep the request payload on its first exploded row, so the feed is read and deduplicated once.
    crew_names = (
        raw_requests.repartition("request_id")
        .distinct()
        .select(
            "request_id", "crew", struct("*").dropFields("request_id").alias("request")
        )
        .transform(validation.explode_names, "crew")
        .withColumn("request", when(zeroifnull("pos") == 0, col("request")))
    )
    requests = (
        resolve_names(crew_names, workers)
        .groupBy("request_id")
        .agg(
            first("request", ignorenulls=True).alias("request"),
            *crew_summary_aggregates(),
        )
        .select("*", "request.*")
        .join(types_by_name, lower("type_name") == col("known_name"), "left")
        .drop("request", "known_name")
        .transform(check_job_requests)
        .checkpoint()
    )

    # Check for duplicates and sort on the keys only, then join the results back to the wide rows.
    result_columns = ["request_id", "error_code", "error_text"]
    site = lower("address").alias("site")
    crew_size = size("worker_ids").alias("crew_size")
    validated = validation.reject_duplicates(
        requests.select(*result_columns, "job_date", site, "type_id", crew_size),
        stored=jobs.select("job_date", site, "type_id"),
        key=["job_date", "site", "type_id"],
        order=["request_id"],
        cause="a job with this date, address and kind of work exists already",
        is_checkpointed=True,
    ).select(*result_columns, "crew_size")
    if last_job_id is not None:
        is_rejected = col("error_code") != NO_ERROR
        validated = (
            add_row_numbers(
                validated.orderBy(is_rejected, "request_id"),
                "job_id",
                last_job_id,
                "crew_size",
            )
            .withColumn("job_id", when(~is_rejected, col("job_id")))
            .withColumnRenamed("first_part", "first_member")
        )
    return requests.drop("error_code", "error_text").join(
        validated.drop("crew_size"), "request_id"
    )


def build_new_job_rows(
    validated: DataFrame, last_ids: dict[str, int], run_time: datetime
) -> dict[str, DataFrame]:
    """Build the rows to append to each of ``JOB_TABLES`` from validated requests with job ids."""
    now = lit(run_time.isoformat()).cast("timestamp_ntz")
    audit_columns = [now.alias("created_at"), now.alias("updated_at")]
    accepted = validated.filter(col("error_code") == NO_ERROR).withColumn(
        "job_cost", job_price()
    )

    # Materials and costs have one row per job, and crews and wages one per member, so the ids of
    # all five tables can be derived from job_id and first_member.
    job_offset = col("job_id") - last_ids["jobs"]
    crew_members = accepted.select(
        "job_id",
        "first_member",
        posexplode("worker_ids").alias("pos", "worker_id"),
        (col("job_cost") / size("worker_ids")).cast(MONEY).alias("wage"),
    ).withColumn("member_no", col("first_member") + col("pos"))
    return {
        "jobs": accepted.select(
            col("job_id").alias("id"),
            "job_date",
            "address",
            "job_comment",
            "type_id",
            lit(False).alias("is_paid"),
            *audit_columns,
        ),
        "expendables": accepted.select(
            (job_offset + last_ids["expendables"]).alias("id"),
            "job_id",
            *[col(name).cast("short") for name in LENGTH_COLUMNS],
            col("camera").cast("byte"),
            total_length().cast("int").alias("total_length"),
        ),
        "executants": crew_members.select(
            (col("member_no") + last_ids["executants"]).alias("id"),
            col("worker_id").alias("worker"),
            col("job_id").alias("job"),
        ),
        "costs": accepted.select(
            (job_offset + last_ids["costs"]).alias("id"), "job_id", "job_cost"
        ),
        "wages": crew_members.select(
            (col("member_no") + last_ids["wages"]).alias("id"),
            "worker_id",
            "job_id",
            "wage",
            *audit_columns,
        ),
    }


def build_job_log_entries(validated: DataFrame, run_time: datetime) -> DataFrame:
    """Build one call log entry per validated request, referencing the new job if there is one."""
    return validated.select(
        lit(JOB_LOG_LABEL).alias("table_name"),
        "request_id",
        lit(run_time.isoformat()).cast("timestamp_ntz").alias("date_and_time"),
        "error_code",
        "error_text",
        col("job_id").alias("table_id"),
    )


def job_request_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate job requests without ingesting them, and return each one's status and error code.

    Writes ``accepted_job_requests`` and ``refused_job_requests``, the latter with error details.
    """
    paths = resolve_table_paths(spark, input_dir)
    requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(*paths["job_requests"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    jobs = read_jobs_by_site(paths, requests)

    validated = judge_job_requests(requests, job_types, workers, jobs).checkpoint()
    is_accepted = col("error_code") == NO_ERROR

    with new_version(spark, output_dir, paths) as version:
        accepted = validated.filter(is_accepted).select(
            *requests.columns, "type_id", "worker_ids"
        )
        accepted.write.parquet(f"{version}/accepted_job_requests.parquet")
        rejected = validated.filter(~is_accepted).select(
            *requests.columns, "error_code", "error_text"
        )
        rejected.write.parquet(f"{version}/refused_job_requests.parquet")

    error_message = format_string("Error %s: %s", "error_code", "error_text")
    return validated.select(
        "request_id",
        is_accepted.alias("accepted"),
        "error_code",
        when(is_accepted, "INSERT OK").otherwise(error_message).alias("result_text"),
    )


def ingest_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Insert each accepted request as an unpaid job with its materials, crew, cost and wages.

    Requests already recorded in the log are skipped. Appends to the five ``JOB_TABLES`` and
    ``logs``, and writes ``refused_job_requests``. Returns one row per new job and crew member; a
    job without crew has one row with a null ``worker_id``.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(*paths["job_requests"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    processed = paths.read("logs").filter(col("table_name") == JOB_LOG_LABEL)
    pending = requests.join(processed, "request_id", "left_anti")
    last_ids = paths.last_ids(*JOB_TABLES)
    jobs = read_jobs_by_site(paths, pending)
    validated = judge_job_requests(pending, job_types, workers, jobs, last_ids["jobs"])
    validated = validated.checkpoint()
    is_accepted = col("error_code") == NO_ERROR

    new_rows = build_new_job_rows(validated, last_ids, run_time)
    new_rows["logs"] = build_job_log_entries(validated, run_time)
    rejected = validated.filter(~is_accepted).select(
        *requests.columns, "error_code", "error_text"
    )
    with new_version(spark, output_dir, paths) as version:
        appends = {f"added_{name}": df for name, df in new_rows.items()}
        write_tables(version, appends | {"refused_job_requests": rejected})

    return (
        validated.filter(is_accepted)
        .withColumn("job_cost", job_price())
        .withColumn("wage", try_divide("job_cost", size("worker_ids")).cast(MONEY))
        .select(
            "request_id",
            explode_outer("worker_ids").alias("worker_id"),
            "job_id",
            "job_date",
            "address",
            "type_id",
            lit(False).alias("is_paid"),
            total_length().cast("int").alias("total_length"),
            "job_cost",
            "wage",
        )
    )


def resolve_crew_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per crew list element, with its matching worker and a duplicate flag."""
    paths = resolve_table_paths(spark, input_dir)
    requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(*paths["job_requests"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    # Each window partition is bounded by one request's crew list, which already fit in one row.
    name_window = Window.partitionBy("request_id", "full_name").orderBy("pos")
    is_duplicate = col("full_name").isNotNull() & (row_number().over(name_window) > 1)
    crews = requests.select("request_id", "crew").dropDuplicates(["request_id"])
    crew_names = (
        validation.explode_names(crews, "crew")
        .filter(col("pos").isNotNull())
        .withColumn("is_repeat", is_duplicate)
    )
    return resolve_names(crew_names, workers).select(
        "request_id", "pos", "full_name", "match_count", "worker_id", "is_repeat"
    )


def inspect_crew_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the JSON type, length and first entry of each request's ``crew`` value."""
    paths = resolve_table_paths(spark, input_dir)
    requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(*paths["job_requests"])

    # For valid JSON, the first character determines the type.
    crew_json = btrim("crew", lit(" \t\r\n"))
    crew_type = (
        when(col("crew").isNull(), None)
        .when(~validation.is_json("crew"), "INVALID")
        .when(crew_json.startswith("["), "ARRAY")
        .when(crew_json.startswith("{"), "OBJECT")
        .when(crew_json.startswith('"'), "STRING")
        .when(crew_json.isin("true", "false"), "BOOLEAN")
        .when(crew_json == "null", "NULL")
        .when(crew_json.rlike("[.eE]"), "DOUBLE")
        .otherwise("INTEGER")
    )
    is_array = col("crew_type") == "ARRAY"
    is_object = col("crew_type") == "OBJECT"
    crew_length = (
        when(is_array, json_array_length("crew"))
        .when(is_object, size(array_distinct(json_object_keys("crew"))))
        .when(col("crew_type") != "INVALID", 1)
    )
    first_entry = when(
        is_array & crew_json.rlike(r'\A\[\s*"'), get_json_object("crew", "$[0]")
    )
    return (
        requests.select(
            "request_id", validation.truncate_long_numbers("crew").alias("crew")
        )
        .distinct()
        .withColumn("crew_type", crew_type)
        .select(
            "request_id",
            "crew_type",
            crew_length.alias("crew_length"),
            first_entry.alias("first_entry"),
        )
    )


def suggest_worker_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest workers for unmatched crew names, so that rejected requests can be corrected.

    A worker is suggested if the case-insensitive Levenshtein distance between the names is at most
    1. Two such names become equal when at most one character is deleted from each. Joining on these
    deletion variants finds every suggestion without a cross join.
    """
    paths = resolve_table_paths(spark, input_dir)
    ensure_checkpoint_dir(spark)
    requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(*paths["job_requests"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    worker_names = workers.select(
        col("id").alias("worker_id"),
        concat_ws(" ", "first_name", "surname").alias("full_name"),
    ).withColumn("known", lower("full_name"))
    unmatched = (
        validation.explode_names(
            requests.select("request_id", "crew").distinct(), "crew"
        )
        .filter(col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(count_distinct("request_id").alias("request_count"))
        .join(worker_names.select("full_name").distinct(), "full_name", "left_anti")
        .withColumnRenamed("full_name", "typed_name")
        .withColumn("typed", lower("typed_name"))
        .checkpoint()
    )

    def generate_deletion_variants(df: DataFrame, column: str) -> DataFrame:
        # The position past the end of the string yields the unchanged name.
        positions = explode(sequence(lit(1), length(column) + 1)).alias("position")
        variant_hash = xxhash64(overlay(column, lit(""), col("position"), 1)).alias(
            "form"
        )
        return (
            df.select(column)
            .distinct()
            .select(column, positions)
            .select(column, variant_hash)
        )

    # Text at least two characters longer than every worker name cannot be within edit distance 1.
    max_name_length = worker_names.agg(F.max(length("known"))).scalar()
    candidates = unmatched.filter(length("typed") <= max_name_length + 1)
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    suggestions = (
        generate_deletion_variants(candidates, "typed")
        .join(generate_deletion_variants(worker_names, "known").hint("merge"), "form")
        .select("typed", "known")
        .distinct()
        .withColumn("edit_distance", levenshtein("typed", "known"))
        .filter(col("edit_distance") <= 1)
        .join(worker_names, "known")
    )
    return unmatched.join(suggestions, "typed", "left").select(
        "typed_name", "worker_id", "edit_distance", "request_count"
    )
