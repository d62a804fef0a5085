"""Follow-up edits that reference a job only by the id of the request that registered it.

Senders know the request id but not the job id, so the job id is looked up in the call log. The
result is equivalent to applying the follow-ups sequentially in ``seq`` order, but no single task
processes all of a job's follow-ups: each edit's effect is a running aggregate over its job's edits.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from crewledger.functions.journal import (
    forget_outdated,
    build_journal_entries,
    filter_unprocessed_rows,
)
from crewledger.functions.rules import DEFAULT_RUN_TIME, total_length
from crewledger.functions.sequences import add_row_numbers, compute_running_aggregates
from crewledger.functions.threads import write_tables
from crewledger.functions.validation import (
    CAMERA_RANGE,
    CONSTRAINT_VIOLATED,
    LENGTH_RANGE,
    NO_ERROR,
    NO_SUCH_ROW,
    OUT_OF_RANGE,
    first_validation_error,
    reject_duplicates,
    text_length_rules,
)
from crewledger.operators import edits, intake
from crewledger.plans.deliveries import registered_jobs
from crewledger.plans.replay import QUANTITY_COLUMNS, refuse_overflows
from crewledger.sources import schemas
from crewledger.sources.layout import read_with_file_metadata
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import (
    TablePaths,
    new_version,
    new_scratch_dir,
    get_staged_table_paths,
    new_staging_dir,
    resolve_table_paths,
)

FEED = "request_followups"

# The columns that an update may set, by table.
EDITABLE_COLUMNS = {"jobs": ["is_paid", "job_comment"], "expendables": QUANTITY_COLUMNS}
VALUE_COLUMNS = [name for names in EDITABLE_COLUMNS.values() for name in names]

# Journal entries for follow-up values are keyed by request id, which never changes.
JOURNAL_TABLE = "job_requests"
SEQ_COLUMNS = {name: f"{name}_seq" for name in VALUE_COLUMNS}


def does(verb: str, table: str) -> Column:
    return (col("verb") == verb) & (col("edited_table") == table)


def resolve_job_ids(followups: DataFrame, books: TablePaths) -> DataFrame:
    """Add each follow-up's ``job_id`` and its ``tick``, a 1-based row number ordered by ``seq``.

    A job matches only if its request arrived no later than the follow-up and the job has not been
    deleted yet. A request that is no longer in the feed arrived in an earlier batch.
    """
    request_times = (
        books.read("job_requests")
        .groupBy("request_id")
        .agg(F.min("received_at").alias("sent"))
    )
    jobs = (
        registered_jobs(books.read("logs"))
        .join(
            books.read("jobs").select(col("id").alias("job_id")), "job_id", "left_semi"
        )
        .join(request_times, "request_id", "left")
    )
    # The hints give each join its own shuffle, so adaptive query execution can split a hot key.
    is_after_request = col("sent").isNull() | (col("sent") <= col("received_at"))
    resolved = (
        followups.join(jobs.hint("rebalance"), "request_id", "left")
        .withColumn("job_id", when(is_after_request, col("job_id")))
        .drop("sent")
    )
    resolved = add_row_numbers(resolved.orderBy("seq"), "tick")

    deletes = (
        resolved.filter(does("delete", "jobs"))
        .groupBy("job_id")
        .agg(F.min("tick").alias("end"))
    )
    is_active = col("end").isNull() | (col("tick") <= col("end"))
    return (
        resolved.join(deletes.hint("rebalance"), "job_id", "left")
        .withColumn("job_id", when(is_active, col("job_id")))
        .drop("end")
    )


def validate_followups(followups: DataFrame, books: TablePaths) -> DataFrame:
    """Validate each follow-up and restrict ``given`` to the columns it would update."""
    has_job = col("job_id").isNotNull()
    seq_exprs = {
        SEQ_COLUMNS[name]: when(
            has_job & does("update", table) & array_contains("given", name), col("seq")
        )
        for table, columns in EDITABLE_COLUMNS.items()
        for name in columns
    }
    update_flags = {name: col(seq).isNotNull() for name, seq in SEQ_COLUMNS.items()}
    changes = (
        followups.withColumns(seq_exprs | {"id": col("request_id")})
        .transform(
            forget_outdated, books.read("set_values"), JOURNAL_TABLE, SEQ_COLUMNS
        )
        .withColumns(
            {name: when(is_set, col(name)) for name, is_set in update_flags.items()}
        )
        .withColumn(
            "given",
            array_compact(array(*map(when, update_flags.values(), update_flags))),
        )
        .withColumn("id", col("job_id"))
    )

    is_crew_insert = does("insert", "executants")
    ranges = {**dict.fromkeys(LENGTH_COLUMNS, LENGTH_RANGE), "camera": CAMERA_RANGE}
    rules = [
        *text_length_rules("job_comment"),
        *[
            (
                ~col(name).between(low, high),
                OUT_OF_RANGE,
                f"{name} lies outside {low}..{high}",
            )
            for name, (low, high) in ranges.items()
        ],
        (is_crew_insert & ~has_job, CONSTRAINT_VIOLATED, "the request has no job"),
        (
            is_crew_insert & col("worker").isNull(),
            CONSTRAINT_VIOLATED,
            "the worker is unknown",
        ),
    ]
    workers = books.read("workers").select(col("id").alias("worker"))
    join_condition = is_crew_insert & (col("worker_id") == col("worker"))
    validated = (
        changes.join(workers, join_condition, "left")
        .withColumn("job", col("job_id"))
        .withColumns(first_validation_error(rules))
    )
    crews = books.read("executants")
    reason = "the worker is in this crew already"
    validated = reject_duplicates(validated, crews, ["job", "worker"], ["tick"], reason)
    materials = books.read("expendables").withColumn("id", col("job_id"))
    return refuse_overflows(validated, materials).drop("id", "job").checkpoint()


def compute_job_states(judged: DataFrame, books: TablePaths) -> DataFrame:
    """Compute a job's ``VALUE_COLUMNS`` and ``crew_size`` after each matching follow-up.

    Tick 0 is the job's stored state. Each value is paired with the tick that set it, so a running
    maximum yields the latest value.
    """
    matched = judged.filter(col("job_id").isNotNull())
    affected_jobs = matched.select("job_id").distinct()
    crews = books.read("executants").withColumnRenamed("job", "job_id")
    crews = crews.join(affected_jobs, "job_id", "left_semi").groupBy("job_id").count()
    initial_states = (
        books.read("jobs")
        .select(col("id").alias("job_id"), *EDITABLE_COLUMNS["jobs"])
        .join(affected_jobs, "job_id", "left_semi")
        .join(
            books.read("expendables").select("job_id", *QUANTITY_COLUMNS),
            "job_id",
            "left",
        )
        .join(crews, "job_id", "left")
        .select(
            "job_id", lit(0), lit(VALUE_COLUMNS), *VALUE_COLUMNS, zeroifnull("count")
        )
    )

    is_valid = col("error_code") == NO_ERROR
    crew_delta = (
        (is_valid & does("insert", "executants")).cast("long").alias("crew_size")
    )
    changes = matched.select(
        "job_id",
        "tick",
        when(is_valid, col("given")).alias("given"),
        *VALUE_COLUMNS,
        crew_delta,
    )
    versioned_values = {
        name: when(
            array_contains("given", name), struct("tick", col(name).alias("value"))
        )
        for name in VALUE_COLUMNS
    }
    aggs = dict.fromkeys(VALUE_COLUMNS, F.max) | {"crew_size": F.sum}
    return (
        compute_running_aggregates(
            changes.union(initial_states).withColumns(versioned_values),
            ["job_id"],
            ["tick"],
            aggs,
        )
        .withColumns({name: col(name)["value"] for name in VALUE_COLUMNS})
        .drop("given")
        .checkpoint()
    )


def apply_request_followups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Register the requested jobs, then apply the edits that reference a job by request id.

    Follow-ups can mark a job paid, set its comment, update its material quantities, add a worker
    or cancel the job. Costs and wages are not recomputed. Each follow-up is processed once and
    never overwrites a value set by a higher ``seq`` in an earlier run. All changes are published
    together with ``refused_followups``, which also includes follow-ups that matched no job.
    Returns each follow-up's validation result and the resulting job state.
    """
    initial_paths = resolve_table_paths(spark, input_dir, feeds_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    staging_dir = new_staging_dir(output_dir)
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    intake.ingest_jobs(spark, input_dir, staging_dir, run_time, feeds_dir)
    paths = get_staged_table_paths(initial_paths, staging_dir)
    followups = filter_unprocessed_rows(
        paths.read(FEED), paths.read("handled_rows"), FEED
    )
    validated = validate_followups(resolve_job_ids(followups, paths), paths)
    states = compute_job_states(validated, paths)

    has_job = col("job_id").isNotNull()
    is_valid = col("error_code") == NO_ERROR
    is_cancellation = has_job & does("delete", "jobs")
    cancelled_jobs = validated.filter(is_cancellation).select("job_id")
    final_states = (
        states.groupBy("job_id")
        .agg(max_by(struct(*VALUE_COLUMNS), "tick").alias("final"))
        .join(cancelled_jobs, "job_id", "left_anti")
    )
    updates = {}
    for table, columns in EDITABLE_COLUMNS.items():
        df = read_with_file_metadata(paths, table).withColumn(
            "job_id", col(schemas.JOB_ID_COLUMNS[table])
        )
        dtypes = dict(df.dtypes)
        new_values = [
            col("final")[name].cast(dtypes[name]).alias(name) for name in columns
        ]
        updates[table] = (
            df.join(final_states, "job_id")
            .filter(struct(*new_values) != struct(*columns))
            .select("id", "stored_in", *new_values, now.alias("updated_at"))
            .checkpoint()
        )
    crew_inserts = (
        validated.filter(is_valid & does("insert", "executants"))
        .join(cancelled_jobs, "job_id", "left_anti")
        .select("tick", "worker", col("job_id").alias("job"))
    )
    crew_inserts = add_row_numbers(
        crew_inserts.orderBy("tick"), "id", after=paths.last_id("executants")
    )

    missing_job_rule = (~has_job, NO_SUCH_ROW, "the request has no job")
    errors = validated.withColumns(
        first_validation_error([missing_job_rule], judged=True)
    ).filter(~is_valid)
    rejected = followups.join(errors.select("seq", "error_code", "error_text"), "seq")
    applied = validated.filter(is_valid).withColumn("id", col("request_id"))

    with new_version(spark, output_dir, paths) as version:
        edits.cascade_delete(version, "jobs", cancelled_jobs, updates)
        new_rows = {
            "added_executants": crew_inserts.select(*schemas.EXECUTANTS.names),
            "added_handled_rows": validated.select(lit(FEED).alias("feed"), "seq"),
            "added_set_values": build_journal_entries(
                applied, JOURNAL_TABLE, SEQ_COLUMNS
            ),
            "refused_followups": rejected,
        }
        write_tables(version, new_rows)

    output_columns = [
        "is_paid",
        "job_comment",
        total_length().cast("int").alias("total_length"),
        "camera",
    ]
    states = states.select(col("tick").alias("after"), *output_columns, "crew_size")
    return (
        validated.withColumns({"job_found": has_job, "ends": is_cancellation})
        .select("seq", "job_found", "error_code", "tick", "ends")
        .join(states, (col("tick") == col("after")) & ~col("ends"), "left")
        .drop("tick", "after", "ends")
    )
