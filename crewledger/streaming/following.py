"""Capture inserts into the ledger's costs and wages while other jobs modify those tables.

Like an insert trigger, the stream fires once for each new row and never for an update or a delete.
It is stateless: every version lists the full history of insert paths, and
Spark's file source tracks which of their files it has processed.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nullif,
    regexp_extract,
    zeroifnull,
)

from crewledger.functions.rules import DEFAULT_RUN_TIME
from crewledger.operators import corrections, costing, edits
from crewledger.plans.changes import run_chain
from crewledger.plans.upkeep import compact_books
from crewledger.sources.schemas import AMOUNT_COLUMNS, LEDGER_TABLES
from crewledger.sources.versions import (
    get_stream_source_glob,
    read_accumulated_table,
    new_scratch_dir,
    resolve_table_paths,
)

# Extracts the version name from a data file's path.
VERSION_PATH_PATTERN = r"/(v\d{8}T\d{12}-\w{8})/[^/]+/[^/]+$"

# Memory budget for sorting one range partition: under half of a default executor's per-task memory.
SORT_BYTES = 192 << 20


def stream_bookings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append a row to ``bookings`` for each cost and wage, with its first-seen values.

    The first run reads the current ledger snapshot. Each later run, on the same or a newer
    version, reads the rows inserted since, even those corrected or deleted in the meantime. Rows
    are written exactly once through Spark's file sink and include the ``version`` they were
    read from, which is null for the initial tables. Returns all bookings written so far.
    """
    paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    bookings_path = f"{output_dir}/bookings.parquet"

    version = regexp_extract("_metadata.file_path", VERSION_PATH_PATTERN, 1)
    bookings = [
        spark.readStream.schema(LEDGER_TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(get_stream_source_glob(paths, table, output_dir))
        .select(
            nullif(version, lit("")).alias("version"),
            lit(table).alias("ledger_table"),
            col("id").alias("row_id"),
            "job_id",
            worker_id.alias("worker_id"),
            col(AMOUNT_COLUMNS[table]).alias("amount"),
        )
        for table, worker_id in [
            ("costs", lit(None).cast("long")),
            ("wages", col("worker_id")),
        ]
    ]
    bookings = reduce(DataFrame.union, bookings)
    (
        bookings.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(bookings_path)
        .awaitTermination()
    )
    return read_accumulated_table(spark, bookings_path, bookings.schema)


def stream_new_bookings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Capture new bookings across a pipeline of six jobs that insert, correct and delete them.

    The stream runs on the initial ledger, after the third job, and after the sixth once the ledger
    is compacted. Returns each booking with the ``step`` that inserted it, or 0 for existing rows.
    """
    initial_paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    split_wages = partial(costing.split_wages, run_time=run_time)
    steps = [
        split_wages,
        partial(corrections.correct_wages, run_time=run_time),
        costing.price_jobs,
        corrections.correct_costs,
        edits.cascade_delete_jobs,
        split_wages,
        partial(compact_books, sort_bytes=SORT_BYTES),
    ]

    for num_steps in (0, 3, len(steps)):
        versions = run_chain(
            spark, steps[:num_steps], initial_paths, f"{output_dir}/books"
        )
        bookings_df = stream_bookings(spark, versions[-1], f"{output_dir}/stream")

    version_names = lit([version.rpartition("/")[2] for version in versions[1:]])
    step = zeroifnull(array_position(version_names, col("version"))).cast("int")
    return bookings_df.select(
        step.alias("step"), "ledger_table", "job_id", "worker_id", "amount"
    )
