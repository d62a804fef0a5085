"""Job chains, where each step reads the previous step's ledger version, and their change log.

Each chain needs a dedicated ``output_dir``. Its first version is the initial ledger and each step
adds a version, so an interrupted chain resumes from the first unpublished step.
"""

from collections import defaultdict
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from crewledger.functions.rules import DEFAULT_RUN_TIME
from crewledger.operators import corrections, costing, edits, loading, payroll, reports
from crewledger.sources.layout import to_storage_schema, read_diff_candidates
from crewledger.sources.schemas import (
    AMOUNT_COLUMNS,
    FOREIGN_KEYS,
    JOB_ID_COLUMNS,
    LEDGER_TABLES,
    MONEY,
    MONEY_TOTAL,
)
from crewledger.sources.versions import (
    TablePaths,
    ensure_checkpoint_dir,
    get_latest_version,
    new_version,
    list_published_versions,
    new_scratch_dir,
    resolve_table_paths,
)

# Preserve null fields and microsecond precision so that rows round-trip through JSON losslessly.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def record_high_water_marks(opening: TablePaths, output_dir: str, *tables: str) -> None:
    """Compute, in one pass, the max ids of the tables a new chain inserts into or deletes from.

    The initial version carries them forward, so no step has to scan the ledger for its max ids.
    """
    if get_latest_version(opening.spark, output_dir) is None:
        opening.last_ids(*tables)


def run_chain(
    spark: SparkSession, steps: list[Callable], opening: TablePaths, output_dir: str
) -> list[str]:
    """Run any unpublished steps. Return the initial version followed by each step's version."""
    if get_latest_version(spark, output_dir) is None:
        with new_version(spark, output_dir, opening):
            pass
    steps_done = len(list_published_versions(spark, output_dir)) - 1
    for step in steps[steps_done:]:
        step(spark, get_latest_version(spark, output_dir), output_dir)
    return list_published_versions(spark, output_dir)[: 1 + len(steps)]


def books_after_each_change(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run loads, pricing, corrections, payroll and deletions, summarizing the ledger after each.

    Returns the row count, monetary total and null amount count of all eight tables and both views,
    as published at each step. Step 0 is the initial ledger.
    """
    steps = [
        loading.bulk_append_crews,
        partial(loading.bulk_append_materials, run_time=run_time),
        costing.price_jobs,
        partial(costing.split_wages, run_time=run_time),
        corrections.correct_costs,
        partial(corrections.correct_wages, run_time=run_time),
        partial(payroll.monthly_payroll, run_time=run_time),
        edits.cascade_delete_jobs,
        edits.cascade_delete_workers,
    ]
    initial_paths = resolve_table_paths(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    record_high_water_marks(
        initial_paths, output_dir, *JOB_ID_COLUMNS, "workers", "monthly_wage"
    )
    versions = run_chain(spark, steps, initial_paths, output_dir)

    views = {
        "job_overview": reports.job_overview,
        "monthly_wage_statement": reports.monthly_wage_statement,
    }
    source_tables = {name: [name] for name in LEDGER_TABLES} | {
        "job_overview": ["jobs", "job_types", "expendables", "costs", "executants"],
        "monthly_wage_statement": ["monthly_wage", "workers", "jobs", "executants"],
    }
    amounts = AMOUNT_COLUMNS | {
        "job_overview": "job_cost",
        "monthly_wage_statement": "net_wage",
    }

    # Compute a view once for all steps that share its input files. Table metrics are additive
    # across paths, so each path is read only once, regardless of later appends.
    steps_by_files = defaultdict(list)
    for step, version in enumerate(versions):
        paths = resolve_table_paths(spark, version)
        for relation, tables in source_tables.items():
            files = tuple(path for name in tables for path in paths[name])
            is_single_group = relation in views or not files
            for file_group in (
                [files] if is_single_group else [(path,) for path in files]
            ):
                steps_by_files[relation, file_group].append(step)
    files_by_steps = defaultdict(list)
    for (relation, file_group), step_ids in steps_by_files.items():
        files_by_steps[relation, tuple(step_ids)] += file_group

    metrics = defaultdict(list)
    for (relation, step_ids), files in files_by_steps.items():
        if relation in views:
            df = views[relation](spark, versions[step_ids[-1]])
        else:
            df = spark.read.schema(LEDGER_TABLES[relation]).parquet(*files)
        total, null_count = lit(None), lit(None)
        if relation in amounts:
            total = F.sum(amounts[relation])
            null_count = count_if(col(amounts[relation]).isNull())
        metrics[relation if relation in views else "tables"].append(
            df.agg(
                lit(list(step_ids)).alias("step"),
                lit(relation).alias("relation"),
                count("*").alias("row_count"),
                total.alias("money_total"),
                null_count.alias("unset_amounts"),
            )
        )

    # Snapshots of a view share shuffles, so run one query per view. In a single combined plan,
    # each of their many stages would make the driver replan the entire query.
    ensure_checkpoint_dir(spark)
    metrics = [reduce(DataFrame.union, dfs).checkpoint() for dfs in metrics.values()]
    return (
        reduce(DataFrame.union, metrics)
        .withColumn("step", explode("step"))
        .groupBy("step", "relation")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("money_total").cast(MONEY_TOTAL).alias("money_total"),
            F.sum("unset_amounts").alias("unset_amounts"),
        )
    )


def diff_table_rows(
    spark: SparkSession, table: str, before: list[str], after: list[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two table snapshots, given their paths."""
    snapshots = read_diff_candidates(spark, table, before, after, read_once=True)
    old_df, new_df = (
        df.select("id", struct("*").alias(name))
        for name, df in zip(["old", "new"], snapshots)
    )

    is_insert = col("old").isNull()
    is_delete = col("new").isNull()
    change_kind = (
        when(is_insert, "insert").when(is_delete, "delete").otherwise("update")
    )
    detail = when(is_delete, to_json(struct("id"))).otherwise(
        to_json("new", JSON_OPTIONS)
    )
    key_columns = {
        parent: column for child, column, parent in FOREIGN_KEYS if child == table
    }
    key_columns[table] = "id"
    job_id, worker_id = (
        (
            coalesce("new", "old")[key_columns[parent]]
            if parent in key_columns
            else lit(None)
        )
        for parent in ("jobs", "workers")
    )
    old_amount, new_amount = (
        (
            col(side)[AMOUNT_COLUMNS[table]]
            if table in AMOUNT_COLUMNS
            else lit(None).cast(MONEY)
        )
        for side in ("old", "new")
    )
    return (
        old_df.join(new_df, "id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            lit(table).alias("ledger_table"),
            change_kind.alias("change_kind"),
            job_id.cast("long").alias("job_id"),
            worker_id.cast("long").alias("worker_id"),
            old_amount.alias("old_amount"),
            new_amount.alias("new_amount"),
            detail.alias("detail"),
        )
    )


def restore_table(opening: DataFrame, table: str, log: DataFrame) -> DataFrame:
    """Rebuild a table by applying each row's latest logged change to the initial snapshot."""
    latest_changes = (
        log.filter(col("ledger_table") == table)
        .withColumn("row", from_json("detail", LEDGER_TABLES[table], JSON_OPTIONS))
        .groupBy(col("row.id").alias("id"))
        .agg(
            max_by(when(col("change_kind") != "delete", col("row")), "step").alias(
                "row"
            )
        )
    )
    upserts = latest_changes.filter(col("row").isNotNull()).select("row.*")
    return opening.join(latest_changes, "id", "left_anti").unionByName(upserts)


def checksum_terms(columns: list[str]) -> list[Column]:
    """Return the aggregate expressions that compute a ``checksum`` over the given columns."""
    # xxhash64 skips nulls, so pair each value with a null flag to preserve its position.
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)") for seed in range(2)
    ]
    sums = [F.sum(digest).alias(f"hash_{seed}") for seed, digest in enumerate(hashes)]
    return [count("*").alias("row_count"), *sums]


def checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and two sums of 64-bit row hashes."""
    return df.agg(*checksum_terms(df.columns)).first()


def log_and_restore_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    restore_step: int = 5,
) -> DataFrame:
    """Log the row-level changes of five jobs and replay them on the initial ledger to restore it.

    Each step's changes are published once, under ``change_log``, with the row as JSON in
    ``detail``. The ledger as of ``restore_step`` is rebuilt under ``restored`` and published only
    if each table's ``checksum`` matches that step's original output. Returns the full change log.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    steps = [
        partial(costing.derive_on_insert, run_time=run_time),
        corrections.correct_costs,
        partial(corrections.correct_wages, run_time=run_time),
        partial(edits.update_jobs, run_time=run_time),
        edits.cascade_delete_jobs,
    ]
    paths = resolve_table_paths(spark, input_dir)
    record_high_water_marks(paths, output_dir, *JOB_ID_COLUMNS)
    versions = run_chain(spark, steps, paths, output_dir)
    snapshots = [resolve_table_paths(spark, version) for version in versions]

    log_dir = f"{output_dir}/change_log"
    steps_logged = len(list_published_versions(spark, log_dir))
    for step, (before, after) in list(enumerate(pairwise(snapshots), 1))[steps_logged:]:
        # A step with no changes still publishes an empty log version.
        changed_tables = [
            name for name in LEDGER_TABLES if before[name] != after[name]
        ] or ["jobs"]
        diffs = [
            diff_table_rows(spark, name, before[name], after[name])
            for name in changed_tables
        ]
        diffs = reduce(DataFrame.union, diffs).select(lit(step).alias("step"), "*")
        with new_version(spark, log_dir) as log_version:
            diffs.write.parquet(log_version)
    log = spark.read.parquet(*list_published_versions(spark, log_dir))

    initial_paths = snapshots[0]
    target_paths = snapshots[restore_step]
    # This is an intentional rollback, so the restored ledger has no parent version. Keep the
    # latest high-water marks so that ids assigned by later steps are not reused.
    base_paths = TablePaths(spark, initial_paths)
    base_paths.marks = snapshots[-1].marks
    with new_version(spark, f"{output_dir}/restored", base_paths) as version:
        for name, schema in LEDGER_TABLES.items():
            if initial_paths[name] == target_paths[name]:
                continue
            initial_df = spark.read.schema(schema).parquet(*initial_paths[name])
            restored = restore_table(
                initial_df, name, log.filter(col("step") <= restore_step)
            )
            # Compute the checksum during the write to avoid reading the rows back.
            observation = Observation()
            restored = restored.observe(observation, *checksum_terms(schema.names))
            # Address hash lookups apply only to range-partitioned data.
            to_storage_schema(restored, name).drop("site_hash").write.parquet(
                f"{version}/{name}.parquet"
            )

            expected = checksum(spark.read.schema(schema).parquet(*target_paths[name]))
            if observation.get != expected.asDict():
                raise ValueError(
                    f"The log does not restore {name} as step {restore_step} left it."
                )
    return log
