"""Price jobs from their materials and split each price among the crew.

Booked costs and wages are historical records that reflect the tariffs and crews at booking time,
plus any manual edits. These operators therefore append missing rows and update only affected rows.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from crewledger.functions import rules
from crewledger.functions.journal import forget_outdated, build_journal_entries
from crewledger.functions.rules import DEFAULT_RUN_TIME, job_price
from crewledger.functions.sequences import assign_new_ids
from crewledger.functions.sieves import apply_bloom_filter
from crewledger.functions.threads import write_tables
from crewledger.functions.validation import CAMERA_RANGE, OUT_OF_RANGE
from crewledger.sources import schemas
from crewledger.sources.layout import read_with_file_metadata, merge_rows
from crewledger.sources.schemas import MONEY, MONEY_TOTAL
from crewledger.sources.versions import (
    new_version,
    new_scratch_dir,
    resolve_table_paths,
)


def price_materials(
    materials: DataFrame,
    jobs: DataFrame,
    job_types: DataFrame,
    included_cameras: int = rules.INCLUDED_CAMERAS,
    extra_camera_price: Decimal = rules.EXTRA_CAMERA_PRICE,
) -> DataFrame:
    """Add ``job_cost`` to rows with a ``job_id`` and ``camera`` count, dropping unmatched jobs."""
    # IDs are unique, so the broadcast table has at most four rows.
    tariffs = job_types.filter(col("id").isin(rules.TARIFF_TYPES)).select(
        col("id").alias("type_id"), "tariff"
    )
    price = job_price("tariff", included_cameras, extra_camera_price)
    return (
        materials.join(jobs.select(col("id").alias("job_id"), "type_id"), "job_id")
        .join(broadcast(tariffs), "type_id", "left")
        .select(*materials.columns, price.alias("job_cost"))
    )


def split_costs(
    costs: DataFrame, executants: DataFrame, once_each: bool = False
) -> DataFrame:
    """Split each ``job_cost`` in ``costs`` equally among the job's crew members.

    Shares are rounded to cents independently, half away from zero, without redistributing the
    remainder. Each crew row gets a share; ``once_each`` deduplicates by job and worker, keeping the
    lowest ID. Returns the columns of ``costs`` plus ``worker_id``, ``crew_size`` and ``wage``, with
    ``id`` taken from the crew row.
    """
    spark = costs.sparkSession
    scratch_dir = new_scratch_dir(spark)

    # Materialize the costs so Spark knows their size. If they are small, Spark uses them to filter
    # crews during the scan. Otherwise, the Bloom filter drops most other crews before the shuffle.
    costs = costs.drop("id")
    costs.write.parquet(scratch_dir)
    costs = spark.read.schema(costs.schema).parquet(scratch_dir)
    crews = executants.select("id", "job", "worker").toDF("id", "job_id", "worker_id")
    members = apply_bloom_filter(crews, costs.select("job_id")).join(
        costs, "job_id", "left_semi"
    )
    if once_each:
        members = members.groupBy("job_id", "worker_id").agg(F.min("id").alias("id"))
    members = members.checkpoint()

    shares = (
        members.groupBy("job_id")
        .agg(count("*").alias("crew_size"))
        .join(costs, "job_id")
        .withColumn("wage", (col("job_cost") / col("crew_size")).cast(MONEY))
    )
    # The rebalance hint gives the join a separate shuffle, so AQE can handle skew from large crews.
    return members.join(shares.hint("rebalance"), "job_id")


def price_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    included_cameras: int = rules.INCLUDED_CAMERAS,
    extra_camera_price: Decimal = rules.EXTRA_CAMERA_PRICE,
) -> DataFrame:
    """Price every job that has materials but no costs row yet.

    Appends the new rows to ``costs``, and returns their ``job_id`` and ``job_cost``.
    """
    paths = resolve_table_paths(spark, input_dir)
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])

    unpriced = expendables.select("job_id", "camera").join(costs, "job_id", "left_anti")
    priced = price_materials(
        unpriced, jobs, job_types, included_cameras, extra_camera_price
    )
    new_costs = assign_new_ids(priced.select("job_id", "job_cost"), paths, "costs")

    with new_version(spark, output_dir, paths) as version:
        new_costs.select(*costs.columns).write.parquet(f"{version}/added_costs.parquet")
    return new_costs.select("job_id", "job_cost")


def split_wages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Split each booked cost that has no wages yet equally among the job's crew.

    Costs are deduplicated by job and crews by job and worker, keeping the lowest ID. A null cost
    produces null wages, and a job without a crew produces no rows. Appends the new rows to
    ``wages``, and returns them with their crew size.
    """
    paths = resolve_table_paths(spark, input_dir)
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    unallocated_costs = (
        costs.join(wages.select("job_id").distinct(), "job_id", "left_anti")
        .groupBy("job_id")
        .agg(min_by("job_cost", "id").alias("job_cost"))
    )
    shares = split_costs(unallocated_costs, executants, once_each=True)
    shares = assign_new_ids(
        shares.select("job_id", "worker_id", "crew_size", "wage"), paths, "wages"
    )
    new_wages = shares.drop("crew_size").withColumns(
        {"created_at": now, "updated_at": now}
    )

    with new_version(spark, output_dir, paths) as version:
        new_wages.select(*wages.columns).write.parquet(f"{version}/added_wages.parquet")
    return shares.drop("id")


def derive_on_insert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Book costs and then wages for every job that has materials but no costs or wages yet.

    Materials are deduplicated by job and crews by job and worker, keeping the lowest ID. Publishes
    ``costs`` and ``wages`` atomically, so readers never see a cost without its wages.
    Returns one row per new wage; a job without a crew has one row with a null ``worker_id``.
    """
    paths = resolve_table_paths(spark, input_dir)
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    booked_jobs = costs.select("job_id").union(wages.select("job_id")).distinct()
    new_materials = (
        expendables.join(booked_jobs, "job_id", "left_anti")
        .groupBy("job_id")
        .agg(min_by("camera", "id").alias("camera"))
    )
    priced = price_materials(new_materials, jobs, job_types).select(
        "job_id", "job_cost"
    )
    new_costs = assign_new_ids(priced, paths, "costs")

    shares = split_costs(new_costs, executants, once_each=True)
    shares = assign_new_ids(
        shares.select("job_id", "worker_id", "job_cost", "wage"), paths, "wages"
    )
    new_wages = shares.drop("job_cost").withColumns(
        {"created_at": now, "updated_at": now}
    )

    with new_version(spark, output_dir, paths) as version:
        new_costs, new_wages = new_costs.select(*costs.columns), new_wages.select(
            *wages.columns
        )
        write_tables(version, {"added_costs": new_costs, "added_wages": new_wages})

    costs_without_crew = new_costs.join(
        shares.select("job_id").distinct(), "job_id", "left_anti"
    )
    return shares.unionByName(costs_without_crew, allowMissingColumns=True).drop("id")


def price_on_job_insert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price jobs on insert using a flat tariff, without waiting for their materials.

    Only mounting and dismounting qualify. Writes ``priced_jobs`` and ``refused_jobs``, and returns
    every job with an ``accepted`` flag.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])

    has_flat_price = col("type_id").isin(rules.MOUNT, rules.DEMOUNT)
    flat_prices = job_types.select(
        col("id").alias("type_id"), col("tariff").alias("job_cost")
    ).filter(has_flat_price)
    # IDs are unique, so the broadcast table has at most two rows.
    quotes = jobs.join(broadcast(flat_prices), "type_id", "left").select(
        col("id").alias("job_id"),
        "job_date",
        "job_cost",
        has_flat_price.alias("accepted"),
    )

    with new_version(spark, output_dir, paths) as version:
        priced = quotes.filter(col("accepted")).select("job_id", "job_date", "job_cost")
        priced.write.parquet(f"{version}/priced_jobs.parquet")
        rejected = jobs.filter(~has_flat_price).select(
            col("id").alias("job_id"), "type_id"
        )
        rejected.write.parquet(f"{version}/refused_jobs.parquet")
    return quotes


def reprice_on_materials_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Apply camera count corrections and propagate them to costs and wages.

    For each job, the valid count with the highest ``seq`` takes precedence, even over edits in
    later runs. If it differs from the stored count and the job is priced by camera count, the
    booked cost is recomputed at the current tariff and reallocated. Writes the changed parts of
    ``expendables``, ``costs`` and ``wages``, plus ``refused_edits`` and ``repriced_jobs``.
    Returns ``repriced_jobs``.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")
    scratch_dir = new_scratch_dir(spark)

    updates = row_edits.filter(
        (col("edited_table") == "expendables")
        & (col("verb") == "update")
        & array_contains("given", "camera")
    ).select("seq", "job_id", "camera")
    is_valid = col("camera").isNull() | col("camera").between(*CAMERA_RANGE)
    rejected = (
        updates.filter(~is_valid).distinct().withColumn("error_code", lit(OUT_OF_RANGE))
    )
    latest_updates = (
        updates.filter(is_valid)
        .groupBy("job_id")
        .agg(
            F.max("seq").alias("seq"),
            max_by("camera", "seq").cast("byte").alias("new_camera"),
        )
    )

    matched = (
        read_with_file_metadata(paths, "expendables")
        .join(latest_updates, "job_id")
        .transform(
            forget_outdated, paths.read("set_values"), "expendables", {"camera": "seq"}
        )
        .filter(col("seq").isNotNull())
        .checkpoint()
    )
    changed = matched.filter(~col("new_camera").eqNullSafe(col("camera")))
    changed = changed.select(
        "id", "stored_in", "job_id", col("new_camera").alias("camera")
    )

    new_counts = changed.select("job_id", col("camera").cast("int"))
    camera_priced_jobs = jobs.filter(
        col("type_id").isin(rules.MOUNT, rules.CAMERA_WORK)
    )
    prices = price_materials(new_counts, camera_priced_jobs, job_types)
    prices.write.parquet(scratch_dir)
    prices = spark.read.schema(prices.schema).parquet(scratch_dir)

    crews = executants.select(col("job").alias("job_id")).join(
        prices, "job_id", "left_semi"
    )
    repriced = (
        prices.withColumnRenamed("job_cost", "new_cost")
        .join(costs.select("job_id", col("job_cost").alias("old_cost")), "job_id")
        .join(crews.groupBy("job_id").count(), "job_id", "left")
        .withColumn("new_wage", try_divide("new_cost", "count").cast(MONEY))
        .select("job_id", "camera", "old_cost", "new_cost", "new_wage")
    )

    with new_version(spark, output_dir, paths) as version:
        rejected.write.parquet(f"{version}/refused_edits.parquet")
        merge_rows(version, "expendables", changed)
        journal_entries = build_journal_entries(
            matched, "expendables", {"camera": "seq"}
        )
        journal_entries.write.parquet(f"{version}/added_set_values.parquet")
        repriced.write.parquet(f"{version}/repriced_jobs.parquet")
        repriced = spark.read.schema(repriced.schema).parquet(
            f"{version}/repriced_jobs.parquet"
        )

        # Deduplicate to one row per job. A separate shuffle lets AQE handle skew from large crews.
        amounts = (
            repriced.select("job_id", "new_cost", "new_wage")
            .distinct()
            .hint("rebalance")
        )
        for table, new_amount in [("costs", "new_cost"), ("wages", "new_wage")]:
            column = schemas.AMOUNT_COLUMNS[table]
            updated = (
                read_with_file_metadata(paths, table)
                .join(amounts, "job_id")
                .filter(~col(new_amount).eqNullSafe(col(column)))
                .select(
                    "id",
                    "stored_in",
                    col(new_amount).alias(column),
                    now.alias("updated_at"),
                )
            )
            merge_rows(version, table, updated.checkpoint())
    return repriced


def sync_wages_with_crews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reconcile booked wages with crews that changed after booking.

    When a job's payees no longer match its crew, deletes rows for removed workers, inserts rows for
    added workers and reallocates the cost. Other jobs keep their shares, even if unequal.
    Writes ``wages``, ``new_shares`` and ``wage_changes``, and returns the changes.
    """
    paths = resolve_table_paths(spark, input_dir)
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    keys = ["job_id", "worker_id"]
    old_wages = wages.select(
        *keys, col("id").alias("wage_id"), col("wage").alias("old_wage")
    )
    crews = executants.select("job", "worker", lit(1)).toDF(*keys, "in_crew")
    is_added = col("wage_id").isNull()
    is_removed = col("in_crew").isNull()

    # Aggregate the union of both tables to find the few jobs that need reconciliation.
    shares = (
        old_wages.unionByName(crews, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("wage_id").alias("wage_id"), F.sum("in_crew").alias("in_crew"))
        .groupBy("job_id")
        .agg(
            bool_or(is_added | is_removed).alias("drifted"),
            count("wage_id").alias("payees"),
            F.sum("in_crew").alias("crew_size"),
        )
        .filter(col("drifted") & (col("payees") > 0))
        .join(
            costs.groupBy("job_id").agg(max_by("job_cost", "id").alias("job_cost")),
            "job_id",
        )
        .select(
            "job_id", try_divide("job_cost", "crew_size").cast(MONEY).alias("share")
        )
    )
    change_kind = (
        when(is_added, "insert")
        .when(is_removed, "delete")
        .when(col("new_wage").eqNullSafe(col("old_wage")), "keep")
        .otherwise("update")
    )

    with new_version(spark, output_dir, paths) as version:
        shares.write.parquet(f"{version}/new_shares.parquet")
        shares = spark.read.schema(shares.schema).parquet(
            f"{version}/new_shares.parquet"
        )

        new_wages = crews.join(shares, "job_id").withColumnRenamed("share", "new_wage")
        # Rebalance to avoid skew: otherwise a large crew stays in one partition for the distinct.
        new_wages = new_wages.hint("rebalance", *keys).distinct()
        changes = (
            old_wages.join(shares, "job_id", "left_semi")
            .join(new_wages, keys, "full")
            .select(
                *keys,
                change_kind.alias("change_kind"),
                "old_wage",
                "new_wage",
                "wage_id",
            )
        )
        changes.write.parquet(f"{version}/wage_changes.parquet")
        changes = spark.read.schema(changes.schema).parquet(
            f"{version}/wage_changes.parquet"
        )

        row_changes = changes.filter(
            col("change_kind").isin("update", "delete")
        ).select(
            col("wage_id").alias("id"), "change_kind", col("new_wage").alias("wage")
        )
        row_changes = (
            read_with_file_metadata(paths, "wages")
            .select("id", "stored_in")
            .join(row_changes, "id")
            .checkpoint()
        )
        is_delete = col("change_kind") == "delete"
        updated = row_changes.filter(~is_delete).withColumn("updated_at", now)
        merge_rows(version, "wages", updated, deleted=row_changes.filter(is_delete))

        rows_to_insert = changes.filter(col("change_kind") == "insert").select(
            "job_id", "worker_id", col("new_wage").alias("wage")
        )
        inserted = assign_new_ids(rows_to_insert, paths, "wages").withColumns(
            {"created_at": now, "updated_at": now}
        )
        inserted.select(*wages.columns).write.parquet(f"{version}/added_wages.parquet")
    return changes.drop("wage_id")


def tariff_change_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Apply tariff updates and report how they would affect booked jobs, by job type.

    The highest ``seq`` takes precedence, even over edits in later runs. Writes ``job_types``.
    Booked costs are unchanged; the result compares their total with the same jobs priced at the
    current and new tariffs.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    now = lit(run_time.isoformat()).cast("timestamp_ntz")

    latest_updates = (
        row_edits.filter(
            (col("edited_table") == "job_types")
            & (col("verb") == "update")
            & array_contains("given", "tariff")
        )
        .groupBy(col("type_id").alias("id"))
        .agg(F.max("seq").alias("seq"), max_by("tariff", "seq").alias("sent_tariff"))
        .transform(
            forget_outdated, paths.read("set_values"), "job_types", {"tariff": "seq"}
        )
    )
    is_changed = col("seq").isNotNull() & ~col("sent_tariff").eqNullSafe(col("tariff"))
    updated_types = job_types.join(latest_updates, "id", "left").withColumns(
        {
            "old_tariff": col("tariff"),
            "tariff": when(is_changed, col("sent_tariff")).otherwise(col("tariff")),
            "updated_at": when(is_changed, now).otherwise(col("updated_at")),
        }
    )
    with new_version(spark, output_dir, paths) as version:
        updated_types.select(*job_types.columns).write.parquet(
            f"{version}/job_types.parquet"
        )
        journal_entries = build_journal_entries(
            updated_types, "job_types", {"tariff": "seq"}
        )
        journal_entries.write.parquet(f"{version}/added_set_values.parquet")

    # Jobs with the same type and camera count have the same price, so pre-aggregate and price each
    # group once.
    price_groups = (
        costs.filter(col("job_cost").isNotNull())
        .join(expendables.select("job_id", "camera"), "job_id")
        .join(jobs.select(col("id").alias("job_id"), "type_id"), "job_id")
        .groupBy("type_id", "camera")
        .agg(count("*").alias("jobs"), F.sum("job_cost").alias("booked"))
    )
    return (
        updated_types.withColumnsRenamed({"id": "type_id", "tariff": "new_tariff"})
        .join(price_groups, "type_id", "left")
        .groupBy("type_id", "old_tariff", "new_tariff")
        .agg(
            coalesce(F.sum("jobs"), lit(0)).alias("job_count"),
            F.sum("booked").cast(MONEY_TOTAL).alias("booked_total"),
            F.sum(job_price("old_tariff") * col("jobs"))
            .cast(MONEY_TOTAL)
            .alias("old_total"),
            F.sum(job_price("new_tariff") * col("jobs"))
            .cast(MONEY_TOTAL)
            .alias("new_total"),
        )
    )
