"""Publish the ledger to the Spark catalog so that any session can query it with SQL.

A *release* copies a ledger version into read-optimized external tables. Rows are partitioned by
job month, ``month_start``, so a query on one month prunes all other partitions. Jobs, materials,
crews and costs are also bucketed by job id, so they can be joined without a shuffle.

Releases are incremental: only changed month partitions are written, and the others point to the
directories of earlier releases. Readers access these tables only through views::

    costs, wages, ..., job_overview    stable views, created once
    published                          a union view over the nine tables of the latest release
    costs_<release>, ...               the external tables

Altering ``published`` switches all views atomically, so no query sees a partial release. The
optimizer prunes the unused union branches: a query on ``costs`` scans only its underlying table.
"""

import hashlib
import math
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, pmod, trunc

from crewledger.functions.rules import MONTH_NAMES
from crewledger.functions.threads import parallel_map
from crewledger.sources.layout import (
    BLOOM_OPTIONS,
    COMPRESSION,
    FILE_BYTES,
    to_storage_schema,
    prefilter_by_site,
    get_file_sizes,
    read_diff_candidates,
)
from crewledger.sources.schemas import JOB_ID_COLUMNS, LEDGER_TABLES, LENGTH_COLUMNS
from crewledger.sources.versions import (
    SCHEMAS,
    TablePaths,
    get_latest_version,
    new_version,
    glob_paths,
    read_json,
    write_json,
)

SERVED_TABLES = [*LEDGER_TABLES, "logs"]
BUCKETED_TABLES = ["jobs", "expendables", "executants", "costs"]

# The value Spark uses in the partition directory name when the month is null.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# SQL view equivalents of ``reports.job_overview`` and ``reports.monthly_wage_statement``.
VIEWS = {
    "job_overview": f"""
        SELECT job_date, address, job_comment, type_name,
            {" + ".join(f"int({name})" for name in LENGTH_COLUMNS)} AS total_length,
            int(camera) AS camera_count, job_cost, crew_size, is_paid
        FROM {{database}}.jobs
        JOIN {{database}}.expendables ON expendables.job_id = jobs.id
        JOIN {{database}}.costs ON costs.job_id = jobs.id
        JOIN (SELECT job, count(*) AS crew_size FROM {{database}}.executants GROUP BY job)
            ON job = jobs.id
        JOIN {{database}}.job_types ON job_types.id = type_id
    """,
    "monthly_wage_statement": f"""
        WITH people AS (
            SELECT id AS worker_id, concat_ws(' ', first_name, surname) AS worker_name,
                lower(first_name) AS name_key
            FROM {{database}}.workers
        ),
        assignments AS (
            SELECT worker AS worker_id, year(job_date) AS pay_year, month(job_date) AS month_no,
                count(*) AS job_count
            FROM {{database}}.executants JOIN {{database}}.jobs ON job = jobs.id
            GROUP BY ALL
        ),
        counts AS (
            SELECT /*+ REBALANCE */ name_key, pay_year, month_no, sum(job_count) AS job_count
            FROM assignments JOIN people USING (worker_id)
            GROUP BY ALL
        ),
        closed AS (
            SELECT *, int(array_position(
                split('{" ".join(MONTH_NAMES).lower()}', ' '), lower(pay_month)
            )) AS month_no
            FROM {{database}}.monthly_wage
        )
        SELECT concat_ws(' ', pay_month, string(pay_year)) AS month_year, worker_name,
            wage_month AS net_wage, wage_for_bill AS gross_wage, job_count
        FROM closed JOIN people USING (worker_id) JOIN counts USING (name_key, pay_year, month_no)
    """,
}


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def job_months(books: TablePaths) -> DataFrame:
    month_start = trunc("job_date", "month").alias("month_start")
    return books.read("jobs").select(col("id").alias("of_job"), month_start)


def with_month(books: TablePaths, table: str) -> DataFrame:
    """Read a table with the ``month_start`` partition column, null for rows without a dated job."""
    df = to_storage_schema(books.read(table), table)
    if table == "jobs":
        return df.withColumn("month_start", trunc("job_date", "month"))
    if table not in JOB_ID_COLUMNS:
        return df.withColumn("month_start", lit(None).cast("date"))
    join_condition = col(JOB_ID_COLUMNS[table]) == col("of_job")
    return df.join(job_months(books), join_condition, "left").drop("of_job")


def find_differing_rows(
    before: TablePaths, after: TablePaths, table: str, *columns: str
) -> DataFrame:
    """Return the values of ``columns`` whose row counts differ between two versions of a table.

    Rows known to be unchanged are skipped, and rows that only moved to another file cancel out in
    the aggregation.
    """
    snapshots = read_diff_candidates(after.spark, table, before[table], after[table])
    old_df, new_df = (
        df.withColumn("sign", lit(sign)) for df, sign in zip(snapshots, [-1, 1])
    )
    net_counts_df = (
        old_df.union(new_df).groupBy(*columns).agg(F.sum("sign").alias("sign"))
    )
    return net_counts_df.filter(col("sign") != 0)


def find_changed_months(before: TablePaths, after: TablePaths, table: str) -> set[str]:
    """Return the month partitions of a table whose rows differ between two ledger versions."""
    if table not in JOB_ID_COLUMNS:
        return {NULL_MONTH_PARTITION} if before[table] != after[table] else set()

    # Inserting or deleting a job, or changing its date, also affects its child rows' partitions.
    job_ids = []
    if before[table] != after[table]:
        diff_df = find_differing_rows(before, after, table, *SCHEMAS[table].names)
        job_ids.append(diff_df.select(col(JOB_ID_COLUMNS[table]).alias("of_job")))
    if before["jobs"] != after["jobs"]:
        changed_jobs_df = find_differing_rows(before, after, "jobs", "id", "job_date")
        job_ids.append(changed_jobs_df.select(col("id").alias("of_job")))
    if not job_ids:
        return set()

    job_ids = reduce(DataFrame.union, job_ids).distinct()
    old_df, new_df = (
        job_ids.join(job_months(books), "of_job", "left") for books in (before, after)
    )
    # Safe to collect: at most one row per calendar month.
    months = (
        old_df.union(new_df)
        .select(col("month_start").cast("string"))
        .distinct()
        .collect()
    )
    return {month or NULL_MONTH_PARTITION for month, in months}


def create_table(
    qualified_name: str, table: str, df: DataFrame, location: str, buckets: int
) -> None:
    """Create the external table for one release of ``table``."""
    columns = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
    clauses = ["PARTITIONED BY (month_start)", f"LOCATION {to_sql_literal(location)}"]
    if table in BUCKETED_TABLES:
        bucket_key = JOB_ID_COLUMNS[table]
        clauses.append(
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS"
        )
    options = {"compression": COMPRESSION} | (BLOOM_OPTIONS if table == "jobs" else {})
    options_sql = ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
    clauses.append(f"OPTIONS ({options_sql})")
    df.sparkSession.sql(
        f"CREATE TABLE {qualified_name} ({columns}) USING parquet {' '.join(clauses)}"
    )


def write_month_partitions(
    qualified_name: str,
    table: str,
    df: DataFrame,
    buckets: int,
    months: set[str] | None,
) -> None:
    """Write the given ``months`` (all if None), rebalanced by month and bucket to limit small files."""
    if months is not None:
        dates = [
            lit(month).cast("date") for month in months if month != NULL_MONTH_PARTITION
        ]
        month = col("month_start")
        df = df.filter(
            month.isin(dates) | (month.isNull() & lit(NULL_MONTH_PARTITION in months))
        )
    # Match Spark's bucket assignment formula. The rebalance hint splits oversized partitions.
    bucket = (
        pmod(F.hash(JOB_ID_COLUMNS[table]), buckets)
        if table in BUCKETED_TABLES
        else lit(0)
    )
    rebalanced_df = df.withColumn("bucket", bucket).hint(
        "rebalance", "month_start", "bucket"
    )
    rebalanced_df.drop("bucket").write.insertInto(qualified_name)


def build_release_table(
    qualified_name: str,
    table: str,
    books: TablePaths,
    location: str,
    buckets: int,
    base_manifest: dict | None,
) -> tuple[dict[str, str], dict[str, str]]:
    """Build one release table and return its written and reused partition paths, keyed by month.

    ``base_manifest`` describes the release to build on incrementally; if None, all months are written.
    """
    spark, df = books.spark, with_month(books, table)
    changed_months, reused = None, {}
    if base_manifest:
        changed_months = find_changed_months(
            TablePaths(spark, base_manifest["books"]), books, table
        )
        reused = {
            month: path
            for month, path in base_manifest["folders"][table].items()
            if month not in changed_months
        }

    create_table(qualified_name, table, df, location, buckets)
    if changed_months != set():
        write_month_partitions(qualified_name, table, df, buckets, changed_months)
    if reused:
        partitions = [
            f"PARTITION (month_start = {'null' if month == NULL_MONTH_PARTITION else to_sql_literal(month)}) "
            f"LOCATION {to_sql_literal(path)}"
            for month, path in reused.items()
        ]
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(partitions)}")
    # Spark needs size statistics to broadcast the table or use it for dynamic partition pruning.
    spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS NOSCAN")

    written = glob_paths(spark, f"{location}/month_start=*")
    return {path.rpartition("=")[2]: path for path in written}, reused


def switch_published_release(
    spark: SparkSession, database: str, tables: dict[str, str], books: TablePaths
) -> None:
    """Point the ``published`` view at a release's tables and create any missing views."""
    table_dtypes = {
        table: dict(spark.table(name).dtypes) for table, name in tables.items()
    }
    all_dtypes = reduce(dict.__or__, table_dtypes.values())
    union_branches = []
    for table, name in tables.items():
        select_exprs = [
            (
                column
                if column in table_dtypes[table]
                else f"CAST(NULL AS {dtype}) AS {column}"
            )
            for column, dtype in all_dtypes.items()
        ]
        union_branches.append(
            f"SELECT '{table}' AS ledger_table, {', '.join(select_exprs)} FROM {name}"
        )

    # Unlike CREATE OR REPLACE, ALTER is atomic: the view is never temporarily missing.
    published_view = f"{database}.published"
    command = "ALTER" if spark.catalog.tableExists(published_view) else "CREATE"
    spark.sql(
        f"{command} VIEW {published_view} AS {' UNION ALL '.join(union_branches)}"
    )
    properties = ", ".join(
        f"'paths.{table}' = '{fingerprint(books[table])}'" for table in tables
    )
    spark.sql(f"ALTER VIEW {published_view} SET TBLPROPERTIES ({properties})")

    definitions = {}
    for table, columns in table_dtypes.items():
        projection = ", ".join(
            name for name in columns if name != "month_start" or table in JOB_ID_COLUMNS
        )
        definitions[table] = (
            f"SELECT {projection} FROM {published_view} WHERE ledger_table = '{table}'"
        )
    definitions |= {
        view: query.format(database=database) for view, query in VIEWS.items()
    }
    for view, query in definitions.items():
        if not spark.catalog.tableExists(f"{database}.{view}"):
            spark.sql(f"CREATE VIEW {database}.{view} AS {query}")


def publish_ledger(
    books: TablePaths, database: str, output_dir: str, buckets: int | None = None
) -> list[tuple[str, int, int]]:
    """Publish ``books`` to ``database`` and return each table's written and reused partition counts.

    Releases are stored in ``output_dir``. Each is diffed against the previous release's source
    files, so those must still exist. An unversioned directory may change in place, so it is always
    written in full.
    """
    if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain name for a database.")
    spark = books.spark
    last_release = get_latest_version(spark, output_dir)
    last_manifest = (
        read_json(spark, f"{last_release}/release.json") if last_release else {}
    )
    if not (buckets or last_manifest):
        sizes = get_file_sizes(
            spark, [path for table in BUCKETED_TABLES for path in books[table]]
        )
        buckets = max(2, math.ceil(sum(sizes.values()) / FILE_BYTES))
    buckets = buckets or last_manifest["buckets"]
    is_incremental = (
        books.is_version
        and last_manifest.get("is_version")
        and last_manifest["buckets"] == buckets
    )

    # Dropping a database deletes its directory, so keep it separate from the release directories.
    database_location = to_sql_literal(f"{output_dir}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}")
    with new_version(spark, output_dir) as release:
        suffix = re.sub(r"\W", "_", release.rpartition("/")[2]).lower()
        tables = {table: f"{database}.{table}_{suffix}" for table in SERVED_TABLES}

        def build_table(table: str) -> tuple[dict[str, str], dict[str, str]]:
            base_manifest = last_manifest if is_incremental else None
            return build_release_table(
                tables[table],
                table,
                books,
                f"{release}/{table}",
                buckets,
                base_manifest,
            )

        partitions = dict(zip(tables, parallel_map(spark, build_table, tables)))
        partition_paths = {
            table: written | reused for table, (written, reused) in partitions.items()
        }
        manifest = {"books": books, "is_version": books.is_version, "buckets": buckets}
        manifest |= {
            "tables": tables,
            "folders": partition_paths,
            "replaces": last_manifest.get("tables", {}),
        }
        write_json(spark, f"{release}/release.json", manifest)

    switch_published_release(spark, database, tables, books)
    # Keep the previous release for in-flight queries and drop the one before it.
    # The tables are external, so their files are not deleted.
    for name in last_manifest.get("replaces", {}).values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return [
        (table, len(written), len(reused))
        for table, (written, reused) in partitions.items()
    ]


def read_served_tables(
    books: TablePaths, database: str | None, *tables: str
) -> list[DataFrame]:
    """Read tables of ``books`` from ``database``, or directly from their paths if it is None."""
    if database is None:
        return [books.read(table) for table in tables]
    properties = dict(
        books.spark.sql(f"SHOW TBLPROPERTIES {database}.published").collect()
    )
    for table in tables:
        if properties.get(f"paths.{table}") != fingerprint(books[table]):
            raise ValueError(
                f"{database} serves other {table} than {books.source}; publish it."
            )
    return [books.spark.table(f"{database}.{table}") for table in tables]


def find_jobs(keys_df: DataFrame, database: str) -> DataFrame:
    """Look up published jobs by ``job_date``, case-insensitive ``address`` and ``type_id``.

    The scan is pruned to the keys' month partitions. For a small batch, Bloom filters also skip
    row groups with no matching address. A key containing a null never matches.
    """
    keys_df = keys_df.select("job_date", "address", "type_id").dropna()
    # Safe to collect: at most one row per calendar month.
    months = (
        keys_df.select(trunc("job_date", "month").cast("string")).distinct().collect()
    )
    partition_filter = col("month_start").isin(
        [lit(month).cast("date") for month, in months]
    )
    jobs_df = prefilter_by_site(
        keys_df.sparkSession.table(f"{database}.jobs").filter(partition_filter), keys_df
    )

    site = lower("address").alias("site")
    join_keys_df = keys_df.select("job_date", site, "type_id")
    matched_df = jobs_df.select("*", site).join(
        join_keys_df, join_keys_df.columns, "left_semi"
    )
    return matched_df.select(*LEDGER_TABLES["jobs"].names)
