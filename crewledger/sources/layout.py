"""Physical file layout that minimizes the files touched by small changes and lookups.

Job-related tables are range-partitioned by job id, with one file per range. Changes are
copy-on-write: Spark's ``_metadata`` column identifies the files containing the affected rows, only
those files are rewritten, and the new version references the rest. This works on any Parquet files,
but is most effective once they are range-partitioned, as they are after ``compact_books``.

Updates and deletes are partitioned by target file: one task reads a file and its changes and writes
the replacement, which avoids shuffling existing rows and preserves range partitioning. The changes
are stored alongside the new files and later used to diff the two versions.

Requests and corrections identify jobs by case-insensitive address, which id ranges cannot prune on.
Range-partitioned ``jobs`` files therefore store a ``site_hash`` with a Parquet Bloom filter. For a
small batch, the hashes are pushed down to the scan to skip row groups with no match.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    nvl2,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from crewledger.functions.rules import gross_pay, total_length
from crewledger.sources.schemas import JOB_ID_COLUMNS, JOBS
from crewledger.sources.versions import (
    SCHEMAS,
    TablePaths,
    PendingVersion,
    ensure_checkpoint_dir,
    read_json,
    write_json,
)

# Target file size, which bounds the data rewritten for a single changed row.
FILE_BYTES = 128 << 20

# Files are retained for every version, so use stronger compression than Spark's default.
COMPRESSION = "zstd"

# Marker file for a range-partitioned directory.
RANGES_MARKER = "_RANGES"

# Marker file for a directory produced by patching other files. Describes the updates and deletes.
PATCH_MARKER = "_PATCH"

# Maximum changes per task for an in-memory hash join. Above this, use sort-merge, which can spill.
MAX_HASHED_CHANGES = 1_000_000

# Each file bundle adds a union branch to the write plan, so this bounds the plan size.
BUNDLES_PER_WRITE = 200

# A batch with more addresses would match most row groups, so it falls back to a full scan of jobs.
MAX_LOOKUP_SITES = 2000

# A batch probes each Bloom filter many times, so the false positive rate must be low.
# The row group limit keeps each filter within 1 MB.
BLOOM_OPTIONS = {
    "parquet.bloom.filter.enabled#site_hash": "true",
    "parquet.bloom.filter.fpp#site_hash": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.block.row.count.limit": "250000",
}


def site_hash() -> Column:
    """Return a case-insensitive hash of ``address``."""
    return xxhash64(lower("address"))


def to_storage_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's schema columns, followed by its derived column if it has one."""
    derived = {
        "jobs": lambda: site_hash().alias("site_hash"),
        "expendables": lambda: total_length().cast("int").alias("total_length"),
        "monthly_wage": lambda: gross_pay("wage_month").alias("wage_for_bill"),
    }
    return df.select(
        *SCHEMAS[table].names, *([derived[table]()] if table in derived else [])
    )


def plain_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the decoded path format used in marker files."""
    scheme, host, path, _, _ = urlsplit(uri)
    return f"{scheme}:{'//' if host else ''}{host}{unquote(path)}"


def list_data_files(spark: SparkSession, table: str, parts: list[str]) -> list[str]:
    """List the data files under the given table paths."""
    return sorted(
        map(plain_path, spark.read.schema(SCHEMAS[table]).parquet(*parts).inputFiles())
    )


def get_file_sizes(spark: SparkSession, parts: list[str]) -> dict[str, int]:
    """Return the size in bytes of each data file under the given paths, without opening any."""
    if not parts:
        return {}
    files_df = spark.read.format("binaryFile").load(parts)
    file_stats = files_df.select("_metadata.file_path", "length").collect()
    return {plain_path(uri): size for uri, size in file_stats}


def find_range_partitioned_paths(spark: SparkSession, paths: list[str]) -> set[str]:
    """Return the directories and files in ``paths`` that are range-partitioned."""
    # Spark names its output files "part-...", so strip that to get the directory.
    directories = {path: path.rpartition("/part-")[0] or path for path in paths}
    range_dirs = {
        directory
        for directory in set(directories.values())
        if read_json(spark, f"{directory}/{RANGES_MARKER}")
    }
    return {path for path, directory in directories.items() if directory in range_dirs}


def range_key(table: str) -> list[str]:
    """Return a table's range partitioning and sort columns, with the job id first if it has one."""
    key = (
        [JOB_ID_COLUMNS[table], "id"]
        if table in JOB_ID_COLUMNS
        else SCHEMAS[table].names[:2]
    )
    return list(dict.fromkeys(key))


def write_parts(
    parts: list[DataFrame], table: str, path: str, are_ranges: bool
) -> None:
    """Write one file per partition of ``parts``, and add the range marker if ``are_ranges``."""
    options = BLOOM_OPTIONS if are_ranges and table == "jobs" else {}
    for offset in range(0, len(parts), BUNDLES_PER_WRITE):
        df = to_storage_schema(
            reduce(DataFrame.union, parts[offset : offset + BUNDLES_PER_WRITE]), table
        )
        df = df if are_ranges else df.drop("site_hash")
        writer = df.write.mode("append" if offset else "error")
        writer.options(compression=COMPRESSION, **options).parquet(path)
    if are_ranges:
        write_json(
            parts[0].sparkSession, f"{path}/{RANGES_MARKER}", {"key": range_key(table)}
        )


def range_partition_rows(df: DataFrame, table: str, n_files: int) -> DataFrame:
    """Range-partition rows into ``n_files`` balanced, sorted partitions. A job may span several."""
    key = range_key(table)
    return df.repartitionByRange(n_files, *key).sortWithinPartitions(*key)


def paths_excluding_files(books: TablePaths, table: str, files: list[str]) -> list[str]:
    """Return a table's paths without ``files``, expanding the directories that contain them."""
    parent_dirs = {
        str(directory) for file in files for directory in PurePosixPath(file).parents
    }
    affected_dirs = [
        part for part in books[table] if str(PurePosixPath(part)) in parent_dirs
    ]
    unaffected_paths = [part for part in books[table] if part not in affected_dirs]
    candidate_paths = [
        *unaffected_paths,
        *(list_data_files(books.spark, table, affected_dirs) if affected_dirs else []),
    ]
    excluded_files = set(files)
    return [path for path in candidate_paths if path not in excluded_files]


def replace_files(
    version: PendingVersion, table: str, files: list[str], df: DataFrame, n_files: int
) -> None:
    """Replace ``files`` with the range-partitioned rows of ``df``, keeping the table's other paths."""
    partitioned_df = range_partition_rows(df, table, n_files)
    write_parts([partitioned_df], table, f"{version}/{table}.parquet", are_ranges=True)
    version.kept[table] = paths_excluding_files(version.books, table, files)


def read_with_file_metadata(books: TablePaths, table: str) -> DataFrame:
    """Read a table with a ``stored_in`` struct holding the path and size of each row's source file."""
    df = books.spark.read.schema(SCHEMAS[table]).parquet(*books[table])
    return df.withColumn(
        "stored_in", struct("_metadata.file_path", "_metadata.file_size")
    )


def rewrite_files(
    version: PendingVersion,
    table: str,
    places: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the files listed in ``places.stored_in`` by applying ``transform`` to their rows.

    The table's other files are unchanged. Nothing is written if ``places`` is empty.
    """
    files = places.select("stored_in.*").distinct().collect()
    sizes = {plain_path(uri): size for uri, size in files}
    if sizes:
        df = version.books.spark.read.schema(SCHEMAS[table]).parquet(*sizes)
        n_files = max(len(sizes), math.ceil(sum(sizes.values()) / FILE_BYTES))
        replace_files(version, table, list(sizes), transform(df), n_files)


def bundle_files(files: list[dict], n_tasks: int) -> list[list[dict]]:
    """Bin-pack small files into bundles, targeting about ``n_tasks`` tasks.

    A bundle exceeds ``FILE_BYTES`` only if it consists of a single oversized file.
    """
    max_bytes = min(FILE_BYTES, sum(file["size"] for file in files) / n_tasks)
    bundles, bundle_bytes = [], math.inf
    for file in files:
        if bundle_bytes + file["size"] > max_bytes:
            bundles.append([])
            bundle_bytes = 0
        bundles[-1].append(file)
        bundle_bytes += file["size"]
    return bundles


def apply_patch(df: DataFrame, patch: dict) -> DataFrame:
    """Overwrite the patch's columns with values from the ``new`` struct where it is not null."""
    return df.withColumns(
        {name: nvl2("new", f"new.{name}", name) for name in patch["columns"]}
    )


def patched_rows(
    spark: SparkSession,
    table: str,
    patch: dict,
    bundle: list[dict],
    changed_only: bool = False,
    as_range: bool = False,
) -> DataFrame:
    """Read a bundle of files and apply a patch's updates and deletes.

    With ``changed_only``, return only the pre-images of the affected rows, with ``is_deleted`` and,
    if the patch sets any column, ``updates`` describing the changes.

    Both sides of each join are coalesced to one partition to avoid a shuffle. A file too large for
    one task is shuffled instead, and ``as_range`` splits it into several range partitions.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(*[file["path"] for file in bundle])
    changes = spark.read.schema(StructType.fromJson(patch["schema"]))
    changes = changes.parquet(*[file["changes"] for file in bundle])
    n_files = math.ceil(sum(file["size"] for file in bundle) / FILE_BYTES)
    fits_in_memory = sum(file["n_changes"] for file in bundle) <= MAX_HASHED_CHANGES
    join_hint = "shuffle_hash" if n_files == 1 and fits_in_memory else "merge"
    if n_files == 1:
        df, changes = df.coalesce(1), changes.coalesce(1)

    # Avoid semi and anti joins: Spark would push them below the coalesce, forcing a shuffle.
    if changed_only:
        update_aggs = [collect_list("new").alias("updates")] if patch["columns"] else []
        changes_by_id_df = changes.groupBy("id").agg(
            bool_or("is_deleted").alias("is_deleted"), *update_aggs
        )
        df = df.join(changes_by_id_df.hint(join_hint), "id")
    else:
        if patch["deletes"]:
            deletes_df = changes.filter("is_deleted").select("id", "is_deleted")
            df = df.join(deletes_df.hint(join_hint), "id", "left").filter(
                isnull("is_deleted")
            )
        if patch["columns"]:
            updates_df = changes.filter(~col("is_deleted")).select("id", "new")
            df = apply_patch(df.join(updates_df.hint(join_hint), "id", "left"), patch)
        df = df.select(*SCHEMAS[table].names)

    if n_files > 1:
        return range_partition_rows(df, table, n_files) if as_range else df
    df = df.sortWithinPartitions(*range_key(table)) if as_range else df
    # coalesce(2) still yields one partition but hides that from the planner, which would otherwise
    # run a union of these bundles in a single task.
    return df.coalesce(2)


def merge_rows(
    version: PendingVersion,
    table: str,
    updated: DataFrame | None = None,
    deleted: DataFrame | None = None,
) -> None:
    """Apply updates and deletes to a table, rewriting only the affected files.

    ``updated`` and ``deleted`` have one row per ``id`` with its ``stored_in``; ``updated`` also has
    the new column values. Both are evaluated twice, so they should come from files or a checkpoint.
    """
    books, spark = version.books, version.books.spark
    changes, update_columns = [], []
    if updated is not None:
        update_columns = sorted({*updated.columns} & {*SCHEMAS[table].names} - {"id"})
        new_values = struct(*update_columns).alias("new")
        changes.append(
            updated.select(
                "id", "stored_in", lit(False).alias("is_deleted"), new_values
            )
        )
    if deleted is not None:
        changes.append(deleted.select("id", "stored_in", lit(True).alias("is_deleted")))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes)

    file_key = sha2("stored_in.file_path", 256).alias("file")
    file_stats = (
        changes.groupBy("stored_in")
        .count()
        .select("stored_in.*", "count", file_key)
        .collect()
    )
    if not file_stats:
        return
    if deleted is not None:
        # Capture the id high-water mark first, since the row with the highest id may be deleted.
        books.last_id(table)

    changes_dir = f"{version}/changes_to_{table}"
    changes = changes.select("*", file_key).drop("stored_in")
    changes.hint("rebalance", "file").write.partitionBy("file").parquet(changes_dir)
    schema = changes.drop("file").schema.jsonValue()
    patch = {
        "schema": schema,
        "columns": update_columns,
        "deletes": deleted is not None,
    }
    files = [
        {
            "path": plain_path(uri),
            "size": size,
            "n_changes": n,
            "changes": f"{changes_dir}/file={key}",
        }
        for uri, size, n, key in sorted(file_stats)
    ]
    paths = [file["path"] for file in files]
    version.kept[table] = paths_excluding_files(books, table, paths)

    # The range marker covers a whole directory, so range-partitioned and unordered files can't mix.
    range_paths = find_range_partitioned_paths(spark, paths) | {
        file["path"] for file in files if file["size"] > FILE_BYTES
    }
    output_dir = f"{version}/{table}.parquet"
    for are_ranges in (True, False):
        matching_files = [
            file for file in files if (file["path"] in range_paths) == are_ranges
        ]
        if not matching_files:
            continue
        if range_paths and not are_ranges:
            output_dir = f"{version}/unordered_{table}.parquet"
            version.kept[table].append(output_dir)
        bundles = bundle_files(matching_files, spark.sparkContext.defaultParallelism)
        parts = [
            patched_rows(spark, table, patch, bundle, as_range=are_ranges)
            for bundle in bundles
        ]
        write_parts(parts, table, output_dir, are_ranges)
        write_json(spark, f"{output_dir}/{PATCH_MARKER}", patch | {"bundles": bundles})


def read_diff_candidates(
    spark: SparkSession,
    table: str,
    before: list[str],
    after: list[str],
    read_once: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read two snapshots of a table from their paths, skipping rows known to be unchanged.

    Skips files shared by both snapshots and rows that ``merge_rows`` copied unmodified from one to
    the other. Updated rows appear in both results; ``read_once`` checkpoints them to avoid
    scanning their files once per result.
    """
    columns = SCHEMAS[table].names
    old_files, new_files = (
        set(list_data_files(spark, table, paths)) for paths in (before, after)
    )
    old_files, new_files = old_files - new_files, new_files - old_files
    old_parts, new_parts = [], []
    for directory in sorted({file.rpartition("/")[0] for file in new_files}):
        patch = read_json(spark, f"{directory}/{PATCH_MARKER}")
        if patch is None:
            continue
        replaced_files = {
            file["path"] for bundle in patch["bundles"] for file in bundle
        }
        written_files = set(list_data_files(spark, table, [directory]))
        if replaced_files <= old_files and written_files <= new_files:
            old_files, new_files = old_files - replaced_files, new_files - written_files
            read_changed_rows = partial(
                patched_rows, spark, table, patch, changed_only=True
            )
            changed_df = reduce(
                DataFrame.union, map(read_changed_rows, patch["bundles"])
            )
            # A delete-only patch contributes no rows to the new side of the diff.
            if patch["columns"]:
                if read_once:
                    ensure_checkpoint_dir(spark)
                    changed_df = changed_df.checkpoint()
                updated_df = changed_df.filter(~col("is_deleted"))
                updated_df = apply_patch(
                    updated_df.withColumn("new", explode("updates")), patch
                )
                new_parts.append(updated_df.select(*columns))
            old_parts.append(changed_df.select(*columns))

    def read_snapshot(files: set[str], parts: list[DataFrame]) -> DataFrame:
        df = spark.read.schema(SCHEMAS[table]).parquet(*sorted(files))
        # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
        return reduce(DataFrame.union, parts, df if files else df.limit(0))

    return read_snapshot(old_files, old_parts), read_snapshot(new_files, new_parts)


def prefilter_by_site(jobs: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Filter jobs by ``site_hash`` if ``addresses_df`` has at most ``MAX_LOOKUP_SITES`` addresses.

    The result may include jobs at other addresses, so the caller must still match on address.
    """
    hashes = addresses_df.select(site_hash()).distinct().take(MAX_LOOKUP_SITES + 1)
    if len(hashes) > MAX_LOOKUP_SITES:
        return jobs
    return jobs.filter(col("site_hash").isin([value for value, in hashes]))


def read_jobs_by_site(books: TablePaths, addresses_df: DataFrame) -> DataFrame:
    """Read jobs at the addresses in ``addresses_df``, pruning others where the file layout allows."""
    spark = books.spark
    hashed_paths = (
        find_range_partitioned_paths(spark, books["jobs"])
        if books.is_version
        else set()
    )
    if not hashed_paths:
        return books.read("jobs")
    schema_with_hash = StructType([*JOBS, StructField("site_hash", LongType())])
    filtered_df = prefilter_by_site(
        spark.read.schema(schema_with_hash).parquet(*sorted(hashed_paths)), addresses_df
    )
    unhashed_paths = [path for path in books["jobs"] if path not in hashed_paths]
    return filtered_df.drop("site_hash").union(
        spark.read.schema(JOBS).parquet(*unhashed_paths)
    )
