"""Resolve input table paths, write versioned output, and publish completed versions to readers.

Plain Parquet has no transactions. A batch job therefore never changes a table in place: it writes
to a new version directory under its output directory and adds a manifest file last::

    <output_dir>/v20240201T093000123456-1f3a9c2e/wages.parquet          replaces wages
    <output_dir>/v20240201T093000123456-1f3a9c2e/added_costs.parquet    appends to costs
    <output_dir>/v20240201T093000123456-1f3a9c2e/_PUBLISHED

The manifest lists the paths of every table, changed or not, so each version is a complete snapshot
of the ledger and an append writes only its new rows. Readers use the latest version with a manifest,
which makes each run atomic. An interrupted run can simply be restarted from its input.

The manifest also stores metadata that cannot be derived from the rows: the run's parent version,
each table's id high-water mark, and the paths where rows were first inserted.
"""

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import DataType, StructType

from crewledger.sources.schemas import (
    BATCH_ID,
    FEEDS,
    FOREIGN_KEYS,
    JOURNALS,
    LEDGER_TABLES,
)

PUBLISHED_MARKER = "_PUBLISHED"

SCHEMAS = LEDGER_TABLES | JOURNALS | FEEDS

# Tables whose inserts trigger downstream processing and can be read as streaming sources.
STREAMED_TABLES = ["expendables", "costs", "wages"]

# Primary and foreign key columns, as (table, column, referenced table).
ID_REFERENCES = [(name, "id", name) for name in LEDGER_TABLES] + FOREIGN_KEYS


class StaleVersionError(RuntimeError):
    """Raised when a run tries to publish over a version newer than its base version."""


class TablePaths(dict[str, list[str]]):
    """Mapping of each table and feed to its paths, with version metadata.

    ``source`` is the directory the paths were resolved from, or None for a new ledger. ``marks``
    holds the known id high-water marks. ``inserts`` holds every path that rows were inserted
    through, including paths that are no longer part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: dict[str, list[str]],
        source: str | None = None,
    ):
        super().__init__(paths)
        self.spark = spark
        self.source = source
        self.is_version = False
        self.marks: dict[str, int] = {}
        self.inserts: dict[str, list[str]] = {}
        self.handed_out: set[str] = set()

    def read(self, table: str) -> DataFrame:
        """Read a table, journal or feed with its declared schema."""
        df = self.spark.read.schema(SCHEMAS[table]).parquet(*self[table])
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
        return df if self[table] else df.limit(0)

    def closed_months(self) -> DataFrame:
        """Read ``monthly_wage`` with its stored precision, or widened if the precision may vary."""
        widened_df = self.read("monthly_wage")
        if len(self["monthly_wage"]) != 1:
            return widened_df
        return self.spark.read.parquet(*self["monthly_wage"]).select(widened_df.columns)

    def closed_months_type(self) -> DataType:
        """Return the data type of ``wage_month`` as read by ``closed_months``."""
        return self.closed_months().schema["wage_month"].dataType

    def last_ids(self, *tables: str) -> dict[str, int]:
        """Return each table's id high-water mark; new rows must use higher ids.

        A table is scanned only if its high-water mark is not yet known.
        """
        uncached_tables = [table for table in tables if table not in self.marks]
        if uncached_tables:
            tables_to_scan = {
                table
                for table, _, ref_table in ID_REFERENCES
                if ref_table in uncached_tables
            }
            self.marks |= get_max_ids(
                {table: self.read(table) for table in tables_to_scan}, *uncached_tables
            )
        return {table: self.marks[table] for table in tables}

    def last_id(self, table: str) -> int:
        return self.last_ids(table)[table]

    def hand_out(self, table: str, last_id: int) -> None:
        """Record the last id assigned by this run, to avoid a scan when publishing."""
        self.marks[table] = last_id
        self.handed_out.add(table)


class PendingVersion(str):
    """Directory of an unpublished version whose base snapshot is ``books``.

    Writing a table fully replaces the stored one, unless ``kept`` lists existing paths to retain.
    Such a partial rewrite may update and delete rows; if it introduces new ids, it
    must record the highest with ``hand_out``.
    """

    books: TablePaths
    kept: dict[str, list[str]]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must point to shared storage. Only a local session falls
    back to a temporary directory, because all of its tasks run on the same machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="crewledger-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path on shared storage, for intermediate tables or as a default output."""
    return f"{ensure_checkpoint_dir(spark)}/crewledger-{uuid.uuid4().hex}"


def get_max_ids(tables: dict[str, DataFrame], *target_tables: str) -> dict[str, int]:
    """Compute the maximum id in use for ``target_tables`` (default: all tables) in one pass.

    Orphaned foreign keys also count as in use, because a new row that reused such an id
    would be linked to another row's crew or wages.
    """
    target_tables = target_tables or tuple(tables)
    ids = []
    for name, df in tables.items():
        columns = [
            col(column).alias(ref_table)
            for table, column, ref_table in ID_REFERENCES
            if table == name and ref_table in target_tables
        ]
        if columns:
            ids.append(df.select(columns))
    ids = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ids)
    max_id_exprs = [
        greatest(F.max(table), lit(0)).alias(table) for table in target_tables
    ]
    return ids.agg(*max_id_exprs).first().asDict()


def resolve_table_paths(
    spark: SparkSession, ledger_dir: str, feeds_dir: str | None = None
) -> TablePaths:
    """Resolve the paths of each table and feed from a published version or a plain directory.

    A version records its feed paths; ``feeds_dir`` overrides them. A journal that has never been
    written to has no paths, which Spark reads as an empty table.
    """
    base_dir = qualify_path(spark, ledger_dir)
    ledger = TablePaths(spark, {name: [] for name in SCHEMAS}, source=base_dir)
    manifest = read_json(spark, f"{base_dir}/{PUBLISHED_MARKER}")
    if manifest is None:
        existing_journals = _list_tables(
            spark, base_dir, "{" + ",".join(JOURNALS) + "}"
        )
        ledger |= {
            name: [f"{base_dir}/{name}.parquet"]
            for name in [*LEDGER_TABLES, *FEEDS, *existing_journals]
        }
    else:
        ledger |= {name: paths for name, paths in manifest.items() if name in SCHEMAS}
        ledger.is_version = True
        ledger.marks, ledger.inserts = manifest.get("_marks", {}), manifest.get(
            "_inserts", {}
        )
    if feeds_dir:
        base_dir = qualify_path(spark, feeds_dir)
        ledger |= {name: [f"{base_dir}/{name}.parquet"] for name in FEEDS}
    return ledger


def get_stream_source_glob(ledger: TablePaths, table: str, stream_dir: str) -> str:
    """Return the glob pattern that the stream in ``stream_dir`` uses to read a table or feed.

    Updates, deletes and compaction rewrite existing rows into new files, which a stream would treat
    as inserts. The pattern therefore covers the table's snapshot at the stream's first start, which
    is recorded next to its checkpoint, plus the insert paths added since.
    """
    paths, insert_paths = ledger[table], ledger.inserts.get(table, [])
    if table in STREAMED_TABLES:
        snapshot_path = f"{stream_dir}/first_start/{table}.json"
        initial_snapshot = read_json(ledger.spark, snapshot_path)
        if initial_snapshot is None:
            write_json(
                ledger.spark, snapshot_path, {"paths": paths, "inserts": insert_paths}
            )
        elif ledger.is_version:
            initial_inserts = set(initial_snapshot["inserts"])
            paths = [
                *initial_snapshot["paths"],
                *(path for path in insert_paths if path not in initial_inserts),
            ]

    # A glob lets a stream read files as well as directories, and is allowed to match nothing.
    paths = paths or [f"{stream_dir}/no_{table}"]
    common_dir = os.path.commonprefix(paths).rpartition("/")[0]
    return (
        common_dir
        + "/{"
        + ",".join(path[len(common_dir) + 1 :] for path in paths)
        + "}"
    )


@contextmanager
def new_version(
    spark: SparkSession,
    output_dir: str | None,
    based_on: dict[str, list[str]] | None = None,
) -> Iterator[PendingVersion]:
    """Yield a new version directory, and publish it if the block exits without an error.

    The version contains the tables in ``based_on``, with the block's overwrites and appends applied.
    Without ``output_dir`` it is written to a scratch directory, which is useful for trial runs.

    A base snapshot from ``resolve_table_paths`` must be the latest version in ``output_dir``, if any.
    Anything else would discard another run's changes, and raises ``StaleVersionError``.
    """
    ledger = (
        based_on
        if isinstance(based_on, TablePaths)
        else TablePaths(spark, based_on or {})
    )
    output_dir = qualify_path(spark, output_dir or new_scratch_dir(spark))
    started_at = datetime.now(timezone.utc)
    version = PendingVersion(
        f"{output_dir}/v{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )
    version.books, version.kept = ledger, {}

    prior_versions = list_published_versions(spark, output_dir) if ledger.source else []
    if prior_versions and prior_versions[-1] != ledger.source:
        raise StaleVersionError(
            f"{prior_versions[-1]} is newer than {ledger.source}; start from it."
        )

    def has_publish_conflict() -> bool:
        return bool(
            ledger.source
            and {*list_published_versions(spark, output_dir)}
            - {*prior_versions, version}
        )

    yield version

    manifest_path = f"{version}/{PUBLISHED_MARKER}"
    manifest = _build_manifest(version)
    if not has_publish_conflict():
        write_json(spark, manifest_path, manifest)
        # If two concurrent runs both pass the first check, at least one detects the conflict here.
        if not has_publish_conflict():
            return
        file_system, path = _hadoop_path(spark, manifest_path)
        file_system.rename(path, path.suffix(".withdrawn"))
    raise StaleVersionError(
        f"Another run has published in {output_dir}; start from its books."
    )


def _build_manifest(version: PendingVersion) -> dict:
    """Build a version's manifest from the tables written to its directory."""
    ledger, spark = version.books, version.books.spark
    written_tables = _list_tables(spark, version)
    paths = dict(ledger)
    insert_paths = dict(ledger.inserts)
    dfs_to_scan = {}
    for table in ledger:
        rewritten_paths, appended_paths = (
            [f"{version}/{name}.parquet"] if name in written_tables else []
            for name in (table, f"added_{table}")
        )
        retained_paths = version.kept.get(
            table, [] if rewritten_paths else ledger[table]
        )
        paths[table] = [*retained_paths, *rewritten_paths, *appended_paths]
        if table in STREAMED_TABLES:
            insert_paths[table] = [*insert_paths.get(table, []), *appended_paths]
        paths_to_scan = (
            appended_paths
            if table in version.kept
            else [*rewritten_paths, *appended_paths]
        )
        if (
            table in LEDGER_TABLES.keys() - ledger.handed_out
            and paths_to_scan
            and ledger.source
        ):
            dfs_to_scan[table] = spark.read.schema(SCHEMAS[table]).parquet(
                *paths_to_scan
            )

    # Capture high-water marks while replaced rows are still visible, then advance them with new ids.
    previous_marks = ledger.last_ids(*dfs_to_scan)
    ref_tables = {
        ref_table for table, _, ref_table in ID_REFERENCES if table in dfs_to_scan
    } & ledger.marks.keys()
    max_ids = get_max_ids(dfs_to_scan, *ref_tables) if ref_tables else {}
    high_water_marks = {
        table: max(mark, max_ids.get(table, mark))
        for table, mark in ledger.marks.items()
    }

    # Ids increase monotonically, so in a fully replaced table, rows above the previous mark are inserts.
    for table in STREAMED_TABLES:
        is_replaced = (
            table in written_tables
            and table in previous_marks
            and table not in version.kept
        )
        if is_replaced and high_water_marks[table] > previous_marks[table]:
            df = spark.read.schema(SCHEMAS[table]).parquet(f"{version}/{table}.parquet")
            path = f"{version}/inserted_{table}.parquet"
            df.filter(col("id") > previous_marks[table]).write.parquet(path)
            insert_paths[table].append(path)
    return paths | {
        "_parent": ledger.source,
        "_marks": high_water_marks,
        "_inserts": insert_paths,
    }


def new_staging_dir(output_dir: str) -> str:
    """Return a unique path under ``output_dir`` for staging steps that are published as one version."""
    return f"{output_dir}/steps/{uuid.uuid4().hex}"


def get_staged_table_paths(ledger: TablePaths, staging_dir: str) -> TablePaths:
    """Return the latest table paths in ``staging_dir``, to be published on top of ``ledger``."""
    staged = resolve_table_paths(
        ledger.spark, get_latest_version(ledger.spark, staging_dir)
    )
    staged |= {name: ledger[name] for name in FEEDS}
    staged.source = ledger.source
    return staged


def list_published_versions(spark: SparkSession, output_dir: str) -> list[str]:
    """List the published versions under ``output_dir``, oldest first."""
    file_system, pattern = _hadoop_path(spark, f"{output_dir}/v*/{PUBLISHED_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(
        f"{output_dir}/{marker.getPath().getParent().getName()}" for marker in markers
    )


def get_latest_version(spark: SparkSession, output_dir: str) -> str | None:
    """Return the latest published version under ``output_dir``, or None if there is none."""
    return max(list_published_versions(spark, output_dir), default=None)


def read_accumulated_table(
    spark: SparkSession, path: str, schema: StructType, before_batch: int | None = None
) -> DataFrame:
    """Read an incrementally built table, such as the log. It is empty before the first run.

    A micro-batch passes its own id as ``before_batch`` to exclude partial output from a failed
    attempt at the same batch.
    """
    file_system, table_path = _hadoop_path(spark, path)
    if not file_system.exists(table_path):
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    if before_batch is None:
        return spark.read.schema(schema).parquet(path)
    batches_df = spark.read.schema(StructType([*schema, BATCH_ID])).parquet(path)
    return batches_df.filter(col("batch_id") < before_batch).drop("batch_id")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file from any Hadoop file system, or return None if it does not exist."""
    file_system, file_path = _hadoop_path(spark, path)
    if not file_system.exists(file_path):
        return None
    stream = file_system.open(file_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Write a new small JSON file to a temporary path, then rename it once complete."""
    file_system, file_path = _hadoop_path(spark, path)
    temp_path = file_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    stream.write(json.dumps(value, indent=1).encode())
    stream.close()
    if not file_system.rename(temp_path, file_path):
        raise OSError(f"Could not write {path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    return _hadoop_path(spark, path)[1].toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, pattern = _hadoop_path(spark, pattern)
    return [
        entry.getPath().toString() for entry in file_system.globStatus(pattern) or []
    ]


def _list_tables(
    spark: SparkSession, directory: str, name_pattern: str = "*"
) -> set[str]:
    paths = glob_paths(spark, f"{directory}/{name_pattern}.parquet")
    return {path.rpartition("/")[2].removesuffix(".parquet") for path in paths}


def _hadoop_path(spark: SparkSession, path: str):
    """Resolve ``path`` with the Hadoop FileSystem API to support any storage Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
