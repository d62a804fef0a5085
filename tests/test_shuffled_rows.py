"""Tests that small changes do not trigger full-table shuffles. All test data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from crewledger.cli import JOBS
from crewledger.functions.validation import NO_ERROR, reject_duplicates
from crewledger.plans import changes
from crewledger.sources import catalog, layout
from crewledger.sources.versions import (
    get_latest_version,
    new_version,
    resolve_table_paths,
)
from tests.sample_books import JOB_TYPES, edit, read_rows, write_ledger_tables

N_JOBS = 20_000


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by the session's tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.fixture
def books(tmp_path, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = [7919 * n % N_JOBS for n in range(N_JOBS)]
    jobs = [
        {
            "id": i,
            "type_id": 2,
            "job_date": date(2021, 1 + i % 12, 5),
            "address": f"Site {i}",
        }
        for i in ids
    ]
    return write_ledger_tables(
        tmp_path / "books",
        job_types=JOB_TYPES,
        workers=[{"id": 1, "first_name": "Ann", "surname": "One"}],
        jobs=jobs,
        costs=[{"id": n, "job_id": i, "job_cost": 10} for n, i in enumerate(ids)],
        wages=[
            {"id": n, "job_id": i, "worker_id": 1, "wage": 10}
            for n, i in enumerate(ids)
        ],
        row_edits=[edit(1, "jobs", "delete", job_id=5)],
    )


def delete_wages(spark, input_dir, output_dir, condition):
    """Delete the wages matching the condition and return the newly published ledger version."""
    with new_version(
        spark, str(output_dir), resolve_table_paths(spark, input_dir)
    ) as version:
        deleted_df = layout.read_with_file_metadata(version.books, "wages").filter(
            condition
        )
        layout.merge_rows(version, "wages", deleted=deleted_df)
    return version


def test_delete_and_change_log_do_not_shuffle_unchanged_rows(spark, books, tmp_path):
    baseline_bytes = get_shuffle_write_bytes(spark)

    version = delete_wages(spark, books, tmp_path / "out", "job_id = 5")
    before, after = (
        resolve_table_paths(spark, snapshot)["wages"] for snapshot in (books, version)
    )
    change_rows = changes.diff_table_rows(spark, "wages", before, after).collect()

    assert get_shuffle_write_bytes(spark) - baseline_bytes < N_JOBS
    assert [(row.change_kind, row.job_id) for row in change_rows] == [("delete", 5)]
    assert {row["job_id"] for row in read_rows(version, "wages")} == {
        *range(N_JOBS)
    } - {5}


def test_files_are_rewritten_in_separate_tasks(spark, books, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "BUNDLES_PER_WRITE", 2)
    with monkeypatch.context() as patch:
        patch.setattr(layout, "FILE_BYTES", 50_000)
        multi_file_version = delete_wages(spark, books, tmp_path / "out", "job_id = 5")
    monkeypatch.setattr(
        layout, "bundle_files", lambda files, _: [[file] for file in files]
    )

    version = delete_wages(
        spark, multi_file_version, tmp_path / "out", "job_id % 2 = 0"
    )

    before, after = (
        layout.list_data_files(
            spark, "wages", resolve_table_paths(spark, snapshot)["wages"]
        )
        for snapshot in (multi_file_version, version)
    )
    assert len(after) == len(before) > 2 and layout.find_range_partitioned_paths(
        spark, after
    ) == set(after)
    job_ids = sorted(row["job_id"] for row in read_rows(version, "wages"))
    assert job_ids == [i for i in range(1, N_JOBS, 2) if i != 5]


def test_incorrectly_restored_ledger_is_not_published(
    spark, books, tmp_path, monkeypatch
):
    original_restore = changes.restore_table
    monkeypatch.setattr(
        changes,
        "restore_table",
        lambda *args: original_restore(*args).replace(7, 8, "id"),
    )

    with pytest.raises(ValueError, match="does not restore"):
        JOBS["log_and_restore_changes"](spark, books, f"{tmp_path}/out")

    assert get_latest_version(spark, f"{tmp_path}/out/restored") is None


def get_compression_codecs(files):
    row_groups = [
        pq.read_metadata(file.removeprefix("file:")).row_group(0) for file in files
    ]
    return {row_group.column(0).compression for row_group in row_groups}


def test_catalog_diff_does_not_shuffle_unchanged_rows(spark, books, tmp_path):
    version = delete_wages(spark, books, tmp_path / "out", "job_id = 5")
    before, after = (
        resolve_table_paths(spark, snapshot) for snapshot in (books, version)
    )
    baseline_bytes = get_shuffle_write_bytes(spark)

    rows = catalog.find_differing_rows(
        before, after, "wages", "id", "job_id", "wage"
    ).collect()

    assert get_shuffle_write_bytes(spark) - baseline_bytes < N_JOBS
    assert [(row.job_id, row.sign) for row in rows] == [(5, -1)]
    assert catalog.find_changed_months(before, after, "wages") == {"2021-06-01"}


def test_unique_key_check_does_not_shuffle_existing_keys(spark, books):
    existing_keys_df = resolve_table_paths(spark, books).read("jobs").select("id")
    status_columns = dict.fromkeys(["error_code", "error_text"], lit(NO_ERROR))
    incoming_df = spark.range(N_JOBS - 1, N_JOBS + 1).withColumns(
        status_columns | {"seq": col("id")}
    )
    baseline_bytes = get_shuffle_write_bytes(spark)

    validated_rows = reject_duplicates(
        incoming_df, existing_keys_df, ["id"], ["seq"], "the id is taken"
    ).collect()

    assert get_shuffle_write_bytes(spark) - baseline_bytes < N_JOBS
    assert [row.id for row in validated_rows if row.error_code == NO_ERROR] == [N_JOBS]


def test_replay_does_not_shuffle_unaffected_rows(spark, books, tmp_path):
    baseline_bytes = get_shuffle_write_bytes(spark)

    JOBS["replay_all_feeds"](spark, books, f"{tmp_path}/out")

    assert get_shuffle_write_bytes(spark) - baseline_bytes < 25 * N_JOBS
    version = get_latest_version(spark, f"{tmp_path}/out")
    for table, column in [("jobs", "id"), ("costs", "job_id"), ("wages", "job_id")]:
        remaining_ids = sorted(row[column] for row in read_rows(version, table))
        assert remaining_ids == [i for i in range(N_JOBS) if i != 5]
