"""Tests for state persisted across ledger versions. All names and addresses are synthetic."""

from datetime import date, datetime

import pytest

from crewledger.cli import JOBS
from crewledger.sources.versions import (
    StaleVersionError,
    get_latest_version,
    new_version,
    list_published_versions,
    resolve_table_paths,
)
from tests.sample_books import JOB_TYPES, Ledger, to_multiset, edit, write_ledger_tables

CLOSED_AT = datetime(2021, 5, 1)
BOOKED_AT = datetime(2021, 6, 1)

# Three jobs with one worker each. The first two have costs and wages; the third is not priced yet.
SAMPLE_TABLES = {
    "job_types": JOB_TYPES,
    "workers": [{"id": i, "first_name": "Ann", "surname": f"No{i}"} for i in (1, 2)],
    "jobs": [
        {"id": i, "type_id": 3, "job_date": date(2021, 3, 5), "address": f"Site {i}"}
        for i in (1, 2, 3)
    ],
    "expendables": [{"id": i, "job_id": i, "camera": 2} for i in (1, 2, 3)],
    "executants": [{"id": i, "job": i, "worker": 1 + i % 2} for i in (1, 2, 3)],
    "costs": [{"id": i, "job_id": i, "job_cost": 1000} for i in (1, 2)],
    "wages": [
        {
            "id": i,
            "job_id": i,
            "worker_id": 1 + i % 2,
            "wage": 1000,
            "created_at": BOOKED_AT,
        }
        for i in (1, 2)
    ],
}
REQUEST = {"request_id": 1, "type_name": "demount", "crew": '["Ann No1"]'}


def test_publishing_from_stale_version_fails(spark, tmp_path):
    ledger = Ledger(spark, tmp_path, **SAMPLE_TABLES)
    ledger.run("price_jobs")

    with pytest.raises(StaleVersionError, match="is newer than"):
        JOBS["sort_by_month_name"](spark, ledger.opening, ledger.output_dir)

    assert len(ledger.rows("costs")) == 3


def test_only_first_concurrent_run_to_commit_is_published(spark, tmp_path):
    table_paths = resolve_table_paths(spark, write_ledger_tables(tmp_path / "in"))
    output_dir = str(tmp_path / "out")

    with pytest.raises(StaleVersionError, match="Another run"):
        with new_version(spark, output_dir, table_paths):
            with new_version(spark, output_dir, table_paths) as committed_version:
                pass

    assert list_published_versions(spark, output_dir) == [
        get_latest_version(spark, output_dir)
    ]
    assert (
        resolve_table_paths(spark, get_latest_version(spark, output_dir)).source
        == committed_version
    )


@pytest.mark.parametrize(
    "name, table, column, values",
    [
        ("tariff_change_impact", "job_types", "tariff", [1, 9000, 3]),
        ("reprice_on_materials_update", "expendables", "camera", [1, 2, 3]),
    ],
)
def test_out_of_order_edit_leaves_value_and_timestamp_unchanged(
    spark, tmp_path, name, table, column, values
):
    ledger = Ledger(spark, tmp_path, **SAMPLE_TABLES)
    original_row = ledger.rows(table)[0]

    # The first edit to arrive is a no-op update, but it still supersedes edits with a lower seq.
    row_snapshots = []
    for seq in (1, 0, 2):
        change = edit(
            seq, table, "update", job_id=1, type_id=1, **{column: values[seq]}
        )
        ledger.run(name, {"row_edits": [change]})
        row_snapshots.append(
            {field: ledger.rows(table)[0][field] for field in original_row}
        )

    assert (
        row_snapshots[:2] == [original_row] * 2
        and row_snapshots[2][column] == values[2]
    )


def test_streams_resume_after_table_rewrite_without_duplicates(spark, tmp_path):
    closed_month = dict(
        id=1, worker_id=2, pay_year=2021, pay_month="march", created_at=CLOSED_AT
    )
    ledger = Ledger(spark, tmp_path, **SAMPLE_TABLES, monthly_wage=[closed_month])
    streams = [
        "stream_costs",
        "stream_wages",
        "stream_open_month_pay",
        "stream_late_wages",
    ]

    def run_streams():
        results = [
            JOBS[name](spark, ledger.latest, f"{tmp_path}/{name}") for name in streams
        ]
        return [result.collect() for result in results]

    ledger.run("price_jobs")
    initial_results = run_streams()
    # Rewrite all three source tables of the streams, then add one job.
    ledger.run(
        "reprice_on_materials_update",
        {
            "row_edits": [
                edit(job, "expendables", "update", job_id=job, camera=5)
                for job in (2, 3)
            ]
        },
    )
    assert [to_multiset(rows) for rows in run_streams()] == [
        to_multiset(rows) for rows in initial_results
    ]
    ledger.run(
        "ingest_jobs", {"job_requests": [{**REQUEST, "job_date": date(2021, 3, 9)}]}
    )
    costs, wages, open_month_pay, alerts = run_streams()

    assert sorted(costs) == [(1, 1000), (2, 1000), (3, 1000), (4, 2000)]
    assert wages == initial_results[1] == [(3, 2, 1000)]
    assert [(row.worker_id, row.wage_rows, row.net_wage) for row in open_month_pay] == [
        (1, 2, 3000)
    ]
    assert [alert.wage_id for alert in alerts] == [1]


def test_stream_on_missing_feed_starts_empty(spark, tmp_path):
    with new_version(spark, str(tmp_path), {"job_requests": []}) as version:
        pass

    assert JOBS["stream_request_volume"](spark, version).collect() == []
