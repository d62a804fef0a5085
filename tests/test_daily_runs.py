"""Tests for ledger state across consecutive runs. All names and addresses are synthetic."""

import json
from datetime import date, datetime

import pytest

from crewledger.cli import JOBS
from crewledger.operators import payroll
from crewledger.sources.schemas import LEDGER_TABLES, LENGTH_COLUMNS
from crewledger.sources.versions import get_latest_version, list_published_versions
from tests.sample_books import JOB_TYPES, to_multiset, read_rows, write_ledger_tables

WORKERS = [
    {"id": 1, "first_name": "Ann", "surname": "One"},
    {"id": 2, "first_name": "Bob", "surname": "Two"},
]
JOB = {
    "id": 10,
    "type_id": 2,
    "job_date": date(2021, 3, 5),
    "address": "Site 1",
    "is_paid": False,
}
MARCH = {"pay_year": 2021, "pay_month": "march"}

# One unpriced demount job with materials and a crew of two, plus a feed for each step.
UNPRICED_TABLES = {
    "job_types": JOB_TYPES,
    "workers": WORKERS,
    "jobs": [JOB],
    "expendables": [
        {"id": 1, "job_id": 10, "camera": 0, **dict.fromkeys(LENGTH_COLUMNS, 1)}
    ],
    "executants": [{"id": worker, "job": 10, "worker": worker} for worker in (1, 2)],
    "pay_corrections": [
        dict(seq=1, kind="wage", address="site 1", worker_name="ann one", amount=94)
    ],
    "payroll_requests": [{"request_id": 1, **MARCH, "worker_names": '["Ann One"]'}],
}


def test_late_request_gets_new_id_unless_it_duplicates_logged_request(spark, tmp_path):
    sites = {1: "Site A", 2: "Site B", 3: "Site C", 0: "site c"}
    months = {1: "may", 2: "june", 3: "july", 0: "JULY"}
    for day, request_ids in enumerate([[2, 3], [0, 1, 2]]):
        feeds = {
            "job_requests": [
                dict(JOB, request_id=i, address=sites[i], type_name="mount")
                for i in request_ids
            ],
            "payroll_requests": [
                dict(
                    request_id=i,
                    pay_year=2021,
                    pay_month=months[i],
                    worker_names='["Ann One"]',
                )
                for i in request_ids
            ],
        }
        input_dir = write_ledger_tables(tmp_path / str(day), **UNPRICED_TABLES | feeds)
        log = JOBS["audit_log"](spark, input_dir, str(tmp_path / "out")).collect()

    assert [(entry.error_code, entry.table_id) for entry in sorted(log)] == [
        ("23000", None),
        ("NO ERROR", 13),
        ("NO ERROR", 11),
        ("NO ERROR", 12),
        ("23000", None),
        ("NO ERROR", 3),
        ("NO ERROR", 1),
        ("NO ERROR", 2),
    ]


def test_new_rows_skip_ids_referenced_by_orphan_wages(spark, tmp_path):
    insert = {"verb": "insert", "type_id": 1, "first_name": "Cy", "surname": "Three"}
    insert["given"] = ["first_name", "surname"]
    input_dir = write_ledger_tables(
        tmp_path,
        job_types=JOB_TYPES,
        workers=WORKERS,
        jobs=[JOB],
        wages=[{"id": 1, "job_id": 11, "worker_id": 3}],
        job_requests=[{"request_id": 1, "type_name": "mount"}],
        row_edits=[
            dict(insert, seq=i, edited_table=t)
            for i, t in enumerate(["jobs", "workers"])
        ],
    )

    assert JOBS["bulk_append_workers"](spark, input_dir).first().worker_id == 4
    assert JOBS["bulk_append_jobs"](spark, input_dir).first().job_id == 12
    assert JOBS["ingest_jobs"](spark, input_dir).first().job_id == 12
    assert JOBS["audit_log"](spark, input_dir).first().table_id == 12


def test_bulk_append_materials_handles_existing_wages(spark, tmp_path):
    # Worker 1 has wages for all three jobs but is assigned only to job 1. Worker 2 has job 2.
    input_dir = write_ledger_tables(
        tmp_path / "in",
        job_types=JOB_TYPES,
        jobs=[{"id": job, "type_id": 2} for job in (1, 2, 3)],
        executants=[{"id": job, "job": job, "worker": job} for job in (1, 2)],
        wages=[
            {"id": job, "job_id": job, "worker_id": 1, "wage": 7} for job in (1, 2, 3)
        ],
        row_edits=[
            dict(seq=i, edited_table="expendables", verb="insert", job_id=i)
            for i in (1, 2, 3)
        ],
    )

    statuses = sorted(
        JOBS["bulk_append_materials"](spark, input_dir, str(tmp_path)).collect()
    )

    assert [row.error_code for row in statuses] == ["23000", "NO ERROR", "NO ERROR"]
    latest_version = get_latest_version(spark, str(tmp_path))
    wages = to_multiset(
        read_rows(latest_version, "wages"), "job_id", "worker_id", "wage"
    )
    assert wages == to_multiset([(1, 1, 7), (2, 1, 2000), (2, 2, 2000), (3, 1, None)])


def test_failed_pipeline_resumes_and_reports_every_step(spark, tmp_path, monkeypatch):
    worker_deletes = [
        {"seq": 1, "edited_table": "workers", "verb": "delete", "worker_id": 1}
    ]
    input_dir = write_ledger_tables(
        tmp_path / "in", **UNPRICED_TABLES, row_edits=worker_deletes
    )
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(payroll, "payroll_log_lines")
        JOBS["books_after_each_change"](spark, input_dir, output_dir)
    assert read_rows(get_latest_version(spark, output_dir), "monthly_wage") == []

    rows = sorted(
        JOBS["books_after_each_change"](spark, input_dir, output_dir).collect()
    )

    def get_step_stats(relation):
        return [row[2:] for row in rows if row.relation == relation]

    empty = (0, None, 0)
    assert len(rows) == 100 and len(list_published_versions(spark, output_dir)) == 10
    assert get_step_stats("workers") == [(2, None, None)] * 9 + [(1, None, None)]
    assert (
        get_step_stats("costs")
        == get_step_stats("job_overview")
        == [empty] * 3 + [(1, 2000, 0)] * 7
    )
    split, corrected = (2, 2000, 0), (2, 1094, 0)
    assert get_step_stats("wages") == [empty] * 4 + [split] * 2 + [corrected] * 3 + [
        (1, 1000, 0)
    ]
    assert get_step_stats("monthly_wage_statement") == [
        *[empty] * 7,
        (1, 94, 0),
        (1, 94, 0),
        empty,
    ]


def test_change_log_restores_ledger_to_given_step(spark, tmp_path):
    edits = [
        dict(
            seq=1,
            edited_table="jobs",
            verb="update",
            job_id=10,
            given=["is_paid"],
            is_paid=True,
        ),
        dict(
            seq=2,
            edited_table="jobs",
            verb="update",
            job_id=11,
            given=["is_paid"],
            is_paid=None,
        ),
        dict(seq=3, edited_table="jobs", verb="delete", job_id=10),
    ]
    edge_case_values = {
        "job_comment": '"\\\n🔧',
        "created_at": datetime(2022, 3, 13, 2, 30, 0, 123456),
    }
    jobs = [JOB | edge_case_values, {"id": 11, "type_id": 1}]
    input_dir = write_ledger_tables(
        tmp_path / "in", **UNPRICED_TABLES | {"jobs": jobs, "row_edits": edits}
    )
    output_dir = str(tmp_path / "out")

    log = JOBS["log_and_restore_changes"](spark, input_dir, output_dir).collect()
    rerun_log = JOBS["log_and_restore_changes"](
        spark, input_dir, output_dir, restore_step=4
    ).collect()

    assert to_multiset(entry[:-1] for entry in log) == to_multiset(
        [
            (1, "costs", "insert", 10, None, None, 2000),
            *((1, "wages", "insert", 10, worker, None, 1000) for worker in (1, 2)),
            (3, "wages", "update", 10, 1, 1000, 94),
            (4, "jobs", "update", 10, None, None, None),
            *(
                (5, table, "delete", 10, None, None, None)
                for table in ("jobs", "expendables")
            ),
            *((5, "executants", "delete", 10, worker, None, None) for worker in (1, 2)),
            (5, "costs", "delete", 10, None, 2000, None),
            (5, "wages", "delete", 10, 1, 94, None),
            (5, "wages", "delete", 10, 2, 1000, None),
        ]
    )
    assert json.loads(min(log).detail) == {"id": 1, "job_id": 10, "job_cost": 2000}
    assert to_multiset(rerun_log) == to_multiset(log)
    restored_version = get_latest_version(spark, f"{output_dir}/restored")
    expected_version = list_published_versions(spark, output_dir)[4]
    assert all(
        read_rows(restored_version, name) == read_rows(expected_version, name)
        for name in LEDGER_TABLES
    )


def test_repair_raw_books_cleans_rows_and_is_idempotent(spark, tmp_path):
    worker = {"first_name": "Ann", "surname": "One"}
    job = {"job_date": date(2021, 3, 5)}
    lengths = dict.fromkeys(LENGTH_COLUMNS, 7000)
    cases = [
        (
            "job_types",
            {"type_name": "Mount", "type_comment": "x" * 256},
            "invalid",
            None,
        ),
        ("job_types", {"type_name": "MOUNT"}, "kept", None),
        ("job_types", {"type_name": "mount"}, "merged", 1),
        ("job_types", {"type_name": "mount "}, "invalid", None),
        ("workers", {**worker, "phone": 5}, "kept", None),
        ("workers", {**worker, "phone": 5}, "merged", 4),
        ("workers", worker, "kept", None),
        ("workers", {"first_name": "Ann"}, "invalid", None),
        ("jobs", {**job, "address": "Улица 1", "type_id": 2}, "kept", None),
        ("jobs", {**job, "address": "УЛИЦА 1", "type_id": 1}, "merged", 8),
        ("jobs", {**job, "type_id": 0}, "orphan", None),
        ("expendables", {"job_id": 10, **lengths}, "invalid", None),
        ("expendables", {"job_id": 9, **lengths, "av": None}, "kept", None),
        ("executants", {"job": 9, "worker": 5, "address": "x" * 101}, "kept", None),
        ("executants", {"job": 8, "worker": 4}, "merged", 13),
        ("costs", {"job_id": 10}, "orphan", None),
        ("wages", {"job_id": 8, "worker_id": 8}, "orphan", None),
        ("monthly_wage", MARCH, "kept", None),
        ("monthly_wage", MARCH, "kept", None),
        ("monthly_wage", {"pay_year": 65536}, "invalid", None),
        ("Jobs", {}, "invalid", None),
    ]
    raw_rows = [
        dict(values, id=i, ledger_table=table)
        for i, (table, values, *_) in enumerate(cases)
    ]
    input_dir = write_ledger_tables(tmp_path / "in", raw_books=raw_rows * 2)

    outcomes = JOBS["repair_raw_books"](spark, input_dir, str(tmp_path)).collect()

    assert to_multiset(outcomes) == to_multiset(
        (table, i, *expected) for i, (table, _, *expected) in enumerate(cases)
    )
    latest_version = get_latest_version(spark, str(tmp_path))
    assert read_rows(latest_version, "executants") == [
        {"id": 13, "worker": 4, "job": 8}
    ]
    assert (
        read_rows(latest_version, "refused_costs")[0]["cause"]
        == "job_id names no kept row of jobs"
    )
    assert JOBS["check_foreign_keys"](spark, latest_version).collect() == []
    repaired_rows = [
        dict(row, ledger_table=t)
        for t in LEDGER_TABLES
        for row in read_rows(latest_version, t)
    ]
    rerun_df = JOBS["repair_raw_books"](
        spark, write_ledger_tables(tmp_path / "again", raw_books=repaired_rows)
    )
    assert [row.outcome for row in rerun_df.collect()] == ["kept"] * 8
