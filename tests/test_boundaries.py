"""Boundary tests for reports and checks, with hand-computed results. All names are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.cli import JOBS
from crewledger.sources.schemas import LEDGER_TABLES, LENGTH_COLUMNS
from tests.sample_books import JOB_TYPES, to_multiset, write_ledger_tables

ANN = {"first_name": "Ann", "surname": "One"}
JANUARY, FEBRUARY, APRIL = (date(2021, month, 1) for month in (1, 2, 4))


@pytest.fixture
def books(spark, tmp_path):
    """Provide a factory that writes tables with ids starting at 1 and returns a job runner."""

    def write_tables(**tables):
        tables_with_ids = {
            name: [
                {"id": i, "seq": i, "request_id": i, **row}
                for i, row in enumerate(rows, 1)
            ]
            for name, rows in tables.items()
        }
        tables_with_ids["jobs"] = [
            {"type_id": 1, **row} for row in tables_with_ids.get("jobs", [])
        ]
        input_dir = write_ledger_tables(tmp_path, **tables_with_ids)
        return lambda job_name: to_multiset(JOBS[job_name](spark, input_dir).collect())

    return write_tables


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def edit(table, verb="insert", **values):
    given = [name for name in values if not name.endswith("_id")]
    return {"edited_table": table, "verb": verb, "given": given, **values}


def test_daily_call_outcomes_and_payroll_entry_status(books):
    end_of_day = datetime(2022, 7, 1, 23, 59, 59)
    next_day = datetime(2022, 7, 2)
    run_job = books(
        job_types=JOB_TYPES,
        workers=[ANN, *[{"first_name": "Bo", "surname": "Twin"}] * 2],
        job_requests=make_rows(
            "received_at type_name",
            (end_of_day, "mount"),
            (end_of_day, "x"),
            (next_day, "x"),
        ),
        payroll_requests=make_rows(
            "received_at pay_year pay_month worker_names",
            (end_of_day, 2021, "May", '["Ann One", "Bo Twin", "Nobody", "Ann One"]'),
            (end_of_day, 65536, "May", '["Ann One"]'),
        ),
    )

    assert run_job("daily_call_outcomes") == to_multiset(
        [
            ("job_requests", end_of_day.date(), "NO ERROR", 1, 0.5),
            ("job_requests", end_of_day.date(), "23000", 1, 0.5),
            ("job_requests", next_day.date(), "23000", 1, 1.0),
            ("payroll_requests", end_of_day.date(), "21000", 1, 0.5),
            ("payroll_requests", end_of_day.date(), "22003", 1, 0.5),
        ]
    )
    assert run_job("payroll_entry_status") == to_multiset(
        [
            (1, 0, "Ann One", 1, "NO ERROR"),
            (1, 1, "Bo Twin", None, "21000"),
            (1, 2, "Nobody", None, "NO ERROR"),
            (1, 3, "Ann One", 1, "23000"),
        ]
    )


def test_pre_load_checks_report_constraint_violations(books):
    run_job = books(
        job_types=JOB_TYPES,
        workers=[{**ANN, "phone": 5}],
        jobs=[{}],
        monthly_wage=[{"worker_id": None}, {"worker_id": 9}],
        row_edits=[
            edit("workers", first_name="", phone=5) | {"surname": "not listed"},
            edit("workers", first_name="я" * 100, surname="я" * 100 + " ", phone=5),
            edit("jobs", job_date="2021-02-29"),
            edit("jobs", job_date="2020-02-29", type_id=7),
            edit("expendables", job_id=1, utp=32767, av=1, camera=-128),
            edit("expendables", job_id=1, utp=32767, av=1, corrugated=None, camera=128),
            edit("expendables", "update", job_id=2, utp=32767, av=1),
            edit("executants", job_id=2),
        ],
    )

    assert run_job("check_not_null") == to_multiset(
        (*violation, "23000")
        for violation in [
            (1, "workers", "surname"),
            (3, "jobs", "type_id"),
            (8, "executants", "worker_id"),
        ]
    )
    assert run_job("check_domain") == to_multiset(
        [
            (2, "workers", "surname", "22001"),
            (3, "jobs", "job_date", "22007"),
            (5, "expendables", "total_length", "22003"),
            (6, "expendables", "camera", "22003"),
        ]
    )
    assert run_job("check_unique") == to_multiset(
        [(1, "workers", 1, None), (2, "workers", 1, 1), (6, "expendables", None, 5)]
    )
    assert run_job("check_foreign_keys") == to_multiset(
        [
            ("stored", "monthly_wage", 2, "worker_id", 9),
            ("pending", "jobs", 4, "type_id", 7),
            ("pending", "executants", 8, "job", 2),
        ]
    )


def test_stored_value_check_detects_violations_of_every_rule(spark, tmp_path):
    required = {
        "job_types": "id type_name",
        "workers": "id first_name surname",
        "jobs": "id type_id",
        "expendables": "id job_id",
        "executants": "id worker job",
        "costs": "id job_id",
        "wages": "id worker_id job_id",
        "monthly_wage": "id",
    }
    # Table, column, error code, and the valid and invalid values on either side of the boundary.
    cases = [
        ("job_types", "type_name", "01000", "camera", "x" * 15),
        ("job_types", "type_name", "22001", "camera", "x" * 16),
        ("job_types", "type_comment", "22001", "я" * 255, "я" * 256),
        ("workers", "first_name", "22001", "я" * 100, "я" * 101),
        ("workers", "surname", "22001", "я" * 100, "я" * 101),
        ("jobs", "address", "22001", "я" * 100, "я" * 101),
        ("jobs", "job_comment", "22001", "я" * 255, "я" * 256),
        ("expendables", "total_length", "22003", 32763, 32764),
        ("monthly_wage", "pay_month", "22001", "x" * 15, "x" * 16),
        ("monthly_wage", "pay_year", "22003", 65535, 65536),
    ]
    valid_row = {**ANN, "type_name": "mount", **dict.fromkeys(LENGTH_COLUMNS, 1)}
    valid_row |= dict.fromkeys(
        ["id", "type_id", "job_id", "worker_id", "job", "worker"], 0
    )
    cases += [
        (t, c, "23000", valid_row[c], None)
        for t in required
        for c in required[t].split()
    ]
    for table, schema in LEDGER_TABLES.items():
        rows = [
            {**valid_row, "id": i, column.replace("total_length", "utp"): value}
            for i, (case_table, column, _, *values) in enumerate(cases)
            for value in values
            if case_table == table
        ]
        rows = pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))
        pq.write_table(rows, tmp_path / f"{table}.parquet")

    violations = JOBS["check_stored_values"](spark, str(tmp_path)).collect()

    # The overlong type name also fails the allowed-values check.
    assert to_multiset(violations) == to_multiset(
        (
            table,
            column,
            code,
            2 if code == "01000" else 1,
            None if column == "id" else i,
        )
        for i, (table, column, code, *_) in enumerate(cases)
    )


def test_reconciliation_tolerates_half_cent_rounding_per_wage(books):
    second_shares = ["50.01", "50.02", "49.99", "49.98", None, "1.00"]
    wages = [
        {"job_id": job, "worker_id": worker, "wage": share and Decimal(share)}
        for job, second_share in enumerate(second_shares, 1)
        for worker, share in enumerate(["50.00", second_share])
    ]

    run_job = books(
        costs=[{"job_id": job, "job_cost": 100} for job in range(1, 6)], wages=wages
    )

    assert run_job("wage_cost_reconciliation") == to_multiset(
        [
            (2, 100, 2, 0, Decimal("100.02"), Decimal("0.02"), "overpaid"),
            (4, 100, 2, 0, Decimal("99.98"), Decimal("-0.02"), "underpaid"),
            (5, 100, 2, 1, 50, -50, "wages_unset"),
            (6, None, 2, 0, 51, None, "no_cost"),
        ]
    )


def test_worker_reports_separate_same_name_workers_and_aggregate_across_years(books):
    run_job = books(
        workers=[ANN, ANN],
        jobs=make_rows("job_date", [JANUARY], [date(2022, 1, 31)], [None]),
        expendables=make_rows("job_id", [1], [2]),
        costs=make_rows("job_id", [1], [2]),
        executants=make_rows(
            "job worker", (1, 1), (1, 2), (2, 1), (2, 2), (3, 2), (9, 2)
        ),
        wages=make_rows(
            "job_id worker_id wage", (1, 1, None), (1, 2, 5), (2, 2, 7), (3, 2, None)
        ),
        monthly_wage=make_rows(
            "worker_id pay_year pay_month wage_month",
            (2, 2021, "JANUARY", Decimal("94.01")),
            (2, 2021, "janury"),
            (1, None, "may"),
            (None,),
        ),
    )

    assert run_job("incomplete_jobs") == to_multiset(
        [(2, date(2022, 1, 31), True, True, 2, 1), (3, None, False, False, 1, 0)]
    )
    assert run_job("monthly_statement_by_worker") == to_multiset(
        [(1, "JANUARY 2021", "Ann One", Decimal("94.01"), 101, 1)]
    )
    assert run_job("payroll_labels") == to_multiset(
        [
            (1, "2021 JANUARY", "Ann One"),
            (2, "2021 janury", "Ann One"),
            (3, None, "Ann One"),
        ]
    )
    assert run_job("jobs_per_worker") == to_multiset([(1, 2), (2, 4)])
    assert run_job("single_worker_report") == to_multiset(
        [("January", "Ann", 2, 0), (None, "Ann", 1, 1)]
    )
    assert run_job("month_wage_all_years") == to_multiset(
        [(1, "January", None), (2, "January", 12)]
    )


def test_aging_buckets_end_on_days_30_60_and_90(books):
    ages = [-1, 30, 31, 60, 61, 90, 91]
    jobs = [
        {"job_date": date(2022, 7, 1) - timedelta(age), "is_paid": False}
        for age in ages
    ]

    run_job = books(
        jobs=[*jobs, {"is_paid": None}, {"is_paid": True}],
        costs=make_rows("job_id job_cost", (2, 100), (3, None), (7, -5)),
        wages=make_rows("job_id worker_id wage", (2, 1, 50), (2, 2, 40)),
    )

    assert run_job("unpaid_jobs_aging") == to_multiset(
        [
            (1, "0-30", 2, 1, 100, 90),
            (1, "31-60", 2, 2, 0, 0),
            (1, "61-90", 2, 2, 0, 0),
            (1, "over 90", 1, 0, -5, 0),
            (1, "undated", 1, 1, 0, 0),
        ]
    )


def test_material_usage_is_compared_with_previous_calendar_month(books):
    run_job = books(
        jobs=make_rows("job_date", [JANUARY], [FEBRUARY], [FEBRUARY], [APRIL], [None]),
        expendables=make_rows(
            "job_id utp", (1, 10), (2, 7), (3, -3), (4, None), (5, 99)
        ),
    )

    usage = run_job("material_usage")

    assert usage.total() == 18
    assert {row for row in usage if row[1] == "utp"} == {
        (JANUARY, "utp", 10, 1, 0, None),
        (FEBRUARY, "utp", 4, 1, 0, -6),
        (APRIL, "utp", 0, 0, 1, None),
    }


def test_outlier_requires_eight_peers_and_value_above_iqr_fence(books):
    # With eight peers the quartiles are 2 and 6, which puts the upper IQR fence at 18.
    peer_groups = {
        1: [*range(1, 8), 19],
        2: [*range(1, 8), 18],
        3: [0, *range(1, 7), 9000],
    }
    materials = [
        {**dict.fromkeys(LENGTH_COLUMNS, 0), "camera": camera, "utp": metres}
        for camera, lengths in peer_groups.items()
        for metres in lengths
    ]

    run_job = books(
        jobs=[{}] * 24,
        expendables=[dict(row, job_id=i) for i, row in enumerate(materials, 1)],
    )

    assert run_job("material_outliers") == to_multiset([(8, 1, 1, 19, 8, 2, 6)])


def test_counts_callbacks_within_30_days_of_latest_mount(books):
    visits = [(1, 0), (1, 0), (3, 0), (3, 1), (4, 30), (3, 31), (2, 31)]
    jobs = [
        {
            "type_id": type_id,
            "job_date": JANUARY + timedelta(day),
            "address": "Улица",
            "is_paid": True,
        }
        for type_id, day in visits
    ]

    run_job = books(
        jobs=[*jobs, {"address": "УЛИЦА"}, {"address": "Улица "}, {}],
        executants=make_rows("job worker", (1, 1), (2, 2), (4, 3)),
        costs=make_rows("job_id job_cost", (1, 10), (2, None), (8, 5)),
    )

    assert run_job("callbacks_after_mount") == to_multiset(
        [(1, 1, 0, 0, 0.0), (2, 1, 1, 2, 1.0)]
    )
    assert run_job("site_history") == to_multiset(
        [
            ("улица", 8, JANUARY, FEBRUARY, 7, 2, 15, 1),
            ("улица ", 1, None, None, 9, 1, None, 1),
        ]
    )


def test_top_earners_includes_ties_at_rank_ten(books):
    amounts = [*range(15, 6, -1), 1, 1, -1]
    wages = [
        {"job_id": 1, "worker_id": i, "wage": wage} for i, wage in enumerate(amounts, 1)
    ]

    run_job = books(
        workers=[ANN] * 12, jobs=[{"job_date": date(2021, 3, 31)}], wages=wages
    )

    assert run_job("top_earners") == to_multiset(
        (JANUARY, i, "Ann One", wage, min(i, 10), wage / 100)
        for i, wage in enumerate(amounts[:11], 1)
    )
