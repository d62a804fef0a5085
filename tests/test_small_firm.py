"""End-to-end tests on one year of a two-person firm's ledger, with hand-calculated results.

All names, phone numbers and addresses are synthetic.
"""

import json
from datetime import date
from decimal import Decimal

import pytest

from crewledger.operators import reports
from crewledger.plans import books
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import get_latest_version
from tests.sample_books import JOB_TYPES, to_multiset, read_rows, write_ledger_tables

IVAN = "Иван Первый"
OLEG = "Олег Второй"
BOTH_WORKERS_JSON = json.dumps([IVAN, OLEG])
NO_CABLE = [0, 0, 0, 0, 0]

# (month, day, job type, crew, cable lengths, cameras) for jobs 1 to 15.
JOB_RECORDS = [
    (1, 3, 3, [2], NO_CABLE, 1),
    (1, 4, 3, [2], NO_CABLE, 2),
    (1, 5, 3, [2], NO_CABLE, 2),
    (1, 6, 4, [2], NO_CABLE, 1),
    (1, 18, 2, [1, 2], NO_CABLE, 0),
    (1, 23, 2, [1, 2], NO_CABLE, 0),
    (1, 26, 1, [1, 2], NO_CABLE, 0),
    (1, 29, 3, [2], NO_CABLE, 6),
    (2, 1, 1, [1, 2], NO_CABLE, 0),
    (2, 10, 1, [1, 2], NO_CABLE, 0),
    (2, 11, 2, [1, 2], NO_CABLE, 0),
    (2, 14, 1, [1, 2], NO_CABLE, 5),
    (2, 19, 1, [1, 2], [56, 66, 2, 0, 0], 6),
    (4, 21, 1, [1, 2], [73, 146, 0, 0, 0], 11),
    (9, 20, 5, [1, 2], [1546, 0, 3, 0, 256], 0),
]


def total(version, table, column):
    return sum(row[column] or 0 for row in read_rows(version, table))


@pytest.fixture(scope="module")
def opened(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("opened")
    jobs, materials, assignments = [], [], []
    for job_id, (month, day, type_id, crew, lengths, cameras) in enumerate(
        JOB_RECORDS, 1
    ):
        job_fields = {"job_date": date(2021, month, day), "address": f"Site {job_id}"}
        jobs.append({"id": job_id, **job_fields, "type_id": type_id, "is_paid": True})
        quantities = dict(zip(LENGTH_COLUMNS, lengths), camera=cameras)
        materials.append({"id": job_id, "job_id": job_id, **quantities})
        assignments += [
            {"id": 10 * job_id + worker_id, "job": job_id, "worker": worker_id}
            for worker_id in crew
        ]
    workers = [
        {"id": 1, "first_name": "Иван", "surname": "Первый", "phone": 1001},
        {"id": 2, "first_name": "Олег", "surname": "Второй", "phone": 1002},
    ]
    tables = {
        "workers": workers,
        "jobs": jobs,
        "expendables": materials,
        "executants": assignments,
    }
    input_dir = write_ledger_tables(base_dir / "in", job_types=JOB_TYPES, **tables)
    books.create_and_load_ledger(spark, input_dir, str(base_dir / "out"))
    return get_latest_version(spark, str(base_dir / "out"))


@pytest.fixture(scope="module")
def january_closed(spark, opened, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("january")
    job_fields = {
        "job_date": date(2021, 3, 10),
        "address": "Site 16",
        "type_name": "demount",
    }
    job_fields |= dict.fromkeys([*LENGTH_COLUMNS, "camera"], 0)
    payroll_fields = {
        "pay_year": 2021,
        "pay_month": "january",
        "worker_names": BOTH_WORKERS_JSON,
    }
    feeds = {
        "job_requests": [{"request_id": 1, **job_fields, "crew": BOTH_WORKERS_JSON}],
        "payroll_requests": [{"request_id": 1, **payroll_fields}],
    }
    feeds_dir = write_ledger_tables(base_dir / "in", **feeds)
    books.requests_to_wage_statement(
        spark, opened, str(base_dir / "out"), feeds_dir=feeds_dir
    )
    return get_latest_version(spark, str(base_dir / "out"))


def test_initial_load_derives_costs_and_wages(opened):
    expected_prices = [
        500,
        1000,
        1000,
        500,
        2000,
        2000,
        9000,
        3000,
        9000,
        9000,
        2000,
        9000,
        9000,
        12000,
    ]
    lengths = [row["total_length"] for row in read_rows(opened, "expendables")]

    assert [row["job_cost"] for row in read_rows(opened, "costs")] == [
        *expected_prices,
        None,
    ]
    assert len(read_rows(opened, "wages")) == 25
    assert total(opened, "wages", "wage") == 69000
    assert lengths == [0] * 12 + [124, 219, 1805]
    assert read_rows(opened, "monthly_wage") == read_rows(opened, "logs") == []


@pytest.mark.parametrize(
    "worker, month, last_day, expected",
    [
        (1, 1, 31, 6500),
        (2, 1, 31, 12500),
        (1, 2, 28, 19000),
        (2, 2, 19, 19000),
        (1, 5, 31, None),
    ],
)
def test_worker_period_wage(spark, opened, worker, month, last_day, expected):
    period = date(2021, month, 1), date(2021, month, last_day)

    period_wage_df = reports.worker_period_wage(spark, opened, worker, *period)

    assert period_wage_df.collect() == [(expected, worker)]


def test_reports_after_initial_load(spark, opened):
    months = ["January", "February", "April", "September"]
    expected_job_counts = [
        *zip(months, ["Иван"] * 4, [3, 5, 1, 1]),
        *zip(months, ["Олег"] * 4, [8, 5, 1, 1]),
    ]
    custom_job = (date(2021, 9, 20), "Site 15")
    null_wages = [(*custom_job, IVAN, None), (*custom_job, OLEG, None)]

    assert to_multiset(
        reports.jobs_per_worker_month(spark, opened).collect()
    ) == to_multiset(expected_job_counts)
    assert reports.missing_costs(spark, opened).collect() == [(*custom_job, None)]
    assert to_multiset(reports.missing_wages(spark, opened).collect()) == to_multiset(
        null_wages
    )
    assert to_multiset(
        reports.job_overview(spark, opened)[["crew_size"]].collect()
    ) == {(1,): 5, (2,): 10}
    assert reports.monthly_wage_statement(spark, opened).isEmpty()


def test_requests_insert_job_and_close_payroll_month(spark, january_closed):
    new_job = read_rows(january_closed, "jobs")[-1]
    expected_statement = [
        ("january 2021", IVAN, 6500, 6915, 3),
        ("january 2021", OLEG, 12500, 13298, 8),
    ]
    expected_logs = [
        ("jobs, executants, expendables, wages", "NO ERROR", "insert OK", 16),
        ("monthly_wage", "NO ERROR", "insert OK", 2),
    ]

    assert (new_job["id"], new_job["is_paid"]) == (16, False)
    assert read_rows(january_closed, "costs")[-1] == {
        "id": 16,
        "job_id": 16,
        "job_cost": 2000,
    }
    assert to_multiset(read_rows(january_closed, "wages")[-2:], "job_id", "wage") == {
        (16, 1000): 2
    }
    assert to_multiset(
        reports.monthly_wage_statement(spark, january_closed).collect()
    ) == to_multiset(expected_statement)
    log_rows = read_rows(january_closed, "logs")
    assert to_multiset(
        log_rows, "table_name", "error_code", "error_text", "table_id"
    ) == to_multiset(expected_logs)


def test_applies_corrections_and_closes_remaining_months(
    spark, january_closed, tmp_path
):
    manual_corrections = [
        ("cost", None, 53500),
        ("wage", OLEG, 31000),
        ("wage", IVAN, 22500),
    ]
    # The January request is redelivered and must not be reprocessed.
    months = ["january", "february", "march", "april", "may", "september"]
    feeds_dir = write_ledger_tables(
        tmp_path / "in",
        pay_corrections=[
            dict(
                seq=i, kind=kind, address="Site 15", worker_name=name, amount=Decimal(x)
            )
            for i, (kind, name, x) in enumerate(manual_corrections)
        ],
        payroll_requests=[
            {
                "request_id": i,
                "pay_year": 2021,
                "pay_month": month,
                "worker_names": BOTH_WORKERS_JSON,
            }
            for i, month in enumerate(months, 1)
        ],
    )

    statement = books.requests_to_wage_statement(
        spark, january_closed, str(tmp_path / "out"), feeds_dir=feeds_dir
    ).collect()
    version = get_latest_version(spark, str(tmp_path / "out"))

    new_wages = {
        (r.month_year, r.worker_id): (r.net_wage, r.gross_wage)
        for r in statement
        if r.is_new
    }
    assert new_wages == {
        **{("february 2021", worker): (19000, 20213) for worker in (1, 2)},
        **{("march 2021", worker): (1000, 1064) for worker in (1, 2)},
        **{("april 2021", worker): (6000, 6383) for worker in (1, 2)},
        ("september 2021", 1): (22500, 23937),
        ("september 2021", 2): (31000, 32979),
    }
    assert (
        total(version, "costs", "job_cost") == total(version, "wages", "wage") == 124500
    )
    assert (
        to_multiset(read_rows(version, "monthly_wage"), "pay_month", "wage_month")[
            "may", None
        ]
        == 2
    )
    assert to_multiset(read_rows(version, "logs"), "error_code") == {("NO ERROR",): 7}
    assert spark.table("job_overview").count() == 16
    assert spark.table("monthly_wage_statement").count() == 10
