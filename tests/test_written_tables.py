"""Tests for batch job output tables, idempotency and recovery from partial failures."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from crewledger import cli
from crewledger.cli import JOBS
from crewledger.functions.rules import DEFAULT_RUN_TIME
from crewledger.operators import intake, payroll
from crewledger.sources.schemas import LEDGER_TABLES
from crewledger.sources.versions import get_latest_version
from tests.sample_books import SCHEMAS, to_multiset, read_rows, write_ledger_tables


class JobRun:
    """Run a job and capture its result and before/after table snapshots, keyed by id."""

    def __init__(self, spark, name, input_dir, output_dir, extra_tables=()):
        self.spark = spark
        self.name = name
        self.input_dir = input_dir
        self.folder = output_dir
        self.result = [
            row.asDict()
            for row in JOBS[name](spark, input_dir, str(output_dir)).collect()
        ]
        self.version = Path(get_latest_version(spark, str(output_dir)))
        written_tables = {
            path.stem.removeprefix("added_") for path in self.version.glob("*.parquet")
        }
        self.tables = [
            table
            for table in LEDGER_TABLES
            if table in written_tables or table in extra_tables
        ]
        self.before = {table: self.by_id(input_dir, table) for table in self.tables}
        self.after = {table: self.by_id(self.version, table) for table in self.tables}

    @staticmethod
    def by_id(data_dir, table):
        rows = read_rows(data_dir, table)
        assert len({row["id"] for row in rows}) == len(rows), f"repeated ids in {table}"
        return {
            row["id"]: {column: row[column] for column in SCHEMAS[table].names}
            for row in rows
        }

    def added(self, table):
        return [
            row
            for row_id, row in self.after[table].items()
            if row_id not in self.before[table]
        ]

    def again_on_its_output(self):
        return JobRun(
            self.spark, self.name, str(self.version), self.folder / "again", self.tables
        )


@pytest.fixture
def run(spark, messy_dir, tmp_path):
    return lambda name: JobRun(spark, name, messy_dir, tmp_path / name)


def with_amounts(rows, column, amounts_by_id):
    """Return a copy of ``rows`` with new amounts, setting any ``updated_at`` on changed rows."""
    rows = {row_id: dict(row) for row_id, row in rows.items()}
    for row_id, amount in amounts_by_id.items():
        if rows[row_id][column] != amount and "updated_at" in rows[row_id]:
            rows[row_id]["updated_at"] = DEFAULT_RUN_TIME
        rows[row_id][column] = amount
    return rows


# Job name -> table it appends to -> columns shared by the job result and the appended rows.
APPENDED_COLUMNS_BY_JOB = {
    "price_jobs": {"costs": "job_id job_cost"},
    "split_wages": {"wages": "job_id worker_id wage"},
    "derive_on_insert": {"costs": "job_id job_cost", "wages": "job_id worker_id wage"},
    "ingest_jobs": {
        "jobs": "job_date address type_id is_paid",
        "expendables": "job_id",
        "executants": "",
        "costs": "job_id job_cost",
        "wages": "job_id worker_id wage",
    },
    "monthly_payroll": {"monthly_wage": "pay_year pay_month worker_id wage_month"},
    "month_end_close": {
        "costs": "",
        "wages": "",
        "monthly_wage": "pay_year pay_month worker_id wage_month",
    },
    "bulk_append_jobs": {"jobs": "job_date address type_id is_paid"},
    "bulk_append_workers": {"workers": ""},
    "bulk_append_materials": {
        "expendables": "job_id",
        "costs": "job_id job_cost",
        "wages": "",
    },
    "bulk_append_crews": {"executants": ""},
}


@pytest.mark.parametrize("name", APPENDED_COLUMNS_BY_JOB)
def test_append_preserves_existing_rows_and_is_idempotent(run, name):
    first_run = run(name)

    assert first_run.tables == list(APPENDED_COLUMNS_BY_JOB[name])
    accepted = [
        row
        for row in first_run.result
        if row.get("error_code", "NO ERROR") == "NO ERROR"
    ]
    if name == "bulk_append_materials":
        # Adding materials to a job also updates former crew members' wages to the new share.
        wage_by_job = {row["job_id"]: None for row in accepted}
        wage_by_job |= {row["job_id"]: row["wage"] for row in first_run.added("wages")}
        wages = first_run.before["wages"]
        amounts = {
            row_id: wage_by_job[row["job_id"]]
            for row_id, row in wages.items()
            if row["job_id"] in wage_by_job
        }
        first_run.before["wages"] = with_amounts(wages, "wage", amounts)
    for table, columns in APPENDED_COLUMNS_BY_JOB[name].items():
        assert first_run.before[table].items() <= first_run.after[table].items()
        assert min(row["id"] for row in first_run.added(table)) > max(
            first_run.before[table]
        )
        if columns:
            expected = [
                row
                for row in accepted
                if table != "wages" or row["worker_id"] is not None
            ]
            shared_columns = columns.split()
            assert set(to_multiset(first_run.added(table), *shared_columns)) == set(
                to_multiset(expected, *shared_columns)
            )
    if "wages" in first_run.tables:
        assert (
            max(
                to_multiset(
                    first_run.after["wages"].values(), "job_id", "worker_id"
                ).values()
            )
            == 1
        )
    if name.startswith("bulk_append"):
        rejected = [row for row in first_run.result if row not in accepted]
        quarantined = read_rows(first_run.version, "refused_edits")
        assert to_multiset(quarantined, "seq", "error_code") == to_multiset(
            rejected, "seq", "error_code"
        )
        assert len(first_run.added(first_run.tables[0])) == len(accepted)

    assert first_run.again_on_its_output().after == first_run.after


def test_ingest_logs_every_request_and_quarantines_rejected_requests(run, messy):
    ingest_run = run("ingest_jobs")
    log_rows = read_rows(ingest_run.version, "logs")
    failed = [row for row in log_rows if row["table_id"] is None]
    status_columns = ["request_id", "error_code", "error_text"]

    assert to_multiset(log_rows, "request_id") == dict.fromkeys(
        to_multiset(messy["job_requests"], "request_id"), 1
    )
    assert to_multiset(log_rows, "table_id") - to_multiset(
        failed, "table_id"
    ) == to_multiset(ingest_run.added("jobs"), "id")
    assert to_multiset(
        read_rows(ingest_run.version, "refused_job_requests"), *status_columns
    ) == to_multiset(failed, *status_columns)
    crew_assignments = to_multiset(ingest_run.added("executants"), "job", "worker")
    assert crew_assignments == to_multiset(
        ingest_run.added("wages"), "job_id", "worker_id"
    )

    status_run = run("job_request_status")
    assert to_multiset(
        read_rows(status_run.version, "refused_job_requests"), *status_columns
    ) == to_multiset(failed, *status_columns)
    assert len(read_rows(status_run.version, "accepted_job_requests")) == len(
        ingest_run.added("jobs")
    )


@pytest.mark.parametrize(
    "name, table, column, shown_as",
    [
        ("refresh_closed_months", "monthly_wage", "wage_month", "new_net"),
        ("tariff_change_impact", "job_types", "tariff", "new_tariff"),
    ],
)
def test_merge_updates_only_reported_amounts(run, name, table, column, shown_as):
    merge_run = run(name)
    amounts = {
        row.get("id", row.get("type_id")): row[shown_as] for row in merge_run.result
    }

    assert merge_run.after != merge_run.before
    assert merge_run.after == {
        table: with_amounts(merge_run.before[table], column, amounts)
    }
    rerun = merge_run.again_on_its_output()
    assert rerun.after == merge_run.after
    if table in ("costs", "wages"):
        assert not (rerun.version / f"{table}.parquet").exists()
    if name.startswith("correct"):
        rejected = read_rows(merge_run.version, "refused_corrections")
        assert {row["error_code"] for row in rejected} == {"21000"}


def test_repricing_updates_materials_costs_and_wages(run):
    reprice_run = run("reprice_on_materials_update")
    repriced_jobs = {row["job_id"]: row for row in reprice_run.result}

    for table, column, result_column in [
        ("costs", "job_cost", "new_cost"),
        ("wages", "wage", "new_wage"),
    ]:
        rows = reprice_run.before[table]
        amounts = {
            row_id: repriced_jobs[row["job_id"]][result_column]
            for row_id, row in rows.items()
            if row["job_id"] in repriced_jobs
        }
        assert reprice_run.after[table] == with_amounts(rows, column, amounts)
    camera_counts = to_multiset(
        reprice_run.after["expendables"].values(), "job_id", "camera"
    )
    assert to_multiset(reprice_run.result, "job_id", "camera") <= camera_counts
    assert {
        row["camera"] for row in read_rows(reprice_run.version, "refused_edits")
    } <= {128, -(2**31)}


def test_wage_sync_applies_changes_and_is_idempotent(run):
    sync_run = run("sync_wages_with_crews")
    key_columns = ["job_id", "worker_id"]
    old_rows = [row for row in sync_run.result if row["change_kind"] != "insert"]
    new_rows = [row for row in sync_run.result if row["change_kind"] != "delete"]
    before = sync_run.before["wages"].values()
    after = sync_run.after["wages"].values()

    unchanged = to_multiset(before, *key_columns, "wage") - to_multiset(
        old_rows, *key_columns, "old_wage"
    )
    assert to_multiset(after, *key_columns, "wage") == unchanged + to_multiset(
        new_rows, *key_columns, "new_wage"
    )
    assert len(sync_run.added("wages")) == len(sync_run.result) - len(old_rows)
    assert sync_run.again_on_its_output().result == []


@pytest.mark.parametrize("parent, tables", [("jobs", 5), ("workers", 4)])
def test_cascade_delete_removes_exactly_the_reported_rows(run, parent, tables):
    delete_run = run(f"cascade_delete_{parent}")

    for row in delete_run.result:
        del delete_run.before[row["ledger_table"]][row["row_id"]]
    assert len(delete_run.tables) == tables
    assert delete_run.after == delete_run.before


def test_flat_pricing_writes_priced_and_rejected_jobs_to_separate_tables(run):
    pricing_run = run("price_on_job_insert")

    for table, accepted in [("priced_jobs", True), ("refused_jobs", False)]:
        expected = [row for row in pricing_run.result if row["accepted"] is accepted]
        assert to_multiset(
            read_rows(pricing_run.version, table), "job_id"
        ) == to_multiset(expected, "job_id")


def test_workload_export_is_sorted_across_files(run, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_run = run("sort_by_month_name")
    rows = read_rows(export_run.version, "workload")

    assert len(list(export_run.version.glob("workload.parquet/*.parquet"))) > 1
    assert [row["line_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: row["month_name"] or "")


def test_payslips_overwrite_only_affected_month_partitions(spark, tmp_path):
    jobs = [
        {"id": month, "type_id": 1, "job_date": date(2021, month, 5)}
        for month in (1, 2)
    ]
    for run_index, wage_by_job in enumerate([{1: 10, 2: 20}, {2: 25}]):
        wages = [
            dict(id=job_id, job_id=job_id, worker_id=1, wage=Decimal(wage))
            for job_id, wage in wage_by_job.items()
        ]
        input_dir = write_ledger_tables(
            tmp_path / f"in{run_index}", jobs=jobs, wages=wages
        )
        JOBS["payslip_lines"](spark, input_dir, str(tmp_path))

    payslip_rows = read_rows(tmp_path, "payslips")
    assert to_multiset(payslip_rows, "month", "wage") == to_multiset(
        [("2021-01-01", 10), ("2021-02-01", 25)]
    )


def test_audit_log_is_append_only(spark, messy, messy_dir, tmp_path):
    initial_requests = [row for row in messy["job_requests"] if row["request_id"] < 100]
    partial_input_dir = write_ledger_tables(
        tmp_path / "in",
        **dict(messy, job_requests=initial_requests, payroll_requests=[]),
    )

    first_log = JOBS["audit_log"](
        spark, partial_input_dir, str(tmp_path), datetime(2024, 1, 1)
    ).collect()
    second_log = JOBS["audit_log"](
        spark, messy_dir, str(tmp_path), datetime(2024, 1, 2)
    ).collect()

    feeds = ["job_requests", "payroll_requests"]
    request_count = sum(len(to_multiset(messy[feed], "request_id")) for feed in feeds)
    assert set(first_log) < set(second_log)
    assert len(second_log) == len({row[:2] for row in second_log}) == request_count
    for row in second_log:
        assert 0 < len(row.error_text) <= 255
        assert (row.error_code == "NO ERROR") == (row.error_text == "insert OK")


@pytest.mark.parametrize("name", ["requests_to_wage_statement"])
def test_failed_run_publishes_nothing_and_resumes_on_retry(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    baseline_run = JobRun(spark, name, messy_dir, tmp_path / "undisturbed")
    original_parquet = DataFrameWriter.parquet

    def fail_on_wages(writer, path):
        if path.endswith("/wages.parquet"):
            raise OSError("storage is unavailable")
        original_parquet(writer, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_wages)
        JOBS[name](spark, messy_dir, str(tmp_path / "out"))
    assert list(tmp_path.glob("out/v*/*jobs.parquet"))
    assert get_latest_version(spark, str(tmp_path / "out")) is None

    # The retry must reuse completed stages rather than revalidate the requests.
    monkeypatch.delattr(intake, "judge_job_requests")
    assert JobRun(spark, name, messy_dir, tmp_path / "out").after == baseline_run.after


def test_completed_stages_are_not_reused_when_input_changes(
    spark, messy, tmp_path, monkeypatch
):
    def write_input_tables(request_count):
        requests = [
            {"request_id": i, "type_name": "mount"} for i in range(request_count)
        ]
        return write_ledger_tables(
            tmp_path / "in", job_types=messy["job_types"], job_requests=requests
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(payroll, "judge_payroll_requests")
        JOBS["requests_to_wage_statement"](spark, write_input_tables(1), str(tmp_path))
    assert list(tmp_path.glob("stages/*/intake/v*/_PUBLISHED"))

    second_run = JobRun(
        spark, "requests_to_wage_statement", write_input_tables(2), tmp_path
    )

    assert len(second_run.added("jobs")) == 2


def test_cli_passes_options_to_job(spark, messy_dir, set_conf, tmp_path):
    set_conf({"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"})
    options = ["--worker-id", "2", "--last-day", "2021-12-31"]
    cli.main(
        [
            "worker_period_wage",
            messy_dir,
            *options,
            "--result",
            f"{tmp_path}/total.parquet",
        ]
    )

    expected_df = JOBS["worker_period_wage"](
        spark, messy_dir, 2, last_day=date(2021, 12, 31)
    )
    assert read_rows(tmp_path, "total") == [expected_df.first().asDict()]


def test_cli_parses_optional_parameters_by_type():
    options = cli.parse_arguments(
        ["audit_log", "in", "--output-dir=out", "--run-time=2024-03-01"]
    )

    assert (options.output_dir, options.run_time) == ("out", datetime(2024, 3, 1))
