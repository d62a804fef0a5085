"""Compare each job that can be expressed in SQL with its reference query, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crewledger.cli import JOBS
from tests.sample_books import SQL_FILES, to_multiset, run_sql, write_ledger_tables

# These SQL files omit free-text columns, so they are named after their output instead of the job.
PARTIAL_QUERY_JOBS = {
    "job_request_codes": "job_request_status",
    "call_log_outcomes": "audit_log",
}


@pytest.fixture(scope="module")
def folders(data_dir, messy_dir, tmp_path_factory):
    empty_dir = write_ledger_tables(tmp_path_factory.mktemp("empty"))
    return {
        "realistic": str(data_dir / "sf0.01"),
        "messy": messy_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since query planning dominates on small datasets."""

    def run_job(name, books):
        # Use a separate session to isolate each job's temporary views.
        result_df = JOBS[PARTIAL_QUERY_JOBS.get(name, name)](
            spark.newSession(), folders[books]
        )
        return result_df.columns, [row.asDict() for row in result_df.collect()]

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["name"], case["books"]): pool.submit(run_job, **case)
            for case in cases
        }


@pytest.mark.parametrize("books", ["realistic", "messy", "empty"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(results, folders, name, books):
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    expected_columns, expected_rows = run_sql(folders[books], sql)

    columns, rows = results[name, books].result()

    assert expected_rows or books == "empty", "an empty result would prove little"
    assert columns == expected_columns or name in PARTIAL_QUERY_JOBS
    assert to_multiset(rows, *expected_columns) == to_multiset(expected_rows)
