"""Compare sketch-based approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from crewledger.operators import analytics
from tests.sample_books import run_sql


@pytest.fixture(params=["realistic", "messy"])
def folder(request, data_dir, messy_dir):
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    _, exact = run_sql(
        folder,
        """
        SELECT label, count(DISTINCT j.id), count(DISTINCT lower(address)), count(DISTINCT worker)
        FROM jobs j LEFT JOIN executants ON job = j.id,
            unnest([strftime(job_date, '%Y-%m'), strftime(job_date, '%Y'), 'all']) AS t (label)
        WHERE job_date IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
    )

    estimates = sorted(analytics.approx_sites_and_workers(spark, folder).collect())

    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, row in zip(estimates, exact):
        assert estimate[2:] == pytest.approx(row[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_wages_within_rank_tolerance(spark, folder):
    _, groups = run_sql(
        folder,
        """
        SELECT type_id, year(job_date), list(wage ORDER BY wage)
        FROM wages JOIN jobs j ON j.id = job_id WHERE wage IS NOT NULL GROUP BY 1, 2
        """,
    )

    estimates = {
        row[:2]: row for row in analytics.approx_wage_quantiles(spark, folder).collect()
    }

    assert len(estimates) == len(groups)
    for type_id, year, wages in groups:
        row, n = estimates[type_id, year], len(wages)
        assert row.wage_count == n
        assert row.p50 <= row.p90 <= row.p99
        for q, wage in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert wage in wages
            assert bisect_left(wages, wage) <= (q + 0.002) * n + 1
            assert bisect_right(wages, wage) >= (q - 0.002) * n - 1


def test_approx_busiest_workers_finds_all_heavy_hitters(spark, folder):
    _, exact = run_sql(
        folder,
        """
        SELECT job_year, worker, count(*), sum(count(*)) OVER (PARTITION BY job_year)
        FROM executants JOIN (SELECT id AS job, year(job_date) AS job_year FROM jobs) USING (job)
        WHERE job_year IS NOT NULL GROUP BY 1, 2
        """,
    )

    estimates = {
        row[:2]: row
        for row in analytics.approx_busiest_workers(spark, folder).collect()
    }

    for year, worker, count, total in exact:
        row = estimates.pop((year, worker), None)
        if row is None:
            assert count < 0.01 * total
        else:
            assert count >= 0.008 * total and row.year_assignments == total
            assert abs(row.assignments - count) <= 0.002 * total
    assert not estimates
