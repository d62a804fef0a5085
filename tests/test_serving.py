"""Tests for publishing the ledger to the catalog. All names and addresses are synthetic."""

import re
from datetime import date
from pathlib import Path

import pytest

from crewledger.cli import JOBS
from crewledger.sources import catalog
from crewledger.sources.schemas import JOB_ID_COLUMNS, LEDGER_TABLES
from tests.sample_books import Ledger, to_multiset, edit, read_rows, get_scan_metrics


def publish(ledger, database):
    """Publish the latest version and return months written per table, omitting tables with none."""
    summary_df = JOBS["publish_books"](
        ledger.spark, ledger.latest, f"{ledger.folder}/served", database
    )
    return {
        row.ledger_table: row.months_written
        for row in summary_df.collect()
        if row.months_written
    }


def assert_views_match_version(session, database, version):
    for table, schema in LEDGER_TABLES.items():
        rows = session.table(f"{database}.{table}").select(schema.names).collect()
        assert to_multiset(rows) == to_multiset(
            read_rows(version, table), *schema.names
        )
    for view in catalog.VIEWS:
        expected_df = JOBS[view](session, version)
        assert session.table(f"{database}.{view}").columns == expected_df.columns
        assert to_multiset(
            session.table(f"{database}.{view}").collect()
        ) == to_multiset(expected_df.collect())


@pytest.fixture(scope="module")
def served(spark, messy, tmp_path_factory):
    ledger = Ledger(spark, tmp_path_factory.mktemp("served"), **messy)
    ledger.run("price_jobs")
    publish(ledger, "firm")
    return ledger


def test_new_session_reads_all_tables_and_views_by_name(spark, served):
    session = spark.newSession()

    assert_views_match_version(session, "firm", served.latest)
    assert session.sql("SELECT * FROM firm.logs").collect() == []


def test_job_overview_joins_on_job_id_without_shuffle(spark, served):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    plan = (
        session.table("firm.job_overview")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    # Only the join with the six-row job_types table shuffles; it would normally be broadcast.
    assert len(re.findall("FileScan", plan)) == 5 and plan.count("Bucketed: true") == 4
    assert len(re.findall("Exchange", plan)) == 2 and "hashpartitioning(type_id" in plan
    assert not re.search(r"hashpartitioning\(job", plan)


def test_join_on_month_dynamically_prunes_wage_partitions(spark, served):
    session = spark.newSession()
    # Otherwise Spark plans the bucketed jobs scan two ways and cannot reuse its broadcast to prune.
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")

    total_wage_df = session.sql(
        """SELECT /*+ BROADCAST(jobs) */ sum(wage) FROM firm.wages
        JOIN firm.jobs ON job_id = jobs.id AND wages.month_start = jobs.month_start
        WHERE job_date = DATE '2021-01-31'"""
    )

    min_partitions, max_partitions = sorted(
        get_scan_metrics(total_wage_df, "numPartitions")
    )
    assert min_partitions == 1 < max_partitions
    assert (
        "dynamicpruning"
        in total_wage_df._jdf.queryExecution().executedPlan().toString()
    )


def test_job_lookup_scans_only_matching_month_partitions(spark, served):
    job = next(row for row in served.rows("jobs") if row["job_date"] and row["address"])
    keys = [(job["job_date"], job["address"].upper(), job["type_id"]), (None, "x", 1)]
    keys = spark.createDataFrame(keys, "job_date date, address string, type_id long")

    matched_df = catalog.find_jobs(keys, "firm")

    assert job["id"] in [row.id for row in matched_df.collect()]
    assert get_scan_metrics(matched_df, "numPartitions") == [1]
    assert (
        "EqualTo(site_hash"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_monthly_payroll_reads_only_the_requested_partition(spark, messy, tmp_path):
    march_requests = [
        row for row in messy["payroll_requests"] if row["pay_month"] == "march"
    ]
    march_requests = [row for row in march_requests if row["pay_year"] == 2021]
    ledger = Ledger(
        spark,
        tmp_path,
        **messy | {"payroll_requests": march_requests, "monthly_wage": []},
    )
    publish(ledger, "closing")
    # Corrupt the files in every other month's partition so that reading any of them fails.
    for table in ("jobs", "wages"):
        for file in Path(tmp_path).glob(f"served/v*/{table}/*/*.parquet"):
            if file.parent.name != "month_start=2021-03-01":
                file.write_bytes(b"not Parquet")
    period = {"first_day": date(2021, 3, 2), "last_day": date(2021, 3, 31)}

    for job_name, options in [("monthly_payroll", {}), ("worker_period_wage", period)]:
        expected = JOBS[job_name](spark, ledger.latest, **options).collect()
        rows = JOBS[job_name](
            spark, ledger.latest, database="closing", **options
        ).collect()
        assert to_multiset(rows) == to_multiset(expected)
        assert any(row.asDict().get("wage_month", row[0]) for row in rows)

    ledger.run("split_wages")
    with pytest.raises(ValueError, match="serves other wages"):
        ledger.run("monthly_payroll", database="closing")
