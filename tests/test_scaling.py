"""Tests that jobs stay correct on heavily partitioned, skewed and empty input."""

import random
import re
from datetime import date, datetime
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, when

from crewledger.cli import JOBS
from crewledger.functions.sequences import add_row_numbers, compute_running_aggregates
from crewledger.operators import analytics, payroll, reports
from crewledger.operators.costing import split_costs
from crewledger.sources.versions import ensure_checkpoint_dir
from tests.sample_books import JOB_TYPES, SQL_FILES, to_multiset, write_ledger_tables

# Simulate a large-scale query plan: no automatic broadcast joins and no partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_numbers_are_contiguous_across_partitions_including_empty_ones(spark):
    df = spark.range(0, 1000, numPartitions=10).where(~col("id").between(0, 250))

    numbered_rows = add_row_numbers(df, "row_no", after=2**40).collect()

    assert sorted(numbered_rows) == [(i, 2**40 + i - 250) for i in range(251, 1000)]


def test_row_and_part_numbers_are_assigned_in_one_pass(spark):
    df = spark.range(0, 100, numPartitions=7).withColumn("size", col("id") % 4)

    numbered_rows = add_row_numbers(df, "row_no", parts="size").collect()

    # A row with zero parts still consumes one part number.
    first_part_numbers = accumulate((max(i % 4, 1) for i in range(99)), initial=1)
    assert sorted(numbered_rows) == [
        (i, i % 4, i + 1, part_no) for i, part_no in enumerate(first_part_numbers)
    ]


def test_running_aggregates_carry_across_partitions(spark, set_conf):
    set_conf(LARGE_SCALE_CONF)
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), t, rng.randint(-9, 9))
        for t in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, t int, total int")

    totals_df = compute_running_aggregates(
        df.withColumn("peak", col("total")),
        ["key"],
        ["t"],
        {"total": F.sum, "peak": F.max},
    )

    expected = []
    for key in ("hot", "a", "z", None):
        keys, times, amounts = zip(*[row for row in rows if row[0] == key])
        expected += zip(keys, times, accumulate(amounts), accumulate(amounts, max))
    assert to_multiset(totals_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize(
    "name, stored_worker, table, n_rows",
    [
        ("create_and_load_ledger", -1, "refused_executants", 90_000),
        ("stream_late_wages", -1, "late_wage_alerts", 90_000),
    ],
)
def test_skewed_worker_key_is_split_across_tasks(
    spark, set_conf, tmp_path, name, stored_worker, table, n_rows
):
    set_conf(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    columns = {
        "worker": skewed_key,
        "worker_id": skewed_key,
        "wage": lit(1).cast("decimal(11,2)"),
    }
    columns |= dict.fromkeys(["job", "job_id"], col("id") % 997)
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumns(columns)
    skewed_df.withColumn("created_at", localtimestamp()).write.parquet(
        str(tmp_path / "rows")
    )
    january = {
        "pay_year": 2021,
        "pay_month": "january",
        "created_at": datetime(2021, 2, 1),
    }
    input_dir = write_ledger_tables(
        tmp_path / "in",
        job_types=JOB_TYPES,
        workers=[{"id": stored_worker, "first_name": "Ann", "surname": "One"}],
        jobs=[
            {"id": i, "type_id": 1, "job_date": date(2021, 1, 5)} for i in range(997)
        ],
        executants=tmp_path / "rows",
        wages=tmp_path / "rows",
        monthly_wage=[{"id": i, "worker_id": i, **january} for i in range(1000)],
        row_edits=[
            dict(
                seq=seq,
                edited_table="workers",
                verb=operation,
                worker_id=0,
                new_worker_id=-2,
            )
            for seq, operation in enumerate(["delete", "rekey"])
        ],
    )

    JOBS[name](spark, input_dir, str(tmp_path / "out"))

    # Each task in the join on the worker key writes one file.
    files = tmp_path.glob(f"out/**/{table}.parquet/*.parquet")
    rows_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert sum(rows_per_task) == n_rows
    assert max(rows_per_task) < 10_000


def test_payroll_reads_only_the_requested_months_and_workers(spark, messy_dir, capsys):
    wages_df, jobs_df = (
        spark.read.parquet(f"{messy_dir}/{name}.parquet") for name in ("wages", "jobs")
    )
    entries_df = spark.createDataFrame(
        [
            (1, 2021, "March"),
            (2, 2021, "april"),
            (2, 2021, "december"),
            (None, 2020, "may"),
        ],
        "worker_id long, pay_year int, pay_month string",
    )

    payroll.close_months(entries_df, wages_df, jobs_df, datetime(2024, 1, 1)).explain(
        "formatted"
    )

    plan = capsys.readouterr().out
    bounds = re.findall(r"(?:GreaterThanOrEqual|LessThan)\(job_date,([\d-]+)\)", plan)
    assert bounds == ["2021-03-01", "2021-05-01", "2021-12-01", "2022-01-01"]
    assert "BroadcastHashJoin LeftSemi" in plan


def test_reports_avoid_python_udfs_and_use_equi_joins(spark, messy_dir, capsys):
    for job in JOBS.values():
        if job.__module__ in (reports.__name__, analytics.__name__):
            job(spark, messy_dir).explain()

    plans = capsys.readouterr().out
    assert "HashAggregate" in plans
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plans)


def test_filters_and_projections_are_pushed_down(spark, messy_dir, capsys):
    reports.worker_period_wage(spark, messy_dir).explain("formatted")
    reports.single_worker_report(spark, messy_dir).explain("formatted")

    plans = capsys.readouterr().out
    for pushed_filter in (
        "EqualTo(worker_id,1)",
        "LessThanOrEqual(job_date,",
        "EqualTo(worker,2)",
    ):
        assert pushed_filter in plans
    assert "address" not in plans and "created_at" not in plans


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(SQL_FILES)))
def test_jobs_without_sql_run_on_empty_ledger(spark, tmp_path, name):
    rows = JOBS[name](spark, write_ledger_tables(tmp_path)).collect()

    if name == "books_after_each_change":
        assert [row.row_count for row in rows] == [0] * 100
    else:
        assert rows == []
