"""Compare incremental runs with an in-memory reference. All names and addresses are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest

from crewledger.cli import JOBS
from crewledger.sources.schemas import AMOUNT_COLUMNS, JOB_ID_COLUMNS
from crewledger.sources.versions import list_published_versions
from tests.sample_books import (
    SQL_FILES,
    to_multiset,
    edit,
    read_rows,
    run_sql,
    write_ledger_tables,
)

FIRST_FROM = datetime(2022, 3, 13, 4)
FIRST_BEFORE = datetime(2022, 3, 13, 9)
TIME_RANGES = [
    (FIRST_FROM, FIRST_BEFORE),
    (datetime.min, FIRST_FROM),
    (datetime.min, datetime.max),
]


def reference_job_rows(tables, base_dir):
    """Return the expected row for each job after the three runs, excluding generated job ids."""
    jobs = {("stored", job["id"]): job | {"added": 0} for job in tables["jobs"]}
    for cost in tables["costs"]:
        jobs.get(("stored", cost["job_id"]), {})["job_cost"] = cost["job_cost"]
    seen_keys = set()
    latest_seq = {}
    cancelled_keys = set()
    deleted_rows = []

    def update_if_newer(job_key, column, value, seq):
        if seq > latest_seq.get((job_key, column), -(2**63)):
            jobs[job_key][column], latest_seq[job_key, column] = value, seq

    for run, (start, end) in enumerate(TIME_RANGES, 1):

        def consume_new_rows(feed, key="seq"):
            rows = [row for row in tables[feed] if start <= row["received_at"] < end]
            rows = {row[key]: row for row in rows if (feed, row[key]) not in seen_keys}
            seen_keys.update((feed, row_id) for row_id in rows)
            return rows

        requests = consume_new_rows("job_requests", "request_id")
        current_tables = {
            "jobs": list(jobs.values()),
            "job_requests": list(requests.values()),
        }
        input_dir = write_ledger_tables(base_dir / str(run), **tables | current_tables)
        columns, ingested_rows = run_sql(
            input_dir, SQL_FILES["ingest_jobs"].read_text(encoding="utf-8")
        )
        for job in (dict(zip(columns, ingested_row)) for ingested_row in ingested_rows):
            comment = requests[job["request_id"]]["job_comment"]
            jobs["request", job["request_id"]] = job | dict(
                id=0, added=run, job_comment=comment
            )

        for seq, row in consume_new_rows("row_edits").items():
            job_key = "stored", row.get("job_id")
            values = {
                c: row[c]
                for c in ("is_paid", "job_comment")
                if c in row.get("given", [])
            }
            if (row["edited_table"], row["verb"]) == ("jobs", "delete"):
                cancelled_keys.add(job_key)
            elif (row["edited_table"], row["verb"]) == (
                "jobs",
                "update",
            ) and job_key in jobs:
                if len(values.get("job_comment") or "") <= 255:
                    for column, value in values.items():
                        update_if_newer(job_key, column, value, seq)

        for seq, row in consume_new_rows("pay_corrections").items():
            site = row["address"] and row["address"].lower()
            sites = {
                job_key: job["address"].lower()
                for job_key, job in jobs.items()
                if job["address"]
            }
            matched_keys = [job_key for job_key in sites if sites[job_key] == site]
            if (
                row["kind"] == "cost"
                and len(matched_keys) == 1
                and "job_cost" in jobs[matched_keys[0]]
            ):
                update_if_newer(matched_keys[0], "job_cost", row["amount"], seq)

        for row in consume_new_rows("request_followups").values():
            cancelled_keys.add(("request", row["request_id"]))
        for job_key in cancelled_keys & jobs.keys():
            deleted_rows.append(
                (*job_key, jobs.pop(job_key)["added"], run, None, None, None)
            )

    return deleted_rows + [
        (
            *job_key,
            job["added"],
            None,
            job["is_paid"],
            job["job_comment"],
            job.get("job_cost"),
        )
        for job_key, job in jobs.items()
    ]


def test_stream_emits_each_booking_once_with_initial_values(spark, messy_dir, tmp_path):
    events = JOBS["stream_new_bookings"](spark, messy_dir, str(tmp_path)).collect()

    first_seen = {}
    for step, version in enumerate(list_published_versions(spark, f"{tmp_path}/books")):
        for table in ("costs", "wages"):
            for row in read_rows(version, table):
                event = (
                    step,
                    table,
                    row["job_id"],
                    row.get("worker_id"),
                    row[AMOUNT_COLUMNS[table]],
                )
                first_seen.setdefault((table, row["id"]), event)
    assert to_multiset(events) == Counter(first_seen.values())
    assert {event.step for event in events} == {0, 1, 3, 6}
    assert to_multiset(
        JOBS["stream_new_bookings"](spark, messy_dir, str(tmp_path)).collect()
    ) == to_multiset(events)
