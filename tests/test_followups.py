"""Compare follow-ups with a sequential in-memory reference. All requests are synthetic."""

import random
from datetime import datetime, timedelta

from crewledger.functions.rules import DEFAULT_RUN_TIME
from crewledger.sources.schemas import JOB_ID_COLUMNS, LENGTH_COLUMNS
from tests.sample_books import (
    JOB_TYPES,
    QUANTITY_COLUMNS,
    SQL_FILES,
    Ledger,
    to_multiset,
    edit,
    run_sql,
)


def generate_followups(request_ids, count):
    rng = random.Random(3)
    operations = [("jobs", "update"), ("executants", "insert")] * 6 + [
        ("expendables", "update")
    ] * 12
    operations += [("jobs", "delete"), ("costs", "update"), ("executants", "delete")]
    rows = []
    for seq in range(-5, count):
        lengths = [0, 7, 20_000, -20_000] * 3 + [None, 2**15]
        values = {name: rng.choice(lengths) for name in QUANTITY_COLUMNS}
        values["camera"] = rng.choice([1, 9, 9, None, 128])
        values["is_paid"] = rng.choice([True, False, None])
        values["job_comment"] = rng.choice(["", None, "я" * 255, "я" * 256])
        table, verb = rng.choice(operations)
        # The first request is a hot key: it gets a third of the edits and is only deleted late.
        is_hot_key = seq % 3 == 0 and (verb != "delete" or seq > 0.9 * count)
        row = edit(seq, table, verb, **values)
        row["given"] = [name for name in values if rng.random() < 0.3]
        other_ids = [*request_ids[1:], None, 10**9]
        row["request_id"] = request_ids[0] if is_hot_key else rng.choice(other_ids)
        row["worker_id"] = rng.choice([*range(1, 9), None, 800])
        row["received_at"] = datetime(2022, 3, 13, 4) + timedelta(
            minutes=15 * rng.randrange(99)
        )
        rows.append(row)
    return rng.sample(rows + rows[::7], len(rows + rows[::7]))


def total(job):
    lengths = [job[name] for name in LENGTH_COLUMNS]
    return None if None in lengths else sum(lengths)


def apply_followup(jobs, worker_ids, followup):
    """Apply a follow-up to `jobs`, keyed by request id, and return the expected result row."""
    job = jobs.get(followup["request_id"])
    error_code = "NO ERROR"
    job = job if job and job["received_at"] <= followup["received_at"] else None
    operation = (followup["edited_table"], followup["verb"])
    found = job is not None
    editable = (
        ["is_paid", "job_comment"] if operation[0] == "jobs" else QUANTITY_COLUMNS
    )

    if operation == ("executants", "insert"):
        if found and followup["worker_id"] in worker_ids - job["crew"]:
            job["crew"].add(followup["worker_id"])
        else:
            error_code = "23000"
    elif found and operation == ("jobs", "delete"):
        del jobs[followup["request_id"]]
        job = None
    elif found and operation in [("jobs", "update"), ("expendables", "update")]:
        updated = job | {
            name: followup[name] for name in editable if name in followup["given"]
        }
        lengths = [total(updated), *(updated[name] for name in LENGTH_COLUMNS)]
        if len(updated["job_comment"] or "") > 255:
            error_code = "22001"
        elif (
            any(not -32768 <= (n or 0) <= 32767 for n in lengths)
            or (updated["camera"] or 0) > 127
        ):
            error_code = "22003"
        else:
            job.update(updated)
    if job is None:
        return followup["seq"], found, error_code, *[None] * 5
    state = (
        job["is_paid"],
        job["job_comment"],
        total(job),
        job["camera"],
        len(job["crew"]),
    )
    return followup["seq"], found, error_code, *state


def test_followups_match_sequential_reference(
    spark, messy, messy_dir, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    requests = {row["request_id"]: row for row in messy["job_requests"]}
    jobs = {}
    _, members = run_sql(
        messy_dir, SQL_FILES["ingest_jobs"].read_text(encoding="utf-8")
    )
    for request_id, worker_id, job_id, *_ in members:
        new_job = requests[request_id] | {"id": job_id, "is_paid": False, "crew": set()}
        jobs.setdefault(request_id, new_job)["crew"] |= {worker_id} - {None}
    new_job_ids = {job["id"] for job in jobs.values()}
    followups = generate_followups([*sorted(jobs), *sorted(requests)[:5]], 900)
    ledger = Ledger(spark, tmp_path, **messy, request_followups=followups)

    results = ledger.run("apply_request_followups").collect()

    deduplicated = sorted({row["seq"]: row for row in followups}.items())
    worker_ids = {row["id"] for row in messy["workers"]}
    expected = [apply_followup(jobs, worker_ids, row) for _, row in deduplicated]
    assert sorted(results) == expected
    assert {row.error_code for row in results} == {
        "NO ERROR",
        "22001",
        "22003",
        "23000",
    }

    def read_new_job_rows(table):
        return [
            row
            for row in ledger.rows(table)
            if row[JOB_ID_COLUMNS[table]] in new_job_ids
        ]

    remaining = list(jobs.values())
    job_columns = ["id", "is_paid", "job_comment"]
    assert 0 < len(remaining) < len(new_job_ids)
    assert to_multiset(read_new_job_rows("jobs"), *job_columns) == to_multiset(
        remaining, *job_columns
    )
    assert to_multiset(
        read_new_job_rows("expendables"), "job_id", *QUANTITY_COLUMNS
    ) == to_multiset(remaining, "id", *QUANTITY_COLUMNS)
    assignments = [(job["id"], worker) for job in remaining for worker in job["crew"]]
    assert to_multiset(read_new_job_rows("executants"), "job", "worker") == to_multiset(
        assignments
    )
    assert to_multiset(read_new_job_rows("costs"), "job_id") == to_multiset(
        remaining, "id"
    )
    assert {row["job_id"] for row in read_new_job_rows("wages")} <= {
        job["id"] for job in remaining
    }
    rejected = [row[:1] for row in expected if not row[1] or row[2] != "NO ERROR"]
    assert to_multiset(ledger.rows("refused_followups"), "seq") == to_multiset(rejected)


def test_followups_apply_incrementally_across_batches(spark, tmp_path):
    ledger = Ledger(spark, tmp_path, job_types=JOB_TYPES)
    requests = [
        {"request_id": i, "type_name": "mount", "camera": 1} for i in (1, 2, 3, 4)
    ]
    first_batch = [
        edit(5, "jobs", "update", request_id=1, is_paid=True),
        edit(6, "jobs", "delete", request_id=3),
    ]
    second_batch = [
        edit(4, "jobs", "update", request_id=1, is_paid=False, job_comment="late"),
        edit(7, "jobs", "update", request_id=2, is_paid=False),
    ]
    next_day = DEFAULT_RUN_TIME + timedelta(days=1)

    feeds = {"job_requests": requests[:3], "request_followups": first_batch}
    ledger.run("apply_request_followups", feeds)
    feeds = {
        "job_requests": requests[3:],
        "request_followups": first_batch + second_batch,
    }
    results = ledger.run("apply_request_followups", feeds, run_time=next_day).collect()

    assert sorted(row.seq for row in results) == [4, 7]
    assert list(
        to_multiset(ledger.rows("jobs"), "id", "is_paid", "job_comment", "updated_at")
    ) == [
        (1, True, "late", next_day),
        (2, False, None, DEFAULT_RUN_TIME),
        (4, False, None, next_day),
    ]
