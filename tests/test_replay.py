"""Compare the distributed replay with an in-memory ledger that processes events serially."""

import copy
import json
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import count, filterfalse
from unittest.mock import patch

import pytest

from crewledger.operators.intake import ingest_jobs
from crewledger.plans.replay import replay_all_feeds, resolve_lists
from crewledger.sources.schemas import (
    FOREIGN_KEYS,
    ID_COLUMNS,
    LEDGER_TABLES,
    LENGTH_COLUMNS,
)
from crewledger.sources.versions import get_latest_version
from tests.sample_books import (
    JOB_TYPES,
    QUANTITY_COLUMNS,
    RECEIVED_AT,
    SCHEMAS,
    to_multiset,
    generate_dirty_tables,
    read_rows,
    write_ledger_tables,
)

FEEDS = ["job_requests", "row_edits", "pay_corrections", "payroll_requests"]


class RejectionError(Exception):
    pass


def reject_if(condition, error_code):
    if condition:
        raise RejectionError(error_code)


def is_too_long(text, limit):
    return len(text or "") > limit


def is_out_of_range(row, with_total=True):
    lengths = [row.get(name) for name in LENGTH_COLUMNS]
    if with_total and None not in lengths:
        lengths.append(sum(lengths))
    length_overflows = any(not -32768 <= (length or 0) <= 32767 for length in lengths)
    return length_overflows or not -128 <= (row.get("camera") or 0) <= 127


def parse_list(text):
    try:
        names = [] if text is None else json.loads(text)
    except ValueError:
        names = None
    reject_if(not isinstance(names, list), "22032")
    return names


def equals_ignore_case(left, right):
    return left is not None and right is not None and left.lower() == right.lower()


def full_name(worker):
    return f"{worker['first_name']} {worker['surname']}"


class SerialLedger:
    def __init__(self, tables):
        self.tables = copy.deepcopy(tables)
        self.codes = {}
        self.free_ids = {}
        for table, column in ID_COLUMNS.items():
            key_columns = [(table, "id")]
            key_columns += [
                (child, name) for child, name, parent in FOREIGN_KEYS if parent == table
            ]
            max_id = max(
                [
                    0,
                    *(
                        row[name] or 0
                        for source, name in key_columns
                        for row in tables[source]
                    ),
                ]
            )
            rekeys = self.find("row_edits", edited_table=table, verb="rekey")
            reserved_ids = {edit[f"new_{column}"] for edit in rekeys}
            self.free_ids[table] = filterfalse(
                reserved_ids.__contains__, count(max_id + 1)
            )
        self.dangling = {
            (parent, row[column])
            for child, column, parent in FOREIGN_KEYS
            for row in tables[child]
            if not self.find(parent, id=row[column])
        }

        events = {
            (row["received_at"], feed_index, row.get("request_id", row.get("seq"))): row
            for feed_index, feed in enumerate(FEEDS)
            for row in tables[feed]
        }
        handlers = [self.register_job, self.edit, self.correct, self.close_month]
        for key in sorted(events):
            self.now, feed_index, event_id = key
            try:
                handlers[feed_index](events[key])
                self.codes[FEEDS[feed_index], event_id] = "NO ERROR"
            except RejectionError as error:
                self.codes[FEEDS[feed_index], event_id] = str(error)

    def find(self, table, **filters):
        if None in filters.values():
            return []
        return [row for row in self.tables[table] if filters.items() <= row.items()]

    def add(self, table, **values):
        new_id = self.offered_id if table in ID_COLUMNS else None
        row = {**values, "id": new_id, "created_at": self.now}
        self.tables[table].append(row)
        return row

    def add_job(self, job_date, address, type_id, **values):
        reject_if(not self.find("job_types", id=type_id), "23000")
        candidates = self.find("jobs", job_date=job_date, type_id=type_id)
        reject_if(
            any(equals_ignore_case(job["address"], address) for job in candidates),
            "23000",
        )
        return self.add(
            "jobs", job_date=job_date, address=address, type_id=type_id, **values
        )

    def add_materials(self, job, quantities):
        self.add("expendables", job_id=job["id"], **quantities)
        type_id = job["type_id"]
        cameras = quantities["camera"]
        cost = None
        for tariff in [row["tariff"] for row in self.find("job_types", id=type_id)]:
            if tariff is not None and type_id in (2, 4):
                cost = tariff
            elif tariff is not None and cameras is not None and type_id in (1, 3):
                cost = (
                    tariff + 1000 * max(cameras - 8, 0)
                    if type_id == 1
                    else tariff * cameras
                )
        cost = cost if cost is not None and abs(cost) < 10**9 else None
        self.add("costs", job_id=job["id"], job_cost=cost)

        crew = self.find("executants", job=job["id"])
        share = None
        if crew and cost is not None:
            share = (cost / len(crew)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for wage in self.find("wages", job_id=job["id"]):
            wage.update(wage=share, corrected_at=self.now)
        for member in crew:
            self.add("wages", job_id=job["id"], worker_id=member["worker"], wage=share)

    def workers_called(self, name):
        return [
            worker["id"]
            for worker in self.tables["workers"]
            if full_name(worker) == name
        ]

    def register_job(self, request):
        self.offered_id = next(self.free_ids["jobs"])
        crew_matches = [
            self.workers_called(name) for name in parse_list(request["crew"])
        ]
        limits = {"address": 100, "job_comment": 255, "type_name": 15}
        reject_if(
            any(is_too_long(request[name], limit) for name, limit in limits.items()),
            "22001",
        )
        reject_if(is_out_of_range(request), "22003")
        reject_if(any(len(ids) > 1 for ids in crew_matches), "21000")
        reject_if(
            len({ids[0] for ids in crew_matches if ids}) < len(crew_matches), "23000"
        )
        types = self.find("job_types", type_name=(request["type_name"] or "").lower())
        reject_if(not types, "23000")

        values = {
            name: request[name] for name in ("job_date", "address", "job_comment")
        }
        job = self.add_job(**values, type_id=types[0]["id"], is_paid=False)
        for ids in crew_matches:
            self.add("executants", job=job["id"], worker=ids[0])
        self.add_materials(job, {name: request[name] for name in QUANTITY_COLUMNS})

    def edit(self, edit):
        table, verb = edit["edited_table"], edit["verb"]
        values = {name: edit[name] for name in edit["given"]}
        if verb == "insert":
            self.insert(table, edit, values)
        elif verb == "update":
            self.update(table, edit, values)
        else:
            reject_if(table not in ID_COLUMNS, "0A000")
            column = ID_COLUMNS[table]
            self.delete_or_rekey(table, verb, edit[column], edit[f"new_{column}"])

    def insert(self, table, edit, values):
        if table in self.free_ids:
            self.offered_id = next(self.free_ids[table])
        if table == "jobs":
            raw_date, job_date = values.get("job_date"), None
            if raw_date is not None:
                reject_if(not re.fullmatch(r"[1-9]\d{3}-\d\d-\d\d", raw_date), "22007")
                try:
                    job_date = date.fromisoformat(raw_date)
                except ValueError:
                    raise RejectionError("22007") from None
            address = values.get("address")
            comment = values.get("job_comment")
            reject_if(is_too_long(address, 100) or is_too_long(comment, 255), "22001")
            is_paid = values.get("is_paid", False)
            self.add_job(
                job_date, address, edit["type_id"], job_comment=comment, is_paid=is_paid
            )
        elif table == "workers":
            names = {name: values.get(name) for name in ("first_name", "surname")}
            reject_if(any(is_too_long(name, 100) for name in names.values()), "22001")
            reject_if(None in names.values(), "23000")
            reject_if(self.find("workers", phone=values.get("phone")), "23000")
            self.add("workers", **names, phone=values.get("phone"))
        elif table == "expendables":
            quantities = {name: values.get(name, 0) for name in QUANTITY_COLUMNS}
            reject_if(is_out_of_range(quantities), "22003")
            jobs = self.find("jobs", id=edit["job_id"])
            reject_if(
                not jobs or self.find("expendables", job_id=edit["job_id"]), "23000"
            )
            reject_if(self.find("costs", job_id=edit["job_id"]), "23000")
            for member in self.find("executants", job=edit["job_id"]):
                wages = self.find(
                    "wages", job_id=member["job"], worker_id=member["worker"]
                )
                reject_if(wages, "23000")
            self.add_materials(jobs[0], quantities)
        else:
            job_id = edit["job_id"]
            worker_id = edit["worker_id"]
            reject_if(
                not self.find("jobs", id=job_id)
                or not self.find("workers", id=worker_id),
                "23000",
            )
            reject_if(self.find("executants", job=job_id, worker=worker_id), "23000")
            self.add("executants", job=job_id, worker=worker_id)

    def update(self, table, edit, values):
        if table == "jobs":
            reject_if(is_too_long(values.get("job_comment"), 255), "22001")
            rows, columns = self.find("jobs", id=edit["job_id"]), [
                "is_paid",
                "job_comment",
            ]
        elif table == "expendables":
            reject_if(is_out_of_range(values, with_total=False), "22003")
            rows, columns = (
                self.find("expendables", job_id=edit["job_id"]),
                QUANTITY_COLUMNS,
            )
        else:
            rows, columns = self.find("job_types", id=edit["type_id"]), ["tariff"]
        reject_if(not rows, "02000")
        if table == "expendables" and values.keys() & set(LENGTH_COLUMNS):
            reject_if(is_out_of_range(rows[0] | values), "22003")
        rows[0].update({name: values[name] for name in columns if name in values})

    def delete_or_rekey(self, table, verb, old_id, new_id):
        reject_if(not self.find(table, id=old_id), "02000")
        if verb == "rekey":
            reject_if(
                new_id is None or (new_id != old_id and self.find(table, id=new_id)),
                "23000",
            )
            reject_if((table, new_id) in self.dangling, "23000")
        elif table == "job_types":
            reject_if(self.find("jobs", type_id=old_id), "23000")
        for child, column, parent in [(table, "id", table), *FOREIGN_KEYS]:
            for row in self.find(child, **{column: old_id}) if parent == table else []:
                if verb == "rekey":
                    row[column] = new_id
                else:
                    self.tables[child].remove(row)

    def correct(self, correction):
        reject_if(correction["kind"] not in ("cost", "wage"), "0A000")
        address = correction["address"]
        name = correction["worker_name"]
        matches = {
            "job_id": [
                j
                for j in self.tables["jobs"]
                if equals_ignore_case(j["address"], address)
            ]
        }
        table, column = "costs", "job_cost"
        if correction["kind"] == "wage":
            table, column = "wages", "wage"
            workers = self.tables["workers"]
            matches["worker_id"] = [
                w for w in workers if equals_ignore_case(full_name(w), name)
            ]
        reject_if(any(len(rows) > 1 for rows in matches.values()), "21000")
        reject_if(not all(matches.values()), "02000")
        targets = self.find(
            table, **{key: rows[0]["id"] for key, rows in matches.items()}
        )
        reject_if(not targets, "02000")
        targets[0].update({column: correction["amount"], "corrected_at": self.now})

    def close_month(self, request):
        names = parse_list(request["worker_names"])
        year = request["pay_year"]
        month = request["pay_month"]
        reject_if(is_too_long(month, 15), "22001")
        reject_if(not 0 <= (year or 0) <= 65535, "22003")
        error_codes = set()
        for ids in map(self.workers_called, names):
            worker_id = ids[0] if ids else None
            closed_months = self.find(
                "monthly_wage", worker_id=worker_id, pay_year=year
            )
            if len(ids) > 1:
                error_codes.add("21000")
            elif any(
                equals_ignore_case(row["pay_month"], month) for row in closed_months
            ):
                error_codes.add("23000")
            else:
                amounts = [
                    wage["wage"]
                    for wage in self.find("wages", worker_id=worker_id)
                    for job in self.find("jobs", id=wage["job_id"])
                    if wage["wage"] is not None
                    and job["job_date"]
                    and job["job_date"].year == year
                    if equals_ignore_case(f"{job['job_date']:%B}", month)
                ]
                total_pay = sum(amounts) if amounts else None
                period = {"pay_year": year, "pay_month": month}
                self.add(
                    "monthly_wage", worker_id=worker_id, **period, wage_month=total_pay
                )
        reject_if(error_codes, min(error_codes, default=None))


def assert_replay_matches_serial(spark, tmp_path, tables):
    input_dir = write_ledger_tables(tmp_path / "in", **tables)
    serial = SerialLedger({name: read_rows(input_dir, name) for name in SCHEMAS})

    history = replay_all_feeds(spark, input_dir, str(tmp_path / "out")).collect()
    version = get_latest_version(spark, str(tmp_path / "out"))

    assert sorted(event.tick for event in history) == list(
        range(1, len(serial.codes) + 1)
    )
    assert {
        (event.feed, event.event_id): event.error_code for event in history
    } == serial.codes
    for name, schema in LEDGER_TABLES.items():
        actual = read_rows(version, name)
        ignored_columns = {"updated_at"} if name in ID_COLUMNS else {"updated_at", "id"}
        columns = [column for column in schema.names if column not in ignored_columns]
        assert to_multiset(actual, *columns) == to_multiset(
            serial.tables[name], *columns
        ), name
        assert len({row["id"] for row in actual}) == len(actual), name
    original_wages = {row["id"]: row for row in read_rows(input_dir, "wages")}
    for row in read_rows(version, "wages"):
        before = original_wages.get(row["id"], row)
        if row["wage"] == before["wage"]:
            assert row["updated_at"] == before["updated_at"]
        else:
            assert (
                row["updated_at"]
                == serial.find("wages", id=row["id"])[0]["corrected_at"]
            )
    expected_logs = [
        (i, code)
        for (feed, i), code in serial.codes.items()
        if feed.endswith("requests")
    ]
    assert to_multiset(
        read_rows(version, "logs"), "request_id", "error_code"
    ) == to_multiset(expected_logs)
    return serial


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_serial_execution(spark, tmp_path, seed):
    serial = assert_replay_matches_serial(spark, tmp_path, generate_dirty_tables(seed))

    assert len(set(serial.codes.values())) == 9, "every kind of verdict should occur"


def test_rejects_deleting_referenced_type_and_rekeying_to_dangling_id(spark, tmp_path):
    steps = [
        ("job_types", "delete", {"type_id": 5}, "23000"),
        ("jobs", "delete", {"job_id": 2**63 - 1}, "02000"),
        ("jobs", "delete", {"job_id": 1}, "NO ERROR"),
        ("job_types", "delete", {"type_id": 5}, "NO ERROR"),
        ("jobs", "insert", {"type_id": 5}, "23000"),
        ("job_types", "rekey", {"type_id": 6, "new_type_id": 5}, "NO ERROR"),
        ("jobs", "insert", {"type_id": 5}, "NO ERROR"),
        ("job_types", "delete", {"type_id": 5}, "23000"),
        ("job_types", "delete", {"type_id": 6}, "02000"),
        ("job_types", "rekey", {"type_id": 1, "new_type_id": 9}, "23000"),
    ]
    edits = [
        dict(
            seq=-i,
            received_at=RECEIVED_AT + timedelta(i),
            edited_table=table,
            verb=verb,
            **ids,
        )
        for i, (table, verb, ids, _) in enumerate(steps)
    ]
    jobs = [{"id": 1, "type_id": 5}, {"id": 2, "type_id": 9}]
    tables = {"job_types": JOB_TYPES, "jobs": jobs, "row_edits": edits}

    serial = assert_replay_matches_serial(spark, tmp_path, tables)

    assert list(serial.codes.values()) == [code for *_, code in steps]


def make_ordered_edits(steps, first_day=0):
    return [
        dict(
            seq=i,
            received_at=RECEIVED_AT + timedelta(i),
            edited_table=table,
            verb=verb,
            **values,
        )
        | {"given": [name for name in values if not name.endswith("_id")]}
        for i, (table, verb, values, _) in enumerate(steps, first_day)
    ]


def test_new_rows_are_edited_by_id_and_totals_stay_in_range(spark, tmp_path):
    new_job = {"job_date": "2022-07-01", "address": "Site 1", "type_id": 2}
    new_worker = {"first_name": "Bob", "surname": "Two", "phone": 5}
    steps = [
        ("jobs", "update", {"job_id": 11, "is_paid": True}, "NO ERROR"),
        ("workers", "insert", new_worker, "NO ERROR"),
        ("executants", "insert", {"job_id": 11, "worker_id": 1}, "NO ERROR"),
        ("expendables", "update", {"job_id": 11, "av": 30000}, "22003"),
        ("expendables", "update", {"job_id": 11, "corrugated": 2767}, "NO ERROR"),
        ("expendables", "update", {"job_id": 11, "utp": 0}, "NO ERROR"),
        ("expendables", "update", {"job_id": 11, "av": 30000}, "NO ERROR"),
        # Job 12 does not exist yet. Once inserted, it holds its unique key until it is deleted.
        ("jobs", "delete", {"job_id": 12}, "02000"),
        ("jobs", "insert", new_job, "NO ERROR"),
        ("jobs", "insert", new_job, "23000"),
        ("jobs", "delete", {"job_id": 13}, "02000"),
        ("jobs", "insert", new_job, "23000"),
        ("jobs", "rekey", {"job_id": 12, "new_job_id": 15}, "NO ERROR"),
        ("job_types", "delete", {"type_id": 2}, "23000"),
        ("jobs", "delete", {"job_id": 15}, "NO ERROR"),
        ("jobs", "insert", new_job, "NO ERROR"),
        ("workers", "delete", {"worker_id": 1}, "NO ERROR"),
        ("workers", "insert", new_worker, "NO ERROR"),
        # The insert of worker 3 is rejected, so deleting that id does not free the phone number.
        ("workers", "insert", new_worker, "23000"),
        ("workers", "delete", {"worker_id": 3}, "02000"),
        ("workers", "insert", new_worker, "23000"),
    ]
    request = {
        "request_id": 1,
        "type_name": "mount",
        **dict.fromkeys(QUANTITY_COLUMNS, 0),
        "utp": 30000,
    }
    tables = {
        "job_types": JOB_TYPES,
        "jobs": [{"id": 10, "type_id": 1, "is_paid": False}],
        "job_requests": [request],
        "row_edits": make_ordered_edits(steps, first_day=1),
    }

    with patch(
        "crewledger.plans.replay.resolve_lists", wraps=resolve_lists
    ) as resolve_spy:
        serial = assert_replay_matches_serial(spark, tmp_path, tables)

    version = get_latest_version(spark, str(tmp_path / "out"))
    assert (
        resolve_spy.call_count == 1
    ), "further passes must not resolve the name lists again"
    assert list(serial.codes.values())[1:] == [code for *_, code in steps]
    jobs = [(row["id"], row["is_paid"]) for row in read_rows(version, "jobs")]
    assert jobs == [(10, False), (11, True), (16, False)]
    assert [row["total_length"] for row in read_rows(version, "expendables")] == [32767]


def test_logged_requests_and_replayed_edits_are_skipped(spark, tmp_path):
    requests = [{"request_id": i, "type_name": "mount"} for i in (1, 2)]
    edits = make_ordered_edits([("jobs", "insert", {"type_id": 1}, None)] * 2)
    input_dir = write_ledger_tables(
        tmp_path / "in", job_types=JOB_TYPES, job_requests=requests[:1]
    )
    replayed_df = spark.createDataFrame(
        [("row_edits", 0)], "feed string, event_id long"
    )
    replayed_df.write.parquet(f"{input_dir}/history.parquet")
    ingest_jobs(spark, input_dir, str(tmp_path))
    feeds_dir = write_ledger_tables(
        tmp_path / "feeds", job_requests=requests, row_edits=edits
    )

    ingested_version = get_latest_version(spark, str(tmp_path))
    history_df = replay_all_feeds(spark, ingested_version, str(tmp_path), feeds_dir)

    version = get_latest_version(spark, str(tmp_path))
    events = sorted(history_df[["feed", "event_id"]].collect())
    assert events == [("job_requests", 2), ("row_edits", 1)]
    assert to_multiset(
        read_rows(version, "logs"), "request_id", "table_id"
    ) == to_multiset([(1, 1), (2, 2)])
    assert len(read_rows(version, "jobs")) == 3
