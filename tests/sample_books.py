"""Small ledger datasets for tests. All names, addresses, numbers and bad values are synthetic."""

import json
import random
import tempfile
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

import crewledger
from crewledger.cli import JOBS
from crewledger.sources import schemas
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import PUBLISHED_MARKER, get_latest_version

SCHEMAS = {
    **schemas.LEDGER_TABLES,
    **schemas.FEEDS,
    "raw_books": schemas.RAW_BOOKS,
}
SQL_FILES = {
    path.stem: path
    for package in ("operators", "plans", "streaming")
    for path in Path(crewledger.__file__).parent.glob(f"{package}/sql/*.sql")
}
QUANTITY_COLUMNS = [*LENGTH_COLUMNS, "camera"]
RECEIVED_AT = datetime(2022, 7, 1, 9)

JOB_TYPES = [
    {"id": 1, "type_name": "mount", "tariff": Decimal(9000)},
    {"id": 2, "type_name": "demount", "tariff": Decimal(2000)},
    {"id": 3, "type_name": "camera", "tariff": Decimal(500)},
    {"id": 4, "type_name": "registrator", "tariff": Decimal(500)},
    {"id": 5, "type_name": "other_mount", "tariff": Decimal(0)},
    {"id": 6, "type_name": "other_demount", "tariff": Decimal(0)},
]


def edit(seq, table, verb, **values):
    """Build a ``row_edits`` or ``request_followups`` row with its value columns in ``given``."""
    given = [
        name for name in values if not name.endswith("_id") and name != "received_at"
    ]
    return {"seq": seq, "edited_table": table, "verb": verb, "given": given, **values}


def write_rows(path, table, rows):
    """Write dicts as one Parquet file with the table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    rows = [{"received_at": RECEIVED_AT, "given": [], **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_ledger_tables(base_dir, **tables):
    """Write every table, defaulting to empty. A table passed as a Path is symlinked instead."""
    Path(base_dir).mkdir(parents=True, exist_ok=True)
    for table, rows in {**dict.fromkeys(SCHEMAS, []), **tables}.items():
        path = Path(base_dir) / f"{table}.parquet"
        if isinstance(rows, Path):
            path.symlink_to(rows)
        else:
            write_rows(path, table, rows)
    return str(base_dir)


def read_rows(base_dir, table):
    """Read a table from an input or version directory without Spark, sorted by id if present."""
    marker = Path(base_dir) / PUBLISHED_MARKER
    manifest = json.loads(marker.read_text()) if marker.exists() else {}
    parts = manifest.get(table, [f"{base_dir}/{table}.parquet"])
    rows = [
        row
        for part in parts
        for row in pq.read_table(part.removeprefix("file:")).to_pylist()
    ]
    # Drop the site_hash lookup column, which only some files of the jobs table contain.
    rows = [{name: row[name] for name in row if name != "site_hash"} for row in rows]
    return sorted(rows, key=lambda row: row.get("id") or 0)


class Ledger:
    """A test ledger that persists across job runs in a shared output directory."""

    def __init__(self, spark, folder, **tables):
        self.spark = spark
        self.folder = Path(folder)
        self.output_dir = f"{folder}/ledger"
        self.opening = write_ledger_tables(self.folder / "opening", **tables)

    @property
    def latest(self):
        return get_latest_version(self.spark, self.output_dir) or self.opening

    def run(self, job_name, feeds=None, **options):
        """Run a job on the latest ledger version, with ``feeds`` as a new batch if provided."""
        if feeds is not None:
            options["feeds_dir"] = write_ledger_tables(
                tempfile.mkdtemp(dir=self.folder), **feeds
            )
        return JOBS[job_name](self.spark, self.latest, self.output_dir, **options)

    def rows(self, table):
        return read_rows(self.latest, table)


def get_scan_metrics(df, metric):
    """Execute a query and return the given metric for each file scan in its physical plan."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            values.append(node.metrics().apply(metric).value())
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


def to_multiset(rows, *columns):
    """Count rows, optionally projected to ``columns``, for order-independent comparison."""
    projected = (
        [row.get(name) for name in columns] if columns else row for row in rows
    )
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in projected
    )


def run_sql(input_dir, sql):
    """Run a DuckDB query on the tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def generate_dirty_tables(seed):
    """Generate random ledger tables and feeds, using low cardinality to force collisions.

    The data includes nulls, duplicate names, orphan rows, boundary and out-of-range values,
    duplicate rows, timestamp ties and edits with values in columns that ``given`` doesn't list.
    """
    rng = random.Random(seed)

    def pick(typical, *edge_cases):
        return (
            rng.choice(edge_cases)
            if edge_cases and rng.random() < 0.12
            else rng.choice(typical)
        )

    def random_timestamp():
        # Spans the daylight saving time gap in the tests' time zone.
        return datetime(2022, 3, 12, 22) + timedelta(minutes=15 * rng.randrange(60))

    def audit_fields():
        return {
            "created_at": pick([random_timestamp()], None),
            "updated_at": pick([random_timestamp()], None),
        }

    def random_amount():
        typical = [
            Decimal(rng.randrange(100, 900_000)) / 100,
            Decimal(500),
            Decimal("0.29"),
        ]
        return pick(
            typical,
            None,
            None,
            None,
            Decimal(0),
            Decimal("-0.29"),
            Decimal("999999999.99"),
        )

    def random_date():
        typical = [
            date(2021, 1, 31),
            date(2021, 2, 1),
            date(2021, 3, 2),
            date(2022, 1, 15),
        ]
        return pick(
            typical, None, date(2020, 12, 31), date(2021, 3, 3), date(2022, 6, 1)
        )

    def random_address():
        site = f"Улица {pick(range(60), 0, 0, 1)}"
        return pick([site], None, site.upper(), site.upper(), site + " ", "🔧" * 100)

    def random_name():
        person = rng.choice(workers + new_hires)
        name = f"{person['first_name']} {person['surname']}"
        return pick([name], name.lower(), name[1:], "")

    def random_names_json():
        names = [pick([random_name()] * 9 + [17]) for _ in range(rng.randrange(4))]
        text = json.dumps(names, ensure_ascii=rng.random() < 0.5)
        return pick(
            [text],
            None,
            text[:-1],
            text + "]",
            "{}",
            "null",
            '"x"',
            "1.5",
            "",
            "[null]",
        )

    def random_quantities():
        lengths = {name: rng.choice([0, 0, 5, 120]) for name in LENGTH_COLUMNS}
        lengths[rng.choice(LENGTH_COLUMNS)] = pick(
            [0], None, 32767, 32768, -32769, 2**31 - 1
        )
        return {
            **lengths,
            "camera": pick([0, 1, 8, 9, 20], None, -128, 127, 128, -(2**31)),
        }

    def build_feed(rows, key):
        rows = [
            {**row, key: 3 * i - 5, "received_at": random_timestamp()}
            for i, row in enumerate(rows)
        ]
        rows += rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    job_types = [{**row, **audit_fields()} for row in JOB_TYPES if row["id"] != 4]
    job_types[2]["tariff"] = Decimal("60000000.50")
    workers = [
        {
            "id": i,
            "first_name": rng.choice(["Иван", "ИВАН", "Léa", "Lea", "Ann "]),
            "surname": pick([f"Тестов{i}"], "Same", "Same", "SAME", 'O"Quote\\'),
            "phone": pick([1000 + i], None),
            **audit_fields(),
        }
        for i in range(1, 25)
    ]
    workers[-1].update(
        first_name=workers[-2]["first_name"], surname=workers[-2]["surname"]
    )
    new_hires = [{"first_name": "New", "surname": f"Hire{i}"} for i in range(4)]
    jobs = [
        {
            "id": i,
            "job_date": random_date(),
            "address": random_address(),
            "job_comment": pick(["", "call ahead"], None),
            "type_id": pick([1, 1, 2, 3, 3], 4, 4, 99) if i > 2 else 5,
            "is_paid": pick([True, False], None),
            **audit_fields(),
        }
        for i in range(1, 81)
    ]
    # Job 900 and worker 800 don't exist.
    job_ids = [*range(1, 81), 900]
    worker_ids = [*range(1, 25), 800]
    assignments = sorted(
        {(rng.choice(job_ids), pick(worker_ids + [1, 2] * 6)) for _ in range(230)}
    )
    wage_keys = {pair for pair in assignments if pair[0] % 3 and rng.random() < 0.93}
    wage_keys = sorted(
        wage_keys | {(rng.choice(job_ids), rng.choice(worker_ids)) for _ in range(8)}
    )

    def random_correction():
        job_id, worker_id = rng.choice(rng.choice([wage_keys, assignments]))
        job = jobs[(job_id - 1) % 80]
        worker = workers[(worker_id - 1) % 24]
        name = f"{worker['first_name']} {worker['surname']}"
        return {
            "kind": pick(["cost", "wage", "wage"], "bonus"),
            "address": pick([job["address"]], random_address()),
            "worker_name": pick([name, name.upper()], None, random_name()),
            "amount": random_amount(),
        }

    def random_edit():
        table, verb = rng.choice(
            [
                (name, "insert")
                for name in ("jobs", "workers", "expendables", "executants")
            ]
            * 4
            + [("jobs", "update"), ("expendables", "update")] * 3
            + [("jobs", "rekey")] * 5
            + [("jobs", "delete"), ("workers", "rekey"), ("job_types", "update")]
            + [(rng.choice(["workers", "workers", "job_types", "costs"]), "delete")] * 2
            + [(rng.choice(["workers", "job_types"]), "rekey")]
        )
        hire = rng.choice(
            new_hires * 3
            + workers[:3]
            + [{"first_name": "", "surname": "Я" * 100}] * 30
        )
        values = {
            "job_date": pick(
                [str(random_date())], None, "2021-02-30", "2021-1-05", "0999-01-01", ""
            ),
            "address": pick([random_address()], "x" * 101),
            "job_comment": pick(["", "call ahead"], None, "я" * 255, "я" * 256),
            "is_paid": pick([True, False], None),
            "first_name": pick([hire["first_name"]], None, "x" * 101),
            "surname": hire["surname"],
            "phone": pick(range(1000, 1050), None),
            "tariff": random_amount(),
            **random_quantities(),
        }
        hot_job_ids = [*range(1, 9), *range(101, 109)]
        job_id_pool = hot_job_ids if verb == "rekey" else [*range(1, 81), *hot_job_ids]
        return {
            "edited_table": table,
            "verb": verb,
            "job_id": pick(job_id_pool, None, 700, 50),
            "worker_id": pick([*range(1, 29)], None),
            "type_id": pick([1, 2, 3, 4, 5, 6, 7], None),
            "new_job_id": pick(hot_job_ids, None, 60),
            "new_worker_id": pick([*range(20, 32)], None),
            "new_type_id": pick([2, 4, 5, 6, 7, 8], None),
            "given": [name for name in values if rng.random() < 0.85],
            **values,
        }

    job_requests = [
        {
            "job_date": random_date(),
            "address": pick(
                [f"Проспект {rng.randrange(50)}"],
                random_address(),
                random_address(),
                "x" * 101,
            ),
            "job_comment": pick(["", None, "я" * 255], "", "я" * 256),
            "type_name": pick(
                ["mount", "MOUNT", "camera", "other_mount"], None, "x" * 16, "cam"
            ),
            "crew": random_names_json(),
            **random_quantities(),
        }
        for _ in range(110)
    ]
    job_requests += [
        {**row, "crew": random_names_json()}
        for row in rng.choices(job_requests[:6], k=50)
    ]
    new_job_corrections = [
        {
            "kind": kind,
            "address": row["address"],
            "worker_name": name,
            "amount": random_amount(),
        }
        for row in job_requests
        for name in (row["crew"] or "").split('"')[1:2]
        for kind in ("cost", "wage")
    ]

    # These jobs have no materials and almost no wages, so inserting materials creates new wages.
    material_inserts = [
        {
            "seq": 9000 + job,
            "edited_table": "expendables",
            "verb": "insert",
            "job_id": job,
        }
        for job in range(15, 81, 15)
    ]

    def random_period():
        month = pick(
            ["january", "January", "FEBRUARY", "march"],
            None,
            "janury",
            "may ",
            "x" * 16,
        )
        return {
            "pay_year": pick([2021, 2021, 2022], None, 21, -1, 65536),
            "pay_month": month,
        }

    return {
        "job_types": job_types,
        "workers": workers,
        "jobs": jobs,
        "expendables": [
            {
                "id": 2 * job,
                "job_id": job,
                **{name: rng.choice([0, 10, 12]) for name in LENGTH_COLUMNS},
                "utp": pick([5, 20], None, -7, 32767, 3000),
                "camera": pick([9] * 6 + [2], None, -1, 0, 8, 127),
            }
            for job in job_ids
            if job % 5 and rng.random() < 0.9
        ],
        "executants": [
            {"id": i, "job": j, "worker": w} for i, (j, w) in enumerate(assignments, 1)
        ],
        "costs": [
            {"id": job + 7, "job_id": job, "job_cost": random_amount()}
            for job in job_ids
            if job % 5 and rng.random() < 0.75
        ],
        "wages": [
            dict(
                id=i,
                job_id=j,
                worker_id=w,
                wage=pick([random_amount(), random_amount(), None]),
                **audit_fields(),
            )
            for i, (j, w) in enumerate(wage_keys, 1)
        ],
        "monthly_wage": [
            dict(
                id=i,
                worker_id=pick(worker_ids, None),
                wage_month=random_amount(),
                **random_period(),
                **audit_fields(),
            )
            for i in range(1, 60)
        ],
        "job_requests": build_feed(job_requests, "request_id"),
        "payroll_requests": build_feed(
            [
                {**random_period(), "worker_names": random_names_json()}
                for _ in range(120)
            ],
            "request_id",
        ),
        "pay_corrections": build_feed(
            [random_correction() for _ in range(400)] + new_job_corrections, "seq"
        ),
        "row_edits": build_feed([random_edit() for _ in range(450)], "seq")
        + material_inserts,
        "type_inserts": build_feed(
            [
                {
                    "type_name": rng.choice(
                        ["Mount", "REGISTRATOR", "other_demount", "cam", None]
                    ),
                    "type_comment": rng.choice(["я" * 255, "я" * 256, None]),
                    "tariff": random_amount(),
                }
                for _ in range(40)
            ],
            "seq",
        ),
    }
