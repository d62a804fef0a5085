"""Schemas for the ledger tables, journals and input feeds.

A ledger is either a published version or a directory with one Parquet file or directory per table,
``<table>.parquet``. Two derived columns are added on write and never read back: ``total_length``
in ``expendables`` and ``wage_for_bill`` in ``monthly_wage``.
Files of ``jobs`` may also contain a ``site_hash`` column; see ``layout``.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(11, 2)
# Aggregates, such as a worker's monthly total, can overflow the precision of a single amount.
MONEY_TOTAL = DecimalType(18, 2)

# The materials that are measured in metres.
LENGTH_COLUMNS = ["utp", "av", "power_cable", "corrugated", "cable_channel"]

_AUDIT_FIELDS = [
    StructField("created_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
]

JOB_TYPES = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("type_name", StringType(), nullable=False),
        StructField("type_comment", StringType()),
        StructField("tariff", MONEY),
        *_AUDIT_FIELDS,
    ]
)

WORKERS = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("first_name", StringType(), nullable=False),
        StructField("surname", StringType(), nullable=False),
        StructField("phone", LongType()),
        *_AUDIT_FIELDS,
    ]
)

JOBS = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("job_date", DateType()),
        StructField("address", StringType()),
        StructField("job_comment", StringType()),
        StructField("type_id", LongType(), nullable=False),
        StructField("is_paid", BooleanType()),
        *_AUDIT_FIELDS,
    ]
)

# The materials used on a job.
EXPENDABLES = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("job_id", LongType(), nullable=False),
        *[StructField(name, ShortType()) for name in LENGTH_COLUMNS],
        StructField("camera", ByteType()),
    ]
)

# Crew assignments: one row per worker and job.
EXECUTANTS = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("worker", LongType(), nullable=False),
        StructField("job", LongType(), nullable=False),
    ]
)

# The price of a job. A null amount is pending manual entry.
COSTS = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("job_id", LongType(), nullable=False),
        StructField("job_cost", MONEY),
    ]
)

# One worker's share of a job's price.
WAGES = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("worker_id", LongType(), nullable=False),
        StructField("job_id", LongType(), nullable=False),
        StructField("wage", MONEY),
        *_AUDIT_FIELDS,
    ]
)

# One row per worker and closed payroll month. Lower-precision amounts are widened on read.
MONTHLY_WAGE = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("pay_year", IntegerType()),
        StructField("pay_month", StringType()),
        StructField("worker_id", LongType()),
        StructField("wage_month", MONEY_TOTAL),
        *_AUDIT_FIELDS,
    ]
)

# The outcome of one job request or payroll request.
LOGS = StructType(
    [
        StructField("table_name", StringType(), nullable=False),
        StructField("request_id", LongType(), nullable=False),
        StructField("date_and_time", TimestampNTZType(), nullable=False),
        StructField("error_code", StringType(), nullable=False),
        StructField("error_text", StringType(), nullable=False),
        StructField("table_id", LongType()),
    ]
)

# Edits that inserted a job or worker, tracked because the row may lack a key to deduplicate on.
LOADED_EDITS = StructType(
    [
        StructField("seq", LongType(), nullable=False),
        StructField("edited_table", StringType(), nullable=False),
        StructField("row_id", LongType(), nullable=False),
    ]
)

# The ``seq`` of each edit or correction that set a value. A lower ``seq`` cannot overwrite it.
SET_VALUES = StructType(
    [
        StructField("ledger_table", StringType(), nullable=False),
        StructField("row_id", LongType(), nullable=False),
        StructField("column_name", StringType(), nullable=False),
        StructField("seq", LongType(), nullable=False),
    ]
)

# Feed rows that have been processed and are never retried, even if they changed nothing.
HANDLED_ROWS = StructType(
    [
        StructField("feed", StringType(), nullable=False),
        StructField("seq", LongType(), nullable=False),
    ]
)

# Tombstones for jobs to delete, by job id or request id, including jobs that have not arrived yet.
CANCELLATIONS = StructType(
    [StructField("job_id", LongType()), StructField("request_id", LongType())]
)

# Feeds are delivered at least once and unvalidated, so they use wider numeric types than the tables.
JOB_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        StructField("job_date", DateType()),
        StructField("address", StringType()),
        StructField("job_comment", StringType()),
        StructField("type_name", StringType()),
        *[StructField(name, IntegerType()) for name in LENGTH_COLUMNS],
        StructField("camera", IntegerType()),
        StructField("crew", StringType()),
    ]
)

PAYROLL_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        StructField("pay_year", IntegerType()),
        StructField("pay_month", StringType()),
        StructField("worker_names", StringType()),
    ]
)

PAY_CORRECTIONS = StructType(
    [
        StructField("seq", LongType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        StructField("kind", StringType(), nullable=False),
        StructField("address", StringType()),
        StructField("worker_name", StringType()),
        StructField("amount", MONEY),
    ]
)

# ``given`` lists the value columns an edit sets, distinguishing omitted columns from explicit nulls.
ROW_EDITS = StructType(
    [
        StructField("seq", LongType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        StructField("edited_table", StringType(), nullable=False),
        StructField("verb", StringType(), nullable=False),
        StructField("job_id", LongType()),
        StructField("worker_id", LongType()),
        StructField("type_id", LongType()),
        StructField("new_job_id", LongType()),
        StructField("new_worker_id", LongType()),
        StructField("new_type_id", LongType()),
        StructField("given", ArrayType(StringType()), nullable=False),
        StructField("job_date", StringType()),
        StructField("address", StringType()),
        StructField("job_comment", StringType()),
        StructField("is_paid", BooleanType()),
        StructField("first_name", StringType()),
        StructField("surname", StringType()),
        StructField("phone", LongType()),
        *[StructField(name, IntegerType()) for name in LENGTH_COLUMNS],
        StructField("camera", IntegerType()),
        StructField("tariff", MONEY),
    ]
)

TYPE_INSERTS = StructType(
    [
        StructField("seq", LongType(), nullable=False),
        StructField("type_name", StringType()),
        StructField("type_comment", StringType()),
        StructField("tariff", MONEY),
    ]
)

# Like a row edit, but references the job by the id of the request that registered it.
REQUEST_FOLLOWUPS = StructType(
    [
        *[ROW_EDITS[name] for name in ("seq", "received_at", "edited_table", "verb")],
        StructField("request_id", LongType()),
        *[ROW_EDITS[name] for name in ("worker_id", "given", "is_paid", "job_comment")],
        *[ROW_EDITS[name] for name in (*LENGTH_COLUMNS, "camera")],
    ]
)

FEEDS = {
    "job_requests": JOB_REQUESTS,
    "payroll_requests": PAYROLL_REQUESTS,
    "pay_corrections": PAY_CORRECTIONS,
    "row_edits": ROW_EDITS,
    "request_followups": REQUEST_FOLLOWUPS,
    "type_inserts": TYPE_INSERTS,
}

# The outcome of each event processed during a feed replay.
HISTORY_SCHEMA = StructType(
    [
        StructField("tick", LongType()),
        StructField("feed", StringType()),
        StructField("event_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *[StructField(name, StringType()) for name in ("verb", "edited_table")],
        *[LOGS[name] for name in ("error_code", "error_text", "table_id")],
    ]
)

# State tables that make feed processing idempotent. All are optional.
JOURNALS = {
    "logs": LOGS,
    "loaded_edits": LOADED_EDITS,
    "set_values": SET_VALUES,
    "handled_rows": HANDLED_ROWS,
    "cancellations": CANCELLATIONS,
    "history": HISTORY_SCHEMA,
}

# Streaming jobs partition the tables that they append to by micro-batch.
BATCH_ID = StructField("batch_id", LongType())

# Tables with an ``id`` primary key, in dependency order (parents before children).
LEDGER_TABLES = {
    "job_types": JOB_TYPES,
    "workers": WORKERS,
    "jobs": JOBS,
    "expendables": EXPENDABLES,
    "executants": EXECUTANTS,
    "costs": COSTS,
    "wages": WAGES,
    "monthly_wage": MONTHLY_WAGE,
}

# Raw ledger without constraints: a union of all tables, where each row uses only its table's columns.
RAW_BOOKS = StructType(
    [
        StructField("ledger_table", StringType()),
        *{
            field.name: field for table in LEDGER_TABLES.values() for field in table
        }.values(),
    ]
).toNullable()

# Each table's unique key besides its id. String columns are compared case-insensitively.
NATURAL_KEYS = {
    "job_types": ["type_name"],
    "workers": ["phone"],
    "jobs": ["job_date", "address", "type_id"],
    "expendables": ["job_id"],
    "executants": ["worker", "job"],
    "costs": ["job_id"],
    "wages": ["worker_id", "job_id"],
    "monthly_wage": ["pay_year", "pay_month", "worker_id"],
}

# (child table, foreign key column, parent table)
FOREIGN_KEYS = [
    ("jobs", "type_id", "job_types"),
    ("expendables", "job_id", "jobs"),
    ("costs", "job_id", "jobs"),
    ("executants", "job", "jobs"),
    ("executants", "worker", "workers"),
    ("wages", "job_id", "jobs"),
    ("wages", "worker_id", "workers"),
    ("monthly_wage", "worker_id", "workers"),
]

# The job id column of ``jobs`` and each of its child tables.
JOB_ID_COLUMNS = {"jobs": "id"} | {
    child: column for child, column, parent in FOREIGN_KEYS if parent == "jobs"
}

# The ``row_edits`` column that references each parent table's id.
ID_COLUMNS = {"jobs": "job_id", "workers": "worker_id", "job_types": "type_id"}

AMOUNT_COLUMNS = {"costs": "job_cost", "wages": "wage", "monthly_wage": "wage_month"}
