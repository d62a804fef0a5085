"""Read-only data quality checks for the incoming ``row_edits`` feed and the ledger tables.

A load reports only the first error in each row. These checks list every violation, so that all of
them can be fixed at once.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from crewledger.functions.rules import total_length
from crewledger.functions.validation import (
    BAD_DATE,
    BAD_LABEL,
    CAMERA_RANGE,
    CONSTRAINT_VIOLATED,
    LENGTH_RANGE,
    MAX_CHARACTERS,
    OUT_OF_RANGE,
    TOO_LONG,
    TYPE_NAMES,
    YEAR_RANGE,
    given_value,
    parse_strict_date,
)
from crewledger.sources import schemas
from crewledger.sources.layout import read_jobs_by_site
from crewledger.sources.schemas import LENGTH_COLUMNS, MONEY_TOTAL
from crewledger.sources.versions import new_scratch_dir, resolve_table_paths

# Feed columns that must be non-null in an insert, by target table.
REQUIRED_COLUMNS = {
    "jobs": ["type_id"],
    "workers": ["first_name", "surname"],
    "expendables": ["job_id"],
    "executants": ["job_id", "worker_id"],
}

# Each share of a cost has a rounding error of at most half a cent.
ROUNDING_TOLERANCE = Decimal("0.005")


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every required value that an insert omits or sets to null."""
    paths = resolve_table_paths(spark, input_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])

    null_checks = [
        when((col("edited_table") == table) & col(column).isNull(), column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    # Deduplicate last, so that only the violations are shuffled.
    return (
        row_edits.filter(col("verb") == "insert")
        .withColumns({name: given_value(name) for name in ("first_name", "surname")})
        .select("seq", "edited_table", explode(array(*null_checks)).alias("bad_column"))
        .filter(col("bad_column").isNotNull())
        .distinct()
        .withColumn("error_code", lit(CONSTRAINT_VIOLATED))
    )


def check_domain(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every value in an insert or update that violates a length, range or date constraint."""
    paths = resolve_table_paths(spark, input_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])

    text_cols = ["address", "job_comment", "first_name", "surname"]
    ranges = {**dict.fromkeys(LENGTH_COLUMNS, LENGTH_RANGE), "camera": CAMERA_RANGE}
    edits = row_edits.filter(col("verb").isin("insert", "update")).select(
        "seq",
        "edited_table",
        "verb",
        *[given_value(name) for name in [*text_cols, "job_date"]],
        *[given_value(name, default=0) for name in ranges],
    )

    checks = {
        name: when(length(name) > MAX_CHARACTERS[name], TOO_LONG) for name in text_cols
    }
    for name, (low, high) in ranges.items():
        checks[name] = when(~col(name).between(low, high), OUT_OF_RANGE)
    is_invalid_date = (
        col("job_date").isNotNull() & parse_strict_date("job_date").isNull()
    )
    checks["job_date"] = when(is_invalid_date, BAD_DATE)
    # Updates are partial, so their total length can't be computed from the feed alone.
    is_invalid_total = (col("verb") == "insert") & ~total_length().between(
        *LENGTH_RANGE
    )
    checks["total_length"] = when(is_invalid_total, OUT_OF_RANGE)

    return (
        edits.select(
            "seq",
            "edited_table",
            *[check.alias(name) for name, check in checks.items()],
        )
        .unpivot(["seq", "edited_table"], list(checks), "bad_column", "error_code")
        .filter(col("error_code").isNotNull())
        .distinct()
    )


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    """List inserts with a duplicate natural key, with the conflicting stored row and first insert.

    A key that contains a null never conflicts.
    """
    paths = resolve_table_paths(spark, input_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    inserts = row_edits.filter(col("verb") == "insert").withColumns(
        {
            "job_date": given_value("job_date"),
            "site": lower(given_value("address")),
            "phone": given_value("phone"),
        }
    )
    # Dates are compared as raw strings, so two inserts with the same invalid date also conflict.
    jobs = read_jobs_by_site(
        paths, inserts.filter(col("edited_table") == "jobs")
    ).withColumns(
        {"job_date": col("job_date").cast("string"), "site": lower("address")}
    )
    assignments = executants.withColumnsRenamed(
        {"job": "job_id", "worker": "worker_id"}
    )
    unique_keys = [
        ("jobs", jobs, ["job_date", "site", "type_id"]),
        ("workers", workers, ["phone"]),
        ("expendables", expendables, ["job_id"]),
        ("executants", assignments, ["job_id", "worker_id"]),
    ]

    conflicts = []
    for table, existing, key_cols in unique_keys:
        incoming = (
            inserts.filter(col("edited_table") == table)
            .select("seq", *key_cols)
            .dropna()
        )
        # Semi-join the large table to the incoming keys, so that a small batch can be broadcast.
        existing_keys = existing.groupBy(*key_cols).agg(F.min("id").alias("stored_id"))
        existing_keys = existing_keys.join(
            incoming.select(*key_cols).distinct(), key_cols, "left_semi"
        )
        duplicate_keys = (
            incoming.groupBy(*key_cols)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .join(existing_keys, key_cols, "left")
            .filter(col("stored_id").isNotNull() | (col("first_seq") < col("last_seq")))
        )
        # The rebalance hint gives the join its own shuffle, so AQE can split a skewed key.
        conflicts.append(
            incoming.join(duplicate_keys.hint("rebalance"), key_cols).select(
                "seq",
                lit(table).alias("edited_table"),
                "stored_id",
                when(col("first_seq") < col("seq"), col("first_seq")).alias(
                    "first_seq"
                ),
            )
        )
    conflicts = reduce(DataFrame.unionByName, conflicts)
    return conflicts.dropna(how="all", subset=["stored_id", "first_seq"]).distinct()


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every foreign key in a stored row or pending insert that has no stored parent row."""
    paths = resolve_table_paths(spark, input_dir)
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    tables = {
        name: spark.read.schema(schema).parquet(*paths[name])
        for name, schema in schemas.LEDGER_TABLES.items()
    }
    scratch_dir = new_scratch_dir(spark)

    refs_by_parent = {parent: [] for parent in schemas.ID_COLUMNS}
    for child, column, parent in schemas.FOREIGN_KEYS:
        refs = tables[child].select(lit("stored"), "id", column)
        if child in REQUIRED_COLUMNS:
            is_insert = (col("edited_table") == child) & (col("verb") == "insert")
            pending = row_edits.filter(is_insert)
            refs = refs.union(
                pending.select(lit("pending"), "seq", schemas.ID_COLUMNS[parent])
            )
        refs_by_parent[parent].append(
            refs.toDF("origin", "row_key", "missing_id")
            .filter(col("missing_id").isNotNull())
            .withColumns({"ledger_table": lit(child), "bad_column": lit(column)})
        )

    # Only distinct ids are shuffled for the anti-join. Materializing the missing ids to Parquet
    # gives Spark size statistics, so it can broadcast them if the result is small.
    orphans = []
    for parent, child_refs in refs_by_parent.items():
        all_refs = reduce(DataFrame.unionByName, child_refs)
        parent_ids = tables[parent].select(col("id").alias("missing_id"))
        ref_ids = all_refs.select("missing_id").distinct()
        ref_ids.join(parent_ids, "missing_id", "left_anti").write.parquet(
            f"{scratch_dir}/{parent}"
        )
        missing_ids = spark.read.schema(ref_ids.schema).parquet(
            f"{scratch_dir}/{parent}"
        )
        orphans.append(all_refs.join(missing_ids, "missing_id"))
    return (
        reduce(DataFrame.unionByName, orphans)
        .select("origin", "ledger_table", "row_key", "bad_column", "missing_id")
        .distinct()
    )


def check_stored_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate primary and natural keys in each ledger table.

    The pipeline keeps these keys unique, but Parquet does not enforce uniqueness for other writers.
    A duplicate cost for one job, for example, would be double-counted in every report.
    """
    paths = resolve_table_paths(spark, input_dir)
    case_insensitive_cols = ["type_name", "address", "pay_month"]

    results = []
    for table, schema in schemas.LEDGER_TABLES.items():
        df = spark.read.schema(schema).parquet(*paths[table])
        for key_cols in (["id"], schemas.NATURAL_KEYS[table]):
            results.append(
                df.dropna(subset=key_cols)
                .groupBy(
                    *[
                        lower(c) if c in case_insensitive_cols else col(c)
                        for c in key_cols
                    ]
                )
                .count()
                .agg(
                    lit(table).alias("ledger_table"),
                    lit(", ".join(key_cols)).alias("unique_key"),
                    zeroifnull(F.sum("count")).alias("keyed_rows"),
                    count_if(col("count") > 1).alias("repeated_keys"),
                    zeroifnull(F.sum(col("count") - 1)).alias("surplus_rows"),
                )
            )
    return reduce(DataFrame.unionByName, results)


def check_stored_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stored values that would fail load validation, scanning each table once.

    Returns one row per column and rule, with the lowest violating id as a sample to investigate.
    """
    paths = resolve_table_paths(spark, input_dir)
    table_rules = {
        "job_types": [("type_name", BAD_LABEL, ~col("type_name").isin(TYPE_NAMES))],
        "expendables": [
            ("total_length", OUT_OF_RANGE, ~total_length().between(*LENGTH_RANGE))
        ],
        "monthly_wage": [
            ("pay_year", OUT_OF_RANGE, ~col("pay_year").between(*YEAR_RANGE))
        ],
    }

    results = []
    for table, schema in schemas.LEDGER_TABLES.items():
        df = spark.read.schema(schema).parquet(*paths[table])
        required_cols = [field.name for field in schema if not field.nullable]
        text_cols = [column for column in schema.names if column in MAX_CHARACTERS]
        rules = [
            *[
                (column, CONSTRAINT_VIOLATED, col(column).isNull())
                for column in required_cols
            ],
            *[
                (column, TOO_LONG, length(column) > MAX_CHARACTERS[column])
                for column in text_cols
            ],
            *table_rules.get(table, []),
        ]
        violation_counts = [
            struct(
                lit(table).alias("ledger_table"),
                lit(column).alias("checked_column"),
                lit(error_code).alias("error_code"),
                count_if(is_invalid).alias("bad_rows"),
                F.min(when(is_invalid, col("id"))).alias("first_bad_id"),
            )
            for column, error_code, is_invalid in rules
        ]
        results.append(
            df.agg(array(*violation_counts).alias("counts")).select(inline("counts"))
        )
    return reduce(DataFrame.unionByName, results)


def wage_cost_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find jobs whose total wages don't match their cost within the rounding tolerance."""
    paths = resolve_table_paths(spark, input_dir)
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])

    wage_totals = wages.groupBy("job_id").agg(
        count("*").alias("wage_rows"),
        count_if(col("wage").isNull()).alias("unset_wages"),
        F.sum("wage").cast(MONEY_TOTAL).alias("wage_total"),
    )
    tolerance = col("wage_rows") * ROUNDING_TOLERANCE
    finding = (
        when(col("job_cost").isNull() & col("wage_total").isNotNull(), "no_cost")
        .when(col("difference") > tolerance, "overpaid")
        .when(col("job_cost").isNotNull() & (col("unset_wages") > 0), "wages_unset")
        .when(col("difference") < -tolerance, "underpaid")
    )
    return (
        wage_totals.join(costs, "job_id", "left")
        .select("job_id", "job_cost", "wage_rows", "unset_wages", "wage_total")
        .withColumn(
            "difference", (col("wage_total") - col("job_cost")).cast(MONEY_TOTAL)
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def incomplete_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List jobs that are missing materials, a costs row, a crew or a crew member's wages row.

    The job overview and the missing cost and wage reports use inner joins, which hide these gaps.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    wages = spark.read.schema(schemas.WAGES).parquet(*paths["wages"])

    # Compare the two tables with a union and an aggregation to avoid a sort-merge join.
    crew_counts = (
        executants.select(
            "job", "worker", lit(1).alias("assignments"), lit(0).alias("wages")
        )
        .union(wages.select("job_id", "worker_id", lit(0), lit(1)))
        .groupBy(col("job").alias("job_id"), "worker")
        .agg(F.sum("assignments").alias("assignments"), F.max("wages").alias("wages"))
        .groupBy("job_id")
        .agg(
            F.sum("assignments").alias("crew_size"),
            F.sum(when(col("wages") == 0, col("assignments"))).alias(
                "crew_without_wage"
            ),
        )
    )
    material_flags = expendables.select(
        "job_id", lit(True).alias("has_materials")
    ).distinct()
    cost_flags = costs.select("job_id", lit(True).alias("has_cost_row")).distinct()
    defaults = {
        "has_materials": False,
        "has_cost_row": False,
        "crew_size": 0,
        "crew_without_wage": 0,
    }
    return (
        jobs.select(col("id").alias("job_id"), "job_date")
        .join(material_flags, "job_id", "left")
        .join(cost_flags, "job_id", "left")
        .join(crew_counts, "job_id", "left")
        .fillna(defaults)
        .filter(
            ~col("has_materials")
            | ~col("has_cost_row")
            | (col("crew_size") == 0)
            | (col("crew_without_wage") > 0)
        )
    )
