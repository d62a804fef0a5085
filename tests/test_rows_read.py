"""Check that job pipelines avoid redundant table scans. All rows are synthetic."""

from pyspark.sql.functions import col, when

from crewledger.cli import JOBS
from crewledger.plans.changes import diff_table_rows
from crewledger.sources.layout import read_with_file_metadata, merge_rows
from crewledger.sources.schemas import AMOUNT_COLUMNS, LEDGER_TABLES, MONEY
from crewledger.sources.versions import (
    get_latest_version,
    new_version,
    list_published_versions,
    resolve_table_paths,
)
from tests.sample_books import (
    JOB_TYPES,
    to_multiset,
    edit,
    read_rows,
    write_ledger_tables,
)

N_ROWS = 20_000

# A large set of wage rows for a job that no edit references.
OLD_WAGES = [
    {"id": 100 + n, "job_id": 9, "worker_id": 100 + n, "wage": 10}
    for n in range(N_ROWS)
]


def measure_rows_read(spark, action):
    """Return the result of an action, and the number of rows that its tasks read from files."""
    context = spark.sparkContext._jsc.sc()

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = store.stageList(
            None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
        )
        return map(stages.apply, range(stages.size()))

    last_stage_id = max((stage.stageId() for stage in list_stages()), default=-1)
    result = action()
    return result, sum(
        stage.inputRecords()
        for stage in list_stages()
        if stage.stageId() > last_stage_id
    )


def test_bulk_append_materials_looks_up_crews_and_wages_once(spark, tmp_path):
    # Job 1 has duplicate crew rows and duplicate wages for a former crew member.
    # Job 2 already has wages for its crew.
    crews = [{"id": 1, "job": 1, "worker": 1}] * 2 + [{"id": 2, "job": 2, "worker": 1}]
    existing_wages = [
        {"id": 1, "job_id": 1, "worker_id": 2},
        {"id": 2, "job_id": 2, "worker_id": 1},
    ]
    inserts = [
        edit(seq, "expendables", "insert", job_id=job)
        for seq, job in enumerate([1, 2, None, 1])
    ]
    input_dir = write_ledger_tables(
        tmp_path / "books",
        job_types=JOB_TYPES,
        jobs=[{"id": job, "type_id": 2} for job in (1, 2)],
        executants=crews
        + [{"id": 100 + n, "job": 9, "worker": n} for n in range(N_ROWS)],
        wages=[*existing_wages, existing_wages[0] | {"id": 3}, *OLD_WAGES],
        row_edits=inserts * 2,
    )

    results, rows_read = measure_rows_read(
        spark,
        lambda: JOBS["bulk_append_materials"](
            spark, input_dir, f"{tmp_path}/out"
        ).collect(),
    )

    assert [row.error_code for row in sorted(results)] == [
        "NO ERROR",
        "23000",
        "23000",
        "23000",
    ]
    wages = read_rows(get_latest_version(spark, f"{tmp_path}/out"), "wages")
    shares = to_multiset(
        (row for row in wages if row["job_id"] == 1), "worker_id", "wage"
    )
    assert shares == to_multiset([(1, 1000), (2, 1000)] * 2)
    # Wages are also scanned to find the max id and to update the former member's share.
    assert rows_read < 4.1 * N_ROWS


def test_pipeline_computes_high_water_marks_and_summary_in_one_scan_each(
    spark, tmp_path
):
    # Job 1 gets materials, job 2 gets a cost, and job 3 has a duplicated row with a null cost.
    input_dir = write_ledger_tables(
        tmp_path / "books",
        job_types=JOB_TYPES,
        jobs=[{"id": job, "type_id": 2} for job in (1, 2, 3)],
        expendables=[{"id": 1, "job_id": 2}],
        executants=[{"id": job, "job": job, "worker": 1} for job in (1, 2, 3)],
        costs=[{"id": 1, "job_id": 3}] * 2,
        wages=OLD_WAGES,
        row_edits=[
            edit(1, "expendables", "insert", job_id=1),
            edit(2, "jobs", "delete"),
        ],
    )

    summary, rows_read = measure_rows_read(
        spark,
        lambda: JOBS["books_after_each_change"](
            spark, input_dir, f"{tmp_path}/out"
        ).collect(),
    )

    # One scan for the high-water marks, at most one for each of the six steps that look up wages,
    # and one for the summary.
    assert rows_read < 8.1 * N_ROWS
    expected = []
    for step, version in enumerate(list_published_versions(spark, f"{tmp_path}/out")):
        for table in LEDGER_TABLES:
            rows, total, null_count = read_rows(version, table), None, None
            if table in AMOUNT_COLUMNS:
                amounts = [row[AMOUNT_COLUMNS[table]] for row in rows]
                non_null = [amount for amount in amounts if amount is not None]
                total = sum(non_null) if non_null else None
                null_count = len(amounts) - len(non_null)
            expected.append((step, table, len(rows), total, null_count))
    assert to_multiset(
        row for row in summary if row.relation in LEDGER_TABLES
    ) == to_multiset(expected)


def test_diff_of_patched_table_scans_files_once(spark, tmp_path):
    # Rows 1 and 2 are duplicated, row 3 is both updated and deleted, and row 4 keeps its amount.
    id_amounts = [(1, 10), (1, 10), (2, 10), (2, 10), (3, 10), (4, None), (5, 10)]
    wages = [
        {"id": i, "job_id": i, "worker_id": 1, "wage": wage} for i, wage in id_amounts
    ]
    table_paths = resolve_table_paths(
        spark, write_ledger_tables(tmp_path / "books", wages=wages + OLD_WAGES)
    )
    with new_version(spark, f"{tmp_path}/out", table_paths) as version:
        wages_df = read_with_file_metadata(table_paths, "wages")
        new_wage = when(col("id") < 4, 7).cast(MONEY)
        updates_df = wages_df.filter("id in (1, 3, 4, 5)").select(
            "id", "stored_in", new_wage.alias("wage")
        )
        merge_rows(
            version, "wages", updates_df, deleted=wages_df.filter("id in (2, 3)")
        )
    before = table_paths["wages"]
    after = resolve_table_paths(spark, version)["wages"]

    changes, rows_read = measure_rows_read(
        spark, lambda: diff_table_rows(spark, "wages", before, after).collect()
    )

    # Duplicate ids fan out in the update join and again in the diff join.
    assert to_multiset(
        (change.change_kind, change.job_id, *change[4:6]) for change in changes
    ) == {
        ("update", 1, 10, 7): 8,
        ("delete", 2, 10, None): 2,
        ("delete", 3, 10, None): 1,
        ("update", 5, 10, None): 1,
    }
    assert rows_read < 1.1 * N_ROWS


def test_restored_table_is_verified_without_rescanning(spark, tmp_path):
    # Deleting the only job cascades to its duplicated wage row and leaves the jobs table empty.
    input_dir = write_ledger_tables(
        tmp_path / "books",
        jobs=[{"id": 1, "type_id": 2}],
        wages=[{"id": 1, "job_id": 1, "worker_id": 1}] * 2 + OLD_WAGES,
        row_edits=[edit(1, "jobs", "delete", job_id=1)],
    )

    change_log, rows_read = measure_rows_read(
        spark,
        lambda: JOBS["log_and_restore_changes"](
            spark, input_dir, f"{tmp_path}/out"
        ).collect(),
    )

    assert to_multiset(change[:4] for change in change_log) == {
        (5, "jobs", "delete", 1): 1,
        (5, "wages", "delete", 1): 2,
    }
    restored = get_latest_version(spark, f"{tmp_path}/out/restored")
    assert (read_rows(restored, "jobs"), len(read_rows(restored, "wages"))) == (
        [],
        N_ROWS,
    )
    # One scan each for the high-water marks, change log, restore and checksum, plus at most four
    # for the pipeline steps.
    assert rows_read < 8.1 * N_ROWS
