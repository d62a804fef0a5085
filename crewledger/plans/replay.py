"""Replay all four feeds as one ordered event history with sequential semantics.

The result matches a database applying the events one at a time, but is computed in parallel. Each
event gets a sequence number in arrival order, its ``tick``; existing rows have tick 0. Each row is
identified by its initial id, ``row``, and has a validity interval in ticks. The state visible to an
event can then be computed with a join or a running aggregate.

Tables are processed in dependency order, each over the full history: ids, workers, jobs and job
types, crews and materials, costs and wages, corrections, and monthly payroll. Deletes and id
changes are applied last. Interdependent validation results are resolved by fixed-point iteration.
An event depends only on earlier events, so each iteration fixes at least the earliest incorrect
result, and the fixed point equals the sequential result.

Each event follows the rules of its batch job and shares that job's journals, so neither repeats or
reverts the other's work. The ``rebalance`` hints add a separate shuffle after an aggregation, which
lets adaptive query execution (AQE) split skewed keys in the following join. Most joins first use a
Bloom filter to exclude existing rows that no event references; those rows are written to the
output without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    max_by,
    month,
    nvl2,
    size,
    struct,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from crewledger.functions.rules import gross_pay, job_price, month_number, total_length
from crewledger.functions.sequences import add_row_numbers, compute_running_aggregates
from crewledger.functions.sieves import apply_bloom_filter, split_by_bloom_filter
from crewledger.functions.threads import write_tables
from crewledger.functions.validation import (
    AMBIGUOUS,
    BAD_DATE,
    CAMERA_RANGE,
    CONSTRAINT_VIOLATED,
    LENGTH_RANGE,
    NOT_SUPPORTED,
    NO_ERROR,
    NO_SUCH_ROW,
    OUT_OF_RANGE,
    explode_names,
    first_validation_error,
    given_value,
    material_range_rules,
    reject_duplicates,
    parse_strict_date,
    text_length_rules,
)
from crewledger.operators import costing, intake, payroll
from crewledger.sources import schemas
from crewledger.sources.layout import COMPRESSION
from crewledger.sources.schemas import (
    ID_COLUMNS,
    LEDGER_TABLES,
    LENGTH_COLUMNS,
    MONEY_TOTAL,
)
from crewledger.sources.versions import (
    new_version,
    new_scratch_dir,
    resolve_table_paths,
)

# Sentinel ``until`` value for rows that are never deleted.
MAX_TICK = 2**63 - 1

QUANTITY_COLUMNS = [*LENGTH_COLUMNS, "camera"]
VALIDATION_COLUMNS = ["tick", "error_code", "error_text"]

# Columns that the batch jobs track in the ``set_values`` journal, by table.
JOURNALED_COLUMNS = {
    "job_types": ["tariff"],
    "jobs": ["is_paid", "job_comment"],
    "expendables": ["camera"],
    "costs": ["job_cost"],
    "wages": ["wage"],
}


def replay_all_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Apply job requests, edits, corrections and payroll requests in arrival order.

    Already processed events are skipped, and a value set by an earlier run is never overwritten by
    a lower ``seq``. Publishes the updated tables and appends to ``logs`` and ``history``. Returns
    the new ``history`` rows: one per event, with its tick, its validation result and the
    ``table_id`` of any job or worker it inserts.
    """
    paths = resolve_table_paths(spark, input_dir, feeds_dir)
    job_requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(
        *paths["job_requests"]
    )
    row_edits = spark.read.schema(schemas.ROW_EDITS).parquet(*paths["row_edits"])
    pay_corrections = spark.read.schema(schemas.PAY_CORRECTIONS).parquet(
        *paths["pay_corrections"]
    )
    payroll_requests = spark.read.schema(schemas.PAYROLL_REQUESTS).parquet(
        *paths["payroll_requests"]
    )
    stored_tables = {
        name: spark.read.schema(schema).parquet(*paths[name])
        for name, schema in LEDGER_TABLES.items()
    }
    logs = spark.read.schema(schemas.LOGS).parquet(*paths["logs"])
    replayed = paths.read("history").select("feed", "event_id")
    journal = paths.read("set_values")
    scratch_dir = new_scratch_dir(spark)
    last_ids = paths.last_ids(*LEDGER_TABLES)

    is_job_request = col("table_name") == intake.JOB_LOG_LABEL
    feed = when(is_job_request, "job_requests").otherwise("payroll_requests")
    processed = (
        replayed.union(logs.select(feed, "request_id"))
        .union(paths.read("loaded_edits").select(lit("row_edits"), "seq"))
        .union(paths.read("handled_rows"))
    )

    # Stage as Parquet so that each step benefits from column and partition pruning.
    history = merge_feeds(
        job_requests, row_edits, pay_corrections, payroll_requests, processed
    )
    writer = history.write.option("compression", COMPRESSION).partitionBy("feed")
    writer.parquet(f"{scratch_dir}/history")
    history = spark.read.schema(history.schema).parquet(f"{scratch_dir}/history")

    # Until the final step, ``books`` retains deleted rows and keys every row by its initial id.
    books = {name: df.withColumn("since", lit(0)) for name, df in stored_tables.items()}
    requested_changes = extract_id_changes(history, stored_tables)
    provisional_ids = assign_provisional_ids(history, requested_changes, last_ids)
    hypotheses = build_initial_hypotheses(requested_changes, provisional_ids, books)

    # Workers do not depend on job events, so the name lists are resolved only once.
    hires, books["workers"] = replay_workers(
        history, books, provisional_ids, hypotheses["workers"]
    )
    requests, payees = resolve_lists(history, books)
    new_jobs, books["jobs"] = replay_jobs(
        history,
        requests,
        books,
        provisional_ids,
        hypotheses["jobs"],
        hypotheses["job_types"],
    )
    id_changes = hypotheses["workers"].changes.unionByName(hypotheses["jobs"].changes)
    type_changes = hypotheses["job_types"].changes

    edits = resolve_edit_references(history, books, id_changes)
    id_changes = id_changes.unionByName(type_changes)
    requests = requests.select("tick", "worker_ids", *QUANTITY_COLUMNS).join(
        new_jobs, "tick"
    )
    requests = requests.filter(col("error_code") == NO_ERROR)

    crew_inserts, books["executants"] = replay_crews(edits, requests, books, last_ids)
    material_inserts, books["expendables"] = replay_materials(
        edits, requests, books, last_ids
    )
    updates = validate_updates(history, edits, type_changes, books)
    effective_updates = drop_superseded_values(updates, journal)
    books["costs"], books["wages"], recalculated_wages = compute_costs_and_wages(
        type_changes, effective_updates, books, last_ids
    )
    corrections = validate_corrections(history, books)
    effective_corrections = drop_superseded_values(corrections, journal)
    amounts = effective_corrections.select(*recalculated_wages.columns).union(
        recalculated_wages
    )
    payroll_results, books["monthly_wage"] = replay_payroll(
        payees, amounts, books, last_ids
    )
    books = build_final_tables(books, effective_updates, amounts, id_changes)

    results = new_jobs.select(
        *VALIDATION_COLUMNS, col("job_id").alias("table_id")
    ).unionByName(payroll_results)
    results = results.union(hires.select(*VALIDATION_COLUMNS, "id"))
    for validated in (id_changes, crew_inserts, material_inserts, updates, corrections):
        results = results.unionByName(
            validated.select(*VALIDATION_COLUMNS), allowMissingColumns=True
        )
    outcomes = (
        history.select(
            "tick", "feed", "event_id", "received_at", "verb", "edited_table"
        )
        .join(results, "tick", "left")
        .fillna(
            {"error_code": NOT_SUPPORTED, "error_text": "the books know no such change"}
        )
    )

    with new_version(spark, output_dir, paths) as version:
        journal = extend_journal(
            journal, [effective_updates, effective_corrections], id_changes
        )
        write_tables(
            version, books | {"added_history": outcomes, "set_values": journal}
        )
        outcomes = spark.read.schema(outcomes.schema).parquet(
            f"{version}/added_history.parquet"
        )

        request_logs = outcomes.filter(
            col("feed").endswith("_requests")
        ).withColumnsRenamed(
            {
                "edited_table": "table_name",
                "event_id": "request_id",
                "received_at": "date_and_time",
            }
        )
        request_logs.select(*logs.columns).write.parquet(
            f"{version}/added_logs.parquet"
        )

        loaded_edits = outcomes.filter(
            (col("verb") == "insert") & col("table_id").isNotNull()
        )
        loaded_edits = loaded_edits.select("event_id", "edited_table", "table_id")
        loaded_edits.toDF(*schemas.LOADED_EDITS.names).write.parquet(
            f"{version}/added_loaded_edits.parquet"
        )
    return outcomes


def drop_superseded_values(changes: DataFrame, journal: DataFrame) -> DataFrame:
    """Return accepted updates or corrections, excluding values superseded by an earlier run."""
    latest_seqs = (
        journal.groupBy("ledger_table", "row_id", "column_name")
        .agg(F.max("seq").alias("seq"))
        .groupBy(col("ledger_table").alias("edited_table"), col("row_id").alias("id"))
        .agg(
            map_from_entries(collect_list(struct("column_name", "seq"))).alias("set_by")
        )
    )

    def is_current(name: Column) -> Column:
        return coalesce(try_element_at("set_by", name) < col("event_id"), lit(True))

    return (
        changes.filter(col("error_code") == NO_ERROR)
        .join(latest_seqs.hint("rebalance"), ["edited_table", "id"], "left")
        .withColumn("given", F.filter("given", is_current))
        .filter(size("given") > 0)
        .drop("set_by")
    )


def extend_journal(
    journal: DataFrame, changes: list[DataFrame], id_changes: DataFrame
) -> DataFrame:
    """Record the columns set by ``changes`` in the journal, then apply deletes and id changes."""
    column_map = create_map(
        *[lit(part) for entry in JOURNALED_COLUMNS.items() for part in entry]
    )
    journaled = array_intersect(
        "given", try_element_at(column_map, col("edited_table"))
    )
    for df in changes:
        journal = journal.union(
            df.select("edited_table", "id", explode(journaled), "event_id")
        )
    for table in ("job_types", "jobs"):
        join_condition = (col("ledger_table") == table) & (col("row_id") == col("id"))
        journal = (
            journal.join(
                get_deletions_and_final_ids(id_changes, table), join_condition, "left"
            )
            .filter(col("until").isNull())
            .withColumn("row_id", coalesce("final_id", "row_id"))
            .select(*schemas.SET_VALUES.names)
        )
    return journal


def merge_feeds(
    job_requests: DataFrame,
    row_edits: DataFrame,
    pay_corrections: DataFrame,
    payroll_requests: DataFrame,
    processed: DataFrame,
) -> DataFrame:
    """Union all events not yet ``processed`` into one wide table, numbered by arrival time.

    Ties are broken by feed, in argument order, and then by event id.
    """
    kind = col("kind")
    corrected_table = when(kind == "cost", "costs").when(kind == "wage", "wages")
    feeds = {
        "job_requests": job_requests.withColumns(
            {"verb": lit("call"), "edited_table": lit(intake.JOB_LOG_LABEL)}
        ),
        "row_edits": row_edits.withColumnRenamed("job_date", "typed_date"),
        "pay_corrections": pay_corrections.withColumns(
            {"verb": lit("correct"), "edited_table": corrected_table}
        ),
        "payroll_requests": payroll_requests.withColumns(
            {"verb": lit("call"), "edited_table": lit(payroll.PAYROLL_LOG_LABEL)}
        ),
    }
    events = [
        df.withColumnsRenamed(
            {"request_id": "event_id", "seq": "event_id"}
        ).withColumns({"feed": lit(feed), "feed_no": lit(feed_no)})
        for feed_no, (feed, df) in enumerate(feeds.items())
    ]
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), events
    )
    events = events.join(processed, ["feed", "event_id"], "left_anti")
    # Duplicates land in the same range partition, so one shuffle covers deduplication and sorting.
    sort_cols = ["received_at", "feed_no", "event_id"]
    events = (
        events.repartitionByRange(*sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
    )
    return add_row_numbers(events, "tick").drop("feed_no")


def has_converged(previous: DataFrame, current: DataFrame) -> bool:
    """Return whether two sets of ticks are equal."""
    tick_counts = previous.union(current).groupBy(previous.columns).count()
    return tick_counts.filter(col("count") == 1).isEmpty()


def lookup_as_of(
    lookups: DataFrame, key_history: DataFrame, key: list[str]
) -> DataFrame:
    """Add each lookup key's ``match_count`` just before its tick, and the ``row`` if unique.

    ``key_history`` has a ``match_count`` of 1 when a row acquires a key and -1 when it releases
    it, so the running sum is the number of matching rows. In the running XOR of row ids, each
    acquire/release pair cancels out, which leaves the row id when there is exactly one match.
    """
    lookup_keys = lookups.select(*key).distinct().hint("rebalance")
    entries = key_history.join(lookup_keys, key, "left_semi")
    timeline = lookups.withColumn("is_entry", lit(False)).unionByName(
        entries.withColumn("is_entry", lit(True)), allowMissingColumns=True
    )
    aggregates = {"match_count": F.sum, "row": bit_xor}
    return (
        compute_running_aggregates(timeline, key, ["tick", "is_entry"], aggregates)
        .filter(~col("is_entry"))
        .select(
            *lookups.columns,
            zeroifnull("match_count").alias("match_count"),
            when(col("match_count") == 1, col("row")).alias("row"),
        )
    )


def build_key_history(df: DataFrame, key: list[str]) -> DataFrame:
    """Build the history of an immutable key from each row's ``since`` and ``until`` ticks."""
    acquired = struct(
        col("since").cast("long").alias("tick"), lit(1).alias("match_count")
    )
    released = struct(col("until").alias("tick"), lit(-1).alias("match_count"))
    entries = df.select(*key, col("id").alias("row"), inline(array(acquired, released)))
    return entries.filter(col("tick") < MAX_TICK)


def get_initial_ids(books: dict[str, DataFrame], *tables: str) -> DataFrame:
    """Return each row's initial id and ``since`` tick. Defaults to the jobs and workers tables."""
    ids = [
        books[name].select(lit(name).alias("edited_table"), "id", "since")
        for name in tables or ("jobs", "workers")
    ]
    return reduce(DataFrame.union, ids)


def build_id_history(ids: DataFrame, id_changes: DataFrame) -> DataFrame:
    """Build the key history of ids from ``get_initial_ids`` output and the accepted id changes."""
    accepted = id_changes.filter(col("error_code") == NO_ERROR)
    return (
        ids.select("edited_table", "id", "since", col("id").alias("row"), lit(1))
        .union(accepted.select("edited_table", "old_id", "tick", "row", lit(-1)))
        .union(accepted.select("edited_table", "new_id", "tick", "row", lit(1)))
        .toDF("edited_table", "id", "tick", "row", "match_count")
    )


def get_deletions_and_final_ids(id_changes: DataFrame, table: str) -> DataFrame:
    """Return the ``until`` tick of each deleted row and the ``final_id`` of each rekeyed row.

    Job types are a small lookup table that every job references, so their result is broadcast.
    """
    return (
        id_changes.filter(
            (col("edited_table") == table) & (col("error_code") == NO_ERROR)
        )
        .groupBy(col("row").alias("id"))
        .agg(
            F.max(when(col("verb") == "delete", col("tick"))).alias("until"),
            max_by("new_id", "tick").alias("final_id"),
        )
        .hint("broadcast" if table == "job_types" else "rebalance")
    )


def with_valid_until(df: DataFrame, id_changes: DataFrame, table: str) -> DataFrame:
    """Add ``until``: the tick at which each row is deleted, or ``MAX_TICK`` if it never is."""
    changed = get_deletions_and_final_ids(id_changes, table)
    candidates, unaffected = split_by_bloom_filter(df, changed.select("id"))
    candidates = candidates.join(changed, "id", "left").drop("final_id")
    return candidates.unionByName(unaffected, allowMissingColumns=True).fillna(
        {"until": MAX_TICK}
    )


def resolve_id_changes(changes: DataFrame, ids: DataFrame) -> DataFrame:
    """Validate deletes and id changes, and resolve the ``row`` that each one targets.

    A change is blocked if its new id is in use, which depends on which earlier changes were
    blocked. Each iteration resolves the owner of every id from the current set of blocked changes,
    until that set converges. Most changes share no id with another, so they are resolved directly
    against the stored rows and skip the iteration.
    """
    scratch_dir = new_scratch_dir(changes.sparkSession)
    is_new_id, tick = col("arrives"), col("tick")
    id_refs = (
        changes.unpivot(
            ["tick", "edited_table", "allowed"], ["old_id", "new_id"], "end", "id"
        )
        .filter(col("id").isNotNull())
        .withColumn("arrives", col("end") == "new_id")
        .join(ids, ["edited_table", "id"], "left")
        .withColumn("stored_row", when(col("since") < tick, col("id")))
        .checkpoint()
    )
    usage = id_refs.groupBy("edited_table", "id").agg(
        (F.min(tick) < F.max(tick)).alias("is_shared")
    )
    dependent = id_refs.join(
        usage.filter("is_shared"), ["edited_table", "id"], "left_semi"
    )
    dependent = (
        dependent.select("tick").distinct().withColumn("is_entangled", lit(True))
    )
    id_refs = id_refs.join(dependent, "tick", "left").checkpoint()
    independent = id_refs.filter(col("is_entangled").isNull())
    independent = independent.select("tick", "arrives", col("stored_row").alias("row"))
    id_refs = id_refs.filter("is_entangled")

    blocked = id_refs.filter(is_new_id & col("stored_row").isNotNull()).select("tick")
    for iteration in count():
        moves = (
            id_refs.filter(col("allowed") & (zeroifnull("since") < tick))
            .join(blocked, "tick", "left_anti")
            .withColumns(
                {"filled": when(is_new_id, tick), "emptied": when(~is_new_id, tick)}
            )
        )
        timeline = id_refs.withColumn("is_move", lit(False)).unionByName(
            moves.withColumn("is_move", lit(True)), allowMissingColumns=True
        )
        # An id belongs to its stored row until a change affects it. After that it belongs to the
        # row most recently rekeyed to it, unless that row has since released it.
        is_unchanged = col("filled").isNull() & col("emptied").isNull()
        rekey_tick = when(col("filled") > zeroifnull("emptied"), col("filled"))
        aggregates = {"filled": F.max, "emptied": F.max}
        owners = (
            compute_running_aggregates(
                timeline, ["edited_table", "id"], ["tick", "is_move"], aggregates
            )
            .filter(~col("is_move"))
            .withColumns(
                {"row": when(is_unchanged, col("stored_row")), "brought_by": rekey_tick}
            )
            .select("tick", "arrives", "row", "brought_by")
        )
        # Trace rekey chains to the original row by pointer jumping, doubling the depth each round.
        for round_no in count():
            path = f"{scratch_dir}/holders-{iteration}-{round_no}"
            owners.write.parquet(path)
            owners = changes.sparkSession.read.schema(owners.schema).parquet(path)
            unresolved = owners.filter(col("brought_by").isNotNull())
            if unresolved.isEmpty():
                break
            sources = owners.filter(~is_new_id).select(
                tick.alias("move"), "row", "brought_by"
            )
            traced = (
                unresolved.select("tick", "arrives", col("brought_by").alias("move"))
                .join(sources, "move")
                .drop("move")
            )
            owners = owners.filter(col("brought_by").isNull()).unionByName(traced)

        previous = blocked
        blocked = owners.filter(is_new_id & col("row").isNotNull()).select("tick")
        if has_converged(previous, blocked):
            break

    owners = owners.drop("brought_by").unionByName(independent)
    matches = owners.groupBy("tick").agg(
        F.max(when(~is_new_id, col("row"))).alias("row"),
        F.max(when(is_new_id, col("row"))).alias("occupant"),
    )
    is_delete = col("verb") == "delete"
    rules = [
        (col("row").isNull(), NO_SUCH_ROW, "no row has this id"),
        (
            ~col("allowed") & is_delete,
            CONSTRAINT_VIOLATED,
            "jobs use this kind of work",
        ),
        (
            ~col("allowed"),
            CONSTRAINT_VIOLATED,
            "the new id is missing or still referred to",
        ),
        (col("occupant") != col("row"), CONSTRAINT_VIOLATED, "the new id is taken"),
    ]
    return (
        changes.join(matches, "tick", "left")
        .withColumns(first_validation_error(rules))
        .checkpoint()
    )


@dataclass
class ReplayHypothesis:
    """Fixed-point iteration state for one table.

    ``ticks`` are the events assumed to succeed, ``changes`` are the deletes and id changes
    validated under that assumption, and ``retrace`` revalidates them for another set of ticks.
    """

    ticks: DataFrame
    changes: DataFrame
    retrace: Callable[[DataFrame], DataFrame]

    def holds(self, succeeded: DataFrame) -> bool:
        """Return whether exactly the assumed events succeeded; if not, update the hypothesis."""
        succeeded = succeeded.select("tick").checkpoint()
        if has_converged(self.ticks, succeeded):
            return True
        self.ticks, self.changes = succeeded, self.retrace(succeeded)
        return False


def build_initial_hypotheses(
    requested_changes: DataFrame,
    provisional_ids: DataFrame,
    books: dict[str, DataFrame],
) -> dict[str, ReplayHypothesis]:
    """Validate all three tables' changes at once, assuming inserts succeed and type deletes fail.

    A delete can target a new job or worker only if its insert was accepted, and may in turn free a
    key for a later insert. For jobs and workers, the hypothesis is therefore which of the inserts
    referenced by a change were accepted. For job types, it is which deletes are allowed. When a
    hypothesis fails, only its own table is revalidated.
    """
    referenced_ids = requested_changes.select("edited_table", col("old_id").alias("id"))
    inserts = provisional_ids.join(
        referenced_ids, ["edited_table", "id"], "left_semi"
    ).checkpoint()
    stored_ids = get_initial_ids(books, *ID_COLUMNS)
    is_type_delete = (col("edited_table") == "job_types") & (col("verb") == "delete")

    def validate_changes(tables: list[str], ticks: DataFrame) -> DataFrame:
        inserted_ids = inserts.join(ticks, col("since") == col("tick"), "left_semi")
        changes = (
            requested_changes.join(
                ticks.withColumn("let_go", lit(True)), "tick", "left"
            )
            .withColumn(
                "allowed",
                col("allowed") & (~is_type_delete | col("let_go").isNotNull()),
            )
            .drop("let_go")
        )
        table_filter = col("edited_table").isin(tables)
        return resolve_id_changes(
            changes.filter(table_filter),
            stored_ids.unionByName(inserted_ids).filter(table_filter),
        )

    insert_ticks = inserts.select("edited_table", col("since").alias("tick"))
    changes = validate_changes(list(ID_COLUMNS), insert_ticks.select("tick"))
    hypotheses = {}
    for table in ID_COLUMNS:
        table_filter = col("edited_table") == table
        ticks = insert_ticks.filter(table_filter).select("tick")
        hypotheses[table] = ReplayHypothesis(
            ticks, changes.filter(table_filter), partial(validate_changes, [table])
        )
    return hypotheses


def filter_referenced_inserts(inserts: DataFrame, id_changes: DataFrame) -> DataFrame:
    """Return accepted inserts whose id is referenced by a delete or id change on the table."""
    accepted = inserts.filter(col("error_code") == NO_ERROR)
    return accepted.join(
        id_changes.select(col("old_id").alias("id")), "id", "left_semi"
    )


def extract_id_changes(history: DataFrame, books: dict[str, DataFrame]) -> DataFrame:
    """Extract deletes and id changes of jobs, workers and types. Deletes have a null ``new_id``.

    A change is not ``allowed`` if dangling foreign keys reference its new id, because the rekeyed
    row would inherit unrelated child rows.
    """
    spark = history.sparkSession
    is_delete = col("verb") == "delete"
    old_id, new_id = (
        coalesce(
            *[
                when(col("edited_table") == table, col(prefix + column))
                for table, column in ID_COLUMNS.items()
            ]
        )
        for prefix in ("", "new_")
    )
    changes = (
        history.filter(col("edited_table").isin(*ID_COLUMNS))
        .filter(col("verb").isin("delete", "rekey"))
        .withColumns({"old_id": old_id, "new_id": when(~is_delete, new_id)})
        .select("tick", "edited_table", "verb", "old_id", "new_id")
    )
    # A Parquet round trip provides size statistics, so a small change set filters the tables early.
    scratch_dir = new_scratch_dir(spark)
    changes.write.parquet(scratch_dir)
    changes = spark.read.schema(changes.schema).parquet(scratch_dir)

    join_key = ["edited_table", "new_id"]
    id_refs = [
        books[table]
        .select(lit(parent), column, lit(table == parent))
        .toDF(*join_key, "is_row")
        for table, column, parent in [(t, "id", t) for t in ID_COLUMNS]
        + schemas.FOREIGN_KEYS
    ]
    dangling = (
        apply_bloom_filter(reduce(DataFrame.union, id_refs), changes.select(*join_key))
        .join(changes.select(*join_key), join_key, "left_semi")
        .groupBy(*join_key)
        .agg((~bool_or("is_row")).alias("dangles"))
    )
    is_usable = col("new_id").isNotNull() & ~col("dangles").eqNullSafe(True)
    return (
        changes.join(dangling.hint("rebalance"), join_key, "left")
        .select(*changes.columns, (is_delete | is_usable).alias("allowed"))
        .checkpoint()
    )


def assign_provisional_ids(
    history: DataFrame, requested_changes: DataFrame, last_ids: dict[str, int]
) -> DataFrame:
    """Assign each job or worker insert the ``id`` it will have if accepted.

    Ids increment from the highest stored id, and rejected inserts leave gaps. Ids requested as the
    target of an id change are skipped.
    """
    is_job_request = col("feed") == "job_requests"
    inserts = history.filter(is_job_request | (col("verb") == "insert")).select(
        when(is_job_request, "jobs")
        .otherwise(col("edited_table"))
        .alias("edited_table"),
        col("tick").alias("since"),
    )
    reserved_ids = requested_changes.select(
        "edited_table", col("new_id").alias("id")
    ).distinct()
    id_counts = dict(
        inserts.union(reserved_ids).groupBy("edited_table").count().collect()
    )

    assignments = []
    for table in ("jobs", "workers"):
        table_filter = col("edited_table") == table
        first_id = last_ids[table] + 1
        free_ids = history.sparkSession.range(
            first_id, first_id + id_counts.get(table, 0)
        )
        free_ids = add_row_numbers(
            free_ids.join(reserved_ids.filter(table_filter), "id", "left_anti").orderBy(
                "id"
            ),
            "turn",
        )
        assignments.append(
            add_row_numbers(inserts.filter(table_filter).orderBy("since"), "turn").join(
                free_ids, "turn"
            )
        )
    return reduce(DataFrame.union, assignments).drop("turn").checkpoint()


def resolve_edit_references(
    history: DataFrame, books: dict[str, DataFrame], id_changes: DataFrame
) -> DataFrame:
    """Resolve ``job_id`` and ``worker_id`` in inserts and updates to initial row ids, or null."""
    edits = history.filter(col("verb").isin("insert", "update"))
    id_refs = (
        edits.select(
            "tick", col("job_id").alias("jobs"), col("worker_id").alias("workers")
        )
        .unpivot("tick", ["jobs", "workers"], "edited_table", "id")
        .dropna()
    )
    key = ["edited_table", "id"]
    ids = apply_bloom_filter(get_initial_ids(books), id_refs.select(*key))
    resolved_ids = (
        lookup_as_of(id_refs, build_id_history(ids, id_changes), key)
        .groupBy("tick")
        .agg(
            F.max(when(col("edited_table") == "jobs", col("row"))).alias("job_id"),
            F.max(when(col("edited_table") == "workers", col("row"))).alias(
                "worker_id"
            ),
        )
    )
    value_cols = ["given", "is_paid", "job_comment", *QUANTITY_COLUMNS]
    edits = edits.select("tick", "received_at", "edited_table", "verb", *value_cols)
    return edits.join(resolved_ids, "tick", "left").checkpoint()


def resolve_key_conflicts(
    candidates: DataFrame, provisional_ids: DataFrame, key: list[str], cause: str
) -> DataFrame:
    """Reject inserts with a duplicate unique key, and assign ``id`` and ``until`` to accepted ones.

    A key becomes available again whenever the inserted row that held it is deleted.
    """
    candidates = candidates.join(
        provisional_ids, col("tick") == col("since")
    ).checkpoint()
    deletions = candidates.filter(col("until") < MAX_TICK).select(
        *key,
        col("until").alias("tick"),
        col("id").alias("row"),
        lit(1).alias("match_count"),
    )
    if not deletions.isEmpty():
        candidates = lookup_as_of(candidates, deletions, key)
        key = [*key, "match_count"]
    received_at = col("received_at")
    return (
        reject_duplicates(candidates, None, key, ["tick"], cause)
        .withColumn("id", when(col("error_code") == NO_ERROR, col("id")))
        .withColumns({"created_at": received_at, "updated_at": received_at})
        .checkpoint()
    )


def replay_workers(
    history: DataFrame,
    books: dict[str, DataFrame],
    provisional_ids: DataFrame,
    hypothesis: ReplayHypothesis,
) -> tuple[DataFrame, DataFrame]:
    """Return validated worker inserts and all workers. A delete frees the worker's phone number."""
    is_name_missing = col("first_name").isNull() | col("surname").isNull()
    duplicate_message = "the phone number belongs to another worker"
    rules = [
        *text_length_rules("first_name", "surname"),
        (is_name_missing, CONSTRAINT_VIOLATED, "first_name and surname are required"),
        (col("tick") < col("taken_until"), CONSTRAINT_VIOLATED, duplicate_message),
    ]
    is_worker = col("edited_table") == "workers"
    inserts = history.filter(is_worker & (col("verb") == "insert")).select(
        "tick", "received_at", *map(given_value, ["first_name", "surname", "phone"])
    )

    while True:
        workers = with_valid_until(books["workers"], hypothesis.changes, "workers")
        phones = workers.groupBy("phone").agg(F.max("until").alias("taken_until"))
        candidates = inserts.join(phones.hint("rebalance"), "phone", "left")
        worker_ids = with_valid_until(
            provisional_ids.filter(is_worker), hypothesis.changes, "workers"
        )
        hires = resolve_key_conflicts(
            candidates.withColumns(first_validation_error(rules)),
            worker_ids,
            ["phone"],
            duplicate_message,
        )
        if hypothesis.holds(filter_referenced_inserts(hires, hypothesis.changes)):
            accepted = hires.filter(col("error_code") == NO_ERROR)
            return hires, workers.unionByName(accepted.select(*workers.columns))


def resolve_lists(
    history: DataFrame, books: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Resolve the worker names in job and payroll requests as of each request's tick.

    Returns the individually validated job requests and the exploded payroll entries.
    """
    full_name = concat_ws(" ", "first_name", "surname")
    name_history = build_key_history(
        books["workers"].withColumn("full_name", full_name), ["full_name"]
    )
    # The batch rules are based on request id, so substitute the tick to apply arrival order.
    events = history.withColumn("request_id", col("tick"))

    job_events = events.filter(col("feed") == "job_requests")
    crew_names = explode_names(job_events.select("tick", "request_id", "crew"), "crew")
    crews = lookup_as_of(crew_names, name_history, ["full_name"]).withColumnRenamed(
        "row", "worker_id"
    )
    types_by_name = books["job_types"].groupBy(col("type_name").alias("known_name"))
    types_by_name = types_by_name.agg(F.min("id").alias("type_id"))
    requests = job_events.select("tick", *schemas.JOB_REQUESTS.names).join(
        types_by_name, lower("type_name") == col("known_name"), "left"
    )

    payroll_events = events.filter(col("feed") == "payroll_requests")
    entries = payroll.explode_payroll_requests(
        payroll_events.select("tick", *schemas.PAYROLL_REQUESTS.names)
    )
    payees = lookup_as_of(entries, name_history, ["full_name"]).withColumnRenamed(
        "row", "worker_id"
    )
    # Once the names are resolved, only the presence of a crew list matters.
    requests = requests.withColumn("crew", when(col("crew").isNotNull(), True))
    requests = requests.join(
        crews.groupBy("request_id").agg(*intake.crew_summary_aggregates()), "request_id"
    )
    return intake.check_job_requests(requests).checkpoint(), payees


def replay_jobs(
    history: DataFrame,
    requests: DataFrame,
    books: dict[str, DataFrame],
    provisional_ids: DataFrame,
    job_hypothesis: ReplayHypothesis,
    type_hypothesis: ReplayHypothesis,
) -> tuple[DataFrame, DataFrame]:
    """Return the validated new jobs and all jobs.

    A job requires an existing type, and a type can be deleted only while no job references it, so
    both hypotheses are updated in the same loop.
    """
    type_ids = get_initial_ids(books, "job_types")
    provisional_ids = provisional_ids.filter(col("edited_table") == "jobs")
    job_key = ["job_date", "site", "type_id"]

    raw_date = when(array_contains("given", "job_date"), col("typed_date"))
    is_invalid_date = col("typed_date").isNotNull() & col("job_date").isNull()
    format_rules = [
        (is_invalid_date, BAD_DATE, "job_date is not a date written as YYYY-MM-DD"),
        *text_length_rules("address", "job_comment"),
    ]
    columns = [
        "received_at",
        "job_date",
        "address",
        "job_comment",
        "is_paid",
        *VALIDATION_COLUMNS,
    ]
    inserts = (
        history.filter((col("edited_table") == "jobs") & (col("verb") == "insert"))
        .withColumn("typed_date", raw_date)
        .withColumns({name: given_value(name) for name in ("address", "job_comment")})
        .withColumn("is_paid", given_value("is_paid", default=False))
        .withColumn("job_date", parse_strict_date("typed_date"))
        .withColumns(first_validation_error(format_rules))
        .select(
            *columns, lit("job_types").alias("edited_table"), col("type_id").alias("id")
        )
    )
    requests = requests.withColumns({"is_paid": lit(False), "id": col("type_id")})

    duplicate_message = "a job with this date, address and kind of work exists already"
    constraint_rules = [
        (col("type_id").isNull(), CONSTRAINT_VIOLATED, "the kind of work is unknown"),
        (col("tick") < col("taken_until"), CONSTRAINT_VIOLATED, duplicate_message),
    ]
    tick = col("tick")
    is_delete = col("verb") == "delete"
    is_accepted = col("error_code") == NO_ERROR
    site = lower("address").alias("site")
    requested_keys = inserts.select("job_date", site).union(
        requests.select("job_date", site)
    )
    possible_conflicts = apply_bloom_filter(
        books["jobs"].select("id", "job_date", site, "type_id"), requested_keys
    )

    while True:
        job_changes = job_hypothesis.changes
        type_changes = type_hypothesis.changes
        stored_jobs = with_valid_until(books["jobs"], job_changes, "jobs")
        stored_keys = (
            with_valid_until(possible_conflicts, job_changes, "jobs")
            .groupBy(*job_key)
            .agg(F.max("until").alias("taken_until"))
        )

        by_id = lookup_as_of(
            inserts, build_id_history(type_ids, type_changes), ["edited_table", "id"]
        )
        by_name = (
            requests.join(
                get_deletions_and_final_ids(type_changes, "job_types"), "id", "left"
            )
            .fillna({"until": MAX_TICK})
            .withColumn("row", when(tick < col("until"), col("id")))
        )
        candidates = (
            by_id.select(*columns, "row")
            .union(by_name.select(*columns, "row"))
            .select(*columns, col("row").alias("type_id"), site)
            .join(stored_keys.hint("rebalance"), job_key, "left")
            .withColumns(first_validation_error(constraint_rules, judged=True))
        )
        new_jobs = resolve_key_conflicts(
            candidates,
            with_valid_until(provisional_ids, job_changes, "jobs"),
            job_key,
            duplicate_message,
        )
        jobs = stored_jobs.unionByName(
            new_jobs.filter(is_accepted).select(*stored_jobs.columns)
        )

        # Merge validity intervals: all stored jobs overlap, as do all jobs that are never deleted.
        is_new = col("since") > 0
        type_usage = jobs.groupBy("type_id", is_new, when(is_new, col("until"))).agg(
            F.min("since").alias("used_from"), F.max("until").alias("used_to")
        )
        is_used = tick.between(col("used_from"), col("used_to"))
        deletes = type_changes.filter(is_delete & col("row").isNotNull())
        allowed_deletes = deletes.join(
            type_usage, (col("row") == col("type_id")) & is_used, "left_anti"
        )
        referenced_inserts = filter_referenced_inserts(new_jobs, job_changes)
        if all(
            [
                job_hypothesis.holds(referenced_inserts),
                type_hypothesis.holds(allowed_deletes),
            ]
        ):
            return new_jobs.withColumnRenamed("id", "job_id"), jobs


def replay_crews(
    edits: DataFrame,
    requests: DataFrame,
    books: dict[str, DataFrame],
    last_ids: dict[str, int],
) -> tuple[DataFrame, DataFrame]:
    """Return validated crew inserts and all crew rows, including those from accepted requests."""
    rules = [
        (col("job").isNull(), CONSTRAINT_VIOLATED, "the job is unknown"),
        (col("worker").isNull(), CONSTRAINT_VIOLATED, "the worker is unknown"),
    ]
    validated = (
        edits.filter((col("edited_table") == "executants") & (col("verb") == "insert"))
        .select("tick", col("job_id").alias("job"), col("worker_id").alias("worker"))
        .withColumns(first_validation_error(rules))
    )
    duplicate_message = "the worker is in this crew already"
    crew_inserts = reject_duplicates(
        validated, books["executants"], ["job", "worker"], ["tick"], duplicate_message
    )
    crew_inserts = crew_inserts.checkpoint()

    new_rows = (
        crew_inserts.filter(col("error_code") == NO_ERROR)
        .select(col("tick").alias("since"), "job", "worker")
        .union(requests.select("tick", "job_id", explode("worker_ids")))
    )
    new_rows = add_row_numbers(
        new_rows.orderBy("since", "worker"), "id", after=last_ids["executants"]
    )
    return crew_inserts, books["executants"].unionByName(new_rows)


def replay_materials(
    edits: DataFrame,
    requests: DataFrame,
    books: dict[str, DataFrame],
    last_ids: dict[str, int],
) -> tuple[DataFrame, DataFrame]:
    """Return validated material inserts and all materials, including those from requests."""
    columns = ["tick", "received_at", "job_id", *QUANTITY_COLUMNS]
    inserts = (
        edits.filter((col("edited_table") == "expendables") & (col("verb") == "insert"))
        .withColumns({name: given_value(name, default=0) for name in QUANTITY_COLUMNS})
        .select(*columns)
    )

    # A job has a paid crew member from the tick that worker joins until the worker is deleted.
    job_ids = inserts.select("job_id")
    paid_intervals = (
        apply_bloom_filter(books["wages"], job_ids)
        .join(job_ids.distinct(), "job_id", "left_semi")
        .select(col("job_id").alias("job"), col("worker_id").alias("worker"))
        .join(
            apply_bloom_filter(books["executants"], job_ids.toDF("job")),
            ["job", "worker"],
        )
        .join(
            books["workers"].select(col("id").alias("worker"), "until"),
            "worker",
            "left",
        )
        .groupBy("job", coalesce("until", lit(MAX_TICK)).alias("paid_until"))
        .agg(F.min("since").alias("paid_from"))
    )
    in_interval = col("tick").between(col("paid_from"), col("paid_until"))
    already_paid = inserts.join(
        paid_intervals, (col("job_id") == col("job")) & in_interval, "left_semi"
    )
    rules = [
        *material_range_rules(),
        (col("job_id").isNull(), CONSTRAINT_VIOLATED, "the job is unknown"),
        (
            col("is_paid_for"),
            CONSTRAINT_VIOLATED,
            "the job has wages for its crew already",
        ),
    ]
    validated = (
        inserts.join(
            already_paid.select("tick", lit(True).alias("is_paid_for")), "tick", "left"
        )
        .withColumns(first_validation_error(rules))
        .drop("is_paid_for")
    )
    existing_keys = (
        books["expendables"].select("job_id").union(books["costs"].select("job_id"))
    )
    duplicate_message = "the job has materials or a cost already"
    material_inserts = reject_duplicates(
        validated, existing_keys, ["job_id"], ["tick"], duplicate_message
    ).checkpoint()

    new_rows = (
        material_inserts.filter(col("error_code") == NO_ERROR)
        .select(*columns)
        .union(requests.select(*columns))
        .withColumn("id", col("tick") + last_ids["expendables"])
        .withColumnsRenamed({"tick": "since", "received_at": "created_at"})
        .checkpoint()
    )
    return material_inserts, books["expendables"].unionByName(
        new_rows, allowMissingColumns=True
    )


def refuse_overflows(updates: DataFrame, materials: DataFrame) -> DataFrame:
    """Reject length updates that would put the row's total length out of range.

    The total depends on which earlier updates were accepted, so the rejected set is iterated to a
    fixed point. Only rows whose largest lengths could sum to more than the limit are checked.
    """
    updates = updates.checkpoint()
    tick = col("tick")
    low, high = LENGTH_RANGE
    lengths = lit(LENGTH_COLUMNS)
    changes = updates.filter(
        (col("error_code") == NO_ERROR) & arrays_overlap("given", lengths)
    )
    changes = changes.select("id", "tick", "given", *map(given_value, LENGTH_COLUMNS))
    changed_ids = changes.select("id")
    affected = apply_bloom_filter(materials, changed_ids).join(
        changed_ids.distinct(), "id", "left_semi"
    )
    events = changes.union(affected.select("id", lit(0), lengths, *LENGTH_COLUMNS))
    upper_bound = sum(F.max(F.abs(name)) for name in LENGTH_COLUMNS)
    at_risk = (
        events.groupBy("id").agg(upper_bound.alias("reach")).filter(col("reach") > high)
    )
    events = events.join(at_risk.hint("rebalance"), "id", "left_semi").checkpoint()

    set_flags = {name: array_contains("given", name) for name in LENGTH_COLUMNS}
    written_values = {
        f"last_{name}": when(is_set & col("overflows").isNull(), struct("tick", name))
        for name, is_set in set_flags.items()
    }
    new_lengths = {
        name: when(is_set, col(name)).otherwise(col(f"last_{name}.{name}"))
        for name, is_set in set_flags.items()
    }
    rejected = events.select("tick", lit(True).alias("overflows")).limit(0)
    while True:
        timeline = events.join(rejected, "tick", "left").withColumns(written_values)
        previous = rejected
        rejected = (
            compute_running_aggregates(
                timeline, ["id"], ["tick"], dict.fromkeys(written_values, F.max)
            )
            .withColumns(new_lengths)
            .filter((tick > 0) & ~total_length().between(low, high))
            .select("tick", lit(True).alias("overflows"))
            .checkpoint()
        )
        if has_converged(previous, rejected):
            break

    overflow_rule = (
        col("overflows"),
        OUT_OF_RANGE,
        f"total_length lies outside {low}..{high}",
    )
    validated = updates.join(rejected, "tick", "left").withColumns(
        first_validation_error([overflow_rule], judged=True)
    )
    return validated.drop("overflows")


def validate_updates(
    history: DataFrame,
    edits: DataFrame,
    type_changes: DataFrame,
    books: dict[str, DataFrame],
) -> DataFrame:
    """Validate updates to tariffs, jobs and materials, and resolve each target row's ``id``."""
    is_update = col("verb") == "update"
    missing_row_rule = (col("id").isNull(), NO_SUCH_ROW, "there is no such row")

    type_ids = get_initial_ids(books, "job_types")
    type_updates = history.filter(
        is_update & (col("edited_table") == "job_types")
    ).select(
        "tick",
        "received_at",
        "edited_table",
        "given",
        "tariff",
        col("type_id").alias("id"),
    )
    type_updates = (
        lookup_as_of(
            type_updates,
            build_id_history(type_ids, type_changes),
            ["edited_table", "id"],
        )
        .withColumn("id", col("row"))
        .withColumns(first_validation_error([missing_row_rule]))
    )

    job_updates = (
        edits.filter(is_update & (col("edited_table") == "jobs"))
        .withColumns({"id": col("job_id"), "job_comment": given_value("job_comment")})
        .withColumns(
            first_validation_error(
                [*text_length_rules("job_comment"), missing_row_rule]
            )
        )
    )

    ranges = {**dict.fromkeys(LENGTH_COLUMNS, LENGTH_RANGE), "camera": CAMERA_RANGE}
    range_rules = [
        (
            ~given_value(name).between(low, high),
            OUT_OF_RANGE,
            f"{name} lies outside {low}..{high}",
        )
        for name, (low, high) in ranges.items()
    ]
    material_updates = edits.filter(is_update & (col("edited_table") == "expendables"))
    materials = apply_bloom_filter(
        books["expendables"], material_updates.select("job_id")
    )
    material_updates = (
        material_updates.join(
            materials.select("job_id", "id", "since"), "job_id", "left"
        )
        .withColumn("id", when(col("since") < col("tick"), col("id")))
        .withColumns(first_validation_error([*range_rules, missing_row_rule]))
        .drop("since")
        .transform(refuse_overflows, books["expendables"])
    )
    updates = job_updates.unionByName(material_updates).unionByName(
        type_updates, allowMissingColumns=True
    )
    event_ids = history.filter(is_update).select("tick", "event_id")
    return updates.drop("event_id").join(event_ids, "tick").checkpoint()


def compute_costs_and_wages(
    type_changes: DataFrame,
    updates: DataFrame,
    books: dict[str, DataFrame],
    last_ids: dict[str, int],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all costs and wages before corrections, and recalculated amounts for existing wages.

    New materials are priced using the job type's id and tariff as of their tick, and the cost is
    split among the crew at that tick. Workers who already have a wage for the job but have left
    its crew get the same share.
    """
    is_accepted_type_edit = (col("edited_table") == "job_types") & (
        col("error_code") == NO_ERROR
    )
    initial_tick = lit(0).cast("long").alias("tick")
    tick = col("tick")
    id_history = (
        books["job_types"]
        .select(col("id").alias("type_id"), initial_tick, col("id").alias("value"))
        .union(
            type_changes.filter(is_accepted_type_edit).select("row", "tick", "new_id")
        )
        .select("type_id", "tick", struct("tick", "value").alias("id_then"))
    )
    new_tariffs = updates.filter(
        is_accepted_type_edit & array_contains("given", "tariff")
    )
    tariff_history = (
        books["job_types"]
        .select(col("id").alias("type_id"), initial_tick, col("tariff").alias("value"))
        .union(new_tariffs.select("id", "tick", "tariff"))
        .select("type_id", "tick", struct("tick", "value").alias("tariff_then"))
    )
    new_materials = books["expendables"].filter(col("since") > 0)
    job_types = books["jobs"].select(col("id").alias("job_id"), "type_id")
    timeline = (
        new_materials.select(
            col("since").alias("tick"), "created_at", "job_id", "camera"
        )
        .join(apply_bloom_filter(job_types, new_materials.select("job_id")), "job_id")
        .unionByName(id_history, allowMissingColumns=True)
        .unionByName(tariff_history, allowMissingColumns=True)
    )
    new_costs = (
        compute_running_aggregates(
            timeline, ["type_id"], ["tick"], {"id_then": F.max, "tariff_then": F.max}
        )
        .filter(col("job_id").isNotNull())
        .withColumns(
            {"type_id": col("id_then.value"), "tariff": col("tariff_then.value")}
        )
        .withColumns(
            {"id": tick + last_ids["costs"], "job_cost": job_price(), "since": tick}
        )
        .select(*books["costs"].columns, "created_at")
        .checkpoint()
    )

    priced_job_ids = new_costs.select("job_id")
    active_crews = (
        apply_bloom_filter(books["executants"], priced_job_ids.toDF("job"))
        .join(
            new_costs.select(col("job_id").alias("job"), col("since").alias("tick")),
            "job",
        )
        .join(
            books["workers"].select(col("id").alias("worker"), "until"),
            "worker",
            "left",
        )
        .filter(tick.between(col("since"), coalesce("until", lit(MAX_TICK))))
    )
    shares = costing.split_costs(new_costs, active_crews)
    shares = shares.withColumn("updated_at", col("created_at"))
    new_wages = add_row_numbers(
        shares.orderBy("since", "worker_id"), "id", after=last_ids["wages"]
    )
    share_per_job = (
        new_costs.select("job_id", col("since").alias("tick"), "created_at")
        .join(
            new_wages.groupBy("job_id").agg(F.min("wage").alias("amount")),
            "job_id",
            "left",
        )
        .withColumnRenamed("created_at", "received_at")
    )
    recalculated_wages = (
        apply_bloom_filter(books["wages"], priced_job_ids)
        .join(share_per_job.hint("rebalance"), "job_id")
        .withColumns({"edited_table": lit("wages"), "error_code": lit(NO_ERROR)})
        .select("tick", "received_at", "edited_table", "error_code", "id", "amount")
    )
    return (
        books["costs"].unionByName(new_costs.drop("created_at")),
        books["wages"].unionByName(new_wages.select(*books["wages"].columns)),
        recalculated_wages.checkpoint(),
    )


def validate_corrections(history: DataFrame, books: dict[str, DataFrame]) -> DataFrame:
    """Validate corrections against jobs and workers as of each tick, and find the target ``id``."""
    corrections = history.filter(col("feed") == "pay_corrections").select(
        "tick",
        "event_id",
        "received_at",
        "edited_table",
        "amount",
        lower("address").alias("site"),
        lower("worker_name").alias("person"),
    )
    jobs = books["jobs"].withColumn("site", lower("address"))
    site_history = build_key_history(
        apply_bloom_filter(jobs, corrections.select("site")), ["site"]
    )
    corrections = (
        lookup_as_of(corrections, site_history, ["site"])
        .withColumnsRenamed({"match_count": "job_matches", "row": "job_id"})
        .drop("site")
        .checkpoint()
    )
    cost_corrections = corrections.filter(col("edited_table") == "costs")
    costs = apply_bloom_filter(books["costs"], cost_corrections.select("job_id"))
    cost_corrections = cost_corrections.join(
        costs.select("job_id", "id", "since"), "job_id", "left"
    )

    normalized_name = lower(concat_ws(" ", "first_name", "surname"))
    name_history = build_key_history(
        books["workers"].withColumn("person", normalized_name), ["person"]
    )
    wage_key = ["job_id", "worker_id"]
    wage_corrections = corrections.filter(col("edited_table") == "wages")
    wages = apply_bloom_filter(books["wages"], wage_corrections.select("job_id"))
    wage_corrections = (
        lookup_as_of(wage_corrections, name_history, ["person"])
        .withColumnsRenamed({"match_count": "worker_matches", "row": "worker_id"})
        .join(wages.select(*wage_key, "id", "since"), wage_key, "left")
    )

    rules = [
        (col("job_matches") > 1, AMBIGUOUS, "the address matches several jobs"),
        (col("worker_matches") > 1, AMBIGUOUS, "the name matches several workers"),
        (col("id").isNull(), NO_SUCH_ROW, "there is no such amount"),
    ]
    amount_col_name = when(col("edited_table") == "costs", "job_cost").otherwise("wage")
    updated_cols = array(amount_col_name).alias("given")
    return (
        wage_corrections.unionByName(cost_corrections, allowMissingColumns=True)
        .withColumn("id", when(col("since") < col("tick"), col("id")))
        .withColumns(first_validation_error(rules))
        .select(
            *VALIDATION_COLUMNS,
            "event_id",
            "received_at",
            "edited_table",
            "id",
            "amount",
            updated_cols,
        )
        .checkpoint()
    )


def replay_payroll(
    payees: DataFrame,
    corrections: DataFrame,
    books: dict[str, DataFrame],
    last_ids: dict[str, int],
) -> tuple[DataFrame, DataFrame]:
    """Return validated payroll requests and all monthly wages, each totaled as of its tick."""
    entries = payroll.reject_invalid_entries(payees, books["monthly_wage"])
    entries = payroll.assign_payroll_ids(entries, last_ids["monthly_wage"])
    new_months = entries.filter(col("is_stored"))

    # A worker's month is closed at most once, so each wage is aggregated at a single tick.
    month_key = ["worker_id", "pay_year", "month_no"]
    closing_ticks = new_months.withColumn("month_no", month_number("pay_month")).select(
        *month_key, col("id").alias("payroll_id"), col("tick").alias("closed_at")
    )
    job_months = books["jobs"].select(
        col("id").alias("job_id"),
        year("job_date").alias("pay_year"),
        month("job_date").alias("month_no"),
        "until",
    )
    job_months = apply_bloom_filter(
        job_months, closing_ticks.select("pay_year", "month_no")
    )
    wages_with_month = apply_bloom_filter(
        books["wages"], closing_ticks.select("worker_id")
    ).join(job_months, "job_id")
    payable_wages = (
        apply_bloom_filter(wages_with_month, closing_ticks.select(*month_key))
        .join(closing_ticks, month_key)
        .filter(col("closed_at").between(col("since"), col("until")))
    )
    wage_corrections = corrections.filter(
        (col("edited_table") == "wages") & (col("error_code") == NO_ERROR)
    ).select(col("id").alias("wage_id"), "tick", "amount")
    payable_wages = payable_wages.select(
        "id", "payroll_id", "closed_at", "wage"
    ).checkpoint()
    join_condition = (col("id") == col("wage_id")) & (col("tick") < col("closed_at"))
    candidates, uncorrected = split_by_bloom_filter(
        payable_wages, wage_corrections.select(col("wage_id").alias("id"))
    )
    # The hint lets AQE split the skewed join when one wage has many corrections.
    latest_corrections = (
        candidates.join(wage_corrections, join_condition)
        .hint("rebalance")
        .groupBy("id")
        .agg(F.max("tick").alias("tick"), max_by("amount", "tick").alias("amount"))
    )
    monthly_totals = (
        candidates.join(latest_corrections, "id", "left")
        .unionByName(uncorrected, allowMissingColumns=True)
        .groupBy(col("payroll_id").alias("id"))
        .agg(
            F.sum(nvl2("tick", "amount", "wage")).cast(MONEY_TOTAL).alias("wage_month")
        )
    )
    received_at = col("received_at")
    new_months = new_months.join(monthly_totals, "id", "left").withColumns(
        {"created_at": received_at, "updated_at": received_at, "since": col("tick")}
    )

    # The error codes 21000, 23000 and NO ERROR sort in order of precedence.
    payroll_results = (
        entries.groupBy("tick")
        .agg(
            F.min(struct("error_code", "error_text")).alias("verdict"),
            F.max("id").alias("id"),
        )
        .withColumn("table_id", when(col("verdict.error_code") == NO_ERROR, col("id")))
        .select("tick", "verdict.*", "table_id")
    )
    stored_months = books["monthly_wage"]
    return payroll_results, stored_months.unionByName(
        new_months.select(*stored_months.columns)
    )


def apply_updates(
    books: dict[str, DataFrame], updates: DataFrame, corrections: DataFrame
) -> dict[str, DataFrame]:
    """Apply the latest update or correction to each column (last write wins).

    If a row's final values differ, ``updated_at`` is set to the time of its latest change.
    """
    # Treat a correction as an update to the row's amount column.
    amount_updates = corrections.withColumns(
        {
            "given": lit(["job_cost", "wage"]),
            "job_cost": col("amount"),
            "wage": col("amount"),
        }
    )
    update_specs = [
        ("job_types", updates, ["tariff"]),
        ("jobs", updates, ["is_paid", "job_comment"]),
        ("expendables", updates, QUANTITY_COLUMNS),
        ("costs", amount_updates, ["job_cost"]),
        ("wages", amount_updates, ["wage"]),
    ]

    updated = dict(books)
    for table, changes, columns in update_specs:
        ticks = {
            name: when(array_contains("given", name), col("tick")) for name in columns
        }
        latest = (
            changes.filter(
                (col("edited_table") == table) & (col("error_code") == NO_ERROR)
            )
            .groupBy("id")
            .agg(
                F.max("received_at").alias("changed_at"),
                *[F.max(tick).alias(f"{name}_tick") for name, tick in ticks.items()],
                *[
                    max_by(name, tick).alias(f"new_{name}")
                    for name, tick in ticks.items()
                ],
            )
        )
        values = {name: nvl2(f"{name}_tick", f"new_{name}", name) for name in columns}
        df = books[table]
        if "updated_at" in df.columns:
            is_unchanged = struct(
                *[values[name].alias(name) for name in columns]
            ) == struct(*columns)
            values["updated_at"] = when(is_unchanged, col("updated_at")).otherwise(
                col("changed_at")
            )
        updated[table] = (
            df.join(latest, "id", "left").withColumns(values).select(*df.columns)
        )
    return updated


def apply_id_changes(
    df: DataFrame, id_changes: DataFrame, references: dict[str, str]
) -> DataFrame:
    """Cascade deletes and id changes. ``references`` maps each key column to its parent table."""
    for column, parent in references.items():
        df = (
            df.join(
                get_deletions_and_final_ids(id_changes, parent).withColumnRenamed(
                    "id", column
                ),
                column,
                "left",
            )
            .filter(col("until").isNull())
            .withColumn(column, coalesce("final_id", column))
            .select(*df.columns)
        )
    return df


def build_final_tables(
    books: dict[str, DataFrame],
    updates: DataFrame,
    corrections: DataFrame,
    id_changes: DataFrame,
) -> dict[str, DataFrame]:
    """Return the output tables with updates, deletes and id changes applied.

    Only rows that may be affected by an update, a delete or an id change go through the joins.
    """
    updated_ids = updates.select("edited_table", "id").union(
        corrections.select("edited_table", "id")
    )
    type_refs, other_refs = ({name: {} for name in books} for _ in range(2))
    for name, column, parent in [
        (name, "id", name) for name in ID_COLUMNS
    ] + schemas.FOREIGN_KEYS:
        (type_refs if parent == "job_types" else other_refs)[name][column] = parent

    affected, unaffected = {}, {}
    for name, df in books.items():
        key_sets = [
            get_deletions_and_final_ids(id_changes, parent).select(
                col("id").alias(column)
            )
            for column, parent in other_refs[name].items()
        ]
        if name in JOURNALED_COLUMNS:
            key_sets.append(
                updated_ids.filter(col("edited_table") == name).select("id")
            )
        affected[name], unaffected[name] = split_by_bloom_filter(
            df.select(*LEDGER_TABLES[name].names), *key_sets
        )

    final_tables = {}
    for name, df in apply_updates(affected, updates, corrections).items():
        schema = LEDGER_TABLES[name].toNullable()
        df = apply_id_changes(df.to(schema), id_changes, other_refs[name])
        final_tables[name] = apply_id_changes(
            df.union(unaffected[name].to(schema)), id_changes, type_refs[name]
        )
    materials = final_tables["expendables"]
    monthly_wages = final_tables["monthly_wage"]
    final_tables["expendables"] = materials.withColumn(
        "total_length", total_length().cast("int")
    )
    final_tables["monthly_wage"] = monthly_wages.withColumn(
        "wage_for_bill", gross_pay("wage_month")
    )
    return final_tables
