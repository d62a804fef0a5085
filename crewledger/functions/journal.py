"""Prevent late-arriving changes from overwriting newer values across runs.

Feed records are ordered by ``seq`` but can arrive late or more than once. The ``set_values``
journal records the row, column and ``seq`` of every value a feed writes, including no-op updates.
Row ids are never reused, so a journal entry always refers to the same row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def forget_outdated(
    changes: DataFrame,
    journal: DataFrame,
    table: str,
    seqs: dict[str, str],
    keep_last: bool = False,
) -> DataFrame:
    """Null out each ``seq`` that is no newer than the latest journaled for its row and column.

    ``changes.id`` references a row of ``table``. ``seqs`` maps each table column to its sequence
    column in ``changes``. With ``keep_last``, a ``seq`` equal to the latest is also kept.
    """
    max_seq_exprs = [
        F.max(when(col("column_name") == name, col("seq"))).alias(name) for name in seqs
    ]
    latest = (
        journal.filter((col("ledger_table") == table) & col("column_name").isin(*seqs))
        .groupBy(col("row_id").alias("id"))
        .agg(struct(*max_seq_exprs).alias("set_by"))
    )
    updates = {}
    for name, seq_col in seqs.items():
        seq, prev = col(seq_col), col("set_by")[name]
        updates[seq_col] = when(
            prev.isNull() | (seq >= prev if keep_last else seq > prev), seq
        )
    # The hint adds a dedicated shuffle for the join, so AQE can split a skewed row id.
    return (
        changes.join(latest.hint("rebalance"), "id", "left")
        .withColumns(updates)
        .drop("set_by")
    )


def build_journal_entries(
    changes: DataFrame, table: str, seqs: dict[str, str]
) -> DataFrame:
    """Build ``set_values`` entries for ``changes``. See ``forget_outdated`` for the arguments."""
    entry_structs = [
        struct(lit(name).alias("column_name"), col(seq_col).alias("seq"))
        for name, seq_col in seqs.items()
    ]
    entries = changes.select(
        lit(table).alias("ledger_table"),
        col("id").alias("row_id"),
        inline(array(entry_structs)),
    )
    return entries.filter(col("seq").isNotNull())


def filter_unprocessed_rows(
    feed_rows: DataFrame, handled_rows: DataFrame, feed: str
) -> DataFrame:
    """Deduplicate a feed's rows and exclude those already in the ``handled_rows`` journal."""
    processed = handled_rows.filter(col("feed") == feed)
    return feed_rows.distinct().join(processed, "seq", "left_anti")
