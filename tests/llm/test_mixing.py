import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from crewledger.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def compute_mixing_weights(exponent, sizes):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    sizes = {9000: 1, 900: 1, 100: 1}

    uncapped_weights = compute_mixing_weights(
        mixing.choose_exponent(sizes, 10_000, 1.4, max_epochs=100), sizes
    )
    capped_weights = compute_mixing_weights(
        mixing.choose_exponent(sizes, 10_000, 1.4, max_epochs=3), sizes
    )

    assert -sum(
        weight * math.log2(weight) for weight in uncapped_weights
    ) == pytest.approx(1.4)
    assert capped_weights[-1] * 10_000 / 100 == pytest.approx(3)
    assert mixing.choose_exponent(sizes, 10_000, 0.1, 100) == 1
    assert mixing.choose_exponent(sizes, 10_000, 9.0, 100) == pytest.approx(0, abs=1e-9)


def test_mix_matches_sequential_sampling(spark):
    rng = random.Random(2)
    sources = ["hot"] * 400 + ["warm"] * 90 + [None] * 25
    rows = [
        (n, "word " * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(text.split())

    mixed_rows = mixing.mix_sources(docs_df, budget=6000, target_entropy=1.4).collect()

    def entropy(exponent):
        return -sum(
            weight * math.log2(weight)
            for weight in compute_mixing_weights(exponent, token_counts.values())
        )

    exponent = max(
        step / 10**5 for step in range(10**5) if entropy(step / 10**5) >= 1.4
    )
    # The reference relies on Spark only for the hashes that randomize block and document order.
    doc_hash = xxhash64(lit(0), "doc_id", "text")
    expected = []
    for source, weight in zip(
        token_counts, compute_mixing_weights(exponent, token_counts.values())
    ):
        block = pmod(doc_hash, lit(math.ceil(math.sqrt(sources.count(source)))))
        ordered_df = (
            docs_df.where(col("source").eqNullSafe(source))
            .withColumn("epoch", explode(sequence(lit(0), lit(4))))
            .orderBy(
                "epoch", xxhash64(lit(0), xxhash64("source"), "epoch", block), doc_hash
            )
        )
        remaining_tokens = round(6000 * weight)
        for doc in ordered_df.collect():
            remaining_tokens -= len(doc.text.split())
            if remaining_tokens < 0:
                break
            expected.append((doc.doc_id, doc.epoch))
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == Counter(expected)


def test_source_quotas_are_filled_block_by_block(spark, monkeypatch):
    rng = random.Random(1)
    sources = ["hot"] * 2000 + ["warm"] * 400 + [None] * 100
    rows = [
        (n, "word " * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ]
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(text.split())
    exponent = mixing.choose_exponent(Counter(token_counts.values()), 30_000, 1.45, 4)
    docs_df = spark.createDataFrame(rows, SCHEMA)

    result_df = mixing.mix_sources(docs_df, budget=30_000, target_entropy=1.45)

    mixed_rows = result_df.collect()
    for source, weight in zip(
        token_counts, compute_mixing_weights(exponent, token_counts.values())
    ):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert source_rows[0].weight == pytest.approx(weight)
        assert (
            0 <= round(weight * 30_000) - sum(row.n_tokens for row in source_rows) < 30
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        epochs = weight * 30_000 / token_counts[source]
        assert {
            sample_counts[n] for n, _, doc_source in rows if doc_source == source
        } == {int(epochs), int(epochs) + 1}
        assert (
            0
            <= min(row.position for row in source_rows)
            < 0.4
            < max(row.position for row in source_rows)
            <= 1
        )

    null_source_counts = defaultdict(Counter)
    for row in mixed_rows:
        null_source_counts[row.epoch][row.block] += row.source is None
    first_epoch = null_source_counts[0]
    last_epoch = +null_source_counts[max(null_source_counts)]
    assert (
        len(last_epoch) > 1
        and sum(last_epoch[block] != first_epoch[block] for block in last_epoch) <= 1
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)

    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    no_broadcast_df = mixing.mix_sources(
        docs_df.repartition(3), budget=30_000, target_entropy=1.45
    )
    assert Counter(no_broadcast_df.collect()) == Counter(mixed_rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "one two", "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, "word " * 99_998, "a"),
        (4, "word " * 50_000, None),
        (4, "word " * 50_000, None),
    ]
    docs_df = spark.createDataFrame([*rows, (5, " ", "silent")], SCHEMA)
    conflicting_cols = ["draw", "size", "room", "doc", "source_key", "epoch", "weight"]

    mixed_rows = mixing.mix_sources(
        docs_df.withColumns({name: lit("x") for name in conflicting_cols})
    ).collect()

    assert Counter(tuple(row)[:3] for row in mixed_rows) == Counter(rows)
    assert {tuple(row[name] for name in conflicting_cols) for row in mixed_rows} == {
        (*"xxxxx", 0, 0.5)
    }


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_mix_approximately_preserves_sample_corpus_token_count(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").collect()

    mixed_rows = mixing.temperature_mix(spark, input_dir).collect()

    total_tokens = sum(len(doc.text.split()) for doc in docs)
    assert 0.95 * total_tokens < sum(row.n_tokens for row in mixed_rows) <= total_tokens
    assert {row.epoch for row in mixed_rows} == {0, 1}
