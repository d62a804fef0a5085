import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit, sequence, transform

from crewledger.llm import near_duplicates
from tests.llm.brute_force import find_connected_components

SCHEMA = "doc_id long, text string"


def reference_duplicate_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return find_connected_components(shingles, edges)


def collect_clusters(result_df):
    rows = result_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def test_choose_bands_meets_target_recall():
    assert near_duplicates.choose_bands(0.8, 0.9999, 128) == (24, 5)
    with pytest.raises(ValueError):
        near_duplicates.choose_bands(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    rng = np.random.default_rng(1)
    multipliers = rng.integers(1 << 32, size=(24, 5), dtype=np.uint32) | 1
    collisions = []
    for ngrams in rng.integers(1 << 63, size=(1000, 100), dtype=np.uint64):
        a, b = (
            near_duplicates.min_hashes(x, multipliers)
            for x in (ngrams[:90], ngrams[10:])
        )
        collisions.append(
            near_duplicates.band_hashes(a) == near_duplicates.band_hashes(b)
        )

    assert np.mean(collisions) == pytest.approx(0.8**5, abs=0.015)


def test_banding_with_signature_filter_meets_target_recall():
    rng = np.random.default_rng(1)
    multipliers = rng.integers(1 << 32, size=(24, 5), dtype=np.uint32) | 1
    min_matches = near_duplicates.min_signature_matches(0.8, 0.9999, 24, 5)
    match_counts = []
    for ngrams in rng.integers(1 << 63, size=(50_000, 100), dtype=np.uint64):
        a, b = (
            near_duplicates.min_hashes(x, multipliers)
            for x in (ngrams[:90], ngrams[10:])
        )
        match_counts.append((a.astype(np.uint8) == b.astype(np.uint8)).sum())

    # The false-negative bound assumes that MinHash values match independently of each other.
    assert np.mean(match_counts) == pytest.approx(120 * 0.8, abs=0.2)
    assert np.var(match_counts) == pytest.approx(120 * 0.8 * 0.2, rel=0.03)
    assert (
        min_matches == 77
        and np.mean(np.array(match_counts) < min_matches) <= 1 - 0.9999
    )
    assert near_duplicates.min_signature_matches(1.0, 0.9999, 1, 128) == 128


@pytest.mark.parametrize("n_docs", [2000, 8000])
def test_docs_sharing_only_boilerplate_are_not_replicated_across_tiles(
    spark, monkeypatch, n_docs
):
    original_plan_tiles = near_duplicates.plan_tiles
    plans = []

    def capture_plan(*args):
        plans.append(original_plan_tiles(*args).checkpoint())
        return plans[0]

    monkeypatch.setattr(near_duplicates, "plan_tiles", capture_plan)
    boilerplate = " ".join(f"notice{n}" for n in range(50))
    unique_words = transform(
        sequence(lit(1), lit(50)), lambda n: concat_ws("-", "id", n)
    )
    text = concat_ws(" ", lit(boilerplate), unique_words)
    docs_df = spark.range(n_docs).select(col("id").alias("doc_id"), text.alias("text"))

    assert near_duplicates.jaccard_join(docs_df).filter(col("n_links") > 0).isEmpty()
    block_assignments = plans[0].collect()
    assert len({row.block for row in block_assignments}) > 1
    assert all(row.partners == [row.block] for row in block_assignments)


@pytest.mark.parametrize("block_docs", [1024, 16])
def test_clusters_chains_and_shared_passages_match_brute_force(spark, block_docs):
    rng = random.Random(1)

    def generate_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def replace_random_words(words, count):
        positions = rng.sample(range(len(words)), count)
        return [
            generate_words(1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    original = generate_words(200)
    passage = generate_words(60)
    chain = generate_words(600)
    boundary_words = generate_words(14)
    texts = [
        *(replace_random_words(original, rng.randint(0, 5)) for _ in range(120)),
        *(passage + generate_words(rng.randint(3, 30)) for _ in range(80)),
        *(chain[i : i + 100] for i in range(0, 500, 8)),
        *(generate_words(50) for _ in range(30)),
        # These have 10, 8 and 7 shingles; the first pair is exactly at the Jaccard threshold.
        *(boundary_words[:length] for length in (14, 12, 11)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    docs_df = spark.createDataFrame(rows, SCHEMA)
    result_df = near_duplicates.jaccard_join(docs_df, block_docs=block_docs)

    assert collect_clusters(result_df) == reference_duplicate_clusters(rows)


@pytest.mark.parametrize(("high", "n_links"), [(0, 599), (1, 300)])
def test_multi_slice_tile_counts_each_link_once(high, n_links):
    prefix = " ".join(f"word{n}" for n in range(700))
    rows = [
        dict(
            id=n,
            copies=1,
            text=f"{prefix} end{n}",
            block=n % 2 * high,
            low=0,
            high=high,
        )
        for n in range(600)
    ]
    tile = pa.Table.from_pylist(rows)
    assert tile["text"].nbytes > 3 * near_duplicates.SLICE_BYTES

    link_counts = near_duplicates.link_tile(tile, 5, 0.8)

    assert link_counts.to_pylist() == [
        {"id": n, "n_links": n_links, "root": 0} for n in range(600)
    ]


def test_handles_edge_case_rows(spark):
    prefix = " ".join(f"w{n}" for n in range(100_000))
    rows = [
        (None, "Short text"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Short text"),
        (5, "Short text"),
        (6, " short\nTEXT "),
        (7, "short"),
        (8, prefix),
        (8, prefix),
        (9, prefix + " and a little more"),
        (10, prefix + " " + prefix.replace("w", "v")),
        (11, "one text"),
        (11, "another under the same id"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("id", "salt", "content", "class_id")}
    )

    assert collect_clusters(
        near_duplicates.jaccard_join(docs_df)
    ) == find_connected_components(range(1, 12), [(5, 6), (8, 9)])


def test_empty_table(spark):
    assert (
        near_duplicates.jaccard_join(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_sample_corpus_clusters_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    rows = (
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )

    assert collect_clusters(
        near_duplicates.near_duplicate_documents(spark, input_dir)
    ) == reference_duplicate_clusters(rows)
