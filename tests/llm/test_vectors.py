import math
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from crewledger.llm import vectors
from tests.llm.brute_force import find_connected_components

LONG_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
DOUBLE_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
CONFLICTING_COLUMNS = ["id", "vector", "norm", "slab", "rank", "score", "n_links"]


def reference_top_k(queries, candidates, k):
    top_k = []
    for query_id, query in queries:
        scored = [
            (-min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            top_k.append((query_id, rank, vec_id, -neg_score))
    return sorted(top_k)


def collect_components(result_df):
    rows = result_df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def test_prune_tile_keeps_exactly_the_rows_and_columns_meeting_threshold():
    left, right = np.random.default_rng(1).normal(size=(2, 200, 10))
    thresholds = np.linspace(5, 15, 200)

    rows, columns = vectors.prune_tile(left, right, thresholds)

    meets_threshold = left @ right.T >= thresholds[:, None]
    assert rows.tolist() == np.flatnonzero(meets_threshold.any(axis=1)).tolist()
    assert columns.tolist() == np.flatnonzero(meets_threshold.any(axis=0)).tolist()


def test_search_across_blocks_with_ties_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (3000, 6)) * rng.integers(1, 5, (3000, 1))
    matrix[::3] = matrix[0]
    rows = list(zip(rng.permutation(3000).tolist(), matrix.tolist()))
    queries_df, candidates_df = (
        spark.createDataFrame(data, LONG_VECTOR_SCHEMA) for data in (rows[:60], rows)
    )

    result_df = vectors.top_inner_products(
        queries_df, candidates_df, 7, slab_rows=700, block_queries=25
    )

    assert sorted(result_df.collect()) == reference_top_k(rows[:60], rows, 7)


@pytest.mark.parametrize("slab_rows", [2, 100])
def test_search_handles_edge_case_rows(spark, slab_rows):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [-5, 1, 9]),
        (5, [2**40, 1]),
        (6, [2**40 + 1]),
    ]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (1, [0, 9]),
        (None, [9, 9]),
        (7, None),
        (8, [9, None]),
    ]
    vectors_df = spark.createDataFrame(rows, LONG_VECTOR_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )

    result_df = vectors.top_inner_products(
        vectors_df, vectors_df, k=10, slab_rows=slab_rows
    )

    assert sorted(result_df.collect()) == reference_top_k(valid_rows, valid_rows, 10)


def test_search_on_sample_embeddings_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    conn = duckdb.connect()
    conn.read_parquet(str(input_dir / "embeddings.parquet")).create_view("embeddings")
    sql = (Path(vectors.__file__).parent / "sql" / "nearest_embeddings.sql").read_text()

    result_df = vectors.nearest_embeddings(spark, str(input_dir))

    assert sorted(result_df.collect()) == sorted(conn.sql(sql).fetchall())


@pytest.mark.parametrize(("width", "slab_rows"), [(5, 150), (32, 1100)])
def test_cosine_duplicates_matches_brute_force(spark, width, slab_rows):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2000, width))
    matrix[:300] = matrix[0]
    matrix[300:900] = matrix[rng.integers(0, 400, 600)] + rng.normal(
        0, 0.25, (600, width)
    )
    matrix[150:] *= rng.uniform(0.1, 10, (1850, 1))
    ids = rng.permutation(2000)
    vectors_df = spark.createDataFrame(
        zip(ids.tolist(), matrix.tolist()), DOUBLE_VECTOR_SCHEMA
    )

    result_df = vectors.cosine_duplicates(vectors_df, slab_rows=slab_rows)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    edges = ids[np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))]
    assert collect_components(result_df) == find_connected_components(
        ids.tolist(), edges.tolist()
    )


def test_cosine_duplicates_handles_edge_case_rows(spark):
    rows = [
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (2, [1e300, 1e299]),
        (3, [1e-300]),
        (4, [-1.0, 0.0]),
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [math.inf, 0.0]),
        (12, [math.inf, 0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, DOUBLE_VECTOR_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )

    result_df = vectors.cosine_duplicates(vectors_df)

    assert collect_components(result_df) == find_connected_components(
        range(1, 13), [(1, 2), (1, 3), (2, 3)]
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Use adjacent float32 slopes whose cosine similarities with (1, 0) straddle the 0.95 threshold.
    boundary_slope = np.float32(math.tan(math.acos(0.95)))
    slopes = (
        boundary_slope + np.spacing(boundary_slope) * np.arange(-4, 5, dtype=np.float32)
    ).tolist()
    rows = [(0, [1.0, 0.0]), *((n, [1.0, slope]) for n, slope in enumerate(slopes, 1))]
    vectors_df = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")

    components = collect_components(vectors.cosine_duplicates(vectors_df))

    expected_n_links = sum(1 / math.hypot(1, slope) >= 0.95 for slope in slopes)
    assert 0 < expected_n_links < len(slopes)
    assert components[0] == (expected_n_links, 0)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOUBLE_VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    assert vectors.nearest_embeddings(spark, str(tmp_path)).collect() == []
    assert vectors.near_duplicate_embeddings(spark, str(tmp_path)).collect() == []


def test_oversized_vectors_are_compared_on_all_dimensions(spark):
    rng = np.random.default_rng(5)
    tail, other_tail = rng.integers(-9, 10, (2, 50_000)).tolist()
    head = [1, 2, 3, 4]
    # The first three vectors look similar after dimensionality reduction, but only two really are.
    embeddings = [
        head + tail,
        head + tail[:-100],
        head + other_tail,
        head + [0] * 9000,
        head,
    ]
    embeddings += rng.integers(-9, 10, (40, 4)).tolist()
    vectors_df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<long>"
    )
    padded = np.array([vector + [0] * (50_004 - len(vector)) for vector in embeddings])
    products = padded @ padded.T

    top_k_rows = vectors.top_inner_products(
        vectors_df, vectors_df, k=2, slab_rows=20
    ).collect()
    component_rows = vectors.cosine_duplicates(vectors_df, slab_rows=20).collect()

    ids = range(len(embeddings))
    assert sorted(top_k_rows) == [
        (query_id, rank, vec_id, products[query_id, vec_id])
        for query_id in ids
        for rank, vec_id in enumerate(
            sorted(
                set(ids) - {query_id},
                key=lambda vec_id: (-products[query_id, vec_id], vec_id),
            )[:2],
            1,
        )
    ]
    norms = np.sqrt(products.diagonal())
    edges = np.argwhere(np.triu(products / np.outer(norms, norms), 1) >= 0.95).tolist()
    assert [0, 1] in edges and [0, 2] not in edges and [3, 4] in edges
    assert {
        row.vec_id: row[1:3] for row in component_rows
    } == find_connected_components(ids, edges)
