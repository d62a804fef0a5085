"""Compare the graph jobs with brute-force results across a range of crew sizes."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from crewledger.operators import network
from tests.sample_books import SQL_FILES, to_multiset, run_sql, write_ledger_tables


@pytest.fixture(scope="module")
def crews():
    rng = random.Random(3)
    threshold = network.LARGE_CREW_THRESHOLD
    chain = rng.sample(range(1000, 1060), 60)
    return [
        # A long chain of edges with shuffled ids, and a hot-key worker on a third of all jobs.
        *[[a, b] for a, b in zip(chain, chain[1:])] * 3,
        *[[1, *rng.sample(range(2, 200), 2)] for _ in range(100)],
        # Overlapping large crews, enough on their own to connect the few workers in all three.
        *[list(range(start, start + threshold + 5)) for start in (0, 50, threshold)],
        # An edge that reaches the minimum weight only with a large crew, and one that stays below.
        *[[10, 11], [10, 11], [20, 300], [20, 300]],
        # Three identical large crews and an overlapping fourth. Members with many solo jobs need
        # more shared jobs to be connected.
        *[list(range(start, start + threshold + 5)) for start in (500, 500, 500, 550)],
        *[[500]] * 40,
        *[[550]] * 30,
        # Small-crew partners who also share one, all or none of their large crews.
        *[[501, 560], [640, 560], [502, 503], [501, 640]],
        # Duplicate rows, which can make a one-person crew look large, and workers without partners.
        *[[400, 400, 401], [402] * (threshold + 1), [403], [-5, 1]],
    ]


@pytest.fixture(scope="module")
def folder(crews, tmp_path_factory):
    rows = [(job, worker) for job, crew in enumerate(crews) for worker in crew]
    worker_ids = {worker for _, worker in rows} - {1030} | {9999}
    return write_ledger_tables(
        tmp_path_factory.mktemp("crews"),
        executants=[{"id": i, "job": j, "worker": w} for i, (j, w) in enumerate(rows)],
        workers=[
            {"id": worker, "first_name": "A", "surname": "B"} for worker in worker_ids
        ],
    )


@pytest.mark.parametrize("job", [network.crew_pairs, network.standing_teams])
def test_large_crew_results_match_sql_reference(spark, folder, job):
    _, expected = run_sql(folder, SQL_FILES[job.__name__].read_text(encoding="utf-8"))

    assert to_multiset(job(spark, folder).collect()) == to_multiset(expected)


def test_centrality_matches_exact_pagerank(spark, crews, folder):
    weights = Counter(pair for crew in crews for pair in permutations(set(crew), 2))
    degrees = Counter(worker for worker, _ in weights)
    index = {worker: i for i, worker in enumerate(degrees)}
    adjacency = np.zeros((len(index), len(index)))
    for (a, b), weight in weights.items():
        adjacency[index[a], index[b]] = weight
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = dict(
        zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15)))
    )

    scores = network.worker_centrality(spark, folder).collect()

    assert {row.worker_id: row.partners for row in scores} == degrees
    assert {row.worker_id: row.score for row in scores} == pytest.approx(
        expected, rel=0.001
    )


def test_counts_partners_in_huge_overlapping_crews_without_enumerating_pairs(spark):
    crew_size = 100_000
    members_df = spark.range(3 * crew_size).select(
        floor(col("id") / crew_size).alias("job"),
        (col("id") % crew_size + floor(col("id") / crew_size) * (crew_size // 2)).alias(
            "worker"
        ),
        lit(crew_size // network.LARGE_CREW_THRESHOLD).alias("blocks"),
        lit(crew_size - 1).alias("others"),
    )
    empty_edges_df = spark.createDataFrame([], "worker long, partner long")

    partner_counts_df = network.count_partners(empty_edges_df, members_df)

    assert dict(partner_counts_df.groupBy("partners").count().collect()) == {
        crew_size - 1: crew_size,
        crew_size + crew_size // 2 - 1: crew_size,
    }


def test_centrality_of_star_graph(spark, tmp_path):
    rows = [(job, worker) for job in (1, 2, 3) for worker in (0, job)]
    executants = [
        {"id": i, "job": job, "worker": worker} for i, (job, worker) in enumerate(rows)
    ]

    scores_df = network.worker_centrality(
        spark, write_ledger_tables(tmp_path, executants=executants)
    )

    hub_score = (0.15 + 0.85 * 3 * 0.15) / (1 - 0.85**2)
    expected = [hub_score] + [(4 - hub_score) / 3] * 3
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=0.001
    )
