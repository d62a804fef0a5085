"""Exact embedding search and near-duplicate detection using partial inner product pruning.

Rotating vectors onto their principal axes preserves inner products while concentrating them in the
leading dimensions. The contribution of the remaining dimensions is bounded by the product of their
norms (Cauchy-Schwarz), so most pairs are pruned early. Sorted vectors are partitioned into
fixed-size *slabs*, and each task compares two of them. Only the axes are broadcast.

Matrix width is based on the typical vector length. Components beyond that width, the *tail*, are
collapsed into one extra dimension holding their norm. This can only increase an inner product, so
upper bounds remain valid. Exact tail products are computed only for pairs that survive pruning.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from crewledger.functions.salting import compute_salt, aggregate_salt_mask
from crewledger.functions.sequences import add_row_numbers
from crewledger.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAggregator,
    assign_duplicate_clusters,
)
from crewledger.sources.versions import ensure_checkpoint_dir

# Vectors per side of the square tiles compared within a task, sized to fit the CPU cache.
TILE_SIZE = 512

# Vector components per slab in ``cosine_duplicates``. A task holds two slabs in about 250 MB.
BLOCK_COMPONENTS = 1 << 22

# Caps the dimensionality of the principal axes computed on the driver. Does not affect results.
MAX_WIDTH = 4096

# Bounds are relaxed by this fraction of the norm product so rounding never prunes a valid pair.
FLOAT_TOLERANCE = 1e-9


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return all_finite.eqNullSafe(True)


def typical_width() -> Column:
    """Aggregate the ``vector`` column into a matrix width that is robust to length outliers."""
    size = array_size("vector")
    width = least(F.max(size), 2 * percentile_approx(size, 0.5), lit(MAX_WIDTH))
    return when(F.max(size) > 0, greatest(width, lit(1))).otherwise(1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding or truncating each to ``width``."""
    lengths = np.asarray(pc.list_value_length(vectors))
    truncated = (
        pc.list_slice(vectors, 0, width) if lengths.max(initial=0) > width else vectors
    )
    values = np.asarray(pc.list_flatten(truncated))
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def extract_tails(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> dict[int, np.ndarray]:
    """Map row indices to their components beyond ``width``, omitting empty or all-zero tails."""
    long_rows = np.flatnonzero(
        np.asarray(pc.list_value_length(vectors)) > width
    ).tolist()
    tails = {row: vectors[row].values.to_numpy()[width:] for row in long_rows}
    return {row: tail for row, tail in tails.items() if tail.any()}


def tail_pairs(
    rows: np.ndarray, columns: np.ndarray, left: dict, right: dict
) -> Iterator[tuple]:
    """Yield each tile cell where both vectors have tails, with the tails cut to equal length."""
    if left and right:
        column_tails = [
            (j, right[column]) for j, column in enumerate(columns) if column in right
        ]
        for i, row in enumerate(rows):
            for j, right_tail in column_tails if row in left else []:
                yield (i, j), left[row][: len(right_tail)], right_tail[: len(left[row])]


def as_folded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors in double precision, appending each tail's norm as the last column."""
    matrix = np.zeros((len(vectors), width + 1))
    matrix[:, :width] = as_matrix(vectors, width)
    for row, tail in extract_tails(vectors, width).items():
        matrix[row, width] = math.hypot(*tail)
    return matrix


def as_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale each row of ``as_folded_matrix`` so its largest absolute value is in [0.5, 1).

    Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when
    components are squared.
    """
    matrix = as_folded_matrix(vectors, width)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    return np.ldexp(matrix, -exponents[:, None])


def principal_axes(vectors: DataFrame, width: int, to_matrix: Callable) -> np.ndarray:
    """Return the right singular vectors of ``vector`` as columns, by descending singular value.

    Each task converts its rows with ``to_matrix`` and sums their outer products. Only the
    aggregated matrix is collected to the driver.
    """
    n_axes = width + 1

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_axes, n_axes))
        for batch in batches:
            matrix = to_matrix(batch["vector"], width)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "moment": gram.ravel()[cells]})

    cells = (
        vectors.select("vector")
        .mapInArrow(sum_outer_products, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros(n_axes * n_axes)
    moments[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    return np.linalg.svd(moments.reshape(n_axes, n_axes))[0]


def prune_tile(
    left: np.ndarray, right: np.ndarray, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's row and column indices with an inner product of at least ``min_scores``.

    Expects rotated vectors and one minimum score per left row. Inner products are accumulated a
    quarter of the dimensions at a time. After each quarter, rows and columns whose upper bounds
    all fall below the minimum score are pruned.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    partial_sums = None
    for start, stop in pairwise(np.linspace(0, left.shape[1], 5).astype(int)):
        left_residual = np.linalg.norm(left[rows, stop:], axis=1)
        right_residual = np.linalg.norm(right[columns, stop:], axis=1)
        # Append the residual norm as an extra dimension to get the bound in one matrix product.
        upper_bound = (
            np.column_stack([left[rows, start:stop], left_residual])
            @ np.column_stack([right[columns, start:stop], right_residual]).T
        )
        if partial_sums is not None:
            upper_bound += partial_sums
        is_candidate = upper_bound >= min_scores[rows, None]
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        residual_bound = np.outer(left_residual[row_mask], right_residual[column_mask])
        partial_sums = upper_bound[np.ix_(row_mask, column_mask)] - residual_bound
    return rows, columns


def search_block(
    queries: pa.Table, slab: pa.Table, axes: np.ndarray, k: int
) -> pa.Table:
    """Find each query's top ``k`` candidates in a slab, pruning by the query's ``floor`` score."""
    slab = slab.sort_by([("norm", "descending"), ("id", "ascending")])
    query_ids = queries["id"].to_numpy()
    ids = slab["id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    norms = slab["norm"].to_numpy()
    width = len(axes) - 1
    sides = (queries["vector"], slab["vector"])
    left, right = (as_matrix(side, width) for side in sides)
    rotated_left, rotated_right = (
        as_folded_matrix(side, width) @ axes for side in sides
    )
    tails = [extract_tails(side, width) for side in sides]
    limits = np.iinfo(np.int64)

    min_scores = queries["floor"].fill_null(limits.min).to_numpy().copy()
    best_scores, best_ids = np.zeros((2, len(queries), k), np.int64)
    is_empty = np.ones((len(queries), k), bool)
    for tile_start in range(0, len(slab), TILE_SIZE):
        upper_bound = query_norms * norms[tile_start]
        cutoffs = np.where(
            min_scores == limits.min,
            -np.inf,
            min_scores - FLOAT_TOLERANCE * upper_bound,
        )
        # Candidates are sorted by descending norm, so a query pruned here can skip all later tiles.
        active = np.flatnonzero(upper_bound >= cutoffs)
        if not len(active):
            break
        for query_batch in np.array_split(active, math.ceil(len(active) / TILE_SIZE)):
            tile = rotated_right[tile_start : tile_start + TILE_SIZE]
            rows, columns = prune_tile(
                rotated_left[query_batch], tile, cutoffs[query_batch]
            )
            rows = query_batch[rows]
            columns = tile_start + columns

            # Integer overflow wraps around, so sums are exact whenever the result fits in int64.
            scores = left[rows] @ right[columns].T
            approx_scores = left[rows].astype(float) @ right[columns].T.astype(float)
            for cell, left_tail, right_tail in tail_pairs(rows, columns, *tails):
                np.add.at(scores, cell, left_tail @ right_tail)
                approx_scores[cell] += left_tail.astype(float) @ right_tail.astype(
                    float
                )
            overflow = approx_scores - scores
            scores[overflow > 2.0**63], scores[overflow < -(2.0**63)] = (
                limits.max,
                limits.min,
            )

            scores = np.hstack([best_scores[rows], scores])
            merged_ids = np.hstack(
                [best_ids[rows], np.tile(ids[columns], (len(rows), 1))]
            )
            is_invalid = np.hstack(
                [is_empty[rows], query_ids[rows, None] == ids[columns]]
            )
            top_k = np.lexsort((merged_ids, ~scores, is_invalid))[:, :k]
            best_scores[rows] = np.take_along_axis(scores, top_k, 1)
            best_ids[rows] = np.take_along_axis(merged_ids, top_k, 1)
            is_empty[rows] = np.take_along_axis(is_invalid, top_k, 1)
        min_scores = np.where(
            is_empty[:, -1], min_scores, np.maximum(min_scores, best_scores[:, -1])
        )

    return pa.table(
        {
            "query_id": np.repeat(query_ids, k)[~is_empty.ravel()],
            "vec_id": best_ids[~is_empty],
            "score": best_scores[~is_empty],
        }
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 5,
    slab_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return the exact top ``k`` candidates by inner product for each query.

    Both inputs have ``vec_id`` and an integer ``embedding``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Candidates are searched by descending norm (Li et al.,
    2017). The highest-norm slab sets a minimum score for each query, which is then sent only to
    the slabs whose maximum norm could reach that score.

    Self-matches are excluded, and a query returns fewer than ``k`` rows if there are too few
    candidates. Ties are broken by the smaller ``vec_id``. Rows with a null id, vector or component
    are dropped, and duplicate ids keep their greatest vector. Vectors may have any length; short
    ones are zero-padded. Scores are clamped to the int64 range. If either input is empty, the
    result is empty. Other columns are ignored.
    """
    spark = candidates_df.sparkSession
    ensure_checkpoint_dir(spark)
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    queries_df, candidates_df = (
        df.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(col("embedding").cast("array<long>")).alias("vector"))
        .withColumn("norm", norm)
        .checkpoint()
        for df in (queries_df, candidates_df)
    )
    n_queries = queries_df.count()
    n_candidates, width = candidates_df.agg(count("*"), typical_width()).first()
    axes = spark.sparkContext.broadcast(
        principal_axes(candidates_df, width, as_folded_matrix)
    )

    n_blocks = max(1, math.ceil(n_queries / block_queries))
    queries_df = queries_df.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
    candidates_df = add_row_numbers(
        candidates_df.orderBy(desc("norm"), "id"), "place", after=-1
    )
    candidates_df = candidates_df.withColumn("slab", floor(col("place") / slab_rows))

    def search_slabs(probes_df: DataFrame) -> DataFrame:
        # Alias the columns because Spark cannot cogroup DataFrames with shared column lineage.
        keys_df = probes_df.select(
            col("block").alias("block"), col("slab").alias("slab")
        )
        slabs_df = candidates_df.join(keys_df.distinct(), "slab")
        slabs_df = slabs_df.select([col(name).alias(name) for name in slabs_df.columns])
        return (
            probes_df.groupBy("block", "slab")
            .cogroup(slabs_df.groupBy("block", "slab"))
            .applyInArrow(
                lambda block, slab: search_block(block, slab, axes.value, k),
                "query_id long, vec_id long, score long",
            )
        )

    initial_probe_cols = {"slab": lit(0).cast("long"), "floor": lit(None).cast("long")}
    matches_df = search_slabs(queries_df.withColumns(initial_probe_cols))
    if n_candidates > slab_rows:
        matches_df = matches_df.checkpoint()
        min_scores_df = matches_df.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        max_norms_df = candidates_df.groupBy("slab").agg(F.max("norm").alias("longest"))
        remaining_slabs = sequence(
            lit(1).cast("long"), lit((n_candidates - 1) // slab_rows)
        )
        upper_bound = col("norm") * col("longest") * (1 + FLOAT_TOLERANCE)
        remaining_probes_df = (
            queries_df.join(min_scores_df, "id", "left")
            .withColumn("slab", explode(remaining_slabs))
            .join(max_norms_df, "slab")
            .filter(col("floor").isNull() | (upper_bound >= col("floor")))
        )
        matches_df = matches_df.unionByName(search_slabs(remaining_probes_df))

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def link_blocks(
    rows: pa.Table, axes: np.ndarray, threshold: float, radius: float
) -> pa.Table:
    """Aggregate near-duplicate links within one slab or between two slabs.

    Each row must have ``lead``, its unit vector's projection onto the first principal axis.
    """
    rows = rows.sort_by("place")
    width = len(axes) - 1
    vectors = as_scaled_matrix(rows["vector"], width)
    projections = rows["lead"].to_numpy()
    tails = {
        row: tail.astype(float) / math.hypot(*tail) * vectors[row, width]
        for row, tail in extract_tails(rows["vector"], width).items()
    }
    norms = np.linalg.norm(vectors, axis=1)
    rotated = (vectors / norms[:, None]) @ axes
    n_left = pc.sum(pc.equal(rows["slab"], rows["low"])).as_py()
    same_slab = rows["low"][0] == rows["high"][0]

    aggregator = LinkAggregator(rows)
    for row_start in range(0, n_left, TILE_SIZE):
        row_end = min(row_start + TILE_SIZE, n_left)
        min_scores = np.full(row_end - row_start, threshold - FLOAT_TOLERANCE)
        col_limit = np.searchsorted(
            projections, projections[row_end - 1] + radius, side="right"
        )
        for col_start in range(
            row_start if same_slab else n_left, col_limit, TILE_SIZE
        ):
            left, right = prune_tile(
                rotated[row_start:row_end],
                rotated[col_start : col_start + TILE_SIZE],
                min_scores,
            )
            if len(left):
                left, right = row_start + left, col_start + right
                products = vectors[left, :width] @ vectors[right, :width].T
                for cell, left_tail, right_tail in tail_pairs(
                    left, right, tails, tails
                ):
                    products[cell] += left_tail @ right_tail
                cosines = products / np.outer(norms[left], norms[right])
                i, j = np.nonzero((cosines >= threshold) & (left[:, None] < right))
                aggregator.add(left[i], right[j])
    return aggregator.table()


def cosine_duplicates(
    embeddings_df: DataFrame, threshold: float = 0.95, slab_rows: int | None = None
) -> DataFrame:
    """Link all vector pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the lowest id in its connected component) and ``kept`` (true for that lowest
    id). The search has no false negatives. Exact duplicates are collapsed first. The distinct
    vectors are sorted along the first principal axis, and slab or tile pairs too far apart on it
    are skipped. Grouping and sorting shuffle only ids and hashes; vectors are joined back at the
    end in their stored precision. Each vector is replicated once per slab it is compared with, so
    slabs default to the largest size that fits in a task.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite component, gets
    no links. Vectors may have any length; short ones are zero-padded. Duplicate ids keep the valid
    vector with the highest hash, and rows with a null id are dropped. Empty input gives an empty
    result. Other columns are ignored.
    """
    spark = embeddings_df.sparkSession
    ensure_checkpoint_dir(spark)
    # Maximum distance along any axis between unit vectors that meet the similarity threshold.
    radius = math.sqrt(2 - 2 * threshold + FLOAT_TOLERANCE)

    is_valid = is_finite(col("vector")) & exists("vector", lambda x: x != 0)
    content_hash = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
    input_df = embeddings_df.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    valid_df = input_df.filter(is_valid).withColumn("content", content_hash)
    width = valid_df.agg(typical_width()).first()[0]
    slab_rows = slab_rows or max(BLOCK_COMPONENTS // width, TILE_SIZE)
    axes = spark.sparkContext.broadcast(
        principal_axes(valid_df, width, as_scaled_matrix)
    )

    @arrow_udf("double")
    def project_first_axis(vectors: pa.Array) -> pa.Array:
        matrix = as_scaled_matrix(vectors, width)
        return pa.array(
            (matrix * axes.value[:, 0]).sum(axis=1) / np.linalg.norm(matrix, axis=1)
        )

    fingerprints_df = (
        valid_df.select(
            "id",
            struct("content", project_first_axis("vector").alias("lead")).alias(
                "sketch"
            ),
        )
        .unionByName(input_df.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("sketch").alias("sketch"))
        .select("id", "sketch.*", compute_salt("id").alias("salt"))
        .checkpoint()
    )
    distinct_df = (
        fingerprints_df.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            F.min("lead").alias("lead"),
            count("*").alias("copies"),
            aggregate_salt_mask("salt").alias("salts"),
        )
    )
    distinct_df = add_row_numbers(distinct_df.orderBy("lead", "id"), "place", after=-1)
    distinct_df = distinct_df.withColumn("slab", floor(col("place") / slab_rows))

    # Slabs are sorted, so each is compared with a contiguous range of slabs. The unpartitioned
    # windows process only two rows per slab.
    slab_bounds_df = (
        distinct_df.groupBy("slab")
        .agg(array(F.min("lead"), F.max("lead")).alias("ends"))
        .select("slab", explode("ends").alias("end"))
        .withColumn("end", col("end") / radius)
    )
    bounds_window = Window.orderBy("end")
    slab_ranges_df = (
        slab_bounds_df.withColumn(
            "first", F.min("slab").over(bounds_window.rangeBetween(-1, 0))
        )
        .withColumn("last", F.max("slab").over(bounds_window.rangeBetween(0, 1)))
        .groupBy("slab")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    link_stats_df = (
        distinct_df.join(valid_df, ["id", "content"])
        .dropDuplicates(["id", "content"])
        .drop("content", "salts")
        .join(slab_ranges_df, "slab")
        .withColumn("partner", explode(sequence("first", "last")))
        .withColumns(
            {"low": least("slab", "partner"), "high": greatest("slab", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda slabs: link_blocks(slabs, axes.value, threshold, radius),
            LINK_STATS_SCHEMA,
        )
    )
    return assign_duplicate_clusters(
        fingerprints_df, distinct_df, link_stats_df
    ).select(
        col("id").alias("vec_id"),
        "n_links",
        col("lowest").alias("component_id"),
        (col("id") == col("lowest")).alias("kept"),
    )


def nearest_embeddings(
    spark: SparkSession,
    input_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``query_every``.

    Components are first quantised to ``floor(scale * x)``, so scores are integers and ties are
    exact. Vectors with a null or non-finite component are dropped.
    """
    embeddings_df = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    quantised_df = embeddings_df.filter(is_finite(col("embedding"))).select(
        "vec_id",
        transform("embedding", lambda x: floor(scale * x.cast("double"))).alias(
            "embedding"
        ),
    )

    return top_inner_products(
        quantised_df.filter(col("vec_id") % query_every == 0), quantised_df, k
    )


def near_duplicate_embeddings(
    spark: SparkSession, input_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return the near-duplicate connected component and link count for each embedding."""
    embeddings_df = spark.read.parquet(f"{input_dir}/embeddings.parquet")

    return cosine_duplicates(embeddings_df, threshold)
