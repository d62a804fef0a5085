"""Near-duplicate detection: a self-join on the Jaccard similarity of word n-grams.

MinHash LSH (Broder, 1997) generates candidates, which are verified against their full n-gram sets.
Exact duplicates are collapsed first, and candidates are compared in tiles (block pairs) of bounded
size, so neither a large duplicate group nor a skewed bucket ends up in one task or is exploded into
pairs. A text is replicated to another tile only if its size and signature allow a match there, so
when boilerplate fills a bucket with unrelated documents, only their signatures are replicated.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from crewledger.functions.salting import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)
from crewledger.llm.batches import slice_text_batches
from crewledger.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAggregator,
    assign_duplicate_clusters,
)
from crewledger.sources.versions import ensure_checkpoint_dir

# An odd 64-bit multiplier derived from the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# N-grams that occur in more than this many documents of a tile are counted by matrix product.
RARE_NGRAM_THRESHOLD = 8

# N-gram extraction needs over 10x the text size in memory, so process this many bytes at a time.
SLICE_BYTES = 1 << 20

SKETCH_SCHEMA = "id long, text_key long, content binary, n_ngrams long, buckets array<long>, signature binary"


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose LSH bands and rows so a pair at ``threshold`` collides with probability ``recall``.

    More rows per band give fewer false positives, so use as many as ``max_hashes`` allows.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach recall {recall} at similarity {threshold}."
    )


def min_signature_matches(
    threshold: float, recall: float, bands: int, rows: int
) -> int:
    """Return how many matching MinHash values can be required without falling below ``recall``.

    For a pair at ``threshold``, the match count is binomially distributed. Its lower tail may use
    the false-negative budget that remains after banding.
    """
    n_hashes = bands * rows
    miss_rate = (1 - threshold**rows) ** bands
    for matches in range(n_hashes):
        miss_rate += (
            comb(n_hashes, matches)
            * threshold**matches
            * (1 - threshold) ** (n_hashes - matches)
        )
        if miss_rate > 1 - recall:
            return matches
    return n_hashes


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lower-cased word n-grams."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    is_nonempty = pc.not_equal(words.values, "")
    doc_indices = words.value_parent_indices().filter(is_nonempty).to_numpy()
    encoded = words.values.filter(is_nonempty).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Pad each text with n zeros so that a text shorter than n words still yields one n-gram.
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    padded = np.zeros(len(doc_indices) + n * len(texts), np.uint64)
    padded[np.arange(len(doc_indices)) + n * doc_indices] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    starts = np.cumsum(word_counts + n) - word_counts - n
    stops = starts + np.maximum(word_counts - n + 1, word_counts > 0)
    sorted_ngrams = (np.sort(hashes[start:stop]) for start, stop in zip(starts, stops))
    return [
        np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])
        for ngrams in sorted_ngrams
    ]


def min_hashes(ngrams: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash value for each multiplier, as an array of shape (bands, rows)."""
    # Multiplying by an odd number permutes the 32-bit integers.
    values = ngrams.astype(np.uint32)
    chunk_minima = [
        np.multiply.outer(multipliers, values[start : start + 2048]).min(axis=2)
        for start in range(0, len(values), 2048)
    ]
    return np.minimum.reduce(chunk_minima)


def band_hashes(minhashes: np.ndarray) -> np.ndarray:
    """Hash each band's MinHash values to one LSH bucket."""
    hashes = np.arange(len(minhashes), dtype=np.uint64) * HASH_MULTIPLIER
    for row in minhashes.T:
        hashes = (hashes + row) * HASH_MULTIPLIER
    return hashes.view(np.int64)


def filter_tile_candidates(
    tile: pa.Table, threshold: float, agreement: int
) -> pa.Table:
    """Keep rows that may match a row in the tile's other block, using only sizes and signatures.

    Matching sets have a size ratio of at least ``threshold``. A signature stores the low byte of
    each MinHash value (Li and König, 2010), so equal values always count towards ``agreement``.
    """
    sizes = tile["n_ngrams"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(tile), -1)
    in_low_block = tile["partner"].to_numpy() == tile["high"].to_numpy()
    low_rows = np.flatnonzero(in_low_block)
    high_rows = np.flatnonzero(~in_low_block)

    is_candidate = np.zeros(len(tile), bool)
    for start in range(0, len(low_rows), 64):
        rows = low_rows[start : start + 64]
        size_ratios = np.minimum.outer(
            sizes[rows], sizes[high_rows]
        ) / np.maximum.outer(sizes[rows], sizes[high_rows])
        match_counts = (signatures[rows, None] == signatures[high_rows]).sum(
            axis=2, dtype=np.int32
        )
        is_candidate_pair = (size_ratios >= threshold) & (match_counts >= agreement)
        is_candidate[rows] = is_candidate_pair.any(axis=1)
        is_candidate[high_rows] |= is_candidate_pair.any(axis=0)
    return tile.select(["id", "partner"]).filter(is_candidate)


def count_shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i`` and ``j`` for every ``i < j``."""
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    doc_indices = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(s) for s in sets]
    )[order]
    ngrams = ngrams[order]
    is_run_start = np.append(True, ngrams[1:] != ngrams[:-1])
    doc_freqs = np.diff(np.flatnonzero(is_run_start), append=len(ngrams)).astype(
        np.int32
    )
    doc_freqs = np.repeat(doc_freqs, doc_freqs)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    # After the stable sort, the documents containing an n-gram are adjacent and in ascending order.
    is_rare = (doc_freqs > 1) & (doc_freqs <= RARE_NGRAM_THRESHOLD)
    rare_ngrams = ngrams[is_rare]
    rare_doc_indices = doc_indices[is_rare]
    for lag in range(1, min(RARE_NGRAM_THRESHOLD, len(sets))):
        matches = np.flatnonzero(rare_ngrams[lag:] == rare_ngrams[:-lag])
        flat_indices = (
            rare_doc_indices[matches].astype(np.int64) * len(sets)
            + rare_doc_indices[matches + lag]
        )
        np.add.at(overlaps.ravel(), flat_indices, np.int32(1))

    is_common = doc_freqs > RARE_NGRAM_THRESHOLD
    columns = np.cumsum(is_run_start[is_common], dtype=np.int32) - 1
    doc_indices = doc_indices[is_common]
    starts = np.flatnonzero(np.diff(columns // 2048, prepend=-1))
    for start, stop in pairwise([*starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[doc_indices[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlaps, 1)


def link_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Aggregate the links within one block, or between two, using exact Jaccard similarity."""
    slices = slice_text_batches(tile.to_batches(), SLICE_BYTES)
    sets = [ngrams for batch in slices for ngrams in ngram_sets(batch["text"], n)]
    sizes = np.array([len(ngrams) for ngrams in sets])
    overlaps = count_shared_ngrams(sets)
    blocks = tile["block"].to_numpy()

    aggregator = LinkAggregator(tile)
    # Every pair of near duplicates is a link, so materialise pairs for only a few rows at a time.
    for start in range(0, len(sets), 128):
        rows = slice(start, start + 128)
        is_linked = (
            overlaps[rows] / (sizes[rows, None] + sizes - overlaps[rows]) >= threshold
        )
        if tile["low"][0] != tile["high"][0]:
            # Pairs within either block are counted in that block's own tile.
            is_linked &= blocks[rows, None] != blocks
        left, right = np.nonzero(is_linked)
        aggregator.add(start + left, right)
    return aggregator.table()


def with_tile(visits: DataFrame) -> DataFrame:
    """Add the tile key (``low``, ``high``), which is symmetric in ``block`` and ``partner``."""
    return visits.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def plan_tiles(
    originals: DataFrame,
    threshold: float,
    agreement: int,
    block_docs: int,
    block_ngrams: int,
) -> DataFrame:
    """Assign each document that shares a bucket to a ``block`` and list the blocks to compare with.

    Documents are grouped by ``home``, the lowest id in any of their shared buckets, which
    co-locates near duplicates; large groups are split into several blocks. If two documents share a
    bucket and pass :func:`filter_tile_candidates`, they are either in the same block or each lists
    the other's block in ``partners``. ``partners`` always includes the document's own block.
    """
    bucket_entries = originals.select(
        "id", compute_salt("id").alias("salt"), explode("buckets").alias("bucket")
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min("id").alias("first"),
            count("*").alias("n"),
            aggregate_salt_mask("salt").alias("salts"),
        )
        .filter(col("n") > 1)
        .select("bucket", "first", explode_salt_mask("salts").alias("salt"))
    )
    bucket_entries = bucket_entries.join(
        shared_buckets, ["bucket", "salt"]
    ).checkpoint()

    group_assignments = (
        bucket_entries.groupBy("id")
        .agg(F.min("first").alias("home"), F.min("salt").alias("salt"))
        .join(
            originals.select("id", "text_key", "n_ngrams", "signature", "copies"), "id"
        )
    )
    n_blocks = ceil(greatest(count("*") / block_docs, F.sum("n_ngrams") / block_ngrams))
    group_block_counts = (
        group_assignments.groupBy("home")
        .agg(n_blocks.alias("n_blocks"), aggregate_salt_mask("salt").alias("salts"))
        .select("home", "n_blocks", explode_salt_mask("salts").alias("salt"))
    )
    block = xxhash64("home", pmod(xxhash64("id"), "n_blocks"))
    block_assignments = (
        group_assignments.join(group_block_counts, ["home", "salt"])
        .select(
            "id", "text_key", "n_ngrams", "signature", "copies", block.alias("block")
        )
        .checkpoint()
    )

    cross_block_buckets = (
        bucket_entries.join(block_assignments, "id")
        .groupBy("bucket")
        .agg(
            collect_set("block").alias("blocks"),
            aggregate_salt_mask("salt").alias("salts"),
        )
        .filter(size("blocks") > 1)
        .select("bucket", "blocks", explode_salt_mask("salts").alias("salt"))
    )
    cross_block_candidates = (
        bucket_entries.join(cross_block_buckets, ["bucket", "salt"])
        .select("id", explode("blocks").alias("partner"))
        .distinct()
        .join(block_assignments, "id")
        .filter(col("partner") != col("block"))
        .transform(with_tile)
        .select("id", "n_ngrams", "signature", "partner", "low", "high")
    )
    partner_blocks = (
        cross_block_candidates.groupBy("low", "high")
        .applyInArrow(
            lambda tile: filter_tile_candidates(tile, threshold, agreement),
            "id long, partner long",
        )
        .groupBy("id")
        .agg(collect_list("partner").alias("others"))
    )
    partners = array_append(coalesce("others", array()), col("block"))
    return block_assignments.join(partner_blocks, "id", "left").select(
        "id", "text_key", "copies", "block", partners.alias("partners")
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_docs: int = 1024,
    block_ngrams: int = 1_000_000,
) -> DataFrame:
    """Link documents whose ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_links`` (the number of directly linked documents),
    ``class_id`` (the lowest id in its connected component) and ``kept`` (true for the document with
    that id). Pairs below the threshold are never linked. A pair exactly at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability.

    The full text is lower-cased and split on whitespace. A text of fewer than ``n`` words is a
    single shingle. Null or blank texts have no links. Rows are deduplicated by id, keeping the text
    with the highest hash, and rows with a null id are dropped. Empty input returns an empty
    DataFrame. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lsh_shape = choose_bands(threshold, recall, max_hashes)
    multipliers = (
        np.random.default_rng(0).integers(0, 1 << 32, lsh_shape, np.uint32) | 1
    )
    min_matches = min_signature_matches(threshold, recall, *lsh_shape)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            sets = ngram_sets(batch["text"], n)
            content_hashes = [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in sets
            ]
            minhashes = [min_hashes(s, multipliers) if len(s) else None for s in sets]
            buckets = [None if mh is None else band_hashes(mh) for mh in minhashes]
            signatures = [
                None if mh is None else mh.astype(np.uint8).tobytes()
                for mh in minhashes
            ]
            yield (
                batch.drop_columns("text")
                .append_column("content", pa.array(content_hashes, pa.binary()))
                .append_column("n_ngrams", pa.array(map(len, sets), pa.int64()))
                .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
                .append_column("signature", pa.array(signatures, pa.binary()))
            )

    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    dedup_window = Window.partitionBy("id").orderBy(desc("text_key"))
    sketches = (
        texts.withColumn("text_key", xxhash64("text"))
        .mapInArrow(compute_sketches, SKETCH_SCHEMA)
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .withColumn("salt", compute_salt("id"))
        .checkpoint()
    )
    sketch_struct = struct("id", "text_key", "n_ngrams", "buckets", "signature")
    unique_sketches = (
        sketches.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(
            min_by(sketch_struct, "id").alias("first"),
            count("*").alias("copies"),
            aggregate_salt_mask("salt").alias("salts"),
        )
        .select("content", "first.*", "copies", "salts")
        .checkpoint()
    )

    link_stats = (
        plan_tiles(unique_sketches, threshold, min_matches, block_docs, block_ngrams)
        .join(texts, "id")
        .filter(xxhash64("text") == col("text_key"))
        .dropDuplicates(["id"])
        .select("id", "copies", "text", "block", explode("partners").alias("partner"))
        .transform(with_tile)
        .groupBy("low", "high")
        .applyInArrow(lambda tile: link_tile(tile, n, threshold), LINK_STATS_SCHEMA)
    )
    return assign_duplicate_clusters(sketches, unique_sketches, link_stats).select(
        col("id").alias("doc_id"),
        col("lowest").alias("class_id"),
        "n_links",
        (col("id") == col("lowest")).alias("kept"),
    )


def near_duplicate_documents(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return the near-duplicate cluster and link count for every document."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    return jaccard_join(docs, threshold)
