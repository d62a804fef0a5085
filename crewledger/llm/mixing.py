"""Temperature mixing: resample a corpus to flatten its distribution over sources.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the original distribution and 0 makes it uniform. The sampling plan is computed without the text
column and has one row per source, so the texts are only scanned. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from crewledger.sources.versions import ensure_checkpoint_dir

# Broadcast the plan for up to this many sources (64 bytes each); above that, use a shuffle join.
BROADCAST_SOURCES = 200_000


def choose_exponent(
    size_counts: dict[int, int],
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Binary search for the highest exponent in [0, 1] whose weights have ``target_entropy`` bits.

    ``size_counts`` maps a token count to the number of sources of that size. Both the entropy and
    the smallest source's epoch count decrease as the exponent increases, so if the target would
    need more than ``max_epochs`` epochs of that source, the search converges on that limit instead.
    The default target is 75% of the way from the original entropy to that of uniform weights.
    """

    def compute_weights(exponent: float) -> dict[int, float]:
        total = sum(
            n_sources * size**exponent for size, n_sources in size_counts.items()
        )
        return {size: size**exponent / total for size in size_counts}

    def compute_entropy(exponent: float) -> float:
        return -sum(
            size_counts[size] * w * math.log2(w)
            for size, w in compute_weights(exponent).items()
        )

    def should_increase(exponent: float) -> bool:
        epochs = budget * compute_weights(exponent)[min(size_counts)] / min(size_counts)
        return compute_entropy(exponent) >= target_entropy or epochs > max_epochs

    if target_entropy is None:
        target_entropy = 0.25 * compute_entropy(1) + 0.75 * compute_entropy(0)
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (mid, high) if should_increase(mid) else (low, mid)
    return high


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its weighted share of ``budget``.

    ``budget`` is a token count. It defaults to the corpus size and is capped at ``max_epochs``
    times that size. ``tokens`` gives a document's token count and defaults to its word count.

    A source's documents are hashed into blocks, and each epoch orders the blocks by a new
    permutation. Sampling continues across epochs until the next document would exceed the source's
    quota, so the shortfall is less than one document. The result has one row per document and
    epoch, with ``n_tokens``, the source's ``weight``, ``epoch``, ``block`` and ``position``.
    Sorting by ``position`` (0 to 1) interleaves the blocks of all sources in proportion to their
    weights. The result is deterministic given the input rows and ``seed``.

    Null is treated as a regular source, and sources of equal size get equal weights. Null or empty
    texts count as zero tokens and appear only in full epochs; sources with no tokens are dropped.
    Documents are never truncated. Duplicate rows all count, and are kept or dropped together. Empty
    input returns an empty DataFrame. Other columns pass through, but any that share a name with an
    output column are overwritten.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    if tokens is None:
        tokens = regexp_count("text", lit(r"\S+"))
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        xxhash64("source").alias("source_key"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    doc_sizes = keyed_docs.drop("doc").checkpoint()
    source_stats = (
        doc_sizes.groupBy("source_key")
        # Use sqrt(n) blocks so that block count and block size both stay small for large sources.
        .agg(F.sum("n_tokens").alias("size"), ceil(sqrt(count("*"))).alias("blocks"))
        .filter(col("size") > 0)
        .checkpoint()
    )

    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct source sizes.
    size_counts = dict(sorted(source_stats.groupBy("size").count().collect()))
    total_tokens = sum(size * n_sources for size, n_sources in size_counts.items())
    budget = min(
        total_tokens if budget is None else budget,
        math.floor(max_epochs * total_tokens),
    )
    exponent = (
        choose_exponent(size_counts, budget, target_entropy, max_epochs)
        if size_counts
        else 1.0
    )
    normaliser = sum(
        n_sources * size**exponent for size, n_sources in size_counts.items()
    )
    join_hint = (
        "broadcast" if sum(size_counts.values()) <= BROADCAST_SOURCES else "rebalance"
    )

    quota = F.round(col("weight") * budget).cast("long")
    quotas = (
        source_stats.withColumn("weight", F.pow("size", lit(exponent)) / normaliser)
        .withColumn("room", quota % col("size"))
        .withColumn("last_epoch", ((quota - col("room")) / col("size")).cast("int"))
    )

    block = pmod("draw", "blocks")

    def compute_block_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(seed), "source_key", epoch_col, block)

    def find_quota_cutoff(df: DataFrame, order_col: str, *extra_cols: str) -> DataFrame:
        """Find each source's first ``order_col`` value over quota, and the quota left before it."""
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("source_key").orderBy(order_col)
        )
        return (
            df.groupBy("source_key", "room", order_col, *extra_cols)
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("room", col("room") - running_total + col("n_tokens"))
            .filter((col("room") >= 0) & (col("room") < col("n_tokens")))
            .drop("n_tokens")
        )

    # The last epoch is partial: find the cutoff block, then the cutoff document within it.
    last_epoch_docs = doc_sizes.join(quotas.hint(join_hint), "source_key").withColumn(
        "last_block", compute_block_sort_key("last_epoch")
    )
    last_blocks = find_quota_cutoff(last_epoch_docs, "last_block")
    last_block_docs = last_epoch_docs.drop("room").join(
        last_blocks.hint(join_hint), ["source_key", "last_block"]
    )
    sampling_plan = (
        find_quota_cutoff(last_block_docs, "draw", "last_block")
        .select("source_key", "last_block", col("draw").alias("first_left_out"))
        .join(quotas, "source_key")
        .checkpoint()
    )

    sort_key = compute_block_sort_key("epoch")
    before_cutoff = (sort_key < col("last_block")) | (
        (sort_key == col("last_block")) & (col("draw") < col("first_left_out"))
    )
    within_quota = (col("epoch") < col("last_epoch")) | (
        before_cutoff & (col("n_tokens") > 0)
    )
    # Scaling the 64-bit hash to [0, 1] gives the block's relative position within its epoch.
    position = try_divide(
        col("epoch") + sort_key / 2.0**64 + 0.5,
        col("last_epoch") + col("last_block") / 2.0**64 + 0.5,
    )
    output_struct = (
        col("doc")
        .withField("n_tokens", col("n_tokens"))
        .withField("weight", col("weight"))
        .withField("epoch", col("epoch"))
        .withField("block", block)
        .withField("position", position)
    )
    return (
        keyed_docs.join(sampling_plan.hint(join_hint), "source_key")
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .filter(within_quota)
        .select(output_struct.alias("doc"))
        .select("doc.*")
    )


def temperature_mix(
    spark: SparkSession,
    input_dir: str,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Resample all documents to flatten source weights; return one row per document and epoch."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    return mix_sources(docs, budget, target_entropy, max_epochs)
