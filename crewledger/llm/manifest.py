"""Build a Merkle manifest of a corpus: a single root hash plus an inclusion proof per document.

Each source has its own Merkle tree, whose leaves are its documents sorted by id. The roots of these
trees, the *subroots*, are the leaves of a top-level tree, sorted by source. Each group of ``arity``
consecutive nodes is hashed into one parent node, level by level, until a single node remains.

Only every ``stride``-th level is persisted. The nodes below a persisted node form an aligned
subtree of bounded size that fits in one row. The build hashes each subtree and keeps only its root.
Proof generation runs top-down: it recomputes each subtree's internal nodes from the persisted level
below, prepends each descendant's siblings to the subtree root's proof, and drops the internal
nodes. Complete proofs are therefore never shuffled, and no task has to hold an entire source::

    <folder>/documents/0.parquet, 1.parquet, ...    persisted levels of the per-source trees
    <folder>/sources/0.parquet, ...                 persisted levels of the top-level tree
    <folder>/summary.parquet                        root hash and tree parameters, written last
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from crewledger.functions.salting import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)
from crewledger.functions.sequences import add_row_numbers
from crewledger.sources.versions import new_scratch_dir

LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# Columns of a persisted node: tree id, position in its level, node count of that level, and hash.
NODE_COLUMNS = ["tree", "position", "width", "node"]

# One step per level, holding the concatenated hashes of the node's left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_hash() -> Column:
    """Hash a document's fields, prefixing each with its byte length so boundaries are unambiguous."""
    values = [col(name).cast("string") for name in LEAF_FIELDS]
    prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in prefixed]), 256)


def concat_level_nodes(level_col: str, start: Column, length: Column | int) -> Column:
    """Concatenate ``length`` node hashes of a subtree level, from the zero-based index ``start``."""
    return array_join(F.slice(level_col, start + 1, length), "")


def rebuild_subtrees(nodes: DataFrame, arity: int, stride: int) -> DataFrame:
    """Group a persisted level into aligned subtrees and compute their levels from ``level_0`` up."""
    payload_cols = [
        name for name in nodes.columns if name not in ("tree", "position", "width")
    ]
    subtrees = (
        nodes.groupBy("tree", expr(f"position div {arity**stride}").alias("subtree"))
        .agg(
            F.max("width").alias("width"),
            sort_array(collect_list(struct("position", *payload_cols))).alias(
                "members"
            ),
        )
        .withColumn("level_0", col("members.node"))
    )
    for height in range(stride):
        child_col = f"level_{height}"
        starts = sequence(lit(0), size(child_col) - 1, lit(arity))
        hashes = transform(
            starts, lambda start: sha2(concat_level_nodes(child_col, start, arity), 256)
        )
        # A root propagates unchanged, but a single trailing node of a wider level is still hashed.
        parents = when(col("width") > arity**height, hashes).otherwise(col(child_col))
        subtrees = subtrees.withColumn(f"level_{height + 1}", parents)
    return subtrees


def write_levels(
    leaves: DataFrame, max_width: int, output_dir: str, arity: int, stride: int
) -> tuple[DataFrame, int]:
    """Write every ``stride``-th tree level. Return the roots and the number of levels written."""
    subtree_width = arity**stride
    nodes = leaves
    n_levels = 0
    while n_levels == 0 or max_width > subtree_width**n_levels:
        path = f"{output_dir}/{n_levels}.parquet"
        nodes.write.parquet(path)
        persisted = (
            nodes.sparkSession.read.schema(nodes.schema)
            .parquet(path)
            .select(NODE_COLUMNS)
        )
        nodes = rebuild_subtrees(persisted, arity, stride).select(
            "tree",
            col("subtree").alias("position"),
            expr(f"(width + {subtree_width - 1}) div {subtree_width}").alias("width"),
            get(f"level_{stride}", 0).alias("node"),
        )
        n_levels += 1
    return nodes, n_levels


def write_manifest(
    docs: DataFrame, folder: str, arity: int = 3, stride: int = 5
) -> str | None:
    """Write the manifest of ``docs`` to a new ``folder`` and return its root hash.

    Every row, including duplicates, becomes a leaf that hashes the full text. All fields are
    nullable. Sources are sorted in byte order, nulls first. Within a source, rows are sorted by id,
    nulls first, with ties broken by leaf hash. Other columns are ignored. Empty input returns
    ``None``. A larger ``stride`` persists fewer levels without affecting any hash.
    """
    if arity < 2 or stride < 1:
        raise ValueError(
            "A tree needs an arity of at least 2 and a stride of at least 1."
        )
    spark = docs.sparkSession

    # Sorting samples its input first, so materialise the hashes to avoid hashing the texts twice.
    leaf_hashes = docs.select(
        "doc_id", col("source").cast("string"), leaf_hash().alias("node")
    )
    scratch_dir = new_scratch_dir(spark)
    leaf_hashes.write.parquet(scratch_dir)
    leaf_hashes = spark.read.schema(leaf_hashes.schema).parquet(scratch_dir)

    # A tree's id is the row number of its first leaf, so trees sort in source order.
    numbered = add_row_numbers(
        leaf_hashes.orderBy("source", "doc_id", "node"), "leaf_no"
    )
    numbered = numbered.withColumns(
        {"key": struct("source"), "salt": compute_salt("leaf_no")}
    )
    trees = numbered.groupBy("key").agg(
        F.min("leaf_no").alias("tree"),
        count("*").alias("width"),
        aggregate_salt_mask("salt").alias("salts"),
    )
    trees = trees.checkpoint()
    n_sources, max_width = trees.agg(count("*"), zeroifnull(F.max("width"))).first()
    leaves = (
        numbered.join(
            trees.withColumn("salt", explode_salt_mask("salts")), ["key", "salt"]
        )
        .withColumn("position", col("leaf_no") - col("tree"))
        .select(*NODE_COLUMNS, "doc_id", "source")
    )
    subroots, document_levels = write_levels(
        leaves, max_width, f"{folder}/documents", arity, stride
    )

    subroots = subroots.select(col("tree").alias("source_tree"), "node").checkpoint()
    subroots = add_row_numbers(
        subroots.orderBy("source_tree"), "position", after=-1
    ).withColumns({"tree": lit(0).cast("long"), "width": lit(n_sources).cast("long")})
    roots, source_levels = write_levels(
        subroots, n_sources, f"{folder}/sources", arity, stride
    )

    roots.agg(
        F.max("node").alias("root"),
        lit(arity).alias("arity"),
        lit(stride).alias("stride"),
        lit(document_levels).alias("document_levels"),
        lit(source_levels).alias("source_levels"),
    ).write.parquet(f"{folder}/summary.parquet")
    return spark.read.parquet(f"{folder}/summary.parquet").first().root


def extend_proofs_to_leaves(
    levels: list[DataFrame], roots: DataFrame, arity: int, stride: int
) -> DataFrame:
    """Extend each root's ``proof`` down through the persisted levels to the leaves."""

    def add_proof_steps(member: Column, member_index: Column) -> Column:
        steps = []
        for height in range(stride):
            node_index = floor(member_index / arity**height).cast("int")
            n_left = node_index % arity
            step = struct(
                concat_level_nodes(
                    f"level_{height}", node_index - n_left, n_left
                ).alias("left"),
                concat_level_nodes(
                    f"level_{height}", node_index + 1, arity - 1 - n_left
                ).alias("right"),
            )
            steps.append(when(col("width") > arity**height, step))
        return member.withField("steps", array_compact(array(steps)))

    inherited_cols = [name for name in roots.columns if name != "tree"]
    proofs = roots.withColumn("position", lit(0).cast("long"))
    for nodes in reversed(levels):
        parent_proofs = proofs.select(
            "tree", col("position").alias("subtree"), *inherited_cols
        )
        proofs = (
            rebuild_subtrees(nodes, arity, stride)
            .join(parent_proofs, ["tree", "subtree"])
            .select(
                "tree", *inherited_cols, inline(transform("members", add_proof_steps))
            )
            .withColumn("proof", concat("steps", "proof"))
            .drop("steps")
        )
    return proofs


def extract_proofs(
    spark: SparkSession, folder: str, claims: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    ``claims`` holds (``doc_id``, ``leaf``) pairs to verify. They are joined to the leaves before
    the proofs are built and add a ``claimed_leaf`` column: the leaf's own hash if it appears in
    ``claims``, otherwise the lowest hash claimed for its id, otherwise null.
    """
    summary = spark.read.parquet(f"{folder}/summary.parquet").first()
    tree_params = summary.arity, summary.stride
    source_levels, document_levels = (
        [
            spark.read.parquet(f"{folder}/{name}/{level}.parquet")
            for level in range(n_levels)
        ]
        for name, n_levels in [
            ("sources", summary.source_levels),
            ("documents", summary.document_levels),
        ]
    )

    if claims is not None:
        # Either join key may be skewed; the rebalance hints let AQE split the skewed partitions.
        claimed_hashes = (
            claims.select(col("leaf").alias("intact")).distinct().hint("rebalance")
        )
        claims_by_id = claims.groupBy(struct("doc_id").alias("key")).agg(
            F.min("leaf").alias("lowest")
        )
        document_levels[0] = (
            document_levels[0]
            .join(claimed_hashes, col("node") == col("intact"), "left")
            .join(
                claims_by_id.hint("rebalance"), struct("doc_id") == col("key"), "left"
            )
            .withColumn("claimed_leaf", coalesce("intact", "lowest"))
            .drop("intact", "key", "lowest")
        )

    root = spark.range(1).select(
        col("id").alias("tree"), array().cast(PROOF_TYPE).alias("proof")
    )
    subroots = extend_proofs_to_leaves(source_levels, root, *tree_params).select(
        col("source_tree").alias("tree"), col("node").alias("subroot"), "proof"
    )
    return extend_proofs_to_leaves(document_levels, subroots, *tree_params).select(
        "doc_id",
        "source",
        col("node").alias("leaf"),
        "subroot",
        lit(summary.root).cast("string").alias("root"),
        "proof",
        *([] if claims is None else ["claimed_leaf"]),
    )


def compute_root_from_proof(leaf_col: str, proof_col: str = "proof") -> Column:
    """Recompute the Merkle root using only a leaf hash and its inclusion proof."""
    return aggregate(
        proof_col,
        leaf_col,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof_col: str = "proof") -> Column:
    """Hash all siblings in a proof, ordered from leaf to root and from left to right."""
    siblings = transform(proof_col, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def audit_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Verify a copy of a corpus against the manifest in ``folder``, returning one row per leaf.

    Adds two columns to the proofs: ``folded_root``, the root recomputed from the document in
    ``docs``, and ``verified``, true if it matches the manifest root. A document missing from
    ``docs`` has a null ``folded_root`` and fails verification. Documents not in the manifest are
    ignored, as are other columns.
    """
    # Both lookups read the claims, so materialise the hashes to avoid hashing the texts twice.
    claims = docs.select("doc_id", leaf_hash().alias("leaf"))
    scratch_dir = new_scratch_dir(docs.sparkSession)
    claims.write.parquet(scratch_dir)
    claims = docs.sparkSession.read.schema(claims.schema).parquet(scratch_dir)

    return (
        extract_proofs(docs.sparkSession, folder, claims)
        .withColumn("folded_root", compute_root_from_proof("claimed_leaf"))
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
        .drop("claimed_leaf")
    )


def prove_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the manifest of all documents to ``output_dir`` and return their inclusion proofs."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    output_dir = output_dir or new_scratch_dir(spark)

    write_manifest(docs, output_dir)

    return extract_proofs(spark, output_dir)
