import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from crewledger.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, arity):
    """Build a full Merkle tree and return its root and each leaf's inclusion proof."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // span
            start = node_idx - node_idx % arity
            proof.append(
                (
                    "".join(nodes[start:node_idx]),
                    "".join(nodes[node_idx + 1 : start + arity]),
                )
            )
        nodes = [sha256(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        span *= arity
    return nodes[0], proofs


def reference_proofs(rows, arity=3):
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    source_leaves = [
        sorted(
            (row[0] is not None, row[0], hash_leaf(row))
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    trees = [
        build_merkle_tree([leaf for *_, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return Counter(
        (doc_id, source, leaf, subroot, root, (*proof, *source_proof))
        for source, leaves, (subroot, proofs), source_proof in zip(
            sources, source_leaves, trees, source_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    )


def collect_proof_counts(proofs_df):
    return Counter(
        (*row[:5], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.mark.parametrize("arity, stride", [(3, 5), (3, 2), (2, 3)])
def test_proofs_match_reference_for_edge_case_rows(
    spark, set_conf, tmp_path, arity, stride
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sizes = {None: 4, "": 1, "Z": 2, "a": 9, "b": 10, "é": 82, "￿": 3, "😀": 244}
    sizes |= {f"small {n}": 1 for n in range(3)}
    rows = [
        (7 * n - 20, source, "en", n, f"é{n}")
        for source in sizes
        for n in range(sizes[source])
    ]
    rows += [
        (None, "a", None, None, None),
        (None, "a", "-", 0, ""),
        (1, "b", "en", 1, "x" * 10**6),
    ]
    rows += [(1, "Z", "en", 5, "twice")] * 2
    conflicting_cols = dict.fromkeys(
        ["node", "tree", "position", "salt", "key", "leaf"], lit("x")
    )
    docs_df = spark.createDataFrame(rows[::-1], SCHEMA).withColumns(conflicting_cols)

    root = manifest.write_manifest(docs_df, str(tmp_path), arity, stride)

    proofs_df = manifest.extract_proofs(spark, str(tmp_path))
    assert collect_proof_counts(proofs_df) == reference_proofs(rows, arity)
    assert proofs_df.select(
        manifest.compute_root_from_proof("leaf")
    ).distinct().collect() == [(root,)]


def test_sample_corpus_manifest_stores_only_every_fifth_level(
    spark, data_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    # Skew the data so that the null source has two thirds of the rows.
    docs_df = docs_df.withColumn("source", when(col("doc_id") % 3 == 0, col("source")))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    proofs_df = manifest.prove_documents(spark, str(tmp_path), f"{tmp_path}/manifest")

    rows = docs_df.select(manifest.LEAF_FIELDS).collect()
    assert collect_proof_counts(proofs_df) == reference_proofs(rows)
    level_paths = sorted(tmp_path.glob("manifest/documents/*.parquet"))
    n_subtrees = sum(
        -(-size // 3**5) for size in Counter(row.source for row in rows).values()
    )
    assert [spark.read.parquet(str(path)).count() for path in level_paths] == [
        len(rows),
        n_subtrees,
    ]


def test_audit_detects_modified_and_missing_documents(spark, tmp_path):
    rows = [(n, "web", "en", 4, f"text {n}") for n in [None, *range(8)]]
    rows.append((7, "web", "en", 5, "the same id"))
    manifest.write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    # Deliberately change one text and one source, delete one row and insert another.
    modified_rows = [
        rows[0],
        (0, "web", "en", 4, "text 9"),
        (1, "news", *rows[2][2:]),
        *rows[4:],
    ]
    modified_rows.append((99, "web", "en", 3, "new"))

    audit_df = manifest.audit_documents(
        spark.createDataFrame(modified_rows, SCHEMA), str(tmp_path)
    )

    audit_rows = audit_df.withColumn("digest", manifest.proof_digest()).collect()
    failed_roots = {
        row.doc_id: row.folded_root for row in audit_rows if not row.verified
    }
    assert (
        len(audit_rows) == len(rows)
        and set(failed_roots) == {0, 1, 2}
        and failed_roots[2] is None
    )
    [failed_row] = [row for row in audit_rows if row.doc_id == 0]
    node = hash_leaf(modified_rows[1])
    for left, right in failed_row.proof:
        node = sha256(left, node, right)
    assert failed_roots[0] == node != failed_row.root
    assert failed_row.digest == sha256(
        *(siblings for step in failed_row.proof for siblings in step)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_root_is_none_for_empty_table_and_leaf_hash_for_single_row(
    spark, tmp_path, rows
):
    docs_df = spark.createDataFrame(rows, SCHEMA)

    root = manifest.write_manifest(docs_df, str(tmp_path))

    audit_df = manifest.audit_documents(docs_df, str(tmp_path)).select(
        "root", "proof", "verified"
    )
    assert root == (hash_leaf(rows[0]) if rows else None)
    assert audit_df.collect() == [(root, [], True)] * len(rows)
