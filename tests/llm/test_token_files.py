import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewledger.llm import token_files
from crewledger.llm.batches import TOKEN_IDS, WordCache


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 7, 65_535, 65_536, 250_000]), min_size=1, max_size=60
    )
)
def test_blocks_round_trip(token_ids):
    tokens = np.array(token_ids)
    frequencies = token_files.frequency_table(tokens)

    block = token_files.encode_block(tokens, frequencies)

    assert token_files.decode_block(block, frequencies).tolist() == token_ids


def test_block_size_is_near_entropy_bound_and_checksum_detects_corruption():
    tokens = np.random.default_rng(1).zipf(1.2, 1_000_001) % 49_408
    frequencies = token_files.frequency_table(tokens)
    counts = np.unique(tokens, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(tokens))).sum() / 8

    block = token_files.encode_block(tokens, frequencies)

    assert len(block["words"]) + len(block["checkpoints"]) < 1.03 * entropy_bytes
    assert (token_files.decode_block(block, frequencies) == tokens).all()
    # Flip one bit to simulate corruption.
    corrupted = bytearray(block["words"])
    corrupted[5000] ^= 4
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_block(block | {"words": bytes(corrupted)}, frequencies)


def test_full_word_cache_does_not_affect_encoding():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words.to_pylist()], TOKEN_IDS)

    texts = pa.array([["x"], ["ab", "c", "ab"], [], ["c", ""]])[1:]
    for cache in (WordCache(encode_as_bytes), WordCache(encode_as_bytes, max_bytes=1)):
        for _ in range(2):
            assert cache.encode(texts).to_pylist() == [list(b"abcab"), [], list(b"c")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(spark, set_conf, tmp_path, name):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    set_conf({"spark.sql.shuffle.partitions": "3"})
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, " \n "),
        (3, "ΟΔΟΣ Σ e\u0301 \u0301x İ\xa0b\x1cc 世界 <|endoftext|> it 's 12.5"),
        (4, "repeated row"),
        (4, "repeated row"),
        (4, "same id"),
        (5, "a long text, " * 5000),
        *((doc_id, f"Document number {doc_id}.") for doc_id in range(10, 300)),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "x", "y") for row in reversed(rows)],
        "doc_id long, text string, shard string, ids string",
    ).coalesce(2)
    path = str(tmp_path / "tokens")

    token_files.write_token_files(
        docs_df, path, tokenizer_path(name), end_id=2, block_tokens=200
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    actual = token_files.read_token_files(spark, path).collect()
    assert sorted(actual, key=lambda row: row.start) == expected
    assert spark.read.parquet(f"{path}/shards").count() == 3


def test_empty_table(spark, tmp_path):
    docs_df = spark.createDataFrame([], "doc_id long, text string")
    path = str(tmp_path / "tokens")

    token_files.write_token_files(
        docs_df, path, tokenizer_path("word_bpe_49k.json"), end_id=2
    )

    assert token_files.read_token_files(spark, path).collect() == []


def test_sample_corpus_export_matches_reference_tokenizer(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc in sorted(spark.read.parquet(f"{input_dir}/documents.parquet").collect()):
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)

    assert sorted(token_files.export_tokens(spark, input_dir).collect()) == expected
