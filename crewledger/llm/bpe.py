"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

No shuffle is required, and only the vocabulary is broadcast. Each task loads it into an in-memory
DuckDB database and processes its rows in chunks of bounded size.
"""

import base64
import heapq
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from crewledger.llm.batches import WordCache, slice_by_size, slice_text_batches

Batches = Iterator[pa.RecordBatch]

TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
DECODED_FIELD = StructField("decoded", BinaryType())

# GPT-2 pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive CTE scans all of a word's tokens for every merge, which is quadratic in word
# length. Words longer than this many bytes use ``merge_long_word``, which gives the same result.
LONG_WORD_THRESHOLD = 256

# Each row holds one token of a word, its position and the next token. Each iteration merges every
# word's leftmost lowest-rank pair: the left row is dropped, the right row becomes the merged token,
# and the preceding row's ``following`` is updated. A word with no mergeable pairs left is emitted
# once more with ``done`` set. A token's id is its rank.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM word_bytes
    UNION ALL
    SELECT
        t.word,
        CASE WHEN t.position > best.position THEN t.position - 1 ELSE t.position END,
        CASE WHEN t.position = best.position + 1 THEN best.rank ELSE t.token END,
        CASE WHEN t.position = best.position - 1 THEN best.rank ELSE t.following END,
        best.word IS NULL
    FROM tokens AS t
    LEFT JOIN (
        SELECT
            word,
            min(rank) AS rank,
            arg_min(position, (rank::BIGINT << 32) + position) AS position
        FROM tokens JOIN merges USING (token, following)
        WHERE NOT done
        GROUP BY word
    ) AS best ON t.word = best.word
    WHERE NOT t.done AND t.position IS DISTINCT FROM best.position
)
SELECT word, token FROM tokens WHERE done ORDER BY word, position
"""

# DuckDB's string_agg supports text but not binary, so token bytes are hex-encoded.
CONCATENATE_TOKENS_SQL = """
SELECT
    row,
    CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END
        AS decoded
FROM row_tokens LEFT JOIN vocabulary USING (token)
GROUP BY row
"""


def read_ranks(path: str | None) -> dict[bytes, int]:
    """Read a tiktoken rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word with a min-heap of pairs, using the same rule as ``MERGE_PAIRS_SQL``."""
    # Tokens are indexed by start offset. An end of -1 marks a token merged into its predecessor.
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    pair_heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(word):
            rank = ranks.get(word[start : ends[middle]])
            if rank is not None:
                heapq.heappush(pair_heap, (rank, start, middle, ends[middle]))

    for start in range(len(word)):
        push_pair(start)
    while pair_heap:
        _, start, middle, end = heapq.heappop(pair_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end > 0]


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    rows = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(rows, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), names=["token", "following", "rank"])


def encode_batches(
    batches: Batches, ranks: dict[bytes, int], merges: pa.Table, pattern: str
) -> Batches:
    """Replace ``text`` with ``token_ids`` in each batch of a partition."""
    byte_token_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    vocab_tokens = pa.array(list(ranks), pa.binary())
    vocab_ids = np.fromiter(ranks.values(), np.int32)
    conn = duckdb.connect(config={"threads": 1})
    conn.from_arrow(merges).create("merges")

    def encode_words(words: pa.Array) -> pa.Array:
        words = words.cast(pa.binary())
        lengths = pc.binary_length(words).to_numpy()
        vocab_idx = pc.index_in(words, vocab_tokens).fill_null(-1).to_numpy()

        # As in tiktoken, words already in the vocabulary skip merging.
        word_ids = [np.flatnonzero(vocab_idx >= 0)]
        tokens = [vocab_ids[vocab_idx[vocab_idx >= 0]]]

        to_merge = np.flatnonzero(
            (vocab_idx < 0) & (lengths <= LONG_WORD_THRESHOLD)
        ).astype(np.int32)
        for chunk in slice_by_size(lengths[to_merge], 200_000):
            chunk_word_ids = to_merge[chunk]
            chunk_bytes = b"".join(words.take(chunk_word_ids).to_pylist())
            chunk_tokens = byte_token_ids[np.frombuffer(chunk_bytes, np.uint8)]
            next_tokens = np.roll(chunk_tokens, -1)
            next_tokens[np.cumsum(lengths[chunk_word_ids]) - 1] = -1
            word_bytes = {
                "word": np.repeat(chunk_word_ids, lengths[chunk_word_ids]),
                "position": np.arange(len(chunk_tokens), dtype=np.int32),
                "token": chunk_tokens,
                "following": next_tokens,
            }
            conn.register("word_bytes", pa.table(word_bytes))
            merged = conn.sql(MERGE_PAIRS_SQL).fetchnumpy()
            word_ids.append(merged["word"])
            tokens.append(merged["token"])

        for word_id in np.flatnonzero(
            (vocab_idx < 0) & (lengths > LONG_WORD_THRESHOLD)
        ):
            tokens.append(
                np.array(merge_long_word(words[word_id].as_py(), ranks), np.int32)
            )
            word_ids.append(np.full(len(tokens[-1]), word_id))

        word_ids = np.concatenate(word_ids)
        tokens = np.concatenate(tokens)
        offsets = np.append(0, np.cumsum(np.bincount(word_ids, minlength=len(words))))
        return pa.ListArray.from_arrays(
            offsets, tokens[np.argsort(word_ids, kind="stable")]
        )

    split_words = regex.compile(pattern).findall
    cache = WordCache(encode_words)
    with conn:
        for batch in slice_text_batches(batches, 2 << 20):
            words = (split_words(text or "") for text in batch["text"].to_pylist())
            token_ids = cache.encode(pa.array(words, pa.list_(pa.string())))
            yield batch.drop_columns("text").append_column("token_ids", token_ids)


def decode_batches(batches: Batches, ranks: dict[bytes, int]) -> Batches:
    """Add a ``decoded`` column to each batch of a partition."""
    vocabulary = pa.table(
        {
            "token": pa.array(ranks.values(), pa.int32()),
            "digits": [token.hex() for token in ranks],
        }
    )
    with duckdb.connect(config={"threads": 1}) as conn:
        conn.from_arrow(vocabulary).create("vocabulary")
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for chunk in slice_by_size(lengths, 200_000):
                row_ids = np.arange(chunk.start, chunk.stop, dtype=np.int32)
                tokens = batch["token_ids"][chunk].flatten()
                row_tokens = {
                    "row": np.repeat(row_ids, lengths[chunk]),
                    "position": np.arange(len(tokens), dtype=np.int32),
                    "token": tokens,
                }
                conn.register("row_tokens", pa.table(row_tokens))
                bytes_by_row = dict(conn.sql(CONCATENATE_TOKENS_SQL).fetchall())
                decoded = pa.array(
                    [bytes_by_row.get(i, b"") for i in row_ids.tolist()], pa.binary()
                )
                yield batch[chunk].append_column("decoded", decoded)


def encode_texts(
    df: DataFrame,
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, matching tiktoken's ``encode_ordinary``.

    If ``and_decode`` is set, the same task also decodes the ids, as ``decode_tokens`` would.

    Returns one row per input row, including duplicates; empty input gives an empty DataFrame. Null
    or empty text gives an empty list, and text is never truncated. Pairs of equal rank are merged
    leftmost first. Other columns pass through, and existing output columns are overwritten.
    """
    ranks = read_ranks(ranks_path)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_table(ranks))
    )

    def encode_partition(batches: Batches) -> Batches:
        ranks, merges = broadcast_vocab.value
        encoded = encode_batches(batches, ranks, merges, pattern)
        return decode_batches(encoded, ranks) if and_decode else encoded

    new_fields = [TOKEN_IDS_FIELD, DECODED_FIELD] if and_decode else [TOKEN_IDS_FIELD]
    df = df.drop(*[field.name for field in new_fields])
    df = df.withColumn("text", col("text").cast("string"))
    return df.mapInArrow(
        encode_partition, StructType([*df.drop("text").schema, *new_fields])
    )


def decode_tokens(df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a truncated id sequence may end mid-character. Null or empty lists
    decode to empty bytes, and a list containing a null or unknown id decodes to null. Returns one
    row per input row. Other columns pass through; an existing ``decoded`` column is overwritten.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    df = df.drop("decoded")
    return df.mapInArrow(
        lambda batches: decode_batches(batches, broadcast_ranks.value),
        StructType([*df.schema, DECODED_FIELD]),
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both outputs."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text"
    )

    decoded_df = encode_texts(docs_df, ranks_path, and_decode=True)

    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
