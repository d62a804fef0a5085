"""Token files: a corpus's token ids in document order, compressed with static rANS (Duda, 2013).

Token files are stored as two Parquet tables, so that Spark handles commits and input splits:

``blocks``
    One row per block of whole documents. ``words`` is the output of ``lanes`` interleaved coders;
    token ``i`` belongs to lane ``i % lanes``. ``frequencies`` is a frequency table shared with
    adjacent blocks, which Parquet's dictionary encoding stores once. ``checkpoints`` holds the
    offset into ``words`` and every lane's state at evenly spaced tokens, so the segments between
    them decode in parallel. ``crc32`` is the checksum of the ids. Blocks decode independently.
``shards``
    One row per range of document ids, with its global token offset.

All numbers inside binary columns are little-endian.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from crewledger.llm.batches import (
    TOKEN_IDS,
    WordCache,
    slice_by_size,
    slice_text_batches,
)
from crewledger.sources.versions import new_scratch_dir

# Frequencies sum to 2**PRECISION_BITS. States lie in [2**31, 2**63) and renormalise by 32 bits.
PRECISION_BITS = 20
STATE_LOWER_BOUND = 1 << 31
NUM_SEGMENTS = 4
MAX_LANES = 512

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "lanes": pa.int32(),
        "checkpoints": pa.binary(),
        "words": pa.binary(),
        "crc32": pa.int64(),
    }
)


def frequency_table(tokens: np.ndarray) -> np.ndarray:
    """Scale token counts to sum to ``2**PRECISION_BITS``, giving each used id at least one slot."""
    counts = np.bincount(tokens)
    free_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
    if free_slots < 0:
        raise ValueError(
            f"A frequency table holds at most {1 << PRECISION_BITS} different ids."
        )
    frequencies = counts * free_slots // len(tokens) + (counts > 0)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


def encode_block(tokens: np.ndarray, frequencies: np.ndarray) -> dict:
    """Encode token ids with rANS, in reverse so that they decode in their original order."""
    lanes = min(MAX_LANES, 1 + len(tokens) // 2048)
    # Pad to equal-length segments with the most frequent id, which costs the fewest bits.
    padding = np.full(-len(tokens) % (NUM_SEGMENTS * lanes), frequencies.argmax())
    segments = np.append(tokens, padding).reshape(NUM_SEGMENTS, -1, lanes)
    cumulative_freqs = np.cumsum(frequencies) - frequencies

    states = np.full(lanes, STATE_LOWER_BOUND, np.int64)
    checkpoints = np.empty((NUM_SEGMENTS, 1 + lanes), "<i8")
    emitted_words, n_emitted = [], 0
    for segment in reversed(range(NUM_SEGMENTS)):
        for step_tokens in segments[segment, ::-1]:
            frequency = frequencies[step_tokens]
            renorm_lanes = np.flatnonzero(states >> (63 - PRECISION_BITS) >= frequency)
            emitted_words.append(states[renorm_lanes])
            n_emitted += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << PRECISION_BITS) + remainder + cumulative_freqs[step_tokens]
            )
        checkpoints[segment] = np.append(n_emitted, states)
    checkpoints[:, 0] = n_emitted - checkpoints[:, 0]

    return {
        "n_tokens": len(tokens),
        "lanes": lanes,
        "checkpoints": checkpoints.tobytes(),
        "words": np.concatenate(emitted_words[::-1]).astype("<u4").tobytes(),
        "crc32": zlib.crc32(tokens.astype("<u4")),
    }


def decode_block(block: dict, frequencies: np.ndarray) -> np.ndarray:
    """Decode all lanes of all segments in lockstep and verify the ids against the checksum."""
    checkpoints = np.frombuffer(block["checkpoints"], "<i8").reshape(
        -1, 1 + block["lanes"]
    )
    last_read_offsets = checkpoints[:, :1] - 1
    states = checkpoints[:, 1:]
    words = np.append(np.frombuffer(block["words"], "<u4"), 0)
    cumulative_freqs = np.cumsum(frequencies) - frequencies
    slot_to_token = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)

    n_steps = -(-block["n_tokens"] // states.size)
    segments = np.empty((len(states), n_steps, block["lanes"]), "<u4")
    for step in range(n_steps):
        slots = states & ((1 << PRECISION_BITS) - 1)
        segments[:, step] = token = slot_to_token[slots].astype(np.intp)
        states = (
            frequencies[token] * (states >> PRECISION_BITS)
            + slots
            - cumulative_freqs[token]
        )
        needs_renorm = states < STATE_LOWER_BOUND
        offsets = last_read_offsets + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, (states << 32) | words.take(offsets, mode="clip"), states
        )
        last_read_offsets = offsets[:, -1:]

    tokens = segments.ravel()[: block["n_tokens"]]
    if zlib.crc32(tokens) != block["crc32"]:
        raise ValueError("A block of tokens does not match its checksum.")
    return tokens


def tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    worker_cache: dict,
    table_tokens: int,
) -> Iterator[pa.Table]:
    """Replace ``text`` with ``ids`` and rebatch rows into tables of about ``table_tokens`` ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: pa.Array) -> pa.Array:
        ids, lengths = [], [[0]]
        for start in range(0, len(words), 256):
            chunk = words[start : start + 256].to_pylist()
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        offsets = np.cumsum(np.concatenate(lengths))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    # If the tokenizer drops whitespace, a word's ids don't depend on context and can be cached.
    probe = "One two,  three\n\tfour. "
    can_cache_words = encode(probe) == list(
        chain.from_iterable(map(encode, probe.split()))
    )
    word_cache = worker_cache.setdefault("words", WordCache(encode_words))

    buffer, buffered_tokens = [], 0
    for batch in slice_text_batches(batches, 4 << 20):
        texts = batch["text"].fill_null("")
        if can_cache_words:
            ids = word_cache.encode(pc.ascii_split_whitespace(texts))
        else:
            ids = pa.array(map(encode, texts.to_pylist()), TOKEN_IDS)
        buffer.append(batch.drop_columns("text").append_column("ids", ids))
        buffered_tokens += len(ids.values) + len(ids)
        if buffered_tokens >= table_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 20,
    table_tokens: int = 1 << 22,
) -> None:
    """Tokenize ``text``, append ``end_id`` to each document, and write the ids to a new ``path``.

    Documents are sorted by ``doc_id``, nulls first, with ties broken by text; duplicate rows are
    preserved. A null or empty text produces only ``end_id``. A text longer than ``block_tokens``
    produces an oversized block. Empty input produces files with no blocks. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    # Python workers reuse their copy of a broadcast, so the word cache persists across tasks.
    worker_cache = spark.sparkContext.broadcast({})

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for table in tokenize(
            batches, tokenizer_json.value, worker_cache.value, table_tokens
        ):
            lengths = pc.list_value_length(table["ids"]).to_numpy()
            tokens = np.insert(
                pc.list_flatten(table["ids"]).to_numpy(), lengths.cumsum(), end_id
            )
            lengths = lengths + 1
            starts = np.append(0, lengths.cumsum())
            frequencies = frequency_table(tokens)
            compressed_frequencies = zlib.compress(frequencies.astype("<u4"))
            for rows in slice_by_size(lengths, block_tokens):
                block = encode_block(
                    tokens[starts[rows.start] : starts[rows.stop]], frequencies
                )
                block.update(
                    shard=table["shard"][0].as_py(),
                    offset=offset,
                    doc_ids=table["doc_id"][rows].to_pylist(),
                    doc_lengths=lengths[rows].tolist(),
                    frequencies=compressed_frequencies,
                )
                offset += block["n_tokens"]
                yield pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)

    (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_shard, from_arrow_schema(BLOCK_SCHEMA))
        # Rows are about 1 MB each, so the writer must check its buffer size after every row.
        .write.option("parquet.page.size.row.check.min", 1)
        .option("parquet.block.size", 32 << 20)
        .parquet(f"{path}/blocks")
    )

    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "shard_start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
        )
        .write.parquet(f"{path}/shards")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds unsigned 32-bit integers,
    readable with ``numpy.frombuffer(ids, "<u4")``. A corrupt block fails the read.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                [block] = batch.slice(row_index, 1).to_pylist()
                frequencies = np.frombuffer(
                    zlib.decompress(block["frequencies"]), "<u4"
                )
                tokens = decode_block(block, frequencies.astype(np.int64))
                lengths = np.array(block["doc_lengths"])
                starts = lengths.cumsum() - lengths
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": block["shard_start"] + block["offset"] + starts,
                        "n_tokens": lengths,
                        "ids": [ids.tobytes() for ids in np.split(tokens, starts[1:])],
                    }
                )

    return blocks.join(shards, "shard").mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def export_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as token files, then read back each one's offset, length and checksum."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    output_dir = output_dir or new_scratch_dir(spark)
    if tokenizer_path is None:
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    write_token_files(docs, output_dir, tokenizer_path, end_id)

    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
