"""Fill-in-the-middle (FIM) training data (Bavarian et al., 2022), split using a wavelet matrix.

Each text is split at two points and the middle segment is moved to the end, so that a left-to-right
model learns infilling. Splits fall between *units*: code points, words or lines. UTF-8 offers no
random access to the k-th unit, so each byte is classified by the units that start at it, and a
wavelet matrix over the classes answers rank queries in constant time. Summing the ranks of a unit's
classes gives its boundary count, and a binary search on that sum locates a split point.

One matrix is built per batch of texts, and only the split offsets are returned to the JVM. There is
no shuffle, and all random choices are hashes of the id, so task retries are deterministic.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    split_part,
    substr,
    substring,
    when,
)

from crewledger.llm.batches import slice_by_size

# The class of a byte is the largest unit that starts at it.
CONTINUATION, CHARACTER, WORD, LINE = range(4)
CLASS_BITS = 2
BOUNDARY_CLASSES = {
    "character": [CHARACTER, WORD, LINE],
    "word": [WORD, LINE],
    "line": [LINE],
}

SPLIT_POINTS_SCHEMA = (
    "n long, prefix_chars long, middle_chars long, prefix_bytes int, middle_bytes int"
)
SLICE_BYTES = 4 << 20


class Markers(NamedTuple):
    """Sentinel tokens that precede the three segments of a FIM-formatted text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class BitVector:
    """Bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.n_zeros = len(bits) - np.count_nonzero(bits)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_idx = positions >> 6
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class WaveletMatrix:
    """Wavelet matrix with one bit vector per class bit. Each level stably partitions the next."""

    def __init__(self, classes: np.ndarray):
        self.levels = {}
        for shift in reversed(range(CLASS_BITS)):
            bits = (classes >> shift & 1).astype(bool)
            self.levels[shift] = BitVector(bits)
            if shift:
                classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, byte_class: int, positions: np.ndarray) -> np.ndarray:
        """Count the bytes of ``byte_class`` before each position."""
        positions = np.append(0, positions)
        for shift, level in self.levels.items():
            n_ones = level.rank(positions)
            positions = (
                level.n_zeros + n_ones
                if byte_class >> shift & 1
                else positions - n_ones
            )
        return positions[1:] - positions[0]

    def boundaries(self, unit: str, positions: np.ndarray) -> np.ndarray:
        """Count the units that start before each position."""
        return sum(
            self.rank(byte_class, positions) for byte_class in BOUNDARY_CLASSES[unit]
        )

    def locate(
        self, unit: str, count: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each text ``low:high`` for the end offset of its first ``count`` units."""
        target_rank = self.boundaries(unit, low) + count
        while (active := low < high).any():
            mid = (low + high) // 2
            go_right = active & (self.boundaries(unit, mid + active) <= target_rank)
            low = np.where(go_right, mid + 1, low)
            high = np.where(go_right, high, mid)
        return low


def classify_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the boundary class of each UTF-8 byte. Words and lines include trailing whitespace."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    classes = (data & 0xC0 != 0x80).astype(np.uint8)
    classes[1:][is_space[:-1] & ~is_space[1:]] = WORD
    classes[1:][data[:-1] == ord("\n")] = LINE
    classes[text_starts[text_starts < len(data)]] = LINE
    return classes


def find_split_points(
    texts: pa.Array, random_values: np.ndarray, unit: str
) -> list[np.ndarray]:
    """Compute the ``SPLIT_POINTS_SCHEMA`` columns from ``random_values`` of shape (2, n_texts)."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    matrix = WaveletMatrix(classify_boundaries(data, starts))

    n_units = matrix.boundaries(unit, ends) - matrix.boundaries(unit, starts)
    units_before = np.sort(random_values % (n_units + 1), axis=0)
    offsets = [
        starts,
        *(matrix.locate(unit, count, starts, ends) for count in units_before),
    ]
    char_counts = np.diff(
        [matrix.boundaries("character", offset) for offset in offsets], axis=0
    )
    return [n_units, *char_counts, *np.diff(offsets, axis=0).astype(np.int32)]


def fill_in_middle(
    docs: DataFrame,
    unit: str = "character",
    fim_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: Markers = Markers(),
) -> DataFrame:
    """Apply the FIM transformation to ``text``, adding ``formatted`` and split metadata columns.

    ``unit`` is 'character', 'word' or 'line', and ``n`` is the unit count. ``fim_percent`` of the
    texts are split. Of those, ``spm_percent`` use the ``form`` 'spm' (suffix, prefix, middle) and
    the rest 'psm' (prefix, suffix, middle). ``prefix_chars`` and ``middle_chars`` are measured in
    code points. All other texts are 'plain': unchanged, with null lengths. Texts that are empty or
    contain a marker are always 'plain'. Null text is treated as empty, and no text is truncated.

    All random choices derive from the SHA-256 of ``<seed>:<doc_id>``, so duplicate rows are split
    identically; a null id is treated as empty. If the split points coincide, the middle is empty.
    Returns one row per input row, so empty input gives empty output. Other columns pass through,
    unless they share a name with an output column, in which case they are overwritten.
    """
    if unit not in BOUNDARY_CLASSES:
        raise ValueError(f"The unit must be one of {', '.join(BOUNDARY_CLASSES)}.")
    for (i, first), (j, second) in product(enumerate(markers), repeat=2):
        overlaps = any(
            second.startswith(first[offset:]) for offset in range(1, len(first))
        )
        if overlaps or (i != j and first in second):
            raise ValueError(
                "Markers must not overlap, or a text could not be restored."
            )

    @arrow_udf(SPLIT_POINTS_SCHEMA)
    def split_udf(
        texts: pa.Array, first_hash: pa.Array, second_hash: pa.Array
    ) -> pa.Array:
        random_values = np.stack([first_hash.to_numpy(), second_hash.to_numpy()])
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        results = [
            find_split_points(texts[rows], random_values[:, rows], unit)
            for rows in slices
        ]
        names = [column.split()[0] for column in SPLIT_POINTS_SCHEMA.split(",")]
        return pa.StructArray.from_arrays(
            [np.concatenate(parts) for parts in zip(*results)], names
        )

    text = coalesce(col("text").cast("string"), lit(""))
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    digest = sha2(concat(lit(f"{seed}:"), doc_id), 256)
    hashes = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]

    is_plain = (text == "") | (hashes[2] % 100 >= fim_percent)
    for marker in markers:
        is_plain |= text.contains(marker)
    form = (
        when(is_plain, "plain")
        .when(hashes[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )

    # ``n`` holds the whole split points struct until the final projection.
    splits = col("n")
    text_bytes = text.cast("binary")
    is_split = col("form") != "plain"
    prefix_bytes = splits["prefix_bytes"]
    middle_bytes = splits["middle_bytes"]
    prefix, suffix, middle = (
        concat(lit(marker), segment.cast("string"))
        for marker, segment in [
            (markers.prefix, substr(text_bytes, lit(1), prefix_bytes)),
            (markers.suffix, substr(text_bytes, 1 + prefix_bytes + middle_bytes)),
            (markers.middle, substr(text_bytes, 1 + prefix_bytes, middle_bytes)),
        ]
    )
    return docs.withColumns(
        {"n": split_udf(text, hashes[0], hashes[1]), "form": form}
    ).withColumns(
        {
            "n": splits["n"],
            "prefix_chars": when(is_split, splits["prefix_chars"]),
            "middle_chars": when(is_split, splits["middle_chars"]),
            "formatted": when(col("form") == "psm", concat(prefix, suffix, middle))
            .when(col("form") == "spm", concat(suffix, prefix, middle))
            .otherwise(text),
        }
    )


def restore_text(markers: Markers = Markers()) -> Column:
    """Reconstruct the original text using only the ``formatted`` and ``form`` columns."""
    formatted = col("formatted")

    def extract(marker: str, next_marker: str | None = None) -> Column:
        remainder = split_part(formatted, lit(marker), lit(2))
        return (
            split_part(remainder, lit(next_marker), lit(1))
            if next_marker
            else remainder
        )

    prefix, suffix, middle = markers
    from_psm = concat(extract(prefix, suffix), extract(middle), extract(suffix, middle))
    from_spm = concat(extract(prefix, middle), extract(middle), extract(suffix, prefix))
    form = col("form")
    return (
        when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(formatted)
    )


def infilling_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the FIM transformation on all documents and hash the formatted and restored texts."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    return fill_in_middle(docs.select("doc_id", "text")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("formatted", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )
