"""Memory-bounded Arrow batch helpers: size-limited slicing and a cache of encoded words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS = pa.list_(pa.int32())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


class WordCache:
    """Cache of token ids by word, so that each distinct word is encoded once.

    ``encode_words`` maps an array of words to their token id lists. The cache is cleared when it
    exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self.encode_words = encode_words
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode each text, given as a list of words, into a flat list of token ids."""
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self.words, self.ids = self.words[:0], self.ids[:0]

        words = texts.flatten().cast(pa.string()).dictionary_encode()
        # Build the hash table on the batch's words (the smaller side) and probe it with the cache.
        matches = pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
            new_words = words.dictionary.take(cache_misses)
            self.words = pa.concat_arrays([self.words, new_words])
            self.ids = pa.concat_arrays([self.ids, self.encode_words(new_words)])

        ids_per_word = self.ids.take(cache_indices[words.indices.to_numpy()])
        text_offsets = pc.subtract(texts.offsets, texts.offsets[0])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )
