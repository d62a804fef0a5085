"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases found in a language sample. A
suffix automaton of the sample matches them with one transition per byte. Closer languages need
fewer phrases: the phrase count times the bits needed to address a phrase in the sample estimates
the cross-entropy.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    crc32,
    create_map,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from crewledger.llm.batches import slice_by_size

UNDETERMINED = "und"

# Parsing is vectorised across texts, one byte per step, while at least this many are unfinished.
# Below that, a scalar loop is faster. This threshold does not affect the results.
MIN_VECTORIZED_TEXTS = 24

# Maps every ASCII byte except lowercase letters to a space.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)
)

# (language, sample size in bytes, automaton edges), where each edge is a row of (state, byte, next
# state).
Automaton = tuple[str, int, np.ndarray]


def normalise(text: str | None) -> bytes:
    """Return lowercase words delimited and padded by single spaces; empty if it has no letters."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(LETTERS_ONLY_TABLE).split(), b""]
    )


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of the sample's suffix automaton, rooted at 0 (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    edges = [
        (state, *edge) for state, out in enumerate(transitions) for edge in out.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, lengths: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Count longest-match phrases per text. ``data`` must concatenate the texts longest first."""
    state, byte, target = edges.T
    # Symbol 0 represents any byte that does not occur in the sample.
    alphabet = np.flatnonzero(np.bincount(byte))
    n_symbols = 1 + len(alphabet)
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[alphabet] = np.arange(1, n_symbols)

    # Each transition table entry is twice the next state's row offset, plus 1 if the byte starts a
    # phrase. Missing transitions restart from state 0. The extra dead state has no edges.
    dead_state = target.max() + 1
    restart_states = np.full(n_symbols, dead_state, np.int32)
    restart_states[byte_to_symbol[byte[state == 0]]] = target[state == 0]
    table = np.tile(2 * n_symbols * restart_states + 1, dead_state + 1)
    table[n_symbols * state + byte_to_symbol[byte]] = 2 * n_symbols * target

    symbols = byte_to_symbol[data]
    starts = np.cumsum(lengths) - lengths
    entries = np.full(len(lengths), 2 * n_symbols * dead_state, np.int32)
    phrase_counts = np.zeros(len(lengths), np.int64)
    vector_steps = (
        lengths[MIN_VECTORIZED_TEXTS - 1] if len(lengths) >= MIN_VECTORIZED_TEXTS else 0
    )
    for offset, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(vector_steps)).tolist()
    ):
        entries = table.take(
            (entries[:n_active] >> 1) + symbols[offset:].take(starts[:n_active])
        )
        phrase_counts[:n_active] += entries & 1

    table_view = memoryview(table)
    for row in np.flatnonzero(lengths > vector_steps):
        entry, n_phrases = int(entries[row]), 0
        for symbol in symbols[
            starts[row] + vector_steps : starts[row] + lengths[row]
        ].tobytes():
            entry = table_view[(entry >> 1) + symbol]
            n_phrases += entry & 1
        phrase_counts[row] += n_phrases
    return phrase_counts


def cross_entropies(texts: list[bytes], automata: list[Automaton]) -> np.ndarray:
    """Estimate the bits per byte of each normalised text (rows) in each language (columns)."""
    lengths = np.array([len(text) for text in texts])
    order = np.argsort(-lengths)
    data = np.frombuffer(b"".join(texts[row] for row in order), np.uint8)

    bits = np.zeros((len(texts), len(automata)))
    for lang_idx, (_, sample_bytes, edges) in enumerate(automata):
        phrase_counts = count_phrases(data, lengths[order], edges)
        # A phrase is encoded as a sample offset or a literal byte. This corrects for sample size.
        bits[order, lang_idx] = phrase_counts * math.log2(sample_bytes + 256)
    return bits / np.maximum(lengths, 1)[:, None]


def fit_languages(
    labelled_docs: DataFrame,
    sample_texts: int = 500,
    sample_chars: int = 120_000,
    max_languages: int = 256,
) -> list[Automaton]:
    """Build a suffix automaton for each ``lang`` from a bounded sample of its ``text``.

    Up to ``sample_texts`` distinct texts per language are sampled by hash. The ``sample_chars``
    budget is divided equally among them, each contributing a passage from a random offset. This
    limits the broadcast model to about 3 MB per language. More than ``max_languages`` labels raise
    a ``ValueError``, since no language may be dropped; to fit more, increase the limit and reduce
    ``sample_chars``. Rows with no label or no letters are ignored, and duplicate texts count once.
    Empty input returns no automata.
    """
    texts = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), "text", xxhash64("text").alias("draw"))
    lang_counts = (
        texts.groupBy("lang").agg(approx_count_distinct("draw")).take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    if not lang_counts:
        return []
    # A DataFrame built from Python rows would leave a second Python worker pool on the executors.
    n_texts = create_map(*[lit(value) for row in lang_counts for value in row])[
        col("lang")
    ]

    # Pre-sample so only about twice the target passage count is shuffled, even for large languages.
    is_sampled = col("draw") / 2.0**64 + 0.5 <= 2 * sample_texts / n_texts
    length = ceil(sample_chars / least(n_texts, lit(sample_texts)))
    start = 1 + pmod("draw", greatest(F.length("text") - length + 1, lit(1)))
    passages = (
        texts.filter(is_sampled)
        .select("lang", "draw", substring("text", start, length).alias("passage"))
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_texts)
    )

    def fit(group: pa.Table) -> pa.Table:
        # Normalised texts contain no newlines, so a phrase cannot span two passages.
        sample = (
            b"\n".join(map(normalise, group.sort_by("rank")["passage"].to_pylist()))
            + b"\n"
        )
        edges = suffix_automaton(sample).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(sample)], "edges": [edges]}
        )

    models = passages.groupBy("lang").applyInArrow(
        fit, "lang string, size long, edges binary"
    )
    return [
        (lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, size, edges in sorted(models.collect())
    ]


def identify_languages(docs: DataFrame, automata: list[Automaton]) -> DataFrame:
    """Add ``lang_pred``, the lowest cross-entropy language for the full ``text``, and ``score``.

    The score, from 0 to 1, is the fraction of bits saved relative to the runner-up or the raw
    bytes, whichever is smaller. It is near 0 for text in an unknown language. Ties go to the
    language that sorts first. Texts that are null or have no letters get ``und`` with score 0, as
    do all texts if there are no automata. Returns one row per input row without a shuffle, so empty
    input gives empty output. Existing ``lang_pred`` and ``score`` columns are overwritten; other
    columns pass through.
    """
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)
    labels = pa.array([*(lang for lang, _, _ in automata), UNDETERMINED])

    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch).fill_null(0).to_numpy(), 8 << 20
            ):
                texts = [normalise(text) for text in batch[rows].to_pylist()]
                lang_idx = np.full(len(texts), len(labels) - 1)
                scores = np.zeros(len(texts))
                if broadcast_automata.value:
                    non_empty = np.flatnonzero([len(text) for text in texts])
                    entropies = cross_entropies(texts, broadcast_automata.value)[
                        non_empty
                    ]
                    sorted_entropies = np.sort(entropies)
                    baseline = sorted_entropies[:, 1:].min(axis=1, initial=8)
                    lang_idx[non_empty] = entropies.argmin(axis=1)
                    scores[non_empty] = np.maximum(
                        1 - sorted_entropies[:, 0] / baseline, 0
                    )
                yield pa.StructArray.from_arrays(
                    [labels.take(lang_idx), scores], ["lang", "score"]
                )

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    prediction = predict_udf.asNondeterministic()(col("text").cast("string"))
    return (
        docs.withColumn("lang_pred", prediction)
        .withColumn("score", col("lang_pred.score"))
        .withColumn("lang_pred", col("lang_pred.lang"))
    )


def predict_languages(
    spark: SparkSession, input_dir: str, held_out_fold: int = 2
) -> DataFrame:
    """Train on three folds of the documents and predict on all four, flagging the held-out fold."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = docs.withColumn("held_out", fold.eqNullSafe(held_out_fold))

    automata = fit_languages(docs.filter(~col("held_out")))

    return identify_languages(docs, automata).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
