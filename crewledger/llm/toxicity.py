"""Toxicity scoring based on clauses matched by a weighted grammar; see ``toxic_grammar``.

The grammar is fixed. Two things are learned from labels: additional insults, as whole words or
prefix stems, and a logistic regression that maps a text's matches to a probability. Scoring takes
a single pass over each text and requires no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    exp,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
    xxhash64,
)

from crewledger.llm.batches import slice_text_batches
from crewledger.llm.toxic_grammar import (
    INSULT,
    OTHER,
    PAUSE,
    STOP,
    VIOLENCE,
    WORDS,
    compile_grammar,
)
from crewledger.sources.versions import ensure_checkpoint_dir

TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?\n,;:"“”„«»]""")
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
SYMBOLS |= dict.fromkeys(".!?\n", STOP)

# A stem is a word prefix. A stem ending in this marker matches only the whole word.
WORD_END = "$"
STEM_LENGTHS = range(4, 25)

# Thresholds for treating a stem as an insult: document frequency in toxic texts, toxic-to-clean
# frequency ratio, and a G-test statistic that stays significant across millions of stems.
MIN_TOXIC_TEXTS = 3
MIN_RATIO = 10.0
MIN_G = 30.0

# Frequency ratio at which a learned insult reaches the full strength of a built-in one.
FULL_RATIO = 150.0

# Prior weights for the intercept, total abuse, maximum clause weight and abuse per token.
PRIOR = np.array([-4.0, 1.5, 1.5, 4.0])


class ToxicityModel(NamedTuple):
    """Learned stem strengths and logistic regression weights. Defaults to an untrained model."""

    stems: dict[str, float] = {}
    weights: np.ndarray = PRIOR


def tokenize_text(text: str | None) -> list[str]:
    return TOKEN_PATTERN.findall((text or "").lower().replace("’", "'"))


def extract_stems(word: str) -> list[str]:
    """Return the stems of a word, shortest first."""
    terminated = word + WORD_END
    return [terminated[:length] for length in STEM_LENGTHS[: max(len(word) - 2, 0)]]


class ClauseMatcher(dict):
    """Matches texts against the grammar. The dict itself is a word-to-symbol cache."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.table = compile_grammar()

    def strength(self, word: str) -> float:
        """Return 1 for a lexicon word, else the strength of its longest learned stem, or 0."""
        if word in SYMBOLS:
            return 1.0
        return next(
            (
                self.stems[stem]
                for stem in extract_stems(word)[::-1]
                if stem in self.stems
            ),
            0.0,
        )

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = SYMBOLS.get(word, INSULT if self.strength(word) else OTHER)
        return self[word]

    def clauses(self, tokens: list[str]) -> Iterator[float]:
        """Yield the weight of each abusive clause matched by the grammar."""
        start = 0
        for sentence in bytes(map(self.__getitem__, tokens)).split(bytes([STOP])):
            # Every pattern requires one of these symbols, so other sentences can be skipped.
            if INSULT in sentence or VIOLENCE in sentence:
                state, clause_weight = 0, 0.0
                for i, symbol in enumerate([*sentence, STOP], start):
                    state, weight = self.table[state][symbol]
                    if weight:
                        clause_weight += weight * self.strength(tokens[i])
                    elif clause_weight and symbol in (PAUSE, STOP):
                        yield clause_weight
                        clause_weight = 0.0
            start += len(sentence) + 1

    def features(self, text: str | None) -> list[float]:
        """Return the matched clause count, followed by the logistic regression features."""
        tokens = tokenize_text(text)
        clause_weights = list(self.clauses(tokens))
        total = sum(clause_weights)
        max_weight = max(clause_weights, default=0.0)
        density = total / max(len(tokens), 1)
        return [
            len(clause_weights),
            1.0,
            math.log1p(total),
            math.log1p(max_weight),
            math.sqrt(density),
        ]


def text_features(stems: dict[str, float]) -> Column:
    """Compute ``ClauseMatcher.features`` for the ``text`` column."""

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(stems)
        for texts in batches:
            features = [matcher.features(text.as_py()) for text in texts]
            yield pa.array(features, pa.list_(pa.float64()))

    # Mark as nondeterministic so a downstream filter does not make Spark evaluate the UDF twice.
    return extract_features.asNondeterministic()(col("text").cast("string"))


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count stem occurrences in toxic and clean texts. The empty stem holds the word totals.

    Each text contributes at most three distinct words per stem, so no single text dominates.
    """
    for batch in slice_text_batches(batches, 4 << 20):
        counts = defaultdict(lambda: [0, 0, 0])
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["is_toxic"].to_pylist()
        ):
            words = set(tokenize_text(text))
            stem_freqs = Counter(stem for word in words for stem in extract_stems(word))
            for stem, n in [
                ("", len(words)),
                *((stem, min(n, 3)) for stem, n in stem_freqs.items()),
            ]:
                row = counts[stem]
                row[is_toxic] += n
                row[2] += is_toxic
        columns = [list(counts), *zip(*counts.values())]
        yield pa.record_batch(columns, names=["stem", "clean", "toxic", "toxic_texts"])


def learn_stems(sample_df: DataFrame, max_stems: int) -> dict[str, float]:
    """Return the stems associated with toxic texts, each mapped to a strength of at most 1."""
    counts_df = (
        sample_df.select("text", "is_toxic")
        .mapInArrow(
            count_stems, "stem string, clean long, toxic long, toxic_texts long"
        )
        .groupBy("stem")
        .agg(*[F.sum(name).alias(name) for name in ("clean", "toxic", "toxic_texts")])
        .filter(col("toxic_texts") >= MIN_TOXIC_TEXTS)
        .checkpoint()
    )
    totals = counts_df.filter(col("stem") == "").first()
    if not (totals and totals.clean and totals.toxic):
        return {}

    toxic, clean = col("toxic"), col("clean")
    toxic_share = totals.toxic / (totals.toxic + totals.clean)
    g_statistic = 2 * sum(
        when(n > 0, n * log(n / ((toxic + clean) * share))).otherwise(0.0)
        for n, share in [(toxic, toxic_share), (clean, 1 - toxic_share)]
    )
    ratio = (toxic / toxic_share) / ((clean + 0.5) / (1 - toxic_share))
    top_stems = (
        counts_df.filter((g_statistic >= MIN_G) & (ratio >= MIN_RATIO))
        .orderBy(g_statistic.desc(), "stem")
        .select("stem", "toxic", least(log(ratio) / math.log(FULL_RATIO), lit(1.0)))
        .take(max_stems)
    )

    # Drop redundant prefixes: if "stup" always extends to "stupid", it adds no signal but would
    # falsely match "stupa".
    max_child_count = Counter()
    for stem, count, _ in top_stems:
        max_child_count[stem[:-1]] = max(max_child_count[stem[:-1]], count)
    return {
        stem: strength
        for stem, count, strength in top_stems
        if max_child_count[stem] < 0.9 * count
    }


def fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression by Newton's method, weakly regularized toward ``PRIOR``."""
    l2_penalty = np.array([0.1, 0.5, 0.5, 0.02])

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_toxic, -1, 1) * (features @ weights)
        return (
            sample_weight @ np.logaddexp(0, margins)
            + l2_penalty @ (weights - PRIOR) ** 2 / 2
        )

    weights = PRIOR
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (sample_weight * (probs - is_toxic)) + l2_penalty * (
            weights - PRIOR
        )
        hessian = (
            features.T * sample_weight * probs * (1 - probs)
        ) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_docs: int = 5000,
    max_stems: int = 5000,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of documents whose ``doc_id`` has a 0/1 ``toxic`` label.

    Samples at most ``sample_docs`` documents per class by id hash and keeps at most ``max_stems``
    stems. Null labels and ids are ignored. Documents or texts with conflicting labels are treated
    as toxic, and identical texts are deduplicated. If there are no labels, returns the default
    grammar-only model.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    labels_df = (
        labels_df.select("doc_id", (col("toxic").cast("int") > 0).alias("is_toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("is_toxic").alias("is_toxic"))
        .checkpoint()
    )
    class_counts = dict(labels_df.groupBy("is_toxic").count().collect())
    if not class_counts:
        return ToxicityModel()

    clean_df, toxic_df = (
        labels_df.filter(col("is_toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_docs)
        for label in (False, True)
    )
    sample_df = (
        docs_df.select("doc_id", col("text").cast("string"))
        .join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("text")
        .agg(F.max("is_toxic").alias("is_toxic"), F.min("doc_id").alias("doc_id"))
        # Deduplicate by id so that ids with multiple texts cannot exceed the sample limit.
        .groupBy("doc_id")
        .agg(
            F.max("text").alias("text"),
            max_by("is_toxic", struct("text")).alias("is_toxic"),
        )
        .checkpoint()
    )
    stems = learn_stems(sample_df, max_stems)

    rows = sorted(sample_df.select("is_toxic", text_features(stems)).collect())
    if not rows:
        return ToxicityModel()
    is_toxic, features = (np.array(column) for column in zip(*rows))
    sample_weight = np.array(
        [max(class_counts[label] / sample_docs, 1) for label in is_toxic]
    )
    return ToxicityModel(stems, fit_logistic(features[:, 1:], is_toxic, sample_weight))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic), ``predicted`` and ``n_clauses``.

    ``predicted`` is 1 when ``score >= threshold``, and ``n_clauses`` counts the abusive clauses.
    Texts are never truncated. Null or empty texts score the same as texts without abuse. Returns
    one row per input row, including duplicates, so empty input gives an empty result. Other columns
    pass through; existing columns with an output column's name are overwritten.
    """
    # ``score`` temporarily holds the feature array before being overwritten with the probability.
    features = col("score")
    log_odds = sum(
        features[i] * weight for i, weight in enumerate(model.weights.tolist(), 1)
    )
    return (
        docs_df.withColumn("score", text_features(model.stems))
        .withColumns(
            {"score": 1 / (1 + exp(-log_odds)), "n_clauses": features[0].cast("long")}
        )
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def predict_toxicity(
    spark: SparkSession, input_dir: str, held_out_fold: int = 2
) -> DataFrame:
    """Train on three of the four document folds, then score all documents."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    is_held_out = fold.eqNullSafe(held_out_fold)

    model = fit_toxicity(docs_df, labels_df.filter(~is_held_out))

    return score_toxicity(docs_df.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "n_clauses"
    )
