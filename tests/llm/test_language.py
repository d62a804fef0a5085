import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat

from crewledger.llm import language

SCHEMA = "doc_id long, text string, lang string"
LABELLED_DOCS = [
    (
        1,
        "The children are playing in the garden while their mother is reading a book.",
        "en",
    ),
    (
        2,
        "Die Kinder spielen im Garten, während ihre Mutter ein schönes Buch liest.",
        "de",
    ),
    (3, "Дети играют в саду, пока их мама читает книгу.", "ru"),
    (4, None, "xx"),
    (5, "12 345", "yy"),
    (6, "Nobody labelled this.", None),
]


def reference_phrases(text, sample):
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.text("abcé ", max_size=30),
    st.integers(1, 60),
)
def test_suffix_automaton_finds_longest_matches(sample, text, n_texts):
    # Repeat the sample so that some matches span thousands of bytes.
    sample = sample.encode() * 20
    texts = [text.encode() * (n * 7 % 13) + sample * (n % 3) for n in range(n_texts)]
    automaton = ("xx", len(sample), language.suffix_automaton(sample))

    entropies = language.cross_entropies(texts, [automaton])[:, 0]

    phrase_counts = [
        entropy * len(text) / math.log2(len(sample) + 256)
        for entropy, text in zip(entropies, texts)
    ]
    assert phrase_counts == pytest.approx(
        [reference_phrases(text, sample) for text in texts]
    )


def test_predictions_match_reference(spark):
    samples = {
        lang: language.normalise(text) + b"\n" for _, text, lang in LABELLED_DOCS[:3]
    }
    words = " ".join(text for _, text, _ in LABELLED_DOCS[:3]).split()
    texts = [" ".join(words[start :: 1 + start % 5]) for start in range(len(words))]
    automata = language.fit_languages(spark.createDataFrame(LABELLED_DOCS, SCHEMA))

    docs = spark.createDataFrame(texts, "string").toDF("text")
    predictions = language.identify_languages(docs, automata)

    def compute_cost(text, lang):
        n_phrases = reference_phrases(language.normalise(text), samples[lang])
        return n_phrases * math.log2(len(samples[lang]) + 256), lang

    expected = [min(compute_cost(text, lang) for lang in samples)[1] for text in texts]
    assert [row.lang_pred for row in predictions.collect()] == expected


def test_enforces_max_languages(spark):
    labelled = spark.createDataFrame(LABELLED_DOCS, SCHEMA)

    assert len(language.fit_languages(labelled, max_languages=3)) == 3
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_languages(labelled, max_languages=2)


def test_held_out_accuracy(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    rows = (
        language.predict_languages(spark, input_dir)
        .join(docs.drop("text"), "doc_id")
        .collect()
    )

    held_out = [row for row in rows if row.held_out]
    assert len(rows) == docs.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_edge_case_rows(spark):
    automata = language.fit_languages(spark.createDataFrame(LABELLED_DOCS * 2, SCHEMA))
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 34 … €", "und"),
        ("THE MOTHER IS PLAYING", "en"),
        ("мама играет", "ru"),
        ("мама играет", "ru"),
        # A long text must not be classified by its prefix alone.
        (
            "the children are reading " * 2000
            + "die Mutter spielt im Garten " * 40_000,
            "de",
        ),
    ]
    docs = spark.createDataFrame(
        [(*case, "stale", "stale") for case in [*cases, ("これは日本語です", None)]],
        "text string, lang string, score string, lang_pred string",
    ).coalesce(2)

    *known, unknown = language.identify_languages(docs, automata).collect()

    assert [lang for lang, _, _ in automata] == ["de", "en", "ru"]
    assert [(row.text, row.lang_pred) for row in known] == cases
    assert all((row.score > 0.2) == (row.lang != "und") for row in known)
    assert unknown.score == 0


def test_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "same words", "b"), (2, "same words", "a")], SCHEMA
    )

    rows = language.identify_languages(docs, language.fit_languages(docs)).collect()

    assert [(row.lang_pred, row.score) for row in rows] == [("a", 0.0)] * 2


def test_training_sample_size_is_bounded(spark):
    docs = spark.range(3000).select(
        repeat(concat(lit("word "), F.hex("id")), 200).alias("text"),
        lit("en").alias("lang"),
    )

    [(_, sample_bytes, _)] = language.fit_languages(
        docs, sample_texts=50, sample_chars=5000
    )

    assert 2000 < sample_bytes <= 5000 + 3 * 50


def test_empty_table(spark):
    empty_docs = spark.createDataFrame([], SCHEMA)
    automata = language.fit_languages(empty_docs)

    rows = language.identify_languages(
        spark.createDataFrame(LABELLED_DOCS, SCHEMA), automata
    ).collect()

    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0.0)}
    assert language.identify_languages(empty_docs, automata).collect() == []
