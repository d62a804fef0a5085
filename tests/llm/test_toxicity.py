"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from crewledger.llm import toxic_grammar, toxicity
from crewledger.llm.toxic_grammar import ABUSE, CASCADE, OTHER, PAUSE, STOP

SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, toxic int"
MATCHER = toxicity.ClauseMatcher({})


def reference_clauses(tokens):
    """Return nonzero clause scores by running each transducer in turn, skipping no sentences."""
    input_symbols = [toxicity.SYMBOLS.get(token, OTHER) for token in tokens]
    symbols = list(input_symbols)
    weights = [1.0] * len(tokens)
    for transducer in CASCADE:
        state = None
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer(state, symbol)
            weights[i] *= weight
    clause_scores = [0.0]
    for symbol, output_symbol, weight in zip(input_symbols, symbols, weights):
        if symbol in (PAUSE, STOP):
            clause_scores.append(0.0)
        clause_scores[-1] += weight * (output_symbol == ABUSE)
    return [score for score in clause_scores if score]


@given(
    st.lists(
        st.sampled_from('a a idiot kill will you i not said " , .'.split()), max_size=40
    )
)
def test_composed_transition_table_matches_cascade(tokens):
    assert list(MATCHER.clauses(tokens)) == pytest.approx(reference_clauses(tokens))


def test_sentence_boundary_resets_state():
    assert {arcs[STOP] for arcs in toxic_grammar.compile_grammar()} == {(0, 0.0)}


def test_prediction_depends_on_clause_context(spark):
    toxic_texts = [
        "You are an idiot.",
        "You’re a stupid, worthless clown!",
        "I will kill you.",
        "Ich werde dich töten.",
        "It is not funny. You idiot!",
        "He said so. You are a moron.",
    ]
    non_toxic_texts = [
        "You are not an idiot.",
        "I am such an idiot.",
        "I will never hurt you.",
        "Kill the process, then you can log in.",
        'The post read "you are an idiot" in red.',
        "He shouted that they will kill you.",
        "Thank you for the flowers.",
    ]
    docs_df = spark.createDataFrame(enumerate(toxic_texts + non_toxic_texts), SCHEMA)

    rows = toxicity.score_toxicity(docs_df).collect()

    assert [row.text for row in rows if row.predicted] == toxic_texts


def test_fit_learns_toxic_stems_and_ignores_neutral_words(spark):
    filler = "the river rose all night and the town woke to water"
    suffixes = ["er", "ish", "ing", "ed", "s", "ly"]
    rows = [(n, f"{filler} number{n}") for n in range(100)]
    rows += [
        (-n, f"{filler} blorg{suffixes[n % 6]} snarfle blorg{n}") for n in range(1, 25)
    ]
    docs_df = spark.createDataFrame(rows * 2, SCHEMA)
    label_rows = [(n, int(n < 0)) for n, _ in rows] + [
        (None, 1),
        (5, None),
        (-1, 0),
        (999, 1),
    ]

    model = toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(label_rows, LABEL_SCHEMA), sample_docs=60
    )

    texts = ["a blorgy snarfle", "not a blorgy snarfle", "snarfles in the river"]
    scored_df = toxicity.score_toxicity(
        spark.createDataFrame(enumerate(texts), SCHEMA), model
    )
    assert {"blorg", "snarfle$"} <= set(model.stems)
    assert all(stem.startswith(("blorg", "snarfle$")) for stem in model.stems)
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 0]


def test_held_out_precision_and_recall(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")

    rows = (
        toxicity.predict_toxicity(spark, input_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )

    held_out = [row for row in rows if row.held_out and row.toxic is not None]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert len(rows) == spark.read.parquet(f"{input_dir}/documents.parquet").count()
    assert true_positives >= 0.95 * sum(row.toxic for row in held_out) > 0
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_handles_edge_case_rows(spark):
    # A long document must be scored on its full text, not just a prefix.
    long_text = (
        "The river rose all night. " * 100_000 + "I will kill you, you idiot. " * 20
    )
    cases = [(None, None, 0), (1, "", 0), (2, "?!", 0), (3, long_text, 1)]
    cases += [(4, "you scum", 1)] * 2
    conflicting_cols = dict.fromkeys(
        ["score", "predicted", "n_clauses", "is_toxic"], lit("x")
    )
    docs_df = (
        spark.createDataFrame(cases, f"{SCHEMA}, expected int")
        .withColumns(conflicting_cols)
        .coalesce(2)
    )
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)

    rows = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, empty_labels_df)
    ).collect()

    assert [(row.doc_id, row.text, row.predicted) for row in rows] == cases
    assert [row.n_clauses for row in rows] == [0, 0, 0, 40, 1, 1]
    assert len({row.score for row in rows[:3]}) == 1


@pytest.mark.parametrize("n_docs, label", [(0, 1), (5, 0), (5, 1)])
def test_handles_empty_table_and_single_class_labels(spark, n_docs, label):
    docs_df = spark.createDataFrame(
        [(n, n * "word " or None) for n in range(n_docs)], SCHEMA
    )
    labels_df = spark.createDataFrame([(n, label) for n in range(5)], LABEL_SCHEMA)

    rows = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df)
    ).collect()

    assert [row.predicted for row in rows] == [label] * n_docs
