import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from crewledger.llm import infilling
from crewledger.llm.infilling import Markers, fill_in_middle, restore_text

SCHEMA = "doc_id long, text string"

# Patterns matching the start of each unit. Offset 0 is always a boundary as well.
UNIT_BOUNDARY_PATTERNS = {
    "character": "(?=.)",
    "word": r"(?<=\s)(?=\S)|(?<=\n)(?=.)",
    "line": r"(?<=\n)(?=.)",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill_transform(doc_id, text, unit="character"):
    text, digest = text or "", sha256(f"1:{'' if doc_id is None else doc_id}")
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    starts = [
        match.start()
        for match in re.finditer(UNIT_BOUNDARY_PATTERNS[unit], text, re.S | re.A)
    ]
    boundaries = sorted({0, *starts, len(text)})
    n_units = len(boundaries) - 1
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return n_units, "plain", None, None, text
    start, end = sorted(boundaries[value % (n_units + 1)] for value in hash_values[:2])
    form = "spm" if hash_values[3] % 100 < 20 else "psm"
    parts = {
        "p": "<P>" + text[:start],
        "m": "<M>" + text[start:end],
        "s": "<S>" + text[end:],
    }
    return n_units, form, start, end - start, "".join(parts[letter] for letter in form)


@given(st.lists(st.integers(0, 3), max_size=300))
def test_wavelet_matrix_rank_matches_prefix_counts(classes):
    matrix = infilling.WaveletMatrix(np.array(classes, np.uint8))
    positions = np.arange(len(classes) + 1)

    for byte_class in range(4):
        expected = [classes[:position].count(byte_class) for position in positions]
        assert matrix.rank(byte_class, positions).tolist() == expected


@pytest.mark.parametrize("unit", UNIT_BOUNDARY_PATTERNS)
def test_edge_case_rows_match_reference(spark, unit):
    texts = [
        None,
        "",
        "x",
        "<",
        "a<P",
        "S>b",
        "has <M> in it",
        "\n\n",
        " é😀 и\tb \n c\r\n\nd",
    ]
    rows = [(9 * n + i, text) for n in range(30) for i, text in enumerate(texts)]
    rows += [
        (None, "no id at all"),
        (-5, "twice"),
        (-5, "twice"),
        (2, "é😀 long\n" * 500_000),
    ]
    conflicting_cols = dict.fromkeys(
        ["n", "form", "formatted", "prefix_chars", "cuts"], lit("x")
    )
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_cols).coalesce(2)

    result = fill_in_middle(docs, unit).withColumn("restored", restore_text()).collect()

    compared_cols = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "formatted"]
    assert Counter(
        tuple(row[name] for name in compared_cols) for row in result
    ) == Counter(
        (doc_id, *reference_infill_transform(doc_id, text, unit))
        for doc_id, text in rows
    )
    assert all(row.restored == (row.text or "") and row.cuts == "x" for row in result)
    assert {row.form for row in result} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), unit).collect() == []


def test_sample_corpus_matches_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    expected = []
    for doc in spark.read.parquet(f"{input_dir}/documents.parquet").collect():
        *split_metadata, formatted = reference_infill_transform(doc.doc_id, doc.text)
        expected.append(
            (doc.doc_id, *split_metadata, sha256(formatted), sha256(doc.text))
        )

    assert Counter(
        infilling.infilling_round_trip(spark, input_dir).collect()
    ) == Counter(expected)


def test_custom_markers_round_trip_and_overlapping_markers_raise(spark):
    docs = spark.createDataFrame([(n, "a <P> b <fim") for n in range(20)], SCHEMA)
    markers = Markers("<fim_prefix>", "<fim_suffix>", "<fim_middle>")

    transformed = fill_in_middle(docs, fim_percent=100, spm_percent=50, markers=markers)

    assert set(transformed.select("form", restore_text(markers)).collect()) == {
        ("psm", "a <P> b <fim"),
        ("spm", "a <P> b <fim"),
    }
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(docs, markers=Markers("|p|", "|s|", "|m|"))
