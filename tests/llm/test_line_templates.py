import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from crewledger.llm import line_templates
from crewledger.llm.line_templates import drop_recurring_lines, remove_boilerplate

SCHEMA = "doc_id long, text string"
NAMES = ["Ann", "Bob", "Cyd", "Dee", "Eli", "Fay"]


def reference_cleaned_texts(texts):
    def mask_tokens(line):
        tokens = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return tokens if any(map(str.isalpha, "".join(tokens))) else line.split()

    def extract_fields(line):
        tokens = mask_tokens(line)
        return [(len(tokens), *tokens[:2], *field) for field in enumerate(tokens)]

    def get_template(line):
        fields = extract_fields(line)
        min_fields = min(len(fields), max(math.ceil(0.65 * len(fields)), 3))
        min_support = sorted(support[field] for field in fields)[-min_fields]
        return tuple(field for field in fields if support[field] >= min_support)

    lines = [
        (text, line) for text in texts for line in text.split("\n") if line.split()
    ]
    distinct_lines = {(text, tuple(extract_fields(line))) for text, line in lines}
    support = Counter(field for _, fields in distinct_lines for field in fields)
    first_text_by_template = {}
    for text, line in lines:
        first_text_by_template.setdefault(get_template(line), text)
    duplicates = {
        (text, line)
        for text, line in lines
        if first_text_by_template[get_template(line)] != text
    }
    return [
        "\n".join(line for line in text.split("\n") if (text, line) not in duplicates)
        for text in texts
    ]


@pytest.mark.parametrize("limits", [{}, {"CROWDED_LEAF": 3}, {"CROWDED_TOKENS": 100}])
def test_sample_corpus_matches_reference(
    spark, set_conf, data_dir, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(line_templates, name, limit)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = str(data_dir / "sf0.01")
    docs = sorted(spark.read.parquet(f"{input_dir}/documents.parquet").collect())
    texts = [doc.text for doc in docs]

    result = remove_boilerplate(spark, input_dir)

    rows = sorted(result.collect())
    assert [row.text for row in rows] == reference_cleaned_texts(texts)
    assert 0 < sum(row.n_dropped for row in rows) < sum(row.n_lines for row in rows) / 3
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", plan)


def test_variable_fields_are_generalised(spark):
    # The names and email addresses are synthetic.
    rows = [
        (
            n,
            f"Posted by {name} in the {name[::-1]} forum today\n"
            f"Posted by {name} {name}s {name}ed {name}ing {name}er {name}est\n"
            f"\n{n} {n * n}\n"
            f"  Page {n}\tof 10, mail {name}@example.com ",
        )
        for n, name in enumerate(NAMES)
    ]

    cleaned = sorted(
        drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    )

    assert cleaned == [(n, "\n".join(text.split("\n")[1:4]), 5, 2) for n, text in rows]


def test_keep_first_preserves_first_occurrence(spark):
    rows = [
        (n, f"{name} writes\nAll rights reserved")
        for n, name in enumerate([*NAMES, "Ann"])
    ]

    cleaned = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), keep_first=True)

    assert sorted(row.doc_id for row in cleaned.collect() if "rights" in row.text) == [
        0,
        6,
    ]


def test_shared_line_is_kept_only_in_first_document(spark, tmp_path):
    shared_line = " ".join(["the river rose all night"] * 15)
    original = f"alpha\n{shared_line}"
    quoting = f"{shared_line}\nbeta"
    docs = spark.createDataFrame([(1, original), (2, quoting), (3, quoting)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(remove_boilerplate(spark, str(tmp_path)).collect())

    assert [(row.text, row.n_dropped) for row in rows] == [
        (original, 0),
        ("beta", 1),
        ("beta", 1),
    ]


def test_exact_duplicates_do_not_affect_results(spark):
    rows = [
        (n, f"{name} writes\nPosted in the {name} forum today")
        for n, name in enumerate(NAMES)
    ]
    rows += [(9, "Posted in the Ann club today"), (10, "Posted in the Bob club today")]
    duplicates = [(100 + n, rows[-1][1]) for n in range(50)]

    baseline, with_duplicates = (
        set(
            drop_recurring_lines(
                spark.createDataFrame(docs, SCHEMA), keep_first=True
            ).collect()
        )
        for docs in (rows, rows + duplicates)
    )

    assert baseline < with_duplicates and any(row.n_dropped for row in baseline)


def test_only_near_duplicates_keep_shared_content(spark, set_conf, tmp_path):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    body_lines = [
        " ".join(f"{name}{letter}" for letter in "abcdefghijklmnopqrst")
        for name in NAMES
    ]
    texts = [
        "Another story\nAll rights reserved",
        "\n".join([*body_lines, "All rights reserved"]),
        "\n".join([*body_lines, "A new last line", "All rights reserved"]),
        "\n".join([*body_lines[:4], " ".join(body_lines[4].split()[::-1])]),
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, SCHEMA).withColumn(
        "own", lit(0)
    )
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")

    cleaned = drop_recurring_lines(docs, keep_first=True, spare_copies_from=0.8)

    rows = sorted(cleaned.collect())
    assert [row.n_dropped for row in rows[::2]] == [0, 1, 1, 4, 0] and rows[
        ::2
    ] == rows[1::2]
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_edge_case_rows(spark):
    long_line = " ".join(["word"] * 50_000)
    cases = [
        (None, "alpha\nfooter", "alpha"),
        (None, "beta\nfooter", "beta"),
        (1, None, None),
        (2, "", ""),
        (3, "footer", ""),
        (4, "gamma\nfooter\ngamma", "gamma\ngamma"),
        (4, "gamma\nfooter\ngamma", "gamma\ngamma"),
        (4, "footer\ndelta", "delta"),
        (5, long_line + "\nfooter" * 50_000, long_line),
        *((doc_id, "an exact copy", "an exact copy") for doc_id in range(10, 20)),
    ]
    docs = spark.createDataFrame(cases, f"{SCHEMA}, expected string")
    conflicting_cols = [
        "row_key",
        "line",
        "lines",
        "shape",
        "wanted",
        "line_nos",
        "doc",
        "a.b",
        "n_lines",
    ]
    docs = docs.withColumns({name: lit(name) for name in conflicting_cols})
    docs = docs.withColumn("tags", create_map(lit("a"), lit(1)))

    rows = drop_recurring_lines(docs).collect()

    assert Counter((row.doc_id, row.text, row.expected) for row in rows) == Counter(
        (doc_id, expected, expected) for doc_id, _, expected in cases
    )
    assert all(row[name] == name for row in rows for name in conflicting_cols[:-1])
    assert {row.n_lines for row in rows if row.doc_id in (1, 2)} == {0}


def test_empty_table(spark):
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).collect() == []
