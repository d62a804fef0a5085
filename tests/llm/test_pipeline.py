from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from crewledger.llm.bpe import decode_tokens
from crewledger.llm.mixing import mix_sources
from crewledger.llm.near_duplicates import jaccard_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_all_stages(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.01")
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    batch_size = spark.conf.get(corpus_pipeline.SMALL_ARROW_BATCHES[0])

    result_df = corpus_pipeline.run(spark, input_dir, str(tmp_path))

    assert spark.conf.get(corpus_pipeline.SMALL_ARROW_BATCHES[0]) == batch_size
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in stage_names
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    lang_id_rows, cleaned_rows, deduped_rows, mixed_rows = (
        df.collect() for df in stage_dfs[:-1]
    )

    assert len(lang_id_rows) >= 0.98 * docs_df.count()
    cleaned_texts = {row.text for row in cleaned_rows}
    assert sum(map(len, cleaned_texts)) < sum(
        map(len, {row.text for row in lang_id_rows})
    )
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)
    assert (
        0.8 * len(cleaned_rows)
        < len({row.text for row in deduped_rows})
        == len(deduped_rows)
        < len(cleaned_texts)
    )
    # Exact and near duplicates must be dropped even if line deduplication changed their text.
    duplicate_ids = {
        row.doc_id for row in jaccard_join(stage_dfs[0]).filter(~col("kept")).collect()
    }
    assert duplicate_ids and duplicate_ids.isdisjoint(
        row.doc_id for row in deduped_rows
    )
    docs_per_line = Counter(
        line for row in deduped_rows for line in set(row.text.split("\n"))
    )
    assert max(docs_per_line.values()) == 1
    assert set(mixed_rows) < set(deduped_rows) and len(set(mixed_rows)) < len(
        mixed_rows
    )
    decoded_rows = [
        (row.doc_id, row.decoded.decode()) for row in decode_tokens(result_df).collect()
    ]
    assert Counter(decoded_rows) == Counter(
        (row.doc_id, row.text) for row in mixed_rows
    )
    assert result_df.filter(~col("round_trips")).isEmpty()


def test_balance_sources_returns_rows_in_training_order(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    expected_rows = sorted(mix_sources(docs_df).select("position", "doc_id").collect())

    mixed_rows = corpus_pipeline.balance_sources(spark, docs_df, "").collect()

    assert [row.doc_id for row in mixed_rows] == [row.doc_id for row in expected_rows]


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, 3, 3, 4, 5, 6, 7]),
        ("near_duplicates", [1, 2, 3, 5, 6, 7]),
        ("source_mixing", [None, 1, 2, 3, 3, 4, 5, 6, 7]),
        ("bpe_encoding", [None, 1, 2, 3, 3, 4, 5, 6, 7]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, survivors):
    rows = [
        (None, "the house by the river", "en", None, None),
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, "the river by the mill", "en", None, 21),
        (3, "the river by the mill", "en", None, 21),
        (4, "the river by the mill", None, None, 21),
        (5, "the mill " * 50_000, None, None, None),
        (6, "12345", "en", None, 5),
        (7, "これは日本語です", None, None, 8),
    ]
    conflicting_cols = dict.fromkeys(
        ["score", "lang_pred", "kept", "repeat", "token_ids"], lit("x")
    )
    docs_df = (
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_cols).coalesce(2)
    )
    stage = dict(corpus_pipeline.STAGES)[name]

    assert Counter(
        row.doc_id for row in stage(spark, docs_df, "").collect()
    ) == Counter(survivors)
    assert stage(spark, docs_df.limit(0), "").collect() == []
