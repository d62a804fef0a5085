"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py <input_dir> <output_dir>

Each stage is materialized as Parquet and read back by the next, so losing an executor recomputes at
most part of one stage. All stages except the last return the document schema. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    row_number,
    sha2,
    size,
    xxhash64,
)

from crewledger.llm.bpe import encode_texts
from crewledger.llm.language import UNDETERMINED, fit_languages, identify_languages
from crewledger.llm.line_templates import drop_recurring_lines
from crewledger.llm.mixing import mix_sources
from crewledger.llm.near_duplicates import jaccard_join
from crewledger.sources.versions import new_scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum margin of the predicted language over the runner-up. Unknown languages fall below it.
MIN_LANGUAGE_SCORE = 0.02

NEAR_DUPLICATE_JACCARD = 0.8

# Each Arrow batch sent to Python has several off-heap copies. Stages that send text to Python use
# small batches, because the other stages let the JVM heap grow to its limit.
SMALL_ARROW_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and keep confidently classified documents.

    ``lang`` is overwritten with the prediction. Texts that are null or contain no letters are
    dropped, and the result is empty if no document is labelled. Duplicate rows get the same
    prediction. Extra columns are dropped.
    """
    spark.conf.set(*SMALL_ARROW_BATCHES)
    predictions = identify_languages(docs.select(DOCUMENT_COLUMNS), fit_languages(docs))
    return (
        predictions.filter(col("lang_pred") != UNDETERMINED)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate recurring lines across documents and recompute ``n_chars``.

    The first document containing a line keeps it, so one copy of a widely duplicated article is
    preserved. Near duplicates of that document also keep it; the next stage removes them entirely.
    Documents that end up null or blank are dropped. Duplicate rows are cleaned identically. Extra
    columns are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    cleaned = drop_recurring_lines(
        docs, keep_first=True, spare_copies_from=NEAR_DUPLICATE_JACCARD
    )
    return (
        cleaned.filter(col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null and blank texts never count as duplicates and are kept. Among rows sharing an id, the one
    used in the similarity comparison is kept. Rows with a null id and extra columns are dropped.
    """
    spark.conf.set(*SMALL_ARROW_BATCHES)
    retained_ids = (
        jaccard_join(docs, NEAR_DUPLICATE_JACCARD).filter(col("kept")).select("doc_id")
    )
    id_window = Window.partitionBy("doc_id").orderBy(
        xxhash64("text").desc(), "source", "lang"
    )
    return (
        docs.select(DOCUMENT_COLUMNS)
        .withColumn("repeat", row_number().over(id_window))
        .filter(col("repeat") == 1)
        .join(retained_ids, "doc_id")
        .select(DOCUMENT_COLUMNS)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A document used in several epochs appears once per epoch. Rows are sorted in training order,
    which interleaves the permuted blocks of all sources. A null source is treated as its own
    source, and texts without words don't count toward the word budget. Extra columns are dropped.
    """
    mixed = mix_sources(docs.select(DOCUMENT_COLUMNS))
    return mixed.orderBy("position", "doc_id").select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trips`` flags whether they decode to the original.

    Null or empty texts produce no tokens. Duplicate rows are encoded identically. Extra columns are
    dropped.
    """
    spark.conf.set(*SMALL_ARROW_BATCHES)
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    encoded = encode_texts(
        docs.select("doc_id", "lang", "source", "text", digest), and_decode=True
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written under ``output_dir``, which defaults to a new directory on shared
    storage. The session configuration is restored afterwards.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    conf_key, _ = SMALL_ARROW_BATCHES
    original_batch_size = spark.conf.get(conf_key)
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
            docs = spark.read.parquet(f"{output_dir}/{name}.parquet")
    finally:
        spark.conf.set(conf_key, original_batch_size)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenized training mix."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the table of each stage")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.input_dir, options.output_dir)
