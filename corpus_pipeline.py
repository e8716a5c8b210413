"""Build packed training sequences from raw documents: language filtering, exact and near dedup, PII redaction, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes all rows of ``docs``.
All stages except the last preserve the input columns. The first stage drops null texts and texts without letters;
see each operator's docstring for how it handles other nulls, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugebook.llm.bottom_k import SimilarityConfig
from gaugebook.llm.exact_dedup import drop_exact_duplicates
from gaugebook.llm.jobs import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_documents,
)
from gaugebook.llm.language_id import (
    calibrate_coverage_thresholds,
    filter_known_languages,
    train_language_filter,
)
from gaugebook.llm.near_dedup import drop_near_duplicates
from gaugebook.llm.packing import assign_sequences, chunk_documents
from gaugebook.llm.pii import redact_personal_data, train_tagger
from gaugebook.llm.pii_examples import create_labelled_examples
from gaugebook.llm.tokenizing import resolve_vocabulary_path
from gaugebook.llm.workers import limit_arrow_batches
from gaugebook.scratch import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on documents with a ``lang`` label, and drop documents in unknown languages."""
    limit_arrow_batches(spark)
    model = train_language_filter(docs)
    return filter_known_languages(
        docs, model, min_familiarity=calibrate_coverage_thresholds(docs, model)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    limit_arrow_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, and recompute ``n_chars`` if the column exists."""
    limit_arrow_batches(spark)
    redacted_df = redact_personal_data(
        docs, train_tagger(create_labelled_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their CRC-32, and its position in a sequence."""
    limit_arrow_batches(spark)
    chunks_df = chunk_documents(
        docs,
        resolve_vocabulary_path(PACKING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return assign_sequences(chunks_df, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory, and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage. Tables are written
    to ``output_dir``, which defaults to a new path in the session's shared scratch directory.
    """
    output_dir = (output_dir or new_scratch_path(spark)).rstrip("/")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tables of the stages")
    options = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as session:
        run(session, options.data_dir, options.output)
