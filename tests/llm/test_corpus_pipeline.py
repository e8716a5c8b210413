"""Tests that each stage's output feeds the next and clean documents pass through unchanged. All PII is synthetic."""

import pytest

import corpus_pipeline
from gaugebook.llm.jobs import PACKING_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    reference_token_ids,
)
from tests.support import assert_same_rows

CLEAN_DOCUMENTS = [(n, random_text(n, 120)) for n in range(100, 130)]
DIRTY_DOCUMENTS = [
    (1, "12345 !!!"),
    (2, "αβγ δεζ ηθι κλμ"),
    (3, random_text(100, 120).upper()),
    (200, random_text(101, 120) + " lomi"),
    (201, f"{random_text(201, 60)} ada@mail.example {random_text(202, 60)}"),
]


def with_metadata(docs_df):
    return docs_df.selectExpr(
        "*", "if(doc_id >= 9, 'aa', NULL) AS lang", "bigint(length(text)) AS n_chars"
    )


def test_each_stage_removes_expected_dirty_data(spark, tmp_path):
    docs_df = with_metadata(documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    remaining_ids = {doc_id for doc_id, _ in CLEAN_DOCUMENTS + DIRTY_DOCUMENTS}
    for name, removed_ids in (
        ("language_id", {1, 2}),
        ("exact_dedup", {3}),
        ("near_dedup", {200}),
        ("pii", set()),
    ):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        remaining_ids -= removed_ids
        assert stage_df.dtypes == docs_df.dtypes
        assert sorted(
            row.doc_id for row in stage_df.where("n_chars = length(text)").collect()
        ) == sorted(remaining_ids)
    expected = [
        *CLEAN_DOCUMENTS,
        (201, f"{random_text(201, 60)} [EMAIL] {random_text(202, 60)}"),
    ]
    encoded = zip(
        expected, reference_token_ids(PACKING_TOKENIZER, expected, 0), strict=True
    )
    assert_same_rows(
        chunks_df.select("doc_id", "ids"),
        [(row[0], ids.tobytes()) for row, ids in encoded],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
@pytest.mark.parametrize(
    "name, n_left",
    [("language_id", 12), ("exact_dedup", 15), ("near_dedup", 17), ("pii", 19)],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, rows, name, n_left):
    lang_expr = "if(doc_id IN (9, 10, 11), 'aa', NULL) AS lang"
    docs_df = documents(spark, rows).selectExpr("*", lang_expr, "int(NULL) AS n_chars")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert len(result_df.collect()) == (n_left if rows else 0)


def test_language_stage_drops_gibberish_and_keeps_texts_too_short_to_classify(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "if(doc_id IN (9, 10, 11), 'aa', NULL) AS lang"
    )
    rejected_df = docs_df.exceptAll(
        corpus_pipeline.filter_languages(spark, docs_df, "")
    )
    no_letter_ids = [1, 2, 3, 8, None]
    unknown_script_ids = [6]
    gibberish_ids = [12]
    assert_same_rows(
        rejected_df.select("doc_id"),
        [(n,) for n in no_letter_ids + unknown_script_ids + gibberish_ids],
    )


def test_language_stage_drops_unknown_languages_in_a_known_script(spark):
    # All languages and the gibberish are synthetic.
    bb_syllables = "sch ung ber eit lich ta"
    unknown_syllables = "ak ol im un ep ar is ot"
    letters = " ".join("aeiouklmnprstvw")
    known_rows = [
        *((n, text, "aa") for n, text in CLEAN_DOCUMENTS),
        *((n, random_text(n, 120, bb_syllables), "bb") for n in range(200, 230)),
    ]
    known_rows += [
        (1, random_text(1, 3), None),
        (8, f"{random_text(8, 4)} KMTPRSVWNLXYTKPMRSWV", None),
        (2, f"{random_text(2, 100)} {random_text(2, 100, bb_syllables)}", None),
        (3, f"{random_text(3, 100)} {random_text(3, 100, 'αβ γδ εζ')}", None),
        (4, f"{random_text(4, 100)} {random_text(4, 10, letters)}", None),
    ]
    unknown_rows = [
        (5, random_text(5, 100, unknown_syllables), None),
        (6, random_text(6, 100, letters), None),
        (7, "a" * 500, None),
    ]
    docs_df = spark.createDataFrame(
        known_rows + unknown_rows, "doc_id bigint, text string, lang string"
    )
    assert_same_rows(corpus_pipeline.filter_languages(spark, docs_df, ""), known_rows)


def test_language_stage_keeps_all_sample_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        corpus_pipeline.filter_languages(spark, docs_df, sample_dir).count()
        == docs_df.count()
    )
