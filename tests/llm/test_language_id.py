"""Tests for language identification on held-out texts."""

import random
import string
import zlib

import numpy as np
import pytest

from gaugebook.llm import language_id
from gaugebook.llm.jobs import document_languages
from gaugebook.llm.language_id import (
    calibrate_coverage_thresholds,
    identify_languages,
    filter_known_languages,
    train_language_filter,
)
from gaugebook.operators import skew
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import append_to_table, assert_same_rows, make_df, read_pandas

# Synthetic languages, each defined by its syllables.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu we xa yo",
    "bb": "sch ung ber eit lich ta mi ö",
    "cc": "да не по ко ли ст",
}


def labelled(spark, syllables_by_lang=SYLLABLES, extra=()):
    rows = [
        (random_text(seed, 150, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for seed in range(100, 112)
    ]
    return make_df(spark, "text string, lang string", [*rows, *extra])


@pytest.fixture(scope="module")
def model(spark):
    mislabelled_row = (random_text(1, 150, SYLLABLES["cc"]), "aa")
    noisy_rows = [(None, "zz"), ("123", "yy"), ("text", None), *[mislabelled_row] * 50]
    return train_language_filter(labelled(spark, extra=noisy_rows))


def predictions(spark, model, texts):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [
        (row.lang_pred, row.score)
        for row in predictions_df.select("lang_pred", "score").collect()
    ]


def reference_language_score(text, model):
    """With one language and no unknown letter, it is the score before false positives are taken off."""
    return language_id._predict_languages([text], model.slots, np.zeros(1))[1][0]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    result_pdf = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(read_pandas(sample_dir, "documents"))
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98
    assert result_pdf.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [
        "cc" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "aa"
        for doc_id in range(24)
    ]
    rows = [
        (doc_id, random_text(doc_id, 50, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    append_to_table(tmp_path, "documents", rows)
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_training_uses_all_texts_of_high_resource_language(spark):
    # Each synthetic text is a single unique letter.
    docs_df = make_df(
        spark,
        "text string, lang string",
        [(chr(0x4E00 + n), "aa") for n in range(12_000)],
    )
    assert (
        identify_languages(docs_df, train_language_filter(docs_df))
        .where("score < 1")
        .count()
        == 0
    )


@pytest.mark.parametrize("rows_per_task", [skew.ROWS_PER_TASK, 500])
def test_threshold_is_calibrated_by_cross_validation(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(0)
    syllables = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(400)
    )
    texts = [random_text(seed, 12, syllables) for seed in range(3_000)]
    docs_df = make_df(
        spark,
        "text string, lang string",
        [(text, "aa") for text in [*texts, *texts[:1] * 500, "123", None]],
    )
    full_model = train_language_filter(docs_df)
    held_out_scores = []
    for fold in range(4):
        fold_model = train_language_filter(docs_df.where(f"crc32(text) % 4 != {fold}"))
        held_out = (text for text in texts if zlib.crc32(text.encode()) % 4 == fold)
        held_out_scores += [
            reference_language_score(text, fold_model) for text in held_out
        ]
    shuffled_scores = [
        reference_language_score(language_id._shuffle_characters(text), full_model)
        for text in texts
    ]
    expected = (np.quantile(held_out_scores, 0.05) + np.median(shuffled_scores)) / 2
    assert calibrate_coverage_thresholds(docs_df, full_model) == pytest.approx(
        {"aa": expected}, abs=1e-12
    )


def test_identifies_short_uppercase_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    results = predictions(
        spark,
        model,
        [random_text(7, 4, syllables).upper() for syllables in SYLLABLES.values()],
    )
    assert [lang for lang, _ in results] == list(SYLLABLES)
    assert all(score > 0.7 for _, score in results)


def test_long_text_is_scored_without_truncation(spark, model):
    text = random_text(1, 30_000) + " " + random_text(2, 60_000, SYLLABLES["cc"])
    ((lang, score),) = predictions(spark, model, [text])
    assert lang == "cc" and score == pytest.approx(2 / 3, abs=0.02)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predictions(spark, model, [None, "", " \n", "12 + 3 = 15!", "́", "🙂"])
        == [("und", 0)] * 6
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_filter(
        labelled(spark, dict.fromkeys(["y", "x"], SYLLABLES["aa"]))
    )
    assert [
        lang for lang, _ in predictions(spark, tied_model, [random_text(1, 20), "漢字"])
    ] == ["x", "x"]


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(0)
    bigrams = [
        first + second
        for first in string.ascii_lowercase
        for second in string.ascii_lowercase
    ]
    syllables_by_lang = {
        f"l{n:02d}": " ".join(rng.sample(bigrams, 8)) for n in range(19)
    }
    texts = [random_text(1, 30, syllables) for syllables in syllables_by_lang.values()]
    results = predictions(
        spark, train_language_filter(labelled(spark, syllables_by_lang)), texts
    )
    assert [lang for lang, _ in results] == list(syllables_by_lang)


def test_scores_correct_for_false_positives_of_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_SLOT_BITS", 12)
    saturated_model = train_language_filter(
        labelled(spark, {"poor": "да не по", "rich": " ".join(string.ascii_lowercase)})
    )
    assert saturated_model.false_positive_rates[1] > 0.4
    unknown_text = random_text(
        1, 3000, " ".join("αβγδεζηθικλμνξοπρστυφχψω" + "אבגדהוזחטיכלמנסעפצקרשת")
    )
    ((lang, score),) = predictions(
        spark, saturated_model, [f"{unknown_text} {random_text(2, 450, 'да не по')}"]
    )
    assert lang == "poor" and 0.15 < score < 0.4


def test_filter_keeps_known_languages_and_preserves_schema(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (20, "αβγ δεζ ηθι")])
    rejected_df = docs_df.exceptAll(filter_known_languages(docs_df, model))
    assert_same_rows(
        rejected_df.select("doc_id"), [(1,), (2,), (3,), (6,), (8,), (None,), (20,)]
    )
    filtered_df = filter_known_languages(docs_df, model, min_score=0.7)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        filtered_df,
        docs_df.where(
            "text RLIKE '(?i)^(ka|lo|mi|nu|pe|ra|si|to|vu|we|xa|yo)'"
        ).collect(),
    )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = train_language_filter(labelled(spark, {}))
    assert predictions(spark, untrained_model, ["text"]) == [("und", 0)]
    filtered_df = filter_known_languages(
        documents(spark, [(1, "text"), (2, "123"), (3, None)]), untrained_model
    )
    assert_same_rows(filtered_df.select("doc_id"), [(1,)])


def test_empty_input(spark, model):
    assert predictions(spark, model, []) == []
