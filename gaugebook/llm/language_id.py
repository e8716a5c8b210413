"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every language has a Bloom filter of its typical n-grams. All filters have the same size and hash functions and are
stored slot by slot, so that one probe returns the bitmask of all languages that contain an n-gram. The predicted
language is the one with the highest hit rate after correcting for expected false positives.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from gaugebook.llm.arrays import (
    flatten_code_points,
    map_code_points,
    offsets_to_segment_ids,
    mix64,
    split_batches,
    slice_by_bytes,
)
from gaugebook.llm.documents import TEXT_OR_EMPTY
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.quantiles import compute_exact_quantiles
from gaugebook.operators.skew import LookupTable
from gaugebook.scratch import checkpoint, pin_partitions

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 3, 4)
MIN_FREQUENCY = 5e-6
MIN_RATIO = 1 / 3
MAX_SLOT_BITS = 20
MAX_FILTER_BYTES = 32 * 2**20
_BATCH_CHARACTERS = 2**17
_N_FOLDS = 4
_STANDARD_ERRORS = 3
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slots[i // 8]`` holds the filter for ``languages[i]``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filter(
    labelled_df: DataFrame,
    min_frequency: float = MIN_FREQUENCY,
    min_ratio: float = MIN_RATIO,
) -> LanguageFilter:
    """Train the filter on the ``text`` and ``lang`` columns, ignoring rows where either is missing.

    Training uses all distinct texts of each language. A language's filter contains the n-grams that make up at least
    ``min_frequency`` of its n-grams and are at least ``min_ratio`` times as frequent in it as in any other language;
    the ratio filters out noise from quotations and mislabelled rows. The size is capped at ``MAX_FILTER_BYTES``, so a
    very large number of languages means fewer slots and more false positives.
    """
    counts = _aggregate_ngram_counts(
        _deduplicate_texts(labelled_df).selectExpr("*", "0 AS fold")
    )
    return _build_language_filter(counts, min_frequency, min_ratio)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams found in that language.

    Reads only ``text``, without truncation. Returns ``und`` with score 0 if the text is null or has no letters, or if
    the model has no languages. Ties go to the language whose name sorts first. All rows are preserved, and existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.false_positive_rates)
    )
    labels = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            _predict_languages(texts[batch_slice].to_pylist(), *broadcast_model.value)
            for batch_slice in slice_by_bytes(texts, _BATCH_CHARACTERS)
        ]
        lang_indices, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.StructArray.from_arrays(
            [labels.take(lang_indices), scores], ["lang_pred", "score"]
        )

    prediction = predict(expr(TEXT_OR_EMPTY))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def calibrate_coverage_thresholds(
    labelled_df: DataFrame, model: LanguageFilter
) -> dict[str, float]:
    """Return per-language coverage thresholds for rejecting gibberish and unknown languages in the same script.

    Coverage is the fraction of a text's n-grams found in any language, excluding unknown letters, so mixing known
    languages or quoting a foreign script does not lower it. It is measured on the distinct texts with four-fold
    cross-validation. The threshold is the midpoint between a language's 5th percentile coverage and its median
    coverage with characters shuffled, capped at the former; both quantiles are exact. A language gets no threshold
    if none of the cross-validation filters recognizes its letters.
    """
    texts = pin_partitions(_deduplicate_texts(labelled_df)).selectExpr(
        "*", f"int(crc32(text) % {_N_FOLDS}) AS fold"
    )
    counts = _aggregate_ngram_counts(texts)
    broadcast = labelled_df.sparkSession.sparkContext.broadcast
    broadcast_slots = broadcast(model.slots)
    fold_slots = [
        broadcast(_build_language_filter(counts.where(f"fold != {fold}")).slots)
        for fold in range(_N_FOLDS)
    ]

    def compute_coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, fold, batch_texts in _batch_by_language_and_fold(
            batches, _BATCH_CHARACTERS
        ):
            clean, _ = _compute_ngram_coverage(batch_texts, fold_slots[fold].value)
            shuffled, _ = _compute_ngram_coverage(
                [_shuffle_characters(text) for text in batch_texts],
                broadcast_slots.value,
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(batch_texts)),
                    "clean": clean,
                    "shuffled": shuffled,
                }
            )

    coverage_df = (
        checkpoint(
            texts.mapInArrow(
                compute_coverage, "lang string, clean double, shuffled double"
            )
        )
        .selectExpr(
            "lang", "stack(2, true, clean, false, shuffled) AS (is_clean, value)"
        )
        .where("NOT isnan(value)")
    )
    quantiles = aggregate(
        compute_exact_quantiles(
            coverage_df, ["lang", "is_clean"], {"low": 0.05, "middle": 0.5}
        ),
        ["lang"],
        clean="max(if(is_clean, low, NULL))",
        shuffled="max(if(is_clean, NULL, middle))",
    )
    return {
        lang: min(clean, (clean + shuffled) / 2)
        for lang, clean, shuffled in quantiles.dropna().collect()
    }


def filter_known_languages(
    docs: DataFrame,
    model: LanguageFilter,
    min_score: float = 0.25,
    min_familiarity: Mapping[str, float] | None = None,
) -> DataFrame:
    """Drop documents that have no letters, score below ``min_score`` in every language, or have low n-gram coverage.

    Known letters alone score about 0.4, so the default rejects foreign scripts but keeps mixed texts. Pass the result
    of ``calibrate_coverage_thresholds`` as ``min_familiarity`` to also drop gibberish and unknown languages in a known
    script. Coverage may fall up to three standard errors below the predicted language's threshold, which tolerates a
    few unusual words. A model with no languages rejects only texts without letters. The schema is unchanged.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.false_positive_rates)
    )
    thresholds = np.array(
        [
            *(
                (min_familiarity or {}).get(language, 0.0)
                for language in model.languages
            ),
            0.0,
        ]
    )

    def compute_keep_mask(texts: list[str]) -> np.ndarray:
        lang_indices, scores = _predict_languages(texts, *broadcast_model.value)
        keep_mask = (scores > 0) & (scores >= min_score)
        # The score is a lower bound on coverage, so only the few texts scoring below the threshold need checking.
        for i in np.flatnonzero(keep_mask & (scores < thresholds[lang_indices])):
            keep_mask[i] = _meets_coverage_threshold(
                texts[i], broadcast_model.value[0], thresholds[lang_indices[i]]
            )
        return keep_mask

    @arrow_udf("boolean")
    def is_known(texts: pa.Array) -> pa.Array:
        masks = [
            compute_keep_mask(texts[batch_slice].to_pylist())
            for batch_slice in slice_by_bytes(texts, _BATCH_CHARACTERS)
        ]
        return pa.array(np.concatenate(masks))

    return docs.where(is_known(expr(TEXT_OR_EMPTY)))


def _deduplicate_texts(labelled_df: DataFrame) -> DataFrame:
    texts = labelled_df.selectExpr("string(lang) AS lang", "string(text) AS text")
    return texts.where("lang IS NOT NULL AND text != ''").distinct()


def _aggregate_ngram_counts(texts: DataFrame) -> DataFrame:
    """Count n-grams per language and fold, and checkpoint the result for reuse."""
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, fold bigint, gram bigint, n bigint"
    )
    return checkpoint(aggregate(partial_counts, ["lang", "fold", "gram"], n="sum(n)"))


def _build_language_filter(
    counts: DataFrame,
    min_frequency: float = MIN_FREQUENCY,
    min_ratio: float = MIN_RATIO,
) -> LanguageFilter:
    totals = LookupTable(aggregate(counts, ["lang"], total="sum(n)"), ["lang"])
    n_planes = max(1, math.ceil(totals.measured.n_rows / 8))
    slot_bits = min(MAX_SLOT_BITS, (MAX_FILTER_BYTES // n_planes).bit_length() - 1)

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        for slots in _get_probe_slots(
            ngrams["gram"].to_numpy().view(np.uint64), slot_bits
        ):
            bits[slots] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    selected_ngrams = (
        totals.join(aggregate(counts, ["lang", "gram"], n="sum(n)"))
        .selectExpr("lang", "gram", "n / total AS frequency")
        .where(f"frequency >= {min_frequency!r}")
        .selectExpr(
            "lang",
            "gram",
            "frequency / max(frequency) OVER (PARTITION BY gram) AS ratio",
        )
        .where(f"ratio >= {min_ratio!r}")
    )
    filters = sorted(
        selected_ngrams.groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
        .collect()
    )
    slots = np.zeros((n_planes, 2**slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(filters))
    for lang_index, (_, packed) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots[lang_index // 8] |= bits << lang_index % 8
        false_positive_rates[lang_index] = bits.mean() ** 2
    return LanguageFilter([row.lang for row in filters], slots, false_positive_rates)


def _compute_ngram_coverage(
    texts: list[str], slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's coverage (NaN if it has no n-grams) and n-gram count, excluding unknown letters."""

    def is_in_any_language(hashes: np.ndarray) -> np.ndarray:
        first_probe, second_probe = _get_probe_slots(
            hashes, slots.shape[1].bit_length() - 1
        )
        return (
            reduce(
                np.bitwise_or,
                (bits.take(first_probe) & bits.take(second_probe) for bits in slots),
            )
            != 0
        )

    characters = [
        chr(code_point)
        for code_point in np.flatnonzero(
            np.bincount(flatten_code_points([" ", *texts])[0])
        )
    ]
    letters = np.array([_fold_case(character) for character in characters], np.uint64)
    known_letters = dict(
        zip(characters, letters * is_in_any_language(mix64(letters)), strict=True)
    )
    counts = np.zeros((len(texts), 2), np.int64)
    for text_indices, hashes in _iter_ngram_hashes(texts, known_letters.get):
        counts += np.bincount(
            2 * text_indices + is_in_any_language(hashes), minlength=counts.size
        ).reshape(-1, 2)
    ngram_counts = counts.sum(axis=1)
    return counts[:, 1] / np.where(ngram_counts, ngram_counts, np.nan), ngram_counts


def _meets_coverage_threshold(text: str, slots: np.ndarray, threshold: float) -> bool:
    (coverage,), (ngram_count,) = _compute_ngram_coverage([text], slots)
    # N-grams starting at the same letter overlap, so count them as a single observation.
    n_letters = ngram_count / len(NGRAM_LENGTHS)
    return ngram_count > 0 and coverage >= threshold - _STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / n_letters
    )


def _shuffle_characters(text: str) -> str:
    return (
        np.random.default_rng(0)
        .permutation(flatten_code_points([text])[0])
        .tobytes()
        .decode("utf-32-le")
    )


def _predict_languages(
    texts: list[str], slots: np.ndarray, false_positive_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and score. An index equal to the language count means undetermined."""
    n_texts = len(texts)
    n_languages = len(false_positive_rates)
    if not n_languages:
        return np.zeros(n_texts, np.int64), np.zeros(n_texts)
    hits = np.zeros((n_texts, len(slots), 8))
    ngram_counts = np.zeros((n_texts, 1))
    for text_indices, hashes in _iter_ngram_hashes(texts, _fold_case):
        first_probe, second_probe = _get_probe_slots(
            hashes, slots.shape[1].bit_length() - 1
        )
        for plane, bits in enumerate(slots):
            masks = bits.take(first_probe) & bits.take(second_probe)
            mask_counts = np.bincount(
                text_indices * 256 + masks, minlength=256 * n_texts
            ).reshape(n_texts, 256)
            hits[:, plane] += mask_counts @ _BITS_OF_BYTE
        ngram_counts += mask_counts.sum(axis=1, keepdims=True)
    hit_rates = hits.reshape(n_texts, -1)[:, :n_languages] / np.maximum(ngram_counts, 1)
    scores = np.clip(
        (hit_rates - false_positive_rates) / np.maximum(1 - false_positive_rates, 1e-9),
        0,
        1,
    )
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    return (
        np.where(has_letter, scores.argmax(axis=1), n_languages),
        scores.max(axis=1) * has_letter,
    )


def _batch_by_language_and_fold(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[str, int, list[str]]]:
    """Yield ``(language, fold, texts)`` batches of bounded size."""
    for batch in batches:
        for language in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            for fold in lang_batch["fold"].unique():
                for sub_batch in split_batches(
                    [lang_batch.filter(pc.equal(lang_batch["fold"], fold))], max_bytes
                ):
                    yield language.as_py(), fold.as_py(), sub_batch["text"].to_pylist()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, fold, texts in _batch_by_language_and_fold(
        batches, 4 * _BATCH_CHARACTERS
    ):
        for _, hashes in _iter_ngram_hashes(texts, _fold_case, 4 * _BATCH_CHARACTERS):
            unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            keys = {
                "lang": pa.repeat(language, len(unique_hashes)),
                "fold": pa.repeat(fold, len(unique_hashes)),
            }
            yield pa.record_batch(keys | {"gram": unique_hashes, "n": counts})


def _iter_ngram_hashes(
    texts: list[str],
    normalize_char: Callable[[str], int],
    at_once: int = _BATCH_CHARACTERS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and n-gram hashes. N-grams may include word boundaries but never span words."""
    code_points, offsets = flatten_code_points([f" {text} " for text in texts])
    for start in range(0, len(code_points), at_once):
        letters = map_code_points(
            code_points[start : start + at_once + max(NGRAM_LENGTHS)],
            normalize_char,
            np.uint64,
        )
        text_indices = offsets_to_segment_ids(np.clip(offsets, start, start + at_once))
        is_letter = letters != 0
        hashes, in_word = mix64(letters), is_letter
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            if length in NGRAM_LENGTHS:
                positions = np.flatnonzero(in_word[:at_once])
                yield text_indices.take(positions), hashes.take(positions)
            hashes = mix64(hashes[:-1] + letters[length:])
            in_word = (
                is_letter[1:]
                if length == 1
                else in_word[:-1] & is_letter[length - 1 : -1]
            )


def _fold_case(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for a word separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _get_probe_slots(
    hashes: np.ndarray, slot_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive two Bloom filter slot indices from the high bits of each n-gram hash."""
    high_bits = (hashes >> np.uint64(64 - 2 * slot_bits)).view(np.int64)
    return high_bits >> slot_bits, high_bits & (2**slot_bits - 1)
