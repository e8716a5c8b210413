"""PII detection and redaction using regex patterns, plus a conditional random field (CRF) for what they miss.

The CRF assigns a BIO label to each token. Its features are word shapes and a few cue words, so a small labelled
dataset is enough to train it. Inference does not require a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from gaugebook.llm.arrays import offsets_to_segment_ids, slice_by_size, slice_by_bytes
from gaugebook.llm.crf import Crf, train, viterbi
from gaugebook.llm.documents import TEXT_OR_EMPTY
from gaugebook.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from gaugebook.llm.word_shapes import (
    CUE_CONTEXT_OFFSETS,
    count_features,
    iter_feature_blocks,
    extract_features,
    tokenize,
    tokenize_in_chunks,
)

MAX_CUES = 256
# PII is much rarer in a real corpus than in the training data, so bias every token towards the "outside" label.
OUTSIDE_LABEL_BIAS = 1.0
SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>"
)

_MIN_CUE_COUNT = 8
_BATCH_CHARACTERS = 2**19
_BLOCK_TOKENS = 2**17
_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("learned", pa.bool_()),
]


class Tagger(NamedTuple):
    """A trained CRF tagger with BIO labels: 0 is O, and 2i + 1 and 2i + 2 are B and I for ``kinds[i]``."""

    kinds: list[str]
    cues: np.ndarray
    field: Crf


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = 5_000,
    max_example_characters: int = 2_000,
) -> Tagger:
    """Train on rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and exclusive ``end`` in code points.

    Training runs on the driver using up to ``max_examples`` rows, sampled by text hash from texts no longer than
    ``max_example_characters``. Null spans are treated as empty. A tagger trained without any spans detects nothing.
    """
    spans_expr = "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans"
    eligible_df = labelled_df.where(
        f"length(text) <= {max_example_characters:d}"
    ).selectExpr("text", spans_expr)
    sample = (
        eligible_df.orderBy(xxhash64("text"), "text", "spans")
        .limit(max_examples)
        .collect()
    )
    labels = [
        [(span.kind, span.start, span.end) for span in row.spans or ()]
        for row in sample
    ]
    return fit_tagger([row.text for row in sample], labels)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` (in code points) of PII in ``text``.

    All regex matches are included. Tagger spans are flagged as ``learned`` and included only if they overlap no regex
    match. Spans are sorted by kind (regex kinds first), then by start. Null or empty text yields no spans.
    All rows are preserved regardless of their other columns. An existing ``spans`` column is overwritten.
    """

    @arrow_udf(SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _find_spans(tagger, texts)],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    return docs.withColumn("spans", find_spans_udf(expr(TEXT_OR_EMPTY)))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null text stays null. All rows and other columns are
    preserved.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                text and _redact_spans(text, spans)
                for text, spans in _find_spans(tagger, texts)
            ),
            pa.string(),
        )

    return docs.withColumn("text", redact_udf(col("text").cast("string")))


def fit_tagger(texts: list[str], spans: list[list[Span]]) -> Tagger:
    """Fit a tagger on texts and their spans. Frequent words that are overrepresented in or near spans become cues."""
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    tokens = tokenize(texts)
    labels = np.zeros(len(tokens.words), np.int64)
    for lo, hi, text_spans in zip(
        tokens.offsets, tokens.offsets[1:], spans, strict=False
    ):
        for kind, start, end in text_spans:
            token_indices = lo + np.flatnonzero(
                (tokens.stops[lo:hi] > start) & (tokens.starts[lo:hi] < end)
            )
            labels[token_indices] = 2 * kinds.index(kind) + 2
            labels[token_indices[:1]] -= 1

    is_near = np.any(
        [np.roll(labels, offset) for offset in CUE_CONTEXT_OFFSETS], axis=0
    )
    words, word_ids, counts = np.unique(
        tokens.words, return_inverse=True, return_counts=True
    )
    near_counts = np.bincount(word_ids[is_near], minlength=len(words))
    candidates = np.flatnonzero(
        (near_counts >= _MIN_CUE_COUNT)
        & (near_counts * len(labels) >= counts * is_near.sum())
    )
    cues = np.sort(
        words[
            candidates[np.argsort(-near_counts[candidates], kind="stable")[:MAX_CUES]]
        ]
    )

    label_ids = np.arange(2 * len(kinds) + 1)
    allowed_transitions = (
        (label_ids % 2 == 1)
        | (label_ids == 0)
        | ((label_ids[:, None] + 1) // 2 == label_ids // 2)
    )
    crf = train(
        extract_features(tokens, cues),
        labels,
        tokens.offsets,
        count_features(cues),
        allowed_transitions,
    )
    crf.emissions[0, 0] += OUTSIDE_LABEL_BIAS
    return Tagger(kinds, cues, crf)


def tag_texts(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Return the spans the CRF predicts for each text. Each text is decoded as one sequence, regardless of length."""
    spans_by_text: list[list[Span]] = [[] for _ in texts]
    for batch_slice in slice_by_size([len(text) for text in texts], _BATCH_CHARACTERS):
        batch = texts[batch_slice]
        tokens = (
            tokenize(batch)
            if len(batch) > 1
            else tokenize_in_chunks(batch[0], _BATCH_CHARACTERS)
        )
        labels = viterbi(
            tagger.field,
            iter_feature_blocks(tokens, tagger.cues, _BLOCK_TOKENS),
            tokens.offsets,
        )
        starts = np.flatnonzero(labels % 2)
        boundaries = np.append(
            np.flatnonzero((labels % 2 == 1) | (labels == 0)), len(labels)
        )
        ends = boundaries[np.searchsorted(boundaries, starts, "right")] - 1
        for first, last, text_index in zip(
            starts, ends, offsets_to_segment_ids(tokens.offsets)[starts], strict=True
        ):
            kind = tagger.kinds[labels[first] // 2]
            spans_by_text[batch_slice.start + text_index].append(
                (kind, int(tokens.starts[first]), int(tokens.stops[last]))
            )
    return spans_by_text


def _find_spans(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[str | None, list[tuple[str, int, int, bool]]]]:
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    }
    for batch_slice in slice_by_bytes(texts, 8 * _BATCH_CHARACTERS):
        batch = texts[batch_slice].to_pylist()
        for text, tagged in zip(
            batch, tag_texts(tagger, [text or "" for text in batch]), strict=True
        ):
            matched = find_pattern_spans(text or "")
            spans = [(*span, False) for span in matched] + [
                (*span, True) for span in _drop_overlapping_spans(matched, tagged)
            ]
            yield text, sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))


def _drop_overlapping_spans(
    existing_spans: list[Span], candidate_spans: list[Span]
) -> list[Span]:
    covered = bytearray(max((end for _, _, end in existing_spans), default=0))
    for _, start, end in existing_spans:
        covered[start:end] = b"\x01" * (end - start)
    return [
        (kind, start, end)
        for kind, start, end in candidate_spans
        if 1 not in covered[start:end]
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
