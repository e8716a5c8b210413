"""Vectorized tokenization and word-shape feature extraction for batches of text.

A token is a run of letters and digits, a newline, or any other single non-whitespace character. Its *shape* encodes its
character classes, its length bucket, and whether it directly follows the previous token. Its features are the shapes
and *cues* in its context window. Cues are the few words, such as "phone", that training found to be informative.
"""

import string
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gaugebook.llm.arrays import (
    flatten_code_points,
    map_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
)

SHAPE_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
CUE_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
# Offsets whose shapes are also combined into one feature, e.g. to capture the three digit groups of a date.
SHAPE_PATTERNS = ((-1, 0, 1), (-2, 0, 2))

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_MARK = 16
_STARTS_UPPER = 16
_LENGTH_BOUNDS = (2, 3, 4, 5, 6, 9, 14, 20)
_LENGTH_CLASS = np.digitize(np.arange(_LENGTH_BOUNDS[-1] + 1), _LENGTH_BOUNDS)
_N_WORD_SHAPES = 32 * (len(_LENGTH_BOUNDS) + 1)
# Word shapes, ASCII symbols and one shape for all other symbols, each adjacent to the previous token or not.
# Shape 0 is padding for positions outside the text.
_N_SHAPES = 2 * (_N_WORD_SHAPES + 129) + 1
_N_PATTERN_HASHES = 2**12
_CONTEXT_RADIUS = max(map(abs, SHAPE_CONTEXT_OFFSETS + CUE_CONTEXT_OFFSETS))


class Tokens(NamedTuple):
    """The tokens of a batch of texts. ``starts`` and ``stops`` are code point offsets within each text."""

    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    shapes: np.ndarray
    words: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    """Tokenize ``texts``. ``words`` hashes each token's length and its lowercased leading and trailing characters."""
    code_points, text_offsets = flatten_code_points([f" {text} " for text in texts])
    char_classes = map_code_points(code_points, _classify_character, np.uint8)
    in_word = (char_classes != 0) & (char_classes != _MARK)
    is_boundary = ~(in_word[1:] & in_word[:-1])
    starts = np.flatnonzero(is_boundary & (char_classes[1:] != 0)) + 1
    stops = np.flatnonzero(is_boundary & (char_classes[:-1] != 0)) + 1
    lengths = stops - starts
    first_classes = char_classes.take(starts)

    word_shapes = np.bitwise_or.reduceat(char_classes, starts).astype(np.int64)
    # The hexadecimal flag is only informative for words that contain a digit.
    word_shapes &= np.where(word_shapes & _DIGIT, _MARK - 1, _LOWER | _UPPER)
    word_shapes += _STARTS_UPPER * (
        first_classes & _UPPER != 0
    ) + 32 * _LENGTH_CLASS.take(lengths, mode="clip")
    shapes = np.where(
        first_classes == _MARK,
        _N_WORD_SHAPES + np.minimum(code_points.take(starts), 128),
        word_shapes,
    )

    word_hashes = lengths.astype(np.uint64)
    for i in range(3):
        char_offsets = np.minimum(i, lengths - 1)
        leading, trailing = (
            code_points.take(indices) | np.uint64(0x20)
            for indices in (starts + char_offsets, stops - 1 - char_offsets)
        )
        word_hashes = mix64(
            word_hashes + (leading << np.uint64(42)) + (trailing << np.uint64(21))
        )
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(offsets))
    return Tokens(
        offsets,
        starts - text_starts,
        stops - text_starts,
        1 + 2 * shapes + (char_classes.take(starts - 1) != 0),
        word_hashes,
    )


def tokenize_in_chunks(text: str, chunk_size: int) -> Tokens:
    """Compute ``tokenize([text])`` in chunks to reduce peak memory. Chunks end at a space, so no token is affected."""
    chunks, start = [], 0
    while start < len(text) or not chunks:
        stop = text.find(" ", start + chunk_size) + 1 or len(text)
        tokens = tokenize([text[start:stop]])
        chunks.append(
            (tokens.starts + start, tokens.stops + start, tokens.shapes, tokens.words)
        )
        start = stop
    starts, stops, shapes, word_hashes = map(np.concatenate, zip(*chunks, strict=True))
    return Tokens(lengths_to_offsets([len(starts)]), starts, stops, shapes, word_hashes)


def count_features(cues: np.ndarray) -> int:
    """Return the number of distinct features that ``extract_features`` can produce."""
    return sum(_template_sizes(cues))


def extract_features(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    """Return feature ids, one row per template and one column per token. ``cues`` holds the sorted cue word hashes."""
    cue_positions = np.searchsorted(cues, tokens.words, "right")
    cue_ids = cue_positions * (
        np.append(np.uint64(0), cues).take(cue_positions) == tokens.words
    )
    padded_indices = np.arange(len(cue_positions)) + _CONTEXT_RADIUS * (
        offsets_to_segment_ids(tokens.offsets) + 1
    )
    padded_shapes, padded_cues = np.zeros(
        (2, len(cue_positions) + _CONTEXT_RADIUS * len(tokens.offsets)), np.int32
    )
    padded_shapes[padded_indices], padded_cues[padded_indices] = tokens.shapes, cue_ids
    shape_at = {
        offset: padded_shapes.take(padded_indices + offset)
        for offset in SHAPE_CONTEXT_OFFSETS
    }
    pattern_hashes = (
        (shape_at[a] * 1_237 + shape_at[b] * 211 + shape_at[c])
        & (_N_PATTERN_HASHES - 1)
        for a, b, c in SHAPE_PATTERNS
    )
    cue_rows = (
        padded_cues.take(padded_indices + offset) for offset in CUE_CONTEXT_OFFSETS
    )
    features = np.stack(
        [np.zeros_like(shape_at[0]), *shape_at.values(), *pattern_hashes, *cue_rows]
    )
    features += lengths_to_offsets(_template_sizes(cues))[:-1, None].astype(np.int32)
    return features


def iter_feature_blocks(
    tokens: Tokens, cues: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Yield the columns of ``extract_features``, ``block_size`` at a time. Context windows cross block boundaries."""
    for start in range(0, len(tokens.words), block_size):
        context_start, context_stop = (
            max(0, start - _CONTEXT_RADIUS),
            start + block_size + _CONTEXT_RADIUS,
        )
        context = Tokens(
            np.clip(tokens.offsets, context_start, context_stop) - context_start,
            *(values[context_start:context_stop] for values in tokens[1:]),
        )
        yield extract_features(context, cues)[
            :, start - context_start : start - context_start + block_size
        ]


def _template_sizes(cues: np.ndarray) -> list[int]:
    """Return the feature count of each template. The first holds only the bias feature 0, shared by every token."""
    shape_sizes = [_N_SHAPES] * len(SHAPE_CONTEXT_OFFSETS) + [_N_PATTERN_HASHES] * len(
        SHAPE_PATTERNS
    )
    return [1, *shape_sizes, *[len(cues) + 1] * len(CUE_CONTEXT_OFFSETS)]


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return (_UPPER if character.isupper() else _LOWER) | _NOT_HEX * (
            character not in string.hexdigits
        )
    return 0 if character.isspace() and character != "\n" else _MARK
