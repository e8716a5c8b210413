"""Tokenize texts within a task, caching token ids so that each distinct word is encoded only once."""

import codecs
import json
import os
import re
from collections.abc import Callable
from itertools import batched, pairwise
from pathlib import Path
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from gaugebook.llm.workers import PerWorker

BATCH_BYTES = 8 * 2**20
MEMO_BYTES = 48 * 2**20
_WORDS_PER_CALL = 64
_ID_LISTS = pa.list_(pa.int32())
# Split pattern for end-of-word vocabularies: contractions, letters, single digits and symbols. Drops whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Two-byte UTF-8 letters (Latin, Greek, Cyrillic, Hebrew, Arabic, etc.) that every tokenizer treats as letters:
# they are letters in both old and new Unicode versions, and remain so when lowercased.
_WIDE_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x80, 0x800))
    if ucd_3_2_0.category(letter).startswith("L")
    and (letter + letter.lower()).isalpha()
)
_IS_WIDE_LETTER = np.isin(
    np.arange(2**16), np.frombuffer(_WIDE_LETTERS.encode(), ">u2")
)
# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(256 + _INVISIBLE_BYTES.index(b) if b in _INVISIBLE_BYTES else b)
    for b in range(256)
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def create_shared_encoder(spark: SparkSession, tokenizer_path: str) -> PerWorker:
    """Create a per-worker ``TextEncoder``. The tokenizer file only needs to exist on the driver."""
    return PerWorker(spark, TextEncoder, Path(tokenizer_path).read_bytes())


class WordCache:
    """Cache of token ids by word. Above ``MEMO_BYTES`` it keeps only the older half, which holds the frequent words."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the token ids of each text, given a flat array of words and each text's offset into it."""
        dict_encoded = words.dictionary_encode()
        # Probe with the cached words to keep the hash table as small as the batch's vocabulary.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            new_words, cache_indices[misses] = dict_encoded.dictionary.take(
                misses
            ), len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        ids_per_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )


class TextEncoder:
    """Encoder that matches ``tokenizers`` without special tokens. Special token strings are encoded as plain text."""

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = self._merger = None
        if _supports_wordwise_encoding(config := json.loads(tokenizer_json)):
            self._memo = WordCache(self._encode_words)
            if _merges_stop_at_nul(config):
                self._merger = Tokenizer(self._tokenizer.model)
            else:
                self._n_letters = _count_letters_per_token(config["model"])

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids, with ``eos_id`` after each text, and the offsets of the texts."""
        encoded = (
            self._memo.encode(*_pre_tokenize(texts))
            if self._memo
            else _encode_each(self._tokenizer, texts)
        )
        ids, offsets = flatten_lists(encoded)
        return np.insert(ids.view(np.uint32), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        plain_pattern = (
            rf"\A ?[A-Za-z{_WIDE_LETTERS}]+\z" if self._merger else r"\A [A-Za-z]+\z"
        )
        encode_plain = self._merge_plain if self._merger else self._encode_plain
        is_plain = pc.match_substring_regex(words, plain_pattern).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            _encode_each(self._tokenizer, words.filter(~is_plain)),
            encode_plain(words.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _merge_plain(self, words: pa.Array) -> pa.Array:
        """Encode words that need no further splitting directly with the BPE model, using NUL as the word delimiter."""
        data, offsets = flatten_bytes(words)
        byte_chars, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], 0), "strict", _BYTE_CHARACTERS
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL]
        chunks = pa.array(
            [
                byte_chars[start:stop]
                for start, stop in pairwise([*starts, len(byte_chars)])
            ],
            pa.string(),
        )
        ids = _encode_each(self._merger, chunks).flatten().to_numpy()
        nul_indices = np.flatnonzero(
            ids == self._merger.token_to_id(_BYTE_CHARACTERS[0])
        )
        return to_list_array(
            np.delete(ids, nul_indices),
            np.append(0, nul_indices - np.arange(len(nul_indices))),
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed alphabetic words, concatenated for speed, then split the ids by letter count."""
        data, offsets = flatten_bytes(words)
        chunks = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
        ).view(pa.string())
        ids = _encode_each(self._tokenizer, chunks).flatten().to_numpy()
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._n_letters[ids]),
                offsets - np.arange(len(offsets)),
            ),
        )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    id_arrays = [pa.array([], _ID_LISTS)]
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    for batch in batched(strings, _WORDS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_arrays.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
    return pa.concat_arrays(id_arrays)


def _count_letters_per_token(model: dict) -> np.ndarray:
    """Return the number of ASCII letters of input text that each token id represents."""
    prefix, suffix = (
        model.get(option) or ""
        for option in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    counts = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    for token, token_id in model["vocab"].items():
        counts[token_id] = len(
            re.sub("[^A-Za-z]+", "", token.removeprefix(prefix).removesuffix(suffix))
        )
    return counts


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts between a letter and an ASCII non-letter, and before a space that precedes a letter.

    Also split before a line that starts with a letter, unless the previous line may end in whitespace, because how a
    whitespace run is split depends on what follows it. Letters are the ASCII letters and ``_WIDE_LETTERS``.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    wide_starts = np.flatnonzero(data & np.uint8(0xE0) == 0xC0)
    is_letter[wide_starts] = is_letter[1:][wide_starts] = _IS_WIDE_LETTER[
        data[wide_starts].astype(np.uint16) << 8 | data[1:][wide_starts]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_letter[1:]
    # A trailing space must not count as preceding the first letter of the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:-1] |= (
        (data[:-2].view(np.int8) > ord(" ")) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to split wherever ``_pre_tokenize`` does. Others receive whole texts."""
    normalizers = _get_stage_steps(config, "normalizer")
    pre_tokenizers = _get_stage_steps(config, "pre_tokenizer")
    if (
        config["model"]["type"] != "BPE"
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
    ):
        return False
    if any(not token["special"] for token in config["added_tokens"]):
        return False
    if any(
        step["type"] not in ("Split", "ByteLevel") or step.get("add_prefix_space")
        for step in pre_tokenizers
    ):
        return False
    if pre_tokenizers[0]["type"] == "ByteLevel":
        return pre_tokenizers[0].get("use_regex", True) and not normalizers
    word_end_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    return pre_tokenizers[0] == word_end_split and all(
        step in supported_normalizers for step in normalizers
    )


def _merges_stop_at_nul(config: dict) -> bool:
    """Return whether a wordwise tokenizer only applies BPE merges to a word's bytes and never merges a NUL byte."""
    model, nul = config["model"], _BYTE_CHARACTERS[0]
    if len(_get_stage_steps(config, "pre_tokenizer")) > 1:
        return False
    if any(
        model.get(option)
        for option in (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ):
        return False
    vocab = model["vocab"]
    return (
        all(byte in vocab for byte in _BYTE_CHARACTERS)
        and sum(nul in token for token in vocab) == 1
    )


def _get_stage_steps(config: dict, stage: str) -> list[dict]:
    step = config.get(stage)
    return step.get(f"{stage.replace('_', '')}s", [step]) if step else []
