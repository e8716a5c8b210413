"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

import json
from itertools import permutations, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugebook.llm import tokenizing
from gaugebook.llm.jobs import FILE_TOKENIZER, PACKING_TOKENIZER
from gaugebook.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, random_text

EDGE_CASE_TEXT = st.text("aBstrelvmd' \n\t.<=1é̸́  \x1cΣİ漢", max_size=24)


def compare_tokenizers(config: bytes):
    encoder = TextEncoder(config)
    reference = Tokenizer.from_buffer(config)
    reference.encode_special_tokens = True

    def assert_matches_reference(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected

    return assert_matches_reference


@pytest.fixture(scope="module", params=[FILE_TOKENIZER, PACKING_TOKENIZER])
def compare(request):
    return compare_tokenizers(Path(resolve_vocabulary_path(request.param)).read_bytes())


def test_edge_case_texts_match_reference(compare):
    compare([""])
    compare([text or "" for _, text in EDGE_CASE_DOCUMENTS])


@settings(max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(max_size=12), min_size=1, max_size=6))
def test_arbitrary_texts_match_reference(compare, texts):
    compare(texts)


def test_all_one_and_two_byte_characters_at_word_boundaries(compare):
    compare(
        [
            "{0} {0}a{0}, {0}.\n{0}'s '{0}1  {0} \n{0}\n\n{0}{0}".format(chr(code))
            for code in range(0x800)
        ]
    )


def test_all_short_sequences_of_letters_punctuation_and_whitespace(compare):
    compare(
        ["".join(characters) for characters in product("sé'. \n\xa0\x00", repeat=5)]
    )


@pytest.mark.parametrize("pair", [["a", "Ā"], ["Ġ", "Ġ"]])
def test_vocabularies_that_merge_null_bytes_or_spaces(pair):
    config = json.loads(Path(resolve_vocabulary_path(FILE_TOKENIZER)).read_bytes())
    config["model"]["vocab"]["".join(pair)] = 50_257
    config["model"]["merges"].insert(0, pair)
    compare_tokenizers(json.dumps(config).encode())(
        ["a banana a\x00 a  ", "été  ", "a"]
    )


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_reordered_words_are_served_from_cache(name):
    encoder = TextEncoder(Path(resolve_vocabulary_path(name)).read_bytes())
    words = ["été", "über", "слово", "λέξη", "word"]
    encoder.encode(pa.array([f"{word} {word}.\n{word}" for word in words]), 7)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    encoder.encode(
        pa.array(["{} {} {}.\n{} {}".format(*order) for order in permutations(words)]),
        7,
    )
    encoder._tokenizer.encode_batch_fast.assert_not_called()
    assert len(encoder._memo._words) == 2 * len(words) + 1


def test_alphabetic_words_skip_pre_tokenization():
    encoder = TextEncoder(Path(resolve_vocabulary_path(FILE_TOKENIZER)).read_bytes())
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    encoder.encode(pa.array([random_text(0, 500, "ka lo é ßu ж") + "!"]), 7)
    encoder._tokenizer.encode_batch_fast.assert_called_once_with(
        ("!",), add_special_tokens=False
    )


def test_full_cache_does_not_affect_output(compare, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 3_000)
    for seed in range(12):
        compare([random_text(seed, 100)])


def test_context_dependent_tokenizer_falls_back_to_full_text():
    config = json.loads(Path(resolve_vocabulary_path(FILE_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    compare_tokenizers(json.dumps(config).encode())(["one,two.three", ""])


def test_unset_tokenizer_dir_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path(FILE_TOKENIZER)
