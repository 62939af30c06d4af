"""Test the fast path for plain words against the full tokenizer."""

from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderhouse.llm.plain_words import supports_fast_path, make_fast_path_encoder
from orderhouse.llm.queries import PACKING_TOKENIZER
from orderhouse.llm.vocabularies import get_tokenizer_path


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))


def get_fallback_words(tokenizer: Tokenizer, words: list[str]) -> list[str]:
    """Return the words sent to the fallback encoder, asserting that all IDs match the tokenizer."""
    expected_ids = {
        word: tokenizer.encode(word, add_special_tokens=False).ids for word in words
    }
    fallback_words = []

    def encode_fallback(batch: list[str]) -> pa.Array:
        fallback_words.extend(batch)
        return pa.array([expected_ids[word] for word in batch], pa.list_(pa.uint32()))

    assert make_fast_path_encoder(tokenizer, encode_fallback)(words).to_pylist() == [
        *map(expected_ids.get, words)
    ]
    return fallback_words


@pytest.mark.parametrize("plain", [[], ["Word", "(ÉTÉ),", "Straße!!", "Слово."]])
@pytest.mark.parametrize(
    "others", [[], ["it's", "<|endoftext|>", "a1", "e\u0301", "İz", ""]]
)
def test_only_non_plain_words_use_fallback_encoder(tokenizer, plain, others):
    assert get_fallback_words(tokenizer, sorted(plain + others)) == sorted(others)


def test_encoder_matches_tokenizer_for_any_character_and_position(tokenizer):
    templates = ("{0}", "{0}Ab", "A{0}b", "Ab{0}", "({0}s{0}.")
    words = [
        template.format(chr(code_point))
        for code_point in range(33, 0x500)
        for template in templates
    ]
    assert 0 < len(get_fallback_words(tokenizer, words)) < len(words)


def test_fast_path_is_disabled_for_unsupported_tokenizers(tokenizer):
    assert supports_fast_path(
        Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text("utf-8")
    )
    assert not supports_fast_path(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    tokenizer.add_special_tokens(["[MASK]"])
    assert not supports_fast_path(tokenizer.to_str())
