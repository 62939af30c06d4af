"""Tokenizer fast path that calls the model directly for words that are trivial to preprocess.

Normalizing and pre-tokenizing a word costs three times as much as applying its BPE merges.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderhouse.llm.words import WordCache, Words

# Maps each word to a list of token IDs.
WordEncoder = Callable[[list[str]], pa.Array]

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Precomposed Latin and Cyrillic letters that lowercase to a single character.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]"
# ASCII punctuation, excluding the apostrophe (contractions) and the pipe (special tokens).
_PUNCTUATION = r"[!-&(-/:-@\[-`{}~]"
_PLAIN_WORD_PATTERN = rf"\A(?P<before>{_PUNCTUATION}*)(?P<letters>{_LETTERS}+)(?P<after>{_PUNCTUATION}*)\z"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
]


def supports_fast_path(tokenizer_json: str) -> bool:
    """Return whether the tokenizer's JSON config preprocesses words the same way as the fast path."""
    config = json.loads(tokenizer_json)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all("|" in token["content"] for token in config.get("added_tokens", []))
    )


def make_fast_path_encoder(
    tokenizer: Tokenizer, fallback_encoder: WordEncoder
) -> WordEncoder:
    """Build an encoder that passes a word's letters and surrounding punctuation to the model."""
    tokenize = tokenizer.model.tokenize

    @WordCache
    def encode_segments(segments: list[str]) -> pa.Array:
        byte_level_text = (
            " ".join([*segments, ""])
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_UNICODE)
        )
        ids, offsets = [], [0]
        for segment in byte_level_text.split(_BYTE_TO_UNICODE[ord(" ")])[:-1]:
            ids += [token.id for token in tokenize(segment)]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))

    def encode(words: list[str]) -> pa.Array:
        matches = pc.extract_regex(pa.array(words, pa.string()), _PLAIN_WORD_PATTERN)
        needs_fallback = matches.is_null().to_numpy(zero_copy_only=False)
        segments = pc.utf8_lower(
            pa.concat_arrays(matches.drop_null().flatten())
        ).dictionary_encode()
        codes = segments.indices.to_numpy().reshape(3, -1).T.ravel()
        word_segments = Words(
            segments.dictionary, codes, np.arange(0, len(codes) + 1, 3)
        )
        ids, offsets = word_segments.expand(encode_segments(word_segments.distinct))
        fallback_ids = fallback_encoder(
            [words[i] for i in np.flatnonzero(needs_fallback)]
        )
        encoded = pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids), fallback_ids]
        )
        return encoded.take(
            np.argsort(np.argsort(needs_fallback, stable=True), stable=True)
        )

    return encode
