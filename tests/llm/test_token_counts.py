"""Test token counts against a reference WordPiece tokenizer that materializes the tokens."""

import random
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from orderhouse.llm import queries
from orderhouse.llm.token_counts import LongestMatchAutomaton, count_tokens
from orderhouse.llm.vocabularies import WordPieces, read_word_pieces, get_tokenizer_path
from orderhouse.llm.words import WordCache
from tests.llm.corpora import make_corpus, make_edge_case_rows
from tests.support import assert_same_rows, rows_of


def make_tokenizer(pieces: WordPieces) -> Tokenizer:
    tokens = dict.fromkeys(
        ["[UNK]", *pieces.starting, *(f"##{p}" for p in pieces.continuing)]
    )
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordPiece(vocab, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(rows: list[tuple], pieces: WordPieces) -> list[tuple]:
    encodings = make_tokenizer(pieces).encode_batch([text or "" for _, text in rows])
    counts = ((len(set(e.word_ids)), len(e.ids), e.ids.count(0)) for e in encodings)
    return [(doc_id, *doc_counts) for (doc_id, _), doc_counts in zip(rows, counts)]


def test_matches_reference_on_all_short_words_with_random_vocabularies():
    rng = random.Random(0)
    words = [
        "".join(letters) for n in range(1, 8) for letters in product("ab", repeat=n)
    ]
    for _ in range(60):
        pieces = WordPieces(*(frozenset(rng.sample(words[:30], 9)) for _ in range(2)))
        encodings = map(make_tokenizer(pieces).encode, words)
        expected = [
            None if 0 in encoding.ids else len(encoding.ids) for encoding in encodings
        ]
        assert list(map(LongestMatchAutomaton(pieces).count, words)) == expected


def test_matches_reference_on_sample_documents(spark, folder, supplied):
    pieces = read_word_pieces(get_tokenizer_path(queries.SUBWORD_VOCABULARY))
    actual = rows_of(queries.document_token_counts(spark, folder))
    assert_same_rows(actual, reference_token_counts(supplied, pieces))


def test_handles_edge_cases_with_plain_text_vocabulary(spark, tmp_path):
    tokens = ["zo", "caf", "1234", ",", "x" * 2_999, *"abcdefghijklmnopqrstuvwxyzéë"]
    (tmp_path / "vocab.txt").write_text(
        "".join(f"{token}\n##{token}\n" for token in tokens)
    )
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    actual = rows_of(
        count_tokens(make_corpus(spark, make_edge_case_rows()), pieces, lowercase=True)
    )
    lowercased_rows = [
        (doc_id, text and text.lower()) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(actual, reference_token_counts(lowercased_rows, pieces))


def test_full_cache_returns_correct_values_and_computes_only_misses():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=20)
    for words in (["bb", "a"], ["ccc", "a", "bb"], ["a", "ccc"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["bb", "a", "ccc", "ccc"]
