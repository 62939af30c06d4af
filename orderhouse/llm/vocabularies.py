"""Loaders for pretrained subword vocabularies. No vocabularies are trained here."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# The SentencePiece word-start marker and the WordPiece continuation prefix.
WORD_START = "▁"
CONTINUATION = "##"


class WordPieces(NamedTuple):
    """A subword vocabulary split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return str(Path(directory, filename))


def read_word_pieces(path: str) -> WordPieces:
    """Read a SentencePiece ``.model`` file, or a WordPiece vocabulary with one piece per line."""
    if path.endswith(".model"):
        pieces = _load_sentencepiece_scores(path)
        starting = {piece[1:] for piece in pieces if piece.startswith(WORD_START)}
        continuing = {piece for piece in pieces if not piece.startswith(WORD_START)}
    else:
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        starting = {piece for piece in pieces if not piece.startswith(CONTINUATION)}
        continuing = {piece[2:] for piece in pieces if piece.startswith(CONTINUATION)}
    return WordPieces(frozenset(starting - {""}), frozenset(continuing - {""}))


def read_piece_scores(path: str) -> dict[str, float]:
    """Read a SentencePiece model's log weights by piece, replacing word-start markers with spaces.

    Unigram models store log weights directly. BPE models store negated ranks, which are converted
    to log weights using Zipf's law.
    """
    pieces = _load_sentencepiece_scores(path)
    scores = np.array(list(pieces.values()))
    if (scores == np.rint(scores)).all():
        scores = -np.log1p(np.minimum(-scores, len(scores)))
    return {
        piece.replace(WORD_START, " "): score
        for piece, score in zip(pieces, scores.tolist())
    }


def _load_sentencepiece_scores(path: str) -> dict[str, float]:
    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    )
    return {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
