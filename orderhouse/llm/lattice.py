"""Word likelihoods under a unigram subword model, marginalized over all segmentations.

Based on Kudo, "Subword regularization" (ACL 2018). Lattices are built over UTF-8 bytes with byte
fallback, so every word has a nonzero probability.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

# This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR_BYTE = b"\xff"
_NONE = -1
_NODES_PER_BATCH = 2**12


class PieceTrie:
    """A trie of subword pieces, with probabilities indexed by piece id.

    The last probability is for the end-of-document token. That token, and any bytes missing from
    the vocabulary, get the vocabulary's lowest score.
    """

    def __init__(self, scores: Mapping[str, float]):
        min_score = min(scores.values(), default=0.0)
        pieces = {bytes([byte]): min_score for byte in range(ord(_SEPARATOR_BYTE))}
        pieces |= {piece.encode(): score for piece, score in scores.items() if piece}
        log_weights = np.array([*pieces.values(), min_score])
        self.probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))

        # Order prefixes by length, then value, so the edge keys are sorted for binary search.
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._edges = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array(
            [piece_ids.get(prefix, _NONE) for prefix in prefixes], np.int32
        )

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[p, n]`` is the id of the ``n + 1`` byte piece at ``p``, or -1.

        ``data`` must end with ``_SEPARATOR_BYTE``.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        columns = []
        while len(starts):
            keys = states << 8 | data[starts + len(columns)]
            edges = np.minimum(np.searchsorted(self._edges, keys), len(self._edges) - 1)
            is_match = self._edges[edges] == keys
            starts = starts[is_match]
            states = edges[is_match] + 1
            columns.append(np.full(len(data), _NONE, np.int32))
            columns[-1][starts] = self._pieces[states - 1]
        return np.stack(columns[:-1], axis=1)


class Lattices:
    """Concatenated segmentation lattices for a batch of words, each prefixed with a space.

    Node ``p`` precedes byte ``p``. A node that no piece spans is on every path, so a word's
    likelihood factorizes over the segments between such nodes. All segments are processed together,
    one byte per vectorized step, so long texts without spaces do not need many steps.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array, probabilities: np.ndarray):
        word_bytes = [
            b" " + word + _SEPARATOR_BYTE
            for word in np.asarray(words.cast(pa.large_binary()))
        ]
        self._pieces = trie.matches(np.frombuffer(b"".join(word_bytes), np.uint8))
        self._spans = np.arange(1, self._pieces.shape[1] + 1)
        self._weights = np.append(np.log(probabilities), -np.inf)
        self._firsts, self._lasts = _find_independent_segments(self._pieces)
        word_ends = np.cumsum([len(word) for word in word_bytes])
        self._owners = np.searchsorted(word_ends, self._firsts, "right")

        # The forward pass starts at each segment's first node, whose log probability must stay 0.
        self._forward = np.zeros(len(self._pieces))
        for nodes in self._inner_nodes(self._firsts, +1):
            self._forward[nodes] = self._arriving(nodes)
        self._totals = np.concatenate(
            [self._arriving(nodes) for nodes in _blocks(self._lasts)]
        )

    def log_likelihoods(self) -> np.ndarray:
        return np.bincount(self._owners, self._totals)

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        backward = np.zeros(len(self._pieces) + len(self._spans))
        for nodes in self._inner_nodes(self._lasts, -1):
            outgoing_scores = (
                backward[nodes[:, None] + self._spans]
                + self._weights[self._pieces[nodes]]
            )
            backward[nodes] = _logsumexp(outgoing_scores)

        nodes_per_segment = np.diff(self._firsts, append=len(self._pieces))
        log_scale = np.repeat(
            np.log(word_counts)[self._owners] - self._totals, nodes_per_segment
        )
        starts, spans = np.nonzero(self._pieces != _NONE)
        piece_ids = self._pieces[starts, spans]
        path_scores = (
            self._forward[starts]
            + self._weights[piece_ids]
            + backward[starts + spans + 1]
        )
        return np.bincount(
            piece_ids, np.exp(path_scores + log_scale[starts]), len(self._weights) - 1
        )

    def _arriving(self, nodes: np.ndarray) -> np.ndarray:
        sources = nodes[:, None] - self._spans
        piece_ids = self._pieces[sources, self._spans - 1]
        return _logsumexp(self._forward[sources] + self._weights[piece_ids])

    def _inner_nodes(
        self, start_nodes: np.ndarray, direction: int
    ) -> Iterator[np.ndarray]:
        nodes = start_nodes
        remaining = self._lasts - self._firsts
        while (is_active := remaining > 1).any():
            nodes = nodes[is_active] + direction
            remaining = remaining[is_active] - 1
            yield from _blocks(nodes)


def _find_independent_segments(piece_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end nodes of the minimal segments whose boundaries no piece crosses."""
    max_spans = np.zeros(len(piece_ids), np.int64)
    for span, column in enumerate(piece_ids.T, 1):
        max_spans[column != _NONE] = span
    nodes = np.arange(len(piece_ids))
    max_ends = np.maximum.accumulate(nodes + max_spans)
    boundaries = np.flatnonzero(np.append(0, max_ends[:-1]) <= nodes)
    in_word = max_spans[boundaries[:-1]] > 0
    return boundaries[:-1][in_word], boundaries[1:][in_word]


def _blocks(nodes: np.ndarray) -> Iterator[np.ndarray]:
    return (
        nodes[start : start + _NODES_PER_BATCH]
        for start in range(0, len(nodes), _NODES_PER_BATCH)
    )


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    row_max = terms.max(axis=1)
    return row_max + np.log(np.exp(terms - row_max[:, None]).sum(axis=1))
