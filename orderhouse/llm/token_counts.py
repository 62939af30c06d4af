"""Linear-time WordPiece token counting.

Based on Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization" (EMNLP 2021). The
paper stores the tokens to emit with each failure link; counting only needs the number of tokens.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderhouse.llm import documents
from orderhouse.llm.batches import iter_chunks, map_texts
from orderhouse.llm.vocabularies import WordPieces
from orderhouse.llm.words import WordCache, Words

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# As in BERT, split on whitespace and treat each punctuation mark or ASCII symbol as a word.
_WORD_PATTERN = r"[^\s\p{P}!-/:-@\[-`{-~]+|\S"
_START, _CONTINUE = 0, 1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links for longest-match tokenization without backtracking.

    When a state has no matching transition, greedy matching emits ``popped[state]`` tokens and
    resumes at ``failure[state]``, the state for the remaining suffix, or fails if that is ``None``.
    """

    def __init__(self, vocabulary: WordPieces):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(_START, piece) for piece in vocabulary.starting}
        terminal_states |= {
            self._insert(_CONTINUE, piece) for piece in vocabulary.continuing
        }

        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, state in self.children[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self.failure[state], self.popped[state] = _CONTINUE, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback is not None and char not in self.children[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback is not None:
                    self.failure[state], self.popped[state] = (
                        self.children[fallback][char],
                        popped,
                    )

    def count(self, word: str) -> int | None:
        """Return the word's token count, or ``None`` if greedy matching cannot tokenize it."""
        children = self.children
        failure = self.failure
        popped = self.popped
        state, num_tokens = _START, 0
        for char in word:
            while (next_state := children[state].get(char)) is None:
                num_tokens += popped[state]
                if (state := failure[state]) is None:
                    return None
            state = next_state
        while state != _CONTINUE:
            num_tokens += popped[state]
            if (state := failure[state]) is None:
                return None
        return num_tokens

    def _insert(self, state: int, piece: str) -> int:
        for char in piece:
            state = self.children[state].setdefault(char, len(self.children))
            if state == len(self.children):
                self.children.append({})
        return state


def count_tokens(
    docs: DataFrame, vocabulary: WordPieces, *, lowercase: bool = False
) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, n_unknown`` for each row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. There is no word length limit.
    Null and blank texts have zero counts. Rows with a null or duplicate ID are counted normally.
    """
    # The automaton is shipped to every task; its size scales with the vocabulary, not the corpus.
    automaton = LongestMatchAutomaton(vocabulary)

    def count_segment_tokens(segments: list[str]) -> pa.Array:
        count = automaton.count
        split = regex.compile(_WORD_PATTERN).findall
        counts = []
        for segment in map(str.lower, segments) if lowercase else segments:
            token_counts = (
                [count(segment)]
                if segment.isalnum()
                else [count(word) for word in split(segment)]
            )
            num_unknown = token_counts.count(None)
            counts += (
                len(token_counts),
                sum(filter(None, token_counts)) + num_unknown,
                num_unknown,
            )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(counts, pa.int32()), len(COUNT_COLUMNS)
        )

    def count_document_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = WordCache(count_segment_tokens)
        for chunk in iter_chunks(batches):
            segments = Words.of(chunk["text"])
            counts = np.asarray(cache(segments.distinct).flatten()).reshape(
                -1, len(COUNT_COLUMNS)
            )
            totals = dict(zip(COUNT_COLUMNS, map(segments.totals, counts.T)))
            yield pa.record_batch({"doc_id": chunk["doc_id"]} | totals)

    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return map_texts(
        docs.select(documents.doc_id(), documents.text()), count_document_tokens, schema
    )
