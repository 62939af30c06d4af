"""Array representation of the words in a task's texts, tokenized on ASCII whitespace."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderhouse.llm.batches import lengths_to_offsets

MAX_CACHE_BYTES = 32 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        non_empty = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[non_empty],
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per distinct word) over the words of each text."""
        sums = np.bincount(self.owners(), values[self.codes], len(self.bounds) - 1)
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def expand(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map words to ``lists`` (one per distinct word); return flat items and text offsets."""
        expanded = lists.take(self.codes)
        return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[
            self.bounds
        ].astype(np.int64)


class WordCache:
    """Memoize an expensive per-word function until the cache reaches ``max_bytes``.

    Frequent words appear early, so no eviction is needed.
    """

    def __init__(
        self,
        function: Callable[[list[str]], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = function([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_results = self._function(new_words.to_numpy(zero_copy_only=False).tolist())
        results = pa.concat_arrays(
            [self._results.filter(positions.is_valid()), new_results]
        )
        if self._words.nbytes + self._results.nbytes < self._max_bytes:
            self._words = pa.concat_arrays([self._words, new_words.cast(pa.string())])
            self._results = pa.concat_arrays([self._results, new_results])
        return results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
