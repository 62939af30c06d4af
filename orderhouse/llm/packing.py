"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are packed with bounded-space best fit (Csirik and Johnson, "Bounded space on-line bin packing:
best is better than first", 2001) in many independent streams.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from orderhouse.llm import documents
from orderhouse.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    map_texts,
    iter_sorted_groups,
)
from orderhouse.llm.plain_words import supports_fast_path, make_fast_path_encoder
from orderhouse.llm.words import WordCache, Words

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WINDOWS_PER_STREAM = 16
_SEQUENCES_PER_STREAM = 2**32
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\n"

# Maps a batch of texts to their concatenated token ids and the offsets delimiting each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class OpenBins:
    """A best-fit bin packer that keeps at most ``max_open_bins`` bins open.

    Bit ``n`` of ``_spaces`` is set when an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces, self._bins = 0, defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin it fits in, and return the bin id and the item's offset.

        If it fits in none, open a new bin, closing the fullest if the limit would be exceeded.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - length:
            if self._open == self._limit:
                self._take_fullest(1)
            self._bins[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, required_space: int) -> tuple[int, int]:
        fit_mask = self._spaces >> required_space
        free_space = required_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of at most ``length`` tokens.

    Returns ``doc_id, piece, start, length`` and ``ids`` as little-endian 32-bit integers. A null or
    empty text yields only ``end_id``. Rows with a null or duplicate id are processed normally.

    ``word_by_word`` tokenizes each distinct word once, which is several times faster. It is only
    correct for tokenizers that split on whitespace and discard it.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)
    use_fast_path = supports_fast_path(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_bc.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _make_word_encoder(tokenizer, use_fast_path)
            if word_by_word
            else _make_text_encoder(tokenizer)
        )
        for chunk in iter_chunks(batches):
            ids, offsets = encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _pieces(
                chunk["doc_id"],
                terminated_ids,
                offsets + np.arange(len(offsets)),
                length,
            )

    return map_texts(
        docs_df.select(documents.doc_id(), documents.text()),
        tokenize_partition,
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces_df: DataFrame,
    n_documents: int,
    *,
    length: int = SEQUENCE_LENGTH,
    open_bins: int = 1024,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of approximately ``n_documents`` documents.

    Pieces are hashed into windows of about ``open_bins`` documents, regardless of source. Windows
    are grouped into streams that each use one set of open bins, and each window is packed longest
    piece first. Ties are broken by id, so the result is independent of partitioning and task retries.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through.
    """
    window_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"), F.lit(n_documents // open_bins + 1)
    )
    stream_base_id = F.floor(window_id / _WINDOWS_PER_STREAM) * _SEQUENCES_PER_STREAM
    streams_df = pieces_df.drop("sequence_id", "offset").withColumn(
        "sequence_id", stream_base_id
    )
    sorted_df = streams_df.repartition("sequence_id").sortWithinPartitions(
        window_id, F.desc("length"), "doc_id", "piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for base_id, stream in iter_sorted_groups(batches, "sequence_id"):
            bins = OpenBins(length, open_bins)
            for batch in stream:
                bin_ids, offsets = np.array(
                    list(map(bins.place, batch["length"].to_pylist()))
                ).T
                packed_batch = batch.drop_columns("sequence_id")
                packed_batch = packed_batch.append_column(
                    "sequence_id", pa.array(base_id + bin_ids)
                )
                yield packed_batch.append_column("offset", pa.array(offsets))

    return sorted_df.mapInArrow(
        pack_partition, StructType(list(streams_df.schema)).add("offset", "long")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _make_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(_encode_text(tokenizer, text.as_py()), np.uint32) for text in texts
        ]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    return encode


def _make_word_encoder(tokenizer: Tokenizer, use_fast_path: bool) -> Encoder:
    # Words contain no whitespace, so a newline token can delimit them in one call without offsets.
    tokenizer.add_special_tokens([_WORD_SEPARATOR])
    separator_id = tokenizer.token_to_id(_WORD_SEPARATOR)

    def encode_words(words: list[str]) -> pa.Array:
        joined_texts = (
            _WORD_SEPARATOR.join([*batch, ""])
            for batch in batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(_encode_text(tokenizer, text) for text in joined_texts),
            np.uint32,
        )
        lengths = np.diff(np.flatnonzero(ids == separator_id), prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), ids[ids != separator_id]
        )

    cached_encoder = WordCache(
        make_fast_path_encoder(tokenizer, encode_words)
        if use_fast_path
        else encode_words
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return words.expand(cached_encoder(words.distinct))

    return encode


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(doc_offsets) // length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_offsets = np.append(
        doc_offsets[doc_indices] + piece_indices * length, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * length,
            "length": np.diff(piece_offsets),
            "ids": pa.array(
                [piece.tobytes() for piece in np.split(token_ids, piece_offsets[1:-1])],
                pa.binary(),
            ),
        }
    )
