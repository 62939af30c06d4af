"""Find repeated paths in a corpus's de Bruijn graph.

Each word k-gram is an edge from the node of its first k - 1 words to the node of its last k - 1,
and each document is a walk. All walks traverse a non-branching path together, so its interior nodes
can be skipped. As in Minkin, Pham and Medvedev's TwoPaCo (2017), only junctions are emitted: the
nodes where a walk starts or stops overlapping an earlier one. Joining each start to its end then
gives the compacted paths in one step, regardless of their length.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderhouse.llm.batches import iter_chunks, map_texts, find_run_offsets
from orderhouse.llm.words import Words
from orderhouse.scratch import Materializer

# A walk's visit to a node. Incoming and outgoing edges are identified by a hash of their k words.
_VISIT = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("node", "<u8"),
        ("came", "<u4"),
        ("went", "<u4"),
    ]
)
# An endpoint of an overlap with the walk of ``source_id``, at a relative offset of ``shift`` words.
_END = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("source_id", "<i8"),
        ("shift", "<i4"),
        ("opens", "?"),
    ]
)
_END_SCHEMA = "doc_id long, position int, source_id long, shift int, opens boolean"
_MESSAGE_SCHEMA = "part long, visits binary, ends binary"
_NO_EDGE = 0
# Number of node hash bits kept in addition to those that identify the graph partition.
_NODE_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_paths(
    texts: DataFrame,
    k: int,
    store: Materializer,
    *,
    part_bytes: int = 2**22,
    bits_per_shuffle: int = 10
) -> DataFrame:
    """Return ``doc_id, start, end, source_id, source_start`` for each repeated path.

    Words in ``[start, end)`` match those starting at ``source_start``, compared by hash only.

    Nodes are hash-partitioned, with each partition covering up to ``part_bytes`` of text, and their
    visits are batched into messages. A task writes to at most ``2**bits_per_shuffle`` partitions to
    keep messages large; more partitions require more shuffles. Each task resolves duplicates locally
    and forwards only the first traversal of each edge, so frequent passages cannot cause skew.
    """
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    partition_bits = ((total_bytes or 0) // part_bytes).bit_length()
    first_prefix_bits, *later_prefix_bits = [
        *range(bits_per_shuffle, partition_bits, bits_per_shuffle),
        partition_bits,
    ]

    def emit_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=part_bytes):
            visits, endpoints = _resolve_visits(_build_visits(chunk, k, partition_bits))
            salt = (
                xxh3_64_intdigest(visits[:1].tobytes() + endpoints[:1].tobytes())
                % 2**partition_bits
            )
            yield _partition_visits(
                visits, endpoints, salt, partition_bits, first_prefix_bits
            )

    def make_repartitioner(prefix_bits: int) -> Callable[[pa.Table], pa.Table]:
        # A chunk keeps its salt (the low bits of its partition ids) so it is grouped with the same
        # chunks at every node. Otherwise a path could start with one source and end with another.
        return lambda messages: pa.table(
            _partition_visits(
                *_resolve_messages(messages),
                messages["part"][0].as_py(),
                partition_bits,
                prefix_bits
            )
        )

    def extract_endpoints(messages: pa.Table) -> pa.Table:
        _, endpoints = _resolve_messages(messages)
        return pa.table(
            {name: np.ascontiguousarray(endpoints[name]) for name in _END.names}
        )

    # Sort so that a retried task builds the same chunks and resolves the same duplicates.
    messages = map_texts(
        texts.sortWithinPartitions("doc_id", "text"), emit_visits, _MESSAGE_SCHEMA
    )
    for prefix_bits in later_prefix_bits:
        messages = messages.groupBy("part").applyInArrow(
            make_repartitioner(prefix_bits), _MESSAGE_SCHEMA
        )
    return _compact_paths(
        store(messages.groupBy("part").applyInArrow(extract_endpoints, _END_SCHEMA)), k
    )


def _compact_paths(endpoints: DataFrame, k: int) -> DataFrame:
    """Join the nth overlap start to the nth overlap end for each pair of walks and shift."""
    walk_keys = ["doc_id", "source_id", "shift"]
    position_window = Window.partitionBy(*walk_keys, "opens").orderBy("position")
    numbered = endpoints.withColumn("nth", F.row_number().over(position_window))
    starts = numbered.filter("opens").select(
        *walk_keys, "nth", F.col("position").alias("start")
    )
    end = (F.col("position") + k - 1).alias("end")
    paths = starts.join(
        numbered.filter("NOT opens").select(*walk_keys, "nth", end), [*walk_keys, "nth"]
    )
    source_start = (F.col("start") + F.col("shift")).alias("source_start")
    valid_paths = paths.filter(F.col("end") - F.col("start") >= k)
    return valid_paths.select("doc_id", "start", "end", "source_id", source_start)


def _build_visits(chunk: pa.RecordBatch, k: int, partition_bits: int) -> np.ndarray:
    words = Words.of(chunk["text"])
    vocabulary = np.asarray(words.distinct.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.codes]
    padded = np.append(hashes, np.zeros(k, np.uint64))
    nodes = np.zeros(len(hashes), np.uint64)
    for offset in range(k - 1):
        nodes += padded[offset : offset + len(nodes)]
        nodes *= _HASH_MULTIPLIER
    edges = _hash_edges(nodes + padded[k - 1 : -1])

    row_indices = words.owners()
    positions = np.arange(len(nodes)) - words.bounds[row_indices]
    remaining = np.diff(words.bounds)[row_indices] - positions
    node_starts = np.flatnonzero(remaining >= k - 1)
    visits = np.empty(len(node_starts), _VISIT)
    visits["doc_id"] = chunk["doc_id"].to_numpy()[row_indices[node_starts]]
    visits["position"] = positions[node_starts]
    visits["node"] = nodes[node_starts] >> (64 - partition_bits - _NODE_BITS)
    visits["came"] = np.where(
        positions[node_starts] > 0, edges[node_starts - 1], _NO_EDGE
    )
    visits["went"] = np.where(remaining[node_starts] >= k, edges[node_starts], _NO_EDGE)
    return visits


def _hash_edges(ngram_hashes: np.ndarray) -> np.ndarray:
    """Mix all 64 bits of each n-gram hash into a 32-bit edge id.

    Unrelated nodes often share their leading bits and a neighbouring word. Only the remaining bits
    distinguish their edges, and multiplication alone would not spread them across the whole id.
    """
    for _ in range(2):
        ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 32)) * _HASH_MULTIPLIER
    return np.maximum((ngram_hashes >> 32).astype(np.uint32), _NO_EDGE + 1)


def _resolve_visits(visits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first local visits along each edge and the endpoints of the repeated paths."""
    visits = visits.take(np.lexsort((visits["position"], visits["doc_id"])))
    first_incoming, first_outgoing = (
        _find_first_edge_visits(visits, edge) for edge in ("came", "went")
    )
    is_junction = first_incoming != first_outgoing
    endpoints = []
    for edge, source_indices in (("came", first_incoming), ("went", first_outgoing)):
        is_endpoint = is_junction & (source_indices >= 0)
        current = visits.compress(is_endpoint)
        source = visits.take(source_indices[is_endpoint])
        shift = source["position"] - current["position"]
        opens = np.full(len(current), edge == "went")
        columns = [
            current["doc_id"],
            current["position"],
            source["doc_id"],
            shift,
            opens,
        ]
        endpoints.append(np.rec.fromarrays(columns, dtype=_END))
        visits[edge][source_indices >= 0] = _NO_EDGE
    is_unresolved = (visits["came"] != _NO_EDGE) | (visits["went"] != _NO_EDGE)
    return visits.compress(is_unresolved), np.concatenate(endpoints)


def _find_first_edge_visits(visits: np.ndarray, edge: str) -> np.ndarray:
    """For each sorted visit, return the index of the earliest prior visit on its edge, or -1."""
    keys = visits["node"] * _HASH_MULTIPLIER + visits[edge]
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    first_indices = np.repeat(
        np.minimum.reduceat(order, offsets[:-1]), np.diff(offsets)
    )
    repeat_indices = order[first_indices != order]
    first_indices = first_indices[first_indices != order]
    current = visits.take(repeat_indices)
    first = visits.take(first_indices)
    location_differs = (current["doc_id"] != first["doc_id"]) | (
        current["position"] != first["position"]
    )
    source_indices = np.full(len(visits), -1, np.int32)
    source_indices[repeat_indices] = np.where(
        location_differs & (current[edge] != _NO_EDGE), first_indices, -1
    )
    return source_indices


def _resolve_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    unresolved, endpoints = _resolve_visits(_unpack(messages["visits"], _VISIT))
    return unresolved, np.concatenate([endpoints, _unpack(messages["ends"], _END)])


def _partition_visits(
    visits: np.ndarray,
    endpoints: np.ndarray,
    salt: int,
    partition_bits: int,
    prefix_bits: int,
) -> pa.RecordBatch:
    """Partition visits by the leading ``prefix_bits`` of the node hash, salting the low bits."""
    salt_bits = partition_bits - prefix_bits
    prefixes = (visits["node"] >> (_NODE_BITS + salt_bits)).astype(np.int64)
    order = np.sort(prefixes << 32 | np.arange(len(visits))) & 0xFFFFFFFF
    visits, partition_ids = (
        visits.take(order),
        prefixes[order] << salt_bits | salt % 2**salt_bits,
    )
    offsets = find_run_offsets(partition_ids)
    payloads = [_pack(visits[start:end]) for start, end in pairwise(offsets)]
    return pa.record_batch(
        {
            "part": np.append(partition_ids[offsets[:-1]], salt),
            "visits": pa.array([*payloads, None], pa.binary()),
            "ends": pa.array([None] * len(payloads) + [_pack(endpoints)], pa.binary()),
        }
    )


def _pack(records: np.ndarray) -> bytes:
    """Byte-transpose and compress records, so each field's unused high bytes compress away."""
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def _unpack(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    records = bytearray()
    for payload in payloads.drop_null():
        byte_planes = np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
        records += byte_planes.reshape(dtype.itemsize, -1).T.tobytes()
    return np.frombuffer(records, dtype)
