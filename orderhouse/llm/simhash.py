"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderhouse.llm import documents
from orderhouse.llm.batches import map_texts
from orderhouse.llm.graphs import min_value_per_component
from orderhouse.llm.vantage_points import find_hamming_pairs
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import lookup_join
from orderhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority over word shingle hashes.

    Only ASCII letters are lowercased. Text shorter than one shingle is treated as a single shingle,
    and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id, version, fingerprint, component_id, kept`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    smallest ID in the connected component, and that document is marked ``kept``. Fingerprints are
    deduplicated first, so exact duplicates add no search cost. Null and blank texts have
    fingerprint 0 and are clustered like any other.

    Rows that share an ID are clustered by their own texts. Null IDs sort last, and a cluster with
    only null IDs has a null ``component_id``.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                [fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64()
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = docs.select(documents.doc_id(), documents.version(), documents.text())
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    with workspace(docs.sparkSession) as store:
        hashed_docs = store(
            map_texts(
                texts, add_fingerprints, "doc_id long, version long, fingerprint long"
            )
        )
        distinct_fingerprints = store(
            hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("value"))
        )
        edges = find_hamming_pairs(distinct_fingerprints, max_distance, spanning=True)
        nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
        clusters = nodes.join(
            min_value_per_component(nodes, edges, store), "node", "left"
        ).select(
            F.col("node").alias("fingerprint"),
            F.coalesce("smallest", "value").alias("keeper"),
        )
        return materialize(
            lookup_join(hashed_docs, clusters, ["fingerprint"]).select(
                *hashed_docs.columns,
                F.col("keeper.doc_id").alias("component_id"),
                (sort_key == F.col("keeper")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, even if that row is duplicated."""
    clusters = cluster_by_simhash(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    row_counts = clusters.groupBy("doc_id", "version", "kept").count()
    duplicates = materialize(row_counts.filter(~F.col("kept") | (F.col("count") > 1)))

    def deduplicate(df: DataFrame) -> DataFrame:
        retained = df.filter(F.coalesce("note.kept", F.lit(True)))
        return retained.dropDuplicates(["doc_id", "version"])

    return documents.apply_document_updates(docs, duplicates, deduplicate)
