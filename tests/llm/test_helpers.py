"""Test the helpers shared by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from orderhouse.llm.batches import iter_chunks, iter_sorted_groups
from orderhouse.llm.graphs import build_spanning_edges
from orderhouse.llm.workspace import workspace
from tests.llm.corpora import reference_connected_components


def test_chunks_split_on_row_boundaries_and_groups_span_batches():
    texts = pa.record_batch({"text": ["aa", "", "b" * 9, "c", "dd", "ee"]})
    sizes = [len(chunk) for chunk in iter_chunks([texts, texts.slice(0, 0)], size=4)]
    assert sizes == [3, 1, 2]

    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    groups = [
        (key, sum(map(len, rows))) for key, rows in iter_sorted_groups(batches, "key")
    ]
    assert groups == [(1, 2), (2, 3), (3, 1)]


def test_spanning_edges_preserve_connected_components(monkeypatch):
    monkeypatch.setattr("orderhouse.llm.graphs._LINKS_HELD", 50)
    edges = np.random.default_rng(0).integers(-400, 400, (2, 500))
    components = reference_connected_components(range(-400, 400), edges.T.tolist())
    spanning_edges = build_spanning_edges(np.hsplit(edges, 20))
    assert dict(spanning_edges.T.tolist()) == {
        n: root for n, root in components.items() if n != root
    }


def test_workspace_deletes_files_and_restores_config_on_failure(spark):
    with pytest.raises(KeyError), workspace(spark) as checkpoint:
        files = [
            Path(urlparse(uri).path) for uri in checkpoint(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
        raise KeyError
    assert not any(map(Path.exists, files))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
