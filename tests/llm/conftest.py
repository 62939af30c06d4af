"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def supplied(folder) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for each document in the sample dataset."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
