"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "note",
    "version",
    "line",
    "lines",
    "score",
    "shard",
    "length",
    "_word",
    "a.b",
)


class TextGenerator(random.Random):
    """Generate random text that is varied enough to avoid accidental duplicates."""

    def words(
        self, num_words: int, letters: str = "abcdefghijklmnopqrstuvwxyzé"
    ) -> list[str]:
        return [
            "".join(self.choices(letters, k=self.randint(2, 8)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int, **options: str) -> str:
        return " ".join(self.words(num_words, **options))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, blank and very long texts, null and extreme IDs, and duplicate rows and IDs."""
    generator = TextGenerator(99)
    duplicate_text = generator.text(40)
    return [
        (-(2**63), None),
        (-5, ""),
        (-4, " \t\n\x0b\x0c\r "),
        (-3, "Zoë's CAFÉ costs 12,50 € 🛒\r\n\r\n東京 é \x00 \x1c<|endoftext|>."),
        (-2, "1234 5678 !?"),
        (None, generator.text(30)),
        (None, None),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9002, generator.text(25)),
        (9002, generator.text(35)),
        (9003, generator.text(70_000)),
        (2**63 - 1, "x" * 3_000),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(num_partitions)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def split_words(text: str | None, lowercase: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lowercase else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
