"""Exact and fuzzy line-level deduplication using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm import documents
from orderhouse.llm.graphs import min_value_per_component
from orderhouse.llm.minhash import (
    MinHashConfig,
    compute_lsh_buckets,
    find_verified_edges,
    assign_centres,
)
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import lookup_join, split_by_bloom_filter
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.scratch import materialize

# These steps process many narrow rows of hashes, which are incompressible and mostly distinct.
# A shuffled hash join is faster than a sort-merge join when AQE finds the partitions are small.
_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "none",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def find_duplicate_lines(
    docs_df: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, version, line_no, kept_doc_id, kept_line_no`` for each line to remove.

    Lines are split on line feeds and numbered from 0. Exact and near duplicates are clustered
    transitively, and each cluster keeps its first line by document id and line number. Blank lines
    are ignored. Null ids sort last. Rows with the same id and text count as one document.
    """
    exploded_lines = F.posexplode_outer(F.split(F.col("text").cast("string"), "\n"))
    lines_df = docs_df.select(documents.doc_id(), documents.version(), "text")
    lines_df = lines_df.select(
        "doc_id", "version", exploded_lines.alias("line_no", "line")
    )
    lines_df = lines_df.filter(~_is_blank(F.col("line"))).withColumn(
        "line_id", F.xxhash64("line")
    )
    position = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line_no", "version"
    )

    with workspace(docs_df.sparkSession, _STEP_SETTINGS) as store:
        signatures_df = store(compute_lsh_buckets(lines_df, config))
        members_df = store(assign_centres(signatures_df, store))
        candidates_df = (
            signatures_df.filter("copies > 1")
            .select("line_id")
            .union(members_df.select("line_id"))
        )
        # A second hash guards against the rare line_id collisions in a very large corpus.
        lines_df = store(
            split_by_bloom_filter(lines_df, candidates_df, "line_id").hits.withColumn(
                "check", F.crc32("line")
            )
        )

        fuzzy_candidates_df = split_by_bloom_filter(
            lines_df, members_df, "line_id"
        ).hits
        texts_df = store(
            fuzzy_candidates_df.groupBy("line_id").agg(F.min("line").alias("line"))
        )
        edges_df = find_verified_edges(members_df, texts_df, config, store)

        positions_df = lines_df.select(
            F.col("line_id").alias("node"), "check", position.alias("place")
        )
        first_positions_df = store(
            positions_df.groupBy("node", "check").agg(F.min("place").alias("value"))
        )
        component_min_df = min_value_per_component(
            first_positions_df.drop("check"), edges_df, store
        )
        canonical_df = first_positions_df.join(component_min_df, "node", "left").select(
            "node", "check", F.coalesce("smallest", "value").alias("kept")
        )
        duplicates_df = lookup_join(
            positions_df, canonical_df, ["node", "check"]
        ).filter(F.col("place") != F.col("kept"))
        return materialize(
            duplicates_df.select(
                "place.doc_id",
                "place.version",
                "place.line_no",
                F.col("kept.doc_id").alias("kept_doc_id"),
                F.col("kept.line_no").alias("kept_line_no"),
            )
        )


def remove_duplicate_lines(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    drop_emptied: bool = False,
    count_as: str | None = None,
    length_in: str | None = None,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each document.

    Everything else is preserved, including null texts. ``drop_emptied`` also drops documents that
    lose all their non-blank lines. ``count_as`` names an output column for the removed line count.
    ``length_in`` names an existing text length column to update when a text changes.
    """
    duplicates_by_doc = find_duplicate_lines(docs_df, config).groupBy(
        "doc_id", "version"
    )
    removals_df = materialize(
        duplicates_by_doc.agg(F.collect_set("line_no").alias("lines"))
    )

    def remove_lines(df: DataFrame) -> DataFrame:
        removed_indices = F.coalesce("note.lines", F.array())
        df = df.withColumn("lines", F.split("row.text", "\n"))
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
        )
        text = F.array_join(
            F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
        )
        row = F.col("row").withField("text", F.when(F.col("lines").isNotNull(), text))
        if count_as:
            row = row.withField(count_as, F.size(removed_indices))
        df = drop_null_rows(df.select("note", row.alias("row")), ["row"])
        if length_in:
            length = F.nvl2("note", F.length("row.text"), F.col("row")[length_in])
            df = df.withColumn("row", F.col("row").withField(length_in, length))
        is_emptied = F.col("note").isNotNull() & _is_blank(F.col("row.text"))
        return df.filter(~is_emptied) if drop_emptied else df

    return documents.apply_document_updates(
        docs_df.withColumn(count_as, F.lit(0)) if count_as else docs_df,
        removals_df,
        remove_lines,
    )


def _is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) == ""
