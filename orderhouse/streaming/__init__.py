"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes streaming DataFrames and a warehouse, and returns a writer for the caller to trigger
and start. Results do not depend on how the input is batched or ordered, and late data is never
dropped, so there are no watermarks. Small aggregates use Spark's state store. State that grows with
the number of orders or customers is kept in keyed tables, where a micro-batch reads and writes
only the partitions containing its keys. Batch jobs may use the same warehouse between triggers.
"""
