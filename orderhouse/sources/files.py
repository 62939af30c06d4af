"""Read and write tables as Parquet, CSV or JSON Lines files.

The text formats are read with an explicit schema and round-trip losslessly: nulls stay distinct
from empty strings, and leading zeros, whitespace, quotes, backslashes and newlines are preserved.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.errors import DataError
from orderhouse.filesystem import Location
from orderhouse.functions.steps import lookup_step_value
from orderhouse.schemas import ROW_NO, Table
from orderhouse.sources.raw import find_column_aliases, resolve_column_aliases

FILE_FORMATS = ("parquet", "csv", "json")
MAX_JSON_FIELDS = 1_000
_ROW_NUMBER_STRIDE = 2**40
_ROW_IDS_PER_TASK = 2**33

# Quotes are escaped by doubling (RFC 4180). An empty field is null, and "" is an empty string.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": False},
}


def table_path(directory: str, name: str, file_format: str) -> str:
    """Return the table's path, which is either a single file or a directory of part files."""
    return f"{directory}/{name}.{file_format}"


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write part files to a new directory. For sorted input, file names follow the sort order."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def detect_format(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the file format of the named table, or ``None`` if it is not in the directory."""
    formats = (
        f
        for f in FILE_FORMATS
        if Location(spark, table_path(directory, name, f)).exists()
    )
    return next(formats, None)


def read_table(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Read a table from a directory, raising if the table or a required column is missing.

    If the source has no ``row_no``, one is generated, ordered by file name and position in the file.
    """
    file_format = detect_format(spark, directory, table.name)
    if file_format is None:
        raise FileNotFoundError(f"No table {table.name} in {directory}")
    read_fn = {"parquet": read_parquet, "csv": read_csv, "json": read_json}[file_format]
    path = table_path(directory, table.name, file_format)
    df = read_fn(spark, path, table)
    if ROW_NO in table.optional and ROW_NO not in df.columns:
        df = df.select(_position(spark, path, file_format).alias(ROW_NO), "*")
    return table.require_columns(resolve_column_aliases(df, table))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise use under a quarter of them.

    Parsing costs several times as much as reading, so the shuffle pays off for a few small or
    unsplittable files. A source with enough files or row groups is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 4 * df.rdd.getNumPartitions() < num_cores else df
    )


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files. A column that only some files have is null for the others."""
    return spark.read.parquet(path, mergeSchema=bool(table.optional))


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files, matching columns by the header, which must be the same in all files.

    Values may contain newlines, so files are not splittable: large sources need many files.
    """
    # Spark reads any value equal to nullValue as null, so use a sentinel that is not in the data.
    options = _CSV_DIALECT | {"multiLine": True, "nullValue": uuid.uuid4().hex}
    header = spark.read.options(**options).csv(path).columns
    reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
    return reader.schema(_build_read_schema(table, header)).csv(path)


def read_json(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read JSON Lines files using the union of all records' fields, as writers may omit nulls."""
    keys = (
        spark.read.text(path)
        .select(F.json_object_keys("value").alias("keys"))
        .distinct()
    )
    fields_df = keys.select(F.explode("keys")).distinct().limit(MAX_JSON_FIELDS + 1)
    fields = {name for (name,) in fields_df.collect()} or set(table.columns)
    if len(fields) > MAX_JSON_FIELDS:
        raise DataError(
            f"The records of {table.name} have over {MAX_JSON_FIELDS} different fields"
        )
    names = [name for name in table.columns if name in fields] + sorted(
        fields - set(table.columns)
    )
    return spark.read.schema(_build_read_schema(table, names)).json(
        path, mode="FAILFAST"
    )


def _build_read_schema(table: Table, names: list[str]) -> str:
    """The schema for files with these columns: the table's types, and text for other columns."""
    table.check_present([*names, *find_column_aliases(names, table).values()])
    return Table(
        table.name, {name: table.columns.get(name, "string") for name in names}
    ).ddl


def _position(spark: SparkSession, path: str, file_format: str) -> Column:
    """Build a row number that increases monotonically within and across files, with gaps."""
    path_hash = F.xxhash64("_metadata.file_path")
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    sorted_files = sorted(files_df.select("_metadata.file_path", path_hash).collect())
    offsets = sorted(
        (key, i * _ROW_NUMBER_STRIDE) for i, (_, key) in enumerate(sorted_files)
    )
    if file_format == "parquet":
        return lookup_step_value(path_hash, offsets) + F.col("_metadata.row_index")
    # A block has fewer rows than bytes, so its row numbers never overlap with the next block's.
    task_row_id = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK
    return (
        lookup_step_value(path_hash, offsets)
        + F.col("_metadata.file_block_start")
        + task_row_id
    )
