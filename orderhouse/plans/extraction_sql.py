"""DuckDB SQL equivalents of the queries in ``plans.extraction``."""

from orderhouse.schemas import ROW_NO, SOURCE_TABLES

SOURCE_TEXT_TOTALS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER ({column} = '') AS empty_count,
           CAST(coalesce(sum(length({column})), 0) AS BIGINT) AS total_chars
    FROM {table.name}
    """ for table in SOURCE_TABLES for column in table.columns if column != ROW_NO)

EXTRACT_SOURCE_FILES = f"""
SELECT unnest(['csv', 'json']) AS file_format, * FROM ({SOURCE_TEXT_TOTALS})
"""
