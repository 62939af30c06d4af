"""DuckDB expressions for parsing raw strings. They share no code with the Spark parsers."""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
)


def _bind_variable(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_code(expr: str) -> str:
    return f"nullif(upper({strip_whitespace(expr)}), '')"


def number(expr: str) -> str:
    value = "try_cast(t AS DOUBLE)"
    body = f"CASE WHEN regexp_full_match(t, '{_DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END"
    return _bind_variable("t", strip_whitespace(expr), body)


def parse_leading_number(expr: str) -> str:
    numeric_prefix = rf"regexp_extract({expr}, '^[\t-\r ]*({_DECIMAL_PATTERN})', 1)"
    return f"coalesce(try_cast({numeric_prefix} AS DOUBLE), 0)"


def _parse_decimal(expr: str) -> str:
    body = f"CASE WHEN regexp_full_match(t, '{_DECIMAL_PATTERN}') THEN try_cast(t AS DECIMAL(38, 18)) END"
    return _bind_variable("t", strip_whitespace(expr), body)


def parse_exact_id(expr: str) -> str:
    return _bind_variable(
        "d",
        _parse_decimal(expr),
        "CASE WHEN d = trunc(d) THEN try_cast(d AS BIGINT) END",
    )


def parse_truncated_id(expr: str) -> str:
    return f"try_cast(trunc({_parse_decimal(expr)}) AS BIGINT)"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a string into a timezone-naive timestamp normalized to UTC."""
    local_timestamp = (
        r"try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset_minutes = "try_cast(t[-5:-4] AS INT) * 60 + try_cast(t[-2:] AS INT)"
    sign = r"CASE regexp_extract(t, '([+-])\d\d:\d\d$', 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    body = f"""CASE WHEN regexp_full_match(t, '{_TIMESTAMP_PATTERN}') AND t >= '0001'
               THEN {local_timestamp} - to_minutes(coalesce({sign} * ({offset_minutes}), 0)) END"""
    return _bind_variable("t", strip_whitespace(expr), body)


def day(expr: str) -> str:
    return f"CAST({parse_timestamp(expr)} AS DATE)"


def usd(amount: str, rate: str) -> str:
    return f"round_even({amount} * {rate} * 100, 0) / 100"


def money_sum(amount: str, over_clause: str = "") -> str:
    """Return SQL for an exact decimal sum rounded to cents, or 0 if there are no rows."""
    return f"CAST(round(coalesce(sum(CAST({amount} AS DECIMAL(30, 8))) {over_clause}, 0), 2) AS DOUBLE)"


def usable_rates(table: str) -> str:
    return f"""
    FROM (SELECT row_no, {day("r.rate_date")} AS rate_date, {normalize_code("currency")} AS currency_key,
                 {number("rate_to_usd")} AS rate
          FROM {table} r)
    WHERE rate_date IS NOT NULL AND currency_key IS NOT NULL AND rate > 0
    """


def latest_rates_sql(table: str) -> str:
    return f"""
    FROM ({usable_rates(table)})
    QUALIFY row_number() OVER (PARTITION BY rate_date, currency_key ORDER BY row_no DESC) = 1
    """


def upsert_sql(target: str, source_sql: str, key: str) -> str:
    return f"""
    WITH incoming AS ({source_sql})
    FROM {target} ANTI JOIN incoming USING ({key}) UNION ALL BY NAME FROM incoming
    """


def finding_counts_sql(**checks: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, count(*) AS findings FROM ({query})"
        for name, query in checks.items()
    )
