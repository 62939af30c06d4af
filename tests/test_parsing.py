"""Test the column parsers on hand-picked cases and against plain Python on random strings.

The malformed values are synthetic test data.
"""

import math
import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderhouse.functions import contacts, money, parsing
from orderhouse.session import with_settings

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MAX_ID = 2**63 - 1


def evaluate_expression(spark, expr_fn, values, arrow_type=pa.string()) -> list:
    # Repartition so the optimizer cannot constant-fold the rows and generated code is exercised.
    table = pa.table({"n": range(len(values)), "value": pa.array(values, arrow_type)})
    df = spark.createDataFrame(table).repartition(2)
    results = df.select("n", expr_fn(F.col("value")).alias("result")).toArrow()
    return results.sort_by("n")["result"].to_pylist()


def assert_expression_results(spark, expr_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expr_fn, list(cases)))) == cases


def generate_numeric_strings() -> list[str]:
    rng = random.Random(0)

    def generate_digits() -> str:
        alphabet = rng.choice(["0", "9", "09", "0001", "0123456789"])
        return "".join(
            rng.choices(alphabet, k=rng.choice([0, 1, 1, 3, 18, 19, 20, 45]))
        )

    def generate_number() -> str:
        int_part = rng.choice(
            [generate_digits(), generate_digits(), str(MAX_ID), str(MAX_ID + 1)]
        )
        exponent = rng.choice(
            ["", "", f"e{rng.randint(-48, 48)}", "E+2", "e-9999", "e9999"]
        )
        sign = rng.choice(["", "+", "-"])
        fraction = rng.choice(["", f".{generate_digits()}"])
        return sign + int_part + fraction + exponent

    noise = [""] * 12 + [" ", "\xa0", "\x1c", "\n", "\x00", "d", ".", "_", "٣"]
    return [
        rng.choice(noise) + generate_number() + rng.choice(noise) for _ in range(20_000)
    ]


def parse_exact_decimal(text: str) -> Decimal | None:
    text = text.strip()
    return (
        Decimal(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_and_id_parsers_match_exact_arithmetic(spark, ansi):
    session = with_settings(spark, {"spark.sql.ansi.enabled": ansi})
    texts = generate_numeric_strings()
    values = [parse_exact_decimal(text) for text in texts]
    ints = [
        int(v) if v is not None and -MAX_ID - 1 <= int(v) <= MAX_ID else None
        for v in values
    ]
    exact_ints = [
        number if number == value else None for number, value in zip(ints, values)
    ]
    positive_floats = [
        float(v) if v is not None and float(v) > 0 else None for v in values
    ]

    assert_expression_results(session, parsing.truncated_id, dict(zip(texts, ints)))
    assert_expression_results(session, parsing.exact_id, dict(zip(texts, exact_ints)))
    assert_expression_results(
        session, parsing.positive_number, dict(zip(texts, positive_floats))
    )


def test_exact_id_edge_cases(spark):
    valid = dict.fromkeys(["7", "007", "+7", "7.0", "7.", " 7\t", "0.7e1", "70E-1"], 7)
    invalid = dict.fromkeys(
        [None, "", "7.5", "1d", "0x7", "NaN", "1e-999999999", "1e999999999"]
    )
    extreme = {
        "9007199254740993": 2**53 + 1,
        "0e99999999999": 0,
        f"-{MAX_ID + 1}": -MAX_ID - 1,
    }
    assert_expression_results(spark, parsing.exact_id, valid | invalid | extreme)


def test_positive_number_is_stricter_than_spark_cast(spark):
    texts = [
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1e999",
        "12,50",
        "$3",
        "0",
        "-1",
    ]
    assert_expression_results(spark, parsing.positive_number, dict.fromkeys(texts))


def test_leading_number(spark):
    cases = {
        "12abc": 12,
        "12,50": 12,
        " \t.75": 0.75,
        "1e2x": 100,
        "1e": 1,
        "-3": -3,
        "0,77": 0,
    }
    zeros = dict.fromkeys([None, "", "n/a", "$5", "NaN", "inf", "\xa05", "."], 0)
    assert_expression_results(spark, parsing.leading_number, cases | zeros)


def test_parses_iso_timestamps_and_dates(spark):
    valid = [
        "2023-01-01",
        "2024-02-29 23:59:59",
        "2023-03-12T02:30:00",
        "2023-01-01T23:30:00-05:00",
        "2023-01-01 00:30:00.5+18:00",
        "2023-01-01T10:00:00.123456Z",
        "1969-12-31T23:59:59.999999+00:00",
        "1582-10-10",
        "0001-01-01",
        "\xa09999-12-31T23:59:59\n",
    ]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023-1-1",
        "2023",
        "20230105",
        "2023/01/02",
        "now",
        "",
    ]
    invalid += [
        f"2023-01-01{suffix}"
        for suffix in (
            "T",
            "Z",
            " 10:00",
            "T24:00:00",
            "T10:00:60",
            "t10:00:00",
            "T10:00:00.",
        )
    ]
    invalid += [
        f"2023-01-01T10:00:00{suffix}"
        for suffix in (".1234567", "+18:01", "+0100", " UTC")
    ]
    parsed = {text: datetime.fromisoformat(text.strip()) for text in valid}
    timestamps = {
        t: dt.replace(tzinfo=dt.tzinfo or UTC).astimezone(UTC)
        for t, dt in parsed.items()
    }
    dates = {text: dt.date() for text, dt in timestamps.items()}

    assert_expression_results(
        spark, parsing.instant, timestamps | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark, parsing.instant_day, dates | dict.fromkeys(invalid)
    )


def test_parses_additional_date_formats(spark):
    cases = {
        "02/01/2023": date(2023, 1, 2),
        " 20230105": date(2023, 1, 5),
        "31/02/2023": None,
    }
    cases["2023-01-09"] = date(2023, 1, 9)
    assert_expression_results(
        spark, lambda col: parsing.instant_day(col, ["dd/MM/yyyy", "yyyyMMdd"]), cases
    )


def test_strip_matches_python_whitespace_handling(spark):
    texts = [f"{char}7{char}" for char in map(chr, [*range(0x3100), 0xFEFF])]
    assert_expression_results(
        spark, parsing.strip, {text: text.strip() for text in texts}
    )
    not_numeric = [text for text in texts if text[0] not in "0123456789"]
    assert_expression_results(
        spark,
        parsing.exact_id,
        {t: 7 if t.strip() == "7" else None for t in not_numeric},
    )


def test_currency_code(spark):
    assert_expression_results(
        spark, parsing.currency_code, {"\teur\n": "EUR", " \xa0": None, None: None}
    )


def test_normalizes_phones_and_emails(spark):
    phones = {"+44 (20) 555-0100": "44205550100", "٩٩-１２": "٩٩１２"}
    assert_expression_results(
        spark, contacts.normalize_phone, phones | dict.fromkeys(["²", "--", None])
    )
    emails = dict.fromkeys([None, "", " \t"], "unknown@domain.com")
    emails[" ÅSA@Example.TEST "] = "åsa@example.test"
    assert_expression_results(spark, contacts.normalize_email, emails)


def test_usd_conversion_uses_floating_point_arithmetic(spark):
    amounts = [0.125, 1.015, 8.345, 0.004]
    converted = evaluate_expression(
        spark, lambda usd: money.to_usd(usd, F.lit(1.0)), amounts, pa.float64()
    )
    assert converted == [0.12, 1.01, 8.35, 0.0]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e12] + [0.07] * 10_000 + [-1e12], 700.0),
        ([0.004] * 3, 0.01),
        ([-0.125], -0.13),
        ([1e300], 1e300),
        ([], 0.0),
    ],
)
def test_sum_usd(spark, amounts, total):
    df = spark.createDataFrame(pa.table({"usd": pa.array(amounts, pa.float64())}))
    assert df.agg(money.sum_usd(F.col("usd"))).first()[0] == total
