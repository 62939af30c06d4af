"""Small synthetic versions of all tables, with many invalid values, ties and nulls."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from orderhouse import schemas
from tests.builders import (
    customer,
    order,
    make_raw_rate,
    make_shop_database,
    write_parquet,
)

BIG_ID = 2**53 + 1
NAMES = [
    None,
    "",
    " Ada ",
    'B, "Bee"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "Zoë 🛒",
    "#x",
]
STATUSES = ["COMPLETED"] * 6 + [
    "CANCELLED",
    "PENDING",
    "completed",
    "COMPLETED ",
    "",
    None,
]
CURRENCIES = ["USD", " usd\xa0", "EUR", "\teur\n", "GBP", "gbp", "JPY"] * 2
CURRENCIES += ["XTS", "", "  ", None]
DAYS = [date(2023, 12, 25) + timedelta(n) for n in range(16)]
REASONS = ["missing_exchange_rate", "customer_not_found", "duplicate_order_id"]


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, max_rows: int | None = None
) -> None:
    generator = _EdgeCaseGenerator(seed)
    rows = {
        "raw_customers": [generator.registration() for _ in range(150)],
        "raw_orders": [generator.raw_order() for _ in range(500)],
        "exchange_rates": generator.rates(),
        "late_rates": generator.resent([generator.late_rate() for _ in range(40)]),
        "dim_customers": [generator.customer(n) for n in [-3, *range(1, 40), BIG_ID]],
        "fct_orders": [generator.order(n, 44) for n in [-7, *range(0, 900, 3), BIG_ID]],
        "etl_quarantine": [generator.reject(n) for n in range(200)],
        "etl_run_log": [generator.run(n) for n in range(14)],
        "staged_customers": generator.resent(generator.staged_customers()),
        "staged_orders": generator.resent(generator.staged_orders()),
    }
    shops = (
        [rows[table.name][n::3] for table in schemas.SOURCE_TABLES] for n in range(3)
    )
    rows["source_databases"] = [
        {"db_id": -1},
        *(make_shop_database(n, *s) for n, s in enumerate(shops)),
    ]
    for table in (*schemas.ALL_TABLES, schemas.SOURCE_DATABASES):
        write_parquet(
            output_dir / f"{table.name}.parquet", table, rows[table.name][:max_rows]
        )


class _EdgeCaseGenerator(random.Random):
    def rarely(self, edge_cases: list, default: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def id_text(self, max_id: int) -> str | None:
        number = self.rarely([0, -3, BIG_ID], self.randint(1, max_id))
        text = self.choice(["{}", "{}", "{}", "{}.0", "\xa0{} ", "{}0e-1"]).format(
            number
        )
        return self.rarely(
            [None, "", "n/a", "NaN", f"{number}.5", "9" * 19, f"{number}d"], text
        )

    def date_text(self) -> str | None:
        time_suffix = self.choice(
            ["", "", " 08:00:00", "T23:30:00-05:00", "T00:30:00.25+02:00", "\n"]
        )
        invalid_dates = [
            None,
            "",
            "2023-02-30",
            "01/02/2024",
            "2024-01",
            "2024-01-01T24:00:00",
        ]
        return self.rarely(invalid_dates, f"{self.choice(DAYS)}{time_suffix}")

    def registration(self) -> dict:
        return {
            "customer_id": self.id_text(40),
            "full_name": self.choice(NAMES),
            "email": self.choice(
                [None, "", "  ", "\t", " ÅSA@Example.test\xa0", "b@example.test"]
            ),
            "phone": self.choice([None, "", " ", "---", "+1 (555) 0100", "٩٩٩-١٢"]),
            "signup_date": self.date_text(),
        }

    def raw_order(self) -> dict:
        invalid_amounts = [
            None,
            "",
            "0",
            "-3",
            "12abc",
            "inf",
            "1e999",
            "12,50",
            "1e-999",
        ]
        amount = self.choice(
            ["0.125", "1.015", "8.345", "0.004", " 25. ", ".75", "3.5E+2", "+19"]
        )
        return {
            "order_id": self.id_text(900),
            "customer_id": self.choice(["1", self.id_text(44), self.id_text(44)]),
            "order_date": self.date_text(),
            "total_amount": self.rarely(invalid_amounts, amount),
            "currency": self.choice(CURRENCIES),
            "status": self.choice(STATUSES),
        }

    def rates(self) -> list[dict]:
        days_by_currency = {
            "EUR": DAYS,
            " gbp": DAYS[3:],
            "JPY": DAYS[:5],
            "USD": DAYS[:2],
        }
        valid_rows = [
            make_raw_rate(currency, f"1.{self.randint(0, 99)}", str(day))
            for currency, days in days_by_currency.items()
            for day in days
            if self.random() < 0.7
        ]
        invalid_rates = [None, "", "0", "-1", "NaN", "1,1", "0.7 est"]
        invalid_rows = [
            make_raw_rate(
                self.choice(CURRENCIES),
                self.choice(invalid_rates),
                self.rarely([None], str(day)),
            )
            for day in DAYS * 3
        ]
        return valid_rows + invalid_rows

    def late_rate(self) -> dict:
        rate = self.choice(["1.0", "1.25", "0.5", "0", None])
        return make_raw_rate(self.choice(CURRENCIES), rate, self.date_text())

    def customer(self, customer_id: int | None) -> dict:
        signup_dates = [
            date(2023, 10, 31),
            date(2023, 12, 1),
            date(2024, 1, 5),
            date(2024, 6, 1),
            None,
        ]
        return customer(
            customer_id,
            full_name=self.choice(NAMES),
            email=self.choice(
                [None, "", "unknown@domain.com", f"{self.randint(1, 9)}@a.test"]
            ),
            phone=self.choice([None, "", str(self.randint(1, 12))]),
            signup_date=self.choice(signup_dates),
        )

    def order(self, order_id: int | None, max_customer_id: int) -> dict:
        usd = self.choice([0.0, -5.25, 0.1, 0.2, 10.0, 10.0, 19.99, 1234.56])
        return order(
            order_id,
            self.choice(
                [1, self.randint(8, max_customer_id), self.randint(8, max_customer_id)]
            ),
            usd,
            order_date=self.rarely(
                [date(2023, 9, 30), date(2024, 3, 1)], self.choice(DAYS)
            ),
            total_amount=self.rarely([0.0, usd + 0.01, usd + 1], usd),
            currency=self.choice(["USD", "usd", "EUR", "EUR ", "GBP", ""]),
            status=self.choice(STATUSES),
        )

    def reject(self, index: int) -> dict:
        record = self.raw_order() | {"order_id": self.id_text(150)}
        reason = self.choice(REASONS)
        numeric_overrides = [
            {},
            {},
            {"customer_id": 1, "total_amount": 1.50},
            {"status": float("nan")},
        ]
        payload = json.dumps(
            record | self.choice(numeric_overrides) | {"rejection_reason": reason}
        )
        return {
            "quarantine_id": 10 * index,
            "run_id": self.choice(["run-a", "run-b", "run-c", "run-d", "lost"]),
            "record_type": self.rarely(["customer"], "order"),
            "record_key": record["order_id"],
            "rejection_reason": reason,
            "record_json": self.rarely([payload[:-1], payload[:30], "", "[]"], payload),
            "created_at": datetime(2024, 1, 4, tzinfo=UTC)
            + timedelta(self.randint(0, 60) / 2),
        }

    def run(self, index: int) -> dict:
        started_at = datetime(
            2024, 1, self.randint(1, 3), self.choice([2, 23]), tzinfo=UTC
        )
        count_columns = ("source_orders", "orders_upserted", "rejected_orders")
        return {
            "run_id": f"run-{'abcdefghijKLMÑ'[index]}",
            "started_at": started_at,
            "finished_at": self.choice([None, started_at + timedelta(hours=1)]),
            "status": self.choice(["success", "success", "failed", "Success"]),
        } | {name: self.choice([None, 0, 0, 5]) for name in count_columns}

    def staged_customers(self) -> list[dict]:
        """Generate batches. Batch 2 has a null ID, so customer 60 never loads; batch 3 adds 61."""
        changes = [
            (batch_no, self.randint(1, 50))
            for batch_no in (1, 3, 5, 9)
            for _ in range(8)
        ]
        entries = [*changes, (2, None), (2, 60), (3, 61)]
        return [
            self.customer(customer_id) | {"batch_no": batch_no}
            for batch_no, customer_id in entries
        ]

    def staged_orders(self) -> list[dict]:
        rows = [
            self.order(self.randint(0, 40), 39) | {"batch_no": self.randint(1, 7)}
            for _ in range(120)
        ]
        edge_case_rows = [
            order(1001, 60, batch_no=4),
            order(1002, 61, batch_no=5),
            order(3, usd_amount=None, batch_no=6),
            order(None, None, batch_no=6),
            order(1003, 404, currency=None, batch_no=8),
        ]
        return rows + edge_case_rows

    def resent(self, rows: list[dict]) -> list[dict]:
        numbered_rows = [row | {"row_no": 7 * n} for n, row in enumerate(rows)]
        return numbered_rows + self.sample(numbered_rows, 5)
