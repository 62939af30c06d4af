"""Schemas of the tables that the library reads and writes."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from orderhouse.errors import MissingColumnsError, UnknownColumnsError

# A row's position in its extract or batch, used as the tiebreaker for last-write-wins logic.
ROW_NO = "row_no"
# The columns that define the arrival order of staged rows.
STAGING_ORDER_COLUMNS = ("batch_no", ROW_NO)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns and SQL types.

    ``key`` is the primary key; a table without one is append-only. ``not_null`` lists the
    non-nullable columns. ``optional`` lists the columns that an input may omit. Data files are
    sorted by ``order`` to enable data skipping when filtering on those columns.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> "Table":
        return replace(self, columns=self.columns | columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def text_columns(self, df: DataFrame) -> list[str]:
        """Return the schema's string columns that are present in ``df``."""
        return [name for name in df.columns if self.columns.get(name) == "string"]

    def known_columns(self, df: DataFrame) -> DataFrame:
        """Select only the columns of ``df`` that are in the schema."""
        return df.select(*(name for name in self.columns if name in df.columns))

    def check_present(self, column_names: list[str], source: str | None = None) -> None:
        """Raise if a required column is missing from ``column_names``. Matching is case-sensitive."""
        if missing := self.columns.keys() - {*self.optional, *column_names}:
            raise MissingColumnsError(source or self.name, missing)

    def check_fit(self, column_names: list[str]) -> None:
        """Like ``check_present``, but also raise for columns that are not in the schema."""
        self.check_present(column_names)
        if unknown := set(column_names) - self.columns.keys():
            raise UnknownColumnsError(self.name, unknown)

    def require_columns(self, df: DataFrame) -> DataFrame:
        self.check_present(df.columns)
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate and cast ``df`` to the schema, filling missing optional columns with nulls."""
        self.check_fit(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in df.columns else 'NULL'} AS {sql_type}) `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Like ``conform``, but dropping other columns instead of refusing them."""
        return self.conform(self.known_columns(df))


def _define_raw_table(
    name: str, *string_columns: str, optional: tuple[str, ...] = ()
) -> Table:
    columns = {ROW_NO: "bigint"} | dict.fromkeys(string_columns, "string")
    return Table(name, columns, optional=(ROW_NO, *optional))


def _define_staging_table(name: str, target: Table) -> Table:
    columns = {ROW_NO: "bigint", "batch_no": "int"} | target.columns
    return Table(name, columns, optional=target.optional)


RAW_CUSTOMERS = _define_raw_table(
    "raw_customers", "customer_id", "full_name", "email", "phone", "signup_date"
)
RAW_ORDERS = _define_raw_table(
    "raw_orders",
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "currency",
    "status",
    optional=("status",),
)
EXCHANGE_RATES = _define_raw_table(
    "exchange_rates", "rate_date", "currency", "rate_to_usd"
)
LATE_RATES = replace(EXCHANGE_RATES, name="late_rates")
SOURCE_TABLES = (RAW_CUSTOMERS, RAW_ORDERS, EXCHANGE_RATES)

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "signup_date": "date",
    },
    key=("customer_id",),
    not_null=("customer_id",),
)
FCT_ORDERS = Table(
    "fct_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "total_amount": "double",
        "currency": "string",
        "status": "string",
        "exchange_rate_used": "double",
        "usd_amount": "double",
    },
    key=("order_id",),
    not_null=(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "currency",
        "exchange_rate_used",
        "usd_amount",
    ),
    optional=("status",),
    order=("order_date",),
)
QUARANTINE = Table(
    "etl_quarantine",
    {
        "quarantine_id": "bigint",
        "run_id": "string",
        "record_type": "string",
        "record_key": "string",
        "rejection_reason": "string",
        "record_json": "string",
        "created_at": "timestamp",
    },
    # quarantine_id is unique by itself. run_id comes first because it is the partition column.
    key=("run_id", "quarantine_id"),
)
RUN_LOG = Table(
    "etl_run_log",
    {
        "run_id": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "source_customers": "bigint",
        "source_orders": "bigint",
        "customers_upserted": "bigint",
        "orders_upserted": "bigint",
        "rejected_orders": "bigint",
        "error_message": "string",
    },
)
WAREHOUSE_TABLES = (DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE, RUN_LOG)

STAGED_CUSTOMERS = _define_staging_table("staged_customers", DIM_CUSTOMERS)
STAGED_ORDERS = _define_staging_table("staged_orders", FCT_ORDERS)

ALL_TABLES = (
    *SOURCE_TABLES,
    *WAREHOUSE_TABLES,
    LATE_RATES,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
)

# Per-shop operational databases: each row holds a SQLite file and the date formats it uses.
SOURCE_DATABASES = Table(
    "source_databases",
    {"db_id": "bigint", "date_formats": "array<string>", "content": "binary"},
)
