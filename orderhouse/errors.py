"""Exceptions raised by jobs. A ``DataError`` indicates invalid input and is not retryable."""

from collections.abc import Iterable


class DataError(ValueError):
    """The input failed validation. ``kind`` is the stable error code recorded in the run log."""

    kind = "bad_data"


class MissingColumnsError(DataError):
    kind = "missing_columns"

    def __init__(self, table: str, columns: Iterable[str]):
        super().__init__(f"{table} is missing columns: {sorted(columns)}")


class MissingSplitColumnError(DataError):
    kind = "missing_columns"

    def __init__(self, view: str, column: str):
        super().__init__(
            f"{view} has no values of {column} to be read in ranges of. Name another "
            "partitionColumn, or set numPartitions to 1 to read it over one connection"
        )


class UnknownColumnsError(DataError):
    kind = "unknown_columns"

    def __init__(self, table: str, columns: Iterable[str]):
        super().__init__(f"{table} has no place for columns: {sorted(columns)}")


class DuplicateRatesError(DataError):
    kind = "duplicate_rates"

    def __init__(self, conflicting_keys: int, examples: Iterable[str]):
        super().__init__(
            f"Duplicate exchange-rate keys ({conflicting_keys} in all): {', '.join(examples)}"
        )
        self.conflicting_keys = conflicting_keys


class MissingCustomersError(DataError):
    kind = "missing_customers"

    def __init__(self, examples: Iterable[int]):
        super().__init__(
            f"Orders name missing customers, starting with {list(examples)}"
        )


class NullValueError(DataError):
    kind = "null_value"

    def __init__(self, table: str, null_counts: dict[str, int]):
        super().__init__(f"Rows for {table} lack required values: {null_counts}")


class DuplicateKeyError(DataError):
    kind = "repeated_key"

    def __init__(self, table: str, examples: Iterable[object]):
        super().__init__(
            f"Rows for {table} repeat keys and have no sequence: {list(examples)}"
        )


class NotConvergedError(RuntimeError):
    def __init__(self, model: str, max_iterations: int):
        super().__init__(f"{model} has not converged in {max_iterations} iterations")
