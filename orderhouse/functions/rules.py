"""Combine ordered, named conditions into one expression. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null. Can be chained with ``.otherwise``."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, or null if none match."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )
    return F.nullif(names, F.lit(""))
