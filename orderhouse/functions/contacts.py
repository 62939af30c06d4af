"""Normalization of email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.functions.parsing import empty_to_null, strip

# Stored in the customer dimension when the email is missing.
PLACEHOLDER_EMAIL = "unknown@domain.com"


def normalize_email(email: Column) -> Column:
    """Strip and lowercase the email, using the placeholder if missing. Syntax is not validated."""
    return F.coalesce(empty_to_null(F.lower(strip(email))), F.lit(PLACEHOLDER_EMAIL))


def normalize_phone(phone: Column) -> Column:
    """Keep only Unicode decimal digits, returning null if there are none."""
    return empty_to_null(F.regexp_replace(phone, r"\P{Nd}+", ""))
