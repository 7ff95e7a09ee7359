"""Text cleaning helpers shared by the standardizers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, trim, upper

# Placeholder for missing values in upstream exports.
NULL_TEXT = "null"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def upper_case(text: Column) -> Column:
    """Convert to uppercase. The placeholder ``null`` becomes null, but the surname ``Null`` does not."""
    return upper(nullif(text, lit(NULL_TEXT)))


def keep_words(text: Column, char_class: str) -> Column:
    """Join the substrings matching ``char_class`` with single spaces; return null if there are none."""
    return empty_to_null(trim(regexp_replace(text, f"[^{char_class}]+", " ")))


def digits(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def snake_case(text: Column) -> Column:
    """A header as a column name: ``'Patient Address 1 '`` becomes ``patient_address_1``."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))
