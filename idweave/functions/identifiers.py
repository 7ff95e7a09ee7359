"""Standardization of phone numbers, social security numbers (SSNs), sex codes and composite lab result IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    nullif,
    substring,
    trim,
    upper,
    when,
)

from idweave.functions.text import digits

_ONE_DIGIT_REPEATED = r"^(\d)\1*+$"


def standard_phone(phone: Column) -> Column:
    """Return a ten-digit North American phone number, or null for incomplete or placeholder values."""
    number = digits(phone)
    is_complete = (length(number) == 10) | (
        (length(number) == 11) & number.startswith("1")
    )
    national_number = substring(number, -10, 10)
    return when(
        is_complete & ~national_number.rlike(_ONE_DIGIT_REPEATED), national_number
    )


def full_ssn(ssn: Column) -> Column:
    """Return a nine-digit SSN, or null for incomplete or placeholder values."""
    number = digits(ssn)
    is_placeholder = (number == "123456789") | number.rlike(_ONE_DIGIT_REPEATED)
    return when((length(number) == 9) & ~is_placeholder, number)


def last_four_ssn(ssn: Column) -> Column:
    """Return the last four digits of a full or masked SSN, treating ``0000`` as null."""
    number = digits(ssn)
    last_four = when(length(number) == 4, number).otherwise(
        substring(full_ssn(ssn), -4, 4)
    )
    return nullif(last_four, lit("0000"))


def standard_sex(sex: Column) -> Column:
    """Standardize a sex code to ``M``, ``F`` or null."""
    code = upper(trim(sex))
    return when(code.isin("M", "MALE"), "M").when(code.isin("F", "FEMALE"), "F")


def composite_id(*id_cols: str) -> Column:
    """Concatenate the ID columns with ``_``, replacing nulls with ``NA``."""
    return concat_ws(
        "_", *(coalesce(col(name).cast("string"), lit("NA")) for name in id_cols)
    )
