"""Standardization of postal address fields for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from idweave.functions.text import digits, empty_to_null, keep_words, upper_case

# Postal abbreviations, applied to whole words.
STREET_ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "APARTMENT": "APT",
}


def normalize_address_text(text: Column) -> Column:
    """Normalize to uppercase letters, digits and single spaces; return null if the result is empty."""
    return keep_words(upper_case(text), "A-Z0-9")


def standardize_street(first_line: Column, second_line: Column) -> Column:
    """Concatenate and standardize both address lines, so the unit can appear on either line."""
    space, two_spaces = lit(" "), lit("  ")
    # Pad each word with its own spaces so literal replacement matches whole words, which is faster than a regex.
    street = replace(
        concat(
            space,
            concat_ws(
                " ",
                normalize_address_text(first_line),
                normalize_address_text(second_line),
            ),
            space,
        ),
        space,
        two_spaces,
    )
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        street = replace(street, lit(f" {word} "), lit(f" {abbreviation} "))
    return empty_to_null(trim(replace(street, two_spaces, space)))


def standard_zipcode(zipcode: Column) -> Column:
    """Return a five-digit ZIP code, truncating ZIP+4 and restoring up to two leading zeros."""
    number = digits(zipcode)
    return when(length(number) >= 3, lpad(number, 5, "0"))


def standard_county(county: Column) -> Column:
    """Normalize a county name and strip the ``COUNTY`` suffix."""
    return regexp_replace(normalize_address_text(county), " COUNTY$", "")


def standard_state(state: Column) -> Column:
    """Return a two-letter state code, or null for any other format."""
    return empty_to_null(regexp_extract(normalize_address_text(state), "^[A-Z]{2}$", 0))
