"""Person name standardization and placeholder name detection."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_replace,
    translate,
    when,
)

from idweave.functions.text import keep_words, upper_case

# Names that senders enter for anonymous, staff and donor specimens, as LIKE patterns on the
# standardized (first name, last name), keyed by rejection reason.
PLACEHOLDER_NAMES = {
    "tb_e": ("TB", "E"),
    "eo_employee": ("EO", "EMPLOYEE"),
    "csl_csl": ("CSL", "CSL"),
    "ah_unos": ("AH%", "UNOS"),
    "doe": ("%", "DOE"),
}

# Unicode planes that contain combining marks.
_PLANES_WITH_MARKS = (0, 1, 14)


@cache
def _accented_capitals() -> tuple[str, str]:
    """Return the accented uppercase letters and their A-Z base letters as parallel strings for ``translate``."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x3000)
    }
    ascii_bases = {
        letter: base for letter, base in bases.items() if base in string.ascii_uppercase
    }
    return "".join(ascii_bases), "".join(ascii_bases.values())


@cache
def _combining_marks() -> str:
    """Return regex character ranges for combining marks, since Java's built-in class varies by version."""
    code_points = (
        code
        for plane in _PLANES_WITH_MARKS
        for code in range(plane << 16, (plane + 1) << 16)
    )
    runs = groupby(
        map(chr, code_points), lambda character: unicodedata.category(character)[0]
    )
    return "".join(
        f"{run[0]}-{run[-1]}"
        for run in (list(run) for category, run in runs if category == "M")
    )


def standard_name(name: Column) -> Column:
    """Normalize to A-Z and single spaces, or null if empty: ``o'Brién-Lee`` becomes ``OBRIEN LEE``."""
    uppercased = upper_case(name)
    unaccented = regexp_replace(
        translate(uppercased, *_accented_capitals()), f"[{_combining_marks()}]", ""
    )
    normalized = when(octet_length(name) == length(name), uppercased).otherwise(
        unaccented
    )
    return keep_words(regexp_replace(normalized, "['’]", ""), "A-Z")


def full_name(first: Column, last: Column) -> Column:
    """Concatenate first and last name with a space; return null if either is null."""
    return concat(first, lit(" "), last)


def invalid_name_reason(
    first: Column,
    last: Column,
    placeholders: Mapping[str, tuple[str, str]] = PLACEHOLDER_NAMES,
) -> Column:
    """Return the rejection reason if a standardized name is missing or a placeholder, otherwise null."""
    reason = when(first.isNull() | last.isNull(), "missing_name")
    for label, (first_pattern, last_pattern) in placeholders.items():
        reason = reason.when(first.like(first_pattern) & last.like(last_pattern), label)
    return reason
