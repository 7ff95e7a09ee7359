"""Field similarity functions. Scores range from 0 (different) to 1 (same) and are null if either input is null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    greatest,
    length,
    levenshtein,
    split,
    trim,
    try_divide,
    when,
)

# Any callable with this signature can be a comparator, including a pandas UDF.
Comparator = Callable[[Column, Column], Column]


def containment(a: Column, b: Column) -> Column:
    """Return 1 if either string contains the other, else 0. Tolerates a second surname."""
    return (a.contains(b) | b.contains(a)).cast("double")


def edit_similarity(a: Column, b: Column) -> Column:
    """Return one minus the Levenshtein distance normalized by the longer string's length."""
    max_length = greatest(length(a), length(b))
    return when(a == b, 1.0).otherwise(1.0 - levenshtein(a, b) / max_length)


def word_set(text: Column) -> Column:
    """Return the distinct space-separated words in ``text``, or null if there are none."""
    return when(trim(text) != "", array_distinct(array_remove(split(text, " "), "")))


def word_overlap(a: Column, b: Column) -> Column:
    """Return the word-level Jaccard similarity. Tolerates swapped names and added unit numbers."""
    return set_overlap(word_set(a), word_set(b))


def set_overlap(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values, such as those from ``word_set``."""
    intersection_size = array_size(array_intersect(a, b))
    return try_divide(
        intersection_size, array_size(a) + array_size(b) - intersection_size
    )
