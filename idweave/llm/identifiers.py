"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from idweave.llm.spans import let, match_spans


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        # Replace every second digit from the right with the digit sum of its double.
        terms = transform(
            split(reverse(digits), ""),
            lambda digit, i: when(
                i % 2 == 1, translate(digit, "0123456789", "0246813579")
            ).otherwise(digit),
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
        return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return let(_digits(value), passes_luhn)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one PII type: the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Matches with the same ``identity`` refer to the same entity. Texts that do not contain ``hint`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower
    hint: str = ""


# Possessive quantifiers and restricted start positions keep matching at linear time and constant stack depth.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _digits),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(10, 15),
        _digits,
        "+",
    ),
)


def identifier_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return a sorted array of all valid detector matches in ``text``.

    Each struct has ``start``, ``rank`` (the detector's index), ``end``, ``kind`` and ``identity``, in that order.
    Matches of different kinds may overlap.
    """

    def detect_spans(rank: int, detector: Detector) -> Column:
        valid_matches = F.filter(
            match_spans(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(detector.kind).alias("kind"),
                detector.identity(match["value"]).alias("identity"),
            ),
        )
        return when(text.contains(detector.hint), spans).otherwise(array())

    return sort_array(
        concat(
            *(detect_spans(rank, detector) for rank, detector in enumerate(detectors))
        )
    )
