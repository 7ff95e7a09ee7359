"""Column lists and the declared schemas of the input tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw patient attributes, as entered by the sender.
ATTRIBUTES = (
    "patient_firstname",
    "patient_midname",
    "patient_lastname",
    "patient_phone_num",
    "patient_date_of_birth",
    "patient_administrative_sex",
    "ssn",
    "medrec",
    "patient_address_1",
    "patient_address_2",
    "patient_address_city",
    "patient_address_state",
    "patient_address_zip",
    "assigned_county",
)

# Standardized fields used to compare records, ordered by their position in a comparison pattern.
LINK_FIELDS = (
    "dob",
    "firstname",
    "middlename",
    "lastname",
    "sex",
    "phonenumber",
    "ssn9",
    "ssn4",
    "medrec",
    "street",
    "city",
    "zipcode",
    "county",
    "state",
    "firstname_sdx",
    "lastname_sdx",
    "subname",
)

NAME_FIELDS = (
    "firstname",
    "middlename",
    "lastname",
    "firstname_sdx",
    "lastname_sdx",
    "subname",
)
BIRTH_PARTS = ("birth_year", "birth_month", "birth_day")
RESULT_IDS = ("obx_id", "msh_id")
PAIR_IDS = ("id1", "id2")
SIDE_BY_SIDE_FIELDS = tuple(f"{name}_{side}" for name in LINK_FIELDS for side in (1, 2))

# When pairing across the combined lab and registry feeds, each record has a composite key of feed and ID.
FEEDS = ("lab", "registry")
PAIR_KEY_COLUMNS = ("feed1", "id1", "feed2", "id2")

# Placeholder that bulk loads use for an unknown birth date.
DEFAULT_BIRTH_DATE = date(1900, 1, 1)

# A column has the same type in every table. Unlisted columns default to string.
_COLUMN_TYPES = {
    "case_pk": LongType(),
    "collected_at": TimestampType(),
    "dob": DateType(),
    "is_match": IntegerType(),
    "line_no": LongType(),
    "pair_id": LongType(),
    "received_at": TimestampType(),
    "returned_at": TimestampType(),
    "review_id": LongType(),
    "reviewed_at": TimestampType(),
    "row_id": LongType(),
    **dict.fromkeys(RESULT_IDS + PAIR_IDS, LongType()),
    **dict.fromkeys(BIRTH_PARTS, IntegerType()),
}


def schema_of(*columns: str) -> StructType:
    """Build a schema for the given columns from their declared types."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


_DELIVERY_METADATA = ("sending_facility", "collected_at", "received_at")

# Maps attribute names to registry column names where they differ.
REGISTRY_COLUMN_MAP = {
    "patient_firstname": "first_name",
    "patient_midname": "middle_name",
    "patient_lastname": "last_name",
    "patient_date_of_birth": "birth_date",
    "assigned_county": "assigned__county",
}

TABLES = {
    "new_labs": schema_of(*RESULT_IDS, *ATTRIBUTES, *_DELIVERY_METADATA),
    "existing_labs": schema_of(
        *RESULT_IDS, "neg_pid", *ATTRIBUTES, *_DELIVERY_METADATA
    ),
    "lab_file_lines": schema_of("file_name", "line_no", "line_text"),
    "registry_cases": schema_of(
        "case_pk", *(REGISTRY_COLUMN_MAP.get(name, name) for name in ATTRIBUTES)
    ),
    "county_codes": schema_of("code", "county"),
    "clean_labs": schema_of("row_id", *RESULT_IDS, *LINK_FIELDS, "received_at"),
    "pair_reviews": schema_of(
        "review_id", *PAIR_IDS, "is_match", "reviewer", "reviewed_at"
    ),
    "review_sheet_lines": schema_of("file_name", "line_no", "line_text", "returned_at"),
    "prior_records": schema_of("row_id", "record_set", *LINK_FIELDS),
    "prior_pairs": schema_of("pair_id", "pair_set", *PAIR_IDS, "is_match"),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(table: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnsError`` if ``table`` is missing any of ``columns`` (case-insensitive)."""
    present = {name.lower() for name in table.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{label} lacks the columns {', '.join(missing)}")
