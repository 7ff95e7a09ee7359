"""Source-specific preparation of the three input feeds, and helpers for combining them."""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.dates import AS_OF_DATE
from idweave.functions.identifiers import composite_id
from idweave.functions.names import PLACEHOLDER_NAMES, invalid_name_reason
from idweave.functions.text import empty_to_null
from idweave.operators.standardize import with_link_fields
from idweave.runtime import broadcast_if_small
from idweave.schema import (
    ATTRIBUTES,
    BIRTH_PARTS,
    LINK_FIELDS,
    REGISTRY_COLUMN_MAP,
    RESULT_IDS,
    require_columns,
)

NEW_FEED_COLUMNS = (*RESULT_IDS, *ATTRIBUTES)
EXISTING_FEED_COLUMNS = (*RESULT_IDS, "neg_pid", *ATTRIBUTES)
LAB_RECORD_COLUMNS = ("row_id", *RESULT_IDS, "neg_pid", *LINK_FIELDS, *BIRTH_PARTS)

# Stored results whose person id has this prefix are excluded from linkage.
EXCLUDED_PERSON_PREFIX = "N"


def conform_columns(feed: DataFrame) -> DataFrame:
    """Normalize column names to snake case, suffixing duplicates with ``_2``, ``_3`` and so on."""
    names: list[str] = []
    for header in feed.columns:
        name = re.sub("[^a-z0-9]+", "_", header.lower()).strip("_") or "x"
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return feed if names == feed.columns else feed.toDF(*names)


def with_row_id(results: DataFrame) -> DataFrame:
    """Add the lab result's composite key as ``row_id``. Resends and corrections share the same id."""
    return results.withColumn("row_id", composite_id(*RESULT_IDS))


def with_rejection_reason(
    named: DataFrame, stand_ins: Mapping[str, tuple[str, str]] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Validate the standardized names of new results and add the ``reason`` for exclusion from linkage, or null."""
    return named.withColumn(
        "reason",
        with_pushdown_barrier(
            invalid_name_reason(col("firstname"), col("lastname"), stand_ins)
        ),
    )


def has_linkable_person() -> Column:
    """Return a predicate for stored results that are eligible for linkage. Both null and false mean ineligible."""
    return ~col("neg_pid").startswith(EXCLUDED_PERSON_PREFIX)


def _lab_records(results: DataFrame, keep: Sequence[str], as_of: date) -> DataFrame:
    records = with_link_fields(with_row_id(results), as_of).withColumn(
        "medrec", empty_to_null(col("medrec"))
    )
    return records.selectExpr(*LAB_RECORD_COLUMNS, *keep)


def prepare_new(
    feed: DataFrame,
    keep: Sequence[str] = (),
    as_of: date = AS_OF_DATE,
    stand_ins: Mapping[str, tuple[str, str]] = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Build link records with a null person id from new results, dropping those with invalid or placeholder names.

    Supports streaming DataFrames. ``keep`` lists additional feed columns to pass through.
    """
    feed = conform_columns(feed)
    require_columns(feed, (*NEW_FEED_COLUMNS, *keep), "The new feed")
    records = _lab_records(
        feed.withColumn("neg_pid", lit(None).cast("string")), keep, as_of
    )
    return (
        with_rejection_reason(records, stand_ins)
        .filter("reason IS NULL")
        .drop("reason")
    )


def prepare_existing(
    feed: DataFrame, keep: Sequence[str] = (), as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build link records from stored results, dropping those with a null or excluded person id."""
    feed = conform_columns(feed)
    require_columns(feed, (*EXISTING_FEED_COLUMNS, *keep), "The existing feed")
    return _lab_records(feed.filter(has_linkable_person()), keep, as_of)


def recode(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Replace the codes in ``column`` with their mapped values and flag the affected rows in ``recoded``.

    ``codes`` has two columns: a unique code and its value. Unmapped values pass through unchanged.
    """
    lookup_df = codes.toDF("_code", "_meaning").dropna()
    n_codes, max_bytes = lookup_df.agg(
        F.count("*"), F.max(octet_length(concat("_code", "_meaning")))
    ).first()
    lookup_df = broadcast_if_small(lookup_df, n_codes, row_bytes=64 + (max_bytes or 0))
    return (
        df.join(lookup_df, col(column) == col("_code"), "left")
        .withColumns(
            {
                column: coalesce("_meaning", column),
                "recoded": col("_meaning").isNotNull(),
            }
        )
        .drop("_code", "_meaning")
    )


def prepare_cases(
    cases: DataFrame, county_codes: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build link records for all registry cases, using the case key as ``row_id``."""
    cases = conform_columns(cases).withColumnsRenamed(
        {source: target for target, source in REGISTRY_COLUMN_MAP.items()}
    )
    require_columns(cases, ("case_pk", *ATTRIBUTES), "The registry")
    recoded = recode(cases, "assigned_county", county_codes.select("code", "county"))
    return with_link_fields(recoded, as_of).selectExpr(
        "case_pk AS row_id", *LINK_FIELDS, *BIRTH_PARTS
    )


def fill_blanks(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to string and replace nulls with empty strings."""
    return feed.withColumns(
        {name: coalesce(col(name).cast("string"), lit("")) for name in columns}
    )


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the tables by column name, recording each row's source table in ``source_column``."""
    tagged_dfs = [
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
