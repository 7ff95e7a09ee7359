"""DuckDB reference queries for the audit jobs."""

from idweave.plans.inputs_sql import (
    EXISTING_RECORDS,
    FIELDS,
    NEW_RECORDS,
    REGISTRY_RECORDS,
    ROW_ID,
    value,
)
from idweave.schema import ATTRIBUTES, LINK_FIELDS, TABLES

_union = " UNION ALL ".join

FEED_ATTRITION = _union(
    f"""
    SELECT '{feed}' AS feed, (SELECT count(*) FROM {raw_table}) AS n_read,
        (SELECT count(*) FROM {raw_table}) - count(*) AS n_dropped,
        count(*) FILTER (dob IS NULL) AS n_without_dob,
        count(*) FILTER (dob = DATE '1900-01-01') AS n_default_dob,
        count(*) FILTER (dob != DATE '1900-01-01') AS n_other_dob
    FROM ({records_sql})"""
    for feed, raw_table, records_sql in (
        ("new", "new_labs", NEW_RECORDS),
        ("existing", "existing_labs", EXISTING_RECORDS),
        ("registry", "registry_cases", REGISTRY_RECORDS),
    )
)

REPEATED_ROW_IDS = f"""
    SELECT {ROW_ID} AS row_id, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_existing,
        count(DISTINCT [{", ".join(ATTRIBUTES)}]) AS n_versions,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM (SELECT true AS is_new, * FROM new_labs UNION ALL BY NAME SELECT false AS is_new, * FROM existing_labs)
    GROUP BY 1 HAVING count(*) > 1"""

MISSING_VALUE_COUNTS = f"""
    WITH records AS (
        SELECT 'labs' AS data_set, {FIELDS} FROM clean_labs
        UNION ALL SELECT record_set, {FIELDS} FROM prior_records WHERE record_set IN ('link_1', 'link_2', 'names'))
    """ + _union(
    f"""
    SELECT data_set, '{name}' AS field_name, count(*) FILTER ({name} IS NULL) AS n_null,
        count(*) FILTER ({name}::VARCHAR = '') AS n_empty, count(*) FILTER ({name}::VARCHAR = 'null') AS n_null_text,
        count({value(name)}) AS n_present
    FROM records GROUP BY data_set""" for name in LINK_FIELDS
)


def _as_text(expr: str, data_type: str) -> str:
    if data_type == "timestamp":
        return f"strftime(make_timestamp(epoch_us({expr})), '%Y-%m-%d %H:%M:%S')"
    return f"{expr}::VARCHAR"


COLUMN_PROFILE = _union(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) - count({name}) AS n_null,
        count({name}) AS n_filled, count(DISTINCT {name}) AS n_distinct,
        {_as_text(f"min({name})", data_type)} AS min_value, {_as_text(f"max({name})", data_type)} AS max_value
    FROM existing_labs"""
    for name, data_type in (
        (field.name, field.dataType.simpleString()) for field in TABLES["existing_labs"]
    )
)

FIELD_FREQUENCIES = f"""
    WITH feeds AS (
        SELECT 'labs' AS data_set, {FIELDS} FROM clean_labs
        UNION ALL SELECT 'registry', {FIELDS} FROM ({REGISTRY_RECORDS})),
    records AS MATERIALIZED (SELECT * FROM feeds UNION ALL SELECT 'combined', {FIELDS} FROM feeds)
    """ + _union(
    f"""
    SELECT data_set, '{name}' AS field_name, count(DISTINCT coalesce({value(name)}, '')) AS n_distinct,
        1 / n_distinct AS frequency
    FROM records GROUP BY data_set""" for name in LINK_FIELDS
)


def _fill_rate_sql(column: str, table: str, condition: str = "true") -> str:
    if column not in TABLES[table].names:
        return "NULL::DOUBLE"
    return f"(SELECT avg(({value(column)} IS NOT NULL)::INT) FROM {table} WHERE {condition})"


_FILL_RATES = _union(
    f"""
    SELECT '{side}' AS record_set, '{column}' AS column_name, true AS in_new,
        {column in TABLES["prior_records"].names} AS in_prior, {_fill_rate_sql(column, "clean_labs")} AS new_fill,
        {_fill_rate_sql(column, "prior_records", f"record_set = '{side}'")} AS prior_fill"""
    for side in ("link_1", "link_2")
    for column in TABLES["clean_labs"].names
)

MODEL_INPUT_DRIFT = (
    f"SELECT *, new_fill - prior_fill AS fill_change FROM ({_FILL_RATES})"
)

BLOCK_SIZES = f"""
    SELECT *, (link_pairs + dedup_pairs) / nullif(sum(link_pairs + dedup_pairs) OVER (), 0) AS pair_share
    FROM (
        SELECT dob, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_existing,
            n_new * n_existing AS link_pairs, n_new * (n_new - 1) // 2 AS dedup_pairs
        FROM (SELECT dob, true AS is_new FROM ({NEW_RECORDS}) UNION ALL SELECT dob, false FROM ({EXISTING_RECORDS}))
        WHERE dob IS NOT NULL GROUP BY dob)"""

BLOCKING_KEY_COSTS = f"""
    WITH records AS MATERIALIZED ({EXISTING_RECORDS}),
    people AS (SELECT count(*) AS n FROM records WHERE neg_pid != '' GROUP BY neg_pid)
    """ + _union(
    f"""
    SELECT *, n_same_person / (SELECT nullif(sum(n * (n - 1) // 2), 0) FROM people) AS pair_recall
    FROM (
        SELECT '{"+".join(key)}' AS block_key, count(*) AS n_blocks, coalesce(max(n), 0) AS largest_block,
            coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_pairs,
            (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT
             FROM (SELECT count(*) AS n FROM records WHERE COLUMNS({list(key)}) IS NOT NULL AND neg_pid != ''
                   GROUP BY {", ".join(key)}, neg_pid)) AS n_same_person
        FROM (SELECT count(*) AS n FROM records WHERE COLUMNS({list(key)}) IS NOT NULL GROUP BY {", ".join(key)}))"""
    for key in (
        ("dob",),
        ("dob", "lastname_sdx"),
        ("birth_year", "firstname_sdx", "lastname_sdx"),
        ("phonenumber", "firstname_sdx"),
    )
)
