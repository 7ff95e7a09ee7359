"""DuckDB SQL for the person groups and registry links of the cleaned labs."""

from idweave.plans.inputs_sql import (
    FIELDS,
    REGISTRY_RECORDS,
    WEIGHT,
    connected_components_sql,
    distinct_counts,
    value,
    with_labels,
)
from idweave.plans.weighting_sql import FELLEGI_SUNTER_WEIGHTS
from idweave.schema import LINK_FIELDS

REGISTRY_LINKS = f"""
    WITH registry AS MATERIALIZED ({REGISTRY_RECORDS}),
    weighed AS (
        SELECT a.row_id AS lab_id, b.row_id AS case_pk, round({WEIGHT}, 6) AS weight
        FROM clean_labs AS a JOIN registry AS b ON a.dob = b.dob,
            {distinct_counts(f"(SELECT {FIELDS} FROM clean_labs UNION ALL SELECT {FIELDS} FROM registry)")})
    SELECT row_id AS lab_id, case_pk, weight, count(case_pk) OVER (PARTITION BY row_id) AS n_accepted
    FROM clean_labs LEFT JOIN (SELECT * FROM weighed WHERE weight >= 20) ON lab_id = row_id
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY weight DESC, case_pk) = 1"""

_FREQUENCY_ADJUSTMENTS = " UNION ALL ".join(f"""
    SELECT lab_id, case_pk, weight, '{name}' AS field_name,
        log2(greatest(least(1 / d_{name}, 0.999999), 0.000001) / share) AS change
    FROM links JOIN clean_labs AS a ON a.row_id = lab_id JOIN cases AS b ON b.row_id = case_pk
    JOIN (SELECT {value(name)} AS held, count(*) / sum(count(*)) OVER () AS share FROM records GROUP BY 1)
        ON held = {value(f"a.{name}")}, counts
    WHERE a.{name} = b.{name}""" for name in LINK_FIELDS)

REWEIGHED_REGISTRY_LINKS = f"""
    WITH links AS MATERIALIZED ({REGISTRY_LINKS}),
    cases AS MATERIALIZED ({REGISTRY_RECORDS}),
    records AS MATERIALIZED (SELECT {FIELDS} FROM clean_labs UNION ALL SELECT {FIELDS} FROM cases),
    counts AS MATERIALIZED {distinct_counts("records")}
    SELECT lab_id, case_pk, weight, weight + sum(change) AS value_weight,
        first(field_name ORDER BY round(change, 6), field_name) AS weakest_field,
        round(value_weight, 6) < 20 AS doubtful
    FROM ({_FREQUENCY_ADJUSTMENTS}) GROUP BY lab_id, case_pk, weight"""

_ACCEPTED_PAIRS = (
    f"SELECT id1, id2 FROM ({FELLEGI_SUNTER_WEIGHTS}) WHERE round(weight, 6) >= 20"
)

PERSON_GROUPS = f"""
    SELECT node AS row_id, group_id, group_size FROM ({connected_components_sql("SELECT row_id FROM clean_labs", _ACCEPTED_PAIRS)})"""


def _survivorship_join_sql(*fields: str) -> str:
    column_list = ", ".join(fields)
    non_null_count = " + ".join(f"({name} IS NOT NULL)::INT" for name in fields)
    return f"""
    JOIN (
        SELECT group_id, {column_list} FROM (SELECT *, count(*) OVER (PARTITION BY group_id, {column_list}) AS votes FROM records)
        QUALIFY row_number() OVER (
            PARTITION BY group_id ORDER BY {non_null_count} DESC, votes DESC, received_at DESC, row_id DESC) = 1
    ) USING (group_id)"""


MASTER_RECORDS = f"""
    WITH records AS MATERIALIZED (
        SELECT group_id, group_size, row_id, received_at, dob,
            {", ".join(f"{value(name)} AS {name}" for name in LINK_FIELDS if name != "dob")}
        FROM ({PERSON_GROUPS}) JOIN clean_labs USING (row_id))
    SELECT group_id, group_size, {FIELDS} FROM (SELECT DISTINCT group_id, group_size FROM records)
    {_survivorship_join_sql("firstname", "lastname", "firstname_sdx", "lastname_sdx", "subname")}
    {_survivorship_join_sql("street", "city", "zipcode", "county", "state")}
    {_survivorship_join_sql("ssn9", "ssn4")}
    {"".join(map(_survivorship_join_sql, ("dob", "middlename", "sex", "phonenumber", "medrec")))}"""

GROUP_CONFLICTS = f"""
    WITH members AS MATERIALIZED ({PERSON_GROUPS}),
    ssns AS (
        SELECT group_id, group_size, count(DISTINCT {value("ssn9")}) AS n_ssns
        FROM members JOIN clean_labs USING (row_id) GROUP BY ALL),
    inner_pairs AS (
        SELECT a.group_id, count(*) FILTER (round(weight, 6) < 20) AS n_weak_pairs,
            count(*) FILTER (is_match = 0) AS n_denied_pairs
        FROM {with_labels(FELLEGI_SUNTER_WEIGHTS)}
        JOIN members AS a ON a.row_id = id1 JOIN members AS b ON b.row_id = id2
        WHERE a.group_id = b.group_id GROUP BY ALL)
    SELECT * FROM ssns JOIN inner_pairs USING (group_id) WHERE n_ssns > 1 OR n_denied_pairs > 0"""
