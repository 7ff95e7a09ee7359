"""DuckDB SQL for linkage with fallback blocking keys, comparing all pairs that share a key."""

from idweave.plans.inputs_sql import (
    EXISTING_RECORDS,
    FIELDS,
    ROW_ID,
    STANDARDIZED_NEW,
    WEIGHT,
    connected_components_sql,
    distinct_counts,
)
from idweave.plans.linkage_sql import with_links

_DOB_COMPATIBLE = """(
    coalesce(a.dob, DATE '1900-01-01') = DATE '1900-01-01' OR coalesce(b.dob, DATE '1900-01-01') = DATE '1900-01-01'
    OR strftime(a.dob, '%Y %m') = strftime(b.dob, '%Y %m') OR strftime(a.dob, '%Y %d') = strftime(b.dob, '%Y %d')
    OR strftime(a.dob, '%m %d') = strftime(b.dob, '%m %d') OR strftime(a.dob, '%Y%m%d') = strftime(b.dob, '%Y%d%m'))"""

_FALLBACK_CONDITIONS = [
    f"a.ssn4 = b.ssn4 AND a.lastname_sdx = b.lastname_sdx AND {_DOB_COMPATIBLE}",
    f"a.phonenumber = b.phonenumber AND a.firstname_sdx = b.firstname_sdx AND {_DOB_COMPATIBLE}",
    f"a.subname = b.subname AND a.zipcode = b.zipcode AND {_DOB_COMPATIBLE}",
]


def _accepted_pairs_sql(
    left_table: str, right_table: str, join_conditions: list[str]
) -> str:
    pairs_sql = " UNION ALL ".join(
        f"""SELECT a.row_id, b.row_id AS existing_row_id, b.neg_pid, round({WEIGHT}, 6) AS weight
        FROM {left_table} AS a JOIN {right_table} AS b ON {condition}, counts"""
        for condition in join_conditions
    )
    return f"(SELECT * FROM ({pairs_sql}) WHERE weight >= 20)"


def _groups_sql(table: str, dob_condition: str) -> str:
    edges_sql = f"SELECT row_id, existing_row_id FROM {_accepted_pairs_sql(table, table, [dob_condition, *_FALLBACK_CONDITIONS])}"
    return f"({connected_components_sql(f'SELECT row_id FROM {table}', edges_sql)})"


_WITH_RECOVERED = f"""{with_links(f"(SELECT {FIELDS} FROM arrived UNION ALL SELECT {FIELDS} FROM known)")},
    rest AS MATERIALIZED (SELECT * FROM arrived WHERE row_id IN (SELECT row_id FROM links WHERE neg_pid IS NULL)),
    recovered AS MATERIALIZED (
        SELECT * FROM {_accepted_pairs_sql("rest", "known", _FALLBACK_CONDITIONS)}
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY weight DESC, existing_row_id, neg_pid) = 1)"""

BIRTH_DATE_CONFLICTS = f"""{_WITH_RECOVERED}
    SELECT DISTINCT sending_facility, a.row_id, a.dob AS reported_dob, existing_row_id, b.dob AS stored_dob,
        CASE WHEN a.dob IS NULL OR b.dob IS NULL THEN 'missing'
             WHEN least(a.dob, b.dob) = DATE '1900-01-01' THEN 'placeholder'
             WHEN strftime(a.dob, '%m %d') = strftime(b.dob, '%m %d') THEN 'year'
             WHEN strftime(a.dob, '%Y %d') = strftime(b.dob, '%Y %d') THEN 'month'
             WHEN strftime(a.dob, '%Y %m') = strftime(b.dob, '%Y %m') THEN 'day' ELSE 'swapped' END AS conflict
    FROM (SELECT sending_facility, {ROW_ID} AS row_id, dob FROM ({STANDARDIZED_NEW}) WHERE reason IS NULL) AS a
    JOIN recovered USING (row_id) JOIN known AS b ON b.row_id = existing_row_id
    WHERE a.dob IS DISTINCT FROM b.dob AND {_DOB_COMPATIBLE}"""

PEOPLE_ACROSS_BIRTH_DATES = f"""{_WITH_RECOVERED},
    unlinked AS MATERIALIZED (SELECT * FROM rest ANTI JOIN recovered USING (row_id))
    SELECT row_id, neg_pid, 'linked' AS status, existing_row_id, weight FROM links WHERE neg_pid IS NOT NULL
    UNION ALL SELECT row_id, neg_pid, 'recovered', existing_row_id, weight FROM recovered
    UNION ALL SELECT node, 'L' || group_id, if(group_size > 1, 'grouped', 'single'), NULL, NULL
    FROM {_groups_sql("unlinked", "a.dob = b.dob")}"""

REBUILT_PERSON_IDS = f"""
    WITH known AS MATERIALIZED (SELECT * FROM ({EXISTING_RECORDS}) WHERE neg_pid != ''),
    counts AS MATERIALIZED {distinct_counts("known")},
    results AS MATERIALIZED (
        SELECT row_id, group_id, min(neg_pid) AS old_pid
        FROM known JOIN {_groups_sql("known", "a.dob = b.dob AND a.dob != DATE '1900-01-01'")} ON node = row_id
        GROUP BY ALL),
    offers AS (
        SELECT group_id, old_pid, count(*) AS n FROM results GROUP BY group_id, old_pid
        QUALIFY row_number() OVER (PARTITION BY old_pid ORDER BY n DESC, group_id) = 1)
    SELECT row_id, group_id, old_pid, kept_pid,
        CASE WHEN kept_pid = old_pid THEN 'kept' WHEN kept_pid IS NULL THEN 'fresh' ELSE 'moved' END AS outcome
    FROM results LEFT JOIN (
        SELECT group_id, first(old_pid ORDER BY n DESC, old_pid) AS kept_pid FROM offers GROUP BY 1) USING (group_id)"""
