"""DuckDB SQL for the links, clusters and person ids of new results, computed by scoring every candidate pair."""

from idweave.plans.inputs_sql import (
    EXISTING_RECORDS,
    FIELDS,
    RECEIVED_NEW_RECORDS,
    ROW_ID,
    STANDARDIZED_NEW,
    WEIGHT,
    connected_components_sql,
    distinct_counts,
)


def with_links(counts_source: str) -> str:
    """Build a WITH clause for ``accepted`` pairs and best ``links``, counting distinct values in ``counts_source``."""
    return f"""
    WITH arrived AS MATERIALIZED ({RECEIVED_NEW_RECORDS}),
    known AS MATERIALIZED (SELECT * FROM ({EXISTING_RECORDS}) WHERE neg_pid != ''),
    counts AS MATERIALIZED {distinct_counts(counts_source)},
    accepted AS MATERIALIZED (
        SELECT * FROM (
            SELECT a.row_id, b.row_id AS existing_row_id, b.neg_pid, round({WEIGHT}, 6) AS weight
            FROM arrived AS a JOIN known AS b ON a.dob = b.dob, counts)
        WHERE weight >= 20),
    links AS MATERIALIZED (
        SELECT * FROM (SELECT DISTINCT row_id FROM arrived) LEFT JOIN accepted USING (row_id)
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY weight DESC, existing_row_id, neg_pid) = 1)"""


_WITH_LINKS = with_links(
    f"(SELECT {FIELDS} FROM arrived UNION ALL SELECT {FIELDS} FROM known)"
)

_UNLINKED_MATCHES = f"""
    SELECT a.row_id, b.row_id FROM unlinked AS a JOIN unlinked AS b ON a.dob = b.dob, counts
    WHERE round({WEIGHT}, 6) >= 20"""

_WITH_PEOPLE = f"""{_WITH_LINKS},
    unlinked AS MATERIALIZED (SELECT * FROM arrived WHERE row_id IN (SELECT row_id FROM links WHERE neg_pid IS NULL)),
    new_people AS (
        SELECT node AS row_id, 'L' || group_id AS neg_pid, group_size
        FROM ({connected_components_sql("SELECT row_id FROM unlinked", _UNLINKED_MATCHES)})),
    people AS (
        SELECT row_id, neg_pid, 'linked' AS status FROM links WHERE neg_pid IS NOT NULL
        UNION ALL SELECT row_id, neg_pid, if(group_size > 1, 'grouped', 'single') FROM new_people)"""

BEST_LINKS = f"{_WITH_LINKS} SELECT * FROM links"

CONTESTED_LINKS = f"""{_WITH_LINKS}
    SELECT row_id, links.neg_pid, links.weight, rival.neg_pid AS rival_pid, rival.weight AS rival_weight,
        round(links.weight - rival.weight, 6) AS margin
    FROM links JOIN accepted AS rival USING (row_id) WHERE rival.neg_pid != links.neg_pid
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rival.weight DESC, rival.neg_pid) = 1"""

NEW_PEOPLE = f"{_WITH_PEOPLE} SELECT * FROM new_people"

PERSON_ASSIGNMENTS = f"""{_WITH_PEOPLE}
    SELECT * FROM people JOIN (SELECT row_id, count(*) AS n_records FROM arrived GROUP BY row_id) USING (row_id)"""

SENDER_LINK_RATES = f"""{_WITH_PEOPLE}
    SELECT sending_facility, count(*) AS n_results, count(*) FILTER (undated) AS n_without_dob,
        count(*) FILTER (status = 'linked') AS n_linked, count(*) FILTER (status = 'grouped') AS n_grouped,
        count(*) FILTER (status = 'single') AS n_single, n_linked / n_results AS link_rate
    FROM people JOIN (
        SELECT sending_facility, {ROW_ID} AS row_id, bool_and(dob IS NULL) AS undated
        FROM ({STANDARDIZED_NEW}) WHERE reason IS NULL GROUP BY 1, 2) USING (row_id)
    GROUP BY sending_facility"""

_PERSON_MERGE_EDGES = "SELECT DISTINCT a.neg_pid, b.neg_pid FROM accepted AS a JOIN accepted AS b USING (row_id)"

PERSON_ID_MERGES = f"""{_WITH_LINKS}
    SELECT node AS neg_pid, group_id AS surviving_pid, group_size AS n_pids
    FROM ({connected_components_sql("SELECT neg_pid FROM accepted", _PERSON_MERGE_EDGES)}) WHERE group_size > 1"""

MERGED_STORE = f"""{_WITH_PEOPLE},
    held AS (
        SELECT {ROW_ID} AS row_id, neg_pid, received_at FROM existing_labs
        QUALIFY row_number() OVER (PARTITION BY obx_id, msh_id ORDER BY received_at DESC, neg_pid NULLS LAST) = 1),
    incoming AS (
        SELECT row_id, people.neg_pid, max(received_at) AS received_at
        FROM people JOIN arrived USING (row_id) GROUP BY ALL)
    SELECT row_id, if(outcome = 'kept', held_pid, incoming_pid) AS neg_pid, received_at, outcome
    FROM (
        SELECT row_id, held.neg_pid AS held_pid, incoming.neg_pid AS incoming_pid,
            greatest(held.received_at, incoming.received_at) AS received_at,
            CASE WHEN held.row_id IS NULL THEN 'inserted'
                 WHEN incoming.received_at > held.received_at THEN 'updated' ELSE 'kept' END AS outcome
        FROM held FULL JOIN incoming USING (row_id))"""
