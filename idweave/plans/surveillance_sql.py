"""DuckDB SQL for the weekly counts of people tested."""

from idweave.plans.inputs_sql import TIMED_EXISTING_RECORDS, TIMED_NEW_RECORDS
from idweave.plans.linkage_sql import PERSON_ASSIGNMENTS

PEOPLE_BY_WEEK = f"""
    WITH records AS (
        SELECT row_id, people.neg_pid, county, collected_at, received_at, true AS is_new
        FROM ({TIMED_NEW_RECORDS}) JOIN ({PERSON_ASSIGNMENTS}) AS people USING (row_id)
        UNION ALL
        SELECT row_id, neg_pid, county, collected_at, received_at, false
        FROM ({TIMED_EXISTING_RECORDS}) WHERE neg_pid != ''),
    results AS (
        SELECT *, make_timestamp(epoch_us(coalesce(collected_at, received_at))) AS tested_at,
            date_trunc('week', tested_at)::DATE AS week_start
        FROM records
        QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY received_at DESC, is_new DESC, neg_pid, county, collected_at) = 1),
    person_weeks AS (
        SELECT week_start, coalesce(county, '') AS county, count(*) OVER (PARTITION BY neg_pid, week_start) AS n,
            week_start = min(week_start) OVER (PARTITION BY neg_pid) AS is_first
        FROM results QUALIFY row_number() OVER (PARTITION BY neg_pid, week_start ORDER BY tested_at, row_id) = 1)
    SELECT week_start, county, count(*) AS n_people, sum(n)::BIGINT AS n_results,
        count(*) FILTER (is_first) AS n_first_time
    FROM person_weeks GROUP BY week_start, county"""
