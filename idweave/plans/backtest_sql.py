"""DuckDB reference query for the link rule backtest."""

from idweave.plans.inputs_sql import RECEIVED_EXISTING_RECORDS, WEIGHT, distinct_counts

RECOVERED_PERSON_IDS = f"""
    WITH records AS MATERIALIZED (
        SELECT *, max(epoch_us(received_at)) OVER () - epoch_us(received_at) < 28 * 86400e6 AS is_recent
        FROM ({RECEIVED_EXISTING_RECORDS}) WHERE neg_pid != ''),
    best AS (
        SELECT a.row_id, a.neg_pid, a.neg_pid = b.neg_pid AS is_right, round({WEIGHT}, 6) AS weight
        FROM records AS a JOIN records AS b ON a.dob = b.dob, {distinct_counts("records")}
        WHERE a.is_recent AND NOT b.is_recent
        QUALIFY row_number() OVER (PARTITION BY a.row_id, a.neg_pid ORDER BY weight DESC, b.row_id, b.neg_pid) = 1),
    results AS (
        SELECT *, neg_pid IN (SELECT neg_pid FROM records WHERE NOT is_recent) AS is_returning
        FROM (SELECT DISTINCT row_id, neg_pid FROM records WHERE is_recent) LEFT JOIN best USING (row_id, neg_pid))
    SELECT threshold::INT AS threshold, count(row_id) AS n_results, count(*) FILTER (is_returning) AS n_returning,
        count(*) FILTER (weight >= threshold) AS n_linked,
        count(*) FILTER (weight >= threshold AND is_right) AS n_right,
        n_right / nullif(n_linked, 0) AS link_precision, n_right / nullif(n_returning, 0) AS link_recall
    FROM range(10, 61, 10) AS thresholds(threshold) LEFT JOIN results ON true
    GROUP BY threshold"""
