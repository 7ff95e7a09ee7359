"""DuckDB SQL for the running aggregates once all rows have arrived."""

from idweave.plans.inputs_sql import FIELDS, RECEIVED_NEW_RECORDS, STANDARDIZED_NEW

RECORD_VERSIONS = f"""
    SELECT row_id, {FIELDS}, count(*) AS n_deliveries, min(received_at) AS first_received_at
    FROM ({RECEIVED_NEW_RECORDS}) GROUP BY ALL"""

FEED_QUALITY = f"""
    SELECT coalesce(sending_facility, '') AS sending_facility,
        make_timestamp(epoch_us(coalesce(collected_at, received_at)))::DATE AS collected_on,
        count(*) AS n_rows, count(reason) AS n_bad_name, n_rows - count(dob) AS n_no_dob,
        n_rows - count(phonenumber) AS n_no_phone, n_rows - count(ssn4) AS n_no_ssn,
        count(*) FILTER (epoch_us(received_at) - epoch_us(collected_at) > 96 * 3600e6) AS n_late
    FROM ({STANDARDIZED_NEW}) GROUP BY 1, 2"""

LATEST_LABELS = """
    SELECT * FROM (
        SELECT least(id1, id2) AS id1, greatest(id1, id2) AS id2, is_match, review_id, reviewed_at FROM pair_reviews)
    WHERE is_match IN (0, 1) AND id1 != id2
    QUALIFY row_number() OVER (PARTITION BY id1, id2 ORDER BY reviewed_at DESC, review_id DESC) = 1"""
