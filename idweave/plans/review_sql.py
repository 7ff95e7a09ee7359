"""DuckDB SQL for the review sheet, merged labels and review reports."""

from idweave.plans.inputs_sql import (
    EXACT_PATTERN,
    IDS,
    LAB_PAIRS,
    LABEL_COUNTS,
    value,
    with_labels,
)
from idweave.schema import LINK_FIELDS

_DIFFERING_FIELD_EXPRS = (
    f"if({value(f'a.{name}')} != {value(f'b.{name}')}, '{name}', NULL)"
    for name in LINK_FIELDS
)

REVIEW_SHEET = f"""
    SELECT id1, id2, {", ".join(f"a.{name} AS {name}_1, b.{name} AS {name}_2" for name in LINK_FIELDS)},
        concat_ws(',', {", ".join(_DIFFERING_FIELD_EXPRS)}) AS differing_fields
    FROM (SELECT DISTINCT least(id1, id2) AS id1, greatest(id1, id2) AS id2 FROM pair_reviews)
    JOIN clean_labs AS a ON a.row_id = id1 JOIN clean_labs AS b ON b.row_id = id2
    WHERE id1 != id2"""

MERGED_LABELS = f"""
    SELECT id1, id2, is_match, coalesce(n_reviews, 0) AS n_reviews, coalesce(conflicting, false) AS conflicting
    FROM {with_labels(f"SELECT {IDS} FROM {LAB_PAIRS}")}"""

REVIEW_STATUSES = """
    SELECT review_id, reviewer,
        CASE WHEN id1 = id2 THEN 'self_pair'
             WHEN a.row_id IS NULL OR b.row_id IS NULL THEN 'unknown_record'
             WHEN a.dob IS NULL OR b.dob IS NULL OR a.dob != b.dob THEN 'not_candidate'
             WHEN is_match IS NULL OR is_match NOT IN (0, 1) THEN 'undecided'
             WHEN row_number() OVER latest_first = 1 THEN 'current'
             WHEN is_match = first_value(is_match) OVER latest_first THEN 'confirmed'
             ELSE 'overruled' END AS status
    FROM pair_reviews LEFT JOIN clean_labs AS a ON a.row_id = id1 LEFT JOIN clean_labs AS b ON b.row_id = id2
    WINDOW latest_first AS (
        PARTITION BY least(id1, id2), greatest(id1, id2), is_match IN (0, 1)
        ORDER BY reviewed_at DESC, review_id DESC)"""

VERDICT_RELIABILITY = f"""
    SELECT reviewer, count(*) AS n_reviews,
        count(*) FILTER (status NOT IN ('undecided', 'current', 'confirmed', 'overruled')) AS n_unusable,
        count(*) FILTER (status = 'undecided') AS n_undecided, count(*) FILTER (status = 'current') AS n_current,
        count(*) FILTER (status = 'confirmed') AS n_confirmed, count(*) FILTER (status = 'overruled') AS n_overruled,
        avg(CASE status WHEN 'overruled' THEN 1 WHEN 'confirmed' THEN 0 END) AS overruled_share
    FROM ({REVIEW_STATUSES}) GROUP BY reviewer"""

PATTERN_LABEL_COVERAGE = f"""
    SELECT pattern, count(*) AS n_pairs, {LABEL_COUNTS},
        greatest(least(n_pairs, 4) - count(is_match), 0)::INT AS n_needed
    FROM {with_labels(f"SELECT {IDS}, {EXACT_PATTERN} AS pattern FROM {LAB_PAIRS}")} GROUP BY pattern"""
