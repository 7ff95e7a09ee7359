"""DuckDB SQL for leave-one-out errors, computed by predicting each labelled pair individually."""

from idweave.plans.inputs_sql import (
    EXACT_PATTERN,
    IDS,
    LAB_PAIRS,
    LABEL_COUNTS,
    with_labels,
)

LEAVE_ONE_OUT_ERRORS = f"""
    SELECT pattern, {LABEL_COUNTS}, count(*) FILTER (predicted AND is_match = 0) AS fp,
        count(*) FILTER (NOT predicted AND is_match = 1) AS fn, (fp + fn) / count(*) AS error_rate
    FROM (
        SELECT pattern, is_match, sum(2 * is_match - 1) OVER (PARTITION BY pattern) > 2 * is_match - 1 AS predicted
        FROM {with_labels(f"SELECT {IDS}, {EXACT_PATTERN} AS pattern FROM {LAB_PAIRS}")}
        WHERE is_match IS NOT NULL)
    GROUP BY pattern"""
