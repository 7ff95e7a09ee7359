"""DuckDB SQL for the match weights and their summaries."""

from idweave.plans.inputs_sql import (
    IDS,
    LAB_PAIRS,
    LABEL_COUNTS,
    PATTERN,
    WEIGHT,
    agrees,
    distinct_counts,
    with_labels,
)
from idweave.schema import LINK_FIELDS

_PAIRS_WITH_DISTINCT_COUNTS = f"{LAB_PAIRS}, {distinct_counts('clean_labs')}"
_EPILINK_FIELD_WEIGHTS = {
    name: f"greatest(log2(0.99::DOUBLE * d_{name}), 0)" for name in LINK_FIELDS
}

FELLEGI_SUNTER_WEIGHTS = f"SELECT {IDS}, {PATTERN} AS pattern, {WEIGHT} AS weight FROM {_PAIRS_WITH_DISTINCT_COUNTS}"

EPILINK_WEIGHTS = f"""
    SELECT {IDS}, coalesce(
        ({" + ".join(f"if({agrees(name)}, {weight}, 0)" for name, weight in _EPILINK_FIELD_WEIGHTS.items())})
        / nullif({" + ".join(_EPILINK_FIELD_WEIGHTS.values())}, 0), 0) AS weight
    FROM {_PAIRS_WITH_DISTINCT_COUNTS}"""

WEIGHT_HISTOGRAM = f"""
    SELECT (floor(round(weight, 6) / 5) * 5)::INT AS bin_start, count(*) AS n_pairs, {LABEL_COUNTS},
        count(*) FILTER (is_match IS NULL) AS n_unknown
    FROM {with_labels(FELLEGI_SUNTER_WEIGHTS)} GROUP BY 1"""

THRESHOLD_SWEEP = f"""
    SELECT *, tp / nullif(tp + fp, 0) AS match_precision, tp / nullif(tp + fn, 0) AS match_recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (
        SELECT threshold::INT AS threshold, count(*) FILTER (w >= threshold) AS n_accepted,
            count(*) FILTER (w >= threshold AND is_match = 1) AS tp,
            count(*) FILTER (w >= threshold AND is_match = 0) AS fp,
            count(*) FILTER (w < threshold AND is_match = 1) AS fn,
            count(*) FILTER (w < threshold AND is_match = 0) AS tn
        FROM range(-20, 101, 5) AS thresholds(threshold)
        LEFT JOIN (SELECT round(weight, 6) AS w, is_match FROM {with_labels(FELLEGI_SUNTER_WEIGHTS)}) ON true
        GROUP BY threshold)"""
