"""DuckDB reference queries for the exported model inputs and pair sets, computed without writing any output."""

from idweave.plans.inputs_sql import (
    EXISTING_RECORDS,
    FIELDS,
    PATTERN,
    REGISTRY_RECORDS,
    WEIGHT,
    distinct_counts,
)
from idweave.schema import LINK_FIELDS

_MODEL_INPUTS = {
    "labs": "SELECT * FROM clean_labs",
    "existing": EXISTING_RECORDS,
    "registry": REGISTRY_RECORDS,
    **{
        name: f"SELECT * FROM prior_records WHERE record_set = '{name}'"
        for name in ("link_1", "link_2", "names")
    },
}
_WITH_INPUTS = "WITH " + ", ".join(
    f"saved_{name} AS MATERIALIZED ({query})" for name, query in _MODEL_INPUTS.items()
)

MODEL_INPUT_TOTALS = _WITH_INPUTS + " UNION ALL ".join(f"""
    SELECT '{name}' AS data_set, '{field}' AS field_name, count(*) AS n_rows, count(*) - count({field}) AS n_null,
        count(*) FILTER ({field}::VARCHAR = '') AS n_empty, count(DISTINCT {field}) AS n_distinct,
        coalesce(sum(length({field}::VARCHAR)), 0)::BIGINT AS n_chars
    FROM saved_{name}""" for name in _MODEL_INPUTS for field in LINK_FIELDS)

REGISTRY_LINK_PATTERNS = f"""
    WITH registry AS MATERIALIZED ({REGISTRY_RECORDS})
    SELECT {PATTERN} AS pattern, count(*) AS n_pairs, count(DISTINCT a.row_id) AS n_labs,
        count(DISTINCT b.row_id) AS n_cases, min({WEIGHT}) AS weight
    FROM clean_labs AS a JOIN registry AS b ON a.dob = b.dob,
        {distinct_counts(f"(SELECT {FIELDS} FROM clean_labs UNION ALL SELECT {FIELDS} FROM registry)")}
    GROUP BY pattern"""

PRIOR_PAIRS = f"""
    SELECT prior_pairs.*, if(a.row_id IS NULL OR b.row_id IS NULL, NULL, {PATTERN}) AS pattern,
        a.subname AS subname_1, b.subname AS subname_2
    FROM prior_pairs LEFT JOIN prior_records AS a ON a.row_id = id1 LEFT JOIN prior_records AS b ON b.row_id = id2"""
