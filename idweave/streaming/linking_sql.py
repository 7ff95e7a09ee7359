"""DuckDB SQL for the streamed pairs, links and groups once all rows have arrived."""

from idweave.plans.inputs_sql import (
    IDS,
    LAB_PAIRS,
    PATTERN,
    WEIGHT,
    connected_components_sql,
    distinct_counts,
)
from idweave.plans.linkage_sql import with_links

COMPLETED_PAIRS = f"""
    SELECT {IDS}, {PATTERN} AS pattern, greatest(a.received_at, b.received_at) AS complete_at FROM {LAB_PAIRS}"""

LINKS_UNDER_FIXED_WEIGHTS = f"{with_links('known')} SELECT * FROM links"

_ACCEPTED = f"SELECT {IDS} FROM {LAB_PAIRS}, {distinct_counts('prior_records')} WHERE round({WEIGHT}, 6) >= 20"

GROUPS_UNDER_FIXED_WEIGHTS = f"""
    SELECT node AS row_id, group_id FROM ({connected_components_sql("SELECT row_id FROM clean_labs", _ACCEPTED)})"""
