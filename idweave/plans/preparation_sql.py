"""DuckDB SQL for the prepared record tables."""

from idweave.plans import inputs_sql

PREPARED_NEW_LABS = inputs_sql.NEW_RECORDS
PREPARED_EXISTING_LABS = inputs_sql.EXISTING_RECORDS
PREPARED_REGISTRY = inputs_sql.REGISTRY_RECORDS
STACKED_FEEDS = inputs_sql.COMBINED_RECORDS

REGISTRY_WITH_BIRTH_DATES = f"SELECT row_id, {inputs_sql.FIELDS} FROM ({PREPARED_REGISTRY}) WHERE dob IS NOT NULL"

SORTED_NEW_LABS = """
    SELECT row_number() OVER (ORDER BY msh_id NULLS LAST, obx_id NULLS LAST) AS sort_no, msh_id, obx_id
    FROM new_labs"""
