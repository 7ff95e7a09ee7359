"""DuckDB reference queries for the cleaning jobs."""

from idweave.plans.inputs_sql import RECODED_CASES, STANDARDIZED_NEW
from idweave.schema import ATTRIBUTES


def _select_standardized(columns: str) -> str:
    return f"SELECT obx_id, msh_id, {columns} FROM ({STANDARDIZED_NEW})"


_FILLED_COLUMNS = (
    name if name == "patient_date_of_birth" else f"coalesce({name}, '') AS {name}"
    for name in ATTRIBUTES
)

FILLED_ATTRIBUTES = f"SELECT coalesce(obx_id::VARCHAR, '') AS obx_id, msh_id, {', '.join(_FILLED_COLUMNS)} FROM new_labs"
STANDARD_NAMES = _select_standardized("firstname, middlename, lastname, subname")
PHONETIC_KEYS = _select_standardized("firstname_sdx, lastname_sdx")
STANDARD_PHONES = _select_standardized("phonenumber")
STANDARD_SSNS = _select_standardized("ssn9, ssn4")
STANDARD_ADDRESSES = _select_standardized("street, city, zipcode, county, state")
STANDARD_BIRTH_DATES = _select_standardized("dob, birth_year, birth_month, birth_day")
STANDARD_SEX = _select_standardized("sex")
NAME_REJECTS = (
    _select_standardized("sending_facility, firstname, lastname, reason")
    + " WHERE reason IS NOT NULL"
)
RECODED_COUNTIES = (
    f"SELECT case_pk, assigned_county AS county, recoded FROM ({RECODED_CASES})"
)
