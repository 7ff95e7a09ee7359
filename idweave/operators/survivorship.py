"""Survivorship rules that build one master record per person from the best values in their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from idweave.schema import LINK_FIELDS

# Each group of link fields comes from a single record, so a street is never paired with another address's ZIP code.
FIELD_GROUPS = {
    "birth": ("dob",),
    "name": ("firstname", "lastname", "firstname_sdx", "lastname_sdx", "subname"),
    "middle_name": ("middlename",),
    "sex": ("sex",),
    "phone": ("phonenumber",),
    "ssn": ("ssn9", "ssn4"),
    "record_number": ("medrec",),
    "address": ("street", "city", "zipcode", "county", "state"),
}


def build_master_records(records: DataFrame, *key_cols: str) -> DataFrame:
    """Build one row of link fields per person, identified by ``key_cols``, from records prepared for comparison.

    For each of ``FIELD_GROUPS``, select the most complete version, breaking ties by highest frequency, then latest
    ``received_at``, then greatest ``row_id``. Both steps are aggregates, so hot keys are partially aggregated
    before each shuffle.
    """
    map_args = ", ".join(
        f"'{group}', array({', '.join(f'string({name})' for name in fields)})"
        for group, fields in FIELD_GROUPS.items()
    )
    arrival_sql = "struct(received_at, row_id) AS arrival"
    versions = records.selectExpr(
        *key_cols, arrival_sql, f"explode(map({map_args})) AS (part, version)"
    )
    counts = versions.groupBy(*key_cols, "part", "version").agg(
        count("*").alias("n"), F.max("arrival").alias("latest")
    )

    rank_sql = "struct(array_size(array_compact(version)), n, latest, version)"
    best_versions = (
        expr(f"max(IF(part = '{group}', {rank_sql}, NULL)) AS best_{group}")
        for group in FIELD_GROUPS
    )
    dtypes = dict(records.dtypes)
    master_cols = {
        name: col(f"best_{group}.version")[index].cast(dtypes[name])
        for group, fields in FIELD_GROUPS.items()
        for index, name in enumerate(fields)
    }
    return (
        counts.groupBy(*key_cols)
        .agg(*best_versions)
        .withColumns(master_cols)
        .select(*key_cols, *LINK_FIELDS)
    )
