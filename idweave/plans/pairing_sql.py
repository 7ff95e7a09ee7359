"""DuckDB SQL for candidate pair generation and field comparison."""

from idweave.plans.inputs_sql import (
    EXACT_PATTERN,
    FIELDS,
    IDS,
    LAB_PAIRS,
    LABEL_COUNTS,
    PATTERN,
    REGISTRY_RECORDS,
    agrees,
    edit_distance,
    candidate_pairs_sql,
    pattern_sql,
    value,
    with_labels,
)
from idweave.schema import LINK_FIELDS

_EXACT_SCORES = ", ".join(
    f"{agrees(name)}::DOUBLE AS cmp_{name}" for name in LINK_FIELDS if name != "subname"
)
_NAME_A = value("a.subname")
_NAME_B = value("b.subname")
_NAME_EDIT_DISTANCE = edit_distance(_NAME_A, _NAME_B)
_MAX_NAME_LENGTH = f"greatest(length({_NAME_A}), length({_NAME_B}))"
_AGREEMENT_COUNTS = f"""{PATTERN} AS pattern, length(replace(pattern, '0', ''))::INT AS n_agree,
    {" + ".join(f"({agrees(name)} IS NULL)::INT" for name in LINK_FIELDS)} AS n_missing"""
_WITH_REGISTRY = f"WITH registry AS MATERIALIZED ({REGISTRY_RECORDS})"

LAB_PAIRS_BY_CONTAINMENT = f"""
    SELECT {IDS}, {_EXACT_SCORES}, {agrees("subname")}::DOUBLE AS cmp_subname, {PATTERN} AS pattern FROM {LAB_PAIRS}"""

LAB_PAIRS_BY_EDIT_SIMILARITY = f"""
    SELECT {IDS}, {_EXACT_SCORES}, 1 - {_NAME_EDIT_DISTANCE} / {_MAX_NAME_LENGTH} AS cmp_subname, {EXACT_PATTERN} AS pattern
    FROM {LAB_PAIRS}"""

REGISTRY_PAIRS = f"{_WITH_REGISTRY} SELECT {IDS}, {_AGREEMENT_COUNTS} FROM {candidate_pairs_sql('registry')}"

LAB_REGISTRY_PAIRS = f"""{_WITH_REGISTRY}
    SELECT a.row_id AS lab_id, b.row_id AS case_pk, {_AGREEMENT_COUNTS} FROM clean_labs AS a JOIN registry AS b USING (dob)"""


def _word_overlap(field: str) -> str:
    a, b = (
        f"list_distinct(regexp_extract_all({value(f'{side}.{field}')}, '[^ ]+'))"
        for side in "ab"
    )
    return f"if(len({a}) > 0 AND len({b}) > 0, len(list_intersect({a}, {b})) / len(list_distinct({a} || {b})), NULL)"


LAB_PAIRS_BY_WORD_OVERLAP = f"""
    SELECT {IDS}, {_word_overlap("subname")} AS cmp_subname, {_word_overlap("street")} AS cmp_street,
        {pattern_sql([f"cmp_{name} = 1" if name in ("subname", "street") else agrees(name) for name in LINK_FIELDS])}
        AS pattern
    FROM {LAB_PAIRS}"""

_BLOCKING_CONDITIONS = {
    flag: " AND ".join(f"{value(f'a.{name}')} = {value(f'b.{name}')}" for name in key)
    for flag, key in (
        ("by_dob", ["dob"]),
        ("by_ssn", ["ssn4", "lastname_sdx"]),
        ("by_phone", ["phonenumber", "firstname_sdx"]),
        ("by_name", ["subname", "zipcode"]),
    )
}
_MULTI_KEY_CANDIDATES = " UNION ".join(
    f"SELECT {IDS} FROM clean_labs AS a JOIN clean_labs AS b ON {condition} AND a.row_id < b.row_id"
    for condition in _BLOCKING_CONDITIONS.values()
)

MULTI_KEY_PAIRS = f"""
    SELECT id1, id2, {", ".join(f"coalesce({condition}, false) AS {flag}" for flag, condition in _BLOCKING_CONDITIONS.items())},
        {PATTERN} AS pattern
    FROM ({_MULTI_KEY_CANDIDATES}) JOIN clean_labs AS a ON a.row_id = id1 JOIN clean_labs AS b ON b.row_id = id2"""

PATTERN_COUNTS_BY_SOURCE = f"""{_WITH_REGISTRY},
    labs AS (SELECT * FROM clean_labs),
    link_1 AS (SELECT * FROM prior_records WHERE record_set = 'link_1'),
    combined AS (
        SELECT 'lab' || row_id AS row_id, {FIELDS} FROM labs UNION ALL SELECT 'case' || row_id, {FIELDS} FROM registry)
    """ + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS data_set, {PATTERN} AS pattern, count(*) AS n_pairs,
        count(*) / sum(count(*)) OVER () AS pair_share
    FROM {candidate_pairs_sql(name)} GROUP BY pattern"""
    for name in ("labs", "registry", "combined", "link_1")
)

_NAME_FLAGS = f"""
    SELECT {IDS}, coalesce({_NAME_A} = {_NAME_B}, false) AS identical,
        coalesce({agrees("subname")}, false) AS contained, coalesce(5 * {_NAME_EDIT_DISTANCE} <= {_MAX_NAME_LENGTH}, false) AS near,
        coalesce({agrees("firstname_sdx")} AND {agrees("lastname_sdx")}, false) AS sounds_alike
    FROM {LAB_PAIRS}"""

NAME_COMPARATOR_AGREEMENT = f"""
    SELECT identical, contained, near, sounds_alike, count(*) AS n_pairs, {LABEL_COUNTS}
    FROM {with_labels(_NAME_FLAGS)} GROUP BY ALL"""
