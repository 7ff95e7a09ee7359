"""DuckDB SQL for the prepared feeds, and the fragments from which the other ``*_sql`` modules are composed.

The SQL takes the plain route wherever the jobs take a fast one, and shares no rule with them.
"""

from collections.abc import Sequence

from idweave.schema import LINK_FIELDS

FIELDS = ", ".join(LINK_FIELDS)
BIRTH_PARTS = "year(dob)::INT AS birth_year, month(dob)::INT AS birth_month, day(dob)::INT AS birth_day"
ROW_ID = "coalesce(obx_id::VARCHAR, 'NA') || '_' || coalesce(msh_id::VARCHAR, 'NA')"


def _upper(column: str) -> str:
    return f"upper(replace(nullif({column}, 'null'), 'ß', 'ss'))"


def _normalize_name(column: str) -> str:
    bare = f"regexp_replace(upper(strip_accents({_upper(column)})), '[''’]', '', 'g')"
    return f"nullif(trim(regexp_replace({bare}, '[^A-Z]+', ' ', 'g')), '')"


def _normalize_text(column: str) -> str:
    return f"nullif(trim(regexp_replace({_upper(column)}, '[^A-Z0-9]+', ' ', 'g')), '')"


def _extract_digits(column: str) -> str:
    return f"regexp_replace({column}, '[^0-9]', '', 'g')"


def _soundex(name: str) -> str:
    codes = f"translate({name}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', '012301270224550126230172020')"
    without_h_w = f"left({codes}, 1) || replace(substr({codes}, 2), '7', '')"
    collapsed = rf"regexp_replace({without_h_w}, '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g')"
    return f"left({name}, 1) || rpad(replace(substr({collapsed}, 2), '0', ''), 3, '0')"


def standardize_feed_sql(feed: str) -> str:
    """The rows of a feed with their link fields and the ``reason`` for which a new result would be rejected."""
    return rf"""
    SELECT *, {BIRTH_PARTS},
        firstname || ' ' || lastname AS subname,
        {_soundex("firstname")} AS firstname_sdx,
        {_soundex("lastname")} AS lastname_sdx,
        nullif(CASE WHEN length(ssn_digits) = 4 THEN ssn_digits ELSE right(ssn9, 4) END, '0000') AS ssn4,
        CASE WHEN firstname IS NULL OR lastname IS NULL THEN 'missing_name'
             WHEN firstname = 'TB' AND lastname = 'E' THEN 'tb_e'
             WHEN firstname = 'EO' AND lastname = 'EMPLOYEE' THEN 'eo_employee'
             WHEN firstname = 'CSL' AND lastname = 'CSL' THEN 'csl_csl'
             WHEN left(firstname, 2) = 'AH' AND lastname = 'UNOS' THEN 'ah_unos'
             WHEN lastname = 'DOE' THEN 'doe' END AS reason
    FROM (
        SELECT *,
            CASE WHEN length(phone) = 10 AND phone != repeat(left(phone, 1), 10) THEN phone END AS phonenumber,
            CASE WHEN length(ssn_digits) = 9 AND ssn_digits NOT IN (repeat(left(ssn_digits, 1), 9), '123456789')
                 THEN ssn_digits END AS ssn9,
            CASE WHEN length(zip) >= 5 THEN left(zip, 5) WHEN length(zip) >= 3 THEN lpad(zip, 5, '0') END AS zipcode,
            CASE WHEN regexp_full_match(state_text, '[A-Z][A-Z]') THEN state_text END AS state,
            CASE WHEN parsed BETWEEN DATE '1900-01-01' AND DATE '2021-08-31' THEN parsed END AS dob,
            nullif(array_to_string(list_transform(string_split(address, ' '), lambda word: CASE word
                WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD'
                WHEN 'DRIVE' THEN 'DR' WHEN 'APARTMENT' THEN 'APT' ELSE word END), ' '), '') AS street
        FROM (
            SELECT *,
                {_normalize_name("patient_firstname")} AS firstname,
                {_normalize_name("patient_midname")} AS middlename,
                {_normalize_name("patient_lastname")} AS lastname,
                regexp_replace({_extract_digits("patient_phone_num")}, '^1(\d{{10}})$', '\1') AS phone,
                {_extract_digits("ssn")} AS ssn_digits,
                {_extract_digits("patient_address_zip")} AS zip,
                concat_ws(' ', {_normalize_text("patient_address_1")}, {_normalize_text("patient_address_2")}) AS address,
                {_normalize_text("patient_address_city")} AS city,
                {_normalize_text("patient_address_state")} AS state_text,
                regexp_replace({_normalize_text("assigned_county")}, ' COUNTY$', '') AS county,
                CASE upper(trim(patient_administrative_sex, ' '))
                    WHEN 'M' THEN 'M' WHEN 'MALE' THEN 'M' WHEN 'F' THEN 'F' WHEN 'FEMALE' THEN 'F' END AS sex,
                regexp_extract(trim(patient_date_of_birth, ' '), '^[^ T]*') AS born,
                (CASE WHEN regexp_full_match(born, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime(born, '%Y-%m-%d')
                      WHEN regexp_full_match(born, '\d{{4}}/\d\d?/\d\d?') THEN try_strptime(born, '%Y/%m/%d')
                      WHEN regexp_full_match(born, '\d{{8}}') THEN try_strptime(born, '%Y%m%d')
                      WHEN regexp_full_match(born, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(born, '%m/%d/%Y')
                 END)::DATE AS parsed
            FROM {feed}))"""


RECODED_CASES = """
    SELECT cases.*, coalesce(county, assigned__county) AS assigned_county, county IS NOT NULL AS recoded,
        first_name AS patient_firstname, middle_name AS patient_midname, last_name AS patient_lastname,
        birth_date AS patient_date_of_birth
    FROM registry_cases AS cases LEFT JOIN county_codes ON code = assigned__county"""

_LAB_FIELDS = FIELDS.replace("medrec", "nullif(medrec, '') AS medrec")

STANDARDIZED_NEW = standardize_feed_sql("new_labs")

TIMED_NEW_RECORDS = f"""
    SELECT {ROW_ID} AS row_id, obx_id, msh_id, NULL::VARCHAR AS neg_pid, {_LAB_FIELDS}, {BIRTH_PARTS},
        collected_at, received_at
    FROM ({STANDARDIZED_NEW}) WHERE reason IS NULL"""

RECEIVED_NEW_RECORDS = f"SELECT * EXCLUDE (collected_at) FROM ({TIMED_NEW_RECORDS})"

NEW_RECORDS = f"SELECT * EXCLUDE (received_at) FROM ({RECEIVED_NEW_RECORDS})"

TIMED_EXISTING_RECORDS = f"""
    SELECT {ROW_ID} AS row_id, obx_id, msh_id, neg_pid, {_LAB_FIELDS}, {BIRTH_PARTS}, collected_at, received_at
    FROM ({standardize_feed_sql("existing_labs")}) WHERE left(neg_pid, 1) != 'N'"""

RECEIVED_EXISTING_RECORDS = (
    f"SELECT * EXCLUDE (collected_at) FROM ({TIMED_EXISTING_RECORDS})"
)

EXISTING_RECORDS = f"SELECT * EXCLUDE (received_at) FROM ({RECEIVED_EXISTING_RECORDS})"

REGISTRY_RECORDS = f"SELECT case_pk AS row_id, {FIELDS}, {BIRTH_PARTS} FROM ({standardize_feed_sql(f'({RECODED_CASES})')})"

COMBINED_RECORDS = f"""
    SELECT 'lab' AS feed, row_id, obx_id, msh_id, {FIELDS}, {BIRTH_PARTS}, received_at FROM clean_labs
    UNION ALL BY NAME SELECT 'registry' AS feed, * FROM ({REGISTRY_RECORDS})"""


def value(column: str) -> str:
    """A link field as text, null if missing."""
    return f"nullif(nullif({column}::VARCHAR, ''), 'null')"


def agrees(name: str) -> str:
    """Whether the records ``a`` and ``b`` agree on a field, full names by containment; null if either lacks it."""
    a, b = value(f"a.{name}"), value(f"b.{name}")
    return (
        f"(contains({a}, {b}) OR contains({b}, {a}))"
        if name == "subname"
        else f"({a} = {b})"
    )


def pattern_sql(agreements: Sequence[str]) -> str:
    """A pattern with one character per condition."""
    return " || ".join(f"if({agreement}, '1', '0')" for agreement in agreements)


PATTERN = pattern_sql([agrees(name) for name in LINK_FIELDS])
EXACT_PATTERN = pattern_sql(
    [f"{value(f'a.{name}')} = {value(f'b.{name}')}" for name in LINK_FIELDS]
)


def edit_distance(a: str, b: str) -> str:
    """The Levenshtein distance in characters. DuckDB counts bytes, so each character is first mapped to one byte."""
    alphabet = f"array_to_string(list_sort(list_distinct(regexp_extract_all({a} || {b}, '(?s).'))), '')"
    single_bytes = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    return f"levenshtein(translate({a}, {alphabet}, {single_bytes}), translate({b}, {alphabet}, {single_bytes}))"


def distinct_counts(records: str) -> str:
    """One row with each link field's number of distinct values as ``d_<field>``, missing being one value."""
    counts = (
        f"greatest(count(DISTINCT coalesce({value(name)}, '')), 1) AS d_{name}"
        for name in LINK_FIELDS
    )
    return f"(SELECT {', '.join(counts)} FROM {records})"


def _field_weight_sql(name: str) -> str:
    u = f"greatest(least(1 / d_{name}, 0.999999), 0.000001)"
    return f"if({agrees(name)}, log2(0.95 / {u}), log2(0.05 / (1 - {u})))"


# The Fellegi-Sunter weight of the records a and b, given distinct_counts.
WEIGHT = " + ".join(_field_weight_sql(name) for name in LINK_FIELDS)


def candidate_pairs_sql(records: str) -> str:
    """A FROM clause for all candidate pairs ``a`` and ``b`` of one table."""
    return (
        f"{records} AS a JOIN {records} AS b ON a.dob = b.dob AND a.row_id < b.row_id"
    )


LAB_PAIRS = candidate_pairs_sql("clean_labs")
IDS = "a.row_id AS id1, b.row_id AS id2"

PAIR_LABELS = """
    SELECT least(id1, id2) AS id1, greatest(id1, id2) AS id2,
        first(is_match ORDER BY reviewed_at DESC, review_id DESC) FILTER (is_match IN (0, 1)) AS is_match,
        count(*) AS n_reviews,
        count(DISTINCT is_match) FILTER (is_match IN (0, 1)) = 2 AS conflicting
    FROM pair_reviews GROUP BY 1, 2"""

LABEL_COUNTS = "count(*) FILTER (is_match = 1) AS n_match, count(*) FILTER (is_match = 0) AS n_nonmatch"


def with_labels(pairs: str) -> str:
    """A FROM clause for the pairs with their ``is_match``, null if they have none."""
    return f"({pairs}) LEFT JOIN ({PAIR_LABELS}) USING (id1, id2)"


def connected_components_sql(nodes: str, edges: str) -> str:
    """Each ``node`` with the smallest node (``group_id``) and the size of the group that the edges put it in."""
    return f"""
    WITH RECURSIVE joined(x, y) AS MATERIALIZED ({edges}),
        both_ways AS MATERIALIZED (SELECT x, y FROM joined UNION SELECT y, x FROM joined),
        reached(node, label) AS (
            SELECT node, node FROM ({nodes}) AS nodes(node)
            UNION SELECT y, label FROM reached JOIN both_ways ON x = node AND label < y)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT node, min(label) AS group_id FROM reached GROUP BY node)"""
