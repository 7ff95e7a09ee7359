"""Small synthetic tables of edge cases. All people, numbers and addresses are fictional test data."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from idweave.schema import ATTRIBUTES, LINK_FIELDS, REGISTRY_COLUMN_MAP, TABLES

BLANKS = [None, "", " ", "null", "NULL", "NA"]

# Deliberately malformed or unusual values.
EDGE_CASE_ATTRIBUTES = {
    "patient_firstname": [
        "zoré",
        "zoré",
        "Straße",
        "Øle",
        "李",
        "d’ara",
        "A1B",
        " pad ",
        "\U0001f600x",
        "DOE",
    ],
    "patient_midname": ["q.", "ǰ", "K"],
    "patient_lastname": [
        "o'varn",
        "Telby-Rusk",
        "Na",
        "Null",
        "Doe",
        "doe rusk",
        "-",
        "Łuk",
        "Ashcraft",
        "Pfister",
    ],
    "patient_phone_num": [
        "555-0100",
        "9999999999",
        "+1 (291) 555-0100",
        "11111111111",
        "2915550100 x12",
        "٢٩١",
    ],
    "patient_date_of_birth": [
        "1980-02-30",
        "2/3/80",
        "2021-09-01",
        "2021-08-31",
        "1899-12-31",
        "1980-02/03",
        " 19800203 ",
        "1980-2-3T04:05",
        "13/1/1980",
        "1980-02-03\n",
        "2/3/1980 0:00",
        "1980",
        "1980-02-03t",
    ],
    "patient_administrative_sex": [" male ", "f", "U", "\tM"],
    "ssn": ["XXX-XX-1111", "123-45-6789", "000000000", "900-10-0000", "0000", "12345"],
    "medrec": ["007", 'a"b,c', "x\r\ny", "\\N", " 7"],
    "patient_address_1": [
        '1 "Main" Street,\nnote ' * 150,
        "Streeter Road",
        "é",
        "drive drive",
    ],
    "patient_address_2": ["Apartment #4", "--"],
    "patient_address_city": ["st. élan"],
    "patient_address_state": ["Zevland", "z1", " zv."],
    "patient_address_zip": ["1234", "123", "12", "01234-5678"],
    "assigned_county": ["County", "Gem County county", "001", "1", " 001", "999"],
}

PLACEHOLDER_NAMES = [
    ("tb", "e"),
    ("EO", "Employee"),
    ("CSL", "CSL"),
    ("AHX", "UNOS"),
    ("XAH", "UNOS"),
    ("TB", "Kim"),
]
BIRTH_DATES = [date(1900, 1, 1)] * 5 + [date(1980, 2, day) for day in range(1, 10)]
START = datetime(2021, 8, 2, tzinfo=UTC)


def _generate_word(rng, n_syllables):
    return "".join(
        rng.choice("BDKLMRSTVZ") + rng.choice("AEIOU") for _ in range(n_syllables)
    )


def _generate_people(rng, count):
    people = []
    for _ in range(count):
        first = _generate_word(rng, 2)
        last = _generate_word(rng, rng.randint(2, 4))
        town = rng.randrange(8)
        ssn = f"900{rng.randrange(10**6):06d}"
        person = {
            "dob": rng.choice(BIRTH_DATES),
            "lastname": last,
            "phonenumber": f"291555{rng.randrange(10**4):04d}",
            "street": f"{rng.randrange(99)} {_generate_word(rng, 2)} ST",
            "city": f"TOWN {town}",
            "zipcode": f"0123{town}",
            "county": f"SHIRE {town // 3}",
            "state": "ZV",
        }
        if people and rng.random() < 0.2:
            person = {name: people[-1][name] for name in person}
        individual_fields = {
            "firstname": first,
            "middlename": rng.choice("ABC"),
            "sex": rng.choice("MF"),
            "medrec": _generate_word(rng, 3),
        }
        people.append({**person, **individual_fields, "ssn9": ssn, "ssn4": ssn[-4:]})
    return people


def generate_link_records(count, seed=0, people=None):
    """Generate cleaned records with twins, duplicates and near-duplicates; over a third share one birth date."""
    rng = random.Random(seed)
    people, records = people or _generate_people(rng, max(count // 4, 1)), []
    while len(records) < count:
        record = dict(rng.choice(people))
        first = record["firstname"]
        last = record["lastname"]
        variants = [
            f"{first} {last} LEE",
            f"{last}  {first}",
            f"É{first[1:]} {last}",
            f"{first[1:]} {last}",
            first[0],
        ]
        subname = rng.choice(
            [f"{first} {last}"] * 6 + variants + [f"{first}\U0001f600 {last}"]
        )
        record.update(
            subname=subname, firstname_sdx=first[::2], lastname_sdx=last[:5:2]
        )
        for name in LINK_FIELDS:
            if rng.random() < 0.1:
                record[name] = (
                    None
                    if name == "dob"
                    else rng.choice(BLANKS + [f'"{record[name]}",\n'])
                )
        records += [record] * rng.choice([1, 1, 1, 1, 2, 6])
    ids = rng.sample(range(1, 10 * count), count)
    return [{**record, "row_id": row_id} for record, row_id in zip(records, ids)]


def _generate_attributes(rng, person):
    sources = [
        "firstname",
        "middlename",
        "lastname",
        "phonenumber",
        "dob",
        "sex",
        "ssn9",
        "medrec",
        "street",
        None,
    ]
    sources += ["city", "state", "zipcode", "county"]
    row = {
        name: source and str(person[source])
        for name, source in zip(ATTRIBUTES, sources)
    }
    for name in ATTRIBUTES:
        if rng.random() < 0.12:
            row[name] = rng.choice(EDGE_CASE_ATTRIBUTES[name] + BLANKS)
    if rng.random() < 0.06:
        row["patient_firstname"], row["patient_lastname"] = rng.choice(
            PLACEHOLDER_NAMES
        )
    return row


def _generate_lab_results(rng, people, count, day_offset):
    rows = []
    while len(rows) < count:
        person_idx = rng.randrange(len(people))
        received_at = START + timedelta(
            days=day_offset + rng.randrange(16), hours=rng.choice([0, 0, 5, 23])
        )
        delay = rng.choice(
            [
                timedelta(hours=96),
                timedelta(hours=96, microseconds=1),
                timedelta(hours=-2),
                None,
            ]
        )
        obx_id = rng.choice([rng.randrange(900)] * 30 + [None])
        row = {
            **_generate_attributes(rng, people[person_idx]),
            "obx_id": obx_id,
            "msh_id": obx_id and rng.choice([obx_id // 2] * 20 + [None]),
            "neg_pid": rng.choice(
                [f"P{person_idx}"] * 14
                + [
                    f"p{person_idx}",
                    f"N{person_idx}",
                    f"n{person_idx}",
                    f" N{person_idx}",
                    "",
                    None,
                ]
            ),
            "sending_facility": rng.choice(["North Lab", "South Lab", "", None]),
            "collected_at": delay and received_at - delay,
            "received_at": received_at,
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _generate_csv_lines(rng, people):
    def to_csv_line(values):
        return ",".join(
            "NA" if value is None else '"' + str(value).replace('"', '""') + '"'
            for value in values
        )

    valid_lines = [
        to_csv_line([n, n, *_generate_attributes(rng, person).values()]).replace(
            "\n", " "
        )
        for n, person in enumerate(people)
    ]
    header = ",".join(("obx_id", "msh_id", *ATTRIBUTES)).upper()
    files = {
        "whole.csv": [header, *valid_lines, header, "", " "],
        "odd name+%2F/é*.csv": [
            '"Msh Id ",extra,__OBX.ID,SSN,ssn',
            "1,x,2,007,8",
            '"1","a,""b",002,"""",',
            "1,,1e5,,",
            '1,a"b,2,,',
            '1,"open,2,,',
            "1,2",
            "1,,2,,,",
            '"NA",,"", NA,',
            "1,,1234567890123456789,,",
            " 1,,2,,",
            '1,\\,2,"a\\",',
            '1,"a" ,2,,',
            "1,x,2,007,8",
            "1,,2,a\rb,",
            ",,,,",
        ],
        "broken_header.csv": ['obx_id,"msh_id', "1,2"],
        "": ["", "x", "1,2"],
        "only_header.csv": [header],
        "результаты_лаборатории_август.csv": [header, *valid_lines[:2]],
        "long name " * 30: [header, valid_lines[2], "1,2"],
        "a.csv._COPYING_": [header, valid_lines[3], "1,2"],
        "_hidden/file=.csv": [header, valid_lines[4]],
    }
    return [
        {"file_name": name, "line_no": 3 * idx + 2, "line_text": text}
        for name, lines in files.items()
        for idx, text in enumerate(lines)
    ]


def _generate_review_sheet_lines(rng, labs, cases):
    """Generate returned review sheets with labeled pairs from both feeds and deliberately malformed lines."""
    records = [
        ("lab", record["row_id"], str(record["dob"]), record["firstname"])
        for record in labs
    ]
    records += [
        ("registry", case["case_pk"], case["birth_date"], case["first_name"])
        for case in cases
    ]

    def generate_verdict_lines(count, separator):
        for a in rng.choices(records, k=count):
            b = rng.choice(
                [
                    b
                    for b in records
                    if b[2:] == a[2:] or (b[2] == a[2] and rng.random() < 0.1)
                ]
            )
            yield separator.join(
                map(
                    str,
                    [*a[:2], *b[:2], rng.choice([int(a[3] == b[3])] * 9 + [0, 1, ""])],
                )
            )

    a, b = sorted(
        record["row_id"] for record in labs if record["dob"] == BIRTH_DATES[0]
    )[:2]
    header = "feed1,id1,feed2,id2,is_match"
    sheets = {
        "b [1].csv": [
            "\ufeff" + header,
            *generate_verdict_lines(300, ","),
            header,
            "",
            " , ,,",
            ";",
        ],
        "лист.csv": [
            '"Feed1";ID1;FEED2;id2;Is Match',
            *generate_verdict_lines(300, ";"),
            ";;",
            ",",
            f"lab;{a};lab;{b},0;1",
        ],
        "a.csv": [
            header,
            f"Lab,{a},lab,{b},1",
            f",{a},lab,{b},1",
            f" lab ,{b},lab,{a},0",
            f"lab,{a},lab,{b},1",
        ],
        "labs only.csv": [
            "is-match,note;x,id2,id1,id1",
            f'" 0 ","a,""b", {a} ,00{b},x',
            f",,{a},{b},",
            f"NA,,{a},{b},",
            f"1,,{a}.0,{b},",
            f"x,,7.00E+09,{b},",
            f"1,,,{b},",
            f"1,,{a},{a},",
            f"1,,{a},999999,",
            f"1,,{a},{b}",
            f'1,a"b,{a},{b},',
            f"1,,{'9' * 19},{b},",
            f"01,,{a},{b},",
            f"1,,-{a},{b},",
        ],
        "no status.csv": ["id1,id2", f"{a},{b}"],
        "broken header.csv": ['id1,id2,"is_match', f"{a},{b},1"],
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "returned_at": START + timedelta(days=idx // 2),
        }
        for idx, (name, lines) in enumerate(sheets.items())
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_verdict(rng, a, b):
    return rng.choice([int(a["firstname"] == b["firstname"])] * 12 + [0, 1, None, 2])


def generate_edge_case_tables():
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    people = _generate_people(rng, 70)
    labs = generate_link_records(260, 1, people)
    labs = [
        {**record, "obx_id": n, "received_at": START + timedelta(hours=n % 50)}
        for n, record in enumerate(labs)
    ]
    record_sets = ["link_1", "link_2", "names"] * 5 + ["other"]
    prior_records = [
        {**record, "record_set": rng.choice(record_sets)}
        for record in generate_link_records(150, 2, people)
    ]
    unknown_record = {"row_id": -1, "dob": None, "firstname": None}

    def sample_pairs(records, count):
        for a in rng.choices(records, k=count):
            same_firstname = [b for b in records if b["firstname"] == a["firstname"]]
            same_dob = [b for b in records if b["dob"] == a["dob"]]
            yield a, rng.choice(
                rng.choice(
                    [same_firstname] * 8 + [same_dob] * 8 + [records, [unknown_record]]
                )
            )

    reviews = [
        {
            "review_id": (37 * n) % 601,
            "id1": a["row_id"],
            "id2": b["row_id"],
            "is_match": _generate_verdict(rng, a, b),
            "reviewer": rng.choice(["clerk_1", "clerk_2", "clerk_3", None]),
            "reviewed_at": START + timedelta(days=rng.randrange(3)),
        }
        for n, (a, b) in enumerate(sample_pairs(labs, 600))
    ]
    prior_pairs = [
        {
            "pair_id": n,
            "pair_set": rng.choice(["link", "names"] * 9 + ["odd/set"]),
            "id1": a["row_id"],
            "id2": b["row_id"],
            "is_match": _generate_verdict(rng, a, b),
        }
        for n, (a, b) in enumerate(sample_pairs(prior_records, 300))
    ]
    cases = [
        {
            "case_pk": 3 * n,
            **{
                REGISTRY_COLUMN_MAP.get(name, name): text
                for name, text in _generate_attributes(rng, person).items()
            },
        }
        for n, person in enumerate(rng.choices(people, k=115))
    ]
    return {
        "new_labs": _generate_lab_results(rng, people, 300, 0),
        "existing_labs": _generate_lab_results(rng, people[:35], 300, -12),
        "lab_file_lines": _generate_csv_lines(rng, people),
        "registry_cases": cases,
        "county_codes": [
            {"code": "001", "county": "Gem County"},
            {"code": "999", "county": None},
        ],
        "clean_labs": labs,
        "pair_reviews": reviews,
        "prior_records": prior_records,
        "prior_pairs": prior_pairs,
        "review_sheet_lines": _generate_review_sheet_lines(rng, labs, cases),
    }


def as_arrow(table_name, rows):
    """Convert dict rows, which may omit columns, to an Arrow table with the schema of ``table_name``."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def write_tables(data_dir: Path, tables, n_files=1) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            rows = tables.get(name, [])[part::n_files]
            pq.write_table(
                as_arrow(name, rows), data_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)
