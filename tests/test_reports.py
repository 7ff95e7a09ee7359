"""Test linkage reports on cases small enough to verify by hand. All data is synthetic."""

import math
from datetime import date, timedelta

import pytest

from idweave.plans import backtest, linkage, people, review, surveillance
from idweave.schema import LINK_FIELDS, REGISTRY_COLUMN_MAP
from tests import made_up

LETTERS = "BCDFGKLMNPRSTVWZ"
BIRTH_DATE = date(1980, 2, 3)


def make_reported_person(n):
    """Return the raw sender fields for the n-th test person. All share a birth date but have distinct identifiers."""
    name = LETTERS[n] * 3
    return {
        "patient_firstname": f"{name}A",
        "patient_midname": name,
        "patient_lastname": f"{name}O",
        "patient_phone_num": f"29155501{n:02d}",
        "patient_date_of_birth": str(BIRTH_DATE),
        "patient_administrative_sex": "F",
        "ssn": f"9001011{n:02d}",
        "medrec": f"M{n}",
        "patient_address_1": f"{n} {name} ST",
        "patient_address_city": name,
        "patient_address_state": name[:2],
        "patient_address_zip": f"012{n:02d}",
        "assigned_county": name,
    }


def make_clean_record(n, row_id, day=0, **overrides):
    name = LETTERS[n] * 3
    values = [
        BIRTH_DATE,
        f"{name}A",
        name,
        f"{name}O",
        "F",
        f"29155501{n:02d}",
        f"9001011{n:02d}",
        f"11{n:02d}",
    ]
    values += [
        f"M{n}",
        f"{n} {name} ST",
        name,
        f"012{n:02d}",
        name,
        name[:2],
        f"{name[0]}000",
        f"{name[0]}000",
    ]
    values.append(f"{name}A {name}O")
    return (
        dict(zip(LINK_FIELDS, values))
        | {"row_id": row_id, "received_at": timestamp_for_day(day)}
        | overrides
    )


def timestamp_for_day(day):
    return made_up.START + timedelta(days=day)


def result(n, obx_id, day=0, **overrides):
    return (
        make_reported_person(n)
        | {
            "obx_id": obx_id,
            "msh_id": 1,
            "neg_pid": f"P{n}",
            "received_at": timestamp_for_day(day),
        }
        | overrides
    )


KNOWN_RESULTS = [result(n, 100 + n, day=-70) for n in range(12)]


def test_backtest_distinguishes_correct_incorrect_and_missed_links(spark, tmp_path):
    recent_results = [
        result(0, 1),
        result(1, 2),
        result(2, 3, neg_pid="P3"),
        result(4, 4, patient_date_of_birth=None),
        result(15, 5),
    ]
    report_df = backtest.backtest_linkage(
        spark,
        made_up.write_tables(
            tmp_path, {"existing_labs": KNOWN_RESULTS + recent_results}
        ),
    )
    metrics_by_threshold = {row.threshold: row[1:] for row in report_df.collect()}
    assert metrics_by_threshold[20] == (5, 4, 3, 2, 2 / 3, 2 / 4)
    assert metrics_by_threshold[60] == (5, 4, 0, 0, None, 0)


def test_sender_with_missing_birth_dates_has_low_link_rate(spark, tmp_path):
    with_dob = [
        result(n, obx_id, sending_facility="careful")
        for obx_id, n in enumerate([0, 1, 14, 14])
    ]
    without_dob = [
        result(n, 10 + n, sending_facility="sloppy", patient_date_of_birth=None)
        for n in (2, 3, 4)
    ]
    new_labs = [
        *with_dob,
        with_dob[0],
        *without_dob,
        with_dob[0] | {"sending_facility": "sloppy"},
    ]
    rates_df = linkage.sender_link_rates(
        spark,
        made_up.write_tables(
            tmp_path, {"existing_labs": KNOWN_RESULTS, "new_labs": new_labs}
        ),
    )
    assert sorted(rates_df.collect()) == [
        ("careful", 4, 0, 2, 2, 0, 0.5),
        ("sloppy", 4, 3, 1, 0, 3, 0.25),
    ]


def test_person_is_counted_once_per_week_and_as_new_only_once(spark, tmp_path):
    new_labs = [
        result(0, 1, day=1, assigned_county="Elsewhere"),
        result(0, 2, day=2),
        result(15, 3, day=8, collected_at=timestamp_for_day(6)),
        result(15, 4, day=8),
        result(15, 4, day=9, assigned_county=None),
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"existing_labs": KNOWN_RESULTS, "new_labs": new_labs}
    )
    counts_df = surveillance.people_tested_by_week(spark, data_dir).filter(
        "week_start > '2021-08-01'"
    )
    assert sorted(counts_df.collect()) == [
        (date(2021, 8, 2), "ELSEWHERE", 1, 2, 0),
        (date(2021, 8, 2), "ZZZ", 1, 1, 1),
        (date(2021, 8, 9), "", 1, 1, 0),
    ]


def test_reliability_counts_only_verdicts_with_a_second_review(spark, tmp_path):
    verdicts = [
        ("hasty", 1, 2, 1),
        ("hasty", 1, 3, 1),
        ("hasty", 1, 4, 0),
        ("hasty", 2, 3, 0),
        ("hasty", 2, 2, 1),
        ("steady", 2, 1, 0),
        ("steady", 1, 3, 0),
        ("steady", 1, 4, 0),
        ("steady", 2, 3, None),
        ("steady", 1, 99, 0),
    ]
    reviews = [
        dict(zip(("reviewer", "id1", "id2", "is_match"), verdict))
        | {"review_id": -n, "reviewed_at": timestamp_for_day(n)}
        for n, verdict in enumerate(verdicts)
    ]
    tables = {
        "clean_labs": [make_clean_record(n, n) for n in range(1, 5)],
        "pair_reviews": reviews,
    }
    report_df = review.verdict_reliability(
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert sorted(report_df.collect()) == [
        ("hasty", 5, 1, 0, 1, 1, 2, 2 / 3),
        ("steady", 5, 1, 1, 3, 0, 0, None),
    ]


def test_master_record_ranks_values_by_completeness_then_frequency_then_recency(
    spark, tmp_path
):
    versions = [
        make_clean_record(0, 1, day=1, street="9 NEW RD", zipcode=None, medrec="X"),
        make_clean_record(
            0,
            2,
            day=3,
            street="9 NEW RD",
            zipcode=None,
            medrec="LATEST",
            phonenumber="2915559999",
        ),
        make_clean_record(0, 3, day=2, medrec="Z", middlename="null"),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        {"clean_labs": versions + [make_clean_record(n, 10 + n) for n in range(1, 16)]},
    )
    master_records = {
        row.group_id: row
        for row in people.person_master_records(spark, data_dir).collect()
    }
    expected = make_clean_record(0, 1, medrec="LATEST")
    assert len(master_records) == 16 and master_records[1] == (
        1,
        3,
        *(expected[name] for name in LINK_FIELDS),
    )


def test_link_relying_on_high_frequency_phone_number_is_flagged_doubtful(
    spark, tmp_path
):
    """Of nine distinct phone numbers, one has a frequency of 1/2 and the other eight each have a frequency of 1/16."""
    phones = [
        "2915550000" if n < 8 else make_reported_person(n)["patient_phone_num"]
        for n in range(16)
    ]
    cases = [
        make_reported_person(n) | {"case_pk": n, "patient_phone_num": phone}
        for n, phone in enumerate(phones)
    ]
    tables = {
        "clean_labs": [
            make_clean_record(n, n, phonenumber=phone) for n, phone in enumerate(phones)
        ],
        "registry_cases": [
            {REGISTRY_COLUMN_MAP.get(name, name): value for name, value in case.items()}
            for case in cases
        ],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    base_weight = people.link_labs_to_registry(spark, data_dir).first().weight
    rows = sorted(
        people.reweigh_registry_links(
            spark, data_dir, threshold=base_weight - 1
        ).collect()
    )
    assert [(row.case_pk, row.doubtful) for row in rows] == [
        (n, n < 8) for n in range(16)
    ]
    assert rows[0].weakest_field == "phonenumber"
    weight_deltas = [rows[n].value_weight - base_weight for n in (0, 15)]
    assert weight_deltas == pytest.approx(
        [math.log2(2 / 9), math.log2(16 / 9)], abs=1e-5
    )
