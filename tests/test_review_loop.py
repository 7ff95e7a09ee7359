"""Test review sheet export and import, model training on review labels, and splitting groups on non-match verdicts."""

import csv
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby
from pathlib import Path

import pytest

from idweave.plans import inputs, inputs_sql, repairs, review, review_loop, review_sql
from idweave.schema import PAIR_KEY_COLUMNS
from idweave.sources import datasets
from idweave.sources.review_sheets import read_sheet_lines, read_verdicts
from tests import brute_force, made_up
from tests.support import assert_same_rows, sql_rows


def load_stacked_records(data_dir):
    return {
        (record["feed"], record["row_id"]): record
        for record in sql_rows(inputs_sql.COMBINED_RECORDS, data_dir)
    }


def classify_review_line(columns, fields, records):
    if (
        not fields
        or len(fields) != len(columns)
        or not {"id1", "id2", "is_match"} <= set(columns)
    ):
        return ["malformed"]
    cells = {"feed1": "lab", "feed2": "lab"} | {
        name: text.strip(" ") for name, text in list(zip(columns, fields))[::-1]
    }
    if not all(
        cells[f"feed{n}"] in ("lab", "registry")
        and re.fullmatch("[0-9]{1,18}", cells[f"id{n}"])
        for n in "12"
    ):
        return ["bad_id"]
    if cells["is_match"] not in ("0", "1", ""):
        return ["bad_status"]
    a, b = sorted((cells[f"feed{n}"], int(cells[f"id{n}"])) for n in "12")
    if a == b or not (
        a in records
        and b in records
        and records[a]["dob"] == records[b]["dob"] is not None
    ):
        return ["not_candidate"]
    return (
        ["decided", *a, *b, int(cells["is_match"])]
        if cells["is_match"]
        else ["undecided", *a, *b]
    )


def import_in_python(data_dir):
    records = load_stacked_records(data_dir)
    output_columns = ("outcome", *PAIR_KEY_COLUMNS, "is_match")
    lines = sql_rows("FROM review_sheet_lines ORDER BY file_name, line_no", data_dir)
    for _, (header, *body) in groupby(lines, lambda line: line["file_name"]):
        delimiter = (
            ";"
            if ";" in header["line_text"] and "," not in header["line_text"]
            else ","
        )
        raw_columns = brute_force.split_strictly(header["line_text"], delimiter) or []
        columns = [
            re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in raw_columns
        ]
        for line in body:
            if (text := line.pop("line_text")).strip(delimiter + " "):
                verdict = classify_review_line(
                    columns, brute_force.split_strictly(text, delimiter), records
                )
                yield line | dict.fromkeys(output_columns) | dict(
                    zip(output_columns, verdict)
                )


def excess_error(rows):
    """Return the model's error rate minus the error rate of predicting each pattern's majority label."""
    label_counts = Counter((row.pattern, row.is_match) for row in rows)
    min_errors = sum(
        min(label_counts[pattern, 0], label_counts[pattern, 1])
        for pattern in {row.pattern for row in rows}
    )
    return (sum(row.prediction != row.is_match for row in rows) - min_errors) / len(
        rows
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_import_review_sheets(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(import_in_python(data_dir))
    assert len({row["outcome"] for row in expected}) == 6
    assert_same_rows(
        review_loop.import_review_sheets(spark, data_dir, str(tmp_path)), expected
    )

    lines = sql_rows("FROM review_sheet_lines", data_dir)
    texts = {(row["file_name"], row["line_no"]): row["line_text"] for row in lines}
    rejected_keys = [
        (row["file_name"], row["line_no"]) for row in expected if row["feed1"] is None
    ]
    quarantine = datasets.load_table(
        spark, f"{tmp_path}/sheet_lines", "quarantine"
    ).collect()
    assert {(row.file_name, row.line_no): row.line_text for row in quarantine} == {
        key: texts[key] for key in rejected_keys
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_train_combined_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = sorted(
        import_in_python(data_dir),
        key=lambda row: (row["returned_at"], row["file_name"], row["line_no"]),
    )
    latest_labels = {
        tuple(row[name] for name in PAIR_KEY_COLUMNS): row["is_match"]
        for row in lines
        if row["outcome"] == "decided"
    }
    records = load_stacked_records(data_dir)
    rows = review_loop.train_combined_model(spark, data_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(
        (*pair, brute_force.pattern(records[pair[:2]], records[pair[2:]]), label)
        for pair, label in latest_labels.items()
    )
    assert len({(row.pattern, row.match_score) for row in rows}) == len(
        {row.pattern for row in rows}
    )
    assert excess_error(rows) <= 0.03


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_review_set_to_model_preserves_all_pairs_and_labels(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    labels = {
        (row["id1"], row["id2"]): row["is_match"]
        for row in sql_rows(review_sql.MERGED_LABELS, data_dir)
    }
    result_df = review_loop.review_set_to_model(spark, data_dir, str(tmp_path))
    rows = result_df.collect()
    review_pairs = (
        review.lab_review_set(spark, data_dir).select(result_df.columns[:5]).collect()
    )
    assert sorted(row[:6] for row in rows) == sorted(
        (*pair, labels[pair.id1, pair.id2]) for pair in review_pairs
    )
    assert all(row.prediction == (row.match_score > 0.5) for row in rows)
    assert excess_error([row for row in rows if row.is_match is not None]) <= 0.02


@pytest.mark.parametrize("job", [review.review_sheet, review.combined_review_set])
def test_review_sheet_round_trips_through_spreadsheet_csv_format(
    spark, odd_dir, tmp_path, job
):
    n_pairs, sheet_rows = job(spark, odd_dir, str(tmp_path)).count(), []
    for part_file in Path(
        datasets.current_version(spark, f"{tmp_path}/review_sheet")
    ).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as sheet:
            sheet_rows += csv.DictReader(sheet)
    assert [row["is_match"] for row in sheet_rows] == [""] * n_pairs

    # Write synthetic verdicts with a UTF-8 BOM, semicolons and CRLF line endings to mimic a spreadsheet export.
    sheet_rows = [
        row | {"is_match": [0, 1, None][n % 3]} for n, row in enumerate(sheet_rows)
    ]
    with (tmp_path / "filled.csv").open("w", newline="", encoding="utf-8-sig") as sheet:
        writer = csv.DictWriter(sheet, sheet_rows[0], delimiter=";")
        writer.writeheader()
        writer.writerows(sheet_rows)
    lines_df = read_sheet_lines(
        spark, f"{tmp_path}/filled.csv", datetime(2021, 9, 1, tzinfo=UTC)
    )
    verdicts_df = read_verdicts(
        lines_df, inputs.load_comparable_feeds(spark, odd_dir)
    ).orderBy("line_no")
    assert verdicts_df.select(*PAIR_KEY_COLUMNS, "is_match").collect() == [
        (
            (
                row.get("feed1", "lab"),
                int(row["id1"]),
                row.get("feed2", "lab"),
                int(row["id2"]),
                row["is_match"],
            )
            if row["dob_1"] == row["dob_2"] != ""
            else (None,) * 5
        )
        for row in sheet_rows
    ]


def split_in_python(data_dir):
    labs = sql_rows("FROM clean_labs ORDER BY row_id", data_dir)
    labels = {
        (row["id1"], row["id2"]): row["is_match"]
        for row in sql_rows(review_sql.MERGED_LABELS, data_dir)
    }
    counts = brute_force.distinct_counts(labs)
    links = []
    cannot_link = defaultdict(set)
    for a, b in brute_force.candidate_pairs(labs):
        ids = (a["row_id"], b["row_id"])
        weight = round(brute_force.fs_weight(brute_force.pattern(a, b), counts), 6)
        if weight >= 20:
            links.append((labels[ids] != 1, -weight, *ids))
        if labels[ids] == 0:
            cannot_link[ids[0]].add(ids[1])

    old_groups = brute_force.groups(
        [record["row_id"] for record in labs], [link[2:] for link in links]
    )
    new_groups = brute_force.groups(old_groups, [])
    for _, _, a, b in sorted(links):
        merged_group = new_groups[a] | new_groups[b]
        if not any(cannot_link[member] & merged_group for member in merged_group):
            new_groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (
            row_id,
            min(group),
            len(group),
            min(old_groups[row_id]),
            group != old_groups[row_id],
        )
        for row_id, group in new_groups.items()
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_split_denied_groups_matches_greedy_reference(spark, request, tables):
    expected = split_in_python(request.getfixturevalue(tables))
    assert any(row[-1] for row in expected)
    assert (
        sorted(
            repairs.split_denied_groups(
                spark, request.getfixturevalue(tables)
            ).collect()
        )
        == expected
    )


def test_contracting_large_groups_does_not_change_split_result(spark, tmp_path, tune):
    tables = made_up.generate_edge_case_tables()
    rng = random.Random(1)
    # Use a small set of random synthetic verdicts so that they split groups and even separate exact duplicates.
    tables["pair_reviews"] = [
        row | {"is_match": rng.choice([0, 0, 1])} for row in tables["pair_reviews"][:90]
    ]
    data_dir = made_up.write_tables(tmp_path, tables)
    tune(edges_at_a_time=8, crowded_above=2, worth_narrowing=0)
    assert sorted(
        repairs.split_denied_groups(spark, data_dir).collect()
    ) == split_in_python(data_dir)
