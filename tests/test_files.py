"""Tests for CSV ingestion and dataset persistence."""

import re
from datetime import UTC, date, datetime
from itertools import groupby

import pytest

from idweave.plans import handover, preparation
from idweave.runtime import create_small_table
from idweave.schema import ATTRIBUTES, RESULT_IDS
from idweave.sources import datasets, lab_files
from idweave.sources.pair_sets import load_pair_sets
from idweave.sources.tables import read_table
from tests.brute_force import split_strictly
from tests.support import assert_same_rows, sql_rows


def read_in_python(data_dir):
    lines = sql_rows("FROM lab_file_lines ORDER BY file_name, line_no", data_dir)
    for file_name, rows in groupby(lines, lambda line: line["file_name"]):
        header, *body = (row["line_text"] for row in rows)
        columns = [
            re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")
            for name in split_strictly(header) or []
        ]
        for fields in map(split_strictly, filter(None, body)):
            values = {
                name: text for name, text in reversed(list(zip(columns, fields or [])))
            }
            values = {
                name: text for name, text in values.items() if text not in ("", "NA")
            }
            if not fields or len(fields) != len(columns):
                status, values = "malformed", {}
            elif not all(
                re.fullmatch("[0-9]{1,18}", values.get(name, "0"))
                for name in RESULT_IDS
            ):
                status, values = "bad_id", {}
            else:
                status, values = "ok", values | {
                    name: int(values[name]) for name in RESULT_IDS if name in values
                }
            yield {"file_name": file_name, "status": status} | {
                name: values.get(name) for name in RESULT_IDS + ATTRIBUTES
            }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_ingest_lab_files(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(read_in_python(data_dir))
    assert_same_rows(
        preparation.ingest_lab_files(spark, data_dir, str(tmp_path)), expected
    )

    quarantine_df = datasets.load_table(spark, f"{tmp_path}/lab_lines", "quarantine")
    assert quarantine_df.count() == sum(row["status"] != "ok" for row in expected) > 0
    assert quarantine_df.join(
        read_table(spark, data_dir, "lab_file_lines"),
        ["file_name", "line_text"],
        "anti",
    ).isEmpty()


def test_large_files_are_written_in_parts_and_read_in_splits(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    lab_files.write_lab_files(
        read_table(spark, odd_dir, "lab_file_lines"),
        f"{tmp_path}/files",
        lines_per_part=90,
    )
    parsed_df = lab_files.read_restored_files(spark, f"{tmp_path}/files")
    actual_df = parsed_df.select("file_name", "status", *RESULT_IDS, *ATTRIBUTES)
    assert_same_rows(actual_df, list(read_in_python(odd_dir)))


def test_reads_bom_crlf_and_custom_null_marker(spark, tmp_path):
    (tmp_path / "labs.csv").write_bytes(
        '\ufeff"OBX ID",Patient Lastname,SSN\r\n7,NA,?\r\n'.encode()
    )
    parsed_df = lab_files.read_lab_files(spark, str(tmp_path), null_marker="?")
    assert parsed_df.select(
        "status", "obx_id", "patient_lastname", "ssn"
    ).collect() == [("ok", 7, "NA", None)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "null",
        "NA",
        "\\N",
        '"',
        '""',
        "a\\",
        "a\r\nb",
        "\r",
        "\n",
        " 007 ",
        "#x",
        "\0",
        "é,😀",
    ]
    timestamp = datetime(2021, 3, 14, 9, 59, 59, 999_999, UTC)
    rows = [(text, date(1900, 1, 1), timestamp, text) for text in texts] + [(None,) * 4]
    df = create_small_table(spark, rows, "a string, day date, at timestamp, b string")
    datasets.save_csv(df, str(tmp_path))
    assert_same_rows(datasets.load_csv(spark, str(tmp_path), df.schema), df)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    with pytest.raises(FileNotFoundError):
        datasets.load(spark, path)
    datasets.save(spark.range(3), path)
    with pytest.raises(InterruptedError), datasets.new_version(
        spark, path
    ) as version_dir:
        spark.range(4).write.parquet(version_dir)
        raise InterruptedError
    assert datasets.load(spark, path).count() == 3
    datasets.save(spark.range(5), path)
    assert datasets.load(spark, path).count() == 5


def test_loaded_pair_sets_expose_records_and_frequencies(spark, odd_dir, tmp_path):
    handover.pair_set_store(spark, odd_dir, str(tmp_path))
    pair_set = load_pair_sets(spark, f"{tmp_path}/pair_sets").only("link")
    for side in ("link_1", "link_2"):
        expected = sql_rows(f"FROM prior_records WHERE record_set = '{side}'", odd_dir)
        assert_same_rows(pair_set.record_table(side).drop("pair_set"), expected)
    frequencies = dict(pair_set.frequencies.select("field_name", "frequency").collect())
    assert (
        len(frequencies) == 17
        and frequencies["dob"] == 1 / pair_set.records.select("dob").distinct().count()
    )
