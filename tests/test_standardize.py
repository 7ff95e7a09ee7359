"""Example-based tests for the standardization functions. All names and numbers are synthetic."""

import re
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from idweave.functions import addresses, dates, identifiers, names, text
from idweave.operators import feeds
from idweave.runtime import create_small_table
from idweave.schema import MissingColumnsError
from idweave.sources.tables import read_table


def apply(spark, function, values):
    df = create_small_table(spark, zip(values), "value string")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


EXAMPLES = {
    names.standard_name: {
        "o'varn": "OVARN",
        "Telby-Rusk": "TELBY RUSK",
        "Zoré": "ZORE",
        "Strauß": "STRAUSS",
        "Søren": "S REN",
        "Null": "NULL",
        "null": None,
        " 3 ": None,
    },
    identifiers.standard_phone: {
        "+1 (291) 555-0100": "2915550100",
        "1291555010": "1291555010",
        "555-0100": None,
        "1-999-999-9999": None,
        "291-555-0100 x7": None,
    },
    identifiers.full_ssn: {
        "900-10-1111": "900101111",
        "123-45-6789": None,
        "111111111": None,
        "1111": None,
    },
    identifiers.last_four_ssn: {
        "900-10-0111": "0111",
        "XXX-XX-1111": "1111",
        "900100000": None,
        "111111111": None,
    },
    identifiers.standard_sex: {" female ": "F", "m": "M", "U": None, "": None},
    addresses.standard_zipcode: {
        "1234": "01234",
        "01234-5678": "01234",
        "123": "00123",
        "12": None,
    },
    addresses.standard_county: {
        "Gem County": "GEM",
        "County": "COUNTY",
        "gem county county": "GEM COUNTY",
    },
    addresses.standard_state: {" zv.": "ZV", "Z.V.": None, "Z1": None},
    dates.standard_birth_date: {
        **dict.fromkeys(
            ["1980-2-3", "1980/02/03", "19800203", "2/3/1980", " 1980-02-03T10:00"],
            date(1980, 2, 3),
        ),
        **dict.fromkeys(
            [
                "1980-02-30",
                "2/3/80",
                "13/1/1980",
                "1980-02/03",
                "1899-12-31",
                "2021-09-01",
                "1980",
            ]
        ),
        "1900-01-01": date(1900, 1, 1),
    },
    text.snake_case: {"Patient Address 1 ": "patient_address_1", "__OBX__ID": "obx_id"},
}


@pytest.mark.parametrize("function", EXAMPLES)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_standardizers_return_expected_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    examples = {**EXAMPLES[function], None: None}
    assert dict(zip(examples, apply(spark, function, examples))) == examples


def test_standard_name_matches_unicode_normalization_for_all_characters(spark):
    def normalize_name(name):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", name.upper())
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub("[^A-Z]+", " ", re.sub("['’]", "", "".join(base_chars)))

    characters = (
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    raw_names = [f"a{character}b" for character in characters]
    standardized = apply(spark, names.standard_name, raw_names)
    assert [
        name
        for name, actual in zip(raw_names, standardized)
        if actual != normalize_name(name)
    ] == []
    assert apply(spark, names.standard_name, sorted(set(standardized))) == sorted(
        set(standardized)
    )


def test_long_addresses_are_not_truncated(spark):
    (street,) = apply(
        spark,
        lambda line: addresses.standardize_street(line, line),
        ["Streeter street, " * 2000],
    )
    assert street == " ".join(["STREETER ST"] * 4000)


def test_as_of_date_and_placeholder_names_are_configurable(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "new_labs")
    prepared_df = feeds.prepare_new(
        feed_df, as_of=date(1980, 2, 3), stand_ins={"kim": ("%", "KIM")}
    )
    assert prepared_df.agg(F.max("dob")).first()[0] == date(1980, 2, 3)
    surnames = {row.lastname for row in prepared_df.select("lastname").collect()}
    assert "EMPLOYEE" in surnames and "KIM" not in surnames


def test_read_table_raises_on_missing_required_column(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "new_labs").drop("ssn").write.parquet(
        str(tmp_path / "new_labs.parquet")
    )
    with pytest.raises(MissingColumnsError, match="ssn"):
        read_table(spark, str(tmp_path), "new_labs")
    assert read_table(spark, str(tmp_path), "new_labs", ["obx_id"]).count() > 0


def test_feed_column_names_are_normalized(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "new_labs")
    renamed_df = feed_df.toDF(
        *(f"{name.replace('_', ' ').title()} " for name in feed_df.columns)
    ).withColumn("SSN", lit(""))
    assert feeds.conform_columns(renamed_df).columns == [*feed_df.columns, "ssn_2"]
    assert (
        feeds.prepare_new(renamed_df).collect() == feeds.prepare_new(feed_df).collect()
    )
