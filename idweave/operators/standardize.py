"""Standardize raw sender attributes into link fields. Each step adds columns and preserves all rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, month, soundex, year

from idweave.functions import addresses, identifiers, names
from idweave.functions.barriers import in_new_method
from idweave.functions.dates import AS_OF_DATE, standard_birth_date


def with_names(feed: DataFrame) -> DataFrame:
    """Add ``firstname``, ``middlename``, ``lastname`` and the full name ``subname``."""
    standardized = feed.withColumns(
        {
            "firstname": names.standard_name(col("patient_firstname")),
            "middlename": names.standard_name(col("patient_midname")),
            "lastname": names.standard_name(col("patient_lastname")),
        }
    )
    return standardized.withColumn(
        "subname", names.full_name(col("firstname"), col("lastname"))
    )


def with_phonetic_keys(named: DataFrame) -> DataFrame:
    """Add the Soundex codes of the standardized first and last name."""
    return named.withColumns(
        {"firstname_sdx": soundex("firstname"), "lastname_sdx": soundex("lastname")}
    )


def with_phone(feed: DataFrame) -> DataFrame:
    """Add ``phonenumber``."""
    return feed.withColumn(
        "phonenumber", identifiers.standard_phone(col("patient_phone_num"))
    )


def with_ssns(feed: DataFrame) -> DataFrame:
    """Add ``ssn9`` and ``ssn4``."""
    ssn = col("ssn")
    return feed.withColumns(
        {"ssn9": identifiers.full_ssn(ssn), "ssn4": identifiers.last_four_ssn(ssn)}
    )


def with_sex(feed: DataFrame) -> DataFrame:
    """Add ``sex``."""
    return feed.withColumn(
        "sex", identifiers.standard_sex(col("patient_administrative_sex"))
    )


def with_address(feed: DataFrame) -> DataFrame:
    """Add ``street``, ``city``, ``zipcode``, ``county`` and ``state``."""
    return feed.withColumns(
        {
            "street": addresses.standardize_street(
                col("patient_address_1"), col("patient_address_2")
            ),
            "city": addresses.normalize_address_text(col("patient_address_city")),
            "zipcode": addresses.standard_zipcode(col("patient_address_zip")),
            "county": addresses.standard_county(col("assigned_county")),
            "state": addresses.standard_state(col("patient_address_state")),
        }
    )


def with_birth_parts(records: DataFrame) -> DataFrame:
    """Add the year, month and day of ``dob``."""
    return records.withColumns(
        {
            "birth_year": year("dob"),
            "birth_month": month("dob"),
            "birth_day": dayofmonth("dob"),
        }
    )


def with_birth_date(feed: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Add ``dob`` and its date parts. Dates after ``as_of`` are treated as invalid."""
    return with_birth_parts(
        feed.withColumn("dob", standard_birth_date(col("patient_date_of_birth"), as_of))
    )


def with_link_fields(feed: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Apply every standardizer. ``medrec`` is already a link field and is left unchanged."""
    return (
        feed.transform(with_address)
        .transform(in_new_method)
        .transform(with_names)
        .transform(with_phonetic_keys)
        .transform(in_new_method)
        .transform(with_phone)
        .transform(with_ssns)
        .transform(with_sex)
        .transform(with_birth_date, as_of)
    )
