"""Jobs that run a single cleaning step to inspect its effect on a feed. None of them deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from idweave.operators import feeds, standardize
from idweave.schema import ATTRIBUTES, BIRTH_PARTS, RESULT_IDS
from idweave.sources.tables import read_feed, read_table


def fill_blank_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new results with the result id and all attributes except birth date as non-null strings."""
    feed = read_table(spark, data_dir, "new_labs", feeds.NEW_FEED_COLUMNS)
    return feeds.fill_blanks(
        feed,
        ["obx_id", *(name for name in ATTRIBUTES if name != "patient_date_of_birth")],
    )


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each new result's names and build the full name used for fuzzy matching."""
    standardized = standardize.with_names(read_feed(spark, data_dir, "new_labs"))
    return standardized.select(
        *RESULT_IDS, "firstname", "middlename", "lastname", "subname"
    )


def phonetic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Soundex codes of each new result's first and last name for phonetic matching."""
    standardized = standardize.with_names(read_feed(spark, data_dir, "new_labs"))
    return standardize.with_phonetic_keys(standardized).select(
        *RESULT_IDS, "firstname_sdx", "lastname_sdx"
    )


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each new result's phone number to ten digits, or null if it is a placeholder or incomplete."""
    return standardize.with_phone(read_table(spark, data_dir, "new_labs")).select(
        *RESULT_IDS, "phonenumber"
    )


def standardize_ssns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each new result's full SSN and last four digits. Placeholders become null."""
    return standardize.with_ssns(read_table(spark, data_dir, "new_labs")).select(
        *RESULT_IDS, "ssn9", "ssn4"
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each new result's address for comparison."""
    standardized = standardize.with_address(read_feed(spark, data_dir, "new_labs"))
    return standardized.select(
        *RESULT_IDS, "street", "city", "zipcode", "county", "state"
    )


def standardize_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each new result's birth date and extract its parts. Unparseable or implausible dates become null."""
    standardized = standardize.with_birth_date(read_table(spark, data_dir, "new_labs"))
    return standardized.select(*RESULT_IDS, "dob", *BIRTH_PARTS)


def standardize_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each new result's administrative sex to ``M``, ``F`` or null."""
    return standardize.with_sex(read_table(spark, data_dir, "new_labs")).select(
        *RESULT_IDS, "sex"
    )


def recode_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registry case's county code to its name. Unrecognized values pass through unchanged."""
    cases = read_table(
        spark, data_dir, "registry_cases", ["case_pk", "assigned__county"]
    ).toDF("case_pk", "county")
    return feeds.recode(cases, "county", read_table(spark, data_dir, "county_codes"))


def invalid_name_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new results excluded from linkage for a missing or placeholder name, with their sender and the reason."""
    standardized = standardize.with_names(read_feed(spark, data_dir, "new_labs"))
    rejects = feeds.with_rejection_reason(standardized).filter("reason IS NOT NULL")
    return rejects.select(
        *RESULT_IDS, "sending_facility", "firstname", "lastname", "reason"
    )


JOBS = (
    fill_blank_attributes,
    standardize_names,
    phonetic_keys,
    standardize_phones,
    standardize_ssns,
    standardize_addresses,
    standardize_birth_dates,
    standardize_sex,
    recode_county,
    invalid_name_rejects,
)
