"""Review sheets: CSV files exported with an empty ``is_match`` column for reviewers to fill in with verdicts.

A sheet has one pair per line and identifies each record by feed and id. Editing in a spreadsheet can corrupt a line
in arbitrary ways; such lines are rejected without affecting the others.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    struct,
    translate,
    trim,
    when,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.operators.blocking import BIRTH_DATE_KEY, Key, shares_key
from idweave.operators.labels import with_empty_status, with_records
from idweave.runtime import checkpoint
from idweave.schema import FEEDS, PAIR_IDS, PAIR_KEY_COLUMNS, SIDE_BY_SIDE_FIELDS
from idweave.sources import datasets
from idweave.sources.delimited import WHOLE_NUMBER_REGEX, read_lines, with_cells

# Feed assumed for all records when a sheet has no feed columns.
DEFAULT_FEED = "lab"


def save_sheet(
    pairs: DataFrame, path: str, key_columns: Sequence[str] = PAIR_IDS
) -> None:
    """Save ``side_by_side`` pairs, identified by ``key_columns``, as CSV with line breaks replaced by spaces."""
    single_line = {
        name: translate(col(name).cast("string"), "\r\n", "  ")
        for name in SIDE_BY_SIDE_FIELDS
    }
    sheet = pairs.select(
        *key_columns, *SIDE_BY_SIDE_FIELDS, "differing_fields"
    ).withColumns(single_line)
    datasets.save_csv(with_empty_status(sheet), path)


def read_sheet_lines(
    spark: SparkSession, folder: str, returned_at: datetime
) -> DataFrame:
    """The sheets in ``folder`` as rows for the ``review_sheet_lines`` table."""
    # Spreadsheets are limited to about a million rows, so a single task can number each file's lines.
    line_no = (
        row_number().over(Window.partitionBy("path").orderBy("place")).cast("long")
    )
    return read_lines(spark, folder).select(
        col("path").alias("file_name"),
        line_no.alias("line_no"),
        "line_text",
        lit(returned_at).alias("returned_at"),
    )


def read_verdicts(
    lines: DataFrame, records: DataFrame, block_key: Key = BIRTH_DATE_KEY
) -> DataFrame:
    """The ``review_sheet_lines`` that hold anything, headers aside, with ``outcome``, ``PAIR_NAMES`` and ``is_match``.

    ``records`` has the block key and a ``row_id`` that is a struct of ``feed`` and ``id``. The outcome is the first
    that applies of ``malformed``, ``bad_id``, ``bad_status``, ``not_candidate``, ``undecided`` and ``decided``. Only
    the last two name the pair, its smaller record first. Nothing is guessed: an id such as 7.00E+09 has lost digits.
    """
    columns = (*PAIR_KEY_COLUMNS, "is_match")
    data_rows = with_cells(lines, "file_name", "line_no", columns, separators=",;")
    data_rows = data_rows.filter(
        btrim("line_text", concat("separator", lit(" "))) != ""
    )
    cells = {name: trim(col("cells")[index]) for index, name in enumerate(columns)}

    def parse_record_id(side: int) -> Column:
        feed = coalesce(cells[f"feed{side}"], lit(DEFAULT_FEED))
        raw_id = cells[f"id{side}"]
        record_id = struct(feed.alias("feed"), raw_id.try_cast("long").alias("id"))
        return when(feed.isin(*FEEDS) & raw_id.rlike(WHOLE_NUMBER_REGEX), record_id)

    is_missing_column = (
        cells["id1"].isNull() | cells["id2"].isNull() | cells["is_match"].isNull()
    )
    rejection_reason = (
        when(~col("is_whole") | is_missing_column, "malformed")
        .when(isnull("one") | isnull("other"), "bad_id")
        .when(~cells["is_match"].isin("0", "1", ""), "bad_status")
    )
    parsed = checkpoint(
        data_rows.withColumns(
            {"one": parse_record_id(1), "other": parse_record_id(2)}
        ).select(
            *lines.columns,
            with_pushdown_barrier(rejection_reason).alias("outcome"),
            least("one", "other").alias("id1"),
            greatest("one", "other").alias("id2"),
            cells["is_match"].try_cast("int").alias("is_match"),
        )
    )

    joined = with_records(
        parsed.filter("outcome IS NULL"), records.select("row_id", *block_key), "left"
    )
    is_candidate = shares_key(block_key) & (col("id1") != col("id2"))
    outcome = (
        when(~is_candidate, "not_candidate")
        .when(isnull("is_match"), "undecided")
        .otherwise("decided")
    )
    fields = zip(columns, ("id1.feed", "id1.id", "id2.feed", "id2.id", "is_match"))
    classified = joined.select(
        *lines.columns,
        outcome.alias("outcome"),
        *(when(is_candidate, col(src)).alias(name) for name, src in fields),
    )
    rejected = parsed.filter("outcome IS NOT NULL").select(*lines.columns, "outcome")
    return classified.unionByName(rejected, allowMissingColumns=True)


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return each pair's latest decided ``is_match``, so blank or invalid lines never overwrite a label."""
    latest = max_by("is_match", struct("returned_at", "file_name", "line_no"))
    return (
        verdicts.filter("outcome = 'decided'")
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(latest.alias("is_match"))
    )
