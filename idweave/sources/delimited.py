"""Readers for delimited text files whose headers differ from file to file.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. These files are instead
read as text, which keeps large ones splittable, and each line is validated and parsed against its own file's header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.text import snake_case
from idweave.runtime import broadcast_if_small, checkpoint

WHOLE_NUMBER_REGEX = r"^[0-9]{1,18}\z"


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into fields, keeping their quotes. Return null if it has a stray or unclosed quote."""
    # A field is either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers fail in linear time.
    field_regex = rf'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{separator}]*+)'
    terminated_line = concat(line, lit(separator))
    fields = regexp_extract_all(terminated_line, lit(f"({field_regex}){separator}"), 1)
    is_well_formed = terminated_line.rlike(rf"^(?:{field_regex}{separator})++\z")
    return when(~line.contains('"'), split(line, separator)).when(
        is_well_formed, fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _scan_lines(
    spark: SparkSession, folder: str, line_separator: str | None
) -> DataFrame:
    """Read each line's ``path``, ``piece`` (the starting byte offset of its file split) and ``line_text``."""
    lines = spark.read.schema("line_text string").text(
        folder, lineSep=line_separator, recursiveFileLookup=True
    )
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS piece",
        "line_text",
    )


def read_lines(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read every line under ``folder`` as ``path``, ``place`` (its sort key within the file) and ``line_text``.

    Unlike ``read_files_with_headers``, this checkpoints the lines, so that ``place`` is stable across actions.
    If ``line_separator`` is not set, CR, LF and CRLF all end a line.
    """
    order_expr = "struct(piece, monotonically_increasing_id() AS serial) AS place"
    return checkpoint(
        _scan_lines(spark, folder, line_separator).selectExpr(
            "path", order_expr, "line_text"
        )
    )


def read_files_with_headers(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    line_separator: str | None = None,
) -> DataFrame:
    """Read the lines after each file's header as ``path``, ``line_text`` and the columns added by ``with_cells``.

    Headers come from the first split of each file, and only they are checkpointed. Line IDs are not stable across
    scans, so the header is identified by its text: all lines equal to it are filtered out, then all but one restored.
    """
    lines = _scan_lines(spark, folder, line_separator)
    first_splits = lines.filter("piece = 0").withColumn(
        "place", monotonically_increasing_id()
    )
    joined = lines.drop("piece").join(
        _parse_headers(first_splits, "path", "place", columns, ","), "path"
    )
    n_repeats = (count("*") - 1).cast("int").alias("n_repeats")
    repeats = joined.filter("line_text = header").groupBy(joined.columns).agg(n_repeats)
    repeats = repeats.withColumn(
        "line_text", expr("explode(array_repeat(line_text, n_repeats))")
    ).drop("n_repeats")
    return _parse_data_lines(
        joined.filter("line_text != header").unionByName(repeats),
        ["path", "line_text"],
        ",",
    )


def with_cells(
    lines: DataFrame,
    file_col: str,
    order_col: str,
    columns: Sequence[str],
    separators: str = ",",
) -> DataFrame:
    """Parse ``columns`` from the data lines. The header is the line with the lowest ``order_col`` per ``file_col``.

    Adds ``cells``, an array of unquoted values with null for any column missing from the header; ``is_whole``, false
    if the line or its header has malformed quoting or their field counts differ; and the file's ``separator``, the
    first of ``separators`` found in its header. Columns are matched by their snake-cased name.
    """
    joined = lines.join(
        _parse_headers(lines, file_col, order_col, columns, separators), file_col
    )
    return _parse_data_lines(
        joined.filter(f"{order_col} != header_place"), lines.columns, separators
    )


def _split_by_separator(line: Column, separators: str) -> Column:
    return coalesce(
        *(when(col("separator") == sep, split_fields(line, sep)) for sep in separators)
    )


def _parse_headers(
    lines: DataFrame,
    file_col: str,
    order_col: str,
    columns: Sequence[str],
    separators: str,
) -> DataFrame:
    """Return one row of header metadata per file, to be joined to that file's lines."""
    header = regexp_replace("first.line_text", "^\ufeff", "")
    separator = coalesce(
        *(when(header.contains(sep), sep) for sep in separators), lit(separators[0])
    )
    headers = checkpoint(
        lines.groupBy(file_col)
        .agg(F.min(struct(order_col, "line_text")).alias("first"))
        .withColumn("separator", separator)
        .withColumn(
            "names",
            transform(
                _split_by_separator(header, separators),
                lambda field: snake_case(unquote(field)),
            ),
        )
        .select(
            file_col,
            "separator",
            col("first.line_text").alias("header"),
            col(f"first.{order_col}").alias("header_place"),
            array_size("names").alias("n_fields"),
            array(
                *(array_position("names", name).cast("int") for name in columns)
            ).alias("positions"),
        )
    )
    n_files, max_bytes = headers.agg(
        count("*"), F.max(octet_length(concat(file_col, "header")))
    ).first()
    return broadcast_if_small(headers, n_files, row_bytes=256 + (max_bytes or 0))


def _parse_data_lines(
    lines: DataFrame, passthrough_cols: Sequence[str], separators: str
) -> DataFrame:
    lines = lines.withColumn(
        "fields",
        with_pushdown_barrier(_split_by_separator(col("line_text"), separators)),
    )
    cells = transform(
        "positions", lambda position: unquote(get("fields", position - 1))
    )
    is_well_formed = expr("(array_size(fields) = n_fields) IS TRUE AS is_whole")
    return lines.select(
        *passthrough_cols,
        "separator",
        is_well_formed,
        with_pushdown_barrier(cells).alias("cells"),
    )
