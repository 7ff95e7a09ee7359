"""Read and restore delivered CSV files of lab results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.runtime import broadcast_if_small
from idweave.schema import ATTRIBUTES, RESULT_IDS, schema_of
from idweave.sources.delimited import WHOLE_NUMBER_REGEX, read_files_with_headers

RESULT_SCHEMA = schema_of(*RESULT_IDS, *ATTRIBUTES)
NULL_MARKER = "NA"
LINES_PER_PART = 1_000_000


def write_lab_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore files from an archive of their lines (``file_name``, ``line_no``, ``line_text``).

    A sender's file name may be too long or contain reserved characters, so each file is written to a folder under
    ``files`` keyed by the hash of its name, and the ``names`` table stores the mapping. Large files are split into
    parts, each with a copy of the header, so that no single task writes the whole file.
    """
    name_hash = sha2("file_name", 256).alias("file")
    header = F.min(struct("line_no", "line_text")).alias("header")
    headers = lines.groupBy("file_name").agg(header).select(name_hash, "*")
    headers.write.parquet(f"{folder}/names")

    lines_with_part = lines.select(
        name_hash, "line_no", "line_text", expr(f"line_no DIV {lines_per_part} AS part")
    )
    repeated_headers = (
        lines_with_part.select("file", "part")
        .distinct()
        .join(
            lines.sparkSession.read.schema(headers.schema).parquet(f"{folder}/names"),
            "file",
        )
        .filter(f"part != header.line_no DIV {lines_per_part}")
        .select("file", "header.*", "part")
    )
    (
        lines_with_part.unionByName(repeated_headers)
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "line_no")
        .select("file", "part", "line_text")
        .write.partitionBy("file", "part")
        .options(lineSep="\n", maxRecordsPerFile=0)
        .text(f"{folder}/files")
    )


def read_restored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_lab_files`` output with ``read_lab_files``, replacing ``path`` with the original ``file_name``."""
    names = spark.read.schema("file string, file_name string").parquet(
        f"{folder}/names"
    )
    n_files, max_name_bytes = names.agg(
        count("*"), F.max(octet_length("file_name"))
    ).first()
    parsed = read_lab_files(spark, f"{folder}/files", line_separator="\n")
    parsed = parsed.withColumn(
        "file", expr("substring(substring_index(path, '/file=', -1), 1, 64)")
    )
    return parsed.join(
        broadcast_if_small(names, n_files, 128 + (max_name_bytes or 0)), "file"
    ).drop("file", "path")


def read_lab_files(
    spark: SparkSession,
    folder: str,
    null_marker: str = NULL_MARKER,
    line_separator: str | None = None,
) -> DataFrame:
    """Parse each non-empty data line into ``path``, ``line_text``, ``status`` and the ``RESULT_SCHEMA`` columns.

    ``status`` is ``malformed`` if the line or its header has invalid quoting or their field counts differ,
    ``bad_id`` if an ID is not a non-negative integer, and ``ok`` otherwise. Values are populated only for ``ok`` rows.
    Columns are matched by their snake-cased name. If ``line_separator`` is not set, CR, LF and CRLF all end a line.
    """
    data_lines = read_files_with_headers(
        spark, folder, RESULT_SCHEMA.names, line_separator
    )
    cells = transform("cells", lambda cell: when(~cell.isin("", null_marker), cell))
    has_bad_id = " OR ".join(
        f"cells[{i}] NOT RLIKE r'{WHOLE_NUMBER_REGEX}'" for i in range(len(RESULT_IDS))
    )
    value_exprs = (
        f"CAST(IF(status = 'ok', cells[{i}], NULL) AS {field.dataType.simpleString()}) AS {field.name}"
        for i, field in enumerate(RESULT_SCHEMA)
    )
    return (
        data_lines.filter("line_text != ''")
        .withColumn("cells", cells)
        .withColumn(
            "status",
            with_pushdown_barrier(
                expr(f"IF(is_whole, IF({has_bad_id}, 'bad_id', 'ok'), 'malformed')")
            ),
        )
        .selectExpr("path", "line_text", "status", *value_exprs)
    )
