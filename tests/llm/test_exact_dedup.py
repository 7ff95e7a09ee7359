"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from idweave import runtime
from idweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from idweave.llm.jobs import exact_duplicates
from idweave.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, sort_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "one"),
    (21, "One"),
    (22, "one "),
    (None, "one"),
    (23, "two"),
    (24, "é"),
    (25, "e\u0301"),
]


def brute_force(rows, keep=min):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = keep((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(("aggregate", "keep"), [(F.min, min), (F.max, max)])
def test_groups_edge_case_rows_by_exact_bytes(spark, aggregate, keep):
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS, clashing=True), aggregate
    )
    assert sort_rows(result_df) == sort_rows(brute_force(ROWS, keep))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", EXACT_DUPLICATE_GROUPS_SQL
    )
    assert sort_rows(exact_duplicates(spark, sample_dir)) == sort_rows(
        expected.fetchall()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS),
        content_hash=lambda content: length(content) % 4,
    )
    assert sort_rows(result_df) == sort_rows(brute_force(ROWS))


def test_handles_hot_key_with_broadcast_disabled(spark, tune, monkeypatch):
    tune()
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    rows = [*ROWS, *((100 + i, "hot" if i % 3 else f"text {i}") for i in range(300))]
    assert sort_rows(
        find_exact_duplicates(create_documents_df(spark, rows))
    ) == sort_rows(brute_force(rows))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    documents_df = create_documents_df(spark, ROWS, clashing=True)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    dropped_rows = {(2, ""), (20, "one"), (None, "one")}
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        set(ROWS) - dropped_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(create_documents_df(spark, [])).count()
        == drop_exact_duplicates(create_documents_df(spark, [])).count()
        == 0
    )
