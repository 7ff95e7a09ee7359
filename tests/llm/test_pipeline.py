"""Tests for the end-to-end pipeline, stage edge cases and operator execution. All texts are synthetic."""

import random
from collections import defaultdict
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from idweave.llm.chat import format_conversations
from idweave.llm.cluster import freeing_shuffles, stored
from idweave.llm.exact_dedup import drop_exact_duplicates
from idweave.llm.sanitization import sanitize
from idweave.llm.secret_scan import (
    common_words,
    find_candidates,
    scan_secrets,
    train_filter,
)
from idweave.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
)

RNG = random.Random(1)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_ROWS = [(100 + n, generate_text(RNG, 120)) for n in range(150)]

# Corpus rows that each filter stage is expected to drop.
DROPPED_ROWS_BY_STAGE = {
    "toxicity": [
        (300 + n, generate_text(RNG, 60) + " gudgeon popinjay") for n in range(30)
    ],
    "exact_dedup": [
        (400, CLEAN_ROWS[0][1]),
        (2, ""),
        (5, "Twice the same row"),
        (None, "No id at all"),
    ],
    "near_dedup": [
        (500, CLEAN_ROWS[1][1] + " and more"),
        (501, CLEAN_ROWS[2][1].upper()),
    ],
    "decontamination": [(600, f"{generate_text(RNG, 200)} {BENCHMARK_ITEM}")],
}
RETAINED_ROWS = [*CLEAN_ROWS, *(set(EDGE_CASE_ROWS) - {(2, "")})]
CORPUS = [
    *RETAINED_ROWS,
    *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS[:100]] + [
        (doc_id, 1) for doc_id, _ in DROPPED_ROWS_BY_STAGE["toxicity"][:20]
    ]
    create_documents_df(spark, CORPUS, clashing=True).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_table(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_filter_stage_drops_only_expected_rows(spark, corpus_dir):
    documents_df = create_documents_df(spark, CORPUS, clashing=True)
    expected = list(CORPUS)
    columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = stored(stage(spark, documents_df, corpus_dir))
        for row in DROPPED_ROWS_BY_STAGE[name]:
            expected.remove(row)
        assert documents_df.columns == columns
        assert sort_rows(documents_df.select("doc_id", "text")) == sort_rows(expected)


def test_packed_ids_decode_to_retained_texts_after_executor_loss(
    spark, corpus_dir, monkeypatch
):
    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", checkpoint_and_simulate_executor_loss
    )
    ids_by_document = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        doc_offset = piece.sequence_id * 2048 + piece.offset - piece.start
        ids_by_document[doc_offset, piece.doc_id] += np.frombuffer(
            piece.ids, "<u2"
        ).tolist()
    decode = load_reference_tokenizer().decode
    texts = [
        (doc_id, decode(ids[:-1], skip_special_tokens=False))
        for (_, doc_id), ids in ids_by_document.items()
    ]
    assert sort_rows(texts) == sort_rows(
        (doc_id, text or "") for doc_id, text in RETAINED_ROWS
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, stage):
    assert stored(stage(spark, create_documents_df(spark, []), corpus_dir)).count() == 0


def test_overlapping_writes_restore_session_config(spark):
    first_context = freeing_shuffles(spark)
    second_context = freeing_shuffles(spark)
    with ExitStack() as stack, first_context:
        stack.enter_context(second_context)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_native_operators_do_not_run_python_on_executors(spark, monkeypatch, tune):
    documents_df = create_documents_df(
        spark, [(n, f"Ask q@example.com for token = {n % 3}abcdef") for n in range(30)]
    )
    tune()
    monkeypatch.delattr(UserDefinedFunction, "__call__")
    for attr_name in ("rdd", "mapInArrow", "mapInPandas", "toArrow", "toPandas"):
        monkeypatch.setattr(type(documents_df), attr_name, None)
    monkeypatch.setattr(type(spark), "createDataFrame", None)

    findings_df = find_candidates(documents_df, lit("")).withColumn(
        "is_secret", col("doc_id") < 9
    )
    result_dfs = [
        format_conversations(
            documents_df.selectExpr(
                "doc_id AS conv_id", "0 AS turn", "'user' AS role", "text"
            )
        ),
        drop_exact_duplicates(documents_df),
        scan_secrets(
            documents_df, train_filter(findings_df, common_words(documents_df)), lit("")
        ),
        sanitize(documents_df),
    ]
    assert [len(df.collect()) for df in result_dfs] == [30, 3, 30, 30]
