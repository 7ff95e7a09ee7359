"""Test text jobs through the CLI. All chat turns, addresses and credentials are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import expr, lit

from idweave.cli import main
from idweave.llm.jobs import JOBS
from idweave.runtime import create_small_table
from idweave.sources import datasets
from tests.llm.support import create_documents_df


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the input tables, runs a job on their directory and loads the result."""

    def run_job(name, *options, **tables):
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        argv = [name, str(tmp_path), "--out-dir", str(tmp_path / name), *options]
        main(argv, spark, {job.__name__: job for job in JOBS})
        return datasets.load(spark, str(tmp_path / name / "result"))

    return run_job


def test_writes_conversations_as_training_texts(spark, run):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye")]
    turns_df = create_small_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    parts = (
        run("formatted_conversations", "--turns-per-part", "2", conversations=turns_df)
        .orderBy("part")
        .collect()
    )
    assert [part.formatted for part in parts] == [
        "<s>[INST]Hi[/INST][REPLY]Hello</s>",
        "<s>[INST]Bye[/INST]",
    ]


def test_writes_sanitized_texts(spark, run):
    clean_text = "Ask quietly at q example com"
    documents_df = create_documents_df(
        spark, [(1, "Ask Quillfeather at q@example.com"), (2, clean_text), (3, None)]
    )
    texts = dict(run("sanitized_texts", documents=documents_df).collect())
    assert texts == {1: "Ask qui* at [EMAIL]", 2: clean_text, 3: ""}


def test_secret_classifier_generalizes_from_labelled_candidates(spark, run):
    texts = [
        f"{'password' if i % 2 else 'checksum'}={hashlib.sha1(bytes(i)).hexdigest()}"
        for i in range(200)
    ]
    documents_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "source", lit("notes")
    )
    candidates_df = run("secret_candidates", documents=documents_df)
    findings_df = candidates_df.filter("doc_id < 150").withColumn(
        "is_secret", expr("doc_id % 2 = 1")
    )
    predictions_df = run("secret_verdicts", findings=findings_df).select(
        "doc_id", "is_secret"
    )
    assert dict(predictions_df.collect()) == {i: bool(i % 2) for i in range(200)}
