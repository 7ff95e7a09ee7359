"""Tests for the training shard job: output URIs and resuming after an interruption. All texts are synthetic."""

import random

import numpy as np
import pytest

from idweave.llm.jobs import training_shards
from idweave.llm.shards import arrow_uri, read_sequences, shard_name
from tests.llm.support import (
    create_documents_df,
    load_reference_tokenizer,
    generate_text,
)
from tests.test_restarts import stopped_before_finishing


def test_resumed_job_reuses_completed_shards_and_writes_all_tokens(spark, tmp_path):
    rng, out_dir = random.Random(1), tmp_path / "out"
    texts = [generate_text(rng, 200) for _ in range(100)]
    create_documents_df(spark, enumerate(texts)).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_job(epoch=0):
        return training_shards(
            spark, str(tmp_path), str(out_dir), length=4, epoch=epoch
        )

    with stopped_before_finishing("from-00000001"):
        run_job()
    original_mtime = (out_dir / "shards" / shard_name(0)).stat().st_mtime_ns
    with pytest.raises(ValueError, match="another folder"):
        run_job(epoch=1)
    slots = [row.slot for row in run_job().orderBy("sequence_id").collect()]
    assert (out_dir / "shards" / shard_name(0)).stat().st_mtime_ns == original_mtime

    expected = [
        token
        for encoded in load_reference_tokenizer().encode_batch(texts)
        for token in [*encoded.ids, 1]
    ]
    ordered_sequences = np.array(list(read_sequences(str(out_dir / "shards"))))[slots]
    assert ordered_sequences.ravel().tolist() == expected + [0] * (-len(expected) % 4)


def test_arrow_uri_converts_hadoop_s3a_scheme_to_s3():
    uris = ["s3a://corpus/a:b", "hdfs://host:8020/shards", "/data/shards"]
    assert list(map(arrow_uri, uris)) == ["s3://corpus/a:b", *uris[1:]]
