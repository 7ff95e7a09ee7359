"""Tests that batches over the broadcast limit are linked in full without collecting their records to the driver."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from idweave import runtime
from idweave.operators.blocking import Blocks
from idweave.operators.copies import RecordSet
from idweave.operators.matching import WeightRule
from idweave.operators.probing import BroadcastBlocks, _estimate_size_bytes
from idweave.operators.weights import AgreementRates
from idweave.plans import daily, inputs, linkage, weekly
from idweave.schema import LINK_FIELDS
from idweave.streaming import linking
from tests.expected_sql import EXPECTED
from tests.support import assert_same_rows, sql_rows
from tests.test_daily_runs import expected_runs
from tests.test_restarts import link_weeks_in_python


@pytest.fixture
def sent_records(monkeypatch):
    """Lower the broadcast limit so that a few dozen records exceed it.

    Return a callable listing the broadcast DataFrames that contained full records.
    """
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 20_000)
    monkeypatch.setattr(F, "broadcast", broadcast_spy := Mock(wraps=broadcast))
    return lambda: [
        call.args[0]
        for call in broadcast_spy.call_args_list
        if "subname_1" in call.args[0].columns
    ]


def feed_bytes(spark, data_dir):
    return _estimate_size_bytes(
        RecordSet.of(inputs.load_new_records(spark, data_dir)).checkpointed().records
    )


def record_bytes(sent):
    return _estimate_size_bytes(
        sent.select([f"{name}_1" for name in ("member", *LINK_FIELDS)])
    )


def test_large_merge_is_not_broadcast_in_chunks(spark, odd_dir, sent_records):
    job = linkage.merge_into_existing
    assert_same_rows(job(spark, odd_dir), sql_rows(EXPECTED[job], odd_dir))
    assert not sent_records()


def test_digest_prefilter_prunes_non_matches_and_keeps_all_matches(spark):
    """The synthetic records share no field values other than their ten birth dates."""
    field_exprs = (
        f"upper(conv(xxhash64(id, '{name}'), 10, 36)) AS {name}"
        for name in LINK_FIELDS[1:]
    )
    stored_df = spark.range(2000).selectExpr(
        "id AS row_id", "DATE '1980-01-01' + int(id % 10) AS dob", *field_exprs
    )
    batch_df = stored_df.filter("row_id < 50")
    rule = WeightRule(AgreementRates.assumed(dict.fromkeys(LINK_FIELDS, 10**6)))
    filtered_blocks = BroadcastBlocks(batch_df, stored_df).screened(rule.fine_screen())
    assert 50 <= filtered_blocks.right.count() < 70
    assert_same_rows(
        rule.matches(filtered_blocks), rule.matches(Blocks(batch_df, stored_df))
    )


def test_stream_does_not_broadcast_records_of_large_batches(
    spark, odd_dir, sent_records
):
    job = linking.stream_link_to_existing
    assert_same_rows(job(spark, odd_dir), sql_rows(EXPECTED[job], odd_dir))
    assert not sent_records()


def test_daily_backlog_is_not_broadcast_in_chunks(spark, odd_dir, sent_records):
    assert_same_rows(
        daily.daily_linkage_runs(spark, odd_dir, n_days=1), expected_runs(odd_dir, 1)
    )
    assert not sent_records()


def test_large_weekly_batch_records_are_not_broadcast(spark, odd_dir, sent_records):
    first_week = date(2021, 8, 2)
    expected = [
        row for row in link_weeks_in_python(odd_dir) if row["week_start"] == first_week
    ]
    assert_same_rows(
        weekly.link_weekly_batches(spark, odd_dir, until=first_week), expected
    )
    assert not sent_records()


def test_stream_batches_share_broadcast_budget(
    spark, odd_dir, sent_records, monkeypatch
):
    job = linking.stream_link_to_existing
    monkeypatch.setattr(
        runtime, "BROADCAST_LIMIT_BYTES", limit_bytes := feed_bytes(spark, odd_dir) // 2
    )
    assert_same_rows(job(spark, odd_dir), sql_rows(EXPECTED[job], odd_dir))
    assert 0 < sum(map(record_bytes, sent_records())) <= limit_bytes


def test_weekly_backlog_batches_share_broadcast_budget(
    spark, odd_dir, sent_records, monkeypatch
):
    monkeypatch.setattr(
        runtime, "BROADCAST_LIMIT_BYTES", limit_bytes := feed_bytes(spark, odd_dir) // 2
    )
    assert_same_rows(
        weekly.link_weekly_batches(spark, odd_dir), list(link_weeks_in_python(odd_dir))
    )
    assert 0 < sum(map(record_bytes, sent_records())) <= limit_bytes
