"""Tests for key lookups on sorted layers and their read amplification."""

from datetime import date

import pytest

from idweave import runtime
from idweave.runtime import create_small_table
from idweave.sources.layers import LayeredTable
from tests.support import physical_plan, collect_task_metrics

KEYS = {
    "string": [
        "",
        "it's",
        "a\\",
        "é",
        "\uffff",
        "😀",
        "7_NA",
        "x' OR true --",
        *map(str, range(30)),
    ],
    "long": [-(2**63), 2**63 - 1, *range(-20, 20)],
    "date": [date(1900, 1, 1), *(date(1969 + year, 12, 31) for year in range(30))],
}


@pytest.mark.parametrize("kind", KEYS)
def test_pushdown_broadcast_and_shuffle_lookups_return_same_rows(
    spark, tmp_path, tune, monkeypatch, kind
):
    rows = [(key, n) for n in range(2) for key in [None, *KEYS[kind]]]
    source_df = create_small_table(spark, rows, f"key {kind}, n int")
    history = LayeredTable(str(tmp_path), source_df.schema, sorted_by="key")
    for batch_id in range(2):
        history.add(source_df.filter(f"n = {batch_id}"), batch_id)

    def check_lookup_and_get_plan(keys):
        result_df = history.read(
            spark, matching=create_small_table(spark, zip(keys * 2), f"key {kind}")
        )
        assert sorted(result_df.collect(), key=rows.index) == [
            row for row in rows if row[0] in keys
        ]
        return physical_plan(result_df)

    tune(bytes_per_lookup=1)
    assert not any(
        "Join" in check_lookup_and_get_plan(keys)
        for keys in ([None, *KEYS[kind][::2]], KEYS[kind][1::2], [])
    )
    tune(bytes_per_lookup=10**9)
    assert "BroadcastHashJoin" in check_lookup_and_get_plan([None, *KEYS[kind][::2]])
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    assert "SortMergeJoin" in check_lookup_and_get_plan(KEYS[kind][1::2])


def test_rows_read_for_scattered_keys_stay_bounded_as_history_grows_tenfold(
    spark, tmp_path, tune
):
    tune(bytes_per_lookup=1)
    read_counts = []
    for n_rows in (550_000, 5_500_000):
        source_df = spark.range(n_rows).selectExpr(
            "id AS row_id", "date_from_unix_date(int(id DIV 20)) AS dob"
        )
        history, matched_rows = (
            LayeredTable(f"{tmp_path}/{n_rows}", source_df.schema, sorted_by="dob"),
            [],
        )
        history.add(source_df, 0)
        keys_df = spark.range(0, n_rows, n_rows // 1100).selectExpr(
            "date_from_unix_date(int(id DIV 20)) AS dob"
        )
        read_counts.append(
            collect_task_metrics(
                spark,
                lambda: matched_rows.extend(
                    history.read(spark, matching=keys_df).collect()
                ),
            )["read"]
        )
        assert len(matched_rows) == 1100 * 20
    assert read_counts[1] < 1.2 * read_counts[0] and read_counts[1] < 1100 * 2 * 200


def test_compaction_skips_seed_layer_and_aggregates_counts(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    batches = [
        create_small_table(spark, [("a", 1), (f"b{n}", n)], "key string, n long")
        for n in range(6)
    ]
    table = LayeredTable(
        str(tmp_path),
        batches[0].schema,
        merged_layers=2,
        combine=sum_by_key,
        is_seeded=True,
    )
    for batch_id, batch_df in enumerate(batches):
        table.add(batch_df, batch_id)
    assert dict(table.read(spark).collect()) == {"a": 6} | {
        f"b{n}": n for n in range(6)
    }
    assert {
        int(path.split("/")[-3][-1]) for path in table.read(spark).inputFiles()
    } == {0, 4, 5}
