"""Tests for job execution: physical plans, hot keys, shared directories and the CLI."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from idweave import cli, runtime
from idweave.operators.blocking import Blocks
from idweave.operators.lookup import lookup
from idweave.operators.matching import WeightRule
from idweave.plans import cleaning, inputs, pairing, people, weighting
from idweave.schema import LINK_FIELDS
from idweave.sources import datasets
from tests.support import physical_plan


@pytest.mark.parametrize(
    "job",
    [*cleaning.JOBS, *pairing.JOBS, weighting.fs_weights, people.link_labs_to_registry],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, odd_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        physical_plan(job(spark, odd_dir)),
    )


def test_feed_preparation_avoids_shuffle_and_pushes_down_filters(spark, odd_dir):
    plan = physical_plan(inputs.load_existing_records(spark, odd_dir))
    assert "Exchange" not in plan
    assert "Not(StringStartsWith(neg_pid,N))" in plan


def test_names_are_standardized_once_per_row_across_rules(spark, odd_dir):
    assert (
        physical_plan(inputs.load_new_records(spark, odd_dir).select("row_id")).count(
            "translate("
        )
        == 2
    )


def test_unused_link_fields_are_pruned_from_scan(spark, odd_dir):
    plan = physical_plan(inputs.load_existing_records(spark, odd_dir).select("dob"))
    assert "struct<neg_pid:string,patient_date_of_birth:string>" in plan


def test_standardizer_reads_only_required_columns(spark, odd_dir):
    assert "struct<obx_id:bigint,msh_id:bigint,ssn:string>" in physical_plan(
        cleaning.standardize_ssns(spark, odd_dir)
    )


@pytest.mark.parametrize("worth_tiling", [100, 10**6])
@pytest.mark.parametrize(
    "keys",
    [[("dob",)], list(pairing.BLOCKING_KEYS.values())],
    ids=["one key", "four keys"],
)
def test_pairing_shuffles_each_side_once(spark, odd_dir, tune, worth_tiling, keys):
    tune(worth_tiling=worth_tiling)
    plan = physical_plan(
        Blocks(inputs.load_comparable_labs(spark, odd_dir), keys=keys).pairs()
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_generated_code_stays_under_jit_method_size_limit(spark, odd_dir, configure):
    configure({"spark.sql.adaptive.enabled": False})
    labs_df = inputs.load_comparable_labs(spark, odd_dir)
    narrowed_blocks = Blocks(labs_df).narrowed(
        [(name, "sex") for name in LINK_FIELDS[1:]]
    )
    dfs = [
        inputs.load_new_records(spark, odd_dir),
        inputs.load_existing_records(spark, odd_dir),
        inputs.load_registry_records(spark, odd_dir),
        pairing.lab_pairs_edit_similarity(spark, odd_dir),
        WeightRule.from_records(labs_df)
        .matches(narrowed_blocks)
        .select("row_id_1", "row_id_2", "score"),
    ]
    for df in dfs:
        with redirect_stdout(io.StringIO()) as code:
            df.explain("codegen")
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue())))
            < 8000
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_salts_hot_key_and_matches_plain_join(spark, tune, configure, how):
    tune(rows_per_task=100)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(0, 9000, 1, 30).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(skewed_df, lookup_df, ["key"], how)
    assert sorted(joined_df.collect(), key=str) == sorted(
        skewed_df.join(lookup_df, "key", how).collect(), key=str
    )
    partition_ids = {
        row.task
        for row in joined_df.select("key", spark_partition_id().alias("task")).collect()
        if row.key == 0
    }
    assert len(partition_ids) >= 5


def test_lookup_salts_hot_key_from_single_input_partition(spark, tune, configure):
    tune(rows_per_task=100)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(9000).selectExpr("id", "id % 2 AS key").repartition("key")
    joined_df = lookup(skewed_df, spark.range(2).toDF("key"), ["key"]).select(
        "key", spark_partition_id().alias("task")
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 5


def test_table_over_size_limit_is_not_broadcast(spark):
    df, lookup_df = spark.range(10), spark.range(5)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(runtime.broadcast_if_small(lookup_df, 5), "id")
    )
    assert "SortMergeJoin" in physical_plan(
        df.join(runtime.broadcast_if_small(lookup_df, 10**9), "id")
    )


def mock_session(master, checkpoint_dir):
    """A stand-in for a session with this master and this ``spark.checkpoint.dir``."""
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_requires_shared_dir_on_cluster():
    assert runtime.new_scratch_path(
        mock_session("yarn", "hdfs:///shared/"), "link"
    ).startswith("hdfs:///shared/idweave/link-")
    assert Path(runtime.get_shared_dir(mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session("yarn", None))


def test_cli_passes_options_and_saves_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "link_labs_to_registry",
            odd_dir,
            "--out-dir",
            str(tmp_path),
            "--threshold",
            "50",
        ],
        spark,
    )
    assert (
        50
        <= datasets.load(spark, f"{tmp_path}/result").agg(F.min("weight")).first()[0]
        < 55
    )


def test_later_as_of_date_accepts_later_birth_dates(spark, odd_dir, tmp_path):
    cli.main(
        [
            "prepare_existing_labs",
            odd_dir,
            "--out-dir",
            str(tmp_path),
            "--as-of",
            "2021-12-31",
        ],
        spark,
    )
    assert (
        datasets.load(spark, f"{tmp_path}/result")
        .selectExpr("string(max(dob))")
        .first()[0]
        == "2021-09-01"
    )


def test_cli_prints_result_without_out_dir(spark, odd_dir, capsys):
    cli.main(["standardize_sex", odd_dir], spark)
    assert "|obx_id|msh_id|" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
