"""Compare approximate statistics with exact counts."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from idweave.operators.blocking import Blocks
from idweave.operators.estimates import estimate_common_values, estimate_distinct_values
from idweave.operators.pair_sampling import sample_blocks_within_error
from idweave.plans import estimates, inputs_sql
from idweave.schema import LINK_FIELDS
from tests import brute_force
from tests.support import sql_rows


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def existing(data_dir):
    return sql_rows(inputs_sql.EXISTING_RECORDS, data_dir)


def test_field_frequencies(spark, data_dir, existing):
    records = existing + sql_rows(inputs_sql.NEW_RECORDS, data_dir)
    approx = {
        row.field_name: row
        for row in estimates.approx_field_frequencies(spark, data_dir).collect()
    }
    for name, count in zip(LINK_FIELDS, brute_force.distinct_counts(records)):
        assert approx[name].n_records == len(records)
        assert approx[name].n_distinct == pytest.approx(count, rel=0.05)
        assert approx[name].frequency == 1 / approx[name].n_distinct


def test_common_values(spark, data_dir, existing):
    values = (
        (name, record[name])
        for record in existing
        for name in estimates.IDENTIFYING_FIELDS
    )
    counts = Counter((name, str(value)) for name, value in values if value is not None)
    n = len(existing)
    approx = {
        row[:2]: row
        for row in estimates.approx_common_values(spark, data_dir).collect()
    }
    assert approx.keys() >= {key for key, count in counts.items() if count >= 0.002 * n}
    for key, row in approx.items():
        assert row.n_records == n and counts[key] >= 0.001 * n >= abs(
            row.n_estimate - counts[key]
        )


def test_weight_quantiles(spark, data_dir):
    weights_sql = f"""
        WITH a AS ({inputs_sql.NEW_RECORDS}), b AS (FROM ({inputs_sql.EXISTING_RECORDS}) WHERE neg_pid != '')
        SELECT round({inputs_sql.WEIGHT}, 6) AS weight
        FROM a JOIN b ON a.dob = b.dob, {inputs_sql.distinct_counts("(FROM a UNION ALL FROM b)")}"""
    weights = np.array([row["weight"] for row in sql_rows(weights_sql, data_dir)])
    approx = sorted(estimates.approx_weight_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in approx] == [
        (percent, len(weights)) for percent in (5, 25, 50, 75, 90, 95, 98, 99)
    ]
    for percent, _, weight in approx:
        assert weight in weights
        assert (
            np.mean(weights < weight) - 0.002
            <= percent / 100
            <= np.mean(weights <= weight) + 0.002
        )


def test_pattern_shares(spark, data_dir):
    patterns_sql = f"""
        WITH records AS MATERIALIZED (
            SELECT * REPLACE (row_number() OVER () AS row_id) FROM ({inputs_sql.EXISTING_RECORDS}))
        SELECT a.dob = DATE '1900-01-01' AS default_dob, {inputs_sql.PATTERN} AS pattern, count(*) AS n,
            (sum(count(*)) OVER (PARTITION BY default_dob))::BIGINT AS total
        FROM {inputs_sql.candidate_pairs_sql("records")} GROUP BY 1, 2"""
    exact = {
        (row["default_dob"], row["pattern"]): row
        for row in sql_rows(patterns_sql, data_dir)
    }
    approx = {
        row[:2]: row
        for row in estimates.approx_pattern_shares(spark, data_dir).collect()
    }
    assert (
        exact.keys()
        >= approx.keys()
        >= {key for key, row in exact.items() if row["n"] >= 0.005 * row["total"]}
    )
    for key, row in approx.items():
        assert row.set_pairs == exact[key]["total"]
        assert row.pair_share == pytest.approx(
            exact[key]["n"] / row.set_pairs, abs=0.005
        )


@pytest.mark.parametrize("n_sides", [1, 2])
def test_sampled_pairs_preserve_proportions_within_error_bound(spark, n_sides):
    records_df = spark.range(120_000).selectExpr(
        "id AS row_id", "date_from_unix_date(int(id % 3 = 0)) AS dob", "id < 40000 AS x"
    )
    blocks = Blocks(*[records_df] * n_sides)
    pairs_df = sample_blocks_within_error(blocks, blocks.count(), 0.005, seed=1).pairs()
    n_pairs, large_block_fraction, both_flagged_fraction = pairs_df.selectExpr(
        "count(*)", f"avg(int(dob_1 = '{date(1970, 1, 1)}'))", "avg(int(x_1 AND x_2))"
    ).first()
    assert n_pairs < 500_000
    assert (large_block_fraction, both_flagged_fraction) == pytest.approx(
        (4 / 5, 1 / 9), abs=0.005
    )


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 300 = 1 THEN 'common' ELSE string(id) END AS value"
    records_df = spark.range(600_000).selectExpr(value_expr)
    assert estimate_distinct_values(
        records_df, ["value"]
    ).first().n_distinct == pytest.approx(398_002, rel=0.05)
    (common_row,) = estimate_common_values(records_df, ["value"], 0.0015).collect()
    assert (
        common_row.field_value == "common"
        and common_row.n_estimate == pytest.approx(2000, abs=600)
    )
