import random

import pytest

from idweave.operators.components import connected_components
from idweave.operators.resolution import label_components
from idweave.runtime import create_small_table
from tests import brute_force


def grouped(edges_df):
    return {
        row.node: (row.group_id, row.group_size)
        for row in label_components(connected_components(edges_df)).collect()
    }


@pytest.mark.parametrize(
    ("node_type", "convert"), [("long", int), ("string", "é{}".format)]
)
def test_random_graph_with_duplicate_edges_self_loops_and_nulls(
    spark, tune, node_type, convert
):
    tune(edges_at_a_time=50)
    rng = random.Random(1)
    edges = [
        (convert(rng.randrange(-300, 300)), convert(rng.randrange(-300, 300)))
        for _ in range(350)
    ]
    degenerate_edges = edges[:20] + [
        (convert(1000), convert(1000)),
        (convert(1001), None),
    ]
    edges_df = create_small_table(
        spark, edges + degenerate_edges, f"x {node_type}, y {node_type}"
    ).repartition(7)

    edges = [(a, b) for a, b in edges if a != b]
    expected = brute_force.groups({node for edge in edges for node in edge}, edges)
    assert grouped(edges_df) == {
        node: (min(group), len(group)) for node, group in expected.items()
    }


@pytest.mark.parametrize("other_end", ["id + 1", "3000L"], ids=["chain", "star"])
def test_component_exceeding_per_task_edge_limit(spark, tune, configure, other_end):
    tune(edges_at_a_time=100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    edges_df = spark.range(3000).selectExpr("id", other_end).repartition(8)
    assert grouped(edges_df) == dict.fromkeys(range(3001), (0, 3001))


def test_no_edges(spark):
    assert grouped(spark.range(0).selectExpr("id", "id + 1")) == {}
