"""Incremental store for groups that only grow and merge. A batch reads affected groups and writes changed rows.

The same rows are stored in two tables. One is sorted by record, to look up the group of a matched record. The other is
sorted by group, to list the members of a group that is merged into another. The ID of a merged group is never reused,
so the second table can be append-only: the rows under an active group ID are exactly that group's members.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from idweave.operators.components import connected_components
from idweave.operators.lookup import lookup
from idweave.operators.resolution import label_components
from idweave.runtime import checkpoint, run_concurrently
from idweave.sources.layers import LayeredTable


@dataclass(frozen=True)
class GroupStore:
    """Maps each ``row_id``, of ``id_type``, to its ``group_id``: the smallest ``row_id`` in its connected component."""

    path: str
    id_type: DataType

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current group of every record."""
        return self._by_record.read(spark)

    def add(self, new_records: DataFrame, edges: DataFrame, batch_id: int) -> None:
        """Add records with a new ``row_id``, and edges (``a``, ``b``) between any new or existing records.

        Batch IDs are consecutive from 0, and a retried batch replaces its earlier attempt. For a group that keeps
        its ID, however large, only records with an edge are read and only new members are written.
        """
        spark = new_records.sparkSession
        new_ids = new_records.select("row_id")
        # Reduce the edges to components first, so that only one row per record is stored however dense the graph is.
        components = connected_components(edges.select("a", "b"))
        matched_ids = checkpoint(
            components.selectExpr("node AS row_id").join(new_ids, "row_id", "left_anti")
        )
        existing = checkpoint(
            self._by_record.read(spark, batch_id, matching=matched_ids)
        )
        labels = label_components(
            connected_components(components.union(existing).hint("rebalance", "node"))
        )
        id_mapping = checkpoint(
            labels.filter("node != group_id").selectExpr(
                "node AS group_id", "group_id AS merged_id"
            )
        )

        merges = checkpoint(
            id_mapping.join(existing.select("group_id").distinct(), "group_id")
        )
        reassigned = lookup(
            checkpoint(self._by_group.entries(spark, batch_id, matching=merges)),
            merges,
            ["group_id"],
        )
        inserts = new_ids.selectExpr("row_id", "row_id AS group_id").join(
            id_mapping, "group_id", "left"
        )
        upserts = inserts.unionByName(reassigned).selectExpr(
            "row_id", "coalesce(merged_id, group_id) AS group_id"
        )
        upserts = checkpoint(upserts)
        run_concurrently(
            spark,
            *(
                partial(table.add, upserts, batch_id)
                for table in (self._by_record, self._by_group)
            ),
        )

    @cached_property
    def _schema(self) -> StructType:
        return StructType().add("row_id", self.id_type).add("group_id", self.id_type)

    @cached_property
    def _by_record(self) -> LayeredTable:
        return LayeredTable(
            f"{self.path}/person_groups", self._schema, ["row_id"], sorted_by="row_id"
        )

    @cached_property
    def _by_group(self) -> LayeredTable:
        return LayeredTable(
            f"{self.path}/group_members", self._schema, sorted_by="group_id"
        )
