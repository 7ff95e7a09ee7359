"""Tuning parameters that control how pair generation is partitioned and when optimizations apply."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.idweave."


@dataclass(frozen=True)
class Tuning:
    """Performance settings, each configurable per session, e.g. ``spark.idweave.pairs_per_task``.

    They affect only the execution strategy, never the result.
    """

    pairs_per_task: int = 20_000_000
    rows_per_task: int = 500_000
    max_tasks: int = 1_000_000

    # Pair count above which a block is split into tiles, and the minimum number of records per tile side.
    worth_tiling: int = 1_000_000
    smallest_tile: int = 256

    # Up to this many pairs per record, generating the pairs is cheaper than pruning them.
    affordable: int = 100

    # Above this many pairs per record, a block counts as skewed and is pruned instead of compared exhaustively.
    crowded_above: int = 500

    # Pruning takes several Spark jobs, so it only pays off if the skewed blocks contain more pairs than this.
    worth_narrowing: int = 100_000_000

    # Above this many pairs, model scores are precomputed into a lookup table.
    worth_tabulating: int = 2_000_000

    # Above this many pairs per record, expensive scores are reused across records with the same text.
    worth_bundling: int = 20

    # Number of edges a task holds in memory while computing connected components.
    edges_at_a_time: int = 1_000_000

    # Approximate cost of one key lookup in sorted files, expressed in bytes scanned.
    bytes_per_lookup: int = 16_000

    # A birth date with more stored records than this is indexed by more selective keys.
    worth_indexing: int = 200_000

    # Maximum number of labels attached to a record during pair generation.
    labels_per_record: int = 256

    # Above this many pairs per record, a model's pairs are prefiltered on digests before their text is read.
    worth_screening: int = 20

    @classmethod
    def of(cls, spark: SparkSession) -> "Tuning":
        """Read the settings from the session config, using the defaults for any that are unset."""
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + field.name, str(field.default)))
                for field in fields(cls)
            )
        )
