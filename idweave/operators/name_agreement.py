"""Compare four name-matching methods: exact, substring, edit similarity and phonetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from idweave.operators.blocking import Blocks
from idweave.operators.copies import profile_blocks, record_pair_count
from idweave.operators.text_joins import (
    meets_similarity_sql,
    near_pairs,
    find_substring_pairs,
)
from idweave.runtime import checkpoint

# At most one edit per five characters.
NEAR_SIMILARITY = 0.8

PHONETIC_KEY = ("firstname_sdx", "lastname_sdx")

NAME_FLAGS = {
    "identical": "subname_1 = subname_2",
    "contained": "contains(subname_1, subname_2) OR contains(subname_2, subname_1)",
    "near": meets_similarity_sql("subname", NEAR_SIMILARITY),
    "sounds_alike": " AND ".join(f"{field}_1 = {field}_2" for field in PHONETIC_KEY),
}


def with_name_flags(pairs: DataFrame) -> DataFrame:
    """Add the ``NAME_FLAGS`` columns. A flag is false if any of its inputs is null."""
    return pairs.selectExpr(
        "*",
        *(
            f"coalesce({condition}, false) AS {flag}"
            for flag, condition in NAME_FLAGS.items()
        ),
    )


def count_name_flags(blocks: Blocks) -> DataFrame:
    """Count the pairs within one table for each combination of flags, as ``n_pairs``.

    Oversized blocks only generate pairs with at least one flag set. The rest are counted by subtracting from the total.
    """
    if not blocks.is_crowded:
        return _count(blocks.pairs(), lit(1))

    regular, oversized = blocks.split_crowded()
    profiles = profile_blocks(oversized, ["subname", *PHONETIC_KEY])
    n_pairs = record_pair_count(profiles)
    flagged = checkpoint(
        _count(
            profiles.narrowed([PHONETIC_KEY, ("subname",)]).pairs(with_self=True),
            n_pairs,
        )
        .union(
            _count(find_substring_pairs(profiles, "subname"), n_pairs).filter(
                "NOT sounds_alike"
            )
        )
        .union(
            _count(near_pairs(profiles, "subname", NEAR_SIMILARITY), n_pairs).filter(
                "NOT (sounds_alike OR contained)"
            )
        )
    )
    unflagged = flagged.selectExpr(
        *["false"] * len(NAME_FLAGS),
        f"{oversized.count()}L - coalesce(sum(n_pairs), 0)",
    )
    counts = _count(regular.pairs(), lit(1)).union(flagged).union(unflagged)
    return (
        counts.groupBy(*NAME_FLAGS)
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .filter("n_pairs > 0")
    )


def _count(pairs: DataFrame, n_pairs: Column) -> DataFrame:
    return (
        with_name_flags(pairs).groupBy(*NAME_FLAGS).agg(F.sum(n_pairs).alias("n_pairs"))
    )
