"""Carry stored person ids over to rebuilt groups so that as few results as possible change id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, regexp_extract, struct

from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

# Prefix for ids generated in a rebuild. Must differ from the prefix that excludes a stored result from linkage.
REBUILT_PERSON_LETTER = "R"


def carry_over_ids(results: DataFrame) -> DataFrame:
    """Add ``kept_pid`` and ``outcome`` to a table with one (``group_id``, ``old_pid``) row per result.

    Each old id is a candidate for the group with the most results under that id. Each group retains its most frequent
    candidate, or null if it has none, so no two groups share an id. Both steps break ties by the lowest id.
    The outcome is ``kept`` if the retained id is the result's old id, ``moved`` if it differs, and ``fresh`` if null.
    """
    results = checkpoint(results)
    id_ranks = results.groupBy("group_id", "old_pid").agg((-count("*")).alias("rank"))
    candidates = (
        id_ranks.groupBy("old_pid")
        .agg(F.min(struct("rank", "group_id")).alias("to"))
        .select("old_pid", "to.*")
    )
    retained_ids = candidates.groupBy("group_id").agg(
        F.min(struct("rank", "old_pid"))["old_pid"].alias("kept_pid")
    )
    outcome = "CASE WHEN kept_pid IS NULL THEN 'fresh' WHEN kept_pid = old_pid THEN 'kept' ELSE 'moved' END AS outcome"
    return lookup(results, retained_ids, ["group_id"], "left").selectExpr(
        *results.columns, "kept_pid", outcome
    )


def find_unused_prefix(stored: DataFrame) -> str:
    """Repeat ``REBUILT_PERSON_LETTER`` to form a prefix that no stored ``neg_pid`` has, so new ids cannot collide."""
    max_length = stored.agg(
        F.max(length(regexp_extract("neg_pid", f"^{REBUILT_PERSON_LETTER}*", 0)))
    ).first()[0]
    return REBUILT_PERSON_LETTER * ((max_length or 0) + 1)
