"""Resolution of clerical review decisions into one label per pair."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from idweave.operators.blocking import (
    BIRTH_DATE_KEY,
    Blocks,
    Key,
    shares_key,
    with_side_suffix,
)
from idweave.operators.comparison import missing_to_null
from idweave.operators.lookup import lookup
from idweave.runtime import broadcast_if_small, checkpoint
from idweave.schema import LINK_FIELDS, PAIR_IDS, SIDE_BY_SIDE_FIELDS
from idweave.tuning import Tuning

DECIDED = "is_match IN (0, 1)"


def normalize_pair_order(reviews: DataFrame) -> DataFrame:
    """Reorder each review's ids so that ``id1 <= id2``."""
    return reviews.withColumns({"id1": least(*PAIR_IDS), "id2": greatest(*PAIR_IDS)})


def latest_decision() -> Column:
    """Return an aggregate for the latest decided review: a struct of ``reviewed_at``, ``review_id``, ``is_match``."""
    return expr(f"max(IF({DECIDED}, struct(reviewed_at, review_id, is_match), NULL))")


def resolve_labels(reviews: DataFrame) -> DataFrame:
    """Return the current ``is_match`` and ``review_id`` per reviewed pair, with ``n_reviews`` and ``conflicting``.

    An undecided review never overwrites a label.
    """
    per_pair = (
        normalize_pair_order(reviews)
        .filter("id1 != id2")
        .groupBy(*PAIR_IDS)
        .agg(
            latest_decision().alias("latest"),
            count("*").alias("n_reviews"),
            expr("any(is_match <=> 0) AND any(is_match <=> 1) AS conflicting"),
        )
    )
    return per_pair.select(
        *PAIR_IDS, "latest.is_match", "latest.review_id", "n_reviews", "conflicting"
    )


def with_records(pairs: DataFrame, records: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``id1`` and ``id2`` to the records' ``row_id``, suffixing the record columns with ``_1`` and ``_2``.

    The records are scanned once, and only those referenced by a pair are shuffled. Hot keys are salted.
    """
    pairs = checkpoint(pairs)
    counts = (
        pairs.selectExpr("explode(array(id1, id2)) AS row_id")
        .groupBy("row_id")
        .agg(count("*").alias("_uses"))
    )
    n_referenced, max_references = counts.agg(count("*"), F.max("_uses")).first()
    referenced = checkpoint(
        records.join(broadcast_if_small(counts, n_referenced), "row_id")
    )
    is_skewed = (max_references or 0) > Tuning.of(pairs.sparkSession).rows_per_task

    joined = pairs
    for side in (1, 2):
        key = [f"id{side}"]
        side_df = with_side_suffix(referenced, side).withColumn(
            f"id{side}", col(f"row_id_{side}")
        )
        joined = (
            lookup(joined, side_df, key, how, counted_in=f"_uses_{side}")
            if is_skewed
            else joined.join(side_df, key, how)
        )
    return joined.select(
        *pairs.columns,
        *with_side_suffix(records, 1).columns,
        *with_side_suffix(records, 2).columns,
    )


def build_labelled_candidates(
    labels: DataFrame, records: DataFrame, build_pairs: Callable[[Blocks], DataFrame]
) -> DataFrame:
    """Apply ``build_pairs`` to the records' blocks and add ``id1``, ``id2`` and the label columns (null if unlabelled).

    ``labels`` has one row per pair, smaller id first. Labels are attached to records before pairing to avoid shuffling
    the much larger set of pairs. Only the pairs of records with too many labels to attach fall back to a join.
    """
    labels = labels.select(
        *PAIR_IDS, struct(*labels.drop(*PAIR_IDS).columns).alias("_label")
    )
    is_hot = col("count") > Tuning.of(records.sparkSession).labels_per_record
    hot_ids = checkpoint(
        labels.groupBy("id1")
        .count()
        .filter(is_hot)
        .selectExpr("id1", "true AS _is_busy")
    )
    n_hot_ids = hot_ids.count()
    inline_labels = labels.join(
        broadcast_if_small(hot_ids, n_hot_ids), "id1", "left_anti"
    )
    label_arrays = inline_labels.groupBy("id1").agg(
        collect_list(struct("id2", "_label")).alias("own")
    )
    record_labels = label_arrays.selectExpr(
        "id1", "own.id2 AS _partners", "own._label AS _labels"
    )
    record_labels = record_labels.unionByName(
        hot_ids, allowMissingColumns=True
    ).withColumnRenamed("id1", "row_id")

    pairs = build_pairs(
        Blocks(checkpoint(records.join(record_labels.hint("merge"), "row_id", "left")))
    )
    pairs = pairs.selectExpr("*", "row_id_1 AS id1", "row_id_2 AS id2")
    pair_label = expr("get(_labels_1, int(array_position(_partners_1, id2)) - 1)")
    labelled = pairs.filter("_is_busy_1 IS NULL").withColumn("_label", pair_label)
    if n_hot_ids:
        labelled = labelled.unionByName(
            pairs.filter("_is_busy_1").join(
                labels.hint("merge"), list(PAIR_IDS), "left"
            )
        )
    temp_columns = (
        f"{name}_{side}"
        for name in record_labels.drop("row_id").columns
        for side in (1, 2)
    )
    return labelled.select("*", "_label.*").drop("_label", *temp_columns)


def flatten_pair_ids(pairs: DataFrame) -> DataFrame:
    """Flatten the (feed, id) structs ``id1`` and ``id2`` into ``PAIR_KEY_COLUMNS``."""
    return pairs.withColumns(
        {
            f"{part}{side}": col(f"id{side}.{part}")
            for side in (1, 2)
            for part in ("feed", "id")
        }
    )


def labelled_pairs(
    records: DataFrame, reviews: DataFrame, block_key: Key = BIRTH_DATE_KEY
) -> DataFrame:
    """Return the labelled candidate pairs, joined to both of their records.

    Pairs are derived from the reviews, so the much larger set of unlabelled candidates is never generated.
    """
    labels = resolve_labels(reviews.filter(DECIDED)).select(*PAIR_IDS, "is_match")
    return with_records(labels, records).filter(shares_key(block_key))


def label_counts(labelled: DataFrame, *group_by: str) -> DataFrame:
    """Count matches (``n_match``) and non-matches (``n_nonmatch``) per group."""
    return labelled.groupBy(*group_by).agg(
        expr("count_if(is_match = 1) AS n_match"),
        expr("count_if(is_match = 0) AS n_nonmatch"),
    )


def with_label_counts(
    groups: DataFrame, labelled: DataFrame, *group_by: str
) -> DataFrame:
    """Add ``label_counts`` to a table that has one row per group of pairs."""
    return groups.join(
        label_counts(labelled, *group_by), list(group_by), "left"
    ).fillna(0, ["n_match", "n_nonmatch"])


def audit_reviews(
    reviews: DataFrame, records: DataFrame, block_key: Key = BIRTH_DATE_KEY
) -> DataFrame:
    """Add a ``status`` to each review indicating whether it is current, superseded or unusable."""
    current_labels = resolve_labels(reviews).selectExpr(
        *PAIR_IDS, "review_id AS current_id", "is_match AS label"
    )
    labelled_reviews = lookup(
        normalize_pair_order(reviews), current_labels, PAIR_IDS, "left"
    )
    enriched_reviews = with_records(
        labelled_reviews, records.select("row_id", *block_key), "left"
    )
    status = (
        when(expr("id1 = id2"), "self_pair")
        .when(expr("row_id_1 IS NULL OR row_id_2 IS NULL"), "unknown_record")
        .when(~shares_key(block_key), "not_candidate")
        .when(expr(f"({DECIDED}) IS NOT TRUE"), "undecided")
        .when(expr("review_id = current_id"), "current")
        .when(expr("is_match = label"), "confirmed")
        .otherwise("overruled")
    )
    return enriched_reviews.select(*reviews.columns, status.alias("status"))


def differing_fields() -> Column:
    """Return the comma-separated names of the link fields that are present in both records but differ."""
    field_structs = ", ".join(
        f"struct('{name}' AS name, string({name}_1) AS a, string({name}_2) AS b)"
        for name in LINK_FIELDS
    )
    differs = f"{missing_to_null('field.a', 'string')} != {missing_to_null('field.b', 'string')}"
    return expr(
        f"array_join(filter(array({field_structs}), field -> {differs}).name, ',') AS differing_fields"
    )


def side_by_side(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pairs with both records' link fields side by side, followed by ``differing_fields``."""
    return with_records(pairs, records).select(
        *pairs.columns, *SIDE_BY_SIDE_FIELDS, differing_fields()
    )


def with_empty_status(review_sheet: DataFrame) -> DataFrame:
    """Add a null ``is_match`` column to be filled in during clerical review."""
    return review_sheet.withColumn("is_match", lit(None).cast("int"))
