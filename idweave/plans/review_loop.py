"""Jobs that import completed review sheets and train match models on their labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from idweave.operators import labels
from idweave.operators.classifier import DEFAULT_SEED, train
from idweave.operators.comparison import BY_CONTAINMENT
from idweave.plans import inputs
from idweave.plans.review import lab_review_set
from idweave.plans.training import FEATURES, PREDICTION_COLUMNS
from idweave.runtime import new_scratch_path
from idweave.schema import PAIR_IDS, PAIR_KEY_COLUMNS, SIDE_BY_SIDE_FIELDS, schema_of
from idweave.sources import datasets, review_sheets
from idweave.sources.models import load_model, save_model
from idweave.sources.tables import read_table

_LAB_SHEET_SCHEMA = schema_of(
    *PAIR_IDS, *SIDE_BY_SIDE_FIELDS, "differing_fields", "is_match"
)


def import_sheets(lines: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Save valid review sheet lines to ``verdicts`` and invalid ones, with their raw text, to ``quarantine``."""
    parsed = review_sheets.read_verdicts(lines, records)
    is_valid = col("outcome").isin("decided", "undecided")
    parsed = parsed.withColumn("line_text", when(~is_valid, col("line_text")))
    target_table = when(is_valid, "verdicts").otherwise("quarantine")
    return datasets.save_tables(parsed, target_table, f"{out_dir}/sheet_lines").drop(
        "line_text"
    )


def import_review_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import completed review sheets, returning one row per line with its review decision or rejection reason.

    Saves the ``verdicts`` and ``quarantine`` tables of the ``sheet_lines`` dataset.
    """
    lines = read_table(spark, data_dir, "review_sheet_lines")
    return import_sheets(
        lines,
        inputs.load_comparable_feeds(spark, data_dir),
        out_dir or new_scratch_path(spark, "review"),
    )


def train_combined_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the combined lab and registry match model on the completed sheets and score the labelled pairs.

    Saves ``sheet_lines``, ``labelled_pairs`` and ``combined_model``. Full names are compared by containment.
    """
    out_dir = out_dir or new_scratch_path(spark, "train")
    records = inputs.load_comparable_feeds(spark, data_dir)
    features = BY_CONTAINMENT.score_columns
    reviews = import_sheets(
        read_table(spark, data_dir, "review_sheet_lines"), records, out_dir
    )
    record_id_exprs = (
        f"struct(feed{side} AS feed, id{side} AS id) AS id{side}" for side in (1, 2)
    )
    pairs = labels.with_records(
        review_sheets.latest_labels(reviews).selectExpr(*record_id_exprs, "is_match"),
        records,
    )
    compared_pairs = labels.flatten_pair_ids(BY_CONTAINMENT.compare(pairs)).select(
        *PAIR_KEY_COLUMNS, "pattern", "is_match", *features
    )

    examples = datasets.save(compared_pairs, f"{out_dir}/labelled_pairs")
    save_model(spark, train(examples, features, seed), f"{out_dir}/combined_model")
    return (
        load_model(spark, f"{out_dir}/combined_model").score(examples).drop(*features)
    )


def train_from_sheets(
    spark: SparkSession,
    out_dir: str,
    completed_sheets_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the ``review_set`` that ``lab_review_set`` saved in ``out_dir``, using its completed sheets.

    Labels are read only from the files in ``completed_sheets_dir``. Saves ``sheet_lines``, ``labelled_review_set`` and
    ``match_model``, and returns every pair in the set, labelled or not, with the model's prediction.
    """
    review_set = datasets.load(spark, f"{out_dir}/review_set").drop("is_match")
    record_dobs = review_set.selectExpr(
        "explode(array(id1, id2)) AS id", "dob_1 AS dob"
    ).distinct()
    records = record_dobs.selectExpr(
        f"struct('{review_sheets.DEFAULT_FEED}' AS feed, id) AS row_id", "dob"
    )
    lines = review_sheets.read_sheet_lines(
        spark, completed_sheets_dir, datetime.now(UTC)
    )
    pair_labels = review_sheets.latest_labels(
        import_sheets(lines, records, out_dir)
    ).select(*PAIR_IDS, "is_match")

    labelled_set = datasets.save(
        review_set.join(pair_labels, list(PAIR_IDS), "left"),
        f"{out_dir}/labelled_review_set",
    )
    model = train(labelled_set.filter(labels.DECIDED), FEATURES, seed)
    save_model(spark, model, f"{out_dir}/match_model")
    return model.score(labelled_set).select(
        "pattern", "pick", "pattern_pairs", *PAIR_IDS, "is_match", *PREDICTION_COLUMNS
    )


def review_set_to_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the review loop end to end: sample pairs, export review sheets, import the labels and train.

    The sheets are populated from the recorded reviews and saved as ``returned_sheet``. Pairs without a review
    decision remain unlabelled.
    """
    out_dir = out_dir or new_scratch_path(spark, "review")
    lab_review_set(spark, data_dir, out_dir, seed)
    exported_sheet = datasets.load_csv(
        spark, f"{out_dir}/review_sheet", _LAB_SHEET_SCHEMA
    )
    pair_labels = labels.resolve_labels(read_table(spark, data_dir, "pair_reviews"))
    completed_sheet = (
        exported_sheet.drop("is_match")
        .join(pair_labels, list(PAIR_IDS), "left")
        .select(exported_sheet.columns)
    )
    datasets.save_csv(completed_sheet, f"{out_dir}/returned_sheet")
    return train_from_sheets(
        spark,
        out_dir,
        datasets.current_version(spark, f"{out_dir}/returned_sheet"),
        seed,
    )


JOBS = (import_review_sheets, train_combined_model, review_set_to_model)
