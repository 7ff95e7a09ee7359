"""Jobs that train and save match models and use them to classify pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idweave.functions.comparators import containment
from idweave.operators.blocking import Blocks
from idweave.operators.classifier import DEFAULT_SEED, MatchModel, train
from idweave.operators.comparison import (
    BY_CONTAINMENT,
    BY_EDIT_SIMILARITY,
    Comparison,
    prepare_for_comparison,
)
from idweave.operators.labels import DECIDED, build_labelled_candidates, with_records
from idweave.operators.model_rule import ModelRule
from idweave.plans import inputs
from idweave.runtime import checkpoint, run_concurrently, new_scratch_path
from idweave.schema import NAME_FIELDS, PAIR_IDS
from idweave.sources import datasets
from idweave.sources.models import load_model, save_model
from idweave.sources.tables import read_table

FEATURES = BY_EDIT_SIMILARITY.score_columns
PREDICTION_COLUMNS = ("match_score", "prediction")
BY_NAMES = Comparison(NAME_FIELDS, {"subname": containment})


def load_lab_examples(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the match model's training examples: labelled pairs with their shared ``dob`` and ``FEATURES``."""
    compared = BY_EDIT_SIMILARITY.compare(
        inputs.load_labelled_lab_pairs(spark, data_dir)
    )
    return compared.selectExpr(
        *PAIR_IDS, "is_match", "dob_1 AS dob", *FEATURES, *extra_columns
    )


def load_prior_examples(
    spark: SparkSession, data_dir: str, pair_set: str, comparison: Comparison
) -> DataFrame:
    """Load a prior model's training examples: the labelled pairs in ``pair_set`` with their comparison scores."""
    pairs = (
        read_table(spark, data_dir, "prior_pairs")
        .filter(col("pair_set") == pair_set)
        .filter(DECIDED)
    )
    records = prepare_for_comparison(
        read_table(spark, data_dir, "prior_records"), fields=comparison.fields
    )
    compared = comparison.compare(with_records(pairs, records))
    return compared.select("pair_id", "is_match", "pattern", *comparison.score_columns)


def train_prior_link_model(spark: SparkSession, data_dir: str) -> MatchModel:
    """Retrain the prior link model, which compares full names by containment, on its original training pairs."""
    return train(
        load_prior_examples(spark, data_dir, "link", BY_CONTAINMENT),
        BY_CONTAINMENT.score_columns,
    )


def train_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the match model on all labelled pairs, then reload the saved model and score those pairs.

    Saves ``labelled_pairs`` and ``match_model``.
    """
    out_dir = out_dir or new_scratch_path(spark, "train")
    examples = datasets.save(
        load_lab_examples(spark, data_dir), f"{out_dir}/labelled_pairs"
    )
    save_model(spark, train(examples, FEATURES, seed), f"{out_dir}/match_model")
    scored = load_model(spark, f"{out_dir}/match_model").score(examples)
    return scored.select(*PAIR_IDS, "is_match", *PREDICTION_COLUMNS)


def classify_pairs(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the match model's prediction and the label, if any, for every candidate pair in the cleaned labs.

    Loads the model from ``model_path`` if given; otherwise trains one first.
    """
    examples = checkpoint(load_lab_examples(spark, data_dir))
    model = load_model(spark, model_path) if model_path else train(examples, FEATURES)
    labels = examples.select(*PAIR_IDS, "is_match")
    labs = inputs.load_comparable_labs(spark, data_dir)
    scored = build_labelled_candidates(
        labels, labs, ModelRule(model, BY_EDIT_SIMILARITY).classify
    )
    return scored.select(*PAIR_IDS, "pattern", "is_match", *PREDICTION_COLUMNS)


def classify_registry_links(
    labs: DataFrame, registry: DataFrame, model_path: str
) -> DataFrame:
    """Score every lab-to-registry candidate pair with a saved link model."""
    rule = ModelRule(load_model(labs.sparkSession, model_path), BY_CONTAINMENT)
    scored = rule.classify(Blocks(labs, registry))
    return scored.selectExpr(
        "row_id_1 AS lab_id", "row_id_2 AS case_pk", "pattern", *PREDICTION_COLUMNS
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the prior link model, save it as ``link_model``, and reload it to classify lab-to-registry pairs."""
    out_dir = out_dir or new_scratch_path(spark, "train")
    model_path = f"{out_dir}/link_model"
    _, registry = run_concurrently(
        spark,
        lambda: save_model(spark, train_prior_link_model(spark, data_dir), model_path),
        lambda: inputs.load_comparable_registry(spark, data_dir),
    )
    return classify_registry_links(
        inputs.load_comparable_labs(spark, data_dir), registry, model_path
    )


def train_names_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain the model that uses only name features, save it as ``names_model`` and score its training examples."""
    out_dir = out_dir or new_scratch_path(spark, "train")
    examples = checkpoint(load_prior_examples(spark, data_dir, "names", BY_NAMES))
    model = train(examples, BY_NAMES.score_columns, seed)
    save_model(spark, model, f"{out_dir}/names_model")
    return model.score(examples).selectExpr(
        "pair_id", "pattern AS name_pattern", "is_match", *PREDICTION_COLUMNS
    )


JOBS = (train_match_model, classify_pairs, score_with_saved_model, train_names_model)
