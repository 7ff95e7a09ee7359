"""Jobs that evaluate the match model on held-out pairs and compare it with the prior model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from idweave.functions.comparators import containment
from idweave.operators.classifier import DEFAULT_SEED, MatchModel, train
from idweave.operators.comparison import EXACT
from idweave.operators.evaluation import (
    CONFUSION,
    SPLIT_CHANCES,
    confusion_counts,
    leave_one_out_errors,
    predict_out_of_fold,
    random_split,
    with_quality,
)
from idweave.operators.feeds import union_with_source
from idweave.operators.labels import label_counts
from idweave.plans import inputs
from idweave.plans.samples import split_by_label
from idweave.plans.training import FEATURES, train_prior_link_model, load_lab_examples
from idweave.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_small_table,
)
from idweave.schema import LINK_FIELDS, PAIR_IDS
from idweave.sources import datasets
from idweave.sources.models import save_model

MODELS = ("new", "old")
STAGES = ("cross_validation", "test", "validation")


def _load_examples_for_both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``load_lab_examples`` with ``subname`` containment, the only feature that differs in the prior model."""
    examples = load_lab_examples(spark, data_dir, "subname_1", "subname_2")
    containment_score = containment(col("subname_1"), col("subname_2"))
    return examples.withColumn("subname_contained", containment_score).drop(
        "subname_1", "subname_2"
    )


def _score_with_prior_model(model: MatchModel, examples: DataFrame) -> DataFrame:
    return model.score(examples.withColumn("cmp_subname", col("subname_contained")))


def kfold_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold prediction for every labelled pair.

    Saves ``fold_errors``: the error rate per fold, plus the mean in a row with a null ``fold_no``.
    """
    out_dir = out_dir or new_scratch_path(spark, "validate")
    predictions = predict_out_of_fold(
        checkpoint(load_lab_examples(spark, data_dir)), FEATURES, "dob", seed
    )
    predictions = checkpoint(
        predictions.select(*PAIR_IDS, "is_match", "fold_no", "prediction")
    )
    per_fold = predictions.groupBy("fold_no").agg(
        expr("avg(int(prediction != is_match)) AS error_rate")
    )
    datasets.save(
        per_fold.rollup("fold_no").agg(avg("error_rate").alias("error_rate")),
        f"{out_dir}/fold_errors",
    )
    return predictions


def leave_one_out_patterns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the leave-one-out error per comparison pattern, as a baseline for model evaluation.

    Saves the overall error across all labelled pairs as ``leave_one_out_error``.
    """
    out_dir = out_dir or new_scratch_path(spark, "validate")
    labelled = EXACT.compare(inputs.load_labelled_lab_pairs(spark, data_dir))
    errors = checkpoint(leave_one_out_errors(label_counts(labelled, "pattern")))
    overall = errors.selectExpr(
        "sum(n_match + n_nonmatch) AS n_pairs", "sum(fp + fn) AS n_errors"
    )
    datasets.save(
        overall.selectExpr("*", "n_errors / n_pairs AS error_rate"),
        f"{out_dir}/leave_one_out_error",
    )
    return errors


def validate_model(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on the training split and return confusion counts, precision, recall and F1 for all three splits."""
    examples = checkpoint(
        load_lab_examples(spark, data_dir).withColumn(
            "split_name", random_split(seed, "dob")
        )
    )
    model = train(examples.filter("split_name = 'train'"), FEATURES, seed)
    splits = create_small_table(
        spark, [(name,) for name in SPLIT_CHANCES], "split_name string"
    )
    totals = {
        "total_pairs": examples.selectExpr("count(*)").scalar(),
        "total_matches": examples.selectExpr("count_if(is_match = 1)").scalar(),
    }
    return with_quality(confusion_counts(model.score(examples), splits)).withColumns(
        totals
    )


def _save_model_comparison(held_out: DataFrame, out_dir: str) -> None:
    spark = held_out.sparkSession
    by_model = {
        model: held_out.selectExpr("is_match", f"{model}_prediction AS prediction")
        for model in MODELS
    }
    models = create_small_table(spark, [(model,) for model in MODELS], "model string")
    metrics = with_quality(
        confusion_counts(union_with_source(by_model, "model"), models)
    )
    agreement = held_out.groupBy("old_prediction", "new_prediction").agg(
        count("*").alias("n_pairs")
    )
    run_concurrently(
        spark,
        lambda: datasets.save(metrics, f"{out_dir}/model_quality"),
        lambda: datasets.save(agreement, f"{out_dir}/model_agreement"),
    )


def compare_old_new_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every labelled pair with the prior model and a new model trained on 80% of the pairs.

    For the held-out 20%, saves ``model_quality`` (metrics per model) and ``model_agreement`` (pair counts for
    each combination of the two predictions).
    """
    out_dir = out_dir or new_scratch_path(spark, "validate")

    def score_with_new_model() -> DataFrame:
        examples = split_by_label(
            checkpoint(_load_examples_for_both_models(spark, data_dir))
        )
        scored = train(examples.filter("split_name = 'train'"), FEATURES).score(
            examples
        )
        return scored.withColumnRenamed("prediction", "new_prediction").drop(
            "match_score"
        )

    scored, prior_model = run_concurrently(
        spark, score_with_new_model, lambda: train_prior_link_model(spark, data_dir)
    )
    scored = _score_with_prior_model(prior_model, scored).withColumnRenamed(
        "prediction", "old_prediction"
    )
    predictions = checkpoint(
        scored.select(
            *PAIR_IDS, "is_match", "split_name", "old_prediction", "new_prediction"
        )
    )
    _save_model_comparison(predictions.filter("split_name = 'validation'"), out_dir)
    return predictions


def compare_field_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link field's feature importance between the prior model and a newly trained model."""
    prior_model, new_model = run_concurrently(
        spark,
        lambda: train_prior_link_model(spark, data_dir),
        lambda: train(load_lab_examples(spark, data_dir), FEATURES),
    )
    rows = zip(LINK_FIELDS, prior_model.importances(), new_model.importances())
    importances = create_small_table(
        spark, rows, "field_name string, old_importance double, new_importance double"
    )
    return importances.selectExpr(
        "*", "new_importance - old_importance AS importance_change"
    )


def refresh_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full retraining pipeline: split, train, cross-validate, validate, and compare with the prior model.

    Saves ``labelled_pairs`` with their split, the new ``match_model``, the prior ``link_model`` and ``model_report``.
    Returns the report: confusion counts and F1 for both models on the same pairs at each stage.
    """
    out_dir = out_dir or new_scratch_path(spark, "refresh")
    examples = _load_examples_for_both_models(spark, data_dir).withColumn(
        "split_name", random_split(seed, "dob")
    )
    examples = datasets.save(examples, f"{out_dir}/labelled_pairs")
    train_df = examples.filter("split_name = 'train'")

    def save_and_return(model: MatchModel, name: str) -> MatchModel:
        save_model(spark, model, f"{out_dir}/{name}")
        return model

    new_model, prior_model, out_of_fold = run_concurrently(
        spark,
        lambda: save_and_return(train(train_df, FEATURES, seed), "match_model"),
        lambda: save_and_return(train_prior_link_model(spark, data_dir), "link_model"),
        lambda: predict_out_of_fold(train_df, FEATURES, "dob", seed).drop("fold_no"),
    )
    by_model = {
        "new": out_of_fold.unionByName(
            new_model.score(examples.filter("split_name != 'train'"))
        ),
        "old": _score_with_prior_model(prior_model, examples),
    }
    stage = expr("IF(split_name = 'train', 'cross_validation', split_name)")
    groups = create_small_table(
        spark,
        [(model, name) for model in MODELS for name in STAGES],
        "model string, stage string",
    )
    metrics = with_quality(
        confusion_counts(
            union_with_source(by_model, "model").withColumn("stage", stage), groups
        )
    )
    report = metrics.selectExpr(
        "model", "stage", "tp + fp + fn + tn AS n_pairs", *CONFUSION, "f1"
    )
    return datasets.save(report, f"{out_dir}/model_report")


JOBS = (
    kfold_validation,
    leave_one_out_patterns,
    validate_model,
    compare_old_new_models,
    compare_field_importance,
    refresh_match_model,
)
