"""Match model persistence. Each save creates a new dataset version, so earlier models are never overwritten."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from idweave.operators.classifier import MatchModel
from idweave.sources import datasets, files


def save_model(spark: SparkSession, model: MatchModel, path: str) -> None:
    """Save the random forest in Spark ML's native format, along with its feature order."""
    metadata = {"features": model.features, "trained": model.forest is not None}
    with datasets.new_version(spark, path) as folder:
        files.write_json(spark, f"{folder}/model.json", metadata)
        if model.forest is not None:
            model.forest.save(f"{folder}/forest")


def load_model(spark: SparkSession, path: str) -> MatchModel:
    """Load the latest model saved at ``path``. No training data is read."""
    folder = datasets.current_version(spark, path)
    metadata = files.read_json(spark, f"{folder}/model.json")
    forest = (
        RandomForestClassificationModel.load(f"{folder}/forest")
        if metadata["trained"]
        else None
    )
    return MatchModel(tuple(metadata["features"]), forest)
