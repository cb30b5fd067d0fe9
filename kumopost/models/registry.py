"""Versioned model storage. New versions are staged and then published, so readers never see a partial write."""

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from kumopost.sources.store import Versions


def save_model(spark: SparkSession, model: MLWritable, out_dir: str, name: str) -> None:
    """Save the model and publish it as the current version of `name`."""
    version_log = Versions(spark, f"{out_dir}/models/{name}")
    version_log.publish({"model": version_log.stage(model.save)})


def load_model(
    spark: SparkSession, model_class: type[MLReadable], out_dir: str, name: str
) -> MLReadable:
    """Load the latest model saved under `name`."""
    return model_class.load(
        Versions(spark, f"{out_dir}/models/{name}").current_path("model")
    )
