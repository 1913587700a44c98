"""Versioned storage for fitted models, so a failed save leaves the previous version usable."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ledgerlight.progress import logged
from ledgerlight.storage import files

log = logging.getLogger(__name__)

_SAVED_FILE = "_SAVED"


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save the model as the next version in ``model_dir``."""
    path = f"{model_dir}/{max(_versions(spark, model_dir), default=0) + 1}"
    with logged(log, f"write the model to {path}"):
        model.save(path)
        files.create_text(spark, f"{path}/{_SAVED_FILE}", "")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest successfully saved model version."""
    for version in sorted(_versions(spark, model_dir), reverse=True):
        if files.exists(spark, f"{model_dir}/{version}/{_SAVED_FILE}"):
            return PipelineModel.load(f"{model_dir}/{version}")
    raise FileNotFoundError(f"No saved model in {model_dir}")


def _versions(spark: SparkSession, model_dir: str) -> list[int]:
    return [int(name) for name in files.names_in(spark, model_dir) if name.isdecimal()]
