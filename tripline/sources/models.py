"""Versioned model storage. Each training run adds a numbered version and keeps the earlier ones."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tripline.sources.files import SharedPath


class ModelStore:
    """Stores the versions of one model under ``<root>/models/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.path = SharedPath(spark, f"{root}/models/{name}")

    def versions(self) -> list[int]:
        """Return the saved version numbers in ascending order."""
        return sorted(
            int(folder.partition("=")[2]) for folder in self.path.find("version=*")
        )

    def save(self, model: PipelineModel) -> int:
        """Atomically save the model as the next version and return its version number."""
        version = max(self.versions(), default=0) + 1
        staging_path = self.path / f"staging-{uuid.uuid4().hex}"
        model.save(str(staging_path))
        staging_path.rename(self.path / f"version={version}")
        return version

    def load(self) -> PipelineModel:
        """Load the latest version of the model."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No model has been saved in {self.path}")
        return PipelineModel.load(f"{self.path}/version={versions[-1]}")
