"""Versioned model storage."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.folders import Folder, output_folder
from chaintally.sources.snapshots import VersionedOutput, publish_table

logger = logging.getLogger(__name__)

_TOLERANCE, _MOST_ITERATIONS = 1e-5, 1000


def fit_to_convergence(stages: list, examples: DataFrame) -> PipelineModel:
    """Fit a pipeline that ends in a logistic regression, raising if it hits the iteration limit."""
    stages[-1].setMaxIter(_MOST_ITERATIONS).setTol(_TOLERANCE)
    model = Pipeline(stages=stages).fit(examples)
    if model.stages[-1].summary.totalIterations >= _MOST_ITERATIONS:
        raise RuntimeError(
            f"the regression didn't converge in {_MOST_ITERATIONS} iterations"
        )
    return model


def get_model_versions(
    spark: SparkSession, output_dir: str | None, name: str
) -> VersionedOutput:
    """Return a model's versioned output, located under ``<output>/models/<name>``."""
    return VersionedOutput(output_folder(spark, output_dir) / "models" / name)


def publish_with_report(draft: Folder, report: DataFrame) -> None:
    """Write and log a small report, and publish the draft."""
    for row in publish_table(report, draft, "report").collect():
        logger.info("%s: %s", draft.path, row.asDict())


def publish_pipeline(
    versions: VersionedOutput, model: PipelineModel, report: DataFrame
) -> None:
    """Publish a fitted Spark ML model and its report as the next version."""
    draft = versions.draft()
    model.write().overwrite().save((draft / "model").path)
    publish_with_report(draft, report)


def load_pipeline(versions: VersionedOutput) -> PipelineModel:
    """Load the current version of a fitted Spark ML model."""
    return PipelineModel.load((versions.published() / "model").path)
