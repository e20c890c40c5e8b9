"""Resumable execution of corpus pipeline stages, with a row count logged for each stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeflume import scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

log = logging.getLogger(__name__)


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    dataset_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write each stage's output to ``<output_dir>/<number>_<name>`` and return the final output.

    Tables are published only once complete, so rerunning after a failure resumes from the first
    stage without output. Nothing in ``output_dir`` is overwritten: use a new directory for different
    documents or settings. Raises ``FileExistsError`` if a table is missing but a later one exists.

    A stage's scratch tables are deleted as soon as its output is written.
    """
    spark = docs.sparkSession
    paths = [
        f"{output_dir}/{number}_{name}" for number, (name, _) in enumerate(stages, 1)
    ]
    completed = [scratch.exists(spark, path) for path in paths]
    if completed != sorted(completed, reverse=True):
        missing_path = paths[completed.index(False)]
        raise FileExistsError(
            f"{missing_path} is missing, but a later stage's table is there"
        )

    for (name, stage), path, is_complete in zip(stages, paths, completed):
        if not is_complete:
            with scratch.step(spark):
                scratch.publish(stage(spark, docs, dataset_dir), path)
        docs = spark.read.parquet(path)
        log.info(
            "%s %s %d rows in %s",
            name,
            "had" if is_complete else "put",
            docs.count(),
            path,
        )
    return docs
