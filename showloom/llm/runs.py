"""Sequential stage execution with checkpoints, so an interrupted run can be resumed.

Each stage attempt writes to `<run dir>/<stage name>/<source>-<attempt>`, where `source` is the upstream attempt
id. Output is never overwritten, and rerunning a stage forces all downstream stages to rerun.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from showloom.llm.frames import write_table
from showloom.llm.tables import read_table
from showloom.sources.folders import escape_glob, glob_paths
from showloom.sources.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    run_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to `documents`. Each result is written as Parquet and read back by the next stage.

    Output goes to `run_dir`, which defaults to a new scratch directory. Stages already completed there for the
    same `data_dir` are skipped, so use a new `run_dir` after changing the input tables or a stage's settings.
    """
    run_dir = (run_dir or new_scratch_folder(spark, "pipeline")).rstrip("/")
    docs = read_table(spark, data_dir, "documents")
    attempt_id = uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex
    for name, stage in stages:
        prefix = f"{run_dir}/{name}/{attempt_id}-"
        if attempt_id := _find_successful_attempt(spark, prefix):
            logger.info(
                "Stage %s has finished before, in %s", name, prefix + attempt_id
            )
        else:
            attempt_id = uuid.uuid4().hex
            write_table(stage(spark, docs, data_dir), prefix + attempt_id)
            logger.info("Stage %s has written %s", name, prefix + attempt_id)
        docs = spark.read.parquet(escape_glob(prefix + attempt_id))
    return docs


def _find_successful_attempt(spark: SparkSession, prefix: str) -> str | None:
    markers = glob_paths(spark, f"{escape_glob(prefix)}*/_SUCCESS")
    return min(
        (marker.removesuffix("/_SUCCESS").rpartition("-")[2] for marker in markers),
        default=None,
    )
