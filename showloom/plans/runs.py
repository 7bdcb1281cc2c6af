"""Job results, stage execution and run logging."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, desc, when

from showloom.session import create_summary_df
from showloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"

# A stage is `failed` if it completed but the data failed its checks, and `aborted` if it raised an exception.
RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
ABORTED = "aborted"

_LOG_SCHEMA = "job string, run_id string, stage string, status string, started_at timestamp, ended_at timestamp, error string"


@dataclass(frozen=True)
class JobResult:
    """The result of a completed job: its report and an optional failure message."""

    report: DataFrame
    failure: str | None = None

    @property
    def passed(self) -> bool:
        """Whether the job completed without a failure."""
        return self.failure is None


def run_stages(
    warehouse: Warehouse,
    job_name: str,
    stages: Mapping[str, Callable[[], object]],
    resume: bool = False,
) -> str | None:
    """Run the stages in order until one raises or returns a failed `JobResult`. Return the failure message, if any.

    A row is appended to `run_log` when each stage starts and ends, so the log shows how far a killed run got.
    With `resume`, the job's latest run continues after its last successful stage if it was interrupted.
    """
    unfinished_run = (
        _find_unfinished_run(warehouse, job_name, list(stages)) if resume else None
    )
    run_id, remaining_stages = unfinished_run or (uuid.uuid4().hex, list(stages))

    def append_run_log(*entries: tuple) -> None:
        for stage, status, _, _, error in entries:
            logger.info("Stage %s of %s: %s", stage, job_name, error or status)
        rows = [(job_name, run_id, *entry) for entry in entries]
        warehouse.append(RUN_LOG, create_summary_df(warehouse.spark, rows, _LOG_SCHEMA))

    pending_entries, failure = [], None
    for stage in remaining_stages:
        started_at = _now()
        append_run_log(*pending_entries, (stage, RUNNING, started_at, None, None))
        try:
            result = stages[stage]()
        except Exception as error:
            append_run_log(
                (stage, ABORTED, started_at, _now(), f"{type(error).__name__}: {error}")
            )
            raise
        failure = result.failure if isinstance(result, JobResult) else None
        pending_entries = [
            (stage, FAILED if failure else SUCCEEDED, started_at, _now(), failure)
        ]
        if failure:
            break
    append_run_log(*pending_entries)
    return failure


def _find_unfinished_run(
    warehouse: Warehouse, job_name: str, stages: list[str]
) -> tuple[str, list[str]] | None:
    """Return the ID and remaining stages of the job's latest run if it was interrupted, otherwise None."""
    if not warehouse.exists(RUN_LOG):
        return None
    status = col("status")
    runs = warehouse.read(RUN_LOG).where(col("job") == job_name).groupBy("run_id")
    progress_df = runs.agg(
        F.max("started_at").alias("last_active"),
        collect_set(when(status == SUCCEEDED, col("stage"))).alias("done"),
        bool_or(status == FAILED).alias("failed"),
    )
    latest_run = progress_df.orderBy(desc("last_active")).first()
    if latest_run is None or latest_run.failed or stages[-1] in latest_run.done:
        return None
    return latest_run.run_id, [
        stage for stage in stages if stage not in latest_run.done
    ]


def _now() -> datetime:
    return datetime.now(timezone.utc)
