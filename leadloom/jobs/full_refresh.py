"""Full refresh job that records its progress and can resume after a failure."""

from contextlib import suppress
from datetime import date
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.jobs.refresh import (
    ANCHOR_STEP,
    CAMPAIGN_REPORT_STEPS,
    CLEANING_STEPS,
    MAPPING_STEP,
    MONTHLY_FUNNEL_STEP,
    AuditCallback,
    Refresh,
    RefreshStep,
    build_monthly_report_steps,
)
from leadloom.operators.reshape import union_by_name
from leadloom.periods import AS_OF
from leadloom.session import run_concurrently
from leadloom.storage.warehouse import Warehouse


class RefreshAbortedError(Exception):
    """Raised by an audit callback to abort the refresh before a written table is published."""


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    refresh_id: str,
    audit: AuditCallback | None = None,
    at_once: int = 8,
) -> DataFrame:
    """Build all 17 tables and views, and return each one's row count and the run that built it.

    Completed steps are recorded in the warehouse under `refresh_id`. Rerunning with the same ID skips them;
    a new ID rebuilds everything. `audit(name, df)` is called on each table before it is published.
    """
    refresh = Refresh.of_folder(spark, data_dir, output_dir, audit)
    checkpoint_dir = refresh.warehouse.root / "_refreshes" / refresh_id
    runs_dir = checkpoint_dir / "runs"
    finished_dir = checkpoint_dir / "finished"
    run_params = {"data_dir": data_dir, "as_of": as_of.isoformat()}
    previous_runs = runs_dir.names()
    if previous_runs and runs_dir.read_json(previous_runs[0]) != run_params:
        raise ValueError(
            f"Refresh {refresh_id} was begun with other inputs: {runs_dir.read_json(previous_runs[0])}"
        )
    run_number = len(previous_runs) + 1
    runs_dir.write_json(f"{run_number:06d}.json", run_params)
    built_in_run = {
        name.removesuffix(".json"): finished_dir.read_json(name)["run"]
        for name in finished_dir.names()
    }

    def run_step(step: RefreshStep) -> None:
        if step.name in built_in_run and step.kind == "table":
            refresh.stored[step.name] = refresh.warehouse.read(step.name)
            return
        # Views are session-scoped, so recreate them even if a previous run completed them.
        refresh.build(step)
        if step.name not in built_in_run:
            finished_dir.write_json(f"{step.name}.json", {"run": run_number})
            built_in_run[step.name] = run_number

    stages = [
        CLEANING_STEPS,
        (MAPPING_STEP, ANCHOR_STEP),
        (*CAMPAIGN_REPORT_STEPS, *build_monthly_report_steps(as_of)),
        (MONTHLY_FUNNEL_STEP,),
    ]
    for stage in stages:
        run_concurrently(spark, [partial(run_step, step) for step in stage], at_once)
    summary = union_by_name(
        refresh.describe(
            step,
            F.lit(step.kind).alias("kind"),
            F.lit(built_in_run[step.name]).alias("built_in_run"),
        )
        for step in chain(*stages)
    )
    return summary.select("table_name", "kind", "built_in_run", "row_count")


def run_full_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    stop_in: str = "campaign_aging",
) -> DataFrame:
    """Simulate failure recovery: abort a full refresh with one table written but unpublished, then resume it."""

    def abort_on_target_table(name: str, _df: DataFrame) -> None:
        if name == stop_in:
            raise RefreshAbortedError(name)

    run_refresh = partial(
        full_refresh,
        spark,
        data_dir,
        Warehouse(spark, output_dir).root.path,
        as_of,
        uuid4().hex,
    )
    with suppress(RefreshAbortedError):
        run_refresh(audit=abort_on_target_table, at_once=1)
    return run_refresh()
