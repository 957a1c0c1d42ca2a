"""Lead status history, transitions and backlog, derived from the CRM change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import MICROS_PER_HOUR, SECONDS_PER_DAY, utc_date
from leadloom.functions.measures import zero_if_null, sum_where
from leadloom.functions.text import normalize
from leadloom.operators.reshape import forward_fill_days, union_by_name
from leadloom.operators.staging import stage
from leadloom.operators.timeline import Timeline
from leadloom.plans.cleaning import Dataset, is_deletion
from leadloom.sources.tables import read_table
from leadloom.storage.warehouse import Warehouse

DELETED = "(deleted)"
_MIN_CHANGE_ID = -(2**63)
_FLOWS = ("entered", "exited")


def _build_timeline(changes: DataFrame) -> Timeline:
    return Timeline(changes, "lead_id", "changed_at", "change_id")


def _get_state_transitions(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the changes that alter a lead's `state` (status or deleted flag), along with `state_before`."""
    state = F.struct(
        is_deletion().alias("deleted"),
        F.when(~is_deletion(), normalize("lead_status")).alias("status"),
    )
    events = changes.select(
        "lead_id", "changed_at", "change_id", state.alias("state")
    ).distinct()
    lagged_events = timeline.with_previous(events, "state_before", F.col("state"))
    return lagged_events.filter(~F.col("state").eqNullSafe(F.col("state_before")))


def _build_status_periods(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each transition into a status, with the next transition as `end` (null if the period is still open)."""
    transitions = _get_state_transitions(changes, timeline).drop("state_before")
    return timeline.with_next(
        transitions, "end", F.struct("changed_at", "state")
    ).filter(~F.col("state.deleted"))


def lead_status_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history. Updates that keep the status don't open a period; deletes close one."""
    timeline = _build_timeline(changes)
    return timeline.with_position(
        _build_status_periods(changes, timeline), "version"
    ).select(
        "lead_id",
        F.col("version").cast("int"),
        "state.status",
        F.col("changed_at").alias("valid_from"),
        F.col("end.changed_at").alias("valid_to"),
        F.col("end.changed_at").isNull().alias("is_current"),
    )


def lead_status_transitions(changes: DataFrame) -> DataFrame:
    """Compute each status transition's count, mean duration and share of all transitions from its source status."""
    to_status = F.when(F.col("end.state.deleted"), DELETED).otherwise(
        F.col("end.state.status")
    )
    hours = (
        F.unix_micros("end.changed_at") - F.unix_micros("changed_at")
    ) / MICROS_PER_HOUR
    return (
        _build_status_periods(changes, _build_timeline(changes))
        .filter(F.col("end").isNotNull())
        .groupBy(
            F.col("state.status").alias("from_status"), to_status.alias("to_status")
        )
        .agg(F.count("*").alias("moves"), F.avg(hours).alias("mean_hours"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")),
        )
    )


def _union_leads_with_changes(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the change feed with events derived from the lead sheet. Sheet events sort first on timestamp ties.

    Each lead on the sheet gets an initial event at the earlier of its creation date and its first record. Its status
    is open, unless a row with no update timestamp supplies one. A lead with no dates gets one null-timestamp event.
    """
    feed = changes.select(
        "lead_id", "changed_at", "change_id", "change_type", "lead_status"
    )
    created_at = F.timestamp_seconds(
        F.unix_date(F.min("lead_date")).cast("bigint") * SECONDS_PER_DAY
    )
    grouped = leads.filter(F.col("lead_id").isNotNull()).groupBy(
        "lead_id", F.col("lead_updated_at").alias("changed_at")
    )
    sheet = grouped.agg(
        F.max("lead_status").alias("lead_status"), created_at.alias("created_at")
    )
    sheet = stage(
        sheet.withColumns(
            {"change_id": F.lit(_MIN_CHANGE_ID + 1), "on_sheet": F.lit(True)}
        )
    )
    missing_ts = F.col("changed_at").isNull()
    initial_status = F.when(
        F.max(missing_ts), F.max(F.when(missing_ts, F.col("lead_status")))
    ).otherwise("open")
    initial_events = (
        union_by_name([sheet, feed])
        .groupBy("lead_id")
        .agg(
            F.min(F.least("created_at", "changed_at")).alias("changed_at"),
            F.lit(_MIN_CHANGE_ID).alias("change_id"),
            initial_status.alias("lead_status"),
            F.max("on_sheet").alias("on_sheet"),
        )
        .filter("on_sheet")
    )
    return (
        union_by_name([feed, initial_events, sheet.filter(~missing_ts)])
        .select(*feed.columns)
        .fillna("update", "change_type")
    )


def daily_lead_backlog(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Count leads per status at the end of each UTC day, from the status's first day to the last transition overall.

    The last day matches the current snapshot produced by merging the sheet and the feed. Undated leads count from the
    earliest day. The backlog is a running sum of entries minus exits, which avoids exploding periods into daily rows.
    """
    events = stage(_union_leads_with_changes(leads, changes))
    exploded_states = F.posexplode(F.array("state", "state_before")).alias("side", "of")
    transitions = _get_state_transitions(events, _build_timeline(events)).select(
        utc_date("changed_at").alias("day"), exploded_states
    )
    transitions = stage(
        transitions.groupBy("day", "side", "of.deleted", "of.status").count()
    )
    first_day, last_day = (
        transitions.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    backlog = F.sum(F.col("entered") - F.col("exited")).over(
        Window.partitionBy("status").orderBy("day")
    )
    daily_flows = (
        transitions.withColumn("day", F.coalesce("day", first_day))
        .filter(~F.col("deleted"))
        .groupBy("day", "status")
        .agg(
            *(
                zero_if_null(sum_where(F.col("side") == side, "count")).alias(name)
                for side, name in enumerate(_FLOWS)
            )
        )
    )
    return forward_fill_days(
        daily_flows.withColumn("leads", backlog), ["status"], last_day, zeroed=_FLOWS
    )


def run_lead_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each lead's status history as an SCD Type 2 table."""
    history = lead_status_history(read_table(spark, data_dir, "lead_changes"))
    return Warehouse(spark, output_dir).store("lead_status_history", history)


def run_lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean duration of lead status transitions."""
    return lead_status_transitions(read_table(spark, data_dir, "lead_changes"))


def run_daily_lead_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily number of leads in each status."""
    data = Dataset(spark, data_dir)
    return daily_lead_backlog(data.leads, data.raw("lead_changes"))
