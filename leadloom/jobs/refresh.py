"""Fully rebuild the cleaned layer and the dashboards.

Sheets are parsed once into materialized cleaned tables that feed every report. Tables and views are built in
stages: each stage depends only on the output of earlier stages, and its steps run concurrently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.reshape import union_by_name
from leadloom.periods import AS_OF
from leadloom.plans import campaign, cleaning, conversion, monthly
from leadloom.session import run_concurrently
from leadloom.sources.csv_folder import rejected_csv_rows
from leadloom.sources.sheets import accepted_rows, rejected_lines
from leadloom.sources.tables import RAW_TABLES, find_csv_folder, read_table
from leadloom.storage.warehouse import Warehouse

_SHEETS = _SENDS, _LEADS, _INVOICES = (
    "clean_campaigns",
    "clean_leads",
    "clean_invoices",
)
_REVENUE_VALUE_EXPR = "if(metric = 'Revenue', total_value, null)"

AuditCallback = Callable[[str, DataFrame], None]


@dataclass(frozen=True)
class RefreshStep:
    """Definition of a table or view: its plan, its input names, and the expression summed as its control total."""

    name: str
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_figure: str = "revenue"
    kind: str = "table"

    def control_sum(self) -> Column:
        return F.sum(F.expr(self.control_figure).cast("double"))


CLEANING_STEPS = (
    RefreshStep(_LEADS, cleaning.clean_leads, ("leads_raw",), "null"),
    RefreshStep(_SENDS, cleaning.clean_campaigns, ("campaign_raw",), "cost"),
    RefreshStep(
        _INVOICES, cleaning.clean_invoices, ("invoice_raw",), "invoice_billing_amount"
    ),
)
MAPPING_STEP = RefreshStep(
    "invoice_campaign_map",
    campaign.invoice_campaign_map,
    (_SENDS, _INVOICES),
    "invoice_billing_amount",
)
ANCHOR_STEP = RefreshStep("campaign_anchor", campaign.campaign_anchor, _SHEETS)
CAMPAIGN_FUNNEL_STEP = RefreshStep(
    "campaign_funnel_long",
    campaign.campaign_funnel_long,
    (ANCHOR_STEP.name,),
    "value",
    "view",
)
MONTHLY_FUNNEL_STEP = RefreshStep(
    "monthly_funnel_long",
    monthly.monthly_funnel_long,
    ("monthly_channel_kpi",),
    "value",
    "view",
)
# View name -> (source table, SQL template).
FUNNEL_VIEWS = {
    CAMPAIGN_FUNNEL_STEP.name: (*CAMPAIGN_FUNNEL_STEP.inputs, campaign.FUNNEL_SQL),
    MONTHLY_FUNNEL_STEP.name: (*MONTHLY_FUNNEL_STEP.inputs, monthly.FUNNEL_SQL),
}
_CAMPAIGN_REPORT_INPUTS = (ANCHOR_STEP.name, _LEADS, _INVOICES)
CAMPAIGN_REPORT_STEPS = (
    RefreshStep("campaign_aging", campaign.campaign_aging, _CAMPAIGN_REPORT_INPUTS),
    RefreshStep("campaign_brand", campaign.campaign_brand, _CAMPAIGN_REPORT_INPUTS),
    RefreshStep(
        "conversion_curve",
        conversion.conversion_curve,
        _CAMPAIGN_REPORT_INPUTS,
        "conversions",
    ),
    RefreshStep(
        "current_vs_rolling_metrics",
        campaign.current_vs_rolling_metrics,
        (ANCHOR_STEP.name, _INVOICES),
        _REVENUE_VALUE_EXPR,
    ),
    CAMPAIGN_FUNNEL_STEP,
)


def build_monthly_report_steps(as_of: date) -> tuple[RefreshStep, ...]:
    """Return the six monthly report steps. Two of them exclude months before a lookback cutoff relative to `as_of`."""
    brand_plan = partial(monthly.monthly_brand_contribution, as_of=as_of)
    return (
        RefreshStep("monthly_channel_kpi", monthly.monthly_channel_kpi, _SHEETS),
        RefreshStep(
            "daily_send_funnel", monthly.daily_send_funnel, _SHEETS, "total_leads"
        ),
        RefreshStep("monthly_aging", monthly.monthly_aging, _SHEETS),
        RefreshStep(
            "monthly_campaign_quality",
            partial(monthly.monthly_campaign_quality, as_of=as_of),
            _SHEETS,
        ),
        RefreshStep("monthly_brand_contribution", brand_plan, (_LEADS, _INVOICES)),
        RefreshStep(
            "monthly_financial_summary",
            monthly.monthly_financial_summary,
            _SHEETS,
            _REVENUE_VALUE_EXPR,
        ),
    )


def build_dashboard_stages(as_of: date) -> list[Sequence[RefreshStep]]:
    """Return the stages that build all eleven reports and both views from the cleaned tables."""
    return [
        (ANCHOR_STEP, *build_monthly_report_steps(as_of)),
        (*CAMPAIGN_REPORT_STEPS, MONTHLY_FUNNEL_STEP),
    ]


class Refresh:
    """Runs refresh steps against a warehouse. `stored` holds the input tables and each step's output as read back."""

    def __init__(
        self,
        warehouse: Warehouse,
        given: Mapping[str, DataFrame],
        audit: AuditCallback | None = None,
    ):
        self.warehouse = warehouse
        self.stored = dict(given)
        self._audit = audit

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        audit: AuditCallback | None = None,
    ) -> "Refresh":
        """Create a refresh from the three raw tables in `data_dir`. Malformed CSV rows are quarantined."""
        warehouse = Warehouse(spark, output_dir)
        for tab, name in RAW_TABLES.items():
            if folder := find_csv_folder(spark, data_dir, name):
                warehouse.store(
                    f"{tab}_csv_rejects", rejected_csv_rows(spark, folder, tab)
                )
        return cls(
            warehouse,
            {name: read_table(spark, data_dir, name) for name in RAW_TABLES.values()},
            audit,
        )

    def build(self, step: RefreshStep) -> None:
        """Create or replace one table or view. Its inputs must already be in `stored`."""
        df = step.plan(*(self.stored[name] for name in step.inputs))
        if step.kind == "view":
            self.stored[step.name] = self.warehouse.publish_view(step.name, df)
        else:
            audit = self._audit and partial(self._audit, step.name)
            self.stored[step.name] = self.warehouse.table(step.name).replace(
                df, audit=audit
            )

    def build_waves(self, *stages: Sequence[RefreshStep]) -> None:
        for stage in stages:
            run_concurrently(
                self.warehouse.spark, [partial(self.build, step) for step in stage]
            )

    def describe(
        self, step: RefreshStep, *aggregates: Column, title: str | None = None
    ) -> DataFrame:
        """Return a one-row summary of a step's stored output: its name, row count and any extra aggregates."""
        name = F.lit(title or step.name).alias("table_name")
        return self.stored[step.name].select(
            name, F.count("*").alias("row_count"), *aggregates
        )

    def control_sums(self, *stages: Sequence[RefreshStep]) -> DataFrame:
        """Return the row count and control total of each step's stored output."""
        return union_by_name(
            self.describe(step, step.control_sum().alias("control_sum"))
            for step in chain(*stages)
        )


def refresh_source_layer(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the cleaned tables and the invoice mapping from sheet export lines, quarantining malformed lines."""
    refresh = Refresh(
        warehouse,
        {name: accepted_rows(lines, tab, keep=()) for tab, name in RAW_TABLES.items()},
    )
    reject_steps = [
        RefreshStep(f"{tab}_sheet_rejects", partial(rejected_lines, lines, tab), ())
        for tab in RAW_TABLES
    ]
    refresh.build_waves([*CLEANING_STEPS, *reject_steps], [MAPPING_STEP])
    titles = ("leads", "campaigns", "invoices", MAPPING_STEP.name)
    date_columns = ("lead_date", "sent_date_clean", "invoice_date", "invoice_date")
    keyed_count = F.count("utm_key").alias("keyed_rows")
    return union_by_name(
        refresh.describe(
            step,
            keyed_count,
            F.count(date_column).alias("dated_rows"),
            step.control_sum().alias("amount_total"),
            title=title,
        )
        for step, title, date_column in zip(
            (*CLEANING_STEPS, MAPPING_STEP), titles, date_columns
        )
    )


def refresh_dashboards(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Rebuild all dashboards from the cleaned tables already in the warehouse."""
    refresh = Refresh(warehouse, {name: warehouse.read(name) for name in _SHEETS})
    refresh.build_waves(*build_dashboard_stages(as_of))
    return refresh.control_sums(*build_dashboard_stages(as_of))


def attach_dashboards(warehouse: Warehouse) -> list[str]:
    """Register a warehouse's stored dashboards and funnel views for use in `spark.sql`, and return their names."""
    views: dict[str, DataFrame] = {}
    for step in chain(CLEANING_STEPS, [MAPPING_STEP], *build_dashboard_stages(AS_OF)):
        if step.kind == "table" and warehouse.table(step.name).exists():
            views[step.name] = warehouse.publish_view(
                step.name, warehouse.read(step.name)
            )
        elif step.kind == "view" and views.keys() >= set(step.inputs):
            views[step.name] = warehouse.publish_view(
                step.name, step.plan(*map(views.get, step.inputs))
            )
    return list(views)


def run_refresh_source_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three cleaned tables and the invoice mapping from sheet exports, and summarize the stored output."""
    return refresh_source_layer(
        read_table(spark, data_dir, "sheet_lines"), Warehouse(spark, output_dir)
    )


def run_refresh_campaign_dashboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five campaign reports and their funnel view, and summarize the stored output."""
    refresh = Refresh.of_folder(spark, data_dir, output_dir)
    refresh.build_waves(CLEANING_STEPS, [ANCHOR_STEP], CAMPAIGN_REPORT_STEPS)
    return refresh.control_sums([ANCHOR_STEP], CAMPAIGN_REPORT_STEPS)


def run_refresh_monthly_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the six monthly reports and their funnel view, and summarize the stored output."""
    refresh = Refresh.of_folder(spark, data_dir, output_dir)
    report_steps = build_monthly_report_steps(as_of)
    refresh.build_waves(CLEANING_STEPS, report_steps, [MONTHLY_FUNNEL_STEP])
    return refresh.control_sums(report_steps, [MONTHLY_FUNNEL_STEP])


def run_refresh_from_sheet_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the eleven reports and two views end to end from sheet exports, and summarize the stored output."""
    warehouse = Warehouse(spark, output_dir)
    refresh_source_layer(read_table(spark, data_dir, "sheet_lines"), warehouse)
    return refresh_dashboards(warehouse, as_of)
