"""Register the dashboards in the Spark catalog, so any session or reporting tool that shares it can query them."""

from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.dates import month_start
from leadloom.jobs.refresh import (
    CLEANING_STEPS,
    FUNNEL_VIEWS,
    MAPPING_STEP,
    Refresh,
    build_dashboard_stages,
)
from leadloom.operators.reshape import union_by_name
from leadloom.periods import AS_OF, today
from leadloom.storage.warehouse import Table, Warehouse

# Stored tables do not preserve row order, so these dashboards are sorted on read.
DISPLAY_ORDER = {
    "conversion_curve": ("master_campaign_name", "conversion_days"),
    "monthly_financial_summary": ("month", "channel", "metric_order"),
}
_REPORTS_WITH_LOOKBACK = ("monthly_campaign_quality", "monthly_brand_contribution")


def publish_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    database: str,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the 15 tables and both funnel views, and register them in a database of the session's catalog.

    `as_of` defaults to today's UTC date. The catalog is updated only after every table is built, so a failed build
    leaves the previous dashboards in place. Returns a summary of each table and view as read from a new session.
    """
    as_of = as_of or today()
    refresh, (reports, downstream_reports) = Refresh.of_folder(
        spark, data_dir, output_dir
    ), build_dashboard_stages(as_of)
    stages = [
        [step for step in stage if step.kind == "table"]
        for stage in (CLEANING_STEPS, (MAPPING_STEP, *reports), downstream_reports)
    ]
    refresh.build_waves(*stages)
    database_location = _quote_literal(
        (refresh.warehouse.root / "_database").qualified_path
    )
    spark.sql(
        f"create database if not exists {_quote_identifier(database)} location {database_location}"
    )
    tables = [step.name for stage in stages for step in stage]
    for name in tables:
        _register_external_table(
            refresh.warehouse.table(name), _quote_identifier(database, name)
        )
    for name, (report, sql_template) in FUNNEL_VIEWS.items():
        query = sql_template.format(report=_quote_identifier(database, report))
        spark.sql(
            f"create or replace view {_quote_identifier(database, name)} as {query}"
        )
    return spark.createDataFrame(
        _describe_published_tables(
            spark.newSession(), database, [*tables, *FUNNEL_VIEWS], as_of
        )
    )


def sort_for_display(name: str, df: DataFrame) -> DataFrame:
    """Sort a dashboard by its display order, if one is defined, with nulls first."""
    return df.orderBy(*DISPLAY_ORDER[name]) if name in DISPLAY_ORDER else df


def show_dashboard(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a published dashboard in its display order."""
    return sort_for_display(name, spark.table(_quote_identifier(database, name)))


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _register_external_table(table: Table, name: str) -> None:
    """Point a catalog entry at a table's current location. It is external, so the catalog never deletes the files."""
    spark = table.spark
    schema = table.read().schema
    location = _quote_literal(table.location())
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is a view or owns its files, so it wasn't published by this job"
            )
        if (
            spark.sql(f"describe {name}").select("col_name", "data_type").collect()
            == table.read().dtypes
        ):
            spark.sql(f"alter table {name} set location {location}")
            return
        spark.sql(f"drop table {name}")
    spark.sql(
        f"create table {name} ({schema.toDDL()}) using parquet location {location}"
    )


def _describe_published_tables(
    spark: SparkSession, database: str, names: list[str], as_of: date
) -> pa.Table:
    def describe_table(name: str) -> DataFrame:
        is_view = (
            spark.catalog.getTable(_quote_identifier(database, name)).tableType
            == "VIEW"
        )
        return spark.table(_quote_identifier(database, name)).select(
            F.lit(as_of).alias("as_of"),
            F.lit(name).alias("table_name"),
            F.lit("view" if is_view else "table").alias("kind"),
            F.count("*").alias("row_count"),
            (
                F.min("month")
                if name in _REPORTS_WITH_LOOKBACK
                else F.lit(None).cast("date")
            ).alias("first_month"),
        )

    return union_by_name(map(describe_table, names)).toArrow()


def run_publish_dashboard_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "dashboard_rehearsal",
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the dashboards as of the previous month end and then as of the given date, and summarize both runs."""
    publish = partial(
        publish_dashboards,
        spark,
        data_dir,
        Warehouse(spark, output_dir).root.path,
        database,
    )
    return publish(month_start(as_of) - timedelta(days=1)).union(publish(as_of))
