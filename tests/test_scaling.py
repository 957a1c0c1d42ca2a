"""Test report scalability: column pruning, predicate pushdown, no Python UDFs and no quadratic work per key."""

import re
from datetime import date
from itertools import chain

import pytest
from pyspark.sql import functions as F

from leadloom.analytics.attribution import multi_touch_attribution
from leadloom.jobs.refresh import (
    ANCHOR_STEP,
    CLEANING_STEPS,
    MAPPING_STEP,
    Refresh,
    build_dashboard_stages,
    build_monthly_report_steps,
)
from leadloom.periods import AS_OF
from leadloom.plans.campaign import aging_groups, campaigns
from leadloom.plans.cleaning import (
    Dataset,
    clean_campaigns,
    clean_invoices,
    clean_leads,
    clean_messages,
)
from leadloom.plans.conversion import conversion_curve
from leadloom.plans.monthly import monthly_brand_contribution
from leadloom.sources.schemas import TABLES
from tests.support import make_input_dataframe, explain_plan

ROWS = 200_000


@pytest.fixture(scope="module")
def stored(large_spark, tiny_dir):
    refresh = Refresh.of_folder(large_spark, tiny_dir, None)
    refresh.build_waves(
        CLEANING_STEPS, [ANCHOR_STEP, build_monthly_report_steps(AS_OF)[0]]
    )
    return refresh.stored


@pytest.mark.parametrize(
    "step",
    [MAPPING_STEP, *chain(*build_dashboard_stages(AS_OF))],
    ids=lambda step: step.name,
)
def test_report_plans_prune_columns_and_avoid_expensive_operators(stored, step):
    plan = explain_plan(step.plan(*(stored[name] for name in step.inputs)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert not re.search("ReadSchema: .*(remarks|lead_email|lead_created_at)", plan)
    # Only the monthly send aggregates are broadcast without a size check.
    assert ("Broadcast" in plan) == (
        step.name in ("monthly_channel_kpi", "monthly_financial_summary")
    )


def test_reporting_window_filter_is_pushed_down(stored):
    plan = explain_plan(
        monthly_brand_contribution(
            stored["clean_leads"], stored["clean_invoices"], AS_OF
        )
    )
    assert "GreaterThanOrEqual(lead_date,2025-03-01)" in plan
    assert "GreaterThanOrEqual(invoice_date,2025-03-01)" in plan


def test_aging_broadcasts_campaigns_and_conversion_curve_parses_leads_once(
    spark, tiny_dir
):
    dataset = Dataset(spark, tiny_dir)
    inputs = campaigns(dataset.sends), dataset.leads, dataset.invoices
    assert "BroadcastHashJoin Inner BuildRight" in explain_plan(aging_groups(*inputs))
    assert "leads_raw" not in explain_plan(conversion_curve(*inputs))


def make_large_table(spark, table: str, **cells):
    columns = (
        F.lit(cells.get(field.name)).cast(field.dataType).alias(field.name)
        for field in TABLES[table]
    )
    return spark.range(ROWS).select(*columns)


def test_conversion_curve_scales_to_forty_billion_pairs_per_campaign(large_spark):
    row_id = F.col("id")
    invoice_date = date(2025, 6, 1)
    lead_date = F.date_sub(F.lit(invoice_date), (row_id % 300 + 1).cast("int"))
    sale = {"invoice_number": row_id, "date_of_invoice": invoice_date}
    curve = conversion_curve(
        campaigns(clean_campaigns(make_input_dataframe(large_spark, "campaign_raw"))),
        clean_leads(
            make_large_table(
                large_spark,
                "leads_raw",
                final_utm_campaign="hot",
                lead_created_at=lead_date,
            )
        ),
        clean_invoices(
            make_large_table(
                large_spark, "invoice_raw", final_utm_campaign="hot", **sale
            )
        ),
    )
    assert dict(
        curve.select("conversion_days", "conversions").collect()
    ) == dict.fromkeys(range(1, 301), ROWS)


def test_attribution_scales_to_forty_billion_touches_per_phone(large_spark):
    fake_phone = "+9990000000001"
    sent_at = F.timestamp_seconds(F.col("id"))
    message = {"message_id": F.col("id"), "sent_at": sent_at, "read_at": sent_at}
    purchase = {"date_of_invoice": "1970-01-20", "invoice_billing_amount": "2"}
    attribution = multi_touch_attribution(
        clean_invoices(
            make_large_table(
                large_spark, "invoice_raw", lead_phone=fake_phone, **purchase
            )
        ),
        clean_messages(
            make_large_table(
                large_spark, "message_log", recipient_phone=fake_phone, **message
            )
        ),
    )
    assert attribution.collect() == [(None, ROWS**2, *[pytest.approx(2 * ROWS)] * 4)]
