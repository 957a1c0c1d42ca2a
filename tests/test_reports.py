"""Test dashboard edge cases using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from leadloom.analytics.economics import campaign_payback
from leadloom.plans import campaign, monthly
from leadloom.plans.cleaning import clean_campaigns, clean_invoices, clean_leads
from leadloom.plans.conversion import conversion_curve
from leadloom.plans.heatmap import run_send_time_heatmap
from tests.support import (
    MARCH_10,
    rows_by_key,
    make_input_dataframe,
    lead,
    line,
    rows,
    send,
)


@pytest.fixture
def sheets(spark):
    return lambda sends, leads, lines: (
        clean_campaigns(make_input_dataframe(spark, "campaign_raw", *sends)),
        clean_leads(make_input_dataframe(spark, "leads_raw", *leads)),
        clean_invoices(make_input_dataframe(spark, "invoice_raw", *lines)),
    )


def test_anchor_concatenates_invoice_number_and_model_and_never_matches_null_keys(
    sheets,
):
    lines = [
        line("a", "A1", 10, model="2"),
        line("a", "A", 20, model="12"),
        line("a", "B", 30, model=None),
    ]
    report = campaign.campaign_anchor(
        *sheets(
            [send("A ", spend="5"), send("a", spend="15"), send(None, spend="0")],
            [lead("a", 1), lead(" A", 1, "junk"), lead(None, 2)],
            [*lines, line(None, "C", 99)],
        )
    )
    assert rows(report, "utm_key", "lead", "sale", "revenue", "roas") == [
        (None, 0, 0, 0, None),
        ("a", 1, 1, 60, 3),
    ]


def test_aging_duplicates_metrics_for_keys_with_same_start_date_and_keeps_inactive_campaigns(
    sheets,
):
    sends, leads, invoices = sheets(
        [send("a"), send("b", channel="RCS"), send("idle", master_campaign_name="Z")],
        [lead("a", 1), lead("b", 2)],
        [line("a", "A", 10), line("b", "B", 20)],
    )
    report = campaign.campaign_aging(campaign.campaigns(sends), leads, invoices)
    assert rows(report, "aging_bucket", "channel", "lead", "revenue") == [
        ("D0-D1", "Email", 1, 10),
        ("D0-D1", "Email", 1, 20),
        ("D0-D1", "RCS", 1, 10),
        ("D0-D1", "RCS", 1, 20),
        ("D90+", "Email", 0, 0),
    ]
    assert campaign.control_totals(report).collect() == [(4, 4, 60)]


def test_conversion_curve_deduplicates_sales_per_lag_across_dates_and_keys(sheets):
    sends, leads, invoices = sheets(
        [send("a"), send("b")],
        [
            lead("a", 1),
            lead("a", 2, "2025-03-11"),
            lead("a", 3, "2025-04-01"),
            lead("b", 4),
        ],
        [
            line("a", "A", 1, "2025-03-13"),
            line("a", "A", 1, "2025-03-14"),
            line("b", "A", 1, "2025-03-13"),
        ],
    )
    report = conversion_curve(campaign.campaigns(sends), leads, invoices)
    expected = [(1, 1, 0.25), (2, 1, 0.5), (3, 1, 0.75), (4, 1, 1.0)]
    assert (
        rows(report, "conversion_days", "conversions", "cumulative_conversion_pct")
        == expected
    )


def test_current_metrics_include_sales_before_send_date(sheets):
    lines = [
        line("a", "A", 40, "2024-01-01"),
        line("a", "B", 60, "2025-03-31"),
        line("a", "C", -10, "2025-04-01"),
    ]
    sends, leads, invoices = sheets(
        [send("a", spend="50")], [lead("a", 1)], [*lines, line("a", "D", 7, "junk")]
    )
    anchor = campaign.campaign_anchor(sends, leads, invoices)
    metrics = rows_by_key(
        campaign.current_vs_rolling_metrics(anchor, invoices), "metric"
    )
    values = {name: list(row.values())[-4:] for name, row in metrics.items()}
    assert values["Revenue"] == [100, -10, -10, 90]
    assert values["ROAS"] == [2, None, None, 1.8]
    assert values["Rolling L2S"] == [None, 1, None, 3]
    assert values["CPS"] == [25, None, None, 25]


def test_net_zero_revenue_and_break_even_tolerate_floating_point_error(sheets):
    refunded_lines = [
        line("a", "B", amount, "2025-04-01") for amount in (0.1, 0.2, -0.3)
    ]
    send_rows = [send("a", spend="0.1"), send("a", spend="0.2")]
    sends, leads, invoices = sheets(
        send_rows, [], [line("a", "A", 0.3), *refunded_lines]
    )
    metrics = campaign.current_vs_rolling_metrics(
        campaign.campaign_anchor(sends, leads, invoices), invoices
    )
    assert rows_by_key(metrics, "metric")["Revenue"]["rolling_value"] is None
    assert campaign_payback(sends, invoices).first().payback_date == MARCH_10


@pytest.mark.parametrize(
    "amounts",
    [(100.10, 200.20, -300.30), (1234567890.10, 2765432110.20, -4000000000.30)],
)
def test_roas_is_null_when_costs_net_to_zero_at_any_magnitude(sheets, amounts):
    refunded_lines = [
        line("a", f"B{amount}", amount, "2025-04-01") for amount in amounts
    ]
    send_rows = [send("a", spend=str(amount)) for amount in amounts]
    sends, leads, invoices = sheets(
        send_rows, [], [line("a", "A", 0.01), *refunded_lines]
    )
    anchor = campaign.campaign_anchor(sends, leads, invoices)
    assert rows(anchor, "cost", "roas", "revenue") == [
        (0, None, pytest.approx(0.01, abs=1e-5))
    ]
    assert rows(
        monthly.monthly_channel_kpi(sends, leads, invoices), "revenue", "roas"
    ) == [(0, None), (0.01, None)]
    assert (
        rows_by_key(campaign.current_vs_rolling_metrics(anchor, invoices), "metric")[
            "Revenue"
        ]["rolling_value"]
        is None
    )


def test_funnel_counts_lead_for_each_campaign_send_date(sheets):
    send_dates = [date(2025, 2, 1), date(2025, 3, 20), date(2025, 4, 1)]
    sends = [
        *(send("a", day) for day in send_dates),
        send("a", date(2025, 3, 1), sent=0),
    ]
    report = monthly.daily_send_funnel(*sheets(sends, [lead("a", 1)], []))
    assert rows(report, "sent_date", "current_leads", "rolling_leads") == list(
        zip(send_dates, (0, 1, 0), (1, 0, 0))
    )


def test_total_cost_is_allocated_to_channels_by_revenue(sheets):
    lines = [
        line("a", "A", 300),
        line("a", "B", 100, marketing_source="rcs"),
        line("a", "C", 5, "junk"),
    ]
    sends = [send("a", spend="60"), send("b", channel="SMS", spend="20")]
    costs = monthly.monthly_financial_summary(*sheets(sends, [], lines)).filter(
        "metric = 'Cost'"
    )
    march = date(2025, 3, 1)
    expected = [(None, "Email", None), (march, "Email", 60), (march, "RCS", 20)]
    assert rows(costs, "month", "channel", "total_value") == expected


def test_reporting_window_uses_as_of_date_and_open_leads_are_residual(sheets):
    lead_rows = [
        lead("a", 1, "2025-02-01", lead_status=status)
        for status in ("Qualified", "Unqualified")
    ]
    _, leads, invoices = sheets(
        [], [*lead_rows, lead("a", 2, "2025-01-31")], [line("a", "A", "n/a")]
    )
    report = monthly.monthly_brand_contribution(leads, invoices, date(2025, 5, 31))
    assert rows(report, "month_label", "brand_type", "open_lead", "revenue") == [
        ("Feb'25", "Lead Only", -1, 0),
        ("Mar'25", "Sale Only", 0, None),
    ]


def test_heatmap_is_sorted_in_display_order(spark, sample_dir):
    heatmap = run_send_time_heatmap(spark, sample_dir)
    sort_keys = [
        (row.day_number or 0, row.time_order, row.hour) for row in heatmap.collect()
    ]
    assert sort_keys == sorted(sort_keys)
