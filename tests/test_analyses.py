"""Test analyses and jobs on small inputs against hand-calculated results. All rows and phone numbers are synthetic."""

from datetime import date, timedelta

import pytest

from leadloom.catalog import named_queries
from leadloom.functions.text import normalize
from leadloom.jobs.audience import LEFT_OUT, SEND_LISTS
from leadloom.jobs.change_log import diff_metrics
from tests.support import at, lead, line, rows, send, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query: str, *args, **tables):
        return named_queries()[query](
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables), *args
        )

    return run_query


def phone(person_id: int) -> str:
    return f"{person_id:010d}"


def change(change_id: int, lead_id: int, changed_at: str, status: str | None) -> dict:
    record = {
        "change_id": change_id,
        "lead_id": lead_id,
        "changed_at": at(changed_at),
        "lead_status": status,
    }
    return record | {"change_type": "update" if status else "delete"}


def make_message_log(*messages: tuple[int, str, dict]) -> list[dict]:
    defaults = {
        "channel": "email",
        "utm_campaign_name": "a",
        "delivered_at": at("2025-06-30"),
    }
    return [
        {
            "message_id": message_id,
            "recipient_phone": phone(person_id),
            "sent_at": at(day),
        }
        | defaults
        | overrides
        for message_id, (person_id, day, overrides) in enumerate(messages)
    ]


def test_lifetime_value_identifies_walk_ins_by_phone_and_reports_anonymous_sales_separately(
    run,
):
    def make_sale(amount, day, customer="WALK-IN", person=None):
        return line(
            "a",
            "A",
            amount,
            day,
            invoice_costomer_number=customer,
            lead_phone=person and phone(person),
        )

    lines = [
        make_sale(200, "2025-01-06", person=1),
        make_sale(60, "2025-02-01", person=1),
        make_sale(100, "2025-01-05", "C1"),
    ]
    lines += [
        make_sale(300, "2025-01-07", person=2),
        make_sale(9000, "2025-01-08"),
        make_sale(7, "2025-02-02", None),
    ]
    ltv_df = run(
        "customer_lifetime_value",
        invoice_raw=lines,
        campaign_raw=[send("a", JANUARY, spend="30")],
    )
    metrics = ("customers", "revenue", "value_per_customer", "cost_per_customer")
    assert rows(ltv_df, "identified", "cohort_month", "months_since", *metrics) == [
        (False, JANUARY, None, None, 9000, None, None),
        (False, FEBRUARY, None, None, 7, None, None),
        (True, JANUARY, 0, 3, 600, 200, 10),
        (True, JANUARY, 1, 3, 60, 220, 10),
    ]


def test_refunds_match_by_sale_then_by_customer_but_not_by_shared_account(run):
    customer = {"invoice_costomer_number": "C1"}
    walk_in = {"invoice_costomer_number": "WALK-IN"}
    sales = [
        line("a", "A", 100, "2025-01-10", **customer),
        line("a", "B", 100, "2025-02-10", **customer),
        line("a", "C", 50, "2025-02-20", model=None, **customer),
        line("a", "D", 70, "2025-02-25", **walk_in),
    ]
    refunds = [
        line("a", "A", -40, **customer),
        line("a", "R1", -5, model=None, **customer),
        line("a", "R2", -70, **walk_in),
    ]
    report_df = run("returns_by_sale_month", invoice_raw=sales + refunds)
    expected = [(None, 0, 70, None), (JANUARY, 100, 40, 59), (FEBRUARY, 220, 5, 18)]
    assert (
        rows(
            report_df, "sale_month", "gross_revenue", "refunded", "mean_days_to_return"
        )
        == expected
    )


def test_backlog_includes_sheet_only_leads_and_has_no_date_gaps(run):
    sheet_leads = [
        lead("a", 1, "2025-03-01", lead_status="Open"),
        lead(
            "a",
            2,
            "2025-03-01",
            lead_status="Qualified",
            lead_updated_at=at("2025-03-03 09:00"),
        ),
        lead("a", 3, "junk", lead_status="OPEN"),
    ]
    change_feed = [change(1, 2, "2025-03-05", None), change(2, 4, "2025-03-05", "Open")]
    backlog_df = run(
        "daily_lead_backlog", leads_raw=sheet_leads, lead_changes=change_feed
    )
    assert [
        (status, day.day, *counts)
        for status, day, *counts in rows(backlog_df, "status", "day", "leads")
    ] == [
        *(
            ("open", day, lead_count)
            for day, lead_count in enumerate([3, 3, 2, 2, 3], start=1)
        ),
        *(
            ("qualified", day, lead_count)
            for day, lead_count in enumerate([1, 1, 0], start=3)
        ),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_backlog_on_last_day_matches_current_leads(request, spark, data):
    backlog_df, current_df = (
        named_queries()[query](spark, request.getfixturevalue(data))
        for query in ("daily_lead_backlog", "lead_changes_merge")
    )
    last_day_pdf = backlog_df.toPandas().query("day == day.max() and leads > 0")
    status_counts_df = current_df.groupBy(normalize("lead_status")).count()
    assert dict(zip(last_day_pdf.status, last_day_pdf.leads)) == dict(
        status_counts_df.collect()
    )


def test_utm_repair_matches_typos_and_urls_but_not_different_words_or_years(run):
    url = "https://shop.example/?utm_campaign=SMS&x=1"
    revenue_by_key = {
        "seo": 1,
        "summer_sale_2025": 2,
        "sumer_sale_2024": 40,
        "summer_sale_2024": 20,
        url: 8,
    }
    tables = {
        "campaign_raw": [send("sms", spend="4"), send("summer_sale_2024", spend="10")],
        "invoice_raw": [
            line(key, "A", amount) for key, amount in revenue_by_key.items()
        ],
    }
    repaired = rows(
        run("repaired_campaign_results", **tables),
        "utm_key",
        "recovered_revenue",
        "repaired_roas",
    )
    assert repaired == [("sms", 8, 2), ("summer_sale_2024", 40, 6)]
    assert run("pasted_link_matches", **tables).collect() == [
        (url.lower(), "sms", 0, 8)
    ]


def test_repeated_revenue_counts_only_exact_duplicate_lines(run):
    report_df = run(
        "repeated_line_revenue",
        invoice_raw=[line("a", "A", 30)] * 3 + [line("a", "A", 30, model="Y")],
    )
    assert report_df.collect() == [(MARCH, "Email", 4, 2, 120, 60, 0.5)]


def test_revenue_change_is_split_equally_when_two_factors_double(run):
    leads = [lead("a", 1, "2025-02-01"), lead("a", 2), lead("a", 3)]
    lines = [
        line("a", "A", 100, "2025-02-01"),
        line("a", "B", 200),
        line("a", "C", 200),
    ]
    factors_df = run("revenue_change_factors", leads_raw=leads, invoice_raw=lines)
    assert factors_df.collect() == [(MARCH, "Email", 400, 300, 150, 0, 150)]


def test_transition_duration_is_measured_from_status_start(run):
    events = [
        (1, 1, "Open"),
        (1, 2, "open"),
        (1, 5, "Qualified"),
        (2, 0, "Open"),
        (2, 9, None),
    ]
    change_feed = [
        change(hour, lead_id, f"2025-03-01 0{hour}:00", status)
        for lead_id, hour, status in events
    ]
    transitions = sorted(
        run("lead_status_transitions", lead_changes=change_feed).collect()
    )
    assert transitions == [
        ("open", "(deleted)", 1, 9, 0.5),
        ("open", "qualified", 1, 4, 0.5),
    ]


def test_opt_out_applies_only_to_later_messages_on_same_channel(run):
    opt_out = (1, "2025-03-02", {"error_code": "opted_out"})
    allowed = [
        (1, "2025-03-01", {}),
        (1, "2025-03-04", {"channel": "sms"}),
        (2, "2025-03-05", {}),
    ]
    report_df = run(
        "messages_after_opt_out",
        message_log=make_message_log(opt_out, (1, "2025-03-03", {}), *allowed) * 2,
    )
    assert rows(report_df, "utm_key", "channel", "sent_count", "recipients") == [
        ("a", "email", 1, 1)
    ]


def test_lift_keeps_messaged_holdout_members_in_control_group(run):
    holdouts = [
        {
            "utm_campaign_name": "A",
            "phone": phone(person),
            "withheld_at": at("2025-03-01"),
        }
        for person in range(4)
    ]
    messages = make_message_log(
        *((person, "2025-03-01", {}) for person in range(3, 12))
    )
    sale_dates = {
        3: "2025-03-02",
        4: "2025-02-28",
        5: "2025-03-01",
        6: "2025-03-15",
        7: "2025-03-28",
        8: "2025-03-29",
    }
    lines = [
        line("a", "A", 5, day, lead_phone=phone(person))
        for person, day in sale_dates.items()
    ]
    (lift,) = run(
        "campaign_holdout_lift",
        campaign_holdouts=holdouts,
        message_log=messages,
        invoice_raw=lines,
    ).collect()
    assert (*lift[:6], lift.lift) == (
        "a",
        8,
        3,
        4,
        1,
        1,
        0.5,
    ) and lift.incremental_low < 0 < 1 < lift.incremental_high


def test_refresh_from_sheet_exports_skips_malformed_lines(run):
    invoice_fields = {20: "A", 23: "X", 24: "250", 26: "2025-03-11", 27: "Spring"}
    csv_lines_by_tab = {
        "sends": [
            "S1,,,Email,M,spring,,2025-03-10,100",
            'S2,,,Email,M,lost,,2025-03-10,"1,200"',
        ],
        "invoices": [
            ",".join(invoice_fields.get(position, "") for position in range(28))
        ]
        * 2,
    }
    lines = [
        {"export_id": export_id, "line_no": line_no, "tab_name": tab, "line_text": text}
        for export_id, tab in enumerate(csv_lines_by_tab)
        for line_no, text in enumerate(["header", *csv_lines_by_tab[tab]], start=1)
    ]
    table_stats = {
        row.table_name: row[1:]
        for row in run("refresh_from_sheet_exports", sheet_lines=lines).collect()
    }
    assert (table_stats["campaign_anchor"], table_stats["campaign_funnel_long"]) == (
        (1, 500),
        (6, 101),
    )


def test_volume_alerts_flag_drops_and_spikes_after_eight_weeks_of_history(run):
    daily_counts = dict.fromkeys(range(60), 25) | {10: 0, 56: 0, 57: 45, 58: 46}
    leads = [
        lead("a", i, str(MARCH + timedelta(day)))
        for day, count in daily_counts.items()
        for i in range(count)
    ]
    alerts_df = run("daily_volume_alerts", MARCH + timedelta(59), leads_raw=leads)
    assert rows(
        alerts_df, "alert_date", "value", "expected", "spread", "score", "direction"
    ) == [
        (MARCH + timedelta(56), 0, 25, 5, -5, "drop"),
        (MARCH + timedelta(58), 46, 25, 5, 4.2, "spike"),
    ]


def test_audience_applies_each_suppression_rule_and_rerun_overwrites_send_lists(
    run, warehouse
):
    messages = make_message_log(
        (1, "2025-05-01", {}),
        (1, "2025-05-02", {"channel": "Web/Push", "read_at": at("2025-05-02 10:00")}),
        (2, "2025-05-01", {"error_code": "opted_out"}),
        (3, "2025-05-01", {}),
        *[(4, "2025-06-24", {})] * 3,
        *[(5, "2025-06-23", {})] * 5,
        *[(6, "2025-06-23", {"channel": ""})] * 4,
    )
    purchase = line("a", "A", 5, "2025-06-01", lead_phone=phone(3))
    for _ in range(2):
        audience_df = run(
            "next_send_audience",
            warehouse.root.path,
            message_log=messages,
            invoice_raw=[purchase],
        )
    assert [row[1:] for row in rows(audience_df, "phone", "channel", "decision")] == [
        ("Web/Push", "send"),
        (None, "no_channel"),
        ("email", "recent_buyer"),
        ("email", "message_limit"),
        ("email", "not_reading"),
        ("", "send"),
    ]
    assert (
        len(warehouse.table(SEND_LISTS).version().folders),
        warehouse.read(LEFT_OUT).count(),
    ) == (2, 4)


def test_diff_metrics_matches_null_keys_and_ignores_rounding_differences(spark):
    schema = "utm_key string, cost double, lead bigint, sale bigint, revenue double"
    old_df = spark.createDataFrame(
        [(None, 1.0, 2, 3, 1e12), ("a", None, 0, 0, 5.0), ("gone", None, 0, 0, 0.0)],
        schema,
    )
    restated_rows = [(None, 1.004, 3, 3, 1e12 + 9), ("a", 0.0, 0, 0, 5.01)]
    new_df = spark.createDataFrame([*restated_rows, ("new", 1.0, 1, 1, 1.0)], schema)
    metrics = ("cost", "lead", "revenue", "sale")
    changes_df = diff_metrics(old_df, new_df, ["utm_key"])
    assert rows(changes_df, *changes_df.columns) == [
        (None, "lead", "changed", 2, 3),
        ("a", "cost", "changed", None, 0),
        ("a", "revenue", "changed", 5, 5.01),
        *(
            ("gone", metric, "removed", None if metric == "cost" else 0, None)
            for metric in metrics
        ),
        *(("new", metric, "added", None, 1) for metric in metrics),
    ]
