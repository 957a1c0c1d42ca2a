"""Test refresh and merge jobs for idempotency, out-of-order input and failure recovery. Inline rows are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from leadloom.catalog import load_sql
from leadloom.cli import main
from leadloom.jobs.batches import split_into_batches
from leadloom.jobs.full_refresh import RefreshAbortedError, full_refresh
from leadloom.jobs.leads import CurrentLeadsTable
from leadloom.jobs.monthly_kpi import IncrementalMonthlyKpi
from leadloom.jobs.publishing import (
    publish_dashboards,
    run_publish_dashboard_catalog,
    show_dashboard,
)
from leadloom.jobs.receipts import MessagesTable, run_message_receipt_merge
from leadloom.jobs.refresh import attach_dashboards, refresh_dashboards
from leadloom.jobs.sends import SendsTable
from leadloom.jobs.snapshots import TABLE, replace_snapshot, run_campaign_roas_backfill
from leadloom.periods import AS_OF, today
from leadloom.plans.cleaning import Dataset, clean_invoices, clean_leads
from leadloom.storage.warehouse import Batch, Warehouse
from tests.support import (
    SimulatedCrash,
    query_duckdb,
    assert_same_rows,
    at,
    rows_by_key,
    crash_before_publishing,
    make_input_dataframe,
    explain_plan,
    write_tables,
)


def test_aborted_refresh_resumes_and_later_refresh_overwrites_it(
    spark, tiny_dir, warehouse
):
    def abort_on_campaign_aging(table_name, _df):
        if table_name == "campaign_aging":
            raise RefreshAbortedError(table_name)

    refresh_args = (spark, tiny_dir, warehouse.root.path)
    with pytest.raises(RefreshAbortedError):
        full_refresh(
            *refresh_args, AS_OF, "nightly", abort_on_campaign_aging, at_once=1
        )
    aging_table = warehouse.table("campaign_aging")
    assert aging_table.superseded_folders() and not aging_table.exists()
    with pytest.raises(ValueError):
        full_refresh(*refresh_args, date(2025, 7, 1), "nightly")

    resumed_df = full_refresh(*refresh_args, AS_OF, "nightly")
    assert_same_rows(
        resumed_df, query_duckdb(tiny_dir, load_sql("full_refresh_with_restart"))
    )
    assert warehouse.table("campaign_anchor").version().number == 1
    reader_session = spark.newSession()
    table_names = attach_dashboards(Warehouse(reader_session, warehouse.root.path))
    assert len(table_names) == 17
    for table_name in table_names:
        assert_same_rows(
            reader_session.table(table_name),
            query_duckdb(tiny_dir, load_sql(table_name)),
        )

    refresh_dashboards(warehouse, date(2025, 8, 15))
    assert warehouse.read("monthly_brand_contribution").agg(F.min("month")).first()[
        0
    ] == date(2025, 5, 1)


def test_published_dashboards_are_queryable_by_name_from_another_session(
    spark, tiny_dir, tmp_path
):
    listing = run_publish_dashboard_catalog(
        spark, tiny_dir, str(tmp_path / "it's a warehouse"), "published"
    )
    listing, reader_session = (
        rows_by_key(listing, "as_of", "table_name"),
        spark.newSession(),
    )
    tables = [
        table
        for table in reader_session.catalog.listTables("published")
        if not table.isTemporary
    ]
    assert len(tables) == 17 and len(listing) == 34
    for table in tables:
        expected = query_duckdb(tiny_dir, load_sql(table.name))
        assert_same_rows(reader_session.table(f"published.{table.name}"), expected)
        kind = "view" if table.name.endswith("funnel_long") else "table"
        assert (
            listing[AS_OF, table.name]["kind"],
            listing[AS_OF, table.name]["row_count"],
        ) == (kind, len(expected))
    first_months = [
        listing[day, "monthly_brand_contribution"]["first_month"]
        for day in (date(2025, 5, 31), AS_OF)
    ]
    assert first_months == [date(2025, 2, 1), date(2025, 3, 1)]
    sort_keys = [
        row[:2]
        for row in show_dashboard(
            reader_session, "published", "conversion_curve"
        ).collect()
    ]
    assert sort_keys == sorted(sort_keys, key=lambda row: (row[0] is not None, row))


def test_publish_defaults_to_today_and_does_not_overwrite_unowned_table(
    spark, empty_dir, warehouse
):
    publish = partial(
        publish_dashboards, spark, empty_dir, warehouse.root.path, "contested"
    )
    start_date = today()
    assert start_date <= publish().first().as_of <= today()
    spark.sql("drop table contested.clean_leads")
    spark.range(3).write.saveAsTable("contested.clean_leads")
    with pytest.raises(FileExistsError):
        publish()
    assert spark.table("contested.clean_leads").count() == 3


def test_lead_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, warehouse
):
    dataset = Dataset(spark, awkward_dir)
    leads_table = CurrentLeadsTable(warehouse)
    leads_table.start(dataset.leads)
    batches = [
        changes_df
        for _, changes_df in split_into_batches(
            dataset.raw("lead_changes"), "changed_at", "all", 3
        )
    ]
    for changes_df in [*reversed(batches), batches[1]]:
        leads_table.merge(changes_df)
    assert_same_rows(
        leads_table.read(), query_duckdb(awkward_dir, load_sql("lead_changes_merge"))
    )


def test_send_upsert_handles_out_of_order_and_replayed_exports(
    spark, awkward_dir, warehouse
):
    dataset = Dataset(spark, awkward_dir)
    sends_table = SendsTable(warehouse)
    sends_table.start(dataset.raw("campaign_raw"))
    (_, older_df), (_, newer_df) = split_into_batches(
        dataset.raw("sheet_lines").filter("tab_name = 'sends'"), "exported_at", "all"
    )
    for lines_df in (newer_df, older_df, newer_df):
        sends_table.upsert(lines_df)
    assert_same_rows(
        sends_table.read(),
        query_duckdb(awkward_dir, load_sql("send_restatement_upsert")),
    )


def test_distinct_batches_with_same_time_range_are_both_applied(spark, warehouse):
    leads_table = CurrentLeadsTable(warehouse)
    for lead_id in (1, 2):
        change = {
            "change_id": lead_id,
            "lead_id": lead_id,
            "change_type": "insert",
            "changed_at": at("2025-03-04"),
        }
        for batch, changes_df in split_into_batches(
            make_input_dataframe(spark, "lead_changes", change),
            "changed_at",
            f"file {lead_id}",
        ):
            leads_table.merge(changes_df, batch)
    assert sorted(row.lead_id for row in warehouse.read("current_leads").collect()) == [
        1,
        2,
    ]


def test_receipt_merge_rerun_does_not_duplicate_rejects(spark, tmp_path, warehouse):
    invalid_receipts = [
        {"receipt_id": i, "received_at": at(f"2025-03-0{i}")} for i in (1, 2, 3)
    ]
    for count in (2, 3):
        data_dir = write_tables(
            tmp_path / str(count), message_receipts=invalid_receipts[:count]
        )
        run_message_receipt_merge(spark, data_dir, warehouse.root.path)
    MessagesTable(warehouse).merge(
        make_input_dataframe(spark, "message_receipts", *invalid_receipts),
        Batch("sent again"),
    )
    assert sorted(
        row.receipt_id for row in warehouse.read("receipt_rejects").collect()
    ) == [1, 2, 3]


def test_receipt_merge_reads_and_rewrites_only_affected_partition(spark, warehouse):
    messages_table = MessagesTable(warehouse, ids_per_partition=100)
    messages_table.start(
        make_input_dataframe(
            spark, "message_log", *({"message_id": i} for i in range(1000))
        )
    )
    files_before = set(messages_table.read().inputFiles())
    read_event = {"receipt_type": "read", "event_at": at("2025-03-04")}
    receipts_df = make_input_dataframe(
        spark,
        "message_receipts",
        read_event | {"message_id": 510},
        read_event | {"message_id": 520},
    )
    validated_df = messages_table.check(receipts_df)
    assert len(
        validated_df.inputFiles()
    ) == 1 and "GreaterThanOrEqual(message_id,510)" in explain_plan(validated_df)
    messages_table.merge(receipts_df, Batch("callbacks"))
    assert (
        len(files_before) == 10
        and len(files_before & set(messages_table.read().inputFiles())) == 9
    )
    assert messages_table.read().filter("changed").count() == 2


def test_invalid_receipts_are_quarantined_once_when_merge_is_retried(spark, warehouse):
    sent_at = at("2025-03-04 10:00")
    read_at = at("2025-03-04 11:00")
    messages_table = MessagesTable(warehouse)
    messages_table.start(
        make_input_dataframe(
            spark, "message_log", {"message_id": 1, "sent_at": sent_at}
        )
    )
    events = [(1, read_at), (1, at("2025-03-04 09:00")), (1, None), (2, read_at)]
    records = (
        {"receipt_type": "read", "message_id": message_id, "event_at": event_at}
        for message_id, event_at in events
    )
    receipts_df = make_input_dataframe(spark, "message_receipts", *records)
    with crash_before_publishing("messages"), pytest.raises(SimulatedCrash):
        messages_table.merge(receipts_df, Batch("callbacks"))
    for _ in range(2):
        messages_table.merge(receipts_df, Batch("callbacks"))
    assert messages_table.read().select(
        F.col("read_at") == read_at, "changed"
    ).collect() == [(True, True)]
    reasons = sorted(row.reason for row in warehouse.read("receipt_rejects").collect())
    assert reasons == ["before the send", "no event time", "unknown message"]


def test_overlapping_log_export_inserts_only_new_messages(spark, warehouse):
    existing_rows = [{"message_id": 1, "sent_at": at("2025-03-04")}, {"message_id": 2}]
    new_rows = [{"message_id": 3, "sent_at": at("2025-04-01")}] * 2
    messages_table = MessagesTable(warehouse)
    messages_table.start(make_input_dataframe(spark, "message_log", *existing_rows))
    messages_table.add(
        make_input_dataframe(spark, "message_log", *existing_rows, *new_rows),
        Batch("export"),
    )
    assert sorted(row.message_id for row in messages_table.read().collect()) == [
        1,
        2,
        3,
    ]


def test_late_arriving_row_is_applied_once_and_rewrites_only_its_month_partition(
    spark, tiny_dir, warehouse
):
    dataset = Dataset(spark, tiny_dir)
    report = IncrementalMonthlyKpi(warehouse)
    report.start(*dataset.sheets)
    before_df = report.read()
    folders_before = warehouse.table("monthly_kpi").version().folders
    late_row = {
        "date_of_invoice": "2024-11-05",
        "invoice_billing_amount": "500",
        "marketing_source": "email",
    }
    batch_dfs = clean_leads(make_input_dataframe(spark, "leads_raw")), clean_invoices(
        make_input_dataframe(spark, "invoice_raw", late_row)
    )
    with crash_before_publishing("monthly_kpi"), pytest.raises(SimulatedCrash):
        report.add(*batch_dfs, Batch("late"))
    for _ in range(2):
        report.add(*batch_dfs, Batch("late"))
    folders_after = warehouse.table("monthly_kpi").version().folders
    assert [
        month
        for month in folders_after
        if folders_after[month] != folders_before[month]
    ] == ["2024-11-01"]
    assert (
        report.read().agg(F.sum("revenue")).first()[0]
        == before_df.agg(F.sum("revenue")).first()[0] + 500
    )


def test_adding_snapshot_does_not_rewrite_existing_snapshots(
    spark, tiny_dir, warehouse
):
    backfill_df = run_campaign_roas_backfill(
        spark, tiny_dir, warehouse.root.path, date(2025, 6, 29)
    )
    replace_snapshot(warehouse, Dataset(spark, tiny_dir), date(2025, 6, 1))
    assert set(backfill_df.inputFiles()) < set(warehouse.read(TABLE).inputFiles())
    assert_same_rows(
        warehouse.read(TABLE),
        query_duckdb(tiny_dir, load_sql("campaign_roas_backfill")),
    )


def test_cli_exports_results_and_runs_sql_queries(
    spark, tiny_dir, warehouse, tmp_path, capsys
):
    export_path = str(tmp_path / "export")
    options = [
        "--as-of",
        "2025-09-01",
        "--output-dir",
        warehouse.root.path,
        "--export",
        export_path,
    ]
    main(["monthly_brand_contribution", tiny_dir, *options])
    stored_df = warehouse.read("monthly_brand_contribution")
    assert stored_df.select("month_label").distinct().collect() == [("Jun'25",)]
    assert_same_rows(spark.read.parquet(export_path), stored_df)
    main(
        [
            "sql",
            warehouse.root.path,
            "select max(month) from monthly_brand_contribution",
        ]
    )
    assert "2025-06-01" in capsys.readouterr().out
