"""Tests for streaming crash recovery and late-arriving data. Hand-written rows and phone numbers are synthetic."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadloom.catalog import named_queries, load_sql
from leadloom.sources.schemas import TABLES
from leadloom.streaming import leads, messages, sheets
from leadloom.streaming.runner import StreamTarget, read_landing_folder
from tests.support import (
    SimulatedCrash,
    query_duckdb,
    assert_same_rows,
    at,
    crash_after_publishing,
    make_input_dataframe,
    write_tables,
)


def land_alternate_rows(data_dir: str, landing_dir: Path, offset: int) -> None:
    """Write every other row of each table to a new landing file. Static campaign sends are written once, in full."""
    for name in TABLES:
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name != "campaign_raw":
            pq.write_table(arrow_table[offset::2], table_dir / f"{offset}.parquet")
        elif offset == 0:
            pq.write_table(arrow_table, table_dir / "all.parquet")


@pytest.mark.parametrize(
    ("query", "table", "dies_after"),
    [
        ("stream_invoice_ingest", sheets.INVOICES, [sheets.INVOICES] * 2),
        ("stream_campaign_anchor", sheets.ANCHOR, [sheets.ANCHOR] * 2),
        ("stream_lead_status_counts", leads.STATUS_COUNTS, [leads.STATUS_COUNTS] * 2),
        ("stream_send_time_heatmap", messages.HEATMAP, [messages.HEATMAP] * 2),
        (
            "stream_delivery_windows",
            messages.DELIVERY_WINDOWS,
            [messages.DELIVERY_WINDOWS] * 2,
        ),
        (
            "stream_click_matching",
            messages.CLICKS,
            [messages.CLICK_MESSAGES, messages.CLICKS],
        ),
        ("stream_unread_streaks", messages.STREAKS, [messages.TAILS] * 2),
    ],
)
def test_crash_in_every_batch_causes_no_data_loss_or_duplicates(
    large_spark, awkward_dir, tmp_path, warehouse, query, table, dies_after
):
    landing_dir = tmp_path / "landing"
    run_query = partial(
        named_queries()[query], large_spark, str(landing_dir), warehouse.root.path
    )
    for batch_index, crash_table in enumerate(dies_after):
        land_alternate_rows(awkward_dir, landing_dir, batch_index)
        with crash_after_publishing(crash_table), pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=crash_table
        ):
            run_query()
        run_query()
        expected = query_duckdb(str(landing_dir), load_sql(query))
        assert_same_rows(warehouse.read(table).select(*expected.column_names), expected)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends rows to each table's landing directory and runs a stream to completion."""

    def append_and_run(start_stream, copies_within=None, **rows_by_table):
        for name, rows in rows_by_table.items():
            make_input_dataframe(spark, name, *rows).write.parquet(
                str(tmp_path / name), "append"
            )
        streams = (
            read_landing_folder(spark, str(tmp_path / name), TABLES[name])
            for name in rows_by_table
        )
        start_stream(
            *streams,
            StreamTarget(warehouse, state_partitions=1, copies_within=copies_within),
        ).awaitTermination()

    return append_and_run


def test_late_read_removes_phone_from_unread_streaks(deliver, warehouse):
    def make_message(day, **overrides):
        return {
            "message_id": day,
            "recipient_phone": "+9990000000001",
            "sent_at": at(f"2025-03-0{day}"),
            **overrides,
        }

    start_stream = partial(messages.start_unread_streaks, min_streak=3)
    streaks = warehouse.table(messages.STREAKS)
    deliver(start_stream, message_log=[make_message(day) for day in (1, 2, 4, 5, 5)])
    assert streaks.read().select("streak_length", "ever_read").collect() == [(4, False)]
    deliver(start_stream, message_log=[make_message(3, read_at=at("2025-04-01"))])
    assert streaks.read().isEmpty()
    deliver(
        start_stream, message_log=[make_message(1), make_message(4), make_message(6)]
    )
    assert streaks.read().select("streak_length", "ever_read").collect() == [(3, True)]


def test_unmatched_click_is_buffered_until_message_arrives(deliver, warehouse):
    click = {"message_id": 1, "receipt_type": "clicked", "event_at": at("2025-03-02")}
    message = {"message_id": 1, "sent_at": at("2025-03-01")}
    deliver(messages.start_click_matching, message_log=[], message_receipts=[click])
    assert warehouse.read(messages.CLICKS).isEmpty()
    for clicks in ([], [click]):
        deliver(
            messages.start_click_matching,
            message_log=[message, message],
            message_receipts=clicks,
        )
        assert warehouse.read(messages.CLICKS).select("seconds_to_click").collect() == [
            (86400,)
        ]
    assert [
        warehouse.read(name).count()
        for name in (messages.CLICK_MESSAGES, messages.WAITING_CLICKS)
    ] == [1, 0]


def test_bounded_deduplication_drops_duplicates_but_keeps_late_messages(
    deliver, warehouse
):
    recent = {"message_id": 1, "sent_at": at("2025-06-01")}
    late = {"message_id": 2, "sent_at": at("2020-01-01")}
    for rows in ([recent], [recent, late]):
        deliver(
            messages.start_delivery_windows, copies_within="1 hour", message_log=rows
        )
    assert [
        row.sent_count for row in warehouse.read(messages.DELIVERY_WINDOWS).collect()
    ] == [1] * 8


def test_starting_stream_preserves_session_config(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(messages.start_send_time_heatmap, message_log=[{"message_id": 1}])
    assert spark.conf.getAll == original_conf


def test_scheduled_run_processes_only_new_files(spark, tmp_path, warehouse):
    lead = {"final_utm_campaign": "a", "lead_id": 1}
    data_dir = write_tables(
        tmp_path / "crm", campaign_raw=[{"utm_campaign_name": "a"}], leads_raw=[lead]
    )
    invoices_path = Path(data_dir, "invoice_raw.parquet")
    invoices_path.unlink()
    sale = {
        "final_utm_campaign": "a",
        "invoice_number": "A",
        "invoice_model_number": "1",
    }
    for amount, expected_revenue in (("10", 10), ("5", 15)):
        invoice_df = make_input_dataframe(
            spark, "invoice_raw", sale | {"invoice_billing_amount": amount}
        )
        invoice_df.write.parquet(str(invoices_path), "append")
        anchor_df = sheets.run_stream_campaign_anchor(
            spark, data_dir, warehouse.root.path
        )
        assert anchor_df.select("lead", "sale", "revenue").collect() == [
            (1, 1, expected_revenue)
        ]
