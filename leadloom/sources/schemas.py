"""Explicit schemas for all inputs. Schema inference is not used, and sheet cells map to columns by position."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated column names, in order. Columns not in `types` default to string."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


LEADS = _schema(
    """
    lead_id lead_number lead_first_name lead_email lead_phone city_name lead_created_at close_date lead_source
    marketing_source marketing_medium marketing_campaign marketing_content lead_os_name lead_brand model_number
    lead_status lead_sub_status lead_updated_at remarks final_utm_campaign
    """,
    lead_id=_LONG,
    lead_updated_at=_TIMESTAMP,
)
SENDS = _schema(
    """
    send_code send_month business channel master_campaign_name utm_campaign_name brand_name sent_date
    sent delivered open_count click_count spend audience_segment template_name remarks
    """,
    sent_date=_DATE,
    sent=_LONG,
    delivered=_LONG,
    open_count=_LONG,
    click_count=_LONG,
)
INVOICES = _schema("""
    lead_number lead_first_name lead_email lead_phone city_name created close_date lead_source
    marketing_source marketing_campaign marketing_adgroup marketing_medium marketing_term marketing_content
    lead_os_name lead_brand__brand_name brands__brand_name model_number lead_statuses lead_sub_statuses
    invoice_number invoice_costomer_number invoice_brand_name invoice_model_number invoice_billing_amount
    invoice_type date_of_invoice final_utm_campaign
    """)
MESSAGES = _schema(
    "message_id recipient_phone utm_campaign_name channel sent_at delivered_at read_at error_code",
    message_id=_LONG,
    sent_at=_TIMESTAMP,
    delivered_at=_TIMESTAMP,
    read_at=_TIMESTAMP,
)
RECEIPTS = _schema(
    "receipt_id message_id receipt_type event_at received_at",
    receipt_id=_LONG,
    message_id=_LONG,
    event_at=_TIMESTAMP,
    received_at=_TIMESTAMP,
)
LEAD_CHANGES = _schema(
    "change_id lead_id change_type changed_at lead_status lead_sub_status lead_brand final_utm_campaign",
    change_id=_LONG,
    lead_id=_LONG,
    changed_at=_TIMESTAMP,
)
SHEET_LINES = _schema(
    "export_id line_no tab_name exported_at line_text",
    export_id=_LONG,
    line_no=_LONG,
    exported_at=_TIMESTAMP,
)
HOLDOUTS = _schema(
    "holdout_id utm_campaign_name phone withheld_at",
    holdout_id=_LONG,
    withheld_at=_TIMESTAMP,
)

TABLES = {
    "leads_raw": LEADS,
    "campaign_raw": SENDS,
    "invoice_raw": INVOICES,
    "message_log": MESSAGES,
    "message_receipts": RECEIPTS,
    "lead_changes": LEAD_CHANGES,
    "sheet_lines": SHEET_LINES,
    "campaign_holdouts": HOLDOUTS,
}
TABS = {"leads": LEADS, "sends": SENDS, "invoices": INVOICES}
