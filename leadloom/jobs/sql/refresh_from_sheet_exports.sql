with leads_raw as (from $ingest_lead_sheet),
campaign_raw as (from $ingest_send_sheet),
invoice_raw as (from $ingest_invoice_sheet)
from $refresh_campaign_dashboards
union all from $refresh_monthly_dashboards
