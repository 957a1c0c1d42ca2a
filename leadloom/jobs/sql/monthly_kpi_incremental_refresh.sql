with all_leads as (from leads_raw union all by name from $ingest_lead_sheet),
all_invoices as (from invoice_raw union all by name from $ingest_invoice_sheet)
select crm_month, crm_channel, lead, sale, revenue, cost, roas
from (
    with leads_raw as (from all_leads), invoice_raw as (from all_invoices)
    from $monthly_channel_kpi
)
