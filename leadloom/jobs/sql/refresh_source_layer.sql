with leads_raw as (from $ingest_lead_sheet),
campaign_raw as (from $ingest_send_sheet),
invoice_raw as (from $ingest_invoice_sheet)
select 'leads' as table_name, count(*) as row_count, count(utm_key) as keyed_rows, count(lead_date) as dated_rows,
    null::double as amount_total
from $clean_leads
union all select 'campaigns', count(*), count(utm_key), count(sent_date_clean), sum(cost) from $clean_campaigns
union all select 'invoices', count(*), count(utm_key), count(invoice_date), sum(amount) from $typed_invoices
union all select 'invoice_campaign_map', count(*), count(utm_key), count(invoice_date), sum(invoice_billing_amount)
from $invoice_campaign_map
