with invoice_raw as (from $ingest_invoice_sheet)
select export_id, line_no, invoice_number, invoice_model_number, amount as invoice_billing_amount, invoice_date,
    utm_key, conversion_type_new
from $typed_invoices
