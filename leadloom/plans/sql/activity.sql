-- Lead rows and invoice lines in one table.
select *, $month_of(day) as month
from (
    select true as is_lead, utm_key, lead_date as day, $crm_channel as channel, $display_name(lead_brand) as brand,
        lead_id, lead_status
    from $clean_leads
    union all by name
    select false as is_lead, utm_key, invoice_date as day, $crm_channel as channel,
        $display_name(invoice_brand_name) as brand, sale_key, invoice_number || invoice_model_number as bare_sale_key,
        amount, conversion_type_new
    from $typed_invoices
)
