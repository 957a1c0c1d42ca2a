select master_campaign_name, utm_campaign_name, send.utm_key, invoice_number, amount as invoice_billing_amount,
    invoice_date
from $typed_invoices line
left join $clean_campaigns send on send.utm_key = line.utm_key
