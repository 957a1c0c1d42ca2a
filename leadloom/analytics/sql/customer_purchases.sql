select *, invoice_costomer_number as customer, $display_name(invoice_brand_name) as brand, $crm_channel as channel
from $typed_invoices
where amount > 0 and invoice_date is not null and invoice_costomer_number is not null
